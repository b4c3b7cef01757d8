"""Small file-system steps through Hadoop's FileSystem API, so any Hadoop URI works.

Used for the commit protocol of published outputs: write under a hidden staging name, then
rename into place, so readers never see a half-written output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Every file under a folder, recursively, as (path, length), zero-byte files included."""
    fs, p = _fs_path(spark, path)
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), int(status.getLen())))
    return out


def parent_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def publish_atomically(spark: SparkSession, write: Callable[[str], None], target: str) -> str:
    """Run `write(staging_path)` and rename the staging folder to `target`.

    Fails if `target` already exists, before and after writing, so a published output is never
    overwritten. A failed write leaves only a hidden staging folder, which readers skip.
    """
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    parent = parent_of(target)
    name = target.rstrip("/").rsplit("/", 1)[1]
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:8]}"
    write(staging)
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, target)
    fs.mkdirs(_fs_path(spark, parent)[1])
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(f"could not publish {target}: it exists or the rename failed")
    return target


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run; nothing happens when it is gone."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
