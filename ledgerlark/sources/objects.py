"""The object bucket as a table of (object_key, body, ...) rows, and file discovery over it.

Landed files are rows of an objects table rather than one file each, so listing, filtering and
decoding them are ordinary scans: a key filter prunes rows before any body is decoded, and the
bodies spread over tasks like any other column. A folder of real files can be brought into the
same shape with `objects_from_files`.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.text import base_name

log = logging.getLogger(__name__)

CSV_PREFIX = "raw/apprentice/"
WORKBOOK_PREFIX = "raw/workbooks/"


def is_csv_key(key: Column, prefix: str = CSV_PREFIX) -> Column:
    """Keys under the prefix that end in .csv in any case."""
    return key.startswith(prefix) & F.lower(key).endswith(".csv")


def is_workbook_key(key: Column, prefix: str = WORKBOOK_PREFIX) -> Column:
    """Keys under the prefix that end in .xlsx or .xls, case-sensitive."""
    return key.startswith(prefix) & (key.endswith(".xlsx") | key.endswith(".xls"))


def spread_by_key(objects: DataFrame, key: str = "object_key") -> DataFrame:
    """Spread objects over at least as many tasks as the cluster runs at once.

    A body is decoded whole by one task, so parallelism comes from the number of input splits.
    A table stored as a few large row groups gives fewer splits than cores; only then are the
    rows hashed by key over `defaultParallelism` partitions. A table already split finer is left
    as it is, so a large bucket pays no shuffle of its bodies.
    """
    cores = objects.sparkSession.sparkContext.defaultParallelism
    if objects.rdd.getNumPartitions() >= cores:
        return objects
    return objects.repartition(cores, key)


def csv_objects(objects: DataFrame, prefix: str = CSV_PREFIX) -> DataFrame:
    return objects.where(is_csv_key(F.col("object_key"), prefix))


def workbook_objects(objects: DataFrame, prefix: str = WORKBOOK_PREFIX) -> DataFrame:
    return objects.where(is_workbook_key(F.col("object_key"), prefix))


def discover_files(objects: DataFrame, csv_prefix: str = CSV_PREFIX,
                   workbook_prefix: str = WORKBOOK_PREFIX, check: bool = True) -> DataFrame:
    """One row per object that is an apprentice CSV file or a workbook.

    Zero-byte objects and names starting with '_' or '.' are listed when their key matches.
    With `check`, finding no CSV file raises and finding no workbook logs a notice; the check
    reads only keys (one small job with a limit).
    """
    key = F.col("object_key")
    kind = (F.when(is_csv_key(key, csv_prefix), F.lit("csv"))
            .when(is_workbook_key(key, workbook_prefix), F.lit("workbook")))
    listed = (objects
              .select("object_key", "size_bytes", "last_modified")
              .withColumn("kind", kind)
              .where(F.col("kind").isNotNull())
              .select("object_key", base_name(key).alias("file_name"), "kind",
                      F.col("size_bytes").cast("bigint").alias("size_bytes"),
                      F.col("last_modified").cast("timestamp_ntz").alias("last_modified")))
    if check:
        kinds = {r["kind"] for r in listed.select("kind").distinct().limit(2).collect()}
        if "csv" not in kinds:
            raise FileNotFoundError(f"no CSV data file found under {csv_prefix}")
        if "workbook" not in kinds:
            log.info("no workbook found under %s", workbook_prefix)
    return listed


def _normal_path(path: str) -> str:
    return re.sub(r"^/+", "/", re.sub(r"^file:", "", path))


def _hidden(relative_key: str) -> bool:
    return any(part.startswith(("_", ".")) for part in relative_key.split("/"))


OBJECT_COLUMNS = ("object_id bigint, bucket string, object_key string, size_bytes bigint, "
                  "last_modified timestamp_ntz, etag string, content_type string, body binary")


def objects_from_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Bring a folder (local or any Hadoop URI) of files into the objects-table shape.

    `object_key` is the path relative to `root` (default: `path`). File contents are read on the
    executors by Spark's binary-file source. That source skips zero-byte files and names starting
    with '_' or '.', which an objects table keeps, so the folder is also listed through Hadoop's
    FileSystem (names and lengths only reach the driver): a skipped zero-byte file becomes a row
    with an empty body, and a skipped non-empty file a row with no body, which the ingest reports
    as failed rather than dropping it.
    """
    from ledgerlark.sources.fs import list_files

    prefix = _normal_path((root or path).rstrip("/")) + "/"

    def key_of(full: str) -> str:
        return full[len(prefix):] if full.startswith(prefix) else full

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    full = F.regexp_replace(F.regexp_replace(F.col("path"), "^file:", ""), "^/+", "/")
    key = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    read = files.select(
        F.lit(None).cast("bigint").alias("object_id"),
        F.lit(None).cast("string").alias("bucket"),
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        F.md5("content").alias("etag"),
        F.lit(None).cast("string").alias("content_type"),
        F.col("content").alias("body"),
    )
    below = _normal_path(path.rstrip("/")) + "/"
    skipped = []
    for file_path, length in list_files(spark, path):
        name = _normal_path(file_path)
        if length == 0 or _hidden(name[len(below):] if name.startswith(below) else name):
            skipped.append((None, None, key_of(name), length, None, None, None,
                            bytearray() if length == 0 else None))
    if not skipped:
        return read
    return read.unionByName(spark.createDataFrame(skipped, OBJECT_COLUMNS))
