"""Published snapshots: headed CSV folders named union_apprentice_data_<yyyyMMdd_HHmmss>.

Publishing writes under a hidden staging name and renames into place, and refuses to overwrite.
Reading maps header names to columns by name and casts to the snapshot types; a missing or
unreadable snapshot raises instead of giving an empty result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.operators.contract import SNAPSHOT_SCHEMA
from ledgerlark.sources.fs import exists, publish_atomically
from ledgerlark.tables import APPRENTICE_TABLE, is_file_root, read_table, table_path

SNAPSHOT_PREFIX = "union_apprentice_data_"

# CSV dialect of published files: header row, double-quote quoting with doubled quotes, cells
# written as they are (no trimming), NULL as an empty cell, ISO dates.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8", "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST",
    "inferSchema": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def snapshot_name(clock: dt.datetime) -> str:
    return f"{SNAPSHOT_PREFIX}{clock:%Y%m%d_%H%M%S}"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def publish_snapshot(spark: SparkSession, df: DataFrame, folder: str, clock: dt.datetime) -> str:
    """Write `df` as headed CSV at folder/union_apprentice_data_<clock>; returns the path."""
    target = f"{folder.rstrip('/')}/{snapshot_name(clock)}"
    return publish_atomically(spark, lambda staging: write_csv(df, staging), target)


def quoted(name: str) -> str:
    """Backtick-quote a raw header so spaces and dots resolve as one name."""
    return "`" + name.replace("`", "``") + "`"


def read_snapshot_csv(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT_SCHEMA,
                      multi_line: bool = True) -> DataFrame:
    """Read a published snapshot back into typed columns matched by header name.

    Empty cells are NULL and other text stays as written. Casts are strict, so a value that does
    not fit its type fails the read. `multi_line` keeps line breaks inside quoted cells; turning
    it off lets large part files split.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"snapshot {path} does not exist")
    options = dict(CSV_READ_OPTIONS, multiLine="true" if multi_line else "false")
    raw = spark.read.options(**options).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"snapshot {path} lacks columns {missing}")
    return raw.select(*[F.col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_pinned_table(spark: SparkSession, root: str, name: str = APPRENTICE_TABLE) -> DataFrame:
    """The pinned apprentice snapshot table; a missing one is an error, never an empty result.

    A file root is checked up front; a catalog or JDBC read fails on its own when the table is
    missing.
    """
    if is_file_root(root):
        path = table_path(root, name)
        if not exists(spark, path):
            raise FileNotFoundError(f"pinned snapshot {path} does not exist")
    return read_table(spark, root, name)


def run_snapshot_publish(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Publish the pinned snapshot as CSV in a fresh work folder; return the data read back."""
    from ledgerlark.session import shared_work_dir
    folder = f"{shared_work_dir(spark, 'snapshot_publish')}/processed"
    path = publish_snapshot(spark, read_pinned_table(spark, root), folder, clock or dt.datetime.now())
    return read_snapshot_csv(spark, path)
