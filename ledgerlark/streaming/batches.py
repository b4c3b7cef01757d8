"""Exactly-once batch folders and current-value reads for the streaming jobs.

A stream's output is a Parquet table with one folder per micro-batch. Where batches hold changed
values, the current value of a key is the one from its highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.sources.fs import exists, list_children, publish_atomically
from ledgerlark.tables import table_path

BATCH_COLUMN = "batch_id"


def table_arrivals(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """Where a stream finds the files of a table, as a folder and a file name pattern.

    A table is one Parquet file under `root` or a folder of part files; anything else is an error,
    since a stream over it would end without rows.
    """
    path = table_path(root, table)
    parts = [name for name in list_children(spark, path) if name.endswith(".parquet")]
    if not parts:
        raise FileNotFoundError(f"{path} is neither a Parquet file nor a folder of them")
    return (root, f"{table}.parquet") if parts == [f"{table}.parquet"] else (path, "*.parquet")


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch_once(df: DataFrame, table: str, batch_id: int) -> bool:
    """Write one micro-batch's rows to table/batch_id=<n> unless that batch is already there."""
    spark = df.sparkSession
    target = batch_path(table, batch_id)
    if exists(spark, target):
        return False
    publish_atomically(spark, lambda staging: df.write.mode("errorifexists").parquet(staging), target)
    return True


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Committed batches of a table (batch_id comes from the folder names)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def current_values(spark: SparkSession, table: str, schema: T.StructType, keys: list[str],
                   values: list[str]) -> DataFrame:
    """The values from the highest batch for every key (NULL keys form their own group).

    A partial aggregate (max_by over the batch number), so a key updated in many batches costs
    one small group, not a sort.
    """
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    changes = read_batches(spark, table, schema)
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
