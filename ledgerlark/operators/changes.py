"""What changed between two versions of a table that has no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that the two tables hold in different numbers: their columns, change ('added' or 'removed') and copies.

    NULL equals NULL. Both tables are counted in one partial aggregate, so any number of copies of a row costs one
    short row per task.
    """
    signed = before.withColumn("_copies", F.lit(-1)).unionByName(after.withColumn("_copies", F.lit(1)))
    balance = signed.groupBy(*before.columns).agg(F.sum("_copies").alias("_copies")).where(F.col("_copies") != 0)
    return balance.select(*before.columns, F.when(F.col("_copies") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
                          F.abs("_copies").alias("copies"))
