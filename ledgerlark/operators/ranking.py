"""Ordering helpers: positions, top-n with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33 and the row's index within
# its partition below it.
_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the given order, as a long column; no step holds all rows in one task.

    The rows are range-partitioned on the order, sorted inside each partition and stored once with a
    reliable checkpoint. A row's number is the count of rows in the partitions before its own plus its
    index in its partition; both come from the stored partitions, so they always agree. The order must
    be total for the numbering to be repeatable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    tagged = stored.withColumn("_row_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition: a bounded table, so the single-task window and broadcast stay small.
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + local).alias(name)))


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  within: Sequence[str] = ()) -> DataFrame:
    """Number rows from 1 in the given order (restarting for each group of `within` columns)."""
    numbered = number_rows(df, [F.asc(c) for c in within] + list(order), "_global")
    if within:
        starts = numbered.groupBy(*within).agg(F.min("_global").alias("_start"))
        numbered = numbered.join(starts, list(within)).withColumn("_global", F.col("_global") - F.col("_start"))
    return numbered.select(*df.columns, (F.col("_global") + 1).cast("int").alias(name))


def top_n_with_ties(df: DataFrame, weight: str, n: int = 10, rank_name: str | None = None) -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger weight) is at most n.

    Ties at the cut are all kept, so more than n rows can come back. The rank filter plans as a
    window group limit, so each task forwards only its own top rows to the final ranking.
    """
    ranked = df.withColumn("_rank", F.rank().over(Window.orderBy(F.desc(weight))))
    kept = ranked.where(F.col("_rank") <= n)
    if rank_name:
        return kept.withColumn(rank_name, F.col("_rank").cast("int")).drop("_rank")
    return kept.drop("_rank")
