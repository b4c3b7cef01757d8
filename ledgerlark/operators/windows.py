"""Row-to-row comparisons inside ordered groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.numbers import percent_change


def previous_row_growth(df: DataFrame, partition: list[str], order: str, value: str,
                        previous_name: str, growth_name: str) -> DataFrame:
    """Add the previous row's value within each partition (ascending `order`, NULL last) and the
    percent change from it. Gaps in `order` are not filled: the previous row is used, whatever
    its distance. Apply it to aggregated rows, where partitions are small."""
    w = Window.partitionBy(*partition).orderBy(F.asc_nulls_last(order))
    with_prev = df.withColumn(previous_name, F.lag(value, 1).over(w))
    return with_prev.withColumn(growth_name, percent_change(F.col(value), F.col(previous_name)))
