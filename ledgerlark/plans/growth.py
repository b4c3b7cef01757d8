"""Growth reports over the apprentice snapshot.

Each is one partial aggregate over the snapshot (map-side combine, so a hot region or state costs
nothing extra) followed by a window over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.codes import recode_region
from ledgerlark.functions.dates import extract_year
from ledgerlark.operators.windows import previous_row_growth


def _sum_or_zero(col: str) -> Column:
    # An all-missing group sums to 0, not NULL.
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def totals_by_year(snapshot: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Sum of total_apprentice_number per key and calendar year of fiscal_year; NULLs form groups."""
    return (snapshot
            .select(key.alias(key_name), extract_year("fiscal_year").cast("int").alias("year"),
                    "total_apprentice_number")
            .groupBy(key_name, "year")
            .agg(_sum_or_zero("total_apprentice_number").alias("total")))


def sum_by_region_year(snapshot: DataFrame) -> DataFrame:
    """Total and row count per stored region code and calendar year."""
    return (snapshot
            .select("region", extract_year("fiscal_year").cast("int").alias("year"),
                    "total_apprentice_number")
            .groupBy("region", "year")
            .agg(_sum_or_zero("total_apprentice_number").alias("total"),
                 F.count("*").alias("n")))


def new_apprentices_by_region_year(snapshot: DataFrame) -> DataFrame:
    """New apprentices and records per labelled region and calendar year."""
    return (snapshot
            .select(recode_region("region").alias("region"),
                    extract_year("fiscal_year").cast("int").alias("year"), "new_apprentice")
            .groupBy("region", "year")
            .agg(_sum_or_zero("new_apprentice").alias("new_apprentices"), F.count("*").alias("n")))


def _growth(totals: DataFrame, key_name: str) -> DataFrame:
    grown = previous_row_growth(totals, [key_name], "year", "total",
                                "previous_total", "yoy_growth_percent")
    return grown.select(key_name, "year", "total", "previous_total", "yoy_growth_percent")


def yoy_growth(snapshot: DataFrame) -> DataFrame:
    """Total per labelled region and year, the previous row's total and the percent growth.

    The previous row is the region's preceding year present (gaps are skipped, a NULL year comes
    last); growth is NULL when the previous total is NULL or 0.
    """
    return _growth(totals_by_year(snapshot, recode_region("region"), "region"), "region")


def yoy_growth_by_state(snapshot: DataFrame) -> DataFrame:
    """The growth rule of `yoy_growth` with the stored state in place of the labelled region."""
    return _growth(totals_by_year(snapshot, F.col("state"), "state"), "state")


def region_total_trend(snapshot: DataFrame) -> DataFrame:
    """Least-squares line of yearly total against year per labelled region, and its projection.

    The sums are exact integers, so the line depends only on the points, not on the order in
    which the tasks add them. One point gives slope 0 and that total as intercept.
    """
    points = totals_by_year(snapshot, recode_region("region"), "region").where(F.col("year").isNotNull())
    x, y = F.col("year").cast("bigint"), F.col("total").cast("bigint")
    sums = points.groupBy("region").agg(
        F.count("*").alias("n_years"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.max("year").alias("last_year"))
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n_years", "sx", "sy", "sxx", "sxy"))
    slope = F.when(n > 1, (n * sxy - sx * sy).cast("double") / (n * sxx - sx * sx).cast("double")) \
        .otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (sy.cast("double") - F.col("slope") * sx.cast("double")) / n.cast("double"))
    next_year = (F.col("last_year") + 1).cast("int")
    return fitted.select(
        "region", F.col("n_years").cast("bigint").alias("n_years"), "slope", "intercept",
        next_year.alias("next_year"),
        (F.col("intercept") + F.col("slope") * next_year.cast("double")).alias("projected_total"))


# -- runners over a folder of tables ---------------------------------------------------------

def _snapshot(spark, root: str) -> DataFrame:
    from ledgerlark.sources.snapshot import read_pinned_table
    return read_pinned_table(spark, root)


def run_yoy_growth(spark, root: str) -> DataFrame:
    return yoy_growth(_snapshot(spark, root))


def run_yoy_growth_by_state(spark, root: str) -> DataFrame:
    return yoy_growth_by_state(_snapshot(spark, root))


def run_region_total_trend(spark, root: str) -> DataFrame:
    return region_total_trend(_snapshot(spark, root))


def run_sum_by_region_year(spark, root: str) -> DataFrame:
    return sum_by_region_year(_snapshot(spark, root))


def run_new_apprentices_by_region_year(spark, root: str) -> DataFrame:
    return new_apprentices_by_region_year(_snapshot(spark, root))
