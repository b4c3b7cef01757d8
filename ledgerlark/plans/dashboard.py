"""The dashboard: three count reports under optional filters, its choice lists and a count cube.

The reports read the snapshot through `filter_apprentices`, so a set year becomes a date range
in the Parquet scan. `dashboard_reports` answers all three from one filtered frame, which the
caller may persist when the three are collected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.dates import extract_year
from ledgerlark.operators.filters import ALL, DashboardFilter, filter_apprentices
from ledgerlark.operators.ranking import top_n_with_ties, with_position


def top_occupations(filtered: DataFrame, n: int = 10) -> DataFrame:
    """Row count per occupation as stored (NULL a group of its own); ranks up to n, ties kept."""
    counts = filtered.groupBy("occupation").agg(F.count("*").alias("n"))
    return top_n_with_ties(counts, "n", n)


def trend_counts(filtered: DataFrame) -> DataFrame:
    """Row count per fiscal-year date."""
    return filtered.groupBy("fiscal_year").agg(F.count("*").alias("n"))


def trend(filtered: DataFrame) -> DataFrame:
    """Row count per fiscal-year date, numbered in date order with NULL last."""
    return with_position(trend_counts(filtered), [F.asc_nulls_last("fiscal_year")])


def state_detail_counts(filtered: DataFrame) -> DataFrame:
    """Row count per calendar year and state."""
    return (filtered.select(extract_year("fiscal_year").cast("int").alias("fiscal_year"), "state")
            .groupBy("fiscal_year", "state").agg(F.count("*").alias("n")))


def state_detail(filtered: DataFrame) -> DataFrame:
    """Row count per calendar year and state, numbered by state then year, NULLs last."""
    return with_position(state_detail_counts(filtered), [F.asc_nulls_last("state"), F.asc_nulls_last("fiscal_year")]) \
        .select("fiscal_year", "state", "n", "position")


def report_top_occupations(snapshot: DataFrame, flt: DashboardFilter | None = None, n: int = 10) -> DataFrame:
    return top_occupations(filter_apprentices(snapshot, flt), n)


def report_trend(snapshot: DataFrame, flt: DashboardFilter | None = None) -> DataFrame:
    return trend(filter_apprentices(snapshot, flt))


def report_state_detail(snapshot: DataFrame, flt: DashboardFilter | None = None) -> DataFrame:
    return state_detail(filter_apprentices(snapshot, flt))


REPORTS = {"top_occupations": top_occupations, "trend": trend, "state_detail": state_detail}


def dashboard_reports(snapshot: DataFrame, flt: DashboardFilter | None = None) -> dict[str, DataFrame]:
    """The three reports over the same filtered rows."""
    filtered = filter_apprentices(snapshot, flt)
    return {name: report(filtered) for name, report in REPORTS.items()}


def filter_choices(snapshot: DataFrame) -> DataFrame:
    """Choice lists led by 'All', from the unfiltered table, in one scan.

    States and occupations sort by code point as stored; years sort numerically and show as
    decimal text. A stored 'All' is listed again in its sorted place. Rows are reduced to their
    distinct combinations before the three lists are taken from them.
    """
    year = F.col("year")
    combinations = snapshot.select("state", "occupation",
                                   extract_year("fiscal_year").cast("int").alias("year")).distinct()
    entries = F.array(
        F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value"),
                 F.lit(None).cast("int").alias("number")),
        F.struct(F.lit("occupation").alias("dimension"), F.col("occupation").alias("value"),
                 F.lit(None).cast("int").alias("number")),
        F.struct(F.lit("year").alias("dimension"), year.cast("string").alias("value"),
                 year.alias("number")),
    )
    values = (combinations.select(F.explode(entries).alias("e")).select("e.*")
              .where(F.col("value").isNotNull()).distinct())
    numbered = with_position(values, [F.asc("number"), F.asc("value")], within=["dimension"])
    listed = numbered.select("dimension", (F.col("position") + 1).cast("int").alias("position"), "value")
    leaders = snapshot.sparkSession.createDataFrame(
        [(d, 1, ALL) for d in ("state", "occupation", "year")], "dimension string, position int, value string")
    return leaders.unionByName(listed)


def dashboard_count_cube(snapshot: DataFrame) -> DataFrame:
    """Row counts for every setting of the three filters, each set to a stored value or absent.

    A cube over (state, occupation, year): grouping flags tell which filters are set, and groups
    whose set filter is NULL are dropped, since NULL matches no filter. The cube copies its input
    eight times, so it adds up the counts of the distinct combinations, not the rows.
    """
    counts = (snapshot.select("state", "occupation", extract_year("fiscal_year").cast("int").alias("year"))
              .groupBy("state", "occupation", "year").agg(F.count("*").alias("rows")))
    cube = counts.cube("state", "occupation", "year").agg(
        F.sum("rows").alias("n"),
        (F.grouping("state") == 0).alias("by_state"),
        (F.grouping("occupation") == 0).alias("by_occupation"),
        (F.grouping("year") == 0).alias("by_year"))
    keep = ((~F.col("by_state") | F.col("state").isNotNull())
            & (~F.col("by_occupation") | F.col("occupation").isNotNull())
            & (~F.col("by_year") | F.col("year").isNotNull()))
    return cube.where(keep).select("state", "occupation", "year", "by_state", "by_occupation",
                                   "by_year", "n")


def occupation_trend_top(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Yearly counts for the unfiltered top-n occupations (ties kept).

    One aggregate by (occupation, year) serves both the ranking and the result, so the snapshot
    is scanned once; the ranking runs on the small per-occupation totals.
    """
    by_year = (snapshot.select("occupation", extract_year("fiscal_year").cast("int").alias("year"))
               .groupBy("occupation", "year").agg(F.count("*").alias("n")))
    totals = by_year.groupBy("occupation").agg(F.sum("n").alias("total"))
    top = top_n_with_ties(totals, "total", n).select(F.col("occupation").alias("_top"))
    joined = by_year.join(top, by_year["occupation"].eqNullSafe(top["_top"]), "left_semi")
    return joined.select("occupation", "year", F.col("n").cast("bigint").alias("n"))


def busiest_filter(snapshot: DataFrame) -> DashboardFilter | None:
    """State, occupation and calendar year of the busiest non-NULL combination of the three.

    Ties go to the smallest state, then occupation, then year. One partial aggregate and a
    one-row top-1; only that row reaches the driver. None when no row has all three set.
    """
    year = extract_year("fiscal_year").cast("int")
    counts = (snapshot.where(F.col("state").isNotNull() & F.col("occupation").isNotNull()
                             & F.col("fiscal_year").isNotNull())
              .groupBy("state", "occupation", year.alias("year")).agg(F.count("*").alias("n")))
    row = counts.orderBy(F.desc("n"), "state", "occupation", "year").limit(1).first()
    return None if row is None else DashboardFilter(row["state"], row["occupation"], row["year"])


def busiest_rows(snapshot: DataFrame) -> DataFrame:
    """The rows left when every filter is set to the busiest combination's value; none without one."""
    flt = busiest_filter(snapshot)
    return snapshot.where(F.lit(False)) if flt is None else filter_apprentices(snapshot, flt)


def filtered_reports(snapshot: DataFrame) -> dict[str, DataFrame]:
    """The three reports with every filter set to the busiest combination's values."""
    return dashboard_reports(busiest_rows(snapshot))


# -- runners over a folder of tables (the default run leaves every filter unset) ----------------

def _snapshot(spark, root: str) -> DataFrame:
    from ledgerlark.sources.snapshot import read_pinned_table
    return read_pinned_table(spark, root)


def run_filtered_apprentices(spark, root: str, flt: DashboardFilter | None = None) -> DataFrame:
    return filter_apprentices(_snapshot(spark, root), flt)


def run_report_top_occupations(spark, root: str, flt: DashboardFilter | None = None) -> DataFrame:
    return report_top_occupations(_snapshot(spark, root), flt)


def run_report_trend(spark, root: str, flt: DashboardFilter | None = None) -> DataFrame:
    return report_trend(_snapshot(spark, root), flt)


def run_report_state_detail(spark, root: str, flt: DashboardFilter | None = None) -> DataFrame:
    return report_state_detail(_snapshot(spark, root), flt)


def run_filter_choices(spark, root: str) -> DataFrame:
    return filter_choices(_snapshot(spark, root))


def run_dashboard_count_cube(spark, root: str) -> DataFrame:
    return dashboard_count_cube(_snapshot(spark, root))


def run_occupation_trend_top(spark, root: str) -> DataFrame:
    return occupation_trend_top(_snapshot(spark, root))


def run_report_top_occupations_filtered(spark, root: str) -> DataFrame:
    """Top occupations under the busiest state, occupation and year all set at once."""
    return top_occupations(busiest_rows(_snapshot(spark, root)))


def run_report_trend_filtered(spark, root: str) -> DataFrame:
    """The fiscal-date trend under the busiest state, occupation and year all set at once."""
    return trend(busiest_rows(_snapshot(spark, root)))


def run_report_state_detail_filtered(spark, root: str) -> DataFrame:
    """The year-and-state detail under the busiest state, occupation and year all set at once."""
    return state_detail(busiest_rows(_snapshot(spark, root)))
