"""Counting and profiling reports over the apprentice snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.codes import recode_region, recode_status
from ledgerlark.functions.dates import extract_year
from ledgerlark.operators.ranking import with_position

# Approximate distinct counts use HyperLogLog++ at 1% relative standard deviation: a few KB of
# sketch per group, merged across tasks, instead of shuffling every distinct value.
APPROX_RSD = 0.01


def region_code_counts(snapshot: DataFrame) -> DataFrame:
    """Row count per stored region value with its label (unmapped values kept, NULL stays NULL)."""
    counts = snapshot.groupBy("region").agg(F.count("*").alias("n"))
    return counts.select("region", recode_region("region").alias("region_label"), "n")


def status_counts(snapshot: DataFrame) -> DataFrame:
    """Row count per recoded apprentice status."""
    return (snapshot.select(recode_status("apprentice_status_code").alias("apprentice_status"))
            .groupBy("apprentice_status").agg(F.count("*").alias("n")))


def count_by_occupation(snapshot: DataFrame) -> DataFrame:
    """Row count for every stored occupation, largest first, ties by occupation (NULL last)."""
    counts = snapshot.groupBy("occupation").agg(F.count("*").alias("n"))
    return with_position(counts, [F.desc("n"), F.asc_nulls_last("occupation")])


def program_counts(snapshot: DataFrame) -> DataFrame:
    """Records, distinct apprentices and distinct states per program.

    The distinct counts plan as an aggregate on (program, value) pairs first, so a program that
    holds a large share of all rows is spread over many tasks rather than one.
    """
    return snapshot.groupBy("program_number").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("apprentice_number").alias("n_apprentices"),
        F.countDistinct("state").alias("n_states"))


def count_by_program(snapshot: DataFrame) -> DataFrame:
    """The counts per program, largest first."""
    return with_position(program_counts(snapshot), [F.desc("n_rows"), F.asc_nulls_last("program_number")])


def status_by_year(snapshot: DataFrame) -> DataFrame:
    """Records per calendar year and labelled status, with the share of the year's records."""
    counts = (snapshot.select(extract_year("fiscal_year").cast("int").alias("year"),
                              recode_status("apprentice_status_code").alias("apprentice_status"))
              .groupBy("year", "apprentice_status").agg(F.count("*").alias("n")))
    year_total = F.sum("n").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("n").cast("double") / year_total.cast("double"))



def completion_rate_by_state(snapshot: DataFrame) -> DataFrame:
    """Per stored state (NULL a group of its own): records, records per labelled outcome, and the
    completion rate among records that ended, completed / (completed + cancelled), NULL when none
    ended. One partial aggregate, so a state holding most rows is combined map-side."""
    status = recode_status("apprentice_status_code")

    def labelled(label: str) -> F.Column:
        return F.count(F.when(status == F.lit(label), F.lit(1))).alias(label.lower())

    counts = snapshot.groupBy("state").agg(
        F.count("*").alias("n"), labelled("Completed"), labelled("Cancelled"), labelled("Registered"))
    ended = F.col("completed") + F.col("cancelled")
    rate = F.when(ended > 0, F.col("completed").cast("double") / ended.cast("double"))
    return counts.select("state", "n", "completed", "cancelled", "registered", rate.alias("completion_rate"))

# White space for occupation normal forms: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def occupation_normal_form(col) -> F.Column:
    trimmed = F.regexp_replace(col, f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")
    return F.lower(F.regexp_replace(trimmed, WHITE_SPACE, " "))


def occupation_variants(snapshot: DataFrame) -> DataFrame:
    """Normal forms stored in two or more spellings differing only in case or white space.

    Counting per stored spelling first keeps the collected lists to the distinct spellings.
    """
    spellings = (snapshot.where(F.col("occupation").isNotNull())
                 .groupBy("occupation").agg(F.count("*").alias("n")))
    forms = spellings.groupBy(occupation_normal_form(F.col("occupation")).alias("normal_form")).agg(
        F.array_sort(F.collect_list("occupation")).alias("variants"),
        F.sum("n").cast("bigint").alias("n_rows"))
    return forms.where(F.size("variants") >= 2)


def approx_distinct_apprentices_by_state(snapshot: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return snapshot.groupBy("state").agg(
        F.approx_count_distinct("apprentice_number", rsd).cast("bigint").alias("approx_apprentices"),
        F.count("*").alias("n_rows"))


def current_state_aggregate(records: DataFrame) -> DataFrame:
    """Per apprentice_number: latest fiscal year, the status at it and the record count.

    The status is the smallest non-NULL code among the rows with the latest fiscal year (or among
    all rows when no fiscal year is known). One `min` over a struct ordered as
    (fiscal year known, latest first, status known, smallest first) picks it, which merges
    across tasks like any partial aggregate and gives the same answer in any input order.
    """
    key = F.struct(
        F.col("fiscal_year").isNull().alias("fy_missing"),
        F.datediff(F.lit("2999-12-31").cast("date"), F.col("fiscal_year")).alias("fy_desc"),
        F.col("apprentice_status_code").isNull().alias("status_missing"),
        F.col("apprentice_status_code").alias("status"),
        F.col("fiscal_year").alias("fiscal_year"),
    )
    if "n_records" not in records.columns:
        records = records.withColumn("n_records", F.lit(1).cast("bigint"))
    best = (records.where(F.col("apprentice_number").isNotNull())
            .groupBy("apprentice_number")
            .agg(F.min(key).alias("best"), F.sum("n_records").alias("n_records")))
    return best.select("apprentice_number", F.col("best.fiscal_year").alias("latest_fiscal_year"),
                       F.col("best.status").alias("apprentice_status_code"),
                       F.col("n_records").cast("bigint").alias("n_records"))


def apprentice_status_history(snapshot: DataFrame) -> DataFrame:
    """Periods in which an apprentice's status stayed the same, by fiscal-year date.

    The status of a date is its smallest non-NULL code. Rows are first reduced to one per
    apprentice and date, so the windows never hold more rows than there are dates. The last
    period of an apprentice has no valid_to. Rows without number or date are left out.
    """
    per_date = (snapshot.where(F.col("apprentice_number").isNotNull() & F.col("fiscal_year").isNotNull())
                .groupBy("apprentice_number", "fiscal_year")
                .agg(F.min("apprentice_status_code").alias("status"), F.count("*").alias("n")))
    by_date = Window.partitionBy("apprentice_number").orderBy("fiscal_year")
    same = F.lag("fiscal_year").over(by_date).isNotNull() & F.lag("status").over(by_date).eqNullSafe(F.col("status"))
    periods = (per_date.withColumn("_starts", F.when(same, 0).otherwise(1))
               .withColumn("_period", F.sum("_starts").over(by_date))
               .groupBy("apprentice_number", "_period")
               .agg(F.min("fiscal_year").alias("valid_from"), F.min("status").alias("apprentice_status_code"),
                    F.sum("n").alias("n_records")))
    next_start = F.lead("valid_from").over(Window.partitionBy("apprentice_number").orderBy("valid_from"))
    return periods.select("apprentice_number", "valid_from", next_start.alias("valid_to"),
                          "apprentice_status_code", "n_records")


def cohort_outcomes(snapshot: DataFrame) -> DataFrame:
    """Per start year and number of years since: how many of its apprentices completed or cancelled by then.

    An apprentice counts by the current status and has ended only with an exit date. Everything
    after the per-apprentice aggregates works on counts per start year and years taken.
    """
    dates = (snapshot.where(F.col("apprentice_number").isNotNull()).groupBy("apprentice_number")
             .agg(F.year(F.min("start_date")).alias("start_year"), F.year(F.max("exit_date")).alias("_exit_year"))
             .where(F.col("start_year").isNotNull()))
    status = F.col("apprentice_status_code")
    ended = status.isin("CO", "CA") & F.col("_exit_year").isNotNull()
    took = F.when(ended, F.greatest(F.col("_exit_year") - F.col("start_year"), F.lit(0)))
    counts = (dates.join(current_state_aggregate(snapshot), "apprentice_number")
              .groupBy("start_year", took.alias("elapsed_years"))
              .agg(F.count("*").alias("_n"), F.count_if(status == "CO").alias("_completed"),
                   F.count_if(status == "CA").alias("_cancelled")))
    years = (counts.groupBy("start_year")
             .agg(F.sum("_n").alias("n_apprentices"), F.coalesce(F.max("elapsed_years"), F.lit(0)).alias("_last"))
             .select("start_year", "n_apprentices", F.explode(F.sequence(F.lit(0), "_last")).alias("elapsed_years")))
    so_far = Window.partitionBy("start_year").orderBy("elapsed_years")
    outcomes = years.join(counts, ["start_year", "elapsed_years"], "left").select(
        "start_year", "elapsed_years", "n_apprentices",
        *[F.sum(F.coalesce(f"_{name}", F.lit(0))).over(so_far).alias(f"n_{name}") for name in ("completed", "cancelled")])
    return outcomes.withColumn("completion_rate", F.col("n_completed").cast("double") / F.col("n_apprentices"))


# -- runners over a folder of tables ---------------------------------------------------------

def _snapshot(spark, root: str) -> DataFrame:
    from ledgerlark.sources.snapshot import read_pinned_table
    return read_pinned_table(spark, root)


def run_recode_region(spark, root: str) -> DataFrame:
    return region_code_counts(_snapshot(spark, root))


def run_recode_status(spark, root: str) -> DataFrame:
    return status_counts(_snapshot(spark, root))


def run_count_by_occupation(spark, root: str) -> DataFrame:
    return count_by_occupation(_snapshot(spark, root))


def run_count_by_program(spark, root: str) -> DataFrame:
    return count_by_program(_snapshot(spark, root))


def run_status_by_year(spark, root: str) -> DataFrame:
    return status_by_year(_snapshot(spark, root))


def run_completion_rate_by_state(spark, root: str) -> DataFrame:
    return completion_rate_by_state(_snapshot(spark, root))


def run_occupation_variants(spark, root: str) -> DataFrame:
    return occupation_variants(_snapshot(spark, root))


def run_approx_distinct_apprentices_by_state(spark, root: str) -> DataFrame:
    return approx_distinct_apprentices_by_state(_snapshot(spark, root))


def run_table_shape(spark, root: str) -> DataFrame:
    from ledgerlark.operators.quality import table_shape
    return table_shape(_snapshot(spark, root))


def run_snapshot_preview(spark, root: str, n: int = 6) -> DataFrame:
    from ledgerlark.operators.quality import preview
    return preview(_snapshot(spark, root), n)


def run_snapshot_duplicates(spark, root: str) -> DataFrame:
    from ledgerlark.operators.quality import exact_duplicates
    return exact_duplicates(_snapshot(spark, root))


def run_apprentice_status_history(spark, root: str) -> DataFrame:
    return apprentice_status_history(_snapshot(spark, root))


def run_cohort_outcomes(spark, root: str) -> DataFrame:
    return cohort_outcomes(_snapshot(spark, root))
