"""Counts that can be published, because every row stands for enough people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.dates import extract_year
from ledgerlark.session import ensure_checkpoint_dir
from ledgerlark.sources.snapshot import read_pinned_table

# From the coarsest trait to the finest; the last ones are withheld first.
TRAITS = ["year", "state", "occupation", "sex", "age", "race"]
LEAST_PEOPLE = 10


def public_counts(snapshot: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """Apprentices and records per group of TRAITS, each group with at least `least` distinct apprentices.

    Groups that are too small are counted again with one trait less (race first, then age, sex, occupation and state), and
    n_withheld tells how many are left out. What stays too small by year alone is not published. Rows are reduced to one per
    apprentice and traits first, and each step stores what is left for the next.
    """
    ensure_checkpoint_dir(snapshot.sparkSession)
    rows = (snapshot.where(F.col("apprentice_number").isNotNull()).withColumn("year", extract_year("fiscal_year").cast("int"))
            .groupBy("apprentice_number", *TRAITS).agg(F.count(F.lit(1)).alias("records")))
    published = None
    for withheld in range(len(TRAITS)):
        kept = TRAITS[:len(TRAITS) - withheld]
        rows = rows.groupBy("apprentice_number", *kept).agg(F.sum("records").alias("records")).checkpoint()
        groups = rows.groupBy(*kept).agg(F.count(F.lit(1)).alias("n_apprentices"), F.sum("records").alias("n_records"))
        enough = groups.where(F.col("n_apprentices") >= least)
        found = enough.select(F.lit(withheld).alias("n_withheld"), *(F.col(t) if t in kept else F.lit(None).cast(kind).alias(t)
                                                                     for t, kind in trait_types(snapshot)), "n_apprentices", "n_records")
        published = found if published is None else published.unionByName(found)
        # A struct of the traits compares NULL as a value like any other.
        done = enough.select(F.struct(*kept).alias("_group"))
        rows = rows.withColumn("_group", F.struct(*kept)).join(done, "_group", "left_anti").drop("_group")
    return published


def trait_types(snapshot: DataFrame) -> list[tuple[str, str]]:
    """TRAITS with their types."""
    return [(trait, "int" if trait == "year" else snapshot.schema[trait].dataType.simpleString()) for trait in TRAITS]


def run_public_apprentice_counts(spark: SparkSession, root: str) -> DataFrame:
    return public_counts(read_pinned_table(spark, root))
