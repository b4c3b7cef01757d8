"""What makes apprentices complete rather than cancel."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.session import ensure_checkpoint_dir
from ledgerlark.sources.snapshot import read_pinned_table

TRAITS = ["occupation", "industry", "state", "sex", "race", "age"]

# The fit minimises the mean log loss plus this times the sum of the squared coefficients.
PENALTY = 0.0005

DRIVERS_DDL = "trait string, value string, odds_ratio double, n_apprentices bigint, n_completed bigint"


def latest_traits(snapshot: DataFrame, columns: list[str]) -> DataFrame:
    """Per apprentice_number: each column's smallest non-NULL value among the rows of the latest fiscal year.

    Apprentices without any fiscal year take all their rows. Each value is one `min` that merges across tasks.
    """
    age = F.datediff(F.lit("2999-12-31").cast("date"), F.col("fiscal_year"))

    def latest(column: str) -> Column:
        return F.min(F.struct(age.isNull(), age, F.col(column).isNull(), F.col(column).alias("value")))["value"].alias(column)

    return snapshot.where(F.col("apprentice_number").isNotNull()).groupBy("apprentice_number").agg(*map(latest, columns))


def completion_drivers(snapshot: DataFrame, traits: list[str] = TRAITS, penalty: float = PENALTY) -> DataFrame:
    """Per trait and value: how it multiplies the odds of completing, with the other traits held equal.

    A logistic regression over all apprentices who completed (CO) or cancelled (CA), NULL being a value like any other.
    They are first counted per combination of traits, so the passes of the fit read counts, not people.
    Without both outcomes there is nothing to compare and the result is empty.
    """
    spark = snapshot.sparkSession
    ensure_checkpoint_dir(spark)
    status = F.col("apprentice_status_code")
    # The sign in front tells NULL from every text, the empty one included.
    keys = [F.coalesce(F.concat(F.lit("="), F.col(trait)), F.lit("-")).alias(trait) for trait in traits]
    groups = (latest_traits(snapshot, ["apprentice_status_code", *traits]).where(status.isin("CO", "CA"))
              .groupBy(*keys, F.when(status == "CO", 1.0).otherwise(0.0).alias("completed"))
              .agg(F.count(F.lit(1)).alias("people")).checkpoint())
    if groups.select("completed").distinct().count() < 2:
        return spark.createDataFrame([], DRIVERS_DDL)

    numbers, flags = [f"{trait}_number" for trait in traits], [f"{trait}_flags" for trait in traits]
    fitted = Pipeline(stages=[
        StringIndexer(inputCols=traits, outputCols=numbers, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features"),
        # Spark halves the squared coefficients, hence twice the penalty.
        LogisticRegression(labelCol="completed", weightCol="people", regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000),
    ]).fit(groups)
    known = [(trait, key) for trait, labels in zip(traits, fitted.stages[0].labelsArray, strict=True) for key in labels]
    odds = [(*one, math.exp(c)) for one, c in zip(known, fitted.stages[-1].coefficients.toArray().tolist(), strict=True)]

    pairs = F.explode(F.array(*(F.struct(F.lit(trait).alias("trait"), F.col(trait).alias("key")) for trait in traits)))
    counts = (groups.select(pairs.alias("_pair"), "completed", "people").groupBy("_pair.trait", "_pair.key")
              .agg(F.sum("people").alias("n_apprentices"), F.sum(F.when(F.col("completed") == 1, F.col("people")).otherwise(0)).alias("n_completed")))
    value = F.when(F.col("key") != "-", F.substring("key", 2, 2**31 - 1))
    return (counts.join(spark.createDataFrame(odds, "trait string, key string, odds_ratio double"), ["trait", "key"])
            .select("trait", value.alias("value"), "odds_ratio", "n_apprentices", "n_completed"))


def run_completion_drivers(spark: SparkSession, root: str) -> DataFrame:
    return completion_drivers(read_pinned_table(spark, root))
