"""Scores text quality with a sparse ensemble of readable rules.

Shallow trees are grown over simple statistics of each text. Every path in them is a rule, a conjunction of
bounds. A lasso logistic regression gives most rules no weight, and the rest become one
Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlark.llm.staging import stage
from ledgerlark.llm.words import NOT_SPACE, find_words, text_bytes, text_slices
from ledgerlark.tables import read_table

# The model is fitted on at most this many labelled rows, chosen by a hash of their doc_id.
TRAINING_ROWS = 20_000
TREES = 24
TREE_DEPTH = 3
LASSO = 0.001

# A text whose score is lower is rejected.
LEAST_SCORE = 0.3

STATISTICS = ("log_bytes", "mean_word", "upper_share", "digit_share", "symbol_share", "stop_share", "space_share",
              "line_words", "distinct_words", "top_word", "distinct_pairs", "symbol_words", "short_words")
_STATISTICS_TYPE = StructType([StructField(name, DoubleType()) for name in STATISTICS])


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    for low, high in ranges:
        table[low:high + 1] = 1
    return table


_UPPER, _DIGIT = _bytes_in((0x41, 0x5A)), _bytes_in((0x30, 0x39))
_STOPS, _LINES = _bytes_in((0x2E, 0x2E), (0x2C, 0x2C)), _bytes_in((0x0A, 0x0A))
_SPACE = 1 - NOT_SPACE.astype(np.int64)
_SYMBOL = _bytes_in((0x21, 0x7E)) - _bytes_in((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)) - _STOPS


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """The statistics of each whole text; an empty or null text has zeros."""
    data, offsets = text_bytes(texts)
    parts = []
    for low, high in text_slices(offsets):
        run, bounds = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        words = find_words(data, offsets[low:high + 1], NOT_SPACE)
        lengths = words.ends - words.starts
        hashes = words.hashes()
        pairs, at = words.gram_hashes(hashes, 2)
        pair_bounds = np.searchsorted(at, words.first)
        distinct, top, distinct_pairs = (np.zeros(high - low) for _ in range(3))
        for row in range(high - low):
            own = hashes[words.first[row]:words.first[row + 1]]
            if len(own):
                counts = np.unique(own, return_counts=True)[1]
                distinct[row], top[row] = len(counts), counts.max()
                distinct_pairs[row] = len(np.unique(pairs[pair_bounds[row]:pair_bounds[row + 1]]))
        size, count = np.maximum(np.diff(bounds), 1), np.maximum(words.counts(), 1)
        ends_in_symbol = _SYMBOL[words.data[words.ends - 1]]
        parts.append(np.stack([
            np.log1p(np.diff(bounds)), _sums(lengths, words.first) / count, _sums(_UPPER[run], bounds) / size,
            _sums(_DIGIT[run], bounds) / size, _sums(_SYMBOL[run], bounds) / size, _sums(_STOPS[run], bounds) / size,
            _sums(_SPACE[run], bounds) / size, words.counts() / (_sums(_LINES[run], bounds) + 1), distinct / count, top / count,
            distinct_pairs / np.maximum(count - 1, 1), _sums(ends_in_symbol, words.first) / count,
            _sums((lengths <= 2).astype(np.int64), words.first) / count]))
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0))
    return pa.StructArray.from_arrays([pa.array(row) for row in table], list(STATISTICS))


@F.arrow_udf(_STATISTICS_TYPE)
def text_statistics(texts: pa.Array) -> pa.Array:
    return measure_texts(texts)


Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str, names: tuple[str, ...]) -> list[Rule]:
    """The conjunctions along all paths of a tree, from its text form; every inner node ends one too."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    rules = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.append(tuple(condition for _, condition in path))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept; `score` compiles them into one column."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, statistics: str) -> Column:
    bounds = (F.col(f"{statistics}.{name}") <= value if sign == "<=" else F.col(f"{statistics}.{name}") > value
              for name, sign, value in rule)
    return reduce(lambda a, b: a & b, bounds)


def fold(id_column: str) -> Column:
    """One of five parts of the rows, from the id's checksum; part 0 is held out of training."""
    return F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")) % 5


def fit_rules(measured: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit the ensemble on the rows of `measured` (doc_id, statistics) that have a label, without part 0.

    At most `rows` of them are used. Labels of one kind only give a constant score, and no labels 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & (fold("doc_id") != 0)).select("doc_id", F.col(label).cast("double").alias("label"))
    sample = stage(measured.select("doc_id", "statistics").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
                   .select("label", "statistics.*"), "labelled-statistics")
    share, least, most = sample.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if least is None or least == most:
        share = min(max(0.5 if share is None else share, 0.001), 0.999)
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=TREE_DEPTH, seed=7, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, STATISTICS)})
    packed = sample.select("label", F.struct(*STATISTICS).alias("statistics"))
    flags = packed.select("label", *(_holds(rule, "statistics").cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)))
    rule_vectors = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features").transform(flags)
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(stage(rule_vectors.select("label", "features"), "rule-flags"))
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out (whether its label may not be learnt), score, and predicted quality.

    The score uses nothing but the whole text. A null text scores as an empty one.
    """
    measured = stage(documents.select("doc_id", text_statistics(F.col("text").cast("string")).alias("statistics")), "text-statistics")
    model = fit_rules(measured, labels)
    score = model.score("statistics")
    return (measured.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int")))


def keep_good_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the fitted rules accept, with all their columns. A null text is judged as an empty one.

    Only the labelled texts that the rules learn from are measured twice.
    """
    known = labels.where(F.col("quality").isNotNull() & (fold("doc_id") != 0)).select("doc_id")
    learnt = documents.select("doc_id").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).distinct()
    statistics = text_statistics(F.col("text").cast("string")).alias("statistics")
    sample = stage(documents.join(F.broadcast(learnt), "doc_id", "left_semi").select("doc_id", statistics), "learnt-texts")
    model = fit_rules(sample, labels)
    return documents.select(F.struct("*").alias("document"), statistics).where(model.score("statistics") >= LEAST_SCORE).select("document.*")


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels table."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
