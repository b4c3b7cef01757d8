"""Drops texts that fail plain rules, and texts whose rule statistics are unlike those of ordinary documents.

The rules count words, symbols, repeated lines and repeated phrases. An isolation forest then cuts the range of each
statistic at random: a document that few cuts set apart from all others is an anomaly. How short a path counts as one is
calibrated from labelled documents, for each statistic by itself, so that harmless variety in one hides nothing in another.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.staging import stage, store
from ledgerlark.llm.words import NOT_SPACE, find_words, text_bytes, text_slices
from ledgerlark.tables import read_table

LEAST_WORDS = 20
# A text fails when more than this percentage of its words lies in repeated windows of eight words.
MOST_REPEATED = 30
WINDOW = 8

# Every labelled document is dealt to at least one of the trees, and to several when a tree would have fewer rows than this.
TREES = 100
TREE_ROWS = 256
TREE_DEPTH = 8

# Of the good labelled documents, a threshold may cost this share, and it must catch this many times that share of the bad ones.
LOST_SHARE = 0.002
LEAST_GAIN = 10

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Further counts that only the forest uses.
MORE_COUNTS = ("n_lines", "n_capitals", "n_digits", "n_marks")

_NO_NEWLINE = np.ones(256, dtype=bool)
_NO_NEWLINE[0x0A] = False


def _kind(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(characters)] = 1
    return table


_SYMBOLS, _MARKS = _kind(b"#*$%&|<>"), _kind(b"!?\"'()[]{}:;=+/\\@^_`~")
_CAPITALS, _DIGITS = _kind(bytes(range(0x41, 0x5B))), _kind(bytes(range(0x30, 0x3A)))
# A code point starts at every byte that does not continue one.
_WORD_CHARS = (NOT_SPACE & ~((np.arange(256) >= 0x80) & (np.arange(256) < 0xC0))).astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for hashes that occur again in the same text, and for those that have an equal one before them."""
    order = np.lexsort((hashes, owner))
    again = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    repeated, later = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    later[order[1:][again]] = True
    repeated[order[1:][again]] = repeated[order[:-1][again]] = True
    return repeated, later


def count_rules(texts: pa.Array) -> np.ndarray:
    """A row of COUNTS and MORE_COUNTS for each whole text; a null text counts as empty."""
    data, offsets = text_bytes(texts)
    parts = [np.zeros((0, len(COUNTS + MORE_COUNTS)), dtype=np.int64)]
    for low, high in text_slices(offsets):
        run, bounds, rows = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], np.arange(high - low)
        words, lines = (replace(find_words(data, offsets[low:high + 1], kind), data=run) for kind in (NOT_SPACE, _NO_NEWLINE))
        n_words = words.counts()

        grams, at = words.gram_hashes(words.hashes(), WINDOW)
        at = at[_repeats(np.repeat(rows, n_words)[at], grams)[0]]
        covers = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(covers, at, 1)
        np.add.at(covers, at + WINDOW, -1)

        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        owner = np.repeat(rows, lines.counts())[filled]
        later = _repeats(owner, lines.hashes()[filled])[1]
        parts.append(np.column_stack([
            n_words, _sums(_WORD_CHARS[run], bounds), _sums(_SYMBOLS[run], bounds), np.bincount(owner[later], minlength=high - low),
            _sums(np.cumsum(covers)[:-1] > 0, words.first), np.bincount(owner, minlength=high - low),
            _sums(_CAPITALS[run], bounds), _sums(_DIGITS[run], bounds), _sums(_MARKS[run], bounds)]))
    return np.concatenate(parts)


def count_documents(documents: DataFrame) -> DataFrame:
    """doc_id and all counts of every document."""
    names = COUNTS + MORE_COUNTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in count_rules(batch.column(1)).T)], ["doc_id", *names])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("string")).mapInArrow(count, f"doc_id {id_type}, " + ", ".join(f"{name} bigint" for name in names)))


STATISTICS = ("words", "word_length", "symbols", "repeated_lines", "repeated_phrases", "capitals", "digits", "marks")


def rule_statistics(counts: np.ndarray) -> np.ndarray:
    """A column per statistic: the counts as shares of the words, lines or characters, so that length matters little."""
    words, chars, symbols, dup_lines, repeated, lines, capitals, digits, marks = counts.T.astype(np.float64)
    n_words, n_chars, n_lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack([np.log1p(words), chars / n_words, np.sqrt(symbols / n_chars), dup_lines / n_lines, repeated / n_words,
                            np.sqrt(capitals / n_chars), np.sqrt(digits / n_chars), np.sqrt(marks / n_chars)])


def fails_base_rules(counts: np.ndarray) -> np.ndarray:
    """Texts of few words, and texts that mostly repeat themselves."""
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


def _expected_path(rows: int) -> float:
    """The average path length of a search tree over so many rows: what an undivided leaf still stands for."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def _cut(values: np.ndarray, level: int, random: np.random.Generator) -> list[tuple[float, float]]:
    """Cut sorted values at random until they are apart: the upper end and the path length of each leaf, in order."""
    if level == TREE_DEPTH or len(values) < 2 or values[0] == values[-1]:
        return [(np.inf, level + _expected_path(len(values)))]
    place = random.uniform(values[0], values[-1])
    below = np.searchsorted(values, place, side="right")
    left, right = _cut(values[:below], level + 1, random), _cut(values[below:], level + 1, random)
    return [*left[:-1], (place, left[-1][1]), *right]


@dataclass(frozen=True)
class IsolationForest:
    """Random trees over one statistic, averaged: the path length, as a share of the expected one, changes at every one of `cuts`."""

    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, trees: int = TREES, seed: int = 11) -> IsolationForest:
        """Trees that each cut all the values."""
        random, values = np.random.default_rng(seed), np.sort(values)
        grown = [np.array(_cut(values, 0, random)).T for _ in range(trees)]
        return cls.average([cls(cuts[:-1], paths / max(_expected_path(len(values)), 1.0)) for cuts, paths in grown])

    @classmethod
    def average(cls, forests: Sequence[IsolationForest]) -> IsolationForest:
        cuts, steps = (np.concatenate(parts) for parts in zip(*((forest.cuts, np.diff(forest.paths)) for forest in forests), strict=True))
        order = np.argsort(cuts, kind="stable")
        first = sum(forest.paths[0] for forest in forests)
        return cls(cuts[order], np.concatenate([[first], first + np.cumsum(steps[order])]) / len(forests))

    def leaf(self, values: np.ndarray) -> np.ndarray:
        """Between which two cuts each value lies."""
        return np.searchsorted(self.cuts, values)

    def leaf_scores(self) -> np.ndarray:
        """How anomalous the values of each leaf are: 0 to 1, near 1 for those that few cuts set apart."""
        return 2 ** -self.paths

    def score(self, values: np.ndarray) -> np.ndarray:
        return self.leaf_scores()[self.leaf(values)]


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([np.asarray(batch.column(name)) for name in COUNTS + MORE_COUNTS])


def grow_forests(labelled: DataFrame, rows: int) -> list[IsolationForest]:
    """A forest over each statistic of all `rows` labelled documents, which are dealt to the trees at random."""
    copies = min(TREES, -(-TREES * TREE_ROWS // rows))
    draws = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.struct(F.xxhash64("draw", tree).alias("at"), tree.alias("tree")))
    dealt = labelled.select(*COUNTS, *MORE_COUNTS, F.explode(F.slice(F.array_sort(draws), 1, copies)["tree"]).alias("tree"))

    def grow(key: tuple[pa.Scalar, ...], documents: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        grown = [IsolationForest.grow(values, 1, tree) for values in rule_statistics(_matrix(documents)).T]
        return pa.table({"statistic": pa.array(range(len(grown)), pa.int32()), "tree": pa.array([tree] * len(grown), pa.int32()),
                         "cuts": [forest.cuts for forest in grown], "paths": [forest.paths for forest in grown]})

    trees = dealt.groupBy("tree").applyInArrow(grow, "statistic int, tree int, cuts array<double>, paths array<double>").toArrow()
    found = [[] for _ in STATISTICS]
    for row in trees.sort_by([("statistic", "ascending"), ("tree", "ascending")]).to_pylist():
        found[row["statistic"]].append(IsolationForest(np.array(row["cuts"], dtype=np.float64), np.array(row["paths"])))
    return [IsolationForest.average(forests) for forests in found]


def count_leaves(labelled: DataFrame, forests: Sequence[IsolationForest]) -> list[np.ndarray]:
    """For each forest, how many of the labelled documents that pass the base rules lie in each leaf: a row of bad ones, a row of good ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(2 * len(forest.paths), dtype=np.int64) for forest in forests]
        for batch in batches:
            counts, good = _matrix(batch), batch.column("good").to_numpy(zero_copy_only=False)
            passing = ~fails_base_rules(counts)
            for total, forest, values in zip(seen, forests, rule_statistics(counts[passing]).T, strict=True):
                total += np.bincount(forest.leaf(values) + len(forest.paths) * good[passing], minlength=len(total))
        for statistic, total in enumerate(seen):
            leaves = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaves), statistic, dtype=np.int32)), pa.array(leaves), pa.array(total[leaves])], ["statistic", "leaf", "n"])

    sums = labelled.select(*COUNTS, *MORE_COUNTS, "good").mapInArrow(count, "statistic int, leaf bigint, n bigint").groupBy("statistic", "leaf").agg(F.sum("n").alias("n")).toArrow()
    statistic, leaf, n = (column.to_numpy() for column in sums.columns)
    found = [np.zeros(2 * len(forest.paths), dtype=np.int64) for forest in forests]
    for k, total in enumerate(found):
        total[leaf[statistic == k]] = n[statistic == k]
    return [total.reshape(2, -1) for total in found]


@dataclass(frozen=True)
class AnomalyRules:
    """The calibrated forests: a text is unusual in a statistic when its score there exceeds the threshold."""

    forests: tuple[tuple[str, IsolationForest, float], ...]

    @classmethod
    def fit(cls, labelled: DataFrame) -> AnomalyRules:
        """Grow a forest over each statistic of labelled texts, and keep those that tell bad texts from good ones.

        `labelled` has the counts, `good`, and a random `draw` for each text. Forests and thresholds rest on all of them: only the cuts,
        and the number of texts between two cuts, come to the driver.
        """
        known = store(labelled, "labelled-counts", rows=F.count(F.lit(1)), good=F.count_if("good"))
        if known.measured["good"] in (0, known.measured["rows"]):
            return cls(())
        forests, found = grow_forests(known.frame, known.measured["rows"]), []
        for name, forest, (bad, good) in zip(STATISTICS, forests, count_leaves(known.frame, forests), strict=True):
            if not good.any():
                continue
            scores = forest.leaf_scores()
            order = np.argsort(scores)
            place = int(np.ceil((good.sum() - 1) * (1 - LOST_SHARE)))
            threshold = scores[order][np.searchsorted(np.cumsum(good[order]), place, side="right")]
            if bad[scores > threshold].sum() > LEAST_GAIN * LOST_SHARE * bad.sum():
                found.append((name, forest, float(threshold)))
        return cls(tuple(found))

    def unusual(self, counts: np.ndarray) -> np.ndarray:
        """A column of flags for each forest."""
        statistics = dict(zip(STATISTICS, rule_statistics(counts).T, strict=True))
        return np.column_stack([np.zeros((len(counts), 0), dtype=bool), *(forest.score(statistics[name]) > threshold for name, forest, threshold in self.forests)])


def judge_documents(documents: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Per document: doc_id, the rule counts, base_failed, kept, and the statistics in which it is unusual.

    A text of fewer than 20 words, or with more than 30 % of them in repeated phrases, fails the base rules; a null text has no
    words. Any other is kept unless it is unusual. The forests learn from all labelled documents; without both
    good and bad labels there is nothing to calibrate, and the base rules alone decide. Repeated ids are judged row by row.
    """
    names = COUNTS + MORE_COUNTS
    counted = stage(count_documents(documents), "rule-counts")
    known = labels.where(F.col(label).isNotNull()).select("doc_id", (F.col(label) == 1).alias("good"))
    rules = AnomalyRules.fit(counted.join(known, "doc_id").select(*names, "good", F.xxhash64("doc_id", *names).alias("draw")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _matrix(batch)
            failed, unusual = fails_base_rules(counts), rules.unusual(counts)
            reasons = [",".join(name for (name, _, _), flag in zip(rules.forests, flags) if flag) for flags in unusual.tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:1 + len(COUNTS)], pa.array(failed), pa.array(~failed & ~unusual.any(axis=1)), pa.array(reasons, pa.string())],
                                             ["doc_id", *COUNTS, "base_failed", "kept", "unusual"])

    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.select("doc_id", *names).mapInArrow(
        judge, f"doc_id {id_type}, " + ", ".join(f"{name} bigint" for name in COUNTS) + ", base_failed boolean, kept boolean, unusual string")


def run_anomaly_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdicts of all documents, calibrated from the labels table."""
    return judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
