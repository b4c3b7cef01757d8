"""Compresses vectors to a few bytes each: one small codebook per part of the vector, fitted by dual-tree Lloyd rounds.

The vectors are stored once in blocks, each with a tree over every part of its vectors: a node is a run of nearby
points with their bounding box and sum. In each round the nodes meet a second tree over the codebook's entries.
Bounds on the distance between two boxes rule out entries that are too far for a whole node. A node with one entry left
is assigned at once, by its stored sum; the points of leaves that stay uncertain are compared one by one.
All arithmetic is on integers, so the result does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.graph import salted_join
from ledgerlark.llm.staging import stage, store
from ledgerlark.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# A block holds about this many components, and a leaf of its trees this many points.
BLOCK_COMPONENTS = 1 << 19
LEAF_POINTS = 16

# Scaled components below this keep all distances and sums exact in 64 bits.
LARGEST = 1 << 28

_TREE_COLUMNS = {"points": np.int32, "rows": np.int32, "low": np.int32, "high": np.int32, "total": np.int64}


def run_starts(points: int, level: int) -> np.ndarray:
    """Where the 2**level nodes of a tree level start among the arranged points, and the end of the last one."""
    return points * np.arange((1 << level) + 1) >> level


def arrange(points: np.ndarray) -> np.ndarray:
    """An order of the points in which every tree node is a run: nodes are halved at the median of their widest side."""
    order = np.arange(len(points))
    for level in range(_depth(len(points))):
        starts = run_starts(len(points), level)
        own = points[order]
        width = np.maximum.reduceat(own, starts[:-1]) - np.minimum.reduceat(own, starts[:-1])
        node = np.repeat(np.arange(1 << level), np.diff(starts))
        order = order[np.lexsort((own[np.arange(len(own)), width.argmax(axis=1)[node]], node))]
    return order


def _depth(points: int) -> int:
    return max(0, (points // LEAF_POINTS).bit_length() - 1)


def _expand(starts: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of `nodes`, and how many each has."""
    sizes = starts[nodes + 1] - starts[nodes]
    return np.repeat(starts[nodes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


class EntryTree:
    """A codebook in an order that puts near entries together, with the boxes of its groups and of single entries."""

    def __init__(self, book: np.ndarray):
        self.book = book
        self.order = self._halve(np.arange(len(book)))
        own = book[self.order]
        sizes = [size for size in (4, 1) if len(book) % size == 0]
        self.levels = [(own.reshape(-1, size, own.shape[1]).min(axis=1), own.reshape(-1, size, own.shape[1]).max(axis=1), size) for size in sizes]

    def _halve(self, entries: np.ndarray) -> np.ndarray:
        if len(entries) < 2:
            return entries
        own = self.book[entries]
        entries = entries[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
        return np.concatenate([self._halve(entries[:len(entries) // 2]), self._halve(entries[len(entries) // 2:])])

    def narrow(self, low: np.ndarray, high: np.ndarray, possible: np.ndarray) -> np.ndarray:
        """The `possible` entries (a flag each, in tree order) that may be nearest to some point of the boxes `low` to `high`."""
        low, high = low[:, None], high[:, None]
        for entry_low, entry_high, size in self.levels:
            gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
            reach = np.maximum(entry_high - low, high - entry_low)
            near, far = (gap * gap).sum(axis=2), (reach * reach).sum(axis=2)
            possible = possible & np.repeat(near <= far.min(axis=1, keepdims=True), size, axis=1)
        return possible


@dataclass(frozen=True)
class PointTree:
    """One part of a block's vectors: arranged points, the block rows they come from, and the boxes and sums of the leaves."""

    points: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    def assign(self, entries: EntryTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point (ties to the lower index), and the sum and number of points of every entry."""
        book, count = entries.book, len(self.points)
        levels = [(self.low, self.high, self.total)]
        while len(levels[0][0]) > 1:
            low, high, total = levels[0]
            levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]))
        codes, sums, counts = np.zeros(count, dtype=np.int64), np.zeros_like(book), np.zeros(len(book), dtype=np.int64)
        nodes, possible = np.zeros(1, dtype=np.int64), np.ones((1, len(book)), dtype=bool)
        for level, (low, high, total) in enumerate(levels):
            if level:
                nodes, possible = (2 * nodes[:, None] + np.arange(2)).ravel(), np.repeat(possible, 2, axis=0)
            possible = entries.narrow(low[nodes], high[nodes], possible)
            settled = possible.sum(axis=1) == 1
            whole, own = nodes[settled], entries.order[possible[settled].argmax(axis=1)]
            points, sizes = _expand(run_starts(count, level), whole)
            codes[points] = np.repeat(own, sizes)
            np.add.at(sums, own, total[whole])
            np.add.at(counts, own, sizes)
            nodes, possible = nodes[~settled], possible[~settled]
        points, sizes = _expand(run_starts(count, len(levels) - 1), nodes)
        possible = np.repeat(possible, sizes, axis=0)
        least = np.full(len(points), np.iinfo(np.int64).max)
        for entry, place in enumerate(np.argsort(entries.order)):
            at = np.flatnonzero(possible[:, place])
            distance = np.square(self.points[points[at]] - book[entry]).sum(axis=1)
            nearer = distance < least[at]
            least[at[nearer]] = distance[nearer]
            codes[points[at[nearer]]] = entry
        np.add.at(sums, codes[points], self.points[points])
        np.add.at(counts, codes[points], 1)
        return codes, sums, counts


def grow_trees(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    """The trees over all parts of a block of integer vectors, as the bytes of one stored row."""
    found = {name: [] for name in _TREE_COLUMNS}
    for points in np.split(vectors, parts, axis=1):
        rows = arrange(points)
        own, starts = points[rows], run_starts(len(points), _depth(len(points)))[:-1]
        values = (own, rows, np.minimum.reduceat(own, starts), np.maximum.reduceat(own, starts), np.add.reduceat(own, starts))
        for name, value in zip(found, values, strict=True):
            found[name].append(value.astype(_TREE_COLUMNS[name]))
    return {name: np.stack(values).tobytes() for name, values in found.items()}


def read_trees(row: dict, parts: int, width: int) -> list[PointTree]:
    """The trees that `grow_trees` stored; each part has `width` components."""
    arrays = {name: np.frombuffer(row[name], dtype=kind).astype(np.int64) for name, kind in _TREE_COLUMNS.items()}
    shaped = {name: a.reshape(parts, -1) if name == "rows" else a.reshape(parts, -1, width) for name, a in arrays.items()}
    return [PointTree(**{name: a[part] for name, a in shaped.items()}) for part in range(parts)]


def scale_vectors(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of integers: every component times SCALE, rounded down."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) != size * len(vectors):
        raise ValueError(f"all vectors need {size} components")
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return values.astype(np.int64).reshape(-1, size)


def store_blocks(usable: DataFrame, size: int, parts: int) -> DataFrame:
    """A row per block of vectors: their ids and labels, and the trees over their parts."""
    block_rows = max(1, BLOCK_COMPONENTS // size)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), block_rows):
                part = batch.slice(first, block_rows)
                trees = grow_trees(scale_vectors(part.column(2), size), parts)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(i)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([value], pa.binary()) for value in trees.values())], ["ids", "labels", *trees])

    kinds = [usable.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    return stage(usable.mapInArrow(plant, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, " + ", ".join(f"{name} binary" for name in _TREE_COLUMNS)), "vector-trees")


def improve(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One Lloyd round: every entry becomes the mean of the parts nearest to it, rounded down; an unused entry stays.

    Each task adds up its blocks, so one short row per component of the codebooks and task is shuffled.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for part, points in enumerate(read_trees(row, parts, width)):
                    _, total, count = points.assign(trees[part])
                    sums[part] += np.column_stack([total, count])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    added = (blocks.select(*_TREE_COLUMNS).mapInArrow(add_up, "place bigint, total bigint")
             .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    sums = np.zeros(parts * entries * (width + 1), dtype=object)
    for place, total in added.collect():  # as many rows as the codebooks have numbers
        sums[place] = int(total)
    sums = sums.reshape(parts, entries, width + 1)
    return np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books).astype(np.int64)


def encode_blocks(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every vector, by the final codebooks."""
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                ids, labels = (row.column(name).flatten() for name in ("ids", "labels"))
                codes, errors = np.zeros((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for part, points in enumerate(read_trees(row.select(list(_TREE_COLUMNS)).to_pylist()[0], parts, width)):
                    own = points.assign(trees[part])[0]
                    codes[points.rows, part] = own
                    errors[points.rows] += np.square(points.points - books[part][own]).sum(axis=1)
                text = codes.tobytes().hex()
                texts = [text[at:at + 2 * parts] for at in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(texts, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = [blocks.schema[name].dataType.elementType.simpleString() for name in ("ids", "labels")]
    return blocks.mapInArrow(encode, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error bigint")


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Per vector: vec_id, code (the entry of each part in two hex digits), error, label_error and codebooks_sha256.

    error is the squared distance between the scaled integer vector and its decoded form; label_error sums it over all vectors
    of the label, null being one. Null and empty vectors, and those with a null or non-finite component, are left out.
    The others must have equal lengths, divisible by `parts`. Codebooks start from the vectors with the smallest ids
    (null ids last, equal ids by vector); fewer vectors than `entries` make fewer entries, and repeated rows count as often as they occur.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = embeddings.where((F.size("embedding") > 0) & finite).select("vec_id", "label", "embedding")
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow().column(0).combine_chunks()
    if not len(first):
        return usable.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("bigint").alias(c) for c in ("error", "label_error")), F.lit("").alias("codebooks_sha256"))
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    books = np.stack(np.split(scale_vectors(first, size), parts, axis=1))
    blocks = store_blocks(usable, size, parts)
    for _ in range(rounds):
        books = improve(blocks, books)
    coded = stage(encode_blocks(blocks, books).withColumn("_label", F.struct("label")), "vector-codes")
    totals = store(coded.groupBy("_label").agg(F.sum("error").alias("label_error")), "label-errors").frame
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (salted_join(coded, totals, ["_label"], merge=False)
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(read_table(spark, root, "embeddings"))
