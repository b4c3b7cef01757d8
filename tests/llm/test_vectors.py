"""Vector codes against plain Lloyd rounds over all pairs of parts and entries."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlark.llm import vector_codes
from tests.llm.helpers import by_text

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"


def _plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(c[p], book)[1], []).append(c[p])
            books[p] = [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    of_label = {}
    for (_, _, label), error in zip(kept, errors):
        of_label[label] = of_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for _, e in f), error, of_label[label], digest) for (i, _, label), f, error in zip(kept, found, errors)]


def _made_up(count, size=16):
    rnd = random.Random(5)
    centres = [[rnd.uniform(-1, 1) for _ in range(size)] for _ in range(9)]
    rows = [(i, [float(np.float32(c + rnd.gauss(0, 0.05))) for c in rnd.choice(centres)], rnd.choice([None, 1, 2, 3])) for i in range(count)]
    # A third of the rows are one vector; others are null, hold a null or are not finite; rows and ids repeat.
    same = rows[0][1]
    return (rows + [(count + i, same, 7) for i in range(count // 2)]
            + [(9001, None, 1), (9002, [], 1), (9003, same[:-1] + [None], 1), (9004, same[:-1] + [float("nan")], 1), (9005, [float("-inf")] + same[1:], 1)]
            + [rows[3], rows[3], (3, rows[4][1], 2), (None, rows[5][1], None)])


def test_codes_equal_plain_rounds(spark):
    for count in (900, 6):
        rows = _made_up(count)
        table = spark.createDataFrame(rows, EMBEDDINGS).repartition(5).withColumns({"_label": F.lit("x"), "code": F.lit(1), "_salt": F.lit(2)})
        assert by_text(map(tuple, vector_codes.compress_vectors(table).collect())) == by_text(_plain_codes(rows))


def test_no_usable_vector_gives_no_rows(spark):
    table = spark.createDataFrame([(1, None, 1), (2, [None], 1)], EMBEDDINGS)
    full = vector_codes.compress_vectors(spark.createDataFrame(_made_up(6), EMBEDDINGS))
    empty = vector_codes.compress_vectors(table)
    assert empty.count() == 0 and empty.dtypes == full.dtypes


def test_whole_nodes_are_assigned_by_their_sums():
    # Two far clusters: the tree settles all points without comparing any of them.
    points = np.concatenate([np.arange(64).reshape(-1, 2), np.arange(64).reshape(-1, 2) + 10_000])
    tree = vector_codes.read_trees(vector_codes.grow_trees(points, 1), 1, 2)[0]
    blind = vector_codes.PointTree(np.zeros_like(tree.points), tree.rows, tree.low, tree.high, tree.total)
    codes, sums, counts = blind.assign(vector_codes.EntryTree(np.array([[10_000, 10_000], [0, 0]])))
    assert counts.tolist() == [32, 32] and sums.tolist() == [points[32:].sum(axis=0).tolist(), points[:32].sum(axis=0).tolist()]
    assert set(tree.rows[codes == 1]) == set(range(32))
