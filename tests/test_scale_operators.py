"""Operators that keep large or skewed inputs spread over tasks give the plain answers."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlark.operators.joins import hot_key_rows, join_keyed
from ledgerlark.operators.ranking import with_position
from ledgerlark.plans.sales import load_sales_tables, order_total_window, sales_detail
from tests.oracle import rows_of


def _facts_and_keyed(spark):
    # One very hot key (k=1), a few warm ones, a key with no keyed row, a NULL key and repeated rows.
    facts = [(1, i) for i in range(60)] + [(2, 1), (2, 1), (3, 7), (4, 8), (None, 9)] \
        + [(5, i) for i in range(12)]
    keyed = [(1, "one"), (2, "two"), (3, None), (5, "five"), (6, "six")]
    f = spark.createDataFrame(facts, "k bigint, v int")
    k = spark.createDataFrame(keyed, "k bigint, label string")
    counts = f.groupBy("k").agg(F.count("*").alias("n"))
    return f, k, counts


def test_join_keyed_equals_plain_join(spark):
    f, k, counts = _facts_and_keyed(spark)
    expected = rows_of(f.join(k, "k", "inner").collect())
    for hot_rows in (0, 1, 10, 20, 1000):
        hot = hot_key_rows(counts, "n", hot_rows)
        assert rows_of(join_keyed(f, k, "k", hot).collect()) == expected
        hot_k = k.join(hot.select("k"), "k", "inner")
        assert rows_of(join_keyed(f, k, "k", hot, hot_k).collect()) == expected


def test_every_key_above_the_threshold_is_hot(spark):
    _, _, counts = _facts_and_keyed(spark)
    assert {r.k for r in hot_key_rows(counts, "n", 1).collect()} == {1, 2, 5}
    assert hot_key_rows(counts, "n", 100).count() == 0


def test_sales_detail_same_with_any_split(spark, tiny_root):
    t = load_sales_tables(spark, tiny_root)
    plain = rows_of(sales_detail(t).collect())
    assert rows_of(sales_detail(t, hot_rows=0).collect()) == plain
    assert rows_of(sales_detail(t, hot_rows=3).collect()) == plain
    window = rows_of(order_total_window(t).collect())
    assert rows_of(order_total_window(t, hot_rows=2).collect()) == window


def test_positions_follow_the_order(spark):
    rnd = random.Random(7)
    rows = [(f"k{rnd.randrange(40)}" if rnd.random() > 0.1 else None, rnd.randrange(5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "key string, n int").groupBy("key", "n").count()
    got = with_position(df, [F.desc("count"), F.asc_nulls_last("key"), F.asc("n")])
    assert got.columns == ["key", "n", "count", "position"]
    ordered = sorted(df.collect(), key=lambda r: (-r["count"], r.key is None, r.key or "", r.n))
    by_position = sorted(got.collect(), key=lambda r: r.position)
    assert [r.position for r in by_position] == list(range(1, len(ordered) + 1))
    assert [(r.key, r.n) for r in by_position] == [(r.key, r.n) for r in ordered]


def test_positions_restart_within_groups(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "z"), ("a", "y"), ("b", "q"), ("c", "m"), ("c", "l")],
                               "g string, v string")
    got = {(r.g, r.v): r.position for r in with_position(df, [F.asc("v")], within=["g"]).collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 2, ("a", "z"): 3, ("b", "q"): 1, ("c", "l"): 1, ("c", "m"): 2}


@pytest.mark.parametrize("groups", [9_000, 200_000, 400_000])
def test_positions_stay_right_with_many_groups_and_other_columns(spark, groups):
    df = spark.range(groups).select(F.md5(F.col("id").cast("string")).alias("key"), (F.col("id") * 7 % 1000).alias("n"))
    got = with_position(df.groupBy("key").agg(F.sum("n").alias("n")), [F.asc("key")])
    wrong = got.alias("a").join(got.alias("b"), F.col("a.position") + 1 == F.col("b.position")).where("a.key >= b.key")
    assert got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (1, groups, groups)
    assert wrong.count() == 0
