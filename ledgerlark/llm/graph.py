"""Joins on keys that a large share of the rows may hold, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.staging import store

SALTS = 8


def merge_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two tables that grow with the corpus by sorting both, so that no side is gathered on the driver."""
    return left.join(right.hint("merge"), keys, how)


def salted_join(many: DataFrame, few: DataFrame, keys: list[str], how: str = "inner", salts: int = SALTS, merge: bool = True) -> DataFrame:
    """Join `many`, where one key may fill a third of the rows, with the thin table `few`.

    Rows of `few` are repeated under every salt, so a frequent key of `many` is spread over that
    many tasks. `how` is inner or left. Without `merge`, Spark may broadcast `few` while it is small.
    """
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(salts)).cast("int"))
    repeated = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    keys = [*keys, "_salt"]
    return (merge_join(salted, repeated, keys, how) if merge else salted.join(repeated, keys, how)).drop("_salt")


def join_wide(pairs: DataFrame, wide: DataFrame, key: str, rows_per_copy: int = 500) -> DataFrame:
    """Join thin `pairs` with `wide`, which has one large row per `key`.

    A row of `wide` is copied once for every `rows_per_copy` pairs that need it, so a frequent key is
    spread over tasks and a rare one is sent once.
    """
    wanted = pairs.groupBy(key).agg(F.floor(F.count(F.lit(1)) / rows_per_copy).cast("int").alias("_last"))
    placed = salted_join(pairs, wanted, [key]).withColumn("_copy", F.pmod(F.xxhash64(*pairs.columns), F.col("_last") + 1).cast("int")).drop("_last")
    copies = merge_join(wide, wanted, [key]).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_last")))).drop("_last")
    return merge_join(placed, copies, [key, "_copy"]).drop("_copy")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph of `edges` (columns a and b): node, component.

    The component is the smallest node in it. Each pass links every node's larger neighbours, then
    its smaller ones, to the smallest node it sees (the large-star and small-star steps), until
    nothing changes. The number of passes grows with the logarithm of the longest chain.
    """
    # A count and checksum of the pairs tell whether a pass changed them.
    state = {"rows": F.count(F.lit(1)), "digest": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
    stored = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links", **state)
    before = None
    while stored.measured != before and stored.measured["rows"]:
        before, pairs = stored.measured, stored.frame
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = store(salted_join(both.where("b > a"), least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "large-star")
        least = large.frame.groupBy("a").agg(F.min("b").alias("least"))
        small = (salted_join(large.frame, least, ["a"]).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.withColumnRenamed("least", "b")).distinct())
        previous, stored = stored, store(small, "small-star", **state)
        previous.remove()
        large.remove()
    pairs = stored.frame
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

