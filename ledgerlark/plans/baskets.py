"""Products that are ordered together, and what to recommend to a customer because of it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.staging import stage, store
from ledgerlark.plans.sales import SalesTables, lines_with_product, load_sales_tables

# The pairs of an order with more products are made in blocks of this many first products, spread over tasks.
BLOCK_PRODUCTS = 64

RECOMMENDED = 5

# Similar products are sent to every part of the customers in pieces of about this many rows (of three numbers).
BROADCAST_ROWS = 1_000_000
# A part of the customers has about this many purchases.
PART_ROWS = 500_000
# A group scores so many customers at a time that their arrays have about this many cells.
ROOM = 2_000_000


def order_products(t: SalesTables) -> DataFrame:
    """Each order of the sales-line report with each product it contains, once."""
    lines = lines_with_product(t).select("sales_order_id", "product_id").distinct()
    return lines.join(t.headers.select("sales_order_id"), "sales_order_id", "left_semi")


def product_pairs(contained: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """A row per order and pair of its products: product_id_a (the smaller) and product_id_b.

    An order of n products has n * (n - 1) / 2 pairs, so a very large one is cut into blocks that several tasks share.
    """
    baskets = contained.groupBy("sales_order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    small = baskets.where(F.size("products").between(2, block)).select("products", F.lit(1).alias("first"))
    starts = F.explode(F.sequence(F.lit(1), F.size("products"), F.lit(block)))
    large = (baskets.where(F.size("products") > block).select("sales_order_id", "products", starts.alias("first"))
             .repartition("sales_order_id", "first").select("products", "first"))
    firsts = small.unionByName(large).select("products", "first", F.posexplode(F.slice("products", F.col("first"), F.lit(block))).alias("at", "product_id_a"))
    later = F.slice("products", F.col("first") + F.col("at") + 1, F.size("products"))
    return firsts.select("product_id_a", F.explode(later).alias("product_id_b"))


def pair_counts(contained: DataFrame) -> DataFrame:
    """Per pair of products that meet: the orders with both (n_orders) and with each (n_orders_a, n_orders_b).

    Counts are partial aggregates, so a product on a large share of all orders costs one short row per task.
    """
    each = contained.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = product_pairs(contained).groupBy("product_id_a", "product_id_b").agg(F.count(F.lit(1)).alias("n_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product_id").alias(f"product_id_{side}"), F.col("n").alias(f"n_orders_{side}")), f"product_id_{side}")
    return pairs.select("product_id_a", "product_id_b", "n_orders", "n_orders_a", "n_orders_b")


def products_bought_together(t: SalesTables) -> DataFrame:
    """The counts of every pair of products, and how much more often than chance they meet (lift)."""
    contained = order_products(t)
    orders = contained.select("sales_order_id").distinct().agg(F.count(F.lit(1))).scalar()
    lift = (F.col("n_orders") * orders).cast("double") / (F.col("n_orders_a") * F.col("n_orders_b")).cast("double")
    return pair_counts(contained).withColumn("lift", lift)


def best_of_part(n: int, room: int = ROOM) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The `n` best products among those of one part of the catalogue, for one part of the customers."""

    def best(bought: pa.Table, similar: pa.Table) -> pa.Table:
        customers = bought["customer_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        who, had = customers.indices.to_numpy(zero_copy_only=False), bought["product_id"].to_numpy()
        order = np.argsort(who, kind="stable")
        who, had = who[order], had[order]
        near = similar.sort_by("product_id")
        products, similarity = near["product_id"].to_numpy(), near["similarity"].to_numpy()
        others, at = np.unique(near["other_id"].to_numpy(), return_inverse=True)
        first = np.searchsorted(products, had)
        lengths = np.searchsorted(products, had, side="right") - first

        # As many customers at a time as have room: one needs a cell for each product and for each similarity that counts.
        bounds = np.searchsorted(who, np.arange(len(customers.dictionary) + 1))
        needs = np.cumsum(np.concatenate([[0], lengths]))[bounds] + len(others) * np.arange(len(bounds))
        found, low = [(np.zeros(0, dtype=np.int64),) * 3], 0
        while len(others) and low < len(bounds) - 1:
            high = max(low + 1, int(np.searchsorted(needs, needs[low] + room, side="right")) - 1)
            rows = slice(bounds[low], bounds[high])
            ends = np.cumsum(lengths[rows])
            picked = np.arange(ends[-1]) + np.repeat(first[rows] - ends + lengths[rows], lengths[rows])
            cells = np.repeat((who[rows] - low) * len(others), lengths[rows]) + at[picked]
            # Sums of whole millionths are far below 2**53, so they are exact.
            scores = np.bincount(cells, similarity[picked], (high - low) * len(others)).reshape(high - low, len(others))
            place = np.minimum(np.searchsorted(others, had[rows]), len(others) - 1)
            owned = others[place] == had[rows]
            scores[who[rows][owned] - low, place[owned]] = 0
            for _ in range(min(n, len(others))):
                top = scores.argmax(axis=1)  # the first, and so the smallest product_id, of equal scores
                score = scores[np.arange(high - low), top]
                left = np.flatnonzero(score)
                found.append((left + low, others[top[left]], score[left].astype(np.int64)))
                scores[left, top[left]] = 0
            low = high
        at_customer, product, score = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"customer_id": customers.dictionary.take(pa.array(at_customer)), "product_id": product, "score": score})

    return best


def recommend(bought: DataFrame, pairs: DataFrame, n: int = RECOMMENDED, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The `n` products that go best with what each customer has bought.

    `bought` has a row per customer_id and product_id, `pairs` is what `pair_counts` returns. Two products are as similar as
    the share of orders with both among those with either, in whole millionths. A product scores the sum of its
    similarities to all that the customer has bought; ties go to the smaller product_id.

    A customer can have a score for nearly every product, far more rows than there are purchases. So customers are dealt into parts,
    and the similar products are sent to each part in pieces of about `broadcast_rows` rows. Where they meet, only the best are kept.
    """
    either = F.col("n_orders_a") + F.col("n_orders_b") - F.col("n_orders")
    similar = pairs.select("product_id_a", "product_id_b", F.expr("n_orders * 1000000L").alias("_both"), either.alias("_either"))
    similar = similar.select("product_id_a", "product_id_b", F.expr("_both div _either").alias("similarity")).where("similarity > 0")
    both_ways = F.explode(F.array(F.struct(F.col("product_id_a").alias("product_id"), F.col("product_id_b").alias("other_id")),
                                  F.struct(F.col("product_id_b").alias("product_id"), F.col("product_id_a").alias("other_id"))))
    similar = store(similar.select(both_ways.alias("_pair"), "similarity").select("_pair.*", "similarity"), "similar-products", rows=F.count(F.lit(1)))
    bought = store(bought, "purchases", rows=F.count(F.lit(1)))

    tasks = bought.frame.sparkSession.sparkContext.defaultParallelism
    customer_parts = max(3 * tasks, -(-bought.measured["rows"] // PART_ROWS))
    product_parts = max(1, -(-similar.measured["rows"] // max(1, broadcast_rows)))

    def part(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    keys = ("customer_part", "product_part")
    customers = bought.frame.select("customer_id", "product_id", part("customer_id", customer_parts).alias(keys[0]), every(product_parts).alias(keys[1]))
    products = similar.frame.select("product_id", "other_id", "similarity", part("other_id", product_parts).alias(keys[1]), every(customer_parts).alias(keys[0]))
    id_type = bought.frame.schema["customer_id"].dataType.simpleString()
    scores = customers.groupBy(*keys).cogroup(products.groupBy(*keys)).applyInArrow(best_of_part(n), f"customer_id {id_type}, product_id bigint, score bigint")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
            .select("customer_id", "position", "product_id", "score"))


def product_recommendations(t: SalesTables) -> DataFrame:
    """Recommendations for every customer with an order in the sales-line report."""
    contained = stage(order_products(t), "order-products")
    bought = contained.join(t.headers.select("sales_order_id", "customer_id"), "sales_order_id").select("customer_id", "product_id").distinct()
    return recommend(bought, pair_counts(contained))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(load_sales_tables(spark, root))


def run_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return product_recommendations(load_sales_tables(spark, root))
