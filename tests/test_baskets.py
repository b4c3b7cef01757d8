"""Pairs of products in one order, with one very large order."""

from collections import Counter
from itertools import combinations

import pyarrow as pa

from ledgerlark.plans.baskets import best_of_part, pair_counts, product_pairs, recommend


def test_pairs_equal_brute_force_with_a_very_large_order(spark):
    # Made-up orders: one of 1,500 products, some around the block size, one of a single product.
    orders = {1: range(1500), 2: range(0, 128, 2), 3: range(65), 4: range(64), 5: [7], 6: [9, 3]}
    contained = spark.createDataFrame([(order, product) for order, products in orders.items() for product in products], "sales_order_id bigint, product_id bigint")
    wanted = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    counted = product_pairs(contained).groupBy("product_id_a", "product_id_b").count()
    got = counted.toArrow().to_pydict()
    assert dict(zip(zip(got["product_id_a"], got["product_id_b"]), got["count"])) == wanted


def test_recommendations_equal_brute_force_with_and_without_a_broadcast(spark):
    # Made-up orders of seven customers, the fifth of whom owns everything and the seventh something nobody else bought.
    orders = {1: (1, [1, 2, 3]), 2: (1, [2, 4]), 3: (2, [1, 2]), 4: (3, [3, 4, 5, 6, 7, 8]), 5: (4, [2, 9]), 6: (5, range(1, 10)), 7: (6, [9]), 8: (7, [50])}
    contained = spark.createDataFrame([(order, product) for order, (_, products) in orders.items() for product in products], "sales_order_id bigint, product_id bigint")
    owned = {}
    for customer, products in orders.values():
        owned.setdefault(customer, set()).update(products)
    bought = spark.createDataFrame([(c, p) for c, products in owned.items() for p in products], "customer_id bigint, product_id bigint")
    holding = {p: {order for order, (_, products) in orders.items() if p in products} for p in {*range(1, 10), 50}}
    wanted = set()
    for customer, products in owned.items():
        scores = {p: sum(1_000_000 * len(holding[p] & holding[q]) // len(holding[p] | holding[q]) for q in products) for p in holding if p not in products}
        best = sorted((-score, p) for p, score in scores.items() if score)[:5]
        wanted |= {(customer, at, p, -score) for at, (score, p) in enumerate(best, 1)}
    for limit in (0, 1000):
        assert {tuple(r) for r in recommend(bought, pair_counts(contained), broadcast_rows=limit).collect()} == wanted


def test_customers_leave_their_part_with_their_best_products_only():
    # Made-up purchases in a catalogue where every product is similar to every other, so that each customer has a score for each.
    bought = [(customer, 2 * k) for customer in [None, *range(40)] for k in {(customer or 7) % 30, 5, (customer or 3) * 7 % 30}]
    similar = {(a, b): 1 + (a * b + a + b) % 9 for a in range(0, 60, 2) for b in range(0, 60, 2) if a != b}
    wanted = set()
    for customer in {c for c, _ in bought}:
        owned = {p for c, p in bought if c == customer}
        scores = {b: sum(similar[a, b] for a in owned) for b in range(0, 60, 2) if b not in owned}
        wanted |= {(customer, p, scores[p]) for p in sorted(scores, key=lambda p: (-scores[p], p))[:5]}
    purchases = pa.table({"customer_id": [c for c, _ in bought], "product_id": [p for _, p in bought]})
    likeness = pa.table({"product_id": [a for a, _ in similar], "other_id": [b for _, b in similar], "similarity": [*similar.values()]})
    for room in (1, 500, 1_000_000):
        best = best_of_part(5, room)(purchases, likeness).to_pylist()
        assert len(best) == 5 * 41
        assert {tuple(row.values()) for row in best} == wanted
