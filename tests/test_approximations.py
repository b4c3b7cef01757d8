"""The approximate reports stay close to the exact answers, computed by plain Python."""

from collections import defaultdict

from ledgerlark.plans import apprentices, sales
from ledgerlark.tables import read_table


def _exact_distinct(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: (len({v for v in values if v is not None}), len(values)) for key, values in groups.items()}


def _assert_close(got, exact):
    assert got.keys() == exact.keys()
    for key, (estimate, rows) in got.items():
        distinct, n_rows = exact[key]
        assert rows == n_rows and abs(estimate - distinct) <= max(2, 0.1 * distinct)


def test_distinct_apprentices_by_state(spark, tiny_root):
    got = {r[0]: (r[1], r[2]) for r in apprentices.run_approx_distinct_apprentices_by_state(spark, tiny_root).collect()}
    _assert_close(got, _exact_distinct(read_table(spark, tiny_root, "apprentice_snapshot").select("state", "apprentice_number").collect()))


def test_distinct_customers_by_month(spark, tiny_root):
    got = {r[0]: (r[1], r[2]) for r in sales.run_approx_distinct_customers_by_month(spark, tiny_root).collect()}
    rows = read_table(spark, tiny_root, "order_headers").select("order_date", "customer_id").collect()
    _assert_close(got, _exact_distinct((d and d.date().replace(day=1), customer) for d, customer in rows))


def test_line_total_quantiles(spark, tiny_root):
    tables = sales.load_sales_tables(spark, tiny_root)
    kept = sales.lines_with_product(tables).join(tables.headers.select("sales_order_id"), "sales_order_id", "left_semi")
    totals = defaultdict(list)
    for category, total in kept.select("product_category", "line_total").collect():
        totals[category].append(float(total))
    got = sales.run_approx_line_total_quantiles(spark, tiny_root).collect()
    assert {r.product_category for r in got} == totals.keys()
    for row in got:
        ordered = sorted(totals[row.product_category])
        assert row.n_lines == len(ordered)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            below = sum(v < value for v in ordered) / len(ordered)
            up_to = sum(v <= value for v in ordered) / len(ordered)
            assert below - 0.02 <= share <= up_to + 0.02
