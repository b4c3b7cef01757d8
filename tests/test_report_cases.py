"""Hand-computed cases for growth, ranking, trend fitting and the sales report."""

import datetime as dt
import decimal


from ledgerlark.operators.contract import SNAPSHOT_SCHEMA
from ledgerlark.operators.filters import DashboardFilter, filter_apprentices
from ledgerlark.operators.ranking import top_n_with_ties
from ledgerlark.plans.apprentices import completion_rate_by_state
from ledgerlark.plans.dashboard import busiest_filter, dashboard_reports, filtered_reports
from ledgerlark.plans.growth import region_total_trend, yoy_growth
from ledgerlark.plans.sales import SalesTables, sales_detail


def _snapshot(spark, rows):
    """Snapshot rows from (region, fiscal_year, total, state, occupation) tuples."""
    full = []
    for region, fy, total, state, occupation in rows:
        full.append(("A1", "P1", occupation, None, None, None, None, state, region, None, None, None,
                     None, None, fy, total, "FY.csv"))
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)


def test_growth_skips_gaps_and_zero_base(spark):
    d = dt.date
    rows = [("1", d(2018, 9, 30), 60, "VA", "E"), ("1", d(2018, 10, 1), 40, "VA", "E"),
            ("1", d(2019, 9, 30), 150, "VA", "E"), ("1", d(2020, 9, 30), None, "VA", "E"),
            ("1", d(2021, 9, 30), 40, "VA", "E"), ("1", d(2023, 9, 30), 50, "VA", "E"),
            ("1", None, 10, "VA", "E")]
    got = {r.year: (r.total, r.previous_total, r.yoy_growth_percent)
           for r in yoy_growth(_snapshot(spark, rows)).collect()}
    assert got == {2018: (100, None, None), 2019: (150, 100, 50.0), 2020: (0, 150, -100.0),
                   2021: (40, 0, None), 2023: (50, 40, 25.0), None: (10, 50, -80.0)}


def test_trend_fit(spark):
    d = dt.date
    rows = [("2", d(2018, 9, 30), 10, None, None), ("2", d(2019, 9, 30), 20, None, None),
            ("2", d(2020, 9, 30), 30, None, None), ("3", d(2020, 9, 30), 7, None, None)]
    got = {r.region: r for r in region_total_trend(_snapshot(spark, rows)).collect()}
    two = got["Region 2 - Philadelphia"]
    assert (two.n_years, two.slope, two.next_year) == (3, 10.0, 2021)
    assert abs(two.projected_total - 40.0) < 1e-6
    three = got["Region 3 - Atlanta"]
    assert (three.n_years, three.slope, three.intercept, three.projected_total) == (1, 0.0, 7.0, 7.0)


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1)], "k string, n bigint")
    assert sorted(r.k for r in top_n_with_ties(df, "n", 2).collect()) == ["a", "b", "c"]


def test_filters_and_reports(spark):
    d = dt.date
    rows = [("1", d(2019, 9, 30), 1, "VA", "Electrician"), ("1", d(2019, 10, 1), 1, "VA", "Electrician"),
            ("1", d(2020, 9, 30), 1, None, "Electrician"), ("1", None, 1, "MD", None),
            ("1", d(2019, 9, 30), 1, "All", "Plumber")]
    snap = _snapshot(spark, rows)
    assert filter_apprentices(snap, DashboardFilter("All", "All", "All")).count() == 5
    assert filter_apprentices(snap, DashboardFilter(state="VA")).count() == 2
    assert filter_apprentices(snap, DashboardFilter(year="2019")).count() == 3
    assert filter_apprentices(snap, DashboardFilter(occupation="Electrician", year=2020)).count() == 1
    reports = dashboard_reports(snap, DashboardFilter(year=2019))
    assert sorted((r.occupation, r.n) for r in reports["top_occupations"].collect()) == [
        ("Electrician", 2), ("Plumber", 1)]
    assert [(str(r.fiscal_year), r.n, r.position) for r in reports["trend"].orderBy("position").collect()] == [
        ("2019-09-30", 2, 1), ("2019-10-01", 1, 2)]
    detail = [(r.state, r.fiscal_year, r.n) for r in reports["state_detail"].orderBy("position").collect()]
    assert detail == [("All", 2019, 1), ("VA", 2019, 2)]
    assert sum(r.n for r in reports["state_detail"].collect()) == 3


def test_busiest_filter_skips_nulls_and_breaks_ties(spark):
    d = dt.date
    # The busiest group overall has a NULL state, so it is never picked. Two complete groups tie
    # at two rows each; the smaller state wins. Dates in one calendar year but different fiscal
    # dates fall in the same group.
    rows = [("1", d(2020, 1, 1), 1, None, "Welder")] * 3 + [
        ("1", d(2020, 3, 1), 1, "VA", "Welder"), ("1", d(2020, 9, 30), 1, "VA", "Welder"),
        ("1", d(2019, 9, 30), 1, "MD", "Welder"), ("1", d(2019, 9, 30), 1, "MD", "Welder"),
        ("1", d(2019, 9, 30), 1, "MD", None), ("1", None, 1, "MD", "Welder")]
    snap = _snapshot(spark, rows)
    assert busiest_filter(snap) == DashboardFilter("MD", "Welder", 2019)
    reports = filtered_reports(snap)
    assert [(r.occupation, r.n) for r in reports["top_occupations"].collect()] == [("Welder", 2)]
    assert [(str(r.fiscal_year), r.n, r.position) for r in reports["trend"].collect()] == [("2019-09-30", 2, 1)]
    assert [(r.fiscal_year, r.state, r.n, r.position) for r in reports["state_detail"].collect()] == [
        (2019, "MD", 2, 1)]
    snap_va = snap.where("state is null or state = 'VA'")
    assert busiest_filter(snap_va) == DashboardFilter("VA", "Welder", 2020)
    assert [(str(r.fiscal_year), r.n, r.position) for r in
            filtered_reports(snap_va)["trend"].orderBy("position").collect()] == [
        ("2020-03-01", 1, 1), ("2020-09-30", 1, 2)]
    none_complete = snap.where("state is null")
    assert busiest_filter(none_complete) is None
    assert filtered_reports(none_complete)["trend"].count() == 0


def test_completion_rate_by_state(spark):
    d = dt.date(2020, 9, 30)

    def row(state, status):
        return ("A1", "P1", "Welder", None, None, None, None, state, "1", None, None, None,
                status, None, d, 1, "FY.csv")

    rows = [row("VA", "CO"), row("VA", "CO"), row("VA", "CA"), row("VA", "RE"), row("VA", None),
            row("VA", "co"), row("MD", "RE"), row("MD", "RE"), row(None, "CA")]
    got = {r.state: tuple(r)[1:] for r in completion_rate_by_state(
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()}
    # 'co' is not a known code, so it counts only in n; MD has no ended record, so no rate.
    assert got == {"VA": (6, 2, 1, 1, 2 / 3), "MD": (2, 0, 0, 2, None), None: (1, 0, 1, 0, 0.0)}


def _sales_tables(spark):
    money = "decimal(19,4)"
    lines = spark.createDataFrame(
        [(1, 100, None, 1, 10, decimal.Decimal("10"), decimal.Decimal("0"), decimal.Decimal("10"), dt.datetime(2024, 1, 1)),
         (2, 100, None, 1, 11, decimal.Decimal("20"), decimal.Decimal("0"), decimal.Decimal("20"), dt.datetime(2024, 1, 1)),
         (3, 100, None, 1, 12, decimal.Decimal("5"), decimal.Decimal("0"), decimal.Decimal("5"), dt.datetime(2024, 1, 1))],
        f"sales_order_detail_id bigint, sales_order_id bigint, carrier_tracking_number string, order_qty int, "
        f"product_id bigint, unit_price {money}, unit_price_discount {money}, line_total decimal(38,6), "
        f"modified_date timestamp_ntz")
    headers = spark.createDataFrame(
        [(100, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 13), None, 5, None)],
        "sales_order_id bigint, order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz, "
        "status int, sales_person_id bigint")
    products = spark.createDataFrame(
        [(10, "Bike", decimal.Decimal("1"), decimal.Decimal("2"), 1, "R ", "H ", "W ", 1),
         (11, "Helmet", decimal.Decimal("1"), decimal.Decimal("2"), 1, "r ", None, "U", 1),
         (12, "Bell", decimal.Decimal("1"), decimal.Decimal("2"), 1, "M", "L", "M", None)],
        f"product_id bigint, name string, standard_cost {money}, list_price {money}, "
        "days_to_manufacture int, product_line string, class string, style string, product_subcategory_id int")
    subcategories = spark.createDataFrame([(1, 1, "Road Bikes")], "product_subcategory_id int, product_category_id int, name string")
    categories = spark.createDataFrame([(1, "Bikes")], "product_category_id int, name string")
    people = spark.createDataFrame([], "business_entity_id bigint, territory_id int")
    employees = spark.createDataFrame([], "business_entity_id bigint")
    persons = spark.createDataFrame([], "business_entity_id bigint, first_name string, last_name string")
    territories = spark.createDataFrame([], "territory_id int, name string, country_region_code string, `group` string")
    regions = spark.createDataFrame([], "country_region_code string, name string")
    return SalesTables({
        "order_lines": lines, "order_headers": headers, "products": products,
        "product_subcategories": subcategories, "product_categories": categories,
        "sales_people": people, "employees": employees, "persons": persons,
        "territories": territories, "country_regions": regions})


def test_order_total_covers_only_surviving_lines(spark):
    rows = sales_detail(_sales_tables(spark)).orderBy("sales_order_detail_id").collect()
    assert [r.sales_order_detail_id for r in rows] == [1, 2]
    assert {r.sales_order_total for r in rows} == {decimal.Decimal("30")}
    first, second = rows
    assert (first.product_line, first.product_class, first.product_style) == ("Road", "High", "Womens")
    assert (second.product_line, second.product_class, second.product_style) == (None, None, "Universal")
    assert first.sales_person_name == " " and first.territory_name is None
    assert first.order_status == "Shipped"
    assert len(first) == 24
