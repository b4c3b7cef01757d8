"""Plan checks: the reports stay on the JVM, the year filter reaches the scan, and the scans and
shuffles do not grow with the number of files or keys."""

import pytest

from ledgerlark.operators.filters import DashboardFilter, filter_apprentices
from ledgerlark.plans import apprentices, dashboard, growth, sales
from ledgerlark.plans.ingest import ingest_manifest, parse_csv_objects
from ledgerlark.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("runner", [
    growth.run_yoy_growth, growth.run_sum_by_region_year, growth.run_region_total_trend,
    apprentices.run_recode_status, apprentices.run_occupation_variants,
    dashboard.run_report_top_occupations, dashboard.run_dashboard_count_cube, sales.run_sales_detail,
    sales.run_revenue_by_category_year, sales.run_top_salespeople, sales.run_order_line_duplicates,
])
def test_reports_run_no_python(spark, tiny_root, runner):
    plan = _plan(runner(spark, tiny_root))
    assert not any(node in plan for node in PYTHON_NODES)


# Numbering stores its rows while the report is built, so numbered reports are checked by their counts.
@pytest.mark.parametrize("counts", [dashboard.trend_counts, dashboard.state_detail_counts, apprentices.program_counts])
def test_numbered_reports_count_in_one_scan_without_python(spark, tiny_root, counts):
    plan = _plan(counts(read_table(spark, tiny_root, "apprentice_snapshot")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("FileScan parquet") == 1


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("counts", [dashboard.trend_counts, dashboard.state_detail_counts, dashboard.top_occupations])
def test_filters_reach_the_scan(spark, tiny_root, counts):
    rows = filter_apprentices(read_table(spark, tiny_root, "apprentice_snapshot"), DashboardFilter(state="VA", year=2021))
    pushed = [line for line in _formatted(spark, counts(rows)).splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 1
    assert "GreaterThanOrEqual(fiscal_year,2021-01-01)" in pushed[0]
    assert "LessThan(fiscal_year,2022-01-01)" in pushed[0]
    assert "EqualTo(state,VA)" in pushed[0]


def test_sales_report_has_no_window_and_broadcasts_catalogues(spark, tiny_root):
    plan = _plan(sales.run_sales_detail(spark, tiny_root))
    assert "Window" not in plan
    assert plan.count("BroadcastExchange") >= 4


def test_one_scan_of_objects_for_any_number_of_files(spark, tiny_root):
    objects = read_table(spark, tiny_root, "bucket_objects")
    plan = _plan(ingest_manifest(parse_csv_objects(objects)))
    assert plan.count("FileScan parquet") == 1
    assert "Union" not in plan
