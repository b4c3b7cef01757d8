"""From landed files to reports: ingest them, publish the snapshot, and report on what was published.

The reports read the published CSV back instead of the ingest's own table, so they show what
any other reader of the snapshot would get.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.plans.dashboard import dashboard_reports
from ledgerlark.plans.growth import yoy_growth
from ledgerlark.plans.ingest import end_to_end_ingest
from ledgerlark.session import shared_work_dir
from ledgerlark.sources.snapshot import read_snapshot_csv
from ledgerlark.tables import OBJECTS_TABLE, read_table


def published_snapshot(spark: SparkSession, objects: DataFrame, work_dir: str, snapshot_folder: str, clock: dt.datetime) -> DataFrame:
    """Ingest and publish the landed files, and read the published snapshot back.

    Raises when no file loads, since nothing is published then.
    """
    run = end_to_end_ingest(spark, objects, work_dir, snapshot_folder, clock)
    if run.snapshot_path is None:
        raise FileNotFoundError(f"no data file loaded; there is no snapshot in {snapshot_folder} to report on")
    return read_snapshot_csv(spark, run.snapshot_path)


def reports_from_landed_files(spark: SparkSession, objects: DataFrame, work_dir: str, snapshot_folder: str,
                              clock: dt.datetime) -> dict[str, DataFrame]:
    """Growth and the three dashboard reports over the snapshot that the landed files give."""
    snapshot = published_snapshot(spark, objects, work_dir, snapshot_folder, clock)
    return {"yoy_growth": yoy_growth(snapshot), **dashboard_reports(snapshot)}


REPORT_COLUMNS = {"label": "string", "year": "int", "fiscal_year": "date", "value": "bigint", "previous_total": "bigint",
                  "yoy_growth_percent": "double", "position": "int"}


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The four reports as one table under common column names; what a report lacks is NULL."""
    renamed = {
        "yoy_growth": reports["yoy_growth"].withColumnsRenamed({"region": "label", "total": "value"}),
        "report_top_occupations": reports["top_occupations"].withColumnsRenamed({"occupation": "label", "n": "value"}),
        "report_trend": reports["trend"].withColumnRenamed("n", "value"),
        "report_state_detail": reports["state_detail"].withColumnsRenamed({"state": "label", "fiscal_year": "year", "n": "value"}),
    }
    parts = [report.select(F.lit(name).alias("report"),
                           *[(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()])
             for name, report in renamed.items()]
    return reduce(DataFrame.unionByName, parts)


def run_landed_files_to_reports(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Growth and dashboard reports in one table, from the landed files of `root` through a published snapshot."""
    work = shared_work_dir(spark, "landed_reports")
    return stack_reports(reports_from_landed_files(spark, read_table(spark, root, OBJECTS_TABLE), work, f"{work}/processed",
                                                   clock or dt.datetime.now()))


def run_growth_from_landed_files(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Year-over-year growth per labelled region, from the landed files of `root` to the report."""
    work = shared_work_dir(spark, "landed_reports")
    return yoy_growth(published_snapshot(spark, read_table(spark, root, OBJECTS_TABLE), work, f"{work}/processed",
                                         clock or dt.datetime.now()))
