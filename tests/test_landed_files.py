"""Landed files: what is found, what stops a job, custom converters, and reports from files to figures."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlark.operators.contract import APPRENTICE_CONTRACT, conform
from ledgerlark.plans.dashboard import dashboard_reports
from ledgerlark.plans.growth import yoy_growth
from ledgerlark.plans.ingest import end_to_end_ingest, land_workbooks, upper_case_status
from ledgerlark.plans.ingest import run_end_to_end_ingest
from ledgerlark.plans.published import reports_from_landed_files, run_landed_files_to_reports, stack_reports
from ledgerlark.sources.csv_text import parse_csv_objects
from ledgerlark.sources.objects import discover_files
from ledgerlark.sources.snapshot import publish_snapshot, snapshot_name
from ledgerlark.tables import read_table
from tests.helpers import CONTRACT_HEADERS, csv_body, objects_frame
from tests.oracle import rows_of


def test_discovery_lists_data_files_and_workbooks(spark):
    # Made-up bucket with keys at the edges of the naming rules.
    objects = objects_frame(spark, {
        "raw/apprentice/a/x.CSV": b"a\n1\n", "raw/apprentice/_hidden.csv": b"", "raw/apprentice/notes.txt": b"n", "other/y.csv": b"a\n",
        "raw/workbooks/b/z.xlsx": b"z", "raw/workbooks/old.xls": b"o", "raw/workbooks/LOUD.XLSX": b"l"})
    got = {(r.object_key, r.file_name, r.kind, r.size_bytes) for r in discover_files(objects).collect()}
    assert got == {("raw/apprentice/a/x.CSV", "x.CSV", "csv", 4), ("raw/apprentice/_hidden.csv", "_hidden.csv", "csv", 0),
                   ("raw/workbooks/b/z.xlsx", "z.xlsx", "workbook", 1), ("raw/workbooks/old.xls", "old.xls", "workbook", 1)}
    assert discover_files(objects.where("object_key like '%.csv' or object_key like '%.CSV'")).count() == 2
    with pytest.raises(FileNotFoundError):
        discover_files(objects.where("object_key like 'raw/workbooks/%'"))


def test_workbooks_that_share_a_landing_key_stop_the_job(spark, scratch):
    # Made-up workbooks of one name in two folders.
    objects = objects_frame(spark, {"raw/workbooks/a/x.xlsx": b"not a zip", "raw/workbooks/b/x.xlsx": b"not a zip"})
    with pytest.raises(ValueError, match="same csv_key"):
        land_workbooks(spark, objects, f"{scratch}/landed", dt.datetime(2025, 1, 1))


def test_custom_converters_replace_the_contract_ones(spark):
    @F.pandas_udf("string")
    def backwards(texts: pd.Series) -> pd.Series:
        return texts.str[::-1]

    # Made-up record.
    row = {"APPRENTICE_NUMBER": "0012", "Apprentice Status Code": "re", "NEW_APPR": "1"}
    body = csv_body(CONTRACT_HEADERS, [[row.get(name, "") for name in CONTRACT_HEADERS]])
    parsed = parse_csv_objects(objects_frame(spark, {"raw/apprentice/a.csv": body}))
    contract = (APPRENTICE_CONTRACT.with_converter("apprentice_status_code", upper_case_status)
                .with_converter("apprentice_number", backwards).with_converter("new_apprentice", lambda c: c == "1", "boolean"))
    got = conform(parsed, contract).first()
    assert (got.apprentice_status_code, got.apprentice_number, got.new_apprentice) == ("RE", "2100", True)
    assert conform(parsed).first().apprentice_status_code == "re"
    # A text that does not fit its type becomes NULL and never stops the load.
    unfit = APPRENTICE_CONTRACT.with_converter("new_apprentice", lambda c: F.concat(c, F.lit(" n/a"))).with_converter("exit_date", lambda c: F.lit("soon"))
    got = conform(parsed, unfit).first()
    assert (got.new_apprentice, got.exit_date, got.apprentice_number) == (None, None, "0012")
    with pytest.raises(KeyError):
        APPRENTICE_CONTRACT.with_converter("no_such_column", upper_case_status)


def test_a_failed_publish_leaves_no_snapshot(spark, scratch):
    clock = dt.datetime(2025, 1, 1)
    broken = spark.range(3).select(F.raise_error(F.lit("made-up fault")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made-up fault"):
        publish_snapshot(spark, broken, scratch, clock)
    assert not os.path.exists(f"{scratch}/{snapshot_name(clock)}")


def test_reports_from_landed_files_equal_those_over_the_union(spark, tiny_root, scratch):
    objects = read_table(spark, tiny_root, "bucket_objects")
    union = end_to_end_ingest(spark, objects, f"{scratch}/a", f"{scratch}/processed", dt.datetime(2025, 1, 1)).union
    reports = reports_from_landed_files(spark, objects, f"{scratch}/b", f"{scratch}/processed", dt.datetime(2025, 1, 2))
    expected = {"yoy_growth": yoy_growth(union), **dashboard_reports(union)}
    assert reports.keys() == expected.keys()
    for name, report in reports.items():
        rows = rows_of(report.collect())
        assert rows and rows == rows_of(expected[name].collect()), name
    with pytest.raises(FileNotFoundError):
        # Made-up bucket whose only data file is not UTF-8 text.
        reports_from_landed_files(spark, objects_frame(spark, {"raw/apprentice/bad.csv": b"\xff\xfe\x00"}), f"{scratch}/c",
                                  f"{scratch}/processed", dt.datetime(2025, 1, 3))


def test_stacked_reports_equal_reports_over_the_ingested_union(spark, tiny_root):
    union = run_end_to_end_ingest(spark, tiny_root)
    direct = stack_reports({"yoy_growth": yoy_growth(union), **dashboard_reports(union)})
    assert sorted(map(repr, run_landed_files_to_reports(spark, tiny_root).collect())) == sorted(map(repr, direct.collect()))
