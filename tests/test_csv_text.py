"""CSV bodies in an objects table: tokenizing, conforming and the quality reports."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from ledgerlark.operators.contract import APPRENTICE_CONTRACT, conform
from ledgerlark.operators.quality import ingest_manifest, parse_problems, schema_drift
from ledgerlark.sources.csv_text import csv_scan, parse_csv_objects
from ledgerlark.tables import read_table
from tests.helpers import CONTRACT_HEADERS, csv_body, objects_frame, python_records

# Made-up apprentice rows for the tests; the values only need to exercise the dialect.
ROW = ["0012", "2009-NP-000001", "Electrician", "Construction", "238210", "1/2/2020",
       "10 01 2019 13:05:09", "VA", "3", "F", "White", "25-34", "RE", "1.0", "9/30/2020", "3.7"]


def _files():
    reversed_header = list(reversed(CONTRACT_HEADERS)) + ["Sponsor Name"]
    reversed_row = list(reversed(ROW)) + ["Local 1"]
    missing = [h for h in CONTRACT_HEADERS if h not in ("Race", "Exit Date")]
    missing_row = [v for h, v in zip(CONTRACT_HEADERS, ROW) if h not in ("Race", "Exit Date")]
    tricky = [
        ["0013", '"quoted, with comma"', 'say "hi"', "line\nbreak", "NA", "2020-10-01", "2019-10-01",
         "  MD  ", "", "M", "NA", "16-24", "CO", "n/a", "2020-09-30", " 2 "],
    ]
    tricky_text = ",".join(CONTRACT_HEADERS) + "\r\n" + "\r\n".join(
        ",".join(c if not any(ch in c for ch in ',"\n') or c.startswith('"') else '"' + c.replace('"', '""') + '"'
                 for c in r) for r in tricky) + "\r\n\r\n"
    return {
        "raw/apprentice/b/FY1995.csv": csv_body(CONTRACT_HEADERS, [ROW, ROW]),
        "raw/apprentice/b/FY1996.CSV": csv_body(reversed_header, [reversed_row]),
        "raw/apprentice/b/FY 1997.csv": csv_body(missing, [missing_row], bom=True),
        "raw/apprentice/b/FY1998.csv": tricky_text.encode("utf-8"),
        "raw/apprentice/b/FY1999.csv": (",".join(CONTRACT_HEADERS) + "\nshort,row\n"
                                        + ",".join(ROW + ["extra", "cells"]) + "\n").encode(),
        "raw/apprentice/b/empty.csv": (",".join(CONTRACT_HEADERS) + "\n").encode(),
        "raw/apprentice/b/zero.csv": b"",
        "raw/apprentice/b/binary.csv": b"\xff\xfe\x00garbage",
        "raw/apprentice/b/notes.txt": b"not data",
        "raw/workbooks/b/FY2000.xlsx": b"PK",
    }


def test_records_match_python_csv(spark):
    files = _files()
    parsed = parse_csv_objects(objects_frame(spark, files))
    got = {(r.object_key, r.record_number): list(r.cells) for r in csv_scan(parsed).collect()}
    expected = {}
    for key, body in files.items():
        if not key.lower().endswith(".csv") or key.endswith("binary.csv"):
            continue
        _, rows = python_records(body)
        for i, cells in enumerate(rows, 1):
            expected[(key, i)] = cells
    assert got == expected


def test_line_break_inside_quotes_stays_in_cell(spark):
    parsed = parse_csv_objects(objects_frame(spark, _files()))
    row = conform(parsed).where(F.col("source_file") == "FY1998.csv").collect()[0]
    assert row.program_number == "quoted, with comma"
    assert row.occupation == 'say "hi"'
    assert row.industry == "line\nbreak"
    assert row.naics_code is None and row.region is None and row.race is None
    assert row.state == "MD"
    assert str(row.exit_date) == "2020-10-01" and str(row.start_date) == "2019-10-01"
    assert row.new_apprentice is None and row.total_apprentice_number == 2


def test_conform_matches_by_name(spark):
    parsed = parse_csv_objects(objects_frame(spark, _files()))
    rows = {r.source_file: r for r in conform(parsed).collect()}
    a, b, c = rows["FY1995.csv"], rows["FY1996.CSV"], rows["FY 1997.csv"]
    assert a.asDict() | {"source_file": None} == b.asDict() | {"source_file": None}
    assert c.race is None and c.exit_date is None and c.apprentice_number == "0012"
    assert a.apprentice_number == "0012" and a.new_apprentice == 1 and a.total_apprentice_number == 3
    assert str(a.fiscal_year) == "2020-09-30" and str(a.start_date) == "2019-10-01"
    short = conform(parsed).where(F.col("source_file") == "FY1999.csv").collect()
    assert len(short) == 2 and short[0].program_number == "row" and short[0].occupation is None


def test_manifest_statuses(spark):
    parsed = parse_csv_objects(objects_frame(spark, _files()))
    got = {r.source_file: (r.status, r.n_rows) for r in ingest_manifest(parsed).collect()}
    assert got == {
        "FY1995.csv": ("loaded", 2), "FY1996.CSV": ("loaded", 1), "FY 1997.csv": ("loaded", 1),
        "FY1998.csv": ("loaded", 1), "FY1999.csv": ("loaded", 2), "empty.csv": ("empty", 0),
        "zero.csv": ("empty", 0), "binary.csv": ("failed", None),
    }
    loaded_sum = sum(n for s, n in got.values() if s == "loaded")
    assert loaded_sum == conform(parsed).count()


def test_parse_problems_and_drift(spark):
    parsed = parse_csv_objects(objects_frame(spark, _files()))
    problems = [(r.record_number, r.expected_cells, r.actual_cells, r.record)
                for r in parse_problems(parsed).orderBy("record_number").collect()]
    assert problems[0] == (1, 16, 2, "short,row")
    assert problems[1][:3] == (2, 16, 18)
    drift = {r.source_file: r for r in schema_drift(parsed).collect()}
    assert drift["FY 1997.csv"].missing_columns == ["Exit Date", "Race"]
    assert drift["FY1996.CSV"].extra_columns == ["Sponsor Name"]
    assert drift["FY 1997.csv"].raw_columns[0] == "APPRENTICE_NUMBER"
    assert "zero.csv" not in drift and "binary.csv" not in drift
    assert drift["empty.csv"].missing_columns == []


def test_drift_is_exact_about_case_and_spaces(spark):
    header = [h if h not in ("Occupation", "Region") else {"Occupation": "OCCUPATION", "Region": "Region "}[h]
              for h in CONTRACT_HEADERS]
    parsed = parse_csv_objects(objects_frame(spark, {"raw/apprentice/x.csv": csv_body(header, [ROW])}))
    row = schema_drift(parsed, APPRENTICE_CONTRACT).collect()[0]
    assert row.missing_columns == ["Occupation", "Region"]
    assert row.extra_columns == ["OCCUPATION", "Region "]
    assert conform(parsed).collect()[0].occupation is None


def test_landed_table_matches_python_csv(spark, tiny_root):
    objects = read_table(spark, tiny_root, "bucket_objects")
    parsed = parse_csv_objects(objects)
    got = {(r.object_key, r.record_number): list(r.cells) for r in csv_scan(parsed).collect()}
    expected = {}
    for r in objects.select("object_key", "body").collect():
        key = r.object_key
        if key.startswith("raw/apprentice/") and key.lower().endswith(".csv"):
            _, rows = python_records(bytes(r.body))
            expected.update({(key, i): cells for i, cells in enumerate(rows, 1)})
    assert got == expected


def test_real_folder_reports_files_the_listing_skips(spark, scratch):
    import os
    from ledgerlark.sources.objects import objects_from_files
    folder = os.path.join(scratch, "bucket", "raw", "apprentice", "a")
    os.makedirs(folder)
    # Made-up files: a good one, a zero-byte one and a hidden one with data.
    bodies = {"good.csv": csv_body(CONTRACT_HEADERS, [ROW]), "zero.csv": b"",
              "_hidden.csv": csv_body(CONTRACT_HEADERS, [ROW])}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(body)
    objects = objects_from_files(spark, os.path.join(scratch, "bucket"))
    got = {r.source_file: (r.status, r.n_rows, r.error is None)
           for r in ingest_manifest(parse_csv_objects(objects)).collect()}
    assert got == {"good.csv": ("loaded", 1, True), "zero.csv": ("empty", 0, True),
                   "_hidden.csv": ("failed", None, False)}
    assert {r.object_key for r in objects.collect()} == {f"raw/apprentice/a/{n}" for n in bodies}


def _python_reports(spark, root):
    """Manifest, first five problems and drift of every CSV data file, computed in Python."""
    manifest, problems, drift = {}, set(), {}
    wanted = CONTRACT_HEADERS
    for r in read_table(spark, root, "bucket_objects").select("object_key", "body").collect():
        key, body = r.object_key, bytes(r.body)
        if not (key.startswith("raw/apprentice/") and key.lower().endswith(".csv")):
            continue
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            manifest[key] = ("failed", None)
            continue
        text = text[1:] if text.startswith("﻿") else text
        raw = [row for row in csv.reader(io.StringIO(text)) if row]
        header, cleaned = python_records(body)
        manifest[key] = ("loaded", len(cleaned)) if len(raw) > 1 else ("empty", 0)
        if raw:
            drift[key] = (header, [h for h in wanted if h not in header], [h for h in header if h not in wanted])
            bad = [i for i, row in enumerate(raw[1:], 1) if len(row) != len(header)]
            problems |= {(key, i, len(header), len(raw[i])) for i in bad[:5]}
    return manifest, problems, drift


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_reports_match_python(spark, folder):
    from tests.conftest import data_root
    root = str(data_root() / folder)
    manifest, problems, drift = _python_reports(spark, root)
    parsed = parse_csv_objects(read_table(spark, root, "bucket_objects"))
    assert {r.object_key: (r.status, r.n_rows) for r in ingest_manifest(parsed).collect()} == manifest
    assert {(r.object_key, r.record_number, r.expected_cells, r.actual_cells)
            for r in parse_problems(parsed).collect()} == problems
    assert {r.object_key: (list(r.raw_columns), list(r.missing_columns), list(r.extra_columns))
            for r in schema_drift(parsed).collect()} == drift
