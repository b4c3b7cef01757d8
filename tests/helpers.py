"""Builders for made-up objects tables and brute-force reference answers."""

from __future__ import annotations

import csv
import datetime as dt
import io

CONTRACT_HEADERS = [
    "APPRENTICE_NUMBER", "Program Number", "Occupation", "Industry", "NAICS_CD", "Exit Date",
    "Start Date", "HUD_STATE (program location)", "Region", "Sex", "Race", "Age Cohort",
    "Apprentice Status Code", "NEW_APPR", "Fiscal Year", "Total_apprentice_num",
]

OBJECT_SCHEMA = ("object_id bigint, bucket string, object_key string, size_bytes bigint, "
                 "last_modified timestamp_ntz, etag string, content_type string, body binary")


def objects_frame(spark, files: dict[str, bytes]):
    """An objects table holding the given keys and bodies."""
    stamp = dt.datetime(2024, 1, 1)
    rows = [(i, "test-bucket", key, len(body), stamp, None, None, bytearray(body))
            for i, (key, body) in enumerate(files.items())]
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


def csv_body(header: list[str], rows: list[list[str]], line_end: str = "\n", bom: bool = False) -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow(header)
    writer.writerows(rows)
    return (("﻿" if bom else "") + out.getvalue()).encode("utf-8")


def python_records(body: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and cleaned cells of a body, by Python's csv module (blank lines skipped)."""
    text = body.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    records = [r for r in csv.reader(io.StringIO(text)) if r]
    if not records:
        return [], []
    cleaned = [[None if c.strip() in ("", "NA") else c.strip() for c in r] for r in records[1:]]
    return records[0], cleaned
