"""Workbook decoding on the executors, landing as CSV, and ingesting the landed files."""

import csv
import datetime as dt
import io
import tracemalloc
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlark.plans.ingest import ingest_csv_objects, land_workbooks
from ledgerlark.sources.csv_text import parse_csv_objects
from ledgerlark.tables import read_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(first_sheet_rows: str, shared: list[str], date1904: bool = False) -> bytes:
    """A minimal workbook: a data sheet listed first (stored as sheet2.xml) and a notes sheet."""
    workbook = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">'
                + (f'<workbookPr date1904="1"/>' if date1904 else "")
                + '<sheets><sheet name="Data" sheetId="2" r:id="rId2"/>'
                '<sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = (f'<Relationships xmlns="{PKG}">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
            '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="x"/></Relationships>')
    strings = f'<sst xmlns="{MAIN}">' + "".join(
        f'<si><r><t>{s[:2]}</t></r><r><t xml:space="preserve">{s[2:]}</t></r></si>' for s in shared) + "</sst>"
    styles = (f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs>'
              '</styleSheet>')
    notes = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>'
    data = f'<worksheet xmlns="{MAIN}"><sheetData>{first_sheet_rows}</sheetData></worksheet>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", strings)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", notes)
        z.writestr("xl/worksheets/sheet2.xml", data)
    return out.getvalue()


def _cell(ref, value, kind=None, style=None):
    t = f' t="{kind}"' if kind else ""
    s = f' s="{style}"' if style is not None else ""
    if kind == "inlineStr":
        return f'<c r="{ref}"{t}{s}><is><t xml:space="preserve">{value}</t></is></c>'
    return f'<c r="{ref}"{t}{s}><v>{value}</v></c>'


# Made-up sheet: shared and inline strings, a skipped cell, whole and fractional numbers, and dates
# under a built-in and a custom date style (serial 43830 is 2019-12-31 in the 1900 system).
SHEET = ("<row r=\"1\">" + _cell("A1", 0, "s") + _cell("B1", 1, "s") + _cell("C1", "Fiscal Year", "inlineStr")
         + _cell("D1", "NEW_APPR", "inlineStr") + "</row>"
         + "<row r=\"2\">" + _cell("A2", 2, "s") + _cell("C2", 43830, style=1) + _cell("D2", "1", style=3) + "</row>"
         + "<row r=\"4\">" + _cell("A4", " padded ", "inlineStr") + _cell("B4", "x, \"y\"", "inlineStr")
         + _cell("C4", 59, style=2) + _cell("D4", "3.5") + "</row>")
SHARED = ["APPRENTICE_NUMBER", "Occupation", "000123"]


def test_end_to_end_law_on_landed_tables(spark, tiny_root, scratch):
    objects = read_table(spark, tiny_root, "bucket_objects")
    outcomes, landed = land_workbooks(spark, objects, f"{scratch}/landed", dt.datetime(2025, 1, 1))
    csv_rows = parse_csv_objects(objects).where("status = 'loaded' AND record_number >= 1").count()
    landed_rows = outcomes.agg(F.sum("n_rows")).first()[0] or 0
    cols = ["object_key", "size_bytes", "body"]
    run = ingest_csv_objects(spark, objects.select(*cols).unionByName(landed.select(*cols)),
                             f"{scratch}/work", f"{scratch}/processed", dt.datetime(2025, 1, 1))
    assert run.union.count() == csv_rows + landed_rows
