"""Ingest: conform every landed apprentice CSV file and publish the union as a snapshot.

`ingest_csv_objects` is the batch job. It parses all data files in one pass and stages the
parsed records as a Parquet table in the run's work folder (so lineage is cut and a lost
executor recomputes nothing upstream). The union, the manifest, the parse problems and the
schema drift are all answered from that staged table, and the union is published as a new
timestamp-named CSV snapshot. Row data never passes through the driver; only the handful of
checks (any data file? any loaded file?) run small jobs with a limit.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.dates import parse_date_mdy, parse_date_ymd, parse_datetime_to_date
from ledgerlark.functions.numbers import cast_number
from ledgerlark.functions.text import csv_object_key
from ledgerlark.operators.contract import APPRENTICE_CONTRACT, Contract, conform
from ledgerlark.operators.quality import cell_frequencies, ingest_manifest, parse_problems, schema_drift
from ledgerlark.sources.csv_text import LOADED, csv_scan, parse_csv_objects
from ledgerlark.sources.fs import exists
from ledgerlark.sources.objects import (
    CSV_PREFIX, OBJECT_COLUMNS, csv_objects, discover_files, objects_from_files, workbook_objects,
)
from ledgerlark.sources.snapshot import publish_snapshot
from ledgerlark.sources.uploads import counting_uploads, with_wave
from ledgerlark.sources.workbook import (
    LANDING_PREFIX, cell_styles, decode_workbooks, excel_scan, read_csv_files, summarize_workbooks, write_csv_files,
)
from ledgerlark.tables import OBJECTS_TABLE, read_table

log = logging.getLogger(__name__)


@dataclass
class IngestRun:
    """What one ingest run produced. DataFrames read the run's staged table."""

    snapshot_path: str | None
    union: DataFrame
    manifest: DataFrame
    problems: DataFrame
    drift: DataFrame


def stage_parsed(parsed: DataFrame, contract: Contract, path: str) -> DataFrame:
    """Write the parsed records once, with the conformed columns, and read them back.

    The raw record text is kept only for records whose width differs from the header's, since
    only the problem report shows it.
    """
    width_differs = (F.col("record_number") >= 1) & (F.col("n_cells") != F.size("header"))
    staged = parsed.select(
        "object_key", "source_file", "status", "error", "header", "record_number", "n_cells",
        F.when(width_differs, F.col("record")).alias("record"),
        *[c.column() for c in contract.columns])
    staged.write.mode("errorifexists").parquet(path)
    return parsed.sparkSession.read.parquet(path)


def ingest_csv_objects(spark: SparkSession, objects: DataFrame, work_dir: str, snapshot_folder: str,
                       clock: dt.datetime, contract: Contract = APPRENTICE_CONTRACT,
                       prefix: str = CSV_PREFIX, publish: bool = True) -> IngestRun:
    """Conform and union every CSV data file under `prefix`, then publish the union.

    Raises when no data file is found. A file that cannot be read is reported in the manifest
    and skipped; it never fails the load. Nothing is published when no file loads. The
    snapshot is written under a staging name and renamed into place, so a stopped run leaves
    no partial snapshot and a rerun (with its own clock) publishes one complete new snapshot.
    """
    if csv_objects(objects, prefix).select("object_key").limit(1).count() == 0:
        raise FileNotFoundError(f"no CSV data file found under {prefix}")
    stamp = f"{clock:%Y%m%d_%H%M%S}"
    staged = stage_parsed(parse_csv_objects(objects, prefix), contract,
                          f"{work_dir.rstrip('/')}/parsed_{stamp}")
    loaded = staged.where((F.col("status") == LOADED) & (F.col("record_number") >= 1))
    union = loaded.select(*contract.names, "source_file")
    run = IngestRun(None, union, ingest_manifest(staged), parse_problems(staged),
                    schema_drift(staged, contract))
    if not publish:
        return run
    if loaded.select("object_key").limit(1).count() == 0:
        log.warning("no data file loaded; nothing is published")
        return run
    run.snapshot_path = publish_snapshot(spark, union, snapshot_folder, clock)
    return run


def land_csv_files(spark: SparkSession, objects: DataFrame, landing_path: str, landing_prefix: str = LANDING_PREFIX,
                   declared_dates: bool = False) -> DataFrame:
    """Land each readable workbook's first sheet as one CSV file at `landing_path`/csv_key; report every workbook.

    Raises, before any file is written, when two workbooks map to one csv_key. A failed or unsupported workbook is reported
    and the others still land; no workbook is only a notice.
    """
    keys = workbook_objects(objects).select("object_key", csv_object_key(F.col("object_key"), landing_prefix).alias("csv_key"))
    clashes = keys.groupBy("csv_key").count().where(F.col("count") > 1).limit(5).collect()
    if clashes:
        raise ValueError(f"workbooks map to the same csv_key: {[r['csv_key'] for r in clashes]}")
    write_csv_files(objects, landing_path, landing_prefix, declared_dates=declared_dates).write.mode("errorifexists").parquet(f"{landing_path}_outcomes")
    outcomes = spark.read.parquet(f"{landing_path}_outcomes")
    if outcomes.limit(1).count() == 0:
        log.info("no workbook found")
    return outcomes


def landed_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landed CSV files as objects; none when no workbook could be read."""
    return objects_from_files(spark, landing_path) if exists(spark, landing_path) else spark.createDataFrame([], OBJECT_COLUMNS)


def land_workbooks(spark: SparkSession, objects: DataFrame, landing_path: str, clock: dt.datetime,
                   landing_prefix: str = LANDING_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Land the workbooks as CSV files, and list those files as objects (the bucket table's shape) landed at `clock`."""
    outcomes = land_csv_files(spark, objects, landing_path, landing_prefix)
    return outcomes, landed_files(spark, landing_path).withColumn("last_modified", F.lit(clock).cast("timestamp_ntz"))


def end_to_end_ingest(spark: SparkSession, objects: DataFrame, work_dir: str, snapshot_folder: str,
                      clock: dt.datetime, contract: Contract = APPRENTICE_CONTRACT) -> IngestRun:
    """Land the workbooks as CSV, then conform and union every CSV file, landed ones included."""
    stamp = f"{clock:%Y%m%d_%H%M%S}"
    _, landed = land_workbooks(spark, objects, f"{work_dir.rstrip('/')}/landed_{stamp}", clock)
    columns = ["object_key", "size_bytes", "body"]
    everything = objects.select(*columns).unionByName(landed.select(*columns))
    return ingest_csv_objects(spark, everything, work_dir, snapshot_folder, clock, contract)


# -- reports over the raw cells -----------------------------------------------------------------

def number_texts(parsed: DataFrame) -> DataFrame:
    """Distinct NEW_APPR and Total_apprentice_num texts, their integer value and frequency."""
    freq = cell_frequencies(parsed, ["NEW_APPR", "Total_apprentice_num"])
    return freq.select("raw_text", cast_number("raw_text").alias("value"), "n")


def mdy_date_texts(parsed: DataFrame) -> DataFrame:
    freq = cell_frequencies(parsed, ["Exit Date", "Fiscal Year"])
    return freq.select("raw_text", parse_date_mdy("raw_text").alias("parsed"), "n")


def datetime_texts(parsed: DataFrame) -> DataFrame:
    freq = cell_frequencies(parsed, ["Start Date"])
    return freq.select("raw_text", parse_datetime_to_date("raw_text").alias("parsed"), "n")


def ymd_date_texts(parsed: DataFrame) -> DataFrame:
    freq = cell_frequencies(parsed, ["Fiscal Year"])
    return freq.select("raw_text", parse_date_ymd("raw_text").alias("parsed"), "n")


# -- runners over a folder of tables ---------------------------------------------------------

def _objects(spark, root: str) -> DataFrame:
    return read_table(spark, root, OBJECTS_TABLE)


def _parsed(spark, root: str) -> DataFrame:
    return parse_csv_objects(_objects(spark, root))


def run_file_discovery(spark, root: str) -> DataFrame:
    return discover_files(_objects(spark, root))


def run_csv_scan(spark, root: str) -> DataFrame:
    return csv_scan(_parsed(spark, root))


def run_parse_problems(spark, root: str) -> DataFrame:
    return parse_problems(_parsed(spark, root))


def run_schema_drift(spark, root: str) -> DataFrame:
    return schema_drift(_parsed(spark, root))


def run_ingest_manifest(spark, root: str) -> DataFrame:
    return ingest_manifest(_parsed(spark, root))


def run_cast_number(spark, root: str) -> DataFrame:
    return number_texts(_parsed(spark, root))


def run_parse_date_mdy(spark, root: str) -> DataFrame:
    return mdy_date_texts(_parsed(spark, root))


def run_parse_datetime_to_date(spark, root: str) -> DataFrame:
    return datetime_texts(_parsed(spark, root))


def run_parse_date_ymd(spark, root: str) -> DataFrame:
    return ymd_date_texts(_parsed(spark, root))


def run_excel_scan(spark, root: str) -> DataFrame:
    return excel_scan(decode_workbooks(_objects(spark, root)))


def _work(spark, name: str) -> str:
    from ledgerlark.session import shared_work_dir
    return shared_work_dir(spark, name)


def run_excel_to_csv(spark, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Land the workbooks in a fresh work folder and return the per-workbook report."""
    work = _work(spark, "excel_to_csv")
    outcomes, _ = land_workbooks(spark, _objects(spark, root), f"{work}/landed",
                                 clock or dt.datetime.now())
    return outcomes


def run_workbook_csv_files(spark, root: str) -> DataFrame:
    """Land the counting upload of every workbook, with the dates it declares, and read the CSV files back."""
    work = _work(spark, "workbook_csv_files")
    uploads = with_wave([workbook_objects(read_table(spark, root, name)) for name in (OBJECTS_TABLE, "later_uploads")])
    outcomes = land_csv_files(spark, counting_uploads(uploads), f"{work}/landed", declared_dates=True)
    return read_csv_files(outcomes.where(F.col("status") == "loaded"), f"{work}/landed")


def run_workbook_cell_styles(spark, root: str) -> DataFrame:
    return cell_styles(summarize_workbooks(_objects(spark, root)))


def run_harmonize_union(spark, root: str, clock: dt.datetime | None = None,
                        contract: Contract = APPRENTICE_CONTRACT) -> DataFrame:
    """Run the ingest job in a fresh work folder (publishing its snapshot there); return the union."""
    work = _work(spark, "harmonize_union")
    run = ingest_csv_objects(spark, _objects(spark, root), work, f"{work}/processed",
                             clock or dt.datetime.now(), contract)
    return run.union


def run_end_to_end_ingest(spark, root: str, clock: dt.datetime | None = None) -> DataFrame:
    work = _work(spark, "end_to_end_ingest")
    run = end_to_end_ingest(spark, _objects(spark, root), work, f"{work}/processed",
                            clock or dt.datetime.now())
    return run.union


def upper_case_status(col) -> F.Column:
    """Example converter: status codes compared case-insensitively ('re' becomes 'RE')."""
    return F.upper(col)


def run_custom_converter(spark, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """harmonize_union with a caller's converter attached to the status column."""
    contract = APPRENTICE_CONTRACT.with_converter("apprentice_status_code", upper_case_status)
    return run_harmonize_union(spark, root, clock, contract)
