"""What later uploads and reruns do to the published union."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.functions.codes import recode_region
from ledgerlark.functions.dates import extract_year
from ledgerlark.operators.changes import row_changes
from ledgerlark.operators.contract import APPRENTICE_CONTRACT, Contract, conform
from ledgerlark.operators.joins import broadcast_if_small
from ledgerlark.plans.apprentices import current_state_aggregate
from ledgerlark.plans.ingest import ingest_csv_objects, land_csv_files, landed_files
from ledgerlark.session import shared_work_dir
from ledgerlark.sources.csv_text import data_records, parse_csv_objects
from ledgerlark.sources.objects import CSV_PREFIX, csv_objects
from ledgerlark.sources.snapshot import CSV_READ_OPTIONS, snapshot_name
from ledgerlark.sources.uploads import counting_uploads, with_wave
from ledgerlark.tables import OBJECTS_TABLE, read_table

RERUN_CLOCKS = (dt.datetime(2025, 5, 27, 10, 9, 43), dt.datetime(2025, 5, 28, 10, 9, 43))


def upload_changes(first: DataFrame, later: DataFrame, contract: Contract = APPRENTICE_CONTRACT, prefix: str = CSV_PREFIX) -> DataFrame:
    """Records of the union that `later` uploads add to or remove from that of the `first` ones.

    Files whose first upload still counts hold the same records before and after, so only replaced and new files are read.
    """
    counting = counting_uploads(csv_objects(with_wave([first, later]), prefix)).where(F.col("wave") == 1)
    replaced = first.join(broadcast_if_small(counting.select("object_key")), "object_key", "left_semi")
    before, after = (conform(parse_csv_objects(files, prefix), contract) for files in (replaced, counting))
    return row_changes(before, after)


def snapshot_digest(spark: SparkSession, path: str) -> Row:
    """Number of records (n_rows) and a checksum of a published snapshot's cells, whatever the order of its rows and files."""
    rows = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    columns = [F.col(f"`{name}`") for name in rows.columns]
    content = F.xxhash64(*columns, *(column.isNull() for column in columns)).cast("decimal(38,0)")
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(content).alias("content")).first()


def publish_reruns(spark: SparkSession, objects: DataFrame, work_dir: str, snapshot_folder: str, clocks: Sequence[dt.datetime] = RERUN_CLOCKS) -> DataFrame:
    """Ingest and publish the same files once per clock; return each snapshot's name and row count, read after the last run.

    Raises when two clocks name the same snapshot, since none is ever overwritten, and when a run changes an earlier snapshot.
    """
    names = [snapshot_name(clock) for clock in clocks]
    if len(set(names)) < len(names):
        raise ValueError(f"runs need different clocks, to the second: {names}")
    published = {}
    for name, clock in zip(names, clocks, strict=True):
        path = ingest_csv_objects(spark, objects, work_dir, snapshot_folder, clock).snapshot_path
        if path is None:
            raise FileNotFoundError("no data file loaded; there is nothing to publish")
        published[name] = (path, snapshot_digest(spark, path))
    final = {name: snapshot_digest(spark, path) for name, (path, _) in published.items()}
    changed = [name for name, digest in final.items() if digest != published[name][1]]
    if changed:
        raise RuntimeError(f"a later run changed published snapshots: {changed}")
    return spark.createDataFrame([(name, digest["n_rows"]) for name, digest in final.items()], "snapshot_name string, n_rows bigint")


def run_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records that the second wave of uploads added to or removed from the union."""
    return upload_changes(read_table(spark, root, OBJECTS_TABLE), read_table(spark, root, "later_uploads"))


def run_harmonize_rerun(spark: SparkSession, root: str, clocks: Sequence[dt.datetime] = RERUN_CLOCKS) -> DataFrame:
    """Publish the union of `root` once per clock in a fresh work folder."""
    work = shared_work_dir(spark, "harmonize_rerun")
    return publish_reruns(spark, read_table(spark, root, OBJECTS_TABLE), work, f"{work}/processed", clocks)


def growth_revisions(uploads: DataFrame, contract: Contract = APPRENTICE_CONTRACT, prefix: str = CSV_PREFIX) -> DataFrame:
    """Every change of the growth report's totals: region, year, changed_at, previous_total and total.

    `uploads` carries the order columns of `with_wave`. An upload adds its totals when it arrives and takes them back when the next
    upload of its file replaces it, so the totals at any moment are running sums, and no moment is computed anew.
    """
    placed = csv_objects(uploads, prefix)
    latest = placed.groupBy("object_key", "last_modified").agg(F.max(F.struct("object_id", "wave")).alias("upload"))
    until = F.lead("last_modified").over(Window.partitionBy("object_key").orderBy("last_modified"))
    times = latest.select(F.col("upload.object_id").alias("object_id"), F.col("upload.wave").alias("wave"), F.col("last_modified").alias("start"), until.alias("until"))
    # Each upload is parsed as a file of its own.
    own_key = F.concat(F.lit(prefix), F.concat_ws("-", "wave", "object_id"), F.lit(".csv"))
    times = times.select(own_key.alias("object_key"), "start", "until")
    files = placed.withColumn("object_key", own_key).join(broadcast_if_small(times.select("object_key")), "object_key", "left_semi")
    records = data_records(parse_csv_objects(files, prefix)).select(*[c.column() for c in contract.columns], "object_key")
    totals = (records.groupBy("object_key", recode_region("region").alias("region"), extract_year("fiscal_year").cast("int").alias("year"))
              .agg(F.sum(F.col("total_apprentice_number").cast("bigint")).alias("total")).where("total <> 0"))
    moves = F.explode(F.array(F.struct(F.col("start").alias("changed_at"), F.col("total").alias("change")),
                              F.struct(F.col("until").alias("changed_at"), (-F.col("total")).alias("change")))).alias("move")
    changes = (totals.join(broadcast_if_small(times), "object_key").select("region", "year", moves).select("region", "year", "move.*")
               .where(F.col("changed_at").isNotNull()).groupBy("region", "year", "changed_at").agg(F.sum("change").alias("change")).where("change <> 0"))
    total = F.sum("change").over(Window.partitionBy("region", "year").orderBy("changed_at").rowsBetween(Window.unboundedPreceding, 0))
    return changes.withColumn("total", total).select("region", "year", "changed_at", (F.col("total") - F.col("change")).alias("previous_total"), "total")


def apprentice_registry(records: DataFrame) -> DataFrame:
    """One row per apprentice of a union, where numbers that differ only in leading zeros are one apprentice.

    apprentice_number is the longest spelling; the other columns are n_spellings, first_start_date, and the latest fiscal year,
    status and record count of `current_state_aggregate` over all spellings.
    """
    known = records.where(F.col("apprentice_number").isNotNull()).withColumn("_person", F.regexp_replace("apprentice_number", "^0+", ""))
    spellings = known.groupBy("_person", "apprentice_number").agg(F.min("start_date").alias("start")).groupBy("_person").agg(
        F.max_by("apprentice_number", F.length("apprentice_number")).alias("apprentice_number"), F.count(F.lit(1)).alias("n_spellings"),
        F.min("start").alias("first_start_date"))
    current = current_state_aggregate(known.select(F.col("_person").alias("apprentice_number"), "fiscal_year", "apprentice_status_code"))
    return spellings.join(current.withColumnRenamed("apprentice_number", "_person"), "_person").drop("_person")


def _all_uploads(spark: SparkSession, root: str) -> DataFrame:
    return with_wave([read_table(spark, root, name) for name in (OBJECTS_TABLE, "later_uploads")])


def run_growth_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Revisions of the growth totals over both waves of uploads."""
    return growth_revisions(_all_uploads(spark, root))


def run_apprentice_registry(spark: SparkSession, root: str) -> DataFrame:
    """The register over the counting uploads of all CSV files and workbooks; each workbook lands as a CSV file first."""
    work = shared_work_dir(spark, "apprentice_registry")
    uploads = counting_uploads(_all_uploads(spark, root))
    land_csv_files(spark, uploads, f"{work}/landed", declared_dates=True)
    columns = ["object_key", "size_bytes", "body"]
    landed = landed_files(spark, f"{work}/landed")
    run = ingest_csv_objects(spark, uploads.select(*columns).unionByName(landed.select(*columns)), work, f"{work}/processed", dt.datetime.now(), publish=False)
    return apprentice_registry(run.union)
