"""Keep the union of apprentice files current while files are uploaded, corrected and uploaded again.

Every micro-batch writes the rows of its newest upload of each file, then one entry per upload. The table is read through
these entries: a file shows the rows of the upload that counts and of no other. A corrected file therefore replaces all
rows of the one before it at once, when its entry appears, and an older upload that arrives late changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.operators.contract import APPRENTICE_CONTRACT, Contract
from ledgerlark.operators.joins import broadcast_if_small
from ledgerlark.operators.quality import ingest_manifest
from ledgerlark.session import shared_work_dir
from ledgerlark.sources.csv_text import data_records
from ledgerlark.sources.objects import CSV_PREFIX, csv_objects
from ledgerlark.sources.uploads import UPLOAD_ORDER, counting_uploads, with_wave
from ledgerlark.streaming.batches import BATCH_COLUMN, read_batches, table_arrivals, write_batch_once
from ledgerlark.streaming.harmonize import MANIFEST_SCHEMA, OBJECTS_SCHEMA, stored_records

UPLOADS_SCHEMA = T.StructType([
    *MANIFEST_SCHEMA.fields,
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("object_id", T.LongType()),
    T.StructField("wave", T.IntegerType()),
])


def _row_schema(contract: Contract) -> T.StructType:
    return contract.schema(extra=[("source_file", "string"), ("object_key", "string")])


def start_reuploads_stream(spark: SparkSession, sources: Sequence[tuple[str, str]], out: str, checkpoint: str,
                           contract: Contract = APPRENTICE_CONTRACT, prefix: str = CSV_PREFIX,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start one stream over tables of uploads, each a folder and a file name pattern; later tables win ties.

    Rows go to out/rows and an entry per upload, unreadable ones included, to out/uploads.
    """
    def arrivals(folder: str, pattern: str) -> DataFrame:
        reader = spark.readStream.schema(OBJECTS_SCHEMA).option("pathGlobFilter", pattern)
        return (reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader).parquet(folder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        uploads = counting_uploads(csv_objects(batch, prefix))
        with stored_records(uploads, contract, prefix) as parsed:
            write_batch_once(data_records(parsed).select("conformed.*", "source_file", "object_key"), f"{out}/rows", batch_id)
            entries = ingest_manifest(parsed).join(uploads.select("object_key", *UPLOAD_ORDER), "object_key")
            write_batch_once(entries.select(*UPLOADS_SCHEMA.names), f"{out}/uploads", batch_id)

    uploads = with_wave([arrivals(folder, pattern) for folder, pattern in sources])
    writer = uploads.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_uploads(spark: SparkSession, out: str) -> DataFrame:
    """The entry of the upload that counts for each file, with the batch that holds its rows."""
    entries = read_batches(spark, f"{out}/uploads", UPLOADS_SCHEMA)
    values = [c for c in entries.columns if c != "object_key"]
    newest = entries.groupBy("object_key").agg(F.max_by(F.struct(*values), F.struct(*UPLOAD_ORDER)).alias("_entry"))
    return newest.select("object_key", *(F.col(f"_entry.{c}").alias(c) for c in values))


def current_rows(spark: SparkSession, out: str, contract: Contract = APPRENTICE_CONTRACT) -> DataFrame:
    """The union as a full reload would give it now: the rows of every file's counting upload, repeats kept."""
    rows = read_batches(spark, f"{out}/rows", _row_schema(contract))
    counting = current_uploads(spark, out).select("object_key", BATCH_COLUMN)
    return rows.join(broadcast_if_small(counting), ["object_key", BATCH_COLUMN], "left_semi").select(*contract.names, "source_file")


def run_harmonize_reuploads_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain both tables of uploads of `root` through the stream in a fresh work folder."""
    work = shared_work_dir(spark, "harmonize_reuploads")
    sources = [table_arrivals(spark, root, name) for name in ("bucket_objects", "later_uploads")]
    start_reuploads_stream(spark, sources, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return current_rows(spark, f"{work}/out")
