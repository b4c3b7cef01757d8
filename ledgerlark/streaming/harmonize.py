"""Conform landed CSV objects as they arrive, appending their rows and manifest entries.

Each micro-batch of new objects is parsed and conformed exactly as the batch ingest does it,
so the appended table always equals the batch union of the objects seen so far. There is no
watermark: an object is taken whenever it arrives. A second key with the same body is another
file and is appended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.llm.staging import store
from ledgerlark.operators.contract import APPRENTICE_CONTRACT, Contract
from ledgerlark.operators.quality import ingest_manifest
from ledgerlark.sources.csv_text import data_records, parse_csv_objects
from ledgerlark.sources.objects import CSV_PREFIX
from ledgerlark.streaming.batches import read_batches, table_arrivals, write_batch_once

OBJECTS_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("etag", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("error", T.StringType()),
])


@contextmanager
def stored_records(objects: DataFrame, contract: Contract, prefix: str = CSV_PREFIX) -> Iterator[DataFrame]:
    """The parsed records of a micro-batch, with the contract's columns as the struct `conformed`, stored as long as they are in use.

    A task that parses several files makes many times their size in records. Stored, these are read again in splits of
    bounded size, whereas a cached partition would come back to one task as a whole.
    """
    conformed = F.when(F.col("record_number") >= 1, F.struct(*[c.column() for c in contract.columns])).alias("conformed")
    parsed = parse_csv_objects(objects, prefix).select("object_key", "source_file", "status", "error", "record_number", conformed)
    stored = store(parsed, "parsed-batch")
    try:
        yield stored.frame
    finally:
        stored.remove()


def start_harmonize_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           contract: Contract = APPRENTICE_CONTRACT, prefix: str = CSV_PREFIX,
                           glob: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of objects under `source`.

    Rows go to out/rows and manifest entries to out/manifest, one folder per micro-batch.
    """
    reader = spark.readStream.schema(OBJECTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    objects = reader.parquet(source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with stored_records(batch, contract, prefix) as parsed:
            write_batch_once(data_records(parsed).select("conformed.*", "source_file"), f"{out}/rows", batch_id)
            write_batch_once(ingest_manifest(parsed), f"{out}/manifest", batch_id)

    writer = objects.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def harmonized_rows(spark: SparkSession, out: str, contract: Contract = APPRENTICE_CONTRACT) -> DataFrame:
    schema = contract.schema(extra=[("source_file", "string")])
    return read_batches(spark, f"{out}/rows", schema).select(*schema.names)


def harmonized_manifest(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/manifest", MANIFEST_SCHEMA).select(*MANIFEST_SCHEMA.names)


def run_harmonize_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain the objects table of `root` through the stream in a fresh work folder."""
    from ledgerlark.session import shared_work_dir
    work = shared_work_dir(spark, "harmonize_stream")
    source, glob = table_arrivals(spark, root, "bucket_objects")
    query = start_harmonize_stream(spark, source, f"{work}/out", f"{work}/checkpoint",
                                   glob=glob)
    query.awaitTermination()
    return harmonized_rows(spark, f"{work}/out")
