"""Streams, merges and publishing: restarts neither lose nor repeat, reruns change nothing, and
the incremental results equal the batch ones."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlark.operators.contract import APPRENTICE_CONTRACT, conform
from ledgerlark.operators.current_state import CurrentStateTable
from ledgerlark.plans.apprentices import current_state_aggregate
from ledgerlark.plans.dashboard import trend
from ledgerlark.plans.ingest import ingest_csv_objects
from ledgerlark.plans.sales import load_sales_tables, sales_detail
from ledgerlark.sources.csv_text import parse_csv_objects
from ledgerlark.sources.snapshot import publish_snapshot, read_snapshot_csv
from ledgerlark.streaming.batches import table_arrivals
from ledgerlark.streaming.counts import (
    current_order_totals, current_trend_counts,
    run_order_totals_stream, run_trend_counts_stream, start_order_totals_stream, start_trend_counts_stream,
)
from ledgerlark.streaming.harmonize import harmonized_manifest, harmonized_rows, run_harmonize_stream, start_harmonize_stream, stored_records
from ledgerlark.streaming.sales import (
    current_sales_detail, enriched_line_schema, run_sales_detail_stream, start_sales_detail_stream,
)
from ledgerlark.tables import SALES_TABLES, read_table, read_tables
from tests.oracle import rows_of


def _land(df, folder, name):
    """Write `df` as one Parquet file `name` in `folder` (a new arrival for a file stream)."""
    staging = f"{folder}_staging_{name}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{staging}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}")


def _arrivals(df, column, n):
    """The whole table cut into n arrivals by a hash of one column; together they are every row."""
    bucket = F.pmod(F.xxhash64(column), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def _forget_last_commit(checkpoint):
    """Make the stream replay its last batch, as after a stop between writing and committing."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_harmonize_stream_equals_batch_after_restart(spark, tiny_root, scratch):
    objects = read_table(spark, tiny_root, "bucket_objects")
    source, out, checkpoint = f"{scratch}/objects", f"{scratch}/out", f"{scratch}/ckpt"
    first, second, third = _arrivals(objects, "object_key", 3)
    _land(first, source, "a.parquet")
    _land(second, source, "b.parquet")
    start_harmonize_stream(spark, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    _forget_last_commit(checkpoint)
    _land(third, source, "c.parquet")
    start_harmonize_stream(spark, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()

    parsed = parse_csv_objects(objects)
    assert rows_of(harmonized_rows(spark, out).collect()) == rows_of(conform(parsed).collect())
    manifest = harmonized_manifest(spark, out)
    assert manifest.count() == manifest.select("object_key").distinct().count()
    assert manifest.count() == parsed.select("object_key").distinct().count()


def test_records_of_one_large_file_are_read_again_in_several_splits(spark):
    # A made-up file of 20,000 different apprentice numbers.
    body = "APPRENTICE_NUMBER,Region\n" + "".join(f"{k * 7919},{k % 8}\n" for k in range(20_000))
    objects = spark.createDataFrame([("raw/apprentice/a.csv", len(body), bytearray(body.encode()))], "object_key string, size_bytes bigint, body binary")
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        with stored_records(objects, APPRENTICE_CONTRACT) as records:
            assert records.rdd.getNumPartitions() > 3
            assert records.where("conformed.apprentice_number = 7919 * record_number - 7919").count() == 20_000
            (folder,) = {os.path.dirname(path) for path in records.inputFiles()}
        assert not os.path.exists(folder.removeprefix("file://"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)


def test_count_streams_equal_batch_after_restart(spark, tiny_root, scratch):
    snapshot = read_table(spark, tiny_root, "apprentice_snapshot")
    lines = read_table(spark, tiny_root, "order_lines")
    for name, df, key in [("trend", snapshot, "source_file"), ("orders", lines, "sales_order_detail_id")]:
        source, out, checkpoint = f"{scratch}/{name}/in", f"{scratch}/{name}/out", f"{scratch}/{name}/ckpt"
        parts = _arrivals(df, key, 3)
        start = start_trend_counts_stream if name == "trend" else start_order_totals_stream
        _land(parts[0], source, "a.parquet")
        start(spark, df.schema, source, out, checkpoint).awaitTermination()
        # Stopped; later arrivals are taken by a restart from the same checkpoint and state.
        _land(parts[1], source, "b.parquet")
        start(spark, df.schema, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        _forget_last_commit(checkpoint)
        _land(parts[2], source, "c.parquet")
        start(spark, df.schema, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        if name == "trend":
            got = current_trend_counts(spark, out)
            expected = trend(snapshot).drop("position")
        else:
            got = current_order_totals(spark, out)
            expected = lines.groupBy("sales_order_id").agg(
                F.count("*").alias("n_lines"), F.sum("line_total").alias("order_total"))
        assert rows_of(got.collect()) == rows_of(expected.collect())


def test_sales_detail_stream_equals_batch_with_late_lines(spark, tiny_root, scratch):
    tables = read_tables(spark, tiny_root, SALES_TABLES)
    lines = tables["order_lines"]
    source, out, checkpoint = f"{scratch}/lines", f"{scratch}/out", f"{scratch}/ckpt"
    # Lines of one order arrive in different batches, so later batches must update old totals.
    parts = _arrivals(lines, "sales_order_detail_id", 3)
    for i, part in enumerate(parts[:2]):
        _land(part, source, f"{i}.parquet")
    start_sales_detail_stream(spark, tables, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    _forget_last_commit(checkpoint)
    start_sales_detail_stream(spark, tables, source, out, checkpoint).awaitTermination()
    _land(parts[2], source, "2.parquet")
    start_sales_detail_stream(spark, tables, source, out, checkpoint).awaitTermination()
    got = current_sales_detail(spark, out, enriched_line_schema(tables))
    assert rows_of(got.collect()) == rows_of(sales_detail(load_sales_tables(spark, tiny_root)).collect())


def test_current_state_merge_is_idempotent_and_order_free(spark, tiny_root, scratch):
    snapshot = read_table(spark, tiny_root, "apprentice_snapshot")
    files = sorted(r.source_file for r in snapshot.select("source_file").distinct().collect())
    expected = rows_of(current_state_aggregate(snapshot).collect())

    forward = CurrentStateTable(spark, f"{scratch}/forward")
    for chunk in (files[: len(files) // 2], files[len(files) // 2:]):
        forward.merge(snapshot.where(F.col("source_file").isin(chunk)))
    version = forward.versions()[-1]
    assert forward.merge(snapshot) == version  # every file already merged: nothing changes
    assert rows_of(forward.read().collect()) == expected
    # Every version is a whole table, so the one before can still be read.
    before = current_state_aggregate(snapshot.where(F.col("source_file").isin(files[: len(files) // 2])))
    assert rows_of(forward.read(version - 1).collect()) == rows_of(before.collect())

    backward = CurrentStateTable(spark, f"{scratch}/backward")
    for name in reversed(files[:3]):
        backward.merge(snapshot.where(F.col("source_file") == name))
    backward.merge(snapshot)
    assert rows_of(backward.read().collect()) == expected


def test_current_state_takes_a_file_that_arrives_in_parts(spark, tiny_root, scratch):
    snapshot = read_table(spark, tiny_root, "apprentice_snapshot")
    table = CurrentStateTable(spark, f"{scratch}/parts")
    parts = _arrivals(snapshot, "apprentice_number", 2)
    for part in (*parts, *parts):
        table.merge(part)
    assert len(table.versions()) == 2
    assert rows_of(table.read().collect()) == rows_of(current_state_aggregate(snapshot).collect())


def test_current_state_keeps_its_rows_when_a_merge_stops(spark, tiny_root, scratch):
    snapshot = read_table(spark, tiny_root, "apprentice_snapshot")
    table = CurrentStateTable(spark, f"{scratch}/stopped")
    first, second = _arrivals(snapshot, "source_file", 2)
    table.merge(first)
    before = rows_of(table.read().collect())
    failing = second.withColumn("apprentice_number", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.merge(failing)
    assert rows_of(table.read().collect()) == before
    table.merge(second)
    assert rows_of(table.read().collect()) == rows_of(current_state_aggregate(snapshot).collect())


def test_streams_read_tables_stored_as_folders(spark, tiny_root, scratch):
    for name in {*SALES_TABLES, "apprentice_snapshot", "bucket_objects"}:
        read_table(spark, tiny_root, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for run in (run_trend_counts_stream, run_order_totals_stream, run_harmonize_stream, run_sales_detail_stream):
        expected = rows_of(run(spark, tiny_root).collect())
        assert expected and rows_of(run(spark, scratch).collect()) == expected
    with pytest.raises(FileNotFoundError):
        table_arrivals(spark, scratch, "no_such_table")


def test_current_state_rule_by_hand(spark):
    d = dt.date
    rows = [("001", d(2020, 9, 30), "RE"), ("001", d(2021, 9, 30), None), ("001", d(2021, 9, 30), "CO"),
            ("001", d(2021, 9, 30), "CA"), ("002", None, "RE"), ("002", None, "CA"), (None, d(2020, 9, 30), "RE"),
            ("003", d(2019, 9, 30), "RE"), ("003", None, "CA"), ("004", d(2022, 9, 30), None)]
    df = spark.createDataFrame(rows, "apprentice_number string, fiscal_year date, apprentice_status_code string")
    got = {r.apprentice_number: (r.latest_fiscal_year, r.apprentice_status_code, r.n_records)
           for r in current_state_aggregate(df).collect()}
    assert got == {"001": (d(2021, 9, 30), "CA", 4), "002": (None, "CA", 2), "003": (d(2019, 9, 30), "RE", 2),
                   "004": (d(2022, 9, 30), None, 1)}


def test_publish_never_overwrites_and_reads_back(spark, tiny_root, scratch):
    snapshot = read_table(spark, tiny_root, "apprentice_snapshot")
    clock = dt.datetime(2025, 5, 27, 10, 9, 43)
    path = publish_snapshot(spark, snapshot, f"{scratch}/processed", clock)
    assert path.endswith("/union_apprentice_data_20250527_100943")
    with pytest.raises(FileExistsError):
        publish_snapshot(spark, snapshot, f"{scratch}/processed", clock)
    assert rows_of(read_snapshot_csv(spark, path).collect()) == rows_of(snapshot.collect())
    with pytest.raises(FileNotFoundError):
        read_snapshot_csv(spark, f"{scratch}/processed/union_apprentice_data_20000101_000000")


def test_ingest_publishes_nothing_when_no_file_loads(spark, scratch):
    from tests.helpers import objects_frame
    # Made-up bucket whose only data file is not UTF-8 text.
    objects = objects_frame(spark, {"raw/apprentice/x/bad.csv": b"\xff\xfe\x00\x01"})
    run = ingest_csv_objects(spark, objects, f"{scratch}/work", f"{scratch}/processed", dt.datetime(2025, 1, 1))
    assert run.snapshot_path is None and run.union.count() == 0
    assert [(r.status, r.n_rows) for r in run.manifest.collect()] == [("failed", None)]
    with pytest.raises(FileNotFoundError):
        ingest_csv_objects(spark, objects_frame(spark, {"raw/other/a.csv": b"x\n1\n"}),
                           f"{scratch}/work2", f"{scratch}/processed", dt.datetime(2025, 1, 1))
