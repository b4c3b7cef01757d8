"""Files that are uploaded again: the stream, the changes between snapshots, and reruns."""

import datetime as dt
from collections import Counter

import pytest
from ledgerlark.operators.contract import SNAPSHOT_COLUMNS, conform
from ledgerlark.plans import reruns
from ledgerlark.sources.csv_text import parse_csv_objects
from ledgerlark.streaming import reuploads
from tests.helpers import CONTRACT_HEADERS, OBJECT_SCHEMA, csv_body

DAY = dt.datetime(2026, 1, 1)


def _body(*numbers: str) -> bytes:
    return csv_body(CONTRACT_HEADERS, [[n] + ["1"] * 15 for n in numbers])


# Made-up uploads: id, table, key, days after the first one, body. Some correct an earlier file, one empties it, one is not UTF-8,
# one is older than what it follows, and some tie on the time or on time and id.
UPLOADS = [
    (1, 0, "a.csv", 0, _body("1", "1", "2")), (2, 0, "b.csv", 0, _body("3")), (3, 0, "c.csv", 5, _body("4")), (4, 0, "d.csv", 0, _body("5")),
    (5, 0, "e.csv", 0, _body("6")), (6, 0, "same.csv", 0, _body("7")), (7, 0, "t.csv", 1, _body("8")), (8, 0, "u.csv", 1, _body("9")),
    (11, 1, "a.csv", 1, _body("1", "2", "22")), (12, 1, "b.csv", 1, b""), (13, 1, "c.csv", 4, _body("44")), (14, 1, "d.csv", 1, b"A,B\n\xff,1\n"),
    (15, 1, "a.csv", 2, _body("1", "23")), (16, 1, "new.csv", 0, _body("10")), (17, 1, "t.csv", 1, _body("88")), (8, 1, "u.csv", 1, _body("99")),
    (18, 1, "notes.txt", 9, b"x")]
CURRENT = Counter({("1", "a.csv"): 1, ("23", "a.csv"): 1, ("4", "c.csv"): 1, ("6", "e.csv"): 1, ("7", "same.csv"): 1, ("88", "t.csv"): 1, ("99", "u.csv"): 1,
                   ("10", "new.csv"): 1})


def _table(spark, wave):
    rows = [(i, "bucket", f"raw/apprentice/x/{key}", len(body), DAY + dt.timedelta(days=days), None, None, bytearray(body))
            for i, w, key, days, body in UPLOADS if w == wave]
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


def _arrive(spark, scratch, order):
    """One file per upload, in the given order of arrival, with the stream stopped and restarted after every few."""
    tables = [_table(spark, wave).collect() for wave in (0, 1)]
    arrivals = [(wave, row) for wave, rows in enumerate(tables) for row in rows]
    sources = [(f"{scratch}/wave{wave}", "*.parquet") for wave in (0, 1)]
    for wave in (0, 1):
        spark.createDataFrame([], OBJECT_SCHEMA).write.parquet(f"{scratch}/wave{wave}")
    for start in range(0, len(order), 6):
        for i in order[start:start + 6]:
            wave, row = arrivals[i]
            spark.createDataFrame([row], OBJECT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/wave{wave}")
        reuploads.start_reuploads_stream(spark, sources, f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=4).awaitTermination()
    return f"{scratch}/out"


@pytest.mark.parametrize("step", [1, 5])
def test_stream_equals_a_full_reload_after_any_order_and_restarts(spark, scratch, step):
    order = [(i * step + step) % len(UPLOADS) for i in range(len(UPLOADS))]
    out = _arrive(spark, scratch, order)
    rows = reuploads.current_rows(spark, out)
    assert rows.columns == SNAPSHOT_COLUMNS
    assert Counter((r.apprentice_number, r.source_file) for r in rows.collect()) == CURRENT
    states = {r.source_file: r.status for r in reuploads.current_uploads(spark, out).collect()}
    assert (states["b.csv"], states["d.csv"], states["a.csv"]) == ("empty", "failed", "loaded")


def test_changes_lead_from_the_first_union_to_the_current_one(spark):
    first, later = _table(spark, 0), _table(spark, 1)
    changes = {(r.apprentice_number, r.source_file): (r.change, r.copies) for r in reruns.upload_changes(first, later).collect()}
    before = Counter((r.apprentice_number, r.source_file) for r in conform(parse_csv_objects(first)).collect())
    moved = {key: CURRENT[key] - before[key] for key in CURRENT.keys() | before.keys() if CURRENT[key] != before[key]}
    assert changes == {key: ("added" if n > 0 else "removed", abs(n)) for key, n in moved.items()}


def test_reruns_leave_earlier_snapshots_alone(spark, scratch, monkeypatch):
    objects = _table(spark, 0)
    day = dt.datetime(2025, 1, 1)
    got = reruns.publish_reruns(spark, objects, scratch, f"{scratch}/processed", [day, day + dt.timedelta(seconds=1)]).collect()
    assert [tuple(r) for r in got] == [("union_apprentice_data_20250101_000000", 10), ("union_apprentice_data_20250101_000001", 10)]
    with pytest.raises(ValueError, match="different clocks"):
        reruns.publish_reruns(spark, objects, f"{scratch}/b", f"{scratch}/b/processed", [day, day])

    # A second run that writes into the first snapshot is an error.
    ingest, paths = reruns.ingest_csv_objects, []

    def careless(spark, objects, *rest):
        run = ingest(spark, objects, *rest)
        paths.append(run.snapshot_path)
        if len(paths) == 2:
            run.union.limit(1).write.mode("append").option("header", "true").csv(paths[0])
        return run

    monkeypatch.setattr(reruns, "ingest_csv_objects", careless)
    with pytest.raises(RuntimeError, match="20250101_000000"):
        reruns.publish_reruns(spark, objects, f"{scratch}/c", f"{scratch}/c/processed", [day, day + dt.timedelta(days=1)])
