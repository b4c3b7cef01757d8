"""Writes crawled pages as WARC archives and merges their indexes into ordered capture histories.

Each writing task leaves archive files and a run of index entries sorted by URL key and time. The runs are
dealt into key ranges, and each range is merged from its sorted runs with a loser tree. The ranges
together form one global index: all captures of a URL side by side, oldest first.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.graph import salted_join
from ledgerlark.llm.staging import stage
from ledgerlark.session import shared_work_dir
from ledgerlark.tables import read_table

# Payloads shorter than this are always stored again.
REVISIT_BYTES = 100

# A new archive file is begun once one has grown to this size.
FILE_BYTES = 256 << 20

# Index entries that one task merges.
RANGE_ENTRIES = 100_000

_ENTRY_DDL = "url_key string, captured_at timestamp, page_id {id}, run string, place bigint, file string, offset bigint, length bigint"
_ENTRY_ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: Column) -> Column:
    """A URL's sort key: the host's labels from the last to the first, then the rest of the URL."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def plan_records(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Add payload_digest and refers_to: the smallest page_id with the same payload, where that is another page.

    Without `captured_at`, all records carry the time of this run. Only payloads of at least REVISIT_BYTES
    refer to others. Rows that repeat the smallest id all
    keep their payload, and so do rows whose group has no id.
    """
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    marked = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
                          F.sha2(payload, 256).alias("payload_digest"),
                          (F.current_timestamp() if captured_at is None else captured_at.cast("timestamp")).alias("captured_at"))
    firsts = (pages.where(F.octet_length(payload) >= REVISIT_BYTES).groupBy(F.sha2(payload, 256).alias("payload_digest"))
              .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    found = salted_join(marked, firsts, ["payload_digest"], "left", merge=False)
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    return found.withColumn("refers_to", refers).drop("first_page")


def record_bytes(page: dict) -> bytes:
    """One WARC record: the HTTP headers, and the payload unless the page refers to an earlier record."""
    payload = (page["html"] or "").encode("utf-8")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = page["refers_to"] is not None
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{_id_text(page['page_id'])}>",
               f"WARC-Date: {page['captured_at']:%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
               "Content-Type: application/http; msgtype=response"]
    if page["url"] is not None:
        headers.append("WARC-Target-URI: " + quote(page["url"], safe="%/:?#[]@!$&'()*+,;=~"))
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        block += payload
    head = "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""])
    return head.encode("utf-8") + block + b"\r\n\r\n"


def _id_text(value) -> str:
    return "" if value is None else str(value)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write planned pages (see `plan_records`) to archive files and return their index entries.

    Every record is its own gzip member, so it can be read alone from its offset. `folder` lies on shared
    storage that Arrow can open. A task that runs again writes new files, and only the entries of
    finished tasks count.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        run, place, out, offset, name = uuid.uuid4().hex, 0, None, 0, ""
        for batch in batches:
            entries = []
            for page in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{run}-{place}.warc.gz", 0
                    out = storage.open_output_stream(f"{root}/{name}", compression=None)
                record = gzip.compress(record_bytes(page), compresslevel=5, mtime=0)
                out.write(record)
                entries.append((page["url_key"], page["captured_at"], page["page_id"], run, place, name, offset, len(record)))
                offset, place = offset + len(record), place + 1
            columns = zip(*entries, strict=True)
            names = ["url_key", "captured_at", "page_id", "run", "place", "file", "offset", "length"]
            types = [pa.string(), batch.schema.field("captured_at").type, batch.schema.field("page_id").type, pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        if out is not None:
            out.close()

    ordered = pages.withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions(*_ENTRY_ORDER)
    return stage(ordered.mapInArrow(write, _ENTRY_DDL.format(id=id_type)), "capture-runs")


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[list]) -> None:
        self.runs, self.heads, self.size = runs, [0] * len(runs), len(runs)
        self.losers = [-1] * max(1, self.size)
        for leaf in range(self.size):
            self._replay(leaf)

    def _less(self, a: int, b: int) -> bool:
        """Whether run `a` has the smaller head; a used-up run is larger than all others."""
        if self.heads[a] >= len(self.runs[a]):
            return False
        if self.heads[b] >= len(self.runs[b]):
            return True
        return self.runs[a][self.heads[a]] < self.runs[b][self.heads[b]]

    def _replay(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node > 0:
            if self.losers[node] == -1:
                self.losers[node] = winner
                return
            if self._less(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.size:
            winner = self.losers[0]
            if self.heads[winner] >= len(self.runs[winner]):
                return
            yield self.runs[winner][self.heads[winner]]
            self.heads[winner] += 1
            self._replay(winner)


def merge_indexes(entries: DataFrame, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """Merge the sorted runs of index entries into one index, whose `position` grows with URL key, time and page.

    The entries are cut into key ranges of about `range_entries` each, so the memory of a task stays the same however
    many there are, and the captures of one URL may span several ranges. Positions have gaps between ranges and outlast
    storage, which keeps no order of its files. Entries without a time or page come first.
    """
    names = entries.columns

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list] = {}
        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
                key = tuple(part for value in row[:3] for part in (value is not None, value if value is not None else 0))
                runs.setdefault(row[3], []).append((key, row[4], row))
        merged = LoserTree(list(runs.values()))
        waiting = []
        for _, _, row in merged:
            waiting.append(row)
            if len(waiting) == 10_000:
                yield pd.DataFrame(waiting, columns=names)
                waiting = []
        if waiting:
            yield pd.DataFrame(waiting, columns=names)

    ranges = max(1, -(-entries.count() // range_entries))
    # A range gets its part of every run in the order in which the run was written.
    dealt = entries.repartitionByRange(ranges, *_ENTRY_ORDER, "place", "run").sortWithinPartitions("run", "place")
    return dealt.mapInPandas(merge, entries.schema).withColumn("position", F.monotonically_increasing_id())


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:]), payload


def read_captures(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record back from the archives.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to, url. A stored payload
    is hashed again and must match its header; a revisit states the size and digest of what it refers to.
    """
    id_type = index.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = []
            for name, entries in groupby(batch.to_pylist(), key=itemgetter("file")):
                with storage.open_input_file(f"{root}/{name}") as archive:
                    for entry in entries:
                        headers, http, payload = parse_record(gzip.decompress(archive.read_at(entry["length"], entry["offset"])))
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name} at {entry['offset']}: the payload does not match its digest")
                        rows.append((_page_of(headers["WARC-Record-ID"]), int(http["Content-Length"]), digest, headers["WARC-Type"],
                                     _page_of(headers.get("WARC-Refers-To", "")), headers.get("WARC-Target-URI")))
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
            types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    # Index rows are tiny next to the records they point at, so the number of tasks follows the archive files.
    files = index.select("file").distinct().count()
    placed = index.select("file", "offset", "length").repartition(max(1, files), "file").sortWithinPartitions("file", "offset")
    found = placed.mapInArrow(read, "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, url string")
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def _page_of(record_id: str) -> str | None:
    found = re.fullmatch(r"<urn:page:(.+)>", record_id)
    return found[1] if found else None


def archive_pages(pages: DataFrame, folder: str, captured_at: Column | None = None) -> DataFrame:
    """Write pages to archives under `folder` and return their merged index, stored on shared storage."""
    return stage(merge_indexes(write_archives(plan_records(pages, captured_at), folder)), "capture-index")


def run_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    folder = shared_work_dir(spark, "archives")
    index = archive_pages(read_table(spark, root, "pages"), folder)
    return read_captures(index, folder).drop("url")
