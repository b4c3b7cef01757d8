"""A current table with one row per apprentice, merged from the records of newly arrived files.

The table is a series of plain Parquet snapshots `v=<n>`. A merge aggregates the last snapshot together
with the new records in one job and publishes the result as the next one, under a staging name that
is renamed when complete. A stopped merge therefore leaves the last snapshot as it was.

Beside its rows, a snapshot lists what has been merged so far: the name, row count and content checksum of
each source file's records. Records merged before are told by these and left out, so merging the same
input again changes nothing, and a file may come in parts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators.joins import broadcast_if_small
from ledgerlark.plans.apprentices import current_state_aggregate
from ledgerlark.sources.fs import list_children, publish_atomically

ARRIVAL_COLUMNS = ["source_file", "n_rows", "content"]


class CurrentStateTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        found = [re.fullmatch(r"v=(\d+)", name) for name in list_children(self.spark, self.path)]
        return sorted(int(m.group(1)) for m in found if m)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows as of `version` (default the newest); None before the first merge."""
        return self._part("state", version)

    def _part(self, part: str, version: int | None = None) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1] if version is None else version}/{part}")

    def merge(self, records: DataFrame) -> int:
        """Fold the records not merged before into the table; returns its version."""
        version = max(self.versions(), default=0)
        checksum = F.sum(F.xxhash64(*records.columns).cast("decimal(38,0)")).cast("string")
        arrivals = records.groupBy("source_file").agg(F.count("*").alias("n_rows"), checksum.alias("content"))
        fresh, current, merged = records, self.read(), self._part("files")
        if merged is not None:
            same = [arrivals[c].eqNullSafe(merged[c]) for c in ARRIVAL_COLUMNS]
            known = arrivals.join(merged, same, "left_semi").select(F.col("source_file").alias("_known"))
            fresh = fresh.join(broadcast_if_small(known), F.col("source_file").eqNullSafe(F.col("_known")), "left_anti")
            arrivals = arrivals.join(merged, same, "left_anti").unionByName(merged)
        if fresh.isEmpty():
            return version
        rows = fresh.select("apprentice_number", "fiscal_year", "apprentice_status_code", F.lit(1).cast("bigint").alias("n_records"))
        if current is not None:
            rows = rows.unionByName(current.withColumnRenamed("latest_fiscal_year", "fiscal_year"))

        def write(staging: str) -> None:
            current_state_aggregate(rows).write.parquet(f"{staging}/state")
            arrivals.write.parquet(f"{staging}/files")

        publish_atomically(self.spark, write, f"{self.path}/v={version + 1}")
        return version + 1


def run_apprentice_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the pinned snapshot into a fresh current-state table and return the table."""
    from ledgerlark.session import shared_work_dir
    from ledgerlark.sources.snapshot import read_pinned_table
    table = CurrentStateTable(spark, shared_work_dir(spark, "apprentice_current"))
    records = read_pinned_table(spark, root)
    table.merge(records)
    current = table.read()
    return current_state_aggregate(records.limit(0)) if current is None else current
