"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerlark.session import shared_work_dir
from ledgerlark.sources.fs import remove_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Stored:
    """A table written by `store`: the frame that reads it, its folder, and what was measured on the way."""

    frame: DataFrame
    path: str
    measured: dict[str, Any] = field(default_factory=dict)

    def remove(self) -> None:
        """Delete the folder, once nothing reads it any more."""
        remove_folder(self.frame.sparkSession, self.path)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Drop the shuffle files of what runs inside as soon as it ends; its result is stored, so nothing needs them."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def store(frame: DataFrame, name: str, **measures: Column) -> Stored:
    """Write `frame` once to the shared work folder, taking the aggregates `measures` of its rows meanwhile.

    What follows starts from files that every executor can read, so a lost executor costs a
    re-read and never a second pass over the texts. Columns keep their order and types.
    """
    spark = frame.sparkSession
    path = shared_work_dir(spark, name)
    seen = Observation()
    written = frame.observe(seen, *(measure.alias(key) for key, measure in measures.items())) if measures else frame
    with _shuffles_removed(spark):
        written.write.parquet(path)
    return Stored(spark.read.schema(frame.schema).parquet(path), path, seen.get if measures else {})


def stage(frame: DataFrame, name: str) -> DataFrame:
    """`frame`, written once and read back (see `store`)."""
    return store(frame, name).frame
