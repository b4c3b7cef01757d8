"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: ANSI casts (try_cast gives NULL instead of silently wrapping),
# UTC session time, adaptive execution with skew-join splitting, and Arrow for the pandas batches.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerlark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir` or the context."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, also set on the context so `DataFrame.checkpoint` uses it."""
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
        # A single-machine session may use a folder of its own; a cluster never does.
        root = tempfile.mkdtemp(prefix="ledgerlark-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return checkpoint_dir(spark) or root


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the shared checkpoint folder.

    Jobs write their staging tables, stream checkpoints and published outputs here, so that a
    lost executor or a restarted driver finds them on shared storage.
    """
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
