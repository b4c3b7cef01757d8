"""Join helpers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Catalogue sides up to this estimated size are broadcast; larger ones take a shuffle join.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for a DataFrame, without running a job (None if unknown)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # no JVM plan available (for example a remote session)
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES,
                       bounded_by: list[DataFrame] | None = None) -> DataFrame:
    """Mark `df` for broadcast when its size is known to be within the limit.

    The size is the optimizer's estimate for `df`, or, with `bounded_by`, the summed estimates of
    the base tables `df` is built from. That bound holds for a dimension assembled from one
    driving table by joins on the unique keys of the others: such joins never add rows, while the
    optimizer's own estimate for a join multiplies its inputs. Otherwise `df` is returned as is
    and the join falls back to a shuffle join, which adaptive execution may still turn into a
    broadcast once the real size is measured.
    """
    if bounded_by:
        sizes = [estimated_size_bytes(t) for t in bounded_by]
        size = None if any(s is None for s in sizes) else sum(sizes)
    else:
        size = estimated_size_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    log.info("not broadcasting a side of estimated size %s bytes", size)
    return df


# A key with more fact rows than this is joined through a broadcast of its one keyed row
# rather than a shuffle, so it never becomes a single task holding a large share of the facts.
HOT_KEY_ROWS = 1_000_000


def hot_key_rows(counts: DataFrame, count: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The rows of `counts` (one row per key) whose count exceeds `hot_rows`.

    There are fewer of them than all fact rows over `hot_rows`: a trillion facts give less than a
    million short rows, which still fit a broadcast."""
    return counts.where(F.col(count) > F.lit(hot_rows))


def join_keyed(facts: DataFrame, keyed: DataFrame, key: str, hot_keys: DataFrame,
               hot_keyed: DataFrame | None = None) -> DataFrame:
    """Inner join of a large fact table to a table with at most one row per key, with the hot
    keys split off.

    `hot_keys` holds a bounded set of keys (see `hot_key_rows`); `hot_keyed` is `keyed` restricted
    to them (by default a semi-join; callers that can build it more cheaply pass it). Fact rows
    of a hot key meet their keyed row through a broadcast hash join, so their work spreads over
    all fact tasks; every other row takes the ordinary shuffle join. The result is exactly
    `facts.join(keyed, key)`: each fact row appears once, in one branch or the other. When no key
    is hot, adaptive execution sees an empty broadcast and drops the hot branch.
    """
    keys = hot_keys.select(key)
    if hot_keyed is None:
        hot_keyed = keyed.join(F.broadcast(keys), key, "left_semi")
    hot_part = facts.join(F.broadcast(hot_keyed), key, "inner")
    cold_part = facts.join(F.broadcast(keys), key, "left_anti").join(keyed, key, "inner")
    return hot_part.unionByName(cold_part)
