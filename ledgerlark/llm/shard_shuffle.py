"""Shuffles rows into shards by a keyed permutation of their global row numbers.

A Feistel network permutes the numbers 0 to 2**(2k) - 1, and walking its cycles keeps the result below the
number of rows. The permuted number gives shard and slot, and the inverse gives the row of any slot, so
a shuffled order needs no stored mapping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.words import mix
from ledgerlark.operators.ranking import number_rows
from ledgerlark.tables import read_table

SHARDS = 40
SEED = 20240229
ROUNDS = 6
RECORD_BYTES = 16


def _cycle(values: np.ndarray, rows: int, seed: int, rounds: range) -> np.ndarray:
    half = max(1, -(-(max(rows, 2) - 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for i in rounds:
            if rounds.step > 0:
                left, right = right, left ^ (mix(right + keys[i]) & mask)
            else:
                left, right = right ^ (mix(left + keys[i]) & mask), left
        return left << shift | right

    result = once(values.astype(np.uint64))
    while len(outside := np.flatnonzero(result >= rows)):
        result[outside] = once(result[outside])
    return result.astype(np.int64)


def permute(numbers: np.ndarray, rows: int, seed: int = SEED) -> np.ndarray:
    """The place of each row number in the shuffled order of `rows` rows."""
    return _cycle(numbers, rows, seed, range(ROUNDS))


def row_at(places: np.ndarray, rows: int, seed: int = SEED) -> np.ndarray:
    """The row number at each place of the shuffled order: the inverse of `permute`."""
    return _cycle(places, rows, seed, range(ROUNDS - 1, -1, -1))


def assign_shards(numbered: DataFrame, rows: int, shards: int, seed: int = SEED, number: str = "row_number") -> DataFrame:
    """Add shard and slot to rows that carry their global number from 0 to `rows` - 1.

    Shard sizes differ by one at most, and the slots of a shard run from 0 without a gap.
    """
    @F.pandas_udf("bigint")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), rows, seed))

    placed = numbered.withColumn("_place", place(F.col(number)))
    return (placed.withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / F.lit(shards))).drop("_place"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Size, checksum, shard and slot of every document.

    Row numbers follow doc_id, then the text's checksum and size; rows that repeat all of them are
    interchangeable. A null text has no bytes, and a null doc_id comes first.
    """
    data = F.coalesce(F.encode(F.col("text").cast("string"), "UTF-8"), F.lit(b""))
    thin = documents.select("doc_id", (F.octet_length(data) + RECORD_BYTES).cast("bigint").alias("size"),
                            F.crc32(data).alias("text_crc32"))
    numbered = number_rows(thin, [F.asc("doc_id"), F.asc("text_crc32"), F.asc("size")])
    return assign_shards(numbered, numbered.count(), shards, seed).drop("row_number")


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most (the law `rows`)."""
    sharded = shard_documents(read_table(spark, root, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
