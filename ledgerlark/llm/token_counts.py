"""Counts tokens without shuffling words: a shared table of frequent pre-tokens, then worker caches.

A pre-token here is a stretch of text up to the next white space that follows an ASCII character. The
tokenizer always starts anew there, so the counts of a text's pre-tokens add up to the count of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.byte_bpe import cut_texts, load_codec, read_definition
from ledgerlark.llm.staging import store
from ledgerlark.llm.words import text_bytes, text_slices
from ledgerlark.tables import read_table

# The shared table holds the pre-tokens that make up at least one in TABLE_SHARE of all, so it never has more entries
# than that. A task names those that reach this share of its own texts, and occur there LEAST_SEEN times.
TABLE_SHARE = 10_000
LEAST_SEEN = 8

# Size bounds: an entry's length in bytes, the pre-tokens a task tallies at a time, and those a Python worker remembers.
ENTRY_BYTES = 48
TALLY_ENTRIES = 131_072
CACHE_ENTRIES = 500_000

TOKEN_LIMIT = 512

_ASCII_SPACES = [0x20, *range(0x09, 0x0E)]


@lru_cache(maxsize=2)
def pre_token_cuts(definition: str) -> np.ndarray:
    """Where pre-tokens end: between an ASCII character and white space that no token joins."""
    before_space = np.zeros((256, 256), dtype=bool)
    before_space[:, _ASCII_SPACES] = True
    return load_codec(definition).cuts & before_space


def frequent_pre_tokens(documents: DataFrame, definition: str, text_column: str = "text") -> dict[bytes, int]:
    """Token counts of the corpus's most frequent pre-tokens.

    Every task tallies all its texts and names only what is frequent there, so a few short lists are
    merged and no text's pre-tokens are shuffled. The table makes counting faster and never changes a count.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, seen, total = pre_token_cuts(shared.value), {}, 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for low, high in text_slices(offsets):
                parts, _ = cut_texts(data, offsets[low:high + 1], cuts)
                total += len(parts)
                counted = pc.value_counts(parts.filter(pc.less_equal(pc.binary_length(parts), ENTRY_BYTES)))
                repeated = counted.filter(pc.greater(counted.field("counts"), 1))
                for part, count in zip(repeated.field("values").to_pylist(), repeated.field("counts").to_pylist(), strict=True):
                    seen[part] = seen.get(part, 0) + count
                if len(seen) > TALLY_ENTRIES:
                    seen = dict(sorted(seen.items(), key=lambda entry: -entry[1])[:TALLY_ENTRIES // 8])
        named = [(part, count) for part, count in seen.items() if count >= max(LEAST_SEEN, total / TABLE_SHARE)]
        # The row without a pre-token tells how many there were in all.
        yield pa.RecordBatch.from_arrays([pa.array([None, *(part for part, _ in named)], pa.binary()),
                                          pa.array([total, *(count for _, count in named)], pa.int64())], ["part", "seen"])

    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    named = store(texts.mapInArrow(tally, "part binary, seen bigint"), "frequent-pre-tokens",
                  total=F.sum(F.when(F.col("part").isNull(), F.col("seen"))))
    frequent = F.sum("seen") * TABLE_SHARE >= (named.measured["total"] or 0)
    rows = named.frame.where(F.col("part").isNotNull()).groupBy("part").agg(frequent.alias("frequent")).where("frequent").collect()
    named.remove()
    parts = [bytes(row["part"]) for row in rows]
    return dict(zip(parts, token_lengths(definition, parts), strict=True))


def token_lengths(definition: str, parts: list[bytes]) -> list[int]:
    encoded = load_codec(definition).tokenizer.encode_batch_fast([p.decode("utf-8") for p in parts], add_special_tokens=False)
    return [len(one.ids) for one in encoded]


class LengthLookup:
    """Token counts of pre-tokens: the shared table first, then this worker's cache, then the tokenizer."""

    def __init__(self, definition: str, table: dict[bytes, int]) -> None:
        self.definition, self.table, self.cache = definition, table, {}

    def counts(self, parts: list[bytes]) -> np.ndarray:
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        new = [part for part in parts if part not in self.table and part not in self.cache]
        lengths = dict(zip(new, token_lengths(self.definition, new), strict=True))
        self.cache.update((part, count) for part, count in lengths.items() if len(part) <= ENTRY_BYTES)
        get = self.table.get
        return np.array([n if (n := get(part)) is not None else lengths[part] if part in lengths else self.cache[part]
                         for part in parts], dtype=np.int64)


def count_tokens(documents: DataFrame, definition: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: the id column, n_bytes (UTF-8) and n_tokens of the whole text.

    Counts equal those of the tokenizers library without added special tokens. A null text is empty.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((definition, frequent_pre_tokens(documents, definition, text_column)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, table = shared.value
        cuts, lookup = pre_token_cuts(definition), LengthLookup(definition, table)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            totals = np.zeros(len(offsets) - 1, dtype=np.int64)
            for low, high in text_slices(offsets):
                parts, first = cut_texts(data, offsets[low:high + 1], cuts)
                coded = parts.dictionary_encode()
                lengths = lookup.counts(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
                running = np.concatenate([[0], np.cumsum(lengths)])
                totals[low:high] = np.diff(running[first])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(totals)],
                                             [id_column, "n_bytes", "n_tokens"])

    id_type = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, f"`{id_column}` {id_type}, n_bytes bigint, n_tokens bigint")


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds the limit of 512 tokens."""
    counted = count_tokens(read_table(spark, root, "documents"), read_definition())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
