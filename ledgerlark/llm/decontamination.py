"""Finds benchmark passages inside documents by winnowed fingerprints.

Both sides keep the smallest word-gram hash of every sliding window. Two texts that share a run of
`window` words keep the same gram of it, so joining the kept grams meets every such run. Each meeting is
then extended word by word, and only runs that really agree over a whole window count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.staging import stage
from ledgerlark.llm.words import ALPHANUMERIC, find_words, text_bytes, text_slices
from ledgerlark.tables import read_table

WINDOW_WORDS = 10

# Benchmark rows are repeated under this many salts, so that a passage found in very many documents
# is compared by as many tasks.
SALTS = 16

# Fixed size of the filter that documents' grams pass before the join: 2**24 bits, 2 MB.
FILTER_BITS = 24
_BITS_PER_BLOCK = 32768

_SPOT_TYPE = pa.list_(pa.struct([("span", pa.int32()), ("print", pa.int64()), ("gram_at", pa.int32()),
                                 ("context_at", pa.int32()), ("context", pa.string())]))
_SPOT_DDL = "array<struct<span int, print bigint, gram_at int, context_at int, context string>>"


def gram_size(span: int) -> int:
    """Words per gram, so that a run of `span` words holds several grams to choose from."""
    return (span + 1) // 2


def winnow(prints: np.ndarray, at: np.ndarray, choose_from: int) -> np.ndarray:
    """Indexes of the smallest gram of each `choose_from` consecutive grams, the last one on a tie.

    The choice depends on nothing outside those grams, so equal runs of words choose alike.
    """
    count = len(prints) - choose_from + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    best, chosen = prints[:count].copy(), np.arange(count)
    for i in range(1, choose_from):
        other = prints[i:i + count]
        better = other <= best
        best = np.where(better, other, best)
        chosen = np.where(better, np.arange(i, i + count), chosen)
    whole = at[choose_from - 1:] - at[:count] == choose_from - 1
    return np.unique(chosen[whole])


def _spots(texts: pa.Array, spans: list[int], keep: np.ndarray | None,
           short_only_whole: int | None = None) -> tuple[np.ndarray, list[list[dict]]]:
    """Word counts of the texts, and their winnowed grams with the words around them.

    `keep` is the filter of wanted grams. With `short_only_whole`, a text takes part in the span
    of its own length when it is shorter than that window, and else in the whole window only.
    """
    data, offsets = text_bytes(texts)
    counts, found = np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
    for low, high in text_slices(offsets):
        words = find_words(data, offsets[low:high + 1], ALPHANUMERIC)
        counts[low:high] = words.counts()
        hashes = words.hashes()
        for span in spans:
            size = gram_size(span)
            prints, at = words.gram_hashes(hashes, size)
            prints = (prints ^ np.uint64(span)).view(np.int64)
            chosen = winnow(prints, at, span - size + 1)
            if keep is not None:
                cell = prints[chosen] & ((1 << FILTER_BITS) - 1)
                chosen = chosen[keep[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1]
            rows = np.searchsorted(words.first, at[chosen], side="right") - 1
            for gram, row in zip(chosen.tolist(), rows.tolist(), strict=True):
                first, stop, where = int(words.first[row]), int(words.first[row + 1]), int(at[gram])
                if short_only_whole and span != min(stop - first, short_only_whole):
                    continue
                left, right = max(first, where - (span - size)), min(stop, where + span)
                found[low + row].append({"span": span, "print": int(prints[gram]), "gram_at": where - left,
                                         "context_at": left - first, "context": words.text(left, right)})
    return counts, found


def item_spots(benchmark: DataFrame, window: int) -> DataFrame:
    """Winnowed grams of the benchmark texts: item_id, span, print, gram_at, context."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = _spots(batch.column("text"), list(range(1, window + 1)), None, window)
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, _SPOT_TYPE)], ["item_id", "spots"])

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(scan, f"item_id string, spots {_SPOT_DDL}")
            .select("item_id", F.inline("spots")).drop("context_at").distinct())


def gram_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of the benchmark's grams, of fixed size however many there are."""
    cell = F.col("print").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    blocks = (items.groupBy(F.floor(cell / _BITS_PER_BLOCK).cast("int").alias("block"))
              .agg(F.bitmap_construct_agg(cell % _BITS_PER_BLOCK).alias("bits")).collect())
    bitmap = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    width = _BITS_PER_BLOCK // 8
    for row in blocks:
        bitmap[row["block"] * width:(row["block"] + 1) * width] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return bitmap


def _extend(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow each meeting of two grams over all equal words around it."""
    for batch in pairs:
        row_keys, item_ids, starts, stops = [], [], [], []
        for pair in batch.to_pylist():
            ours, theirs = pair["context"].split(" "), pair["item_context"].split(" ")
            i, j, left, right = pair["gram_at"], pair["item_gram_at"], 0, 0
            while left < min(i, j) and ours[i - left - 1] == theirs[j - left - 1]:
                left += 1
            while right < min(len(ours) - i, len(theirs) - j) and ours[i + right] == theirs[j + right]:
                right += 1
            if left + right >= pair["span"]:
                row_keys.append(pair["row_key"])
                item_ids.append(pair["item_id"])
                starts.append(pair["context_at"] + i - left)
                stops.append(pair["context_at"] + i + right)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row_keys, pa.string()), pa.array(item_ids, pa.string()), pa.array(starts, pa.int64()),
             pa.array(stops, pa.int64())], ["row_key", "item_id", "start_word", "end_word"])


def find_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Scan documents for benchmark passages.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A passage is
    `window` consecutive words of a benchmark text, or the whole text where that is shorter.

    Returns two frames. `scanned` has a row per document: doc_id, row_key, n_words. `overlaps` has
    the shared runs: row_key, item_id, and the document's words from start_word up to end_word. Rows
    that repeat both doc_id and text share a row_key. Null texts have no words; an empty benchmark
    gives no overlaps.
    """
    spark = documents.sparkSession
    items = stage(item_spots(benchmark, window), "benchmark-grams")
    spans = [row["span"] for row in items.select("span").distinct().collect()]
    bits = spark.sparkContext.broadcast(gram_filter(items))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = _spots(batch.column("text"), spans, bits.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(counts), pa.array(found, _SPOT_TYPE)],
                ["doc_id", "row_key", "n_words", "spots"])

    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.col("text").cast("string").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = stage(rows.mapInArrow(scan, f"doc_id {id_type}, row_key string, n_words bigint, spots {_SPOT_DDL}"),
                    "document-grams")
    ours = (scanned.where(F.size("spots") > 0).select("row_key", F.inline("spots"))
            .withColumn("salt", F.pmod(F.xxhash64("row_key", "context_at"), F.lit(SALTS)).cast("int")))
    theirs = items.select("item_id", "span", "print", F.col("gram_at").alias("item_gram_at"),
                          F.col("context").alias("item_context"),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    overlaps = ours.join(theirs, ["span", "print", "salt"]).mapInArrow(
        _extend, "row_key string, item_id string, start_word bigint, end_word bigint")
    return scanned.select("doc_id", "row_key", "n_words"), overlaps


def row_key(id_column: str, text_column: str):
    """Names a row by its id and text, since ids may be missing or repeat."""
    return F.concat_ws(":", F.col(id_column).cast("string"), F.hex(F.xxhash64(F.col(text_column))))


def measure_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: n_words, the words inside benchmark passages (n_hit), and the items they come from.

    `items` lists the item ids as sorted strings; a benchmark row without an id still marks words.
    """
    scanned, overlaps = find_overlaps(documents, benchmark, window)
    runs = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start_word", "end_word"))),
        F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("reach")),
        lambda done, run: F.struct(
            (done["hit"] + F.greatest(F.lit(0).cast("bigint"), run["end_word"] - F.greatest(run["start_word"], done["reach"]))).alias("hit"),
            F.greatest(done["reach"], run["end_word"]).alias("reach")))
    hits = overlaps.groupBy("row_key").agg(runs["hit"].alias("n_hit"),
                                           F.array_sort(F.collect_set("item_id")).alias("items"))
    return (scanned.join(hits, "row_key", "left")
            .select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    _, overlaps = find_overlaps(documents, benchmark, window)
    tainted = overlaps.select("row_key").distinct().withColumnRenamed("row_key", "_tainted_key")
    return documents.join(tainted, row_key("doc_id", "text") == F.col("_tainted_key"), "left_anti")


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found."""
    measured = measure_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return measured.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
