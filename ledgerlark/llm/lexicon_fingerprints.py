"""Fingerprints texts by their telling terms (I-Match), with a randomly divided lexicon.

The lexicon holds every term but the common ones, which say little about a text. A fingerprint has one slot for
each random part of the lexicon: the hash of the text's sorted distinct terms from that part. An edit changes only
the slots whose terms it touches, so the share of equal slots tells how alike two texts are. Rare terms
stay in the lexicon: each affects one slot only, and they are all that texts of a rare language or subject have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.tables import read_table

# Terms in more than this share of the documents are common. There are at most 5 times as many of them as an average
# document has terms, so their list stays small for any number of documents.
MOST_SHARE = 0.2

# Each term belongs to one of 8 x 16 lexicon parts, chosen by the bits of its hash.
GROUP_BITS = 3
PART_BITS = 4

# Documents of one bucket are put in order by one task; more documents make more buckets, up to a bound.
BUCKET_ROWS = 2000
MOST_BUCKETS = 8192


def term_hashes(text: Column) -> Column:
    """A 64-bit hash of each word: runs of letters and digits, lower-cased. Empty strings count as a word."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word))


def common_terms(documents: DataFrame, text_column: str = "text", most: float = MOST_SHARE) -> list[int]:
    """Hashes of the terms that occur in more than `most` of all documents; all others make up the lexicon."""
    terms = documents.select(F.explode(F.array_distinct(term_hashes(F.col(text_column)))).alias("term"))
    total = documents.count()
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("rows"))
    return sorted(row["term"] for row in counted.where(F.col("rows") > most * total).select("term").collect())


def _with_bits(terms: str, shift: int, bits: int, value: int) -> Column:
    """The terms whose hash has `value` in the `bits` bits from `shift` on."""
    mask, wanted = ((1 << bits) - 1) << shift, value << shift
    return F.filter(terms, lambda term: term.bitwiseAND(F.lit(mask)) == wanted)


def with_fingerprint(frame: DataFrame, text_column: str, common: list[int], name: str) -> DataFrame:
    """Add `name`: an array with one slot per lexicon part, null where the text has no term of the part.

    A text with only common terms has the hash of the whole text in its first slot.
    """
    terms = F.array_sort(F.array_distinct(F.filter(term_hashes(F.col(text_column)), lambda term: ~term.isin(common))))
    groups = [f"{name}_{group}" for group in range(1 << GROUP_BITS)]
    frame = (frame.withColumn(f"{name}_terms", terms)
             .withColumns({group: _with_bits(f"{name}_terms", 0, GROUP_BITS, value) for value, group in enumerate(groups)}))
    parts = [_with_bits(group, GROUP_BITS, PART_BITS, value) for group in groups for value in range(1 << PART_BITS)]
    frame = frame.withColumn(name, F.transform(F.array(*parts), lambda part: F.when(F.size(part) > 0, F.hash(part))))
    whole = F.array(F.hash(text_column), *[F.lit(None).cast("int")] * (len(parts) - 1))
    return frame.withColumn(name, F.when(F.size(f"{name}_terms") > 0, F.col(name)).otherwise(whole)).drop(f"{name}_terms", *groups)


def likeness(a: str, b: str) -> Column:
    """The share of slots that agree among those that either fingerprint fills: 0 to 1."""
    pairs = F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))
    filled = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    return F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / filled


def as_text(fingerprint: str) -> Column:
    """The slots in hexadecimal, joined by dashes; an empty slot leaves its place empty."""
    return F.array_join(F.transform(fingerprint, lambda slot: F.coalesce(F.lower(F.hex(slot.cast("bigint").bitwiseAND(0xFFFFFFFF))), F.lit(""))), "-")


def with_next(frame: DataFrame, key: str, tie: str, columns: list[str], first: Row | None = None) -> DataFrame:
    """Add next_<column> of the row that follows in ascending `key` (then `tie`); the first follows the last.

    `first` is that first row, for callers that know it. `key` is numeric, and rows without one come last. Rows are put in order in many buckets, whose
    bounds are quantiles of the key; each bucket also gets the first row of the next one.
    """
    total, least = frame.agg(F.count(F.lit(1)), F.min(key)).first()
    wanted = min(MOST_BUCKETS, max(2, -(-total // BUCKET_ROWS)))
    bounds = frame.agg(F.percentile_approx(key, [i / wanted for i in range(1, wanted)], 100_000)).first()[0] or []
    bounds = sorted({bound for bound in bounds if bound != least})
    # Binary search: the number of bounds at or below the key.
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    at_most = F.aggregate(F.lit(steps or [1]), F.lit(0), lambda found, step: found + F.when(
        F.try_element_at(F.lit(bounds or [0]), found + step) <= F.col(key), step if bounds else 0).otherwise(0))
    bucket = F.when(F.col(key).isNull(), len(bounds)).otherwise(at_most)
    placed = frame.withColumn("_own", bucket)
    opens = F.try_element_at(F.lit(bounds or [0]), F.greatest("_own", F.lit(1))) == F.col(key)
    placed = placed.withColumn("_bucket", F.explode(F.when((F.col("_own") > 0) & opens, F.array("_own", F.col("_own") - 1)).otherwise(F.array("_own"))))
    order = Window.partitionBy("_bucket").orderBy(F.asc_nulls_last(key), tie)
    followed = placed.withColumn("_next", F.lead(F.struct(*columns)).over(order)).where("_bucket = _own")
    first = first or frame.orderBy(F.asc_nulls_last(key), tie).select(*columns).first()
    wrap = F.struct(*(F.lit(first[c] if first else None).cast(frame.schema[c].dataType).alias(c) for c in columns))
    following = F.coalesce("_next", wrap)
    return followed.withColumns({f"next_{c}": following[c] for c in columns}).drop("_own", "_bucket", "_next")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and a copy whose last half is replaced by the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the likeness of
    the text's fingerprint to its edited copy's (near_edited) and to the next document's (near_next).
    A null text is empty; equal texts have equal fingerprints.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    common = common_terms(texts)
    # The first document is looked up by itself, so that finding it takes no fingerprints of the others.
    opening = texts.sparkSession.createDataFrame(texts.orderBy(F.asc_nulls_last("doc_id"), "text").take(1), texts.schema)
    first = with_fingerprint(opening, "text", common, "slots").first()
    paired = with_next(with_fingerprint(texts, "text", common, "slots"), "doc_id", "text", ["text", "slots"], first)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                                  F.substring("next_text", F.lit(1), half)))
    marked = with_fingerprint(edited, "edited", common, "edited_slots")
    return marked.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text("slots").alias("fingerprint"), as_text("edited_slots").alias("edited_fingerprint"),
        likeness("slots", "edited_slots").alias("near_edited"), likeness("slots", "next_slots").alias("near_next"))


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(read_table(spark, root, "documents"))
