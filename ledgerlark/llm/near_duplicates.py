"""Groups documents whose word shingles overlap: an exact Jaccard join over grouped prefixes.

Shingles are ordered by how many documents hold them: those of a single document first, then rare, then
frequent ones. Two similar documents must then share a shingle among the first quarter of each (their
prefixes), and a document whose prefix is all its own needs no comparison at all. Documents with equal
prefixes and sizes are joined as one group, and only members of group pairs that pass the size and
position bounds are compared in full.

Large groups of copies are never compared pair by pair. A first pass compares each group with the most
central one of each shared shingle. A second pass compares only what the first left in different
components, so every link between components is still found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.graph import connected_components, join_wide, merge_join, salted_join
from ledgerlark.llm.staging import stage, store
from ledgerlark.llm.words import NOT_SPACE, find_words, text_bytes, text_slices
from ledgerlark.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Shingles in at least this many documents come last in the common order.
FREQUENT = 64

# Bits of the two fixed-size bitmaps that tell shared and frequent shingles: 16 MB each. A crowded bitmap
# takes more shingles for shared or frequent, which costs comparisons and never a link.
BITMAP_BITS = 27

# Shingles that a task gathers before it counts and passes them on.
GATHERED = 1 << 21

# Shingles in one record batch of described documents, unless a single document has more.
DESCRIBED = 1 << 18


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has its whole sequence as one."""
    data, offsets = text_bytes(texts)
    for low, high in text_slices(offsets):
        words = find_words(data, offsets[low:high + 1], NOT_SPACE)
        hashes = words.hashes()
        grams, at = words.gram_hashes(hashes, size)
        first = np.searchsorted(at, words.first)
        for row, count in enumerate(words.counts().tolist()):
            if count >= size:
                yield np.unique(grams[first[row]:first[row + 1]])
            elif count:
                own = hashes[words.first[row]:words.first[row + 1]].tobytes()
                yield np.frombuffer(hashlib.blake2b(own, digest_size=8).digest(), dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


def shared_shingles(documents: DataFrame, ranges: int) -> list[tuple[int, bytes, bytes]]:
    """Two bitmaps over hash cells in compressed parts: shingles that two or more documents hold, and frequent ones.

    Each task counts the shingles it has gathered, so a shingle of very many documents travels as a
    few counts. `ranges` (a power of two) splits the hashes into as many groups to sum. The driver only passes
    the parts on, and `unpack_bitmaps` puts them together where they are used.
    """
    range_bits = ranges.bit_length() - 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for grams in shingle_sets(batch.column(0)):
                waiting.append(grams)
                held += len(grams)
                if held >= GATHERED:
                    yield split(waiting)
                    waiting, held = [], 0
        if held:
            yield split(waiting)

    def split(waiting: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(waiting), return_counts=True)
        edges = np.searchsorted(grams, np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - range_bits))
        rest = (grams >> np.uint64(32 - range_bits)).astype(np.uint32)
        counts = np.minimum(counts, 255).astype(np.uint8)
        return pa.RecordBatch.from_arrays(
            [pa.array(range(ranges), pa.int32()), pa.array([part.tobytes() for part in np.split(rest, edges)], pa.binary()),
             pa.array([part.tobytes() for part in np.split(counts, edges)], pa.binary())], ["part", "grams", "counts"])

    def total(table: pa.Table) -> pa.Table:
        grams = np.frombuffer(b"".join(table.column("grams").to_pylist()), dtype=np.uint32)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.uint8)
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        first = np.flatnonzero(np.diff(grams, prepend=grams[:1] ^ np.uint32(1)))
        sums = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else np.zeros(0, dtype=np.int64)
        cells = grams[first] >> np.uint32(32 - (BITMAP_BITS - range_bits))
        bitmaps = []
        for least in (2, FREQUENT):
            bits = np.zeros(1 << (BITMAP_BITS - range_bits), dtype=bool)
            bits[cells[sums >= least]] = True
            bitmaps.append(pa.array([pa.compress(np.packbits(bits, bitorder="little").tobytes(), "zstd", asbytes=True)], pa.binary()))
        return pa.table([table.column("part").slice(0, 1), *bitmaps], ["part", "shared", "frequent"])

    counted = (documents.select(F.col("text").cast("string")).mapInArrow(gather, "part int, grams binary, counts binary")
               .groupBy("part").applyInArrow(total, "part int, shared binary, frequent binary"))
    return [(row["part"], bytes(row["shared"]), bytes(row["frequent"])) for row in counted.toLocalIterator()]


def unpack_bitmaps(parts: list[tuple[int, bytes, bytes]], ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The bitmaps of shared and of frequent shingles; a range without shingles has no bit set."""
    width = (1 << BITMAP_BITS) // 8 // ranges
    bitmaps = np.zeros((2, ranges, width), dtype=np.uint8)
    for part, *packed in parts:
        for bitmap, data in zip(bitmaps, packed, strict=True):
            bitmap[part] = np.frombuffer(pa.decompress(data, width, "zstd"), dtype=np.uint8)
    return bitmaps[0].ravel(), bitmaps[1].ravel()


def _set_bits(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    cells = grams >> np.uint64(64 - BITMAP_BITS)
    return bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1


_MEMBER_DDL = "n_shingles bigint, set_key binary, group_key binary, grams array<bigint>, prefix array<struct<gram bigint, at int>>"


def _join_lists(parts: list[np.ndarray | None], kind: type) -> tuple[pa.Array, np.ndarray]:
    """Offsets of a list column, null where a part is None, and the values of all parts in a row."""
    sizes = [0 if part is None else len(part) for part in parts]
    offsets = pa.array(np.cumsum([0, *sizes]).astype(np.int32), mask=np.array([*(part is None for part in parts), False]))
    return offsets, np.concatenate([np.zeros(0, dtype=kind), *(part for part in parts if part is not None)])


def _member_batch(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    sizes, set_keys, group_keys, grams, prefixes, places = zip(*rows, strict=True)
    offsets, values = _join_lists(grams, np.int64)
    prefix_offsets, prefix = _join_lists(prefixes, np.int64)
    entries = pa.StructArray.from_arrays([pa.array(prefix), pa.array(_join_lists(places, np.int32)[1])], ["gram", "at"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes, pa.int64()), pa.array(set_keys, pa.binary()), pa.array(group_keys, pa.binary()),
         pa.ListArray.from_arrays(offsets, pa.array(values)), pa.ListArray.from_arrays(prefix_offsets, entries)],
        ["doc_id", "n_shingles", "set_key", "group_key", "grams", "prefix"])


def mark_members(documents: DataFrame, percent: int) -> DataFrame:
    """A row per document: its id, n_shingles, and for documents that may have a partner, keys and shingles.

    set_key names the shingle set, group_key the prefix and size; prefix lists the shared shingles of the
    prefix with their positions in the common order.
    """
    spark = documents.sparkSession
    ranges = min(1 << max(6, (4 * documents.rdd.getNumPartitions() - 1).bit_length()), 1 << 16)
    bitmaps = spark.sparkContext.broadcast(shared_shingles(documents, ranges))

    def describe(grams: np.ndarray, shared: np.ndarray, frequent: np.ndarray) -> tuple:
        length = len(grams) - -(-percent * len(grams) // 100) + 1
        level = _set_bits(shared, grams)
        if not len(grams) or len(grams) - np.count_nonzero(level) >= length:
            return len(grams), None, None, None, None, None
        order = np.argsort(level + _set_bits(frequent, grams), kind="stable")[:length]
        prefix = grams[order]
        kept = np.flatnonzero(level[order])
        return (len(grams), hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                hashlib.blake2b(prefix.tobytes() + b"%d" % len(grams), digest_size=16).digest(), grams.view(np.int64),
                prefix[kept].view(np.int64), kept.astype(np.int32))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, frequent = unpack_bitmaps(bitmaps.value, ranges)
        for batch in batches:
            done, rows, held = 0, [], 0
            for grams in shingle_sets(batch.column(1)):
                rows.append(describe(grams, shared, frequent))
                held += len(grams)
                if held >= DESCRIBED or done + len(rows) == len(batch):
                    yield _member_batch(batch.column(0).slice(done, len(rows)), rows)
                    done, rows, held = done + len(rows), [], 0

    id_type = documents.schema["doc_id"].dataType.simpleString()
    members = stage(documents.select("doc_id", F.col("text").cast("string").alias("text"))
                    .mapInArrow(mark, f"doc_id {id_type}, {_MEMBER_DDL}"), "shingle-members")
    bitmaps.destroy()
    return members


def _may_link(percent: int, a: str, b: str) -> Column:
    """Size and position bounds at the first shingle that two documents share."""
    size_a, size_b = F.col(f"{a}n_shingles"), F.col(f"{b}n_shingles")
    common = F.least(size_a - F.col(f"{a}at"), size_b - F.col(f"{b}at"))
    return 100 * common >= percent * (size_a + size_b - common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of shingle sets whose exact overlap reaches the threshold."""
    candidates = store(pairs.where("a <> b").distinct(), "candidates", rows=F.count(F.lit(1)))
    pairs = candidates.frame
    if not candidates.measured["rows"]:
        return pairs
    grams = {side: sets.select(F.col("node").alias(side), F.col("grams").alias(f"grams_{side}")) for side in ("a", "b")}
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (join_wide(join_wide(pairs, grams["b"], "b"), grams["a"], "a")
            .where(100 * common >= percent * (F.size("grams_a") + F.size("grams_b") - common)).select("a", "b"))


def find_components(members: DataFrame, percent: int) -> DataFrame:
    """Components of linked shingle sets: set_key and component, for documents with possible partners."""
    sets = members.where("set_key is not null").groupBy("set_key").agg(*(F.first(c).alias(c) for c in ("n_shingles", "group_key", "grams", "prefix")))
    sets = stage(sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    # A group goes by the smallest set in it, its lead.
    groups = stage(sets.groupBy("group_key").agg(F.min("node").alias("lead"), F.first("n_shingles").alias("n_shingles"),
                                                 F.first("prefix").alias("prefix")), "prefix-groups")
    nodes = stage(merge_join(sets.select("set_key", "node", "group_key"), groups.select("group_key", "lead"), ["group_key"]).drop("group_key"), "set-groups")

    # First pass: each group against the most central group of every shingle in its prefix.
    entries = groups.select("lead", "n_shingles", F.inline("prefix"))
    hubs = (entries.groupBy("gram").agg(F.min(F.struct("at", "lead", "n_shingles")).alias("hub"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("gram", *(F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("at", "lead", "n_shingles"))))
    group_pairs = (salted_join(entries, hubs, ["gram"]).where(_may_link(percent, "", "hub_")).select("lead", F.col("hub_lead").alias("b"))
                   .unionByName(groups.select("lead", F.col("lead").alias("b"))).distinct())
    links = _linked(merge_join(nodes.select(F.col("node").alias("a"), "lead"), group_pairs, ["lead"]).select("a", "b"), sets, percent)
    first = connected_components(links)
    labelled = stage(merge_join(nodes, first, ["node"], "left").withColumn("component", F.coalesce("component", "node")), "labelled-sets")

    # Second pass: shingles that still join different components, each row against those of other components.
    parts = labelled.select("lead", "component").distinct()
    entries = merge_join(parts, groups.select("lead", "n_shingles", "prefix"), ["lead"]).select("lead", "component", "n_shingles", F.inline("prefix"))
    mains = (entries.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("rows")).groupBy("gram")
             .agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
             .where("components > 1").select("gram", "main"))
    stored = store(salted_join(entries, mains, ["gram"]), "mixed-shingles", rows=F.count(F.lit(1)))
    if not stored.measured["rows"]:
        return labelled.select("set_key", "component")
    mixed = stored.frame
    rest = mixed.where("component <> main").select("gram", *(F.col(c).alias(f"rest_{c}") for c in ("lead", "component", "n_shingles", "at")))
    pairs = (salted_join(mixed, rest, ["gram"])
             .where((F.col("component") != F.col("rest_component")) & _may_link(percent, "", "rest_")
                    & ((F.col("component") == F.col("main")) | (F.col("component") < F.col("rest_component"))))
             .select("lead", "component", "rest_lead", "rest_component").distinct())
    a = labelled.select(F.col("node").alias("a"), "lead", "component")
    b = labelled.select(F.col("node").alias("b"), F.col("lead").alias("rest_lead"), F.col("component").alias("rest_component"))
    late = _linked(merge_join(merge_join(pairs, a, ["lead", "component"]), b, ["rest_lead", "rest_component"]).select("a", "b"), sets, percent)
    late = store(late, "late-links", rows=F.count(F.lit(1)))
    if not late.measured["rows"]:
        return labelled.select("set_key", "component")
    of_a, of_b = (labelled.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in ("a", "b"))
    bridges = merge_join(merge_join(late.frame, of_a, ["a"]), of_b, ["b"]).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    merged = connected_components(bridges).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return merge_join(labelled, merged, ["component"], "left").select("set_key", F.coalesce("into", "component").alias("component"))


def group_near_duplicates(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to in any number of steps.

    Words are separated by ASCII white space, A-Z lower-cased; shingles are the distinct runs of five
    words. Documents link when their sets overlap by at least `percent` of their union. A document without
    words, or a null text, is linked with nothing and is its own component.
    """
    members = mark_members(documents, percent)
    sets = stage(find_components(members, percent), "set-components")
    alone = members.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    partners = salted_join(members.where("set_key is not null").select("doc_id", "n_shingles", "set_key"), sets, ["set_key"])
    partners = stage(partners, "partners")
    smallest = partners.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return alone.unionByName(salted_join(partners, smallest, ["component"]).select("doc_id", "n_shingles", "component_id"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return group_near_duplicates(read_table(spark, root, "documents"))


def keep_one_of_each_group(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group of near copies, that of the smallest doc_id, with all its columns.

    Rows are told apart by id and text together, so a repeated or missing id takes no other text with it. Of rows that repeat
    both, one stays. Texts without words have no copies and all stay.
    """
    text = F.col("text").cast("string")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64(text).alias("text"))
    others = (group_near_duplicates(documents.select(row.alias("doc_id"), "text"), percent).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("row")).distinct())
    packed = documents.select(F.struct("*").alias("document"), row.alias("row"), F.coalesce(text, F.lit("")).rlike(r"^[ \t-\r]*$").alias("blank"))
    kept = merge_join(packed, others, ["row"], "left_anti")
    repeated = F.when(F.col("blank"), F.monotonically_increasing_id())
    return kept.withColumn("copy", repeated).dropDuplicates(["row", "copy"]).select("document.*")
