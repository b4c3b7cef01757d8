"""Operators on single texts: sharding, tokens, quality, fingerprints."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlark.llm import byte_bpe, lexicon_fingerprints, rule_quality, shard_shuffle, token_counts
from tests.llm.helpers import by_text, documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER_FILE))
    found.no_truncation()
    found.no_padding()
    return found


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(rows):
    numbers = np.arange(rows)
    places = shard_shuffle.permute(numbers, rows)
    assert sorted(places) == list(range(rows))
    assert (shard_shuffle.row_at(places, rows) == numbers).all()


def test_shards_are_even_gapless_and_repeatable(spark):
    got = shard_shuffle.shard_documents(documents(spark, extra=True), shards=4).collect()
    sizes = {}
    for row in got:
        sizes.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in sizes.values())
    assert sorted(map(len, sizes.values())) == [4, 4, 4, 5]
    assert by_text((r.doc_id, r.size, r.text_crc32) for r in got) == by_text(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in odd_texts())
    again = shard_shuffle.shard_documents(documents(spark, odd_texts()[::-1]), shards=4).collect()
    assert by_text(map(tuple, got)) == by_text(map(tuple, again))
    assert shard_shuffle.shard_documents(documents(spark, [])).count() == 0


def test_tokens_equal_the_whole_text_encoding(spark, tokenizer):
    rnd = random.Random(3)
    pieces = ["'s", "don't", "''s", " ", "  ", "\n", "\t", "\xa0", "\x85", "a", "é", "漢", "1", "½", "!", "$$", "<|endoftext|>", "<|", "|>", "_", "'", "re", "\r"]
    rows = odd_texts() + [(100 + i, "".join(rnd.choices(pieces, k=rnd.randrange(14)))) for i in range(3000)]
    wanted = [(i, t or "", tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    definition = byte_bpe.read_definition()
    got = byte_bpe.encode_texts(documents(spark, rows, extra=True), definition).collect()
    assert by_text((r.doc_id, r.decoded, r.ids) for r in got) == by_text(wanted)
    digests = byte_bpe.digest_round_trips(documents(spark, rows), definition).collect()
    assert by_text((r.ids_sha256, r.decoded_sha256) for r in digests) == by_text(
        (hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(t.encode()).hexdigest()) for _, t, ids in wanted)
    counts = token_counts.count_tokens(documents(spark, rows, extra=True), definition).collect()
    assert by_text(map(tuple, counts)) == by_text((i, len(t.encode()), len(ids)) for i, t, ids in wanted)
    assert token_counts.count_tokens(documents(spark, []), definition).count() == 0


def test_shared_table_holds_only_frequent_pre_tokens(spark):
    # Made-up texts: one word in all of them, and 12,000 words that occur twice each.
    rows = [(i, "the " * 10 + " ".join(f"w{i * 20 + k}" for k in range(20)) + " end") for i in range(600)] * 2
    table = token_counts.frequent_pre_tokens(documents(spark, rows).repartition(3), byte_bpe.read_definition())
    assert {part.strip() for part in table} == {b"the", b"end"}
    assert token_counts.frequent_pre_tokens(documents(spark, []), byte_bpe.read_definition()) == {}


def test_quality_rules_tell_held_out_junk(spark):
    # Made-up junk: symbols after every word, and one word repeated.
    rows = [(i, prose(i, 60) if i % 3 else ("spam " * 60 if i % 2 else prose(i, 60).replace(" ", "%%% "))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in rule_quality.score_documents(documents(spark, rows + [(None, None), (400, "")], extra=True), labels).collect()}
    held = [got[i] for i in range(300) if got[i].held_out]
    assert len(held) > 30 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 302
    kept = rule_quality.keep_good_texts(documents(spark, rows), labels)
    assert kept.columns == documents(spark).columns and {r.doc_id for r in kept.select("doc_id").collect()} == {i for i in range(300) if i % 3}


def test_quality_without_labels_is_even(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in rule_quality.score_documents(documents(spark), labels).collect()} == {0.5}
    assert rule_quality.score_documents(documents(spark, []), labels).count() == 0


def test_fingerprints_follow_edits_and_order(spark):
    rows = [(i * 3, prose(i, 80)) for i in range(60)] + [(500, prose(1, 80)), (501, None), (502, "")]
    got = {r.doc_id: r for r in lexicon_fingerprints.compare_with_edits(documents(spark, rows[::-1], extra=True)).collect()}
    texts = [t or "" for _, t in rows]
    for (i, _), own, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        half = len(own) // 2
        assert got[i].edited_sha256 == hashlib.sha256((own[:len(own) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    assert got[3].fingerprint == got[500].fingerprint and got[501].fingerprint == got[502].fingerprint and got[501].near_next == 1
    assert sum(r.near_edited for r in got.values()) > 2 * sum(r.near_next for r in got.values())
    assert lexicon_fingerprints.compare_with_edits(documents(spark, [])).count() == 0
    odd = lexicon_fingerprints.compare_with_edits(documents(spark))
    assert odd.count() == len(odd_texts())


def test_texts_of_a_rare_language_keep_their_terms(spark):
    # Made-up texts: two of 402 have words of their own, and differ in one of them.
    rare = " ".join(f"sana{i}" for i in range(100))
    rows = [(i, prose(i, 40)) for i in range(400)] + [(1000, rare), (1001, rare.replace("sana50", "muutos"))]
    texts = documents(spark, rows)
    marked = lexicon_fingerprints.with_fingerprint(texts, "text", lexicon_fingerprints.common_terms(texts), "slots").where("doc_id >= 1000")
    a, b = (marked.where(F.col("doc_id") == i).select(F.col("slots").alias(f"slots_{i}")) for i in (1000, 1001))
    assert 0.9 < a.crossJoin(b).select(lexicon_fingerprints.likeness("slots_1000", "slots_1001")).first()[0] < 1


def test_next_row_crosses_buckets(spark):
    frame = spark.range(9000).select((F.col("id") * 7 % 9000).alias("k"), F.col("id").cast("string").alias("v"))
    got = lexicon_fingerprints.with_next(frame.withColumn("own", F.col("k")), "k", "v", ["own"])
    assert got.count() == 9000 and got.where("next_own <> (k + 1) % 9000").count() == 0
