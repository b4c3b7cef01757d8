"""Rule counts against a plain recount, and verdicts on labelled texts that the forests have not seen."""

import re
from collections import Counter

import numpy as np

from ledgerlark.llm import anomaly_rules
from tests.llm.helpers import by_text, documents, odd_texts, prose

LABELS = "doc_id bigint, quality int, toxic int"


def _plain_counts(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, covered = word.findall(text or ""), set()
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    again = Counter(windows)
    for k, window in enumerate(windows):
        if again[window] > 1:
            covered |= set(range(k, k + 8))
    lines = [line for line in (text or "").split("\n") if word.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_recount(spark):
    phrase = "One two, three four five six seven éight nine"
    rows = odd_texts() + [(30, f"{phrase} x {phrase} y {phrase.lower()}"), (31, "a b\na b\r\n\n \n\na b\n a b\nA b"), (32, "# | <x> 100% \x0b &c"),
                          (33, "so " * 25), (34, prose(8, 19)), (35, prose(8, 20)), (36, "x y z w v u t s " * 3 + prose(9, 40))]
    got = anomaly_rules.judge_documents(documents(spark, rows, extra=True), spark.createDataFrame([(1, 1, 0), (2, None, 0)], LABELS)).collect()
    wanted = []
    for doc_id, text in rows:
        counts = _plain_counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        wanted.append((doc_id, *counts, failed, not failed, ""))
    assert by_text(map(tuple, got)) == by_text(wanted)
    assert anomaly_rules.judge_documents(documents(spark, []), spark.createDataFrame([], LABELS)).count() == 0


def test_unseen_bad_texts_go_and_good_ones_stay(spark):
    # Made-up junk: ordinary text in which every word ends in symbols.
    rows = [(i, prose(100 + i, 60 + i % 90)) for i in range(600)]
    rows = [(i, " ".join(word + "&&%" for word in text.split()) if i % 10 == 0 else text) for i, text in rows]
    labels = spark.createDataFrame([(i, int(i % 10 != 0), 0) for i in range(400)], LABELS)
    got = {r.doc_id: r for r in anomaly_rules.judge_documents(documents(spark, rows), labels).collect()}
    unseen = range(400, 600)
    assert not any(got[i].kept for i in unseen if i % 10 == 0)
    assert np.mean([got[i].kept for i in unseen if i % 10]) > 0.97
    assert "symbols" in got[400].unusual


def test_lonely_values_have_short_paths():
    values = np.concatenate([np.random.default_rng(1).normal(size=500), [40.0]])
    scores = anomaly_rules.IsolationForest.grow(values).score(np.array([0.0, 40.0, -40.0]))
    assert scores[0] < 0.5 < scores[1]
    assert len(set(anomaly_rules.IsolationForest.grow(np.ones(9)).score(np.array([0.0, 1.0, 2.0])))) == 1


def test_every_labelled_document_counts(spark):
    # Made-up counts of 30,000 texts, of which a few hundred bad ones are full of symbols: more than a few thousand rows would show.
    names = anomaly_rules.COUNTS + anomaly_rules.MORE_COUNTS
    columns = ["100 + pmod(xxhash64(id, 1), 50)", "500 + pmod(xxhash64(id, 2), 97)", "if(id % 100 = 0, 90, id % 3)", "0", "0", "1 + id % 4", "id % 11", "id % 7", "id % 13"]
    labelled = spark.range(30_000).selectExpr(*(f"cast({column} as bigint) as {name}" for name, column in zip(names, columns, strict=True)), "id % 100 != 0 as good", "xxhash64(id) as draw")
    forests = anomaly_rules.grow_forests(labelled, 30_000)
    for bad, good in anomaly_rules.count_leaves(labelled, forests):
        assert (bad.sum(), good.sum()) == (300, 29_700)
    assert [name for name, _, _ in anomaly_rules.AnomalyRules.fit(labelled).forests] == ["symbols"]
