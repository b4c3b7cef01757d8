"""The audit of sources against a plain count over every document, source and term."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlark.llm import source_audit
from tests.llm.helpers import DOCUMENTS, by_text, lower_ascii


def _plain_audit(rows, least=10, top=10):
    texts = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))) for _, text, lang, source, _ in rows]
    wanted = []
    for lang in {t[0] for t in texts}:
        own = [(source, terms) for of, source, terms in texts if of == lang]
        held = Counter(term for _, terms in own for term in set(terms))
        kept = {term for term, n in held.items() if n >= least}
        counts = {source: Counter() for source, _ in own}
        for source, terms in own:
            counts[source].update(t for t in terms if t in kept)
        counts[None] = sum(counts.values(), Counter())

        def p(source, term):
            return 1 + 1_000_000_000 * (counts[source][term] + 2) // (counts[source].total() + 2 * len(kept))

        def gap(a, b):
            return (a - b) * (a - b) // (a + b)

        for source in counts.keys() - {None}:
            pairs = [(-sum(gap(p(source, t), p(other, t)) for t in kept), other) for other in counts.keys() - {None, source}]
            terms = [(-gap(p(source, t), p(None, t)), t) for t in kept if counts[source][t] and p(source, t) > p(None, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                wanted += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return wanted


def _made_up():
    rnd = random.Random(3)
    words = [f"{a}{b}" for a in ("Wind", "river", "über", "mañana", "漢字", "a") for b in ("", "s", "é", "Z", "x1y", "-")]
    rows = []
    for i in range(400):
        lang, source = rnd.choice(["en", "en", "de", None]), rnd.choice(["a", "b", "b", "b", "é", None])
        skew = rnd.sample(words, 8) if source != "b" else words[:12]
        rows.append((i, " ".join(rnd.choice(skew) for _ in range(rnd.randrange(0, 40))), lang, source, None))
    # Copies within and across sources, repeated rows, null and blank texts, sources without terms, a language without kept terms.
    copies = [(1000 + i, rows[7][1], "en", "ab"[i % 5 == 0], None) for i in range(90)]
    return rows + copies + rows[:5] + [(2000, None, "en", "a", None), (2001, " \n1 2", "en", "empty", None), (2002, "only here", "fr", "a", None),
                                       (2003, "and there", "fr", "b", None), (2004, "wind " * 30_000, "en", "long", None), (2005, "x", "it", "a", None)]


def test_audit_equals_plain_counts(spark):
    rows = _made_up()
    table = spark.createDataFrame(rows, DOCUMENTS).repartition(3).withColumns({"term": F.lit(1), "id": F.lit("x"), "digest": F.lit(2), "n": F.lit(3)})
    assert by_text(map(tuple, source_audit.audit_sources(table).collect())) == by_text(_plain_audit(rows))


def test_no_documents_give_no_rows(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    row = spark.sql("SELECT 4000000000000 AS n, 9000000000001 AS total, 3 AS terms, 0 AS none").select(
        source_audit.share("n", "total", "terms").alias("p"), source_audit.share("n", "none", "none").alias("q")).first()
    assert (row.p, row.q) == (1 + 1_000_000_000 * 4_000_000_000_002 // 9_000_000_000_007, None)
