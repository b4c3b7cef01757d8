"""Shows how the sources of each language differ in the words they use.

Copies are collapsed first: each text of a language is kept once with the number of its copies in every source, tokenised
once, and its term counts are weighted by those numbers. Term shares are smoothed and compared in integers, so results are exact.
Two sources are compared over the terms that both use. What the terms of only one of them add follows from how many of
its terms have each count, and what the terms of neither add is the same for all of them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.graph import merge_join, salted_join
from ledgerlark.llm.staging import stage
from ledgerlark.tables import read_table

# A term counts when at least this many documents of its language hold it.
LEAST_DOCUMENTS = 10
# Telling terms that are listed for each source.
TOP_TERMS = 10
# Shares are integers in billionths.
UNIT = 1_000_000_000

# Letters and non-ASCII characters, in lower-cased UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
# Counted terms that a task holds before it passes them on.
HELD_TERMS = 1 << 19


def collapse_copies(documents: DataFrame) -> DataFrame:
    """Each distinct text of a language once: lang, text, and the number of its copies per source. Nulls read as ''."""
    rows = (documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
            .withColumn("digest", F.sha2("text", 256)))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    copies = (rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return merge_join(texts, copies, ["lang", "digest"]).select("lang", "text", "sources")


def count_terms(collapsed: DataFrame) -> DataFrame:
    """lang, source, term, its occurrences there (n) and the documents that hold it."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, text, sources in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = _TERM.findall(text.lower())
                once = Counter(terms) if any(s["copies"] > 1 for s in sources) else {}
                for source in sources:
                    occurrences, holders = found[lang, source["source"]]
                    if (copies := source["copies"]) == 1:
                        occurrences.update(terms)
                        holders.update(set(terms))
                    else:
                        occurrences.update({term: n * copies for term, n in once.items()})
                        holders.update(dict.fromkeys(once, copies))
                if len(terms) and sum(len(holders) for _, holders in found.values()) >= HELD_TERMS:
                    yield from passed_on(found)
        yield from passed_on(found)

    def passed_on(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, holders) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(holders), pa.string()), pa.array([source] * len(holders), pa.string()),
                 pa.array(list(holders), pa.binary()).cast(pa.string()), pa.array([occurrences[term] for term in holders], pa.int64()),
                 pa.array(list(holders.values()), pa.int64())], ["lang", "source", "term", "n", "documents"])
        found.clear()

    return (collapsed.select("lang", F.col("text").cast("binary"), "sources")
            .mapInArrow(tally, "lang string, source string, term string, n bigint, documents bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(count: str | int, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, from 1: exact for counts of any size, null when there are no terms."""
    return F.expr(f"1 + (CAST({count} + 2 AS DECIMAL(20,0)) * {UNIT}) DIV NULLIF(CAST({total} + 2 * {terms} AS DECIMAL(20,0)), 0)").cast("bigint")


def gap(p: str, q: str) -> Column:
    """How far two shares lie apart: the squared difference by the sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def shared_gaps(used: DataFrame) -> DataFrame:
    """For pairs of sources (ids a and b): what the terms that both use add to their gap, beyond what each adds alone.

    `used` has for every term the sources that use it, as structs of id, share p, and the share z of unused terms.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            term = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            ids, p, z = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in lists.flatten().flatten())
            names, ids = np.unique(ids, return_inverse=True)
            order = np.lexsort((ids, term))
            term, ids, p, z = term[order], ids[order], p[order], z[order]
            sums: Counter = Counter()
            step = 1
            while len(at := np.flatnonzero(term[step:] == term[:-step])):
                b = at + step
                more = _gaps(p[at], p[b]) - _gaps(p[at], z[b]) - _gaps(z[at], p[b]) + _gaps(z[at], z[b])
                pairs, place = np.unique(ids[at] * len(names) + ids[b], return_inverse=True)
                total = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(total, place, more)
                sums.update(dict(zip(pairs.tolist(), total.tolist(), strict=True)))
                step += 1
            pairs = np.array(list(sums), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names[pairs // max(len(names), 1)]), pa.array(names[pairs % max(len(names), 1)]),
                                              pa.array(list(sums.values()), pa.int64())], ["a", "b", "value"])

    return used.select("used").mapInArrow(compare, "a bigint, b bigint, value bigint")


def audit_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source lies from the others, and its telling terms.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; those in fewer than `least` documents of the language are
    left out. `pair` rows rank all other sources of the language by the summed gap of their term shares. `term` rows are the `top`
    terms that the source uses more than its language does. Null text, lang and source read as ''; a source without terms
    still has its pairs, with value 0 where the language has no terms. Equal values rank by item.
    """
    counts = stage(count_terms(collapse_copies(documents)), "source-terms")
    held = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("in_lang")).where(F.col("documents") >= least)
    kept = stage(merge_join(counts.drop("documents"), held.drop("documents"), ["lang", "term"]), "kept-terms")
    langs = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
              .join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
              .withColumn("id", F.monotonically_increasing_id()))
    groups = stage(groups.withColumn("z", share(0, "total", "terms")), "source-groups")
    used = stage(salted_join(kept, groups, ["lang", "source"], merge=False)
                 .select("lang", "source", "term", "id", "z", share("n", "total", "terms").alias("p"), share("in_lang", "lang_total", "terms").alias("q")), "term-shares")

    # Every pair of sources starts with the gap of the terms that neither uses, as if that were all terms.
    others = groups.select("lang", F.col("id").alias("b"), F.col("z").alias("other_z"))
    neither = (groups.join(others, "lang").where("id < b")
               .select(F.col("id").alias("a"), "b", F.coalesce(gap("z", "other_z") * F.col("terms"), F.lit(0)).alias("value")))
    alone = (used.groupBy("lang", "id", "z", "p").agg(F.count(F.lit(1)).alias("terms")).join(others, "lang").where("id <> b")
             .select(F.col("id").alias("a"), "b", ((gap("p", "other_z") - gap("z", "other_z")) * F.col("terms")).alias("value")))
    both = shared_gaps(used.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "z")).alias("used")))
    values = (neither.unionByName(alone).unionByName(both).groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
              .agg(F.sum("value").alias("value")))
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    pairs = (stage(values, "source-pairs").select(ends.alias("ends"), "value").select("ends.*", "value")
             .join(groups.select("id", "lang", "source"), "id").join(groups.select(F.col("id").alias("other"), F.col("source").alias("item")), "other"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = used.where("p > q").select("lang", "source", F.col("term").alias("item"), gap("p", "q").alias("value"))
    ranked = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    result = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select("lang", "source", "part", "item", "value", "rank")
    return result.unionByName(ranked.select(*result.columns))


def run_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return audit_sources(read_table(spark, root, "documents"))
