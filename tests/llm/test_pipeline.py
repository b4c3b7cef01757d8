"""The corpus pipeline over made-up tables: what each stage must take out, and what must stay."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlark.llm import rule_quality
from ledgerlark.llm.decontamination import drop_contaminated
from tests.llm.helpers import documents, prose

LABELS = "doc_id bigint, quality int, toxic int"


def _junk(seed: int) -> str:
    # Made-up junk: short upper-case words between symbols.
    return " ".join(f"{word[:3].upper()}&&% ||" for word in prose(seed, 70).split())


@pytest.fixture()
def corpus(spark, scratch):
    passage = prose(900, 12)
    rows = [(i, _junk(i) if i % 4 == 3 else prose(i, 80)) for i in range(200)]
    rows += [(1000, rows[0][1]), (1001, rows[1][1] + " end"), (1002, prose(901, 40) + " " + passage + " " + prose(902, 40)), (1003, None)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 3), 0) for i in range(150)], LABELS).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, dict(rows)


def test_pipeline_keeps_clean_texts_once_and_encodes_them(spark, corpus):
    root, texts = corpus
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    good = {i for i in range(200) if i % 4 != 3}
    assert good <= got.keys()
    assert not got.keys() & {i for i in range(200) if i % 4 == 3} and not got.keys() & {1000, 1001, 1002}
    for i in good:
        assert got[i].decoded == texts[i]


def test_filters_keep_clashing_columns_and_take_empty_tables(spark, corpus):
    root, _ = corpus
    labels, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("labels", "benchmark"))
    table = spark.read.parquet(f"{root}/documents.parquet").withColumns({name: F.lit(name) for name in ("_statistics", "statistics", "document", "label", "row_key")})
    for keep in (lambda docs: rule_quality.keep_good_texts(docs, labels), lambda docs: drop_contaminated(docs, benchmark)):
        kept = keep(table)
        assert kept.columns == table.columns
        assert kept.where("statistics = 'statistics' AND row_key = 'row_key'").count() > 100
        assert keep(table.limit(0)).count() == 0
