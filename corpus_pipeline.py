"""Prepares the documents table for training: good texts, one of each group of near copies, no benchmark passages, as token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.llm.byte_bpe import encode_texts, read_definition
from ledgerlark.llm.decontamination import drop_contaminated
from ledgerlark.llm.near_duplicates import keep_one_of_each_group
from ledgerlark.llm.rule_quality import keep_good_texts
from ledgerlark.llm.staging import stage
from ledgerlark.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from the labels table reject."""
    return keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining text, and the text that they decode to."""
    return encode_texts(docs, read_definition())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
