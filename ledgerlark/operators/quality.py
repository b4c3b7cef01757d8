"""Ingest quality reports derived from the parsed CSV records.

All of them read the same parsed frame (see `ledgerlark.sources.csv_text.parse_csv_objects`), so
an ingest job can stage it once and answer every report from the staged table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.operators.contract import APPRENTICE_CONTRACT, Contract
from ledgerlark.sources.csv_text import FAILED, LOADED, cells_under, data_records


def ingest_manifest(parsed: DataFrame) -> DataFrame:
    """One status row per data file with the number of records it contributes.

    n_rows is 0 for an empty file and NULL for a failed one. The count is a partial aggregate, so
    even one very large file costs a single pass and no skewed shuffle.
    """
    per_file = parsed.groupBy("object_key", "source_file", "status", "error").agg(
        F.count(F.when(F.col("record_number") >= 1, 1)).alias("_records"))
    return per_file.select(
        "object_key", "source_file", "status",
        F.when(F.col("status") != FAILED, F.col("_records")).cast("bigint").alias("n_rows"),
        "error")


def parse_problems(parsed: DataFrame, per_file: int = 5) -> DataFrame:
    """Records whose cell count differs from the header's, the first `per_file` of each file.

    The rank filter plans as a window group limit, so each task keeps at most `per_file` rows per
    file before the shuffle.
    """
    problems = data_records(parsed).where(F.col("n_cells") != F.size("header"))
    ranked = problems.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("object_key").orderBy("record_number")))
    return ranked.where(F.col("_rank") <= per_file).select(
        "object_key", "record_number",
        F.size("header").alias("expected_cells"),
        F.col("n_cells").alias("actual_cells"),
        "record")


def schema_drift(parsed: DataFrame, contract: Contract = APPRENTICE_CONTRACT) -> DataFrame:
    """Each readable file's raw header, the contract columns it lacks and the columns it adds.

    Names compare exactly, so 'OCCUPATION' and 'Region ' count as both missing and extra.
    """
    wanted = F.array(*[F.lit(s) for s in contract.sources])
    headers = parsed.where((F.col("record_number") == 0) & (F.col("status") != FAILED))
    return headers.select(
        "object_key", "source_file",
        F.col("header").alias("raw_columns"),
        F.filter(wanted, lambda name: ~F.array_contains(F.col("header"), name)).alias("missing_columns"),
        F.filter("header", lambda name: ~F.array_contains(wanted, name)).alias("extra_columns"),
    )


def cell_frequencies(parsed: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Distinct cleaned cell texts under the given exact headers, with their occurrence counts.

    Empty and NA cells are left out. The count is a partial aggregate by text.
    """
    values = F.explode(F.array(*[cells_under(h) for h in headers])).alias("raw_text")
    return (data_records(parsed).select(values)
            .where(F.col("raw_text").isNotNull())
            .groupBy("raw_text").agg(F.count("*").alias("n")))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a table, as one row."""
    return df.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def preview(df: DataFrame, n: int = 6) -> DataFrame:
    """The first n rows ordered by every column ascending, nulls last, with a position.

    Plans as a per-task top-n followed by a merge of n rows per task, so the sort never moves the
    table. Rows equal in every column are interchangeable.
    """
    order = [F.asc_nulls_last(c) for c in df.columns]
    head = df.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(position.alias("position"), *df.columns)


def exact_duplicates(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies; NULL equals NULL.

    Copies are rare, so the whole rows are not shuffled: a first aggregate counts a 64-bit hash
    of every row (a narrow shuffle), rows whose hash occurs more than once are kept by a
    semi-join, and only those candidates are grouped on every column. A hash collision only adds
    candidates, which the exact grouping then rejects. Both aggregates are partial, so a group of
    copies holding a large share of the table collapses map-side.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    hashed = df.withColumn("_row_hash", row_hash)
    repeated = (hashed.groupBy("_row_hash").agg(F.count("*").alias("_n"))
                .where(F.col("_n") > 1).select("_row_hash"))
    candidates = hashed.join(repeated, "_row_hash", "left_semi").drop("_row_hash")
    return (candidates.groupBy(*df.columns).agg(F.count("*").alias(count_name))
            .where(F.col(count_name) > 1))


def loaded_only(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == LOADED)
