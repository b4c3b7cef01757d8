"""Run a reference SQL text in DuckDB over a folder of Parquet tables and compare multisets."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb


def duckdb_over(root: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[str]:
    return sorted(repr(tuple(_norm(x) for x in r)) for r in records)


def assert_same(df, con, sql: str) -> None:
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    assert df.columns == columns
    assert rows_of(df.collect()) == rows_of(result.fetchall())
