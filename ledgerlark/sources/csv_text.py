"""Parse CSV bodies held in an objects table into records and cells, on the JVM.

A body is decoded once and split into records with a regular expression that honours quotes, so
a line break inside a quoted cell stays in its cell. Each record is split into cells with a
second expression. Quotes are removed and doubled quotes undone afterwards. Everything is built
from `regexp_extract_all`, `posexplode_outer` and `transform`, so it runs inside whole-stage
codegen with no Python. Files with different headers need no separate scans: each record carries
its file's header, and columns are later found by name.

Dialect: UTF-8, an optional byte order mark, LF or CRLF line ends, comma separator, double-quote
quoting with doubled quotes inside, blank lines skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.text import MISSING_TOKENS, base_name
from ledgerlark.sources.objects import CSV_PREFIX, csv_objects, spread_by_key

# One record: runs of unquoted characters other than line ends, or quoted sections that may hold
# anything but a lone quote. Possessive quantifiers keep the match linear in the body length.
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
# One cell: starts at the beginning of the record or right after a comma, then quoted sections
# and runs of characters other than comma and quote.
CELL_PATTERN = r'(?<=^|,)(?:"[^"]*+"|[^,"]++)*+'
BYTE_ORDER_MARK = "﻿"

LOADED, EMPTY, FAILED = "loaded", "empty", "failed"


def _unquote(text: Column) -> Column:
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    inner = F.replace(text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(text)


def header_name(token: Column) -> Column:
    """A header token as written: enclosing quotes removed, doubled quotes undone, not trimmed."""
    return _unquote(token)


def cell_value(token: Column) -> Column:
    """A data token: trimmed, unquoted and trimmed again; empty or NA becomes NULL."""
    value = F.trim(_unquote(F.trim(token)))
    return F.when(~value.isin(*MISSING_TOKENS), value)


def split_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def split_cells(record: Column) -> Column:
    return F.regexp_extract_all(record, F.lit(CELL_PATTERN), 0)


def _whole_body_lines(files: DataFrame) -> DataFrame:
    """Every record of each body, split in the task that holds the body, with its file's status,
    error and header. `files` has object_key, source_file, size_bytes and body."""
    files = files.select("object_key", "source_file", "size_bytes",
                         F.col("body").cast("string").alias("_text"))
    # A missing body (a file the listing saw but could not read) counts as unreadable.
    valid = F.coalesce(F.is_valid_utf8("_text"), F.lit(False))
    text = F.regexp_replace("_text", "^" + BYTE_ORDER_MARK, "")
    files = files.select(
        "object_key", "source_file", "size_bytes",
        valid.alias("_valid"), F.col("_text").isNull().alias("_missing"),
        F.when(valid, split_records(text)).otherwise(F.array().cast("array<string>")).alias("_records"),
    )
    header_tokens = split_cells(F.element_at("_records", 1))
    files = files.select(
        "object_key", "source_file", "size_bytes",
        F.when(~F.col("_valid"), F.lit(FAILED))
        .when(F.size("_records") <= 1, F.lit(EMPTY))
        .otherwise(F.lit(LOADED)).alias("status"),
        F.when(F.col("_missing"), F.lit("file could not be read"))
        .when(~F.col("_valid"), F.lit("body is not valid UTF-8 text")).alias("error"),
        F.when(F.size("_records") >= 1, F.transform(header_tokens, header_name)).alias("header"),
        "_records",
    )
    return files.select(
        "object_key", "source_file", "size_bytes", "status", "error", "header",
        F.posexplode_outer("_records").alias("_pos", "record"),
    )


def parse_csv_objects(objects: DataFrame, prefix: str = CSV_PREFIX) -> DataFrame:
    """One row per record of every CSV data file, plus one marker row per file.

    Columns: object_key, source_file, size_bytes, status ('loaded', 'empty', 'failed'), error,
    header (array), record_number (0 for the header line, NULL for a file with no line at all),
    record (raw text without its line end), cells (cleaned texts) and n_cells (cells in the
    record, as written).

    A file is 'failed' when its body is missing or not valid UTF-8, 'empty' when it has no record
    after the header (zero bytes included), and 'loaded' otherwise. The rows of all files come
    from one scan and one generator, whatever the number of files or header layouts. A body is one table cell, so the task
    that reads it also splits it and holds its text and records in memory: a few times the body's size.
    """
    files = spread_by_key(csv_objects(objects, prefix).select("object_key", "size_bytes", "body"))
    files = files.select("object_key", base_name(F.col("object_key")).alias("source_file"),
                         F.col("size_bytes").cast("bigint").alias("size_bytes"), "body")
    lines = _whole_body_lines(files)
    tokens = F.when(F.col("_pos") >= 1, split_cells(F.col("record")))
    lines = lines.select(
        "object_key", "source_file", "size_bytes", "status", "error", "header",
        F.col("_pos").cast("bigint").alias("record_number"), "record", tokens.alias("_tokens"))
    return lines.select(
        "object_key", "source_file", "size_bytes", "status", "error", "header", "record_number",
        "record",
        F.transform("_tokens", cell_value).alias("cells"),
        F.size("_tokens").alias("n_cells"),
    )


def data_records(parsed: DataFrame) -> DataFrame:
    """Records after the header, of files that loaded."""
    return parsed.where((F.col("status") == LOADED) & (F.col("record_number") >= 1))


def csv_scan(parsed: DataFrame) -> DataFrame:
    """Raw text records keyed by file and record number, with the header as written."""
    return data_records(parsed).select("object_key", "record_number", "header", "cells")


def cells_under(header: str) -> Column:
    """The cleaned cell under an exact, case-sensitive header name, NULL when absent or short."""
    position = F.array_position(F.col("header"), F.lit(header)).cast("int")
    return F.get(F.col("cells"), position - 1)
