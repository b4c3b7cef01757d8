"""Date parsing for the landed files and the year filter.

Every parser extracts the expected shape with a regular expression first and then lets
`try_to_date` / `try_to_timestamp` validate it, so impossible dates give NULL instead of an error
and no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import as_column

# Each parser extracts the whole expected shape with one regular expression (group 1) and lets
# one try_to_date / try_to_timestamp with single-letter fields validate it.
MDY_PREFIX = r"^(\d{1,2}/\d{1,2}/\d{4})"
ISO_PREFIX = r"^(\d{4}-\d{2}-\d{2})"
SPACED_DATETIME = r"^(\d{1,2} \d{1,2} \d{4} \d{1,2}:\d{1,2}:\d{1,2})$"
YMD_DASH = r"^(\d{4}-\d{1,2}-\d{1,2})$"
YMD_SLASH = r"^(\d{4}/\d{1,2}/\d{1,2})$"
YMD_COMPACT = r"^(\d{8})$"


def _shaped(text: Column, pattern: str) -> Column:
    """The text matched by group 1 of `pattern`, or NULL when it does not match.

    `nullif` evaluates the extraction once, where a `when` on it would run the expression twice.
    """
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _date(text: Column, pattern: str, fmt: str) -> Column:
    return F.try_to_date(_shaped(text, pattern), fmt)


def _iso_prefix(text: Column) -> Column:
    return _date(text, ISO_PREFIX, "yyyy-MM-dd")


def parse_date_mdy(col) -> Column:
    """M/D/YYYY (one or two digit month and day, anything after the year ignored), else a leading
    ISO YYYY-MM-DD, else NULL. '1/2/2020' -> 2020-01-02, '02/30/2020' -> NULL."""
    text = F.trim(as_column(col))
    # A text that starts M/D/YYYY cannot start YYYY-MM-DD, so the ISO parse only runs (and can
    # only match) when the M/D/YYYY shape is absent; an impossible M/D/YYYY date stays NULL.
    return F.coalesce(_date(text, MDY_PREFIX, "M/d/yyyy"), _iso_prefix(text))


def parse_datetime_to_date(col) -> Column:
    """'MM DD YYYY hh:mm:ss' (single spaces) to its date when date and time are valid, else a
    leading ISO date, else NULL. '10 01 2020', '10/01/2020 13:05:09' and text after the time give NULL."""
    text = F.trim(as_column(col))
    stamp = _shaped(text, SPACED_DATETIME)
    spaced = F.to_date(F.try_to_timestamp(stamp, F.lit("M d yyyy H:m:s")))
    # As above, the spaced shape and a leading ISO date exclude each other.
    return F.coalesce(spaced, _iso_prefix(text))


def parse_date_ymd(col) -> Column:
    """A whole text YYYY-M-D, YYYY/M/D or YYYYMMDD that is a valid date; anything else is NULL."""
    text = F.trim(as_column(col))
    return F.coalesce(_date(text, YMD_DASH, "yyyy-M-d"), _date(text, YMD_SLASH, "yyyy/M/d"),
                      _date(text, YMD_COMPACT, "yyyyMMdd"))


def extract_year(col) -> Column:
    """Calendar year of a date, with no fiscal offset."""
    return F.year(as_column(col))


def year_range(col, year) -> Column:
    """`year(col) = year` written as a half-open date range, which Parquet can push down."""
    y = int(year)
    return (as_column(col) >= F.lit(dt.date(y, 1, 1))) & (as_column(col) < F.lit(dt.date(y + 1, 1, 1)))
