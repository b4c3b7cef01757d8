"""Number conversions that never fail, and percent growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import as_column

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. Anything else ('n/a', 'Infinity', '0x10', '1d') is not a number here.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def cast_number(col) -> Column:
    """Text to a 32-bit integer, truncating toward zero; invalid or out-of-range text gives NULL.

    '3.7' -> 3, '-3.7' -> -3, '1e3' -> 1000, 'abc' -> NULL, '3000000000' -> NULL. The digits before
    the decimal point are taken as text, so nothing is rounded first however many digits follow.
    """
    text = F.trim(as_column(col))
    whole, fraction = (F.regexp_extract(text, r"^[+-]?(\d*)\.?(\d*)", i) for i in (1, 2))
    digits, sign = F.concat(whole, fraction), F.when(text.startswith("-"), "-").otherwise("")
    exponent = F.regexp_extract(text, r"[eE]([+-]?\d+)$", 1)
    # An exponent moves the point; ten places past the last digit already exceed every integer.
    beyond = F.when(exponent.startswith("-"), -1_000_000).otherwise(1_000_000)
    point = F.length(whole) + F.when(exponent == "", 0).otherwise(F.coalesce(exponent.try_cast("int"), beyond)).cast("bigint")
    places = F.greatest(F.lit(0), F.least(point, F.length(digits) + 10)).cast("int")
    kept = F.concat(sign, F.lit("0"), F.rpad(digits, places, F.lit("0")))
    return F.when(text.rlike(DECIMAL_TEXT), kept.try_cast("int"))


def percent_change(current, previous) -> Column:
    """(current - previous) / previous * 100, unrounded; NULL when previous is NULL or 0."""
    cur, prev = as_column(current), as_column(previous)
    change = (cur - prev).cast("double") / prev.cast("double") * F.lit(100.0)
    return F.when(prev.isNotNull() & (prev != 0), change)
