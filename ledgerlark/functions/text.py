"""Text helpers: cell cleaning, names and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "missing" once a cell is trimmed.
MISSING_TOKENS = ("", "NA")


def as_column(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_cell(col) -> Column:
    """Trim spaces; an empty or NA cell becomes NULL."""
    trimmed = F.trim(as_column(col))
    return F.when(~trimmed.isin(*MISSING_TOKENS), trimmed)


def concat_name(first, last) -> Column:
    """first + ' ' + last, where a NULL part counts as empty text, so no parts give ' '."""
    return F.concat(F.coalesce(as_column(first), F.lit("")), F.lit(" "),
                    F.coalesce(as_column(last), F.lit("")))


def base_name(key) -> Column:
    """The text after the last '/', unaltered (no URL decoding)."""
    return F.substring_index(as_column(key), "/", -1)


def strip_extension(name) -> Column:
    """Drop the last extension: 'FY 2020.xlsx' -> 'FY 2020'; a name without a dot is kept."""
    return F.regexp_replace(as_column(name), r"\.[^.]*$", "")


def csv_object_key(key, prefix: str) -> Column:
    """prefix + base name without its last extension + '.csv'."""
    return F.concat(F.lit(prefix), strip_extension(base_name(key)), F.lit(".csv"))
