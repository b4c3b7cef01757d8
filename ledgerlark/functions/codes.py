"""Code-to-label mappings.

Two flavours: `recode_keep` keeps a value that has no label (the apprentice recodes), while
`decode_codes` gives NULL for it (the sales report's CASE expressions). Both compile to a CASE
chain that stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlark.functions.text import as_column

# Apprentice region codes and their labels; code 7 has no label and is kept as it is.
REGION_LABELS = {
    "1": "Region 1 - Boston",
    "2": "Region 2 - Philadelphia",
    "3": "Region 3 - Atlanta",
    "4": "Region 4 - Dallas",
    "5": "Region 5 - Chicago",
    "6": "Region 6 - San Francisco",
    "8": "National Programs",
}

# Apprentice status codes and their labels.
APPRENTICE_STATUS_LABELS = {"CA": "Cancelled", "RE": "Registered", "CO": "Completed"}

# Sales order status codes and their labels.
ORDER_STATUS_LABELS = {
    1: "In Process", 2: "Approved", 3: "Backordered", 4: "Rejected", 5: "Shipped", 6: "Cancelled",
}

# Product line, class and style codes and their labels.
PRODUCT_LINE_LABELS = {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Standard"}
PRODUCT_CLASS_LABELS = {"H": "High", "M": "Medium", "L": "Low"}
PRODUCT_STYLE_LABELS = {"W": "Womens", "M": "Mens", "U": "Universal"}


def _case(value: Column, labels: Mapping, otherwise: Column | None) -> Column:
    expr = None
    for code, label in labels.items():
        cond = value == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if otherwise is not None:
        expr = expr.otherwise(otherwise)
    return expr


def recode_keep(col, labels: Mapping[str, str]) -> Column:
    """Label by exact, case-sensitive, untrimmed match; other values are kept as text, NULL stays NULL.

    The value is cast to string first, so an integer code column recodes the same way.
    """
    text = as_column(col).cast("string")
    return _case(text, labels, text)


def decode_codes(col, labels: Mapping) -> Column:
    """Label by exact match; anything else, NULL included, gives NULL."""
    return _case(as_column(col), labels, None)


def recode_region(col) -> Column:
    return recode_keep(col, REGION_LABELS)


def recode_status(col) -> Column:
    """Recode the real status column (the labels apply to the column's values)."""
    return recode_keep(col, APPRENTICE_STATUS_LABELS)


def decode_order_status(col) -> Column:
    return decode_codes(col, ORDER_STATUS_LABELS)


def _decode_padded(col, labels: Mapping[str, str]) -> Column:
    # Product codes are fixed-width fields padded with spaces: compare without the trailing
    # spaces, but keep case, so 'r ' stays unmatched.
    return decode_codes(F.rtrim(as_column(col)), labels)


def decode_product_line(col) -> Column:
    return _decode_padded(col, PRODUCT_LINE_LABELS)


def decode_product_class(col) -> Column:
    return _decode_padded(col, PRODUCT_CLASS_LABELS)


def decode_product_style(col) -> Column:
    return _decode_padded(col, PRODUCT_STYLE_LABELS)
