"""Column -> Column functions: code lists, casts that never fail, date parsing, names and growth."""

from ledgerlark.functions.codes import (
    APPRENTICE_STATUS_LABELS, ORDER_STATUS_LABELS, PRODUCT_CLASS_LABELS, PRODUCT_LINE_LABELS,
    PRODUCT_STYLE_LABELS, REGION_LABELS, decode_codes, decode_order_status, decode_product_class,
    decode_product_line, decode_product_style, recode_keep, recode_region, recode_status,
)
from ledgerlark.functions.dates import (
    extract_year, parse_date_mdy, parse_date_ymd, parse_datetime_to_date, year_range,
)
from ledgerlark.functions.numbers import cast_number, percent_change
from ledgerlark.functions.text import base_name, clean_cell, concat_name, csv_object_key, strip_extension

__all__ = [
    "APPRENTICE_STATUS_LABELS", "ORDER_STATUS_LABELS", "PRODUCT_CLASS_LABELS", "PRODUCT_LINE_LABELS",
    "PRODUCT_STYLE_LABELS", "REGION_LABELS", "base_name", "cast_number", "clean_cell", "concat_name",
    "csv_object_key", "decode_codes", "decode_order_status", "decode_product_class",
    "decode_product_line", "decode_product_style", "parse_date_mdy", "parse_date_ymd",
    "parse_datetime_to_date", "percent_change", "recode_keep", "recode_region", "recode_status",
    "strip_extension", "year_range",
]
