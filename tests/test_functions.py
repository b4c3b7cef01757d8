"""Hand-computed cases for the scalar functions."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlark.functions import (
    cast_number, concat_name, decode_order_status, decode_product_line, parse_date_mdy,
    parse_date_ymd, parse_datetime_to_date, percent_change, recode_region, recode_status,
)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_cast_number_truncates_and_rejects(spark):
    values = ["3.7", "-3.7", "1e3", "abc", "3000000000", "1.0", "n/a", ".5", "+2", "Infinity",
              "2147483647", "-2147483648", "2147483648", "0x10", "1d"]
    assert _apply(spark, cast_number, values) == [3, -3, 1000, None, None, 1, None, 0, 2, None,
                                                  2147483647, -2147483648, None, None, None]


def test_cast_number_never_rounds_first(spark):
    values = ["0.99999999999999999999", "-0.99999999999999999999", "41.999999999999999999999999999999999999999999", "9.99e-1", "0.00012e5", "1e10", "0e99999999999",
              "123456e-3", "1e99999999999", "1e-99999999999", "0000000000000000012", "5.", "-12.5e1"]
    assert _apply(spark, cast_number, values) == [0, 0, 41, 0, 12, None, 0, 123, None, 0, 12, 5, -125]


def test_parse_date_mdy(spark):
    values = ["1/2/2020", "10/01/2020 00:00:00", "2020-10-01", "02/30/2020", "9/30/19", "20201001",
              "2020-10-01 13:00:00", "13/01/2020"]
    assert _apply(spark, parse_date_mdy, values) == [
        dt.date(2020, 1, 2), dt.date(2020, 10, 1), dt.date(2020, 10, 1), None, None, None,
        dt.date(2020, 10, 1), None]


def test_parse_datetime_to_date(spark):
    values = ["10 01 2020 13:05:09", "10 01 2020", "10/01/2020 13:05:09", "2015-05-09 20:30:40",
              "02 30 2020 10:00:00", "10 01 2020 25:00:00", "1 2 2020 3:04:05", "10 01 2020 13:05:09 PM"]
    assert _apply(spark, parse_datetime_to_date, values) == [
        dt.date(2020, 10, 1), None, None, dt.date(2015, 5, 9), None, None, dt.date(2020, 1, 2), None]


def test_parse_date_ymd(spark):
    values = ["2015-09-30", "2015/9/30", "9/30/2019", "2019-02-30", "20190930", "2019-9-3", "2019-09-30x"]
    assert _apply(spark, parse_date_ymd, values) == [
        dt.date(2015, 9, 30), dt.date(2015, 9, 30), None, None, dt.date(2019, 9, 30),
        dt.date(2019, 9, 3), None]


def test_concat_name_treats_null_as_empty(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(concat_name("f", "l")).collect()] == ["A B", "A ", " "]


def test_recodes_keep_or_null(spark):
    assert _apply(spark, recode_region, ["1", "7", "8", None, " 1"]) == [
        "Region 1 - Boston", "7", "National Programs", None, " 1"]
    assert _apply(spark, recode_status, ["CA", "re", "SU", None]) == ["Cancelled", "re", "SU", None]
    assert _apply(spark, decode_order_status, [1, 6, 0, 8, None], "int") == [
        "In Process", "Cancelled", None, None, None]
    assert _apply(spark, decode_product_line, ["R ", "r ", "M", None, "X"]) == [
        "Road", None, "Mountain", None, None]


def test_recode_region_accepts_integer_codes(spark):
    assert _apply(spark, recode_region, [1, 7], "int") == ["Region 1 - Boston", "7"]


def test_percent_change(spark):
    df = spark.createDataFrame([(150, 100), (0, 40), (10, 0), (5, None)], "c bigint, p bigint")
    got = [r[0] for r in df.select(percent_change("c", "p")).collect()]
    assert got == [50.0, -100.0, None, None]
