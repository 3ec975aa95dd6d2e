"""Column parsers and cleaners on edge-case text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from assayer.functions import blank_to_null, full_name, parse_date, parse_int32, parse_money, to_int32, trim_spaces


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_int32(spark):
    values = ["4", " 4", "-3", "+7", "2.5", "1e3", "two", "", None, "3000000000", "\t8\t"]
    assert one_column(spark, values, parse_int32) == [4, 4, -3, 7, None, None, None, None, None, None, 8]


def test_parse_money_rounds_half_away_from_zero(spark):
    values = ["0.004", "1.005", "-1.005", "3.999", " 12.5 ", "abc", "N/A", "12,50", "", None,
              "99999999.995", "99999999.994"]
    want = [Decimal("0.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("4.00"), Decimal("12.50"),
            None, None, None, None, None, None, Decimal("99999999.99")]
    assert one_column(spark, values, parse_money) == want


def test_parse_date_iso_only(spark):
    values = ["2021-02-30", "31/12/2021", "2021-1-5", " 2021-03-04 ", "2021-03-04T10:00:00",
              "2021-03-04 10:00", "N/A", "", None]
    want = [None, None, dt.date(2021, 1, 5), dt.date(2021, 3, 4), dt.date(2021, 3, 4),
            dt.date(2021, 3, 4), None, None, None]
    assert one_column(spark, values, parse_date) == want


def test_to_int32_out_of_range_is_null(spark):
    assert one_column(spark, [1, -(2**31), 2**31, None], to_int32, "bigint") == [1, -(2**31), None, None]


def test_trim_keeps_tabs_and_blank_to_null(spark):
    values = ["  a  ", "b\t", "  ", "", "\t", None]
    assert one_column(spark, values, trim_spaces) == ["a", "b\t", "", "", "\t", None]
    assert one_column(spark, values, blank_to_null) == ["a", "b\t", None, None, "\t", None]


@pytest.mark.parametrize("first,last,want", [
    ("Ann", "Lee", "Ann Lee"), (None, "Lee", "Lee"), ("Ann", None, "Ann"), (None, None, ""), (" A", "B ", " A B "),
])
def test_full_name(spark, first, last, want):
    df = spark.createDataFrame([(first, last)], "f string, l string")
    assert df.select(full_name("f", "l")).first()[0] == want


def test_text_after_a_date_must_be_a_time(spark):
    values = ["2021-03-04 abc", "2021-03-04T10:11:12.5Z", " 2021-03-04 10:11 ", "2021-03-04 10", "2021-03-04x"]
    assert [str(v) for v in one_column(spark, values, parse_date)] == ["None", "2021-03-04", "2021-03-04", "None", "None"]
