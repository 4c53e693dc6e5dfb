"""Column helpers on hand-made values, including control characters."""

import datetime

import pytest
from pyspark.sql import functions as F

from almanac.functions import dates, text, units


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).collect()[0].y


@pytest.mark.parametrize(
    "raw,want",
    [("  a b \t", "a b"), ("\x00\r\n x\x1f", "x"), (" x ", " x "), ("", ""), (None, None)],
)
def test_jvm_trim(spark, raw, want):
    assert _one(spark, text.jvm_trim, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [("12", True), ("+7", True), ("-0", True), ("1.0", False), ("2147483648", False), ("", False), ("1 2", False), (None, False)],
)
def test_is_integer(spark, raw, want):
    assert _one(spark, text.is_integer, raw) is want


@pytest.mark.parametrize(
    "raw,want",
    [("1.5", 1.5), ("-.5", -0.5), ("3.", 3.0), ("1e3", 1000.0), ("T", -1.0), ("M", -1.0), (".", -1.0), ("5d", -1.0), ("", -1.0)],
)
def test_number_or_marker(spark, raw, want):
    assert _one(spark, lambda c: text.number_or(c, -1.0), raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [
        ("20160229", datetime.date(2016, 2, 29)),
        ("20170229", None),
        ("20170231", None),
        ("2017-03-05", None),
        ("00000000", None),
        ("2016131", None),
        ("", None),
        ("20171231", datetime.date(2017, 12, 31)),
        ("2017010a", None),
    ],
)
def test_parse_day(spark, raw, want):
    assert _one(spark, dates.parse_day, raw) == want


def test_drop_ends_and_cr(spark):
    assert _one(spark, lambda c: text.drop_ends(c, 3, 2), "LAUCN990010000000003") == "CN9900100000000"
    assert _one(spark, lambda c: text.drop_ends(c, 3, 2), "LA") == ""
    assert _one(spark, text.drop_trailing_cr, "a,b\r\r") == "a,b\r"


def test_units(spark):
    assert _one(spark, lambda c: units.midrange_fahrenheit(c, c), 100.0, "x double") == pytest.approx(50.0)
    assert _one(spark, units.tenths_c_to_fahrenheit, -400.0, "x double") == pytest.approx(-40.0)
    assert _one(spark, units.decade_of, 1999, "x int") == 1990
    assert _one(spark, units.decade_of, 2000, "x int") == 2000
