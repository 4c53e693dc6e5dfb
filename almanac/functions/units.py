"""Unit conversions used by the weather and labor analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def midrange_fahrenheit(tmax: Column, tmin: Column) -> Column:
    """Midpoint of two tenths-of-a-degree Celsius readings, in Fahrenheit.

    Evaluated as ``(tmax + tmin) / 20 * 1.8 + 32`` in that order.
    """
    return (tmax + tmin) / F.lit(20.0) * F.lit(1.8) + F.lit(32.0)


def tenths_c_to_fahrenheit(value: Column) -> Column:
    """Tenths of a degree Celsius to Fahrenheit: ``value / 10 * 1.8 + 32``."""
    return value / F.lit(10.0) * F.lit(1.8) + F.lit(32.0)


def decade_of(year: Column) -> Column:
    """First year of the decade: ``year - year mod 10``."""
    return (year - F.pmod(year, F.lit(10))).cast("int")
