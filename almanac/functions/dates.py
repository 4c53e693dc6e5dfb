"""Calendar helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days in the seasonal cycle; leap years use the same period.
YEAR_PERIOD_DAYS = 365


def parse_day(col: Column) -> Column:
    """``yyyyMMdd`` text to a date; null unless it is 8 digits and a real day.

    Built from the digits with ``make_date`` after checking the month and the
    day against the month's length, which gives the same days as parsing
    with the ``yyyyMMdd`` pattern at a fraction of the cost.
    """
    year = F.substring(col, 1, 4).try_cast("int")
    month = F.substring(col, 5, 2).try_cast("int")
    day = F.substring(col, 7, 2).try_cast("int")
    shaped = col.rlike("\\A[0-9]{8}\\z") & month.between(1, 12)
    month_days = F.dayofmonth(F.last_day(F.when(shaped, F.make_date(year, month, F.lit(1)))))
    real = shaped & day.between(F.lit(1), month_days)
    return F.when(real, F.make_date(year, month, day))


def year_of(date: Column) -> Column:
    return F.year(date)


def day_of_year_angle(date: Column, period: int = YEAR_PERIOD_DAYS) -> Column:
    """Angle of the day of year on the seasonal circle: doy / period * 2 * pi."""
    return F.dayofyear(date) / F.lit(float(period)) * F.lit(2.0) * F.lit(math.pi)
