"""Labor series without their yearly cycle.

Each series is split into trend, seasonal part and remainder by repeated local
smoothing (STL), which lets the cycle change slowly over the years. That also
adjusts the many series for which no adjusted figures are published.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.extremes import best_row
from almanac.plans.labor_measures import ADJUSTED, UNADJUSTED
from almanac.sources.labor import parse_series_value_lines
from almanac.sources.tables import RawTables

PERIOD = 12
#: Values that a local line looks at, for each part of the split.
SEASONAL_SPAN, TREND_SPAN, LOW_PASS_SPAN = 13, 21, 13
PASSES = 2
#: Every calendar month then has as many values as the seasonal span.
LEAST_MONTHS = PERIOD * SEASONAL_SPAN


@lru_cache(maxsize=64)
def _local_lines(n: int, span: int, beyond: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``n`` >= ``span`` equally spaced values count at each place, and
    by how much, when a line is fitted to the ``span`` nearest ones with weights
    that fall with distance. ``beyond`` adds places before and after."""
    at = np.arange(-beyond, n + beyond)
    first = np.clip(at - span // 2, 0, n - span)
    near = first[:, None] + np.arange(span)
    away = near - at[:, None]
    farthest = np.abs(away).max(axis=1, keepdims=True)
    weight = (1 - (np.abs(away) / farthest) ** 3) ** 3
    weight /= weight.sum(axis=1, keepdims=True)
    centre = (weight * away).sum(axis=1, keepdims=True)
    spread = (weight * (away - centre) ** 2).sum(axis=1, keepdims=True)
    return near, weight * (1 - centre * (away - centre) / spread)


def _smooth(values: np.ndarray, span: int, beyond: int = 0) -> np.ndarray:
    near, weight = _local_lines(len(values), span, beyond)
    return (values[near] * weight).sum(axis=1)


def _moving_mean(values: np.ndarray, span: int) -> np.ndarray:
    return np.convolve(values, np.full(span, 1 / span), mode="valid")


def trend_and_season(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trend and seasonal part of a monthly series of at least
    ``LEAST_MONTHS`` values."""
    n = len(values)
    trend = np.zeros(n)
    for _ in range(PASSES):
        rest = values - trend
        cycle = np.empty(n + 2 * PERIOD)  # a year longer at both ends
        for month in range(PERIOD):
            cycle[month::PERIOD] = _smooth(rest[month::PERIOD], SEASONAL_SPAN, beyond=1)
        level = _moving_mean(_moving_mean(_moving_mean(cycle, PERIOD), PERIOD), 3)
        season = cycle[PERIOD : PERIOD + n] - _smooth(level, LOW_PASS_SPAN)
        trend = _smooth(values - season, TREND_SPAN)
    return trend, season


def split_months(months: np.ndarray, values: np.ndarray) -> dict[str, list[float]] | None:
    """Trend and seasonal part in the given months (ascending numbers). Months
    missing between them are put on a straight line."""
    every = np.arange(months[0], months[-1] + 1)
    if len(every) < LEAST_MONTHS:
        return None
    trend, season = trend_and_season(np.interp(every, months, values))
    return {"trend": trend[months - months[0]].tolist(), "seasonal": season[months - months[0]].tolist()}


def series_seasonal_adjustment(values: DataFrame) -> DataFrame:
    """Every unadjusted series month by month: value, trend, seasonal part and
    the value without it, beside the published adjusted value if there is one.

    A month's current value is the last line of the source with the greatest
    name. Series shorter than ``LEAST_MONTHS`` are not split. A series has at
    most one value for each month, so one task can hold it.
    """
    prefix = F.left("series_id", F.lit(3))
    monthly = values.where(prefix.isin(UNADJUSTED, ADJUSTED) & F.col("period").between(1, 12))
    current = best_row(monthly, ["series_id", "year", "period"], [F.col("source"), F.col("line_no")], ["value"]).where("value is not null")
    month = (F.col("year") * 12 + F.col("period")).alias("month")
    series = current.where(prefix == UNADJUSTED).groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct(month, "year", "period", "value"))).alias("months")
    )

    @F.arrow_udf("struct<trend: array<double>, seasonal: array<double>>")
    def split(numbers: pa.Array, values: pa.Array) -> pa.Array:
        parts = [split_months(np.array(m.as_py()), np.array(v.as_py(), dtype=float)) for m, v in zip(numbers, values, strict=True)]
        return pa.array(parts, pa.struct([("trend", pa.list_(pa.float64())), ("seasonal", pa.list_(pa.float64()))]))

    parts = series.withColumn("_parts", split("months.month", "months.value"))
    rows = parts.select("series_id", "_parts", F.posexplode("months").alias("k", "at")).select(
        "series_id", "at.year", "at.period", "at.value",
        F.get("_parts.trend", F.col("k")).alias("trend"), F.get("_parts.seasonal", F.col("k")).alias("seasonal"),
    )
    published = current.where(prefix == ADJUSTED).select(
        F.concat(F.lit(UNADJUSTED), F.substring("series_id", 4, 1 << 30)).alias("series_id"), "year", "period",
        F.col("value").alias("published"),
    )
    return rows.join(published, ["series_id", "year", "period"], "left").select(
        "series_id", "year", "period", "value", "trend", "seasonal", (F.col("value") - F.col("seasonal")).alias("adjusted"), "published"
    )


def series_seasonal_adjustment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_seasonal_adjustment(parse_series_value_lines(RawTables(spark, data_dir).series_value_lines).rows)
