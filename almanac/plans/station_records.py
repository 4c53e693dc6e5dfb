"""What long station records tell: jumps of their level, and rare highs.

Both jobs first reduce a station to one number per month or year, so what one
task sees of a station is bounded by the length of its record in months.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans.anomalies import possible_highs, station_normals_anomaly
from almanac.sources.tables import RawTables

LEAST_MONTHS = 12
#: Cost of a cut, in units of ln(n) times the variance between months.
CUT_COST = 10.0

LEAST_YEARS = 10
RETURN_YEARS = (10, 50, 100)
EULER_GAMMA = 0.5772156649015329


# Jumps of the level -----------------------------------------------------------


def segment_starts(values: np.ndarray, least: int = LEAST_MONTHS, cut_cost: float = CUT_COST) -> list[int]:
    """Where the segments of the cheapest cut of a series start.

    A segment has at least ``least`` values and costs the squared differences
    from its mean; each cut costs ``cut_cost`` * ln(n) * v, where v is half the
    mean squared difference between successive values. Among equal costs, the
    fewest cuts win, then the earliest. A shorter series has no segment.
    """
    n = len(values)
    if n < least:
        return []
    x = values - values.mean()
    penalty = cut_cost * math.log(n) * (np.diff(x) ** 2).mean() / 2 if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (x, x * x))
    equal = 1e-10 * squares[-1]  # costs this close differ by rounding only

    # From the end: the least cost, the cuts and the first cut of values[i:].
    cost, cuts, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = -penalty  # the last segment is not followed by a cut
    cuts[n] = -1
    for i in range(n - least, -1, -1):
        to = np.arange(i + least, n + 1)
        own = squares[to] - squares[i] - (sums[to] - sums[i]) ** 2 / (to - i)
        whole = own + penalty + cost[to]
        best = np.flatnonzero(whole <= whole.min() + equal)
        first = best[np.argmin(cuts[to[best]])]
        cost[i], cuts[i], cut[i] = whole[first], cuts[to[first]] + 1, to[first]
    starts = [0]
    while cut[starts[-1]] < n:
        starts.append(int(cut[starts[-1]]))
    return starts


def station_level_breaks(anomalies: DataFrame) -> DataFrame:
    """The segments of each station's monthly mean departures, cut where their
    level jumps for good: first month, number of months with data, level, and
    shift against the segment before."""
    monthly = anomalies.groupBy("sid", F.year("date").alias("year"), F.month("date").alias("month")).agg(F.avg("anomaly").alias("departure"))
    series = monthly.groupBy("sid").agg(F.array_sort(F.collect_list(F.struct("year", "month", "departure"))).alias("months"))

    @F.arrow_udf("array<int>")
    def starts(departures: pa.Array) -> pa.Array:
        return pa.array([segment_starts(np.array(d.as_py(), dtype=float)) for d in departures], pa.list_(pa.int32()))

    cut = series.withColumn("starts", starts("months.departure"))
    segments = cut.select("sid", "months", "starts", F.posexplode("starts").alias("k", "start"))
    after = F.coalesce(F.get("starts", F.col("k") + 1), F.size("months"))
    own = F.slice("months", F.col("start") + 1, after - F.col("start"))
    levels = segments.select("sid", "k", own.alias("own")).select(
        "sid", "k", F.get("own", F.lit(0)).alias("first"), F.size("own").cast("long").alias("months"),
        (F.aggregate("own.departure", F.lit(0.0), lambda a, b: a + b) / F.size("own")).alias("level"),
    )
    before = levels.select("sid", (F.col("k") + 1).alias("k"), F.col("level").alias("_before"))
    return levels.join(before, ["sid", "k"], "left").select(
        "sid", "first.year", "first.month", "months", "level", (F.col("level") - F.col("_before")).alias("shift")
    )


# Rare highs --------------------------------------------------------------------


def _skewness(shape: float) -> float:
    """Third L-moment ratio of an extreme value distribution; it falls as the
    shape grows, from 1 at -1 towards -1."""
    if abs(shape) < 1e-9:
        return 2 * math.log(3) / math.log(2) - 3
    return 2 * math.expm1(-shape * math.log(3)) / math.expm1(-shape * math.log(2)) - 3


def extreme_value_fit(maxima: np.ndarray) -> tuple[float, float, float] | None:
    """Location, scale and shape of the generalized extreme value distribution
    that has the first three L-moments of the sample; none if there is no such
    distribution."""
    x, n = np.sort(maxima), len(maxima)
    if n < 3 or x[0] == x[-1]:
        return None
    k = np.arange(n)
    b0, b1, b2 = x.mean(), (x * k).sum() / (n * (n - 1)), (x * k * (k - 1)).sum() / (n * (n - 1) * (n - 2))
    spread, ratio = 2 * b1 - b0, (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0)
    low, high = -1.0, 60.0
    if not _skewness(high) < ratio < 1:
        return None
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if _skewness(middle) > ratio else (low, middle)
    shape = (low + high) / 2
    if abs(shape) < 1e-9:
        scale = spread / math.log(2)
        return b0 - EULER_GAMMA * scale, scale, shape
    scale = spread * shape / (-math.expm1(-shape * math.log(2)) * math.gamma(1 + shape))
    return b0 + scale * math.expm1(math.lgamma(1 + shape)) / shape, scale, shape


def return_level(fit: tuple[float, float, float], years: float) -> float:
    """The value that a yearly maximum exceeds once in so many years."""
    location, scale, shape = fit
    reduced = math.log(-math.log1p(-1 / years))
    return location - scale * (reduced if abs(shape) < 1e-9 else math.expm1(shape * reduced) / shape)


def station_return_levels(anomalies: DataFrame) -> DataFrame:
    """The highs that each station exceeds once in 10, 50 and 100 years on
    average, from its yearly maxima. Only years with data in every month
    count; with fewer than ``LEAST_YEARS`` of them nothing is fitted."""
    month = F.call_function("shiftleft", F.lit(1), F.month("date"))
    yearly = anomalies.groupBy("sid", F.year("date").alias("year")).agg(F.bit_or(month).alias("_months"), F.max("tmax").alias("highest"))
    whole = yearly.where(F.col("_months") == (1 << 13) - 2)
    maxima = whole.groupBy("sid").agg(F.count("highest").alias("years"), F.max("highest").alias("highest"), F.collect_list("highest").alias("maxima"))
    names = ["location", "scale", "shape", *[f"level_{t}" for t in RETURN_YEARS]]

    @F.arrow_udf(f"struct<{', '.join(f'{name}: double' for name in names)}>")
    def fitted(samples: pa.Array) -> pa.Array:
        fits = [extreme_value_fit(np.array(s.as_py(), dtype=float)) if len(s) >= LEAST_YEARS else None for s in samples]
        rows = [dict(zip(names, [*fit, *[return_level(fit, t) for t in RETURN_YEARS]], strict=True)) if fit else {} for fit in fits]
        return pa.array(rows, pa.struct([(name, pa.float64()) for name in names]))

    return maxima.withColumn("_fit", fitted("maxima")).select("sid", "years", "highest", "_fit.*")


# Jobs over a data folder ------------------------------------------------------


def _anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_normals_anomaly(possible_highs(RawTables(spark, data_dir).observations))


def station_level_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_level_breaks(_anomalies(spark, data_dir))


def station_return_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_return_levels(_anomalies(spark, data_dir))
