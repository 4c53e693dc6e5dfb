"""How unusually dry or wet each three-month spell was at a station.

Rain totals of three months are compared with those of the same season in the
station's other years: a gamma distribution fitted to them turns each total
into a standard normal score, which makes dry and wet climates comparable.

Readings are reduced to one total per station and month first, so what one task
sees of a station and calendar month is bounded by the length of its record.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.plans.anomalies import daily_values
from almanac.sources.observations import PRCP, VALID_OBSERVATIONS_DUCKDB_SQL
from almanac.sources.tables import RawTables

#: Days with a value that a month needs.
LEAST_DAYS = 20
SPELL_MONTHS = 3
#: Totals above zero that a fit needs.
LEAST_TOTALS = 10
#: From this shape on, the cube root of a gamma variable is normal to 8 digits.
LARGE_SHAPE = 1e6


# Gamma distribution -------------------------------------------------------------


def _log_less_digamma(x: float) -> float:
    """ln(x) minus the digamma function of x; it falls as x grows."""
    steps = max(0, math.ceil(12 - x))
    y = x + steps
    tail = 1 / (2 * y) + 1 / (12 * y**2) - 1 / (120 * y**4) + 1 / (252 * y**6) - 1 / (240 * y**8)
    return tail + sum(1 / (x + k) for k in range(steps)) - math.log(y / x)


def gamma_fit(sample: np.ndarray) -> tuple[float, float] | None:
    """Shape and scale of the likeliest gamma distribution of positive values;
    none if they are all equal."""
    mean = sample.mean()
    off = sample / mean - 1
    if np.abs(off).max() < 1e-9:  # values this close differ by rounding only
        return None
    wanted = (off - np.log1p(off)).mean()
    low, high = 1 / (2 * wanted), 1 / wanted  # the shape always lies between these
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _log_less_digamma(middle) > wanted else (low, middle)
    return low, mean / low


def gamma_tails(shape: float, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances that a gamma variable of scale 1 is at most x, and that it is
    more. Each is accurate where it is the smaller one."""
    if shape > LARGE_SHAPE:
        scores = (np.cbrt(x / shape) - 1 + 1 / (9 * shape)) * 3 * math.sqrt(shape)
        below = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in scores])
        return below, np.array([math.erfc(z / math.sqrt(2)) / 2 for z in scores])
    below, above = np.zeros(len(x)), np.ones(len(x))
    with np.errstate(divide="ignore"):
        density = np.exp(shape * np.log(x) - x - math.lgamma(shape))
    left = (x > 0) & (x < shape + 1)
    if left.any():  # power series
        term = np.full(left.sum(), 1 / shape)
        total, k = term.copy(), shape
        while (term > total * 1e-17).any():
            k += 1
            term = term * x[left] / k
            total += term
        below[left] = density[left] * total
        above[left] = 1 - below[left]
    right = x >= shape + 1
    if right.any():  # continued fraction, from the front
        b = x[right] + 1 - shape
        c, d = np.full(right.sum(), 1e300), 1 / b
        fraction, k, change = d.copy(), 0, np.zeros(1)
        while (np.abs(change - 1) > 1e-15).any() and k < 100_000:
            k += 1
            a, b = -k * (k - shape), b + 2
            d, c = 1 / (a * d + b), b + a / c
            change = c * d
            fraction *= change
        above[right] = density[right] * fraction
        below[right] = 1 - above[right]
    return below, above


def wetness_scores(totals: np.ndarray) -> np.ndarray | None:
    """Standard normal score of each total among all of them; a larger total
    never has a smaller score. None if too few totals are above zero."""
    rainy = totals[totals > 0]
    fit = gamma_fit(rainy) if len(rainy) >= LEAST_TOTALS else None
    if fit is None:
        return None
    shape, scale = fit
    dry = 1 - len(rainy) / len(totals)
    below, above = gamma_tails(shape, totals / scale)
    below, above = dry + (1 - dry) * below, (1 - dry) * above
    least, normal = np.finfo(float).tiny, NormalDist()
    scores = np.array([
        normal.inv_cdf(max(b, least)) if b < 0.5 else -normal.inv_cdf(max(a, least))
        for b, a in zip(below, above, strict=True)
    ])
    order = np.argsort(totals, kind="stable")
    scores[order] = np.maximum.accumulate(scores[order])  # rounding could swap close totals
    return scores


# Spells ---------------------------------------------------------------------------


def spell_totals(observations: DataFrame) -> DataFrame:
    """Rain of each month and the two before it, where all three are known:
    sid, year, month, total. A month's missing days count as its mean day."""
    days = daily_values(observations.where(F.col("value") >= 0), PRCP)
    first = F.trunc("date", "month").alias("first")
    rain = (F.avg("value") * F.day(F.last_day("first"))).alias("rain")
    months = days.groupBy("sid", first).agg(rain, F.count("value").alias("_days")).where(F.col("_days") >= LEAST_DAYS)
    months = months.select("sid", F.year("first").alias("year"), F.month("first").alias("month"), "rain")
    spell = Window.partitionBy("sid").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(1 - SPELL_MONTHS, 0)
    totals = months.withColumns({"total": F.sum("rain").over(spell), "_known": F.count("rain").over(spell)})
    return totals.where(F.col("_known") == SPELL_MONTHS).select("sid", "year", "month", "total")


def station_drought_index(totals: DataFrame) -> DataFrame:
    """Each spell's total as a standard normal score among those of the same
    station and calendar month: below -1 is dry, above 1 is wet. Null where the
    record is too short to tell."""
    season = totals.groupBy("sid", "month").agg(F.array_sort(F.collect_list(F.struct("year", "total"))).alias("spells"))

    @F.arrow_udf("array<double>")
    def scores(samples: pa.Array) -> pa.Array:
        found = (wetness_scores(np.array(s.as_py(), dtype=float)) for s in samples)
        return pa.array([None if f is None else f.tolist() for f in found], pa.list_(pa.float64()))

    scored = season.withColumn("_scores", scores("spells.total"))
    spells = scored.select("sid", "month", "_scores", F.size("spells").cast("long").alias("years"), F.posexplode("spells").alias("k", "spell"))
    return spells.select("sid", "spell.year", "month", "spell.total", "years", F.get("_scores", F.col("k")).alias("index"))


def station_drought_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_drought_index(spell_totals(RawTables(spark, data_dir).observations))


# DuckDB statement of the totals, over a view ``observations``.
SPELL_TOTALS_DUCKDB_SQL = f"""WITH days AS (
  SELECT sid, date, value FROM ({VALID_OBSERVATIONS_DUCKDB_SQL}) WHERE element = 'PRCP' AND value >= 0 AND qflag IS NULL
  QUALIFY row_number() OVER (PARTITION BY sid, date ORDER BY received_at DESC, value DESC) = 1),
months AS (SELECT sid, date_trunc('month', date) AS first, avg(value) * day(last_day(min(date))) AS rain
           FROM days GROUP BY ALL HAVING count(*) >= 20)
SELECT a.sid, year(a.first) AS year, month(a.first) AS month, a.rain + b.rain + c.rain AS total
FROM months a JOIN months b ON b.sid = a.sid AND b.first = a.first - INTERVAL 1 MONTH
JOIN months c ON c.sid = a.sid AND c.first = a.first - INTERVAL 2 MONTH"""
