"""Station temperature analyses over the observation feed.

The central job pairs each station's daily highs (TMAX) with its daily lows
(TMIN), converts each pair's midpoint from tenths of a degree Celsius to
Fahrenheit, averages per station and attaches the station's location and
name. Related jobs average per year, measure spread, build monthly normals,
histograms and extremes.

Pair statistics come from per-day summaries (``operators.pairing``), so a
station-day reported many times never turns into a product of rows; only
``paired_daily_temperatures``, whose output is the pairs themselves, emits
them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.units import tenths_c_to_fahrenheit
from almanac.operators.extremes import rows_at_group_max
from almanac.operators.histogram import unit_histogram
from almanac.operators.ordering import first_rows_by_weight
from almanac.operators.pairing import F_PER_TENTH_PAIR, mean_pair_fahrenheit, pair_rows, paired_days, pooled_spread
from almanac.session import save_table
from almanac.sources.observations import PRCP, TMAX, TMIN, VALID_OBSERVATIONS_DUCKDB_SQL, element_rows
from almanac.sources.stations import STATION_CATALOG_DUCKDB_SQL, parse_station_lines
from almanac.sources.tables import RawTables

STATION_FIELDS = ["sid", "lat", "lon", "name"]
# Rows kept per element by the capped variant.
DEFAULT_CAP = 1_000_000
HISTOGRAM_LOW_F, HISTOGRAM_HIGH_F = -20, 107


def _station_means(days: DataFrame, group: list[str]) -> DataFrame:
    return days.groupBy(*group).agg(
        mean_pair_fahrenheit(F.sum("valid_pairs"), F.sum("pair_sum")).alias("tave"),
        F.sum("pairs").alias("pairs"),
    )


def _with_station(means: DataFrame, stations: DataFrame) -> DataFrame:
    # One row per station-list row with the sid: a station listed twice
    # yields two rows, an unlisted sid yields none.
    return means.join(stations.select(*STATION_FIELDS), "sid")


def station_mean_temperature(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean daily midrange temperature in Fahrenheit per station.

    Every TMAX row is paired with every TMIN row of the same station and
    valid day; a pair's midrange is ``(tmax + tmin) / 20 * 1.8 + 32``, null
    if either value is null; the station mean skips null midranges.
    Columns: sid, tave, lat, lon, name.
    """
    days = paired_days(element_rows(observations, TMAX, TMIN), ["sid", "date"])
    return _with_station(_station_means(days, ["sid"]), stations).select("sid", "tave", "lat", "lon", "name")


# The same job as one SQL statement over two named views. Per-day counts and
# sums replace the row product, exactly as in the DataFrame form, so both
# give identical numbers.
STATION_MEAN_TEMPERATURE_SPARK_SQL = """
WITH readings AS (
  SELECT sid, try_to_date(obs_date, 'yyyyMMdd') AS day, element, value
  FROM {observations}
  WHERE element IN ('TMAX', 'TMIN') AND obs_date RLIKE '^[0-9]{{8}}$'
), days AS (
  SELECT sid, day,
         count_if(element = 'TMAX') AS x_rows,
         count_if(element = 'TMIN') AS y_rows,
         count_if(element = 'TMAX' AND value IS NOT NULL) AS x_n,
         count_if(element = 'TMIN' AND value IS NOT NULL) AS y_n,
         sum(CASE WHEN element = 'TMAX' THEN value END) AS x_total,
         sum(CASE WHEN element = 'TMIN' THEN value END) AS y_total
  FROM readings
  WHERE day IS NOT NULL
  GROUP BY sid, day
), means AS (
  SELECT sid,
         try_divide(sum(coalesce(y_n * x_total, 0D) + coalesce(x_n * y_total, 0D)), CAST(sum(x_n * y_n) AS DOUBLE))
           / 20D * 1.8D + 32D AS tave
  FROM days
  WHERE x_rows > 0 AND y_rows > 0
  GROUP BY sid
)
SELECT m.sid, m.tave, s.lat, s.lon, s.name
FROM means m JOIN {stations} s ON m.sid = s.sid
"""


def station_mean_temperature_sql(
    spark: SparkSession,
    observations: DataFrame,
    stations: DataFrame,
    observations_view: str | None = None,
    stations_view: str | None = None,
) -> DataFrame:
    """``station_mean_temperature`` answered by one SQL statement.

    Both inputs are registered as temporary views under the given names, or
    under names unique to this call, so concurrent calls in one session
    cannot see each other's inputs. The statement is analysed at once, so
    the result does not change if the views are replaced later.
    """
    tag = uuid.uuid4().hex[:8]
    observations_view_arg, stations_view_arg = observations_view, stations_view
    observations_view = observations_view or f"observations_{tag}"
    stations_view = stations_view or f"stations_{tag}"
    observations.createOrReplaceTempView(observations_view)
    stations.createOrReplaceTempView(stations_view)
    result = spark.sql(STATION_MEAN_TEMPERATURE_SPARK_SQL.format(observations=observations_view, stations=stations_view))
    for view, given in ((observations_view, observations_view_arg), (stations_view, stations_view_arg)):
        if given is None:
            # The analysed statement keeps its inputs; only the names go.
            spark.catalog.dropTempView(view)
    return result


def station_mean_temperature_capped(observations: DataFrame, stations: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """Station mean temperature after cutting TMAX and TMIN to n rows each.

    Each element keeps its first ``n`` rows in (sid, day, value nulls first)
    order. Rows equal in those three fields are interchangeable, so the cut
    works on their counts: a distributed ordered offset decides how many
    copies of each (sid, day, value) fall within the first n.
    """
    readings = element_rows(observations, TMAX, TMIN)
    keyed = readings.groupBy("element", "sid", "date", "value").agg(F.count(F.lit(1)).alias("copies"))
    cut = first_rows_by_weight(
        keyed,
        ["element"],
        [F.col("sid").asc(), F.col("date").asc(), F.col("value").asc_nulls_first()],
        weight="copies",
        n=n,
        kept="kept",
    )
    days = paired_days(cut, ["sid", "date"], weight="kept")
    return _with_station(_station_means(days, ["sid"]), stations).select("sid", "tave", "lat", "lon", "name")


def paired_daily_temperatures(observations: DataFrame) -> DataFrame:
    """One row per (TMAX row, TMIN row) of the same station and valid day.

    Columns: sid, date, tmax, tmin, tave_f (null when either value is null).
    """
    readings = element_rows(observations, TMAX, TMIN)
    highs = readings.where(F.col("element") == TMAX)
    lows = readings.where(F.col("element") == TMIN)
    return pair_rows(highs, lows, ["sid", "date"])


def station_temperature_spread(observations: DataFrame) -> DataFrame:
    """Population standard deviation of highs, lows and midranges per
    station, over all its paired station-days (repeated pairs counted)."""
    readings = element_rows(observations, TMAX, TMIN).where(F.col("sid").isNotNull())
    days = paired_days(readings, ["sid", "date"], spread=True)
    x_n, y_n = F.col("x_n"), F.col("y_n")
    x_rows, y_rows = F.col("x_rows"), F.col("y_rows")
    spreads = pooled_spread(
        days,
        ["sid"],
        {
            "tmax_sd": (x_n * y_rows, F.col("x_mean"), F.col("x_m2") * y_rows),
            "tmin_sd": (y_n * x_rows, F.col("y_mean"), F.col("y_m2") * x_rows),
            "_sum_sd": (x_n * y_n, F.col("x_mean") + F.col("y_mean"), y_n * F.col("x_m2") + x_n * F.col("y_m2")),
        },
        extra={"pairs": F.sum("pairs")},
    )
    return spreads.select(
        "sid", "pairs", "tmax_sd", "tmin_sd", (F.col("_sum_sd") * F.lit(F_PER_TENTH_PAIR)).alias("tave_sd")
    )


def station_monthly_normals(observations: DataFrame) -> DataFrame:
    """Mean high and low per station and calendar month, all years pooled."""
    readings = element_rows(observations, TMAX, TMIN, non_null=True)
    is_hi, is_lo = F.col("element") == TMAX, F.col("element") == TMIN
    return readings.groupBy("sid", F.month("date").alias("month")).agg(
        F.avg(F.when(is_hi, F.col("value"))).alias("mean_tmax"),
        F.avg(F.when(is_lo, F.col("value"))).alias("mean_tmin"),
        F.count_if(is_hi).alias("n_tmax"),
        F.count_if(is_lo).alias("n_tmin"),
    )


def station_yearly_mean_high(observations: DataFrame) -> DataFrame:
    """Mean daily high (tenths of a degree Celsius) per station and year."""
    highs = element_rows(observations, TMAX, non_null=True)
    return highs.groupBy("sid", F.year("date").alias("year")).agg(
        F.avg("value").alias("mean_tmax"), F.count(F.lit(1)).alias("days")
    )


def station_hottest_days(observations: DataFrame) -> DataFrame:
    """Every TMAX reading equal to its station's highest; all ties kept."""
    highs = element_rows(observations, TMAX, non_null=True)
    return rows_at_group_max(highs, ["sid"], "value").select("sid", "date", "value", "received_at")


def observation_tmax_histogram(observations: DataFrame) -> DataFrame:
    """Daily highs over all stations in 127 one-degree Fahrenheit buckets
    from -20 to 107 (the day's validity does not matter here)."""
    highs = element_rows(observations, TMAX, valid_day=False, non_null=True)
    return unit_histogram(highs, tenths_c_to_fahrenheit(F.col("value")), HISTOGRAM_LOW_F, HISTOGRAM_HIGH_F)


def station_yearly_precip(observations: DataFrame) -> DataFrame:
    """Total reported precipitation (tenths of mm) per station and year."""
    rain = element_rows(observations, PRCP)
    return rain.groupBy("sid", F.year("date").alias("year")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def station_yearly_mean_temperature(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean daily midrange in Fahrenheit per station and calendar year."""
    days = paired_days(element_rows(observations, TMAX, TMIN), ["sid", "date"]).withColumn("year", F.year("date"))
    means = _station_means(days, ["sid", "year"])
    return _with_station(means, stations).select("sid", "year", "tave", "pairs", "lat", "lon", "name")


# Jobs over a data folder ------------------------------------------------------


def _stations(tables: RawTables) -> DataFrame:
    return parse_station_lines(tables.station_lines).rows


def station_mean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return station_mean_temperature(tables.observations, _stations(tables))


def station_mean_temperature_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return station_mean_temperature_sql(spark, tables.observations, _stations(tables))


def station_mean_temperature_capped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return station_mean_temperature_capped(tables.observations, _stations(tables), DEFAULT_CAP)


def paired_daily_temperatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return paired_daily_temperatures(RawTables(spark, data_dir).observations)


def station_temperature_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_spread(RawTables(spark, data_dir).observations)


def station_monthly_normals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_monthly_normals(RawTables(spark, data_dir).observations)


def station_yearly_mean_high_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_yearly_mean_high(RawTables(spark, data_dir).observations)


def station_hottest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hottest_days(RawTables(spark, data_dir).observations)


def observation_tmax_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_tmax_histogram(RawTables(spark, data_dir).observations)


def station_yearly_precip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_yearly_precip(RawTables(spark, data_dir).observations)


def station_yearly_mean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the yearly means as a table partitioned by year and returns it."""
    tables = RawTables(spark, data_dir)
    result = station_yearly_mean_temperature(tables.observations, _stations(tables))
    return save_table(result, "station_yearly_mean_temperature", partition_by=["year"])


# DuckDB checks, over views named after the input tables ---------------------

_DUCK_READINGS = (
    "WITH stations AS (" + STATION_CATALOG_DUCKDB_SQL + "), obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + "), "
    "hi AS (SELECT sid, date, value AS tmax FROM obs WHERE element = 'TMAX'), "
    "lo AS (SELECT sid, date, value AS tmin FROM obs WHERE element = 'TMIN'), "
    "pairs AS (SELECT hi.sid, hi.date, tmax, tmin, (tmax + tmin) / 20.0 * CAST(1.8 AS DOUBLE) + 32.0 AS tave_f "
    "FROM hi JOIN lo ON hi.sid = lo.sid AND hi.date = lo.date) "
)

STATION_MEAN_TEMPERATURE_PAIRWISE_DUCKDB_SQL = _DUCK_READINGS + """
SELECT m.sid, m.tave, s.lat, s.lon, s.name
FROM (SELECT sid, avg(tave_f) AS tave FROM pairs GROUP BY sid) m JOIN stations s ON m.sid = s.sid
"""

PAIRED_DAILY_TEMPERATURES_DUCKDB_SQL = _DUCK_READINGS + "SELECT sid, date, tmax, tmin, tave_f FROM pairs"

STATION_TEMPERATURE_SPREAD_DUCKDB_SQL = _DUCK_READINGS + """
SELECT sid, count(*) AS pairs, stddev_pop(tmax) AS tmax_sd, stddev_pop(tmin) AS tmin_sd, stddev_pop(tave_f) AS tave_sd
FROM pairs GROUP BY sid
"""

STATION_YEARLY_MEAN_TEMPERATURE_PAIRWISE_DUCKDB_SQL = _DUCK_READINGS + """
SELECT m.sid, m.year, m.tave, m.pairs, s.lat, s.lon, s.name
FROM (SELECT sid, CAST(year(date) AS INTEGER) AS year, avg(tave_f) AS tave, count(*) AS pairs
      FROM pairs GROUP BY sid, year(date)) m
JOIN stations s ON m.sid = s.sid
"""

STATION_MONTHLY_NORMALS_DUCKDB_SQL = (
    "WITH obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + ") "
    """SELECT sid, CAST(month(date) AS INTEGER) AS month,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax,
       count(*) FILTER (WHERE element = 'TMIN') AS n_tmin
FROM obs WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL
GROUP BY sid, month(date)"""
)

STATION_YEARLY_MEAN_HIGH_DUCKDB_SQL = (
    "WITH obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + ") "
    """SELECT sid, CAST(year(date) AS INTEGER) AS year, avg(value) AS mean_tmax, count(*) AS days
FROM obs WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY sid, year(date)"""
)

STATION_HOTTEST_DAYS_DUCKDB_SQL = (
    "WITH obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + "), "
    "hi AS (SELECT * FROM obs WHERE element = 'TMAX' AND value IS NOT NULL) "
    """SELECT sid, date, value, received_at FROM hi
WHERE value = (SELECT max(h2.value) FROM hi h2 WHERE h2.sid = hi.sid)"""
)

OBSERVATION_TMAX_HISTOGRAM_DUCKDB_SQL = """
WITH f AS (SELECT value / 10.0 * CAST(1.8 AS DOUBLE) + 32.0 AS f FROM observations
           WHERE element = 'TMAX' AND value IS NOT NULL),
b AS (SELECT CAST(least(floor(f) + 20, 126) AS INTEGER) AS bucket FROM f WHERE f >= -20 AND f <= 107),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket)
SELECT CAST(r.range AS INTEGER) AS bucket, CAST(r.range - 20 AS DOUBLE) AS lower, CAST(r.range - 19 AS DOUBLE) AS upper,
       coalesce(c.n, 0) AS rows
FROM range(127) r LEFT JOIN c ON c.bucket = r.range
"""

STATION_YEARLY_PRECIP_DUCKDB_SQL = (
    "WITH obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + ") "
    """SELECT sid, CAST(year(date) AS INTEGER) AS year, coalesce(sum(value), 0.0) AS total, count(*) AS days,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM obs WHERE element = 'PRCP' GROUP BY sid, year(date)"""
)

# The pair means again, from per-day counts and sums as the jobs compute them.
# With exact sums both engines then round identically, so results agree to
# the last bit rather than within a tolerance.
_DUCK_DAYS = (
    "WITH stations AS (" + STATION_CATALOG_DUCKDB_SQL + "), obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + "), "
    "sides AS (SELECT sid, date, element, count(*) AS n_rows, count(value) AS n_values, sum(value) AS total "
    "FROM obs WHERE element IN ('TMAX', 'TMIN') GROUP BY sid, date, element), "
    "days AS (SELECT hi.sid, hi.date, hi.n_rows * lo.n_rows AS pairs, hi.n_values * lo.n_values AS valid_pairs, "
    "coalesce(lo.n_values * hi.total, 0.0) + coalesce(hi.n_values * lo.total, 0.0) AS pair_sum "
    "FROM sides hi JOIN sides lo ON hi.sid = lo.sid AND hi.date = lo.date "
    "WHERE hi.element = 'TMAX' AND lo.element = 'TMIN') "
)
_DUCK_MEAN = (
    "CASE WHEN sum(valid_pairs) > 0 THEN sum(pair_sum) / CAST(sum(valid_pairs) AS DOUBLE) / 20.0 "
    "* CAST(1.8 AS DOUBLE) + 32.0 END"
)

STATION_MEAN_TEMPERATURE_DUCKDB_SQL = _DUCK_DAYS + f"""
SELECT m.sid, m.tave, s.lat, s.lon, s.name
FROM (SELECT sid, {_DUCK_MEAN} AS tave FROM days GROUP BY sid) m JOIN stations s ON m.sid = s.sid
"""

STATION_YEARLY_MEAN_TEMPERATURE_DUCKDB_SQL = _DUCK_DAYS + f"""
SELECT m.sid, m.year, m.tave, m.pairs, s.lat, s.lon, s.name
FROM (SELECT sid, CAST(year(date) AS INTEGER) AS year, {_DUCK_MEAN} AS tave, CAST(sum(pairs) AS BIGINT) AS pairs
      FROM days GROUP BY sid, year(date)) m
JOIN stations s ON m.sid = s.sid
"""
