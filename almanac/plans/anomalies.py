"""Departures of daily highs from each station's own monthly normals.

A station-day has one high: the usable reading that arrived last. Highs are
compared with the station's mean for the calendar month, which makes stations
of any climate comparable. Heat waves, long-term trends and the area-weighted
worldwide series are all built on these departures.

Readings are reduced to one per station and day before anything else, so what
one station can contribute is bounded by the calendar, however often its rows
were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.plans.stations import STATION_LATEST_METADATA_DUCKDB_SQL, station_latest_metadata
from almanac.sources.observations import SENTINEL, TMAX, VALID_OBSERVATIONS_DUCKDB_SQL, valid_observations
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import RawTables

# A hot day is this far above normal, in tenths of a degree Celsius.
HEAT_EXCESS = 50.0
HEAT_DAYS = 3
CELL_DEGREES = 5
# Highs outside this range, in tenths of a degree Celsius, are impossible.
COLDEST, HOTTEST = -900.0, 600.0


def daily_values(observations: DataFrame, element: str) -> DataFrame:
    """One value per station and valid day: the usable reading of the element
    with the latest arrival, the largest one among ties. Missing values, the
    missing marker and readings that failed a quality check are not usable."""
    usable = (F.col("element") == element) & (F.col("value") != SENTINEL) & F.col("qflag").isNull()
    latest = F.max(F.struct("received_at", "value"))
    return valid_observations(observations.where(usable)).groupBy("sid", "date").agg(latest.value.alias("value"))


def daily_highs(observations: DataFrame) -> DataFrame:
    """One high per station and valid day."""
    return daily_values(observations, TMAX).withColumnRenamed("value", "tmax")


def possible_highs(observations: DataFrame) -> DataFrame:
    """Observations without impossible temperatures, which would distort means
    and extremes."""
    return observations.where(F.col("value").between(COLDEST, HOTTEST))


def station_normals_anomaly(observations: DataFrame) -> DataFrame:
    """Each daily high beside its station's mean high for the calendar month,
    pooled over all years."""
    month = Window.partitionBy("sid", F.month("date"))
    compared = daily_highs(observations).withColumns(
        {"normal": F.avg("tmax").over(month), "normal_days": F.count("tmax").over(month)}
    )
    return compared.withColumn("anomaly", F.col("tmax") - F.col("normal"))


def station_heat_waves(anomalies: DataFrame, excess: float = HEAT_EXCESS, min_days: int = HEAT_DAYS) -> DataFrame:
    """Unbroken runs of at least ``min_days`` days that are each more than
    ``excess`` above normal."""
    hot = anomalies.where(F.col("anomaly") > excess)
    # Within a run, day and row number grow together.
    place = F.row_number().over(Window.partitionBy("sid").orderBy("date"))
    runs = hot.withColumn("_run", F.date_sub("date", place)).groupBy("sid", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("tmax").alias("peak_tmax"),
        F.avg("anomaly").alias("mean_anomaly"),
    )
    return runs.where(F.col("days") >= min_days).drop("_run")


def median(values: Column) -> Column:
    """Exact median of an array, null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def station_temperature_trend(anomalies: DataFrame) -> DataFrame:
    """Warming per decade and station: the median of the slopes between any
    two of its yearly mean departures, null for a single year."""
    yearly = anomalies.groupBy("sid", F.year("date").alias("year")).agg(F.avg("anomaly").alias("departure"))
    # A station has at most one entry for each year of its record.
    per_station = yearly.groupBy("sid").agg(F.collect_list(F.struct("year", "departure")).alias("_years"))

    def slopes_from(a: Column) -> Column:
        later = F.filter("_years", lambda b: b.year > a.year)
        return F.transform(later, lambda b: (b.departure - a.departure) / (b.year - a.year))

    with_slopes = per_station.withColumn("_slopes", F.flatten(F.transform("_years", slopes_from)))
    return with_slopes.select(
        "sid",
        F.array_min("_years.year").alias("first_year"),
        F.array_max("_years.year").alias("last_year"),
        F.size("_years").cast("long").alias("years"),
        (median(F.col("_slopes")) * 10).alias("trend"),
    )


def _cell(degrees: Column) -> Column:
    """Southern or western edge of a grid cell."""
    return F.floor(degrees / CELL_DEGREES) * CELL_DEGREES


def cell_departures(anomalies: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean departure of the stations of each grid cell per month.

    ``stations`` has one row per sid. Stations without a location on the globe
    are left out. The northernmost cells include the pole.
    """
    placed = stations.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select(
        "sid",
        F.least(_cell(F.col("lat")), F.lit(90 - CELL_DEGREES)).alias("_south"),
        F.when(F.col("lon") == 180, F.lit(-180)).otherwise(_cell(F.col("lon"))).alias("_west"),
    )
    per_station = anomalies.groupBy("sid", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("anomaly").alias("departure")
    )
    return per_station.join(placed, "sid").groupBy("year", "month", "_south", "_west").agg(
        F.avg("departure").alias("departure"), F.count(F.lit(1)).alias("_stations")
    )


def gridded_temperature_anomalies(anomalies: DataFrame, stations: DataFrame) -> DataFrame:
    """Worldwide mean departure per month, over grid cells weighted by area."""
    weight = F.cos(F.radians(F.col("_south") + CELL_DEGREES / 2))
    return cell_departures(anomalies, stations).groupBy("year", "month").agg(
        (F.sum(F.col("departure") * weight) / F.sum(weight)).alias("anomaly"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("_stations").alias("stations"),
    )


# Jobs over a data folder ------------------------------------------------------


def station_normals_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_normals_anomaly(RawTables(spark, data_dir).observations)


def station_heat_waves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_heat_waves(station_normals_anomaly_job(spark, data_dir))


def station_temperature_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_trend(station_normals_anomaly_job(spark, data_dir))


def gridded_temperature_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = parse_station_lines(RawTables(spark, data_dir).station_lines).rows
    return gridded_temperature_anomalies(station_normals_anomaly_job(spark, data_dir), station_latest_metadata(listed))


# DuckDB checks, over views named after the input tables ---------------------

STATION_NORMALS_ANOMALY_DUCKDB_SQL = f"""WITH highs AS (
  SELECT sid, date, value AS tmax FROM ({VALID_OBSERVATIONS_DUCKDB_SQL})
  WHERE element = 'TMAX' AND value <> -9999 AND qflag IS NULL
  QUALIFY row_number() OVER (PARTITION BY sid, date ORDER BY received_at DESC, value DESC) = 1)
SELECT h.sid, h.date, h.tmax, n.normal, n.normal_days, h.tmax - n.normal AS anomaly
FROM highs h JOIN (SELECT sid, month(date) AS m, avg(tmax) AS normal, count(*) AS normal_days FROM highs GROUP BY ALL) n
  ON n.sid = h.sid AND n.m = month(h.date)"""

STATION_HEAT_WAVES_DUCKDB_SQL = f"""WITH hot AS (SELECT * FROM ({STATION_NORMALS_ANOMALY_DUCKDB_SQL}) WHERE anomaly > 50),
starts AS (SELECT *, CASE WHEN date - 1 = lag(date) OVER (PARTITION BY sid ORDER BY date) THEN 0 ELSE 1 END AS fresh FROM hot),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY sid ORDER BY date) AS run FROM starts)
SELECT sid, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(tmax) AS peak_tmax, avg(anomaly) AS mean_anomaly
FROM runs GROUP BY sid, run HAVING count(*) >= 3"""

STATION_TEMPERATURE_TREND_DUCKDB_SQL = f"""WITH y AS (
  SELECT sid, CAST(year(date) AS INTEGER) AS y, avg(anomaly) AS d FROM ({STATION_NORMALS_ANOMALY_DUCKDB_SQL}) GROUP BY ALL)
SELECT a.sid, min(a.y) AS first_year, max(a.y) AS last_year, count(DISTINCT a.y) AS years,
       median((b.d - a.d) / (b.y - a.y)) * 10 AS trend
FROM y a LEFT JOIN y b ON b.sid = a.sid AND b.y > a.y GROUP BY a.sid"""

GRIDDED_TEMPERATURE_ANOMALIES_DUCKDB_SQL = f"""WITH placed AS (
  SELECT sid, CASE WHEN lat = 90 THEN 85 ELSE floor(lat / 5) * 5 END AS south,
         CASE WHEN lon = 180 THEN -180 ELSE floor(lon / 5) * 5 END AS west
  FROM ({STATION_LATEST_METADATA_DUCKDB_SQL}) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
monthly AS (SELECT sid, year(date) AS year, month(date) AS month, avg(anomaly) AS d
            FROM ({STATION_NORMALS_ANOMALY_DUCKDB_SQL}) GROUP BY ALL),
cells AS (SELECT year, month, south, west, avg(d) AS d, count(*) AS n FROM monthly JOIN placed USING (sid) GROUP BY ALL)
SELECT year, month, sum(d * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly,
       count(*) AS cells, CAST(sum(n) AS BIGINT) AS stations
FROM cells GROUP BY year, month"""
