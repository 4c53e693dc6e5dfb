"""Unemployment of each county beside its weather, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.extremes import best_row
from almanac.operators.nearby import with_nearby
from almanac.plans.anomalies import STATION_NORMALS_ANOMALY_DUCKDB_SQL, possible_highs, station_normals_anomaly
from almanac.plans.labor import (
    SERIES_COUNTY_MATCHES_DUCKDB_SQL,
    SERIES_VALUE_LATEST_DUCKDB_SQL,
    ZIP_CODE_CENTROIDS_DUCKDB_SQL,
    rate_rows,
    series_county_matches,
    zip_code_centroids,
)
from almanac.plans.neighbours import RADIUS_KM
from almanac.plans.stations import STATION_LATEST_METADATA_DUCKDB_SQL, station_latest_metadata
from almanac.sources.labor import parse_series_lines, parse_series_value_lines
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import RawTables

WEATHER = ["sid", "distance_km", "days", "mean_tmax", "mean_anomaly"]


def nearest_monthly_weather(asked: DataFrame, centroids: DataFrame, anomalies: DataFrame, stations: DataFrame) -> DataFrame:
    """Weather of the nearest station that reported in the month, for rows of
    ``asked`` (county, state, year, period); nulls if none is near enough."""
    # Counties and stations are points of one map, told apart by their first letter.
    county = F.to_json(F.struct(F.lit("county"), "county", "state")).alias("sid")
    places = centroids.select(county, "lat", "lon").union(stations.select(F.concat(F.lit("s"), "sid"), "lat", "lon"))
    monthly = anomalies.groupBy("sid", (F.year("date") * 12 + F.month("date")).alias("date")).agg(
        F.count("tmax").alias("days"), F.avg("tmax").alias("mean_tmax"), F.avg("anomaly").alias("mean_anomaly")
    )
    readings = monthly.select(
        F.concat(F.lit("s"), "sid").alias("sid"), "date", F.struct("sid", "days", "mean_tmax", "mean_anomaly").alias("value")
    )
    months = asked.select(county, (F.col("year") * 12 + F.col("period")).alias("date"), "county", "state", "year", "period")
    near = F.transform("nearby", lambda r: F.struct(r.km.alias("km"), r.value.sid.alias("sid"), r.value.alias("value")))
    found = with_nearby(months, readings, places, RADIUS_KM).withColumn("_best", F.array_min(near))
    return found.select(
        "county", "state", "year", "period", "_best.sid", F.col("_best.km").alias("distance_km"),
        "_best.value.days", "_best.value.mean_tmax", "_best.value.mean_anomaly",
    )


def county_weather_unemployment(
    values: DataFrame, series: DataFrame, centroids: DataFrame, anomalies: DataFrame, stations: DataFrame
) -> DataFrame:
    """Each county's monthly rates beside that month's weather at the nearest
    reporting station, at most ``RADIUS_KM`` away."""
    monthly = rate_rows(values).where(F.col("period").between(1, 12))
    rates = best_row(monthly, ["series_id", "year", "period"], [F.col("source"), F.col("line_no")], ["value"])
    named = series_county_matches(series, centroids).select("series_id", "county", "state").distinct()
    placed = rates.join(named, "series_id")
    month = ["county", "state", "year", "period"]
    weather = nearest_monthly_weather(placed.select(*month).distinct(), centroids, anomalies, stations)
    return placed.join(weather, month, "left").select("series_id", *month, F.col("value").alias("rate"), *WEATHER)


def county_weather_unemployment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return county_weather_unemployment(
        parse_series_value_lines(tables.series_value_lines).rows, parse_series_lines(tables.series_lines).rows,
        zip_code_centroids(tables.zip_codes), station_normals_anomaly(possible_highs(tables.observations)),
        station_latest_metadata(parse_station_lines(tables.station_lines).rows),
    )


# DuckDB check by all pairs of counties and stations, over views named after the input tables.
COUNTY_WEATHER_UNEMPLOYMENT_DUCKDB_SQL = f"""WITH rates AS (
  SELECT series_id, year, period, value FROM ({SERIES_VALUE_LATEST_DUCKDB_SQL}) WHERE series_id LIKE '%03' AND period BETWEEN 1 AND 12
  QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY source DESC) = 1),
named AS (SELECT DISTINCT series_id, county, state FROM ({SERIES_COUNTY_MATCHES_DUCKDB_SQL})),
monthly AS (SELECT sid, year(date) AS year, month(date) AS period, count(*) AS days, avg(tmax) AS mean_tmax, avg(anomaly) AS mean_anomaly
  FROM ({STATION_NORMALS_ANOMALY_DUCKDB_SQL.replace("value <> -9999", "value BETWEEN -900 AND 600")}) GROUP BY ALL),
km AS (SELECT c.county, c.state, s.sid, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.lat - c.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2)))) AS distance_km
  FROM ({ZIP_CODE_CENTROIDS_DUCKDB_SQL}) c, ({STATION_LATEST_METADATA_DUCKDB_SQL}) s),
near AS (SELECT county, state, year, period, sid, distance_km, days, mean_tmax, mean_anomaly FROM km JOIN monthly USING (sid)
  WHERE distance_km <= 500 QUALIFY row_number() OVER (PARTITION BY county, state, year, period ORDER BY round(distance_km, 6), sid) = 1)
SELECT series_id, county, state, year, period, value AS rate, sid, distance_km, days, mean_tmax, mean_anomaly
FROM rates JOIN named USING (series_id) LEFT JOIN near USING (county, state, year, period)"""
