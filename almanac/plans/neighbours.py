"""Daily highs compared with, and estimated from, those of nearby stations.

Departures from each station's own monthly normals vary little over some
hundred kilometres, so the stations around one tell what its high should be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.nearby import daily_median, daily_weighted_mean, with_nearby
from almanac.plans.anomalies import STATION_NORMALS_ANOMALY_DUCKDB_SQL, possible_highs, station_normals_anomaly
from almanac.plans.stations import STATION_LATEST_METADATA_DUCKDB_SQL, station_latest_metadata
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import RawTables

RADIUS_KM = 500.0


def station_neighbour_check(anomalies: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Each departure of a listed station beside the median departure of all
    stations within the radius on that day; null if there is none.

    ``stations`` has one row per sid, with lat and lon."""
    rows = anomalies.select("sid", "date", "anomaly")
    near = with_nearby(rows, rows.withColumnRenamed("anomaly", "value"), stations, radius_km, daily_median)
    found = near.withColumns({"neighbours": F.col("nearby.neighbours"), "neighbour_anomaly": F.col("nearby.figure")})
    return found.drop("nearby").withColumn("difference", F.col("anomaly") - F.col("neighbour_anomaly"))


def station_daily_highs_filled(anomalies: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Every day from a listed station's first to its last, with its high and
    an estimate that doesn't use that high.

    The estimate is the station's mean high on its other days of that calendar
    month plus the mean departure of the stations within the radius, weighted
    by the inverse square of their distance. ``tmax`` is the observed high, or
    the estimate where there is none.
    """
    listed = anomalies.join(stations.select("sid"), "sid", "left_semi")
    spans = listed.groupBy("sid").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("sid", F.explode(F.sequence("first", "last")).alias("date"))
    months = listed.groupBy("sid", F.month("date").alias("month")).agg(F.sum("tmax").alias("_sum"), F.count("tmax").alias("_days"))
    calendar = days.join(listed.select("sid", "date", F.col("tmax").alias("observed")), ["sid", "date"], "left")
    calendar = calendar.withColumn("month", F.month("date")).join(months, ["sid", "month"], "left")
    others = F.col("_days") - F.col("observed").isNotNull().cast("int")
    usual = F.try_divide(F.col("_sum") - F.coalesce("observed", F.lit(0.0)), others)
    asked = calendar.select("sid", "date", "observed", usual.alias("usual"))

    values = anomalies.select("sid", "date", F.col("anomaly").alias("value"))
    near = with_nearby(asked, values, stations, radius_km, daily_weighted_mean)
    filled = near.withColumn("estimate", F.col("usual") + F.col("nearby.figure"))
    return filled.select("sid", "date", F.coalesce("observed", "estimate").alias("tmax"), "observed", "estimate", "nearby.neighbours")


# Jobs over a data folder ------------------------------------------------------


def _stations(tables: RawTables) -> DataFrame:
    return station_latest_metadata(parse_station_lines(tables.station_lines).rows)


def station_neighbour_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return station_neighbour_check(station_normals_anomaly(tables.observations), _stations(tables))


def station_daily_highs_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return station_daily_highs_filled(station_normals_anomaly(possible_highs(tables.observations)), _stations(tables))


# DuckDB checks, over views named after the input tables: all pairs of stations,
# by the haversine formula. ---------------------------------------------------

_PAIRS_DUCKDB_SQL = f"""SELECT a.sid, b.sid AS other, 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM ({STATION_LATEST_METADATA_DUCKDB_SQL}) a JOIN ({STATION_LATEST_METADATA_DUCKDB_SQL}) b ON a.sid <> b.sid"""

STATION_NEIGHBOUR_CHECK_DUCKDB_SQL = f"""WITH pairs AS ({_PAIRS_DUCKDB_SQL}), rows AS ({STATION_NORMALS_ANOMALY_DUCKDB_SQL})
SELECT r.sid, r.date, any_value(r.anomaly) AS anomaly, count(o.anomaly) AS neighbours,
       median(o.anomaly) AS neighbour_anomaly, any_value(r.anomaly) - median(o.anomaly) AS difference
FROM rows r SEMI JOIN ({STATION_LATEST_METADATA_DUCKDB_SQL}) s ON s.sid = r.sid
LEFT JOIN (SELECT p.sid, x.date, x.anomaly FROM pairs p JOIN rows x ON x.sid = p.other WHERE p.km <= 500) o
  ON o.sid = r.sid AND o.date = r.date
GROUP BY r.sid, r.date"""

STATION_DAILY_HIGHS_FILLED_DUCKDB_SQL = f"""WITH pairs AS ({_PAIRS_DUCKDB_SQL}),
rows AS ({STATION_NORMALS_ANOMALY_DUCKDB_SQL.replace("value <> -9999", "value BETWEEN -900 AND 600")}),
own AS (SELECT * FROM rows SEMI JOIN ({STATION_LATEST_METADATA_DUCKDB_SQL}) s ON s.sid = rows.sid),
days AS (SELECT sid, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM own GROUP BY sid),
months AS (SELECT sid, month(date) AS m, sum(tmax) AS total, count(*) AS n FROM own GROUP BY ALL),
near AS (SELECT p.sid, x.date, count(*) AS n, sum(x.anomaly / greatest(1, km * km)) / sum(1 / greatest(1, km * km)) AS departure
         FROM pairs p JOIN rows x ON x.sid = p.other WHERE p.km <= 500 GROUP BY ALL),
filled AS (SELECT d.sid, d.date, o.tmax AS observed, coalesce(near.n, 0) AS neighbours,
    (m.total - coalesce(o.tmax, 0)) / nullif(m.n - CASE WHEN o.tmax IS NULL THEN 0 ELSE 1 END, 0) + departure AS estimate
  FROM days d LEFT JOIN own o USING (sid, date) LEFT JOIN months m ON m.sid = d.sid AND m.m = month(d.date)
  LEFT JOIN near ON near.sid = d.sid AND near.date = d.date)
SELECT sid, date, coalesce(observed, estimate) AS tmax, observed, estimate, neighbours FROM filled"""
