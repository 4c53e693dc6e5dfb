"""Jobs over the raw observation feed: loading, quality, de-duplication.

The feed arrives out of order, with exact repeats, re-sent and revised rows,
malformed days and unlisted stations. These jobs load it into a typed yearly
table, report its defects, pick the current reading per key and summarise
arrival delays and coverage.

Counting distinct things per key is done in two aggregation levels (first by
key and value, then by key), each with map-side partial aggregation, so a key
holding a large share of the feed is reduced in every task before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.extremes import latest_by_key
from almanac.operators.ordering import running_states
from almanac.session import save_table, save_with_rejects
from almanac.sources.observations import (
    OBSERVATION_COLUMNS,
    PRCP,
    RAW_COLUMNS,
    SENTINEL,
    SNOW,
    SNWD,
    TMAX,
    TMIN,
    VALID_OBSERVATIONS_DUCKDB_SQL,
    element_rows,
    valid_observations,
    with_day,
)
from almanac.sources.stations import STATION_CATALOG_DUCKDB_SQL, parse_station_lines
from almanac.sources.tables import RawTables

OBSERVATION_KEY = ["sid", "date", "element"]
LATEST_COLUMNS = ["value", "mflag", "qflag", "sflag", "obs_time", "received_at"]
WIDE_ELEMENTS = (TMAX, TMIN, PRCP, SNOW, SNWD)
LATE_AFTER_DAYS = 30
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
#: Rows that one task compares to find repeated ones.
DISTINCT_ROWS = 1_000_000
MICROS_PER_DAY = 86_400_000_000


def _listed_sids(stations: DataFrame) -> DataFrame:
    return stations.select("sid").distinct()


def observation_quality_report(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per element text: rows, null values, sentinels, bad days, failed
    quality flags, unlisted stations and exact repeats (all nine columns
    equal, nulls equal)."""
    # Nearly all rows differ, so each task gets a bounded number of them to tell apart.
    tasks = max(int(observations.sparkSession.conf.get("spark.sql.shuffle.partitions")), observations.count() // DISTINCT_ROWS)
    distinct_rows = observations.repartition(tasks, *RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    listed = _listed_sids(stations).withColumn("_listed", F.lit(True))
    marked = with_day(distinct_rows.join(listed, "sid", "left"))
    n = F.col("_n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return marked.groupBy("element").agg(
        F.sum(n).cast("long").alias("rows"),
        rows_where(F.col("value").isNull()).alias("null_values"),
        rows_where(F.col("value") == SENTINEL).alias("sentinel_values"),
        rows_where(F.col("date").isNull()).alias("bad_dates"),
        rows_where(F.col("qflag").isNotNull()).alias("flagged"),
        rows_where(F.col("_listed").isNull()).alias("unlisted"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeats"),
    )


def unmatched_station_ids(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation sids absent from the station list, with their row count
    and the span of their valid days."""
    per_sid = with_day(observations).groupBy("sid").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_sid.join(_listed_sids(stations), "sid", "left_anti").select("sid", "rows", "first_date", "last_date")


def duplicate_observation_keys(observations: DataFrame) -> DataFrame:
    """(sid, day, element) keys with more than one row: rows, distinct
    non-null values, and the first and last arrival."""
    per_value = valid_observations(observations).groupBy(*OBSERVATION_KEY, "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    per_key = per_value.groupBy(*OBSERVATION_KEY).agg(
        F.sum("_n").alias("rows"),
        F.count("value").alias("distinct_values"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return per_key.where(F.col("rows") > 1)


def observation_latest_values(observations: DataFrame) -> DataFrame:
    """The current reading per (sid, day, element): latest arrival wins, then
    the larger value (null lowest); versions counts the rows of the key."""
    return latest_by_key(
        valid_observations(observations),
        OBSERVATION_KEY,
        [F.col("received_at"), F.col("value")],
        LATEST_COLUMNS,
    ).select(*OBSERVATION_KEY, *LATEST_COLUMNS, "versions")


def observation_value_history(observations: DataFrame) -> DataFrame:
    """Every state that each reading has had: one row per key and arrival time,
    valid from ``known_from`` until ``known_to``.

    The largest value that arrived at a time counts, null lowest. ``arrivals``
    are the rows of the key received so far.
    """
    fields = [c for c in LATEST_COLUMNS if c != "received_at"]
    rows = valid_observations(observations).withColumnRenamed("received_at", "known_from")
    state = [F.max(F.struct(*fields)).alias("_row"), F.count(F.lit(1)).alias("_rows")]
    history = running_states(rows, OBSERVATION_KEY, "known_from", "_rows", "arrivals", "known_to", combined=state)
    return history.select(*OBSERVATION_KEY, "known_from", "known_to", "_row.*", "arrivals")


def readings_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The readings of ``observation_value_history`` as they were known at a
    moment, with the columns of ``observation_latest_values``."""
    known = (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))
    renamed = history.where(known).withColumnsRenamed({"known_from": "received_at", "arrivals": "versions"})
    return renamed.select(*OBSERVATION_KEY, *LATEST_COLUMNS, "versions")


def lateness_days(date, received_at):
    """Days from midnight starting the day after ``date`` to the arrival."""
    next_midnight = F.date_add(date, 1).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", next_midnight, received_at) / F.lit(float(MICROS_PER_DAY))


def late_observation_counts(observations: DataFrame, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (sid, element): rows, rows later than ``lag_days``, worst delay."""
    late = lateness_days(F.col("date"), F.col("received_at"))
    return (
        valid_observations(observations)
        .withColumn("_late", late)
        .groupBy("sid", "element")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_late") > lag_days).alias("late_rows"),
            F.max("_late").alias("max_lateness_days"),
        )
    )


def station_element_inventory(observations: DataFrame) -> DataFrame:
    """Per (sid, element): first and last day, rows and distinct days."""
    per_day = valid_observations(observations).groupBy("sid", "element", "date").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("sid", "element").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("days"),
    )


def observation_sample(observations: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample without replacement; the same seed on the same input
    returns the same rows."""
    return observations.sample(withReplacement=False, fraction=fraction, seed=seed).select(*RAW_COLUMNS)


def daily_station_wide(latest: DataFrame) -> DataFrame:
    """One row per (sid, day) with the current TMAX, TMIN, PRCP, SNOW and
    SNWD side by side, and how many of the five are present."""
    five = latest.where(F.col("element").isin(*WIDE_ELEMENTS))
    return five.groupBy("sid", "date").agg(
        *[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e.lower()) for e in WIDE_ELEMENTS],
        F.count(F.lit(1)).cast("int").alias("elements"),
    )


def station_tmax_quantiles_approx(observations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each station's highs;
    rank error at most n / accuracy."""
    highs = element_rows(observations, TMAX, valid_day=False, non_null=True)
    q = highs.groupBy("sid").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("sid", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def daily_active_stations_approx(observations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and approximate distinct reporting stations per valid day
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    return (
        valid_observations(observations)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("sid", rsd).alias("stations"))
    )


# Jobs over a data folder ------------------------------------------------------


def _stations(tables: RawTables) -> DataFrame:
    return parse_station_lines(tables.station_lines).rows


def observations_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a table partitioned by year; rows with invalid days
    are kept apart with reason bad_date. Returns the loaded rows."""
    dated = with_day(RawTables(spark, data_dir).observations)
    status = F.when(F.col("date").isNull(), "bad_date").otherwise("ok")
    marked = dated.withColumns({"status": status, "year": F.year("date")})
    return save_with_rejects(marked, "observations_by_year", RAW_COLUMNS, partition_by=["year"]).select(*OBSERVATION_COLUMNS)


def observation_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return observation_quality_report(t.observations, _stations(t))


def unmatched_station_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return unmatched_station_ids(t.observations, _stations(t))


def duplicate_observation_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_observation_keys(RawTables(spark, data_dir).observations)


def observation_latest_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the current readings as a table keyed by sid, date, element."""
    latest = observation_latest_values(RawTables(spark, data_dir).observations)
    return save_table(latest, "observation_latest_values", key=OBSERVATION_KEY)


def observation_value_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the history as a table."""
    return save_table(observation_value_history(RawTables(spark, data_dir).observations), "observation_value_history")


def late_observation_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_observation_counts(RawTables(spark, data_dir).observations)


def station_element_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_element_inventory(RawTables(spark, data_dir).observations)


def observation_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_sample(RawTables(spark, data_dir).observations)


def daily_station_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the wide daily table partitioned by year and returns it.

    The current value of a key depends on that key's rows only, so the feed
    is cut to the five elements (at the scan) before picking current rows.
    """
    feed_rows = RawTables(spark, data_dir).observations.where(F.col("element").isin(*WIDE_ELEMENTS))
    wide = daily_station_wide(observation_latest_values(feed_rows))
    table = save_table(wide.withColumn("year", F.year("date")), "daily_station_wide", partition_by=["year"])
    return table.select("sid", "date", "tmax", "tmin", "prcp", "snow", "snwd", "elements")


def station_tmax_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_tmax_quantiles_approx(RawTables(spark, data_dir).observations)


def daily_active_stations_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_stations_approx(RawTables(spark, data_dir).observations)


# DuckDB checks, over views named after the input tables ---------------------

_OBS = "obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + ")"
_STATIONS = "st AS (" + STATION_CATALOG_DUCKDB_SQL + ")"

OBSERVATIONS_LOAD_DUCKDB_SQL = f"WITH {_OBS} SELECT * FROM obs"

OBSERVATION_QUALITY_REPORT_DUCKDB_SQL = f"""WITH {_STATIONS},
d AS (SELECT element, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) GROUP BY element)
SELECT o.element, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value = -9999) AS sentinel_values,
       count(*) FILTER (WHERE NOT (regexp_full_match(obs_date, '[0-9]{{8}}')
                                   AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)) AS bad_dates,
       count(*) FILTER (WHERE qflag IS NOT NULL) AS flagged,
       count(*) FILTER (WHERE sid NOT IN (SELECT sid FROM st)) AS unlisted,
       count(*) - max(d.n_distinct) AS repeats
FROM observations o JOIN d ON d.element = o.element
GROUP BY o.element"""

UNMATCHED_STATION_IDS_DUCKDB_SQL = f"""WITH {_STATIONS}
SELECT sid, count(*) AS rows,
       min(CAST(try_strptime(obs_date, '%Y%m%d') AS DATE)) FILTER (WHERE regexp_full_match(obs_date, '[0-9]{{8}}')) AS first_date,
       max(CAST(try_strptime(obs_date, '%Y%m%d') AS DATE)) FILTER (WHERE regexp_full_match(obs_date, '[0-9]{{8}}')) AS last_date
FROM observations WHERE sid NOT IN (SELECT sid FROM st) GROUP BY sid"""

DUPLICATE_OBSERVATION_KEYS_DUCKDB_SQL = f"""WITH {_OBS}
SELECT sid, date, element, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM obs GROUP BY sid, date, element HAVING count(*) > 1"""

OBSERVATION_LATEST_VALUES_DUCKDB_SQL = f"""WITH {_OBS}
SELECT sid, date, element, value, mflag, qflag, sflag, obs_time, received_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY sid, date, element) AS versions,
         row_number() OVER (PARTITION BY sid, date, element
                            ORDER BY received_at DESC, value DESC NULLS LAST, mflag DESC NULLS LAST,
                                     qflag DESC NULLS LAST, sflag DESC NULLS LAST, obs_time DESC NULLS LAST) AS rn
  FROM obs) WHERE rn = 1"""

OBSERVATION_VALUE_HISTORY_DUCKDB_SQL = f"""WITH states AS (
  SELECT *, count(*) OVER (PARTITION BY sid, date, element, received_at) AS n FROM ({VALID_OBSERVATIONS_DUCKDB_SQL})
  QUALIFY row_number() OVER (PARTITION BY sid, date, element, received_at ORDER BY value DESC NULLS LAST, mflag DESC NULLS LAST,
    qflag DESC NULLS LAST, sflag DESC NULLS LAST, obs_time DESC NULLS LAST) = 1)
SELECT sid, date, element, received_at AS known_from, lead(received_at) OVER w AS known_to, value, mflag, qflag, sflag, obs_time,
       CAST(sum(n) OVER w AS BIGINT) AS arrivals
FROM states WINDOW w AS (PARTITION BY sid, date, element ORDER BY received_at)"""

LATE_OBSERVATION_COUNTS_DUCKDB_SQL = f"""WITH {_OBS},
l AS (SELECT sid, element, (epoch_us(received_at) - epoch_us(CAST(date + 1 AS TIMESTAMP))) / 86400000000.0 AS late FROM obs)
SELECT sid, element, count(*) AS rows, count(*) FILTER (WHERE late > 30) AS late_rows, max(late) AS max_lateness_days
FROM l GROUP BY sid, element"""

STATION_ELEMENT_INVENTORY_DUCKDB_SQL = f"""WITH {_OBS}
SELECT sid, element, min(date) AS first_date, max(date) AS last_date, count(*) AS rows, count(DISTINCT date) AS days
FROM obs GROUP BY sid, element"""

DAILY_STATION_WIDE_DUCKDB_SQL = f"""WITH l AS ({OBSERVATION_LATEST_VALUES_DUCKDB_SQL})
SELECT sid, date,
       max(value) FILTER (WHERE element = 'TMAX') AS tmax, max(value) FILTER (WHERE element = 'TMIN') AS tmin,
       max(value) FILTER (WHERE element = 'PRCP') AS prcp, max(value) FILTER (WHERE element = 'SNOW') AS snow,
       max(value) FILTER (WHERE element = 'SNWD') AS snwd, CAST(count(*) AS INTEGER) AS elements
FROM l WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') GROUP BY sid, date"""
