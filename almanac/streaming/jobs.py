"""Streaming versions of the ingest, upsert and summary jobs.

Each job takes a streaming DataFrame (the observation feed with its declared
schema, or text lines of the history and value files), an output folder and a
checkpoint folder, and starts the streaming queries that keep its tables
current. Restarting a job with the same folders resumes from the checkpoint:
already committed input is neither lost nor counted again. A matching
``*_result`` function reads the current result from the output folder.

Folder layout under ``out``: ``table`` (main output), ``quarantine`` or
``late`` (side output); under ``checkpoint``: one folder per query.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.operators.pairing import mean_pair_fahrenheit, pair_arriving_rows
from almanac.plans.feed import LATEST_COLUMNS, OBSERVATION_KEY
from almanac.plans.weather_files import RAINY_INCHES
from almanac.sources.labor import classify_series_value_lines
from almanac.sources.observations import OBSERVATION_COLUMNS, RAW_COLUMNS, TMAX, TMIN, with_day
from almanac.sources.tables import LINE_SCHEMA, OBSERVATION_SCHEMA
from almanac.sources.weather_files import REJECTED, STATUS_OK, classify_weather_lines
from almanac.streaming.sinks import read_appended, read_emitted, read_partials, start_append, start_partials


def _file_stream(spark: SparkSession, schema, folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def observation_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The observation feed arriving as Parquet files in ``folder`` (a path
    or glob); ``files_per_batch`` bounds the size of a micro-batch."""
    return _file_stream(spark, OBSERVATION_SCHEMA, folder, files_per_batch)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text lines (source, line_no, line) arriving as Parquet files."""
    return _file_stream(spark, LINE_SCHEMA, folder, files_per_batch)


def _sub(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _bad_days(feed: DataFrame) -> DataFrame:
    return with_day(feed).where(F.col("date").isNull()).select(*RAW_COLUMNS, F.lit("bad_date").alias("reason"))


def _good_days(feed: DataFrame) -> DataFrame:
    return with_day(feed).where(F.col("date").isNotNull()).select(*OBSERVATION_COLUMNS)


# Ingest into the yearly table --------------------------------------------------


def observation_stream_ingest(feed: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Append valid rows to the table partitioned by year; bad days to the
    quarantine with reason bad_date."""
    # Few tasks write each year, so a batch leaves few files in its folder; large years are split.
    rows = _good_days(feed).withColumn("year", F.year("date")).hint("rebalance", F.col("year"))
    return [
        start_append(rows, _sub(out, "table"), _sub(checkpoint, "table"), partition_by=["year"]),
        start_append(_bad_days(feed), _sub(out, "quarantine"), _sub(checkpoint, "quarantine")),
    ]


def observation_stream_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, _sub(out, "table"), OBSERVATION_COLUMNS)


# Upsert of current readings ------------------------------------------------------


def _latest_readings(rows: DataFrame, versions) -> DataFrame:
    best = F.struct(F.col("received_at").alias("_r0"), F.col("value").alias("_r1"), F.struct(*LATEST_COLUMNS).alias("_row"))
    current = rows.groupBy(*OBSERVATION_KEY).agg(F.max(best).alias("_best"), versions.alias("versions"))
    return current.select(*OBSERVATION_KEY, *[F.col(f"_best._row.{c}").alias(c) for c in LATEST_COLUMNS], "versions")


def _merged_readings(rows: DataFrame) -> DataFrame:
    return _latest_readings(rows, F.sum("versions"))


def observation_stream_upsert(feed: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Keep the current reading per (sid, day, element) as rows stream in."""

    def reduce(batch: DataFrame) -> DataFrame:
        return _latest_readings(batch, F.count(F.lit(1)))

    return [
        start_partials(_good_days(feed), reduce, _merged_readings, _sub(out, "table"), _sub(checkpoint, "table")),
        start_append(_bad_days(feed), _sub(out, "quarantine"), _sub(checkpoint, "quarantine")),
    ]


def observation_stream_upsert_result(spark: SparkSession, out: str) -> DataFrame:
    return read_partials(spark, _sub(out, "table"), _merged_readings)


# Station mean temperature --------------------------------------------------------


DAY_SUMS = ["x_n", "x_total", "y_n", "y_total", "x_rows", "y_rows"]


def _merged_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sid", "date").agg(*[F.sum(c).alias(c) for c in DAY_SUMS])


def station_mean_temperature_stream(feed: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Keep per-day TMAX and TMIN counts and sums as rows stream in.

    They hold everything a day's pairs need, whichever side arrives first and
    however late.
    """
    readings = _good_days(feed).where(F.col("element").isin(TMAX, TMIN))
    hi, lo, v = F.col("element") == TMAX, F.col("element") == TMIN, F.col("value")

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("sid", "date").agg(
            F.count_if(hi & v.isNotNull()).alias("x_n"),
            F.sum(F.when(hi, v)).alias("x_total"),
            F.count_if(lo & v.isNotNull()).alias("y_n"),
            F.sum(F.when(lo, v)).alias("y_total"),
            F.count_if(hi).alias("x_rows"),
            F.count_if(lo).alias("y_rows"),
        )

    return [start_partials(readings, reduce, _merged_days, _sub(out, "days"), _sub(checkpoint, "days"))]


def station_mean_temperature_stream_result(spark: SparkSession, out: str, stations: DataFrame) -> DataFrame:
    days = read_partials(spark, _sub(out, "days"), _merged_days)
    days = days.where((F.col("x_rows") > 0) & (F.col("y_rows") > 0))
    pair_sum = F.coalesce(F.col("y_n") * F.col("x_total"), F.lit(0.0)) + F.coalesce(F.col("x_n") * F.col("y_total"), F.lit(0.0))
    means = days.groupBy("sid").agg(mean_pair_fahrenheit(F.sum(F.col("x_n") * F.col("y_n")), F.sum(pair_sum)).alias("tave"))
    return means.join(stations.select("sid", "lat", "lon", "name"), "sid").select("sid", "tave", "lat", "lon", "name")


# Daily pairs ------------------------------------------------------------------------


def _completed_pairs(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    # Most rows arrive soon after their day, so few files hold the years of a batch.
    years = [row[0] for row in arrived.select(F.year("date")).distinct().collect()]
    spans = [F.col("date").between(F.make_date(F.lit(y), F.lit(1), F.lit(1)), F.make_date(F.lit(y), F.lit(12), F.lit(31))) for y in years]
    return pair_arriving_rows(arrived, earlier.where(reduce(or_, spans, F.lit(False))), ["sid", "date"])


def daily_pairs_stream(feed: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Emit each (TMAX row, TMIN row) pair of a station-day once both have
    arrived. The readings stay in a table of their own, as a partner may arrive
    arbitrarily late."""
    readings = _good_days(feed).where(F.col("element").isin(TMAX, TMIN)).select("sid", "date", "element", "value")

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("date")

    def all_rows(rows: DataFrame) -> DataFrame:
        return rows

    return [
        start_partials(
            readings, in_order, all_rows, _sub(out, "readings"), _sub(checkpoint, "table"),
            emit=_completed_pairs, emitted=_sub(out, "table"),
        )
    ]


def daily_pairs_stream_result(spark: SparkSession, out: str) -> DataFrame:
    return read_emitted(spark, _sub(out, "table")).select("sid", "date", "tmax", "tmin", "tave_f")


# On-time daily counts ---------------------------------------------------------------

ON_TIME_LAG_DAYS = 7


def on_time(date, received_at, lag_days: int):
    """Arrived before midnight starting day ``date + 1 + lag_days``."""
    return received_at < F.date_add(date, 1 + lag_days).cast("timestamp_ntz")


def _merged_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "element", "sid").agg(F.sum("rows").alias("rows"))


def on_time_daily_counts_stream(
    feed: DataFrame, out: str, checkpoint: str, lag_days: int = ON_TIME_LAG_DAYS
) -> list[StreamingQuery]:
    """Count on-time rows and their stations per (day, element); late rows go
    to a side output. Whether a row is on time depends on the row alone, so
    rows may arrive in any order."""
    rows = _good_days(feed).withColumn("_on_time", on_time(F.col("date"), F.col("received_at"), lag_days))

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("date", "element", "sid").agg(F.count(F.lit(1)).alias("rows"))

    late = rows.where(~F.col("_on_time")).select(*OBSERVATION_COLUMNS)
    return [
        start_partials(rows.where("_on_time"), reduce, _merged_counts, _sub(out, "counts"), _sub(checkpoint, "counts")),
        start_append(late, _sub(out, "late"), _sub(checkpoint, "late")),
    ]


def on_time_daily_counts_stream_result(spark: SparkSession, out: str) -> DataFrame:
    stations = read_partials(spark, _sub(out, "counts"), _merged_counts)
    return stations.groupBy("date", "element").agg(F.sum("rows").alias("rows"), F.count("sid").alias("stations"))


# Silent stations ----------------------------------------------------------------------

SILENT_DAYS = 14


def merged_runs(rows: DataFrame, silence: int = SILENT_DAYS) -> DataFrame:
    """Join a station's runs of reporting days (sid, first_day, last_day) that
    overlap or lie at most ``silence`` days apart. The result is the same in
    whatever order and however often runs are joined."""
    in_order = Window.partitionBy("sid").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.date_diff("first_day", reached) > silence, F.lit(False))
    run = F.count_if("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = rows.withColumn("_apart", apart).withColumn("_run", run)
    return numbered.groupBy("sid", "_run").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("_run")


def station_outages_stream(
    feed: DataFrame, out: str, checkpoint: str, silence: int = SILENT_DAYS, lag_days: int = ON_TIME_LAG_DAYS
) -> list[StreamingQuery]:
    """Keep the runs of days on which each station reported, without a pause of
    more than ``silence`` days. Rows that arrive before their day or after the
    lag limit don't count."""
    rows = _good_days(feed)
    arrived = F.col("received_at") >= F.col("date").cast("timestamp_ntz")
    merge = partial(merged_runs, silence=silence)

    def reduce(batch: DataFrame) -> DataFrame:
        days = batch.select("sid", "date").distinct()
        return merge(days.select("sid", F.col("date").alias("first_day"), F.col("date").alias("last_day")))

    counted = rows.where(arrived & on_time(F.col("date"), F.col("received_at"), lag_days))
    return [start_partials(counted, reduce, merge, _sub(out, "runs"), _sub(checkpoint, "runs"))]


def station_outages_stream_result(spark: SparkSession, out: str, silence: int = SILENT_DAYS) -> DataFrame:
    """One row per outage, the pause between two runs. One that still lasts, as
    seen from the latest day of all stations, has no ``next_day`` yet."""
    runs = read_partials(spark, _sub(out, "runs"), partial(merged_runs, silence=silence))
    latest = runs.select(F.max("last_day")).scalar()
    pauses = runs.select("sid", "last_day", F.lead("first_day").over(Window.partitionBy("sid").orderBy("first_day")).alias("next_day"))
    known = pauses.withColumn("_latest", latest)
    ended = F.date_diff("next_day", "last_day") - 1
    lasting = F.date_diff("_latest", "last_day")
    return known.where(F.col("next_day").isNotNull() | (lasting > silence)).select(
        "sid", "last_day", "next_day", F.coalesce(ended, lasting).cast("long").alias("silent_days")
    )


# Weather summary ------------------------------------------------------------------

SUMMARY_MEASURES = ["tmax", "tmin", "tave"]


def _merged_summaries(rows: DataFrame) -> DataFrame:
    """Merge summaries of parts of a file. Squared deviations are taken from
    the mean of the whole file, as differences of large sums would be inexact."""
    whole = Window.partitionBy("source")  # a few parts of each file
    means = {f"_{c}": F.sum(F.col("days") * F.col(f"{c}_mean")).over(whole) / F.sum("days").over(whole) for c in SUMMARY_MEASURES}
    measures = []
    for c in SUMMARY_MEASURES:
        off = F.col(f"{c}_mean") - F.col(f"_{c}")
        measures += [
            F.max(f"_{c}").alias(f"{c}_mean"), F.sum(F.col(f"{c}_m2") + F.col("days") * off * off).alias(f"{c}_m2"),
            F.min(f"{c}_min").alias(f"{c}_min"), F.max(f"{c}_max").alias(f"{c}_max"),
        ]
    counts = [F.sum(c).alias(c) for c in ("days", "rainy_days", "rainy_tmax_sum")]
    return rows.withColumns(means).groupBy("source").agg(*counts, *measures).select(*rows.columns)


def weather_summary_stream(lines: DataFrame, out: str, checkpoint: str, rain: float = RAINY_INCHES) -> list[StreamingQuery]:
    """Keep the per-file weather summary current as history lines stream in."""
    classified = classify_weather_lines(lines)
    days = classified.where(F.col("status") == STATUS_OK)
    rainy = F.col("precip") >= F.lit(rain)

    def reduce(batch: DataFrame) -> DataFrame:
        measures = []
        for c in SUMMARY_MEASURES:
            squares = F.var_pop(c) * F.count(c)
            measures += [F.avg(c).alias(f"{c}_mean"), squares.alias(f"{c}_m2"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
        return batch.groupBy("source").agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(rainy).alias("rainy_days"),
            F.sum(F.when(rainy, F.col("tmax"))).alias("rainy_tmax_sum"),
            *measures,
        )

    rejects = classified.where(F.col("status").isin(*REJECTED)).select(
        "source", "line_no", "line", F.col("status").alias("reason")
    )
    return [
        start_partials(days, reduce, _merged_summaries, _sub(out, "table"), _sub(checkpoint, "table")),
        start_append(rejects, _sub(out, "quarantine"), _sub(checkpoint, "quarantine")),
    ]


def weather_summary_stream_result(spark: SparkSession, out: str) -> DataFrame:
    s = read_partials(spark, _sub(out, "table"), _merged_summaries)

    def spread(measure: str):
        same = F.col(f"{measure}_min") == F.col(f"{measure}_max")
        return F.when(same, F.lit(0.0)).otherwise(F.sqrt(F.col(f"{measure}_m2") / F.col("days"))).alias(f"{measure}_sd")

    return s.select(
        "source",
        "days",
        F.col("tmax_max").alias("max_tmax"),
        "rainy_days",
        (F.lit(100.0) * F.col("rainy_days") / F.col("days")).alias("rainy_pct"),
        F.expr("try_divide(rainy_tmax_sum, rainy_days)").alias("rainy_mean_tmax"),
        *[spread(c) for c in SUMMARY_MEASURES],
    )


# Current series values --------------------------------------------------------------

SERIES_VALUE_KEY = ["source", "series_id", "year", "period"]


def _latest_values(rows: DataFrame, versions) -> DataFrame:
    best = F.max(F.struct(F.col("line_no").alias("_r0"), F.col("value").alias("_v")))
    found = rows.groupBy(*SERIES_VALUE_KEY).agg(best.alias("_best"), versions.alias("versions"))
    return found.select(*SERIES_VALUE_KEY, F.col("_best._v").alias("value"), F.col("_best._r0").alias("line_no"), "versions")


def _merged_values(rows: DataFrame) -> DataFrame:
    return _latest_values(rows, F.sum("versions"))


def series_value_stream_latest(lines: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Keep the current value per (source, series, year, period): the line
    with the highest line number wins; malformed lines are quarantined."""
    classified = classify_series_value_lines(lines)

    def reduce(batch: DataFrame) -> DataFrame:
        return _latest_values(batch, F.count(F.lit(1)))

    rejects = classified.where(F.col("status").isin("too_few_fields", "bad_year_or_period")).select(
        "source", "line_no", "line", F.col("status").alias("reason")
    )
    return [
        start_partials(
            classified.where(F.col("status") == "ok"), reduce, _merged_values, _sub(out, "table"), _sub(checkpoint, "table")
        ),
        start_append(rejects, _sub(out, "quarantine"), _sub(checkpoint, "quarantine")),
    ]


def series_value_stream_latest_result(spark: SparkSession, out: str) -> DataFrame:
    return read_partials(spark, _sub(out, "table"), _merged_values)


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise their failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


__all__ = [
    "daily_pairs_stream",
    "daily_pairs_stream_result",
    "line_stream",
    "observation_stream",
    "observation_stream_ingest",
    "observation_stream_ingest_result",
    "observation_stream_upsert",
    "observation_stream_upsert_result",
    "on_time_daily_counts_stream",
    "on_time_daily_counts_stream_result",
    "run_to_completion",
    "series_value_stream_latest",
    "series_value_stream_latest_result",
    "station_mean_temperature_stream",
    "station_mean_temperature_stream_result",
    "station_outages_stream",
    "station_outages_stream_result",
    "weather_summary_stream",
    "weather_summary_stream_result",
]


# DuckDB statement of the on-time rule applied to the whole feed at once,
# which the streamed counts must equal, over a view ``observations``.
ON_TIME_DAILY_COUNTS_DUCKDB_SQL = f"""
SELECT date, element, count(*) AS rows, count(DISTINCT sid) AS stations
FROM (
  SELECT sid, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS date, element, received_at
  FROM observations
  WHERE regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
WHERE received_at < CAST(date + {1 + ON_TIME_LAG_DAYS} AS TIMESTAMP)
GROUP BY date, element
"""

# The same for outages.
STATION_OUTAGES_DUCKDB_SQL = f"""WITH days AS (
  SELECT DISTINCT sid, date FROM (
    SELECT sid, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS date, received_at FROM observations
    WHERE regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)
  WHERE received_at >= CAST(date AS TIMESTAMP) AND received_at < CAST(date + {1 + ON_TIME_LAG_DAYS} AS TIMESTAMP)),
pauses AS (SELECT sid, date AS last_day, lead(date) OVER (PARTITION BY sid ORDER BY date) AS next_day,
                  (SELECT max(date) FROM days) AS latest FROM days)
SELECT sid, last_day, next_day, CAST(coalesce(next_day - last_day - 1, latest - last_day) AS BIGINT) AS silent_days
FROM pauses WHERE coalesce(next_day, latest) - last_day > {SILENT_DAYS}"""
