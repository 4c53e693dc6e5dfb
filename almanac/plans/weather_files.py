"""Analyses of single-station daily history files.

Each source file is one station's consecutive days with high, low and mean
temperature (Fahrenheit) and precipitation and snowfall (inches). Every
analysis is per source file: summaries, extremes, monthly and yearly means, a
histogram of highs and the days with measured precipitation.

All of them start from ``parse_weather_lines`` and are single aggregations or
aggregation-plus-join plans; none gathers a whole file into one task, so one
very large file spreads over the cluster like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.extremes import best_row, rows_at_group_max
from almanac.operators.histogram import unit_histogram
from almanac.operators.ordering import sequence_within_groups
from almanac.session import save_with_rejects
from almanac.sources.parsed import REJECT_COLUMNS
from almanac.sources.tables import RawTables
from almanac.sources.weather_files import (
    HEADER_MARKER,
    NOT_A_NUMBER,
    REJECTED,
    STATUS_MISSING,
    STATUS_OK,
    WEATHER_COLUMNS,
    classify_weather_lines,
    parse_weather_lines,
)

RAINY_INCHES = 1.0
HISTOGRAM_LOW, HISTOGRAM_HIGH = -20, 107


def weather_summary(days: DataFrame, rain: float = RAINY_INCHES) -> DataFrame:
    """Per source: day count, hottest high, rainy-day count and share, mean
    high on rainy days, and population spreads of highs, lows and means.

    A day is rainy when precip >= ``rain``; the -1 marker is never rainy but
    still counts among the days.
    """
    rainy = F.col("precip") >= F.lit(rain)
    return days.groupBy("source").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("tmax").alias("max_tmax"),
        F.count_if(rainy).alias("rainy_days"),
        (F.lit(100.0) * F.count_if(rainy) / F.count(F.lit(1))).alias("rainy_pct"),
        F.avg(F.when(rainy, F.col("tmax"))).alias("rainy_mean_tmax"),
        F.stddev_pop("tmax").alias("tmax_sd"),
        F.stddev_pop("tmin").alias("tmin_sd"),
        F.stddev_pop("tave").alias("tave_sd"),
    )


def hottest_days(days: DataFrame) -> DataFrame:
    """Every day of each source tied for its highest tmax."""
    return rows_at_group_max(days, ["source"], "tmax").select(*WEATHER_COLUMNS)


def hottest_day(days: DataFrame) -> DataFrame:
    """The single hottest day per source; ties go to the earliest year, then
    the lowest day of year, then the lowest line number."""
    ranking = [F.col("tmax"), -F.col("year"), -F.col("doy"), -F.col("line_no")]
    return best_row(days, ["source"], ranking, WEATHER_COLUMNS).select(*WEATHER_COLUMNS)


def monthly_mean_temperatures(days: DataFrame) -> DataFrame:
    """Mean high and low per source and calendar month, all years pooled."""
    return days.groupBy("source", "month").agg(
        F.avg("tmax").alias("mean_tmax"), F.avg("tmin").alias("mean_tmin"), F.count(F.lit(1)).alias("days")
    )


def yearly_mean_high(days: DataFrame) -> DataFrame:
    """Mean daily high (not the daily mean) per source and year."""
    return days.groupBy("source", "year").agg(F.avg("tmax").alias("mean_tmax"), F.count(F.lit(1)).alias("days"))


def tmax_histogram(days: DataFrame) -> DataFrame:
    """Daily highs per source in 127 one-degree buckets from -20 to 107."""
    return unit_histogram(days, F.col("tmax"), HISTOGRAM_LOW, HISTOGRAM_HIGH, group=["source"])


def measured_precip_series(days: DataFrame) -> DataFrame:
    """Days with measured precipitation (precip >= 0) per source, numbered
    from driest to wettest; ties by lower line number first."""
    measured = days.where(F.col("precip") >= 0).select("source", "line_no", "doy", "tmax", "precip")
    numbered = sequence_within_groups(measured, ["source"], ["precip", "line_no"], name="seq")
    return numbered.select("source", "line_no", "seq", "doy", "tmax", "precip")


def weather_file_quality_report(lines: DataFrame) -> DataFrame:
    """Per source: lines, headers, rejected lines, days dropped for missing
    temperatures, kept rows, precipitation and snowfall markers, and lines
    repeating the line right before them."""
    classified = classify_weather_lines(lines)
    previous = lines.select(
        "source", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_previous_line")
    )
    marked = classified.join(previous, ["source", "line_no"], "left")
    status, kept = F.col("status"), F.col("status") == STATUS_OK
    return marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").contains(HEADER_MARKER)).alias("headers"),
        F.count_if(status.isin(*REJECTED)).alias("rejected"),
        F.count_if(status == STATUS_MISSING).alias("missing_temps"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (F.col("precip") == NOT_A_NUMBER)).alias("precip_marker"),
        F.count_if(kept & (F.col("snow") == NOT_A_NUMBER)).alias("snow_marker"),
        F.count_if(F.col("line") == F.col("_previous_line")).alias("repeats"),
    )


# Jobs over a data folder ------------------------------------------------------


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_weather_lines(RawTables(spark, data_dir).weather_lines).rows


def weather_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history files into a table that keeps rejected lines apart."""
    classified = classify_weather_lines(RawTables(spark, data_dir).weather_lines)
    rows = classified.where(F.col("status").isin(STATUS_OK, *REJECTED))
    rows = rows.withColumn("line", F.when(F.col("status") != STATUS_OK, F.col("line")))
    return save_with_rejects(rows, "weather_lines", REJECT_COLUMNS, good=STATUS_OK).select(*WEATHER_COLUMNS)


def weather_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_summary(_days(spark, data_dir))


def hottest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hottest_days(_days(spark, data_dir))


def hottest_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hottest_day(_days(spark, data_dir))


def monthly_mean_temperatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean_temperatures(_days(spark, data_dir))


def yearly_mean_high_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_mean_high(_days(spark, data_dir))


def tmax_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tmax_histogram(_days(spark, data_dir))


def measured_precip_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measured_precip_series(_days(spark, data_dir))


def weather_file_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_file_quality_report(RawTables(spark, data_dir).weather_lines)


# DuckDB checks, over a view ``weather_lines`` -------------------------------

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT = r"[+-]?[0-9]+"


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '{_INT}') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def _num_ok(x: str) -> str:
    return f"regexp_full_match({x}, '{_NUM}')"


def _num_or_marker(x: str) -> str:
    return f"CASE WHEN {_num_ok(x)} THEN CAST({x} AS DOUBLE) ELSE -1.0 END"


WEATHER_CLASSIFIED_DUCKDB_SQL = f"""
SELECT source, line_no, line, status,
       CASE WHEN status = 'ok' THEN CAST(f[1] AS INTEGER) END AS day,
       CASE WHEN status = 'ok' THEN CAST(f[2] AS INTEGER) END AS doy,
       CASE WHEN status = 'ok' THEN CAST(f[3] AS INTEGER) END AS month,
       CASE WHEN status = 'ok' THEN CAST(f[5] AS INTEGER) END AS year,
       CASE WHEN status = 'ok' THEN {_num_or_marker('f[6]')} END AS precip,
       CASE WHEN status = 'ok' THEN {_num_or_marker('f[7]')} END AS snow,
       CASE WHEN status = 'ok' THEN CAST(f[8] AS DOUBLE) END AS tave,
       CASE WHEN status = 'ok' THEN CAST(f[9] AS DOUBLE) END AS tmax,
       CASE WHEN status = 'ok' THEN CAST(f[10] AS DOUBLE) END AS tmin
FROM (
  SELECT *,
         CASE WHEN contains(text, 'Day') THEN 'header'
              WHEN len(f) < 10 THEN 'too_few_fields'
              WHEN f[8] = '.' OR f[9] = '.' OR f[10] = '.' THEN 'missing_temperature'
              WHEN NOT ({_int_ok('f[1]')} AND {_int_ok('f[2]')} AND {_int_ok('f[3]')} AND {_int_ok('f[5]')}
                        AND {_num_ok('f[8]')} AND {_num_ok('f[9]')} AND {_num_ok('f[10]')}) THEN 'bad_number'
              ELSE 'ok' END AS status
  FROM (
    SELECT source, line_no, line, text, list_transform(string_split(text, ','), lambda x: trim(x, ' ')) AS f
    FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS text
          FROM weather_lines)
  )
)
"""

_DAYS = "WITH c AS (" + WEATHER_CLASSIFIED_DUCKDB_SQL + "), days AS (SELECT * FROM c WHERE status = 'ok') "

WEATHER_LINES_PARSE_DUCKDB_SQL = _DAYS + "SELECT " + ", ".join(WEATHER_COLUMNS) + " FROM days"

WEATHER_SUMMARY_DUCKDB_SQL = _DAYS + """
SELECT source, count(*) AS days, max(tmax) AS max_tmax,
       count(*) FILTER (WHERE precip >= 1.0) AS rainy_days,
       100.0 * count(*) FILTER (WHERE precip >= 1.0) / count(*) AS rainy_pct,
       avg(tmax) FILTER (WHERE precip >= 1.0) AS rainy_mean_tmax,
       stddev_pop(tmax) AS tmax_sd, stddev_pop(tmin) AS tmin_sd, stddev_pop(tave) AS tave_sd
FROM days GROUP BY source
"""

HOTTEST_DAYS_DUCKDB_SQL = _DAYS + (
    "SELECT " + ", ".join(WEATHER_COLUMNS) + " FROM days d "
    "WHERE tmax = (SELECT max(tmax) FROM days d2 WHERE d2.source = d.source)"
)

HOTTEST_DAY_DUCKDB_SQL = _DAYS + (
    "SELECT " + ", ".join(WEATHER_COLUMNS) + " FROM ("
    "SELECT *, row_number() OVER (PARTITION BY source ORDER BY tmax DESC, year, doy, line_no) AS rn FROM days"
    ") WHERE rn = 1"
)

MONTHLY_MEAN_TEMPERATURES_DUCKDB_SQL = _DAYS + """
SELECT source, month, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, count(*) AS days FROM days GROUP BY source, month
"""

YEARLY_MEAN_HIGH_DUCKDB_SQL = _DAYS + """
SELECT source, year, avg(tmax) AS mean_tmax, count(*) AS days FROM days GROUP BY source, year
"""

TMAX_HISTOGRAM_DUCKDB_SQL = _DAYS + """
, b AS (SELECT source, CAST(least(floor(tmax) + 20, 126) AS INTEGER) AS bucket FROM days WHERE tmax >= -20 AND tmax <= 107),
cnt AS (SELECT source, bucket, count(*) AS n FROM b GROUP BY ALL),
frame AS (SELECT s.source, CAST(r.range AS INTEGER) AS bucket FROM (SELECT DISTINCT source FROM days) s, range(127) r)
SELECT frame.source, frame.bucket, CAST(frame.bucket - 20 AS DOUBLE) AS lower, CAST(frame.bucket - 19 AS DOUBLE) AS upper,
       coalesce(cnt.n, 0) AS rows
FROM frame LEFT JOIN cnt ON frame.source = cnt.source AND frame.bucket = cnt.bucket
"""

MEASURED_PRECIP_SERIES_DUCKDB_SQL = _DAYS + """
SELECT source, line_no, row_number() OVER (PARTITION BY source ORDER BY precip, line_no) AS seq, doy, tmax, precip
FROM days WHERE precip >= 0
"""

WEATHER_FILE_QUALITY_REPORT_DUCKDB_SQL = (
    "WITH c AS (" + WEATHER_CLASSIFIED_DUCKDB_SQL + ") "
    """SELECT c.source, count(*) AS lines,
       count(*) FILTER (WHERE contains(c.line, 'Day')) AS headers,
       count(*) FILTER (WHERE status IN ('too_few_fields', 'bad_number')) AS rejected,
       count(*) FILTER (WHERE status = 'missing_temperature') AS missing_temps,
       count(*) FILTER (WHERE status = 'ok') AS kept,
       count(*) FILTER (WHERE status = 'ok' AND precip = -1) AS precip_marker,
       count(*) FILTER (WHERE status = 'ok' AND snow = -1) AS snow_marker,
       count(*) FILTER (WHERE c.line = p.line) AS repeats
FROM c LEFT JOIN weather_lines p ON p.source = c.source AND p.line_no = c.line_no - 1
GROUP BY c.source"""
)
