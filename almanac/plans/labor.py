"""Labor-force analyses: unemployment by decade, and rates on a county map.

Rate series are those whose id ends in ``03``. The worst decade of a series
is the decade with the highest mean rate (all periods, the annual average
M13 included). County maps place rates at the mean location of a county's
postal codes, found by raw substring matching: a centroid belongs to a series
when both its county name and its state code occur inside the series title.

The substring matching runs once over the small series list
(``operators.substring_join``); the large value table then joins the matches
on series id, an ordinary equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.text import drop_ends
from almanac.functions.units import decade_of
from almanac.operators.extremes import best_row
from almanac.operators.substring_join import join_on_contained
from almanac.session import folder_table, save_table, save_with_rejects, stored_table
from almanac.sources.labor import (
    VALUE_MARKER,
    classify_series_value_lines,
    parse_area_lines,
    parse_series_lines,
    parse_series_value_lines,
    read_series_value_csv_lines,
)
from almanac.sources.parsed import REJECT_COLUMNS
from almanac.sources.tables import RawTables

RATE_SUFFIX = "03"
COUNTY_PREFIX = "LAUCN"
SNAPSHOT_YEAR, SNAPSHOT_PERIOD = 2016, "M10"
# Rank error allowed to the approximate percentiles, as a share of the rows.
PERCENTILE_ACCURACY = 10_000
VALUE_KEY = ["source", "series_id", "year", "period"]
CENTROID_COLUMNS = ["county", "state", "lat", "lon", "zips"]


def area_code_of(series_id):
    """Area code inside a series id: drop the 3-letter prefix and the
    2-digit measure code."""
    return drop_ends(series_id, 3, 2)


def rate_rows(values: DataFrame, suffix: str = RATE_SUFFIX) -> DataFrame:
    return values.where(F.col("series_id").endswith(suffix))


def zip_code_centroids(zip_codes: DataFrame) -> DataFrame:
    """Unweighted mean location per (county, state), compared exactly.

    Zip codes without a latitude are dropped; longitude is averaged over the
    non-null values. A null county is a group of its own.
    """
    return (
        zip_codes.where(F.col("lat").isNotNull())
        .groupBy("county", "state")
        .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("zips"))
    )


def decade_mean_rates(values: DataFrame) -> DataFrame:
    """Mean rate per (series, decade) over all periods and every line."""
    return (
        rate_rows(values)
        .groupBy("series_id", decade_of(F.col("year")).alias("decade"))
        .agg(
            F.avg("value").alias("mean_rate"),
            F.count("value").alias("values"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def series_peak_decade(decade_means: DataFrame) -> DataFrame:
    """Per series, the decade with the highest mean rate; ties to the
    earliest decade. Series without any mean are left out."""
    known = decade_means.where(F.col("mean_rate").isNotNull())
    return best_row(known, ["series_id"], [F.col("mean_rate"), -F.col("decade")], ["decade", "mean_rate"])


def peak_unemployment_decade(values: DataFrame, series: DataFrame, areas: DataFrame) -> DataFrame:
    """Worst decade of each rate series with its title and area name.

    The area comes from the series id. Missing series or area rows drop a
    result; repeated ones multiply it.
    """
    peaks = series_peak_decade(decade_mean_rates(values))
    titled = peaks.join(series.select("series_id", "title"), "series_id")
    located = titled.withColumn("area_code", area_code_of(F.col("series_id"))).join(
        areas.select("area_code", "area_text"), "area_code"
    )
    return located.select("area_code", "area_text", "series_id", "title", "decade", "mean_rate")


def series_county_matches(series: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every (series row, centroid) where the title contains both the
    centroid's county and its state, raw and case-sensitive."""
    return join_on_contained(
        series, centroids.select(*CENTROID_COLUMNS), "title", "county", condition=F.col("title").contains(F.col("state"))
    )


def county_rate_snapshot(values: DataFrame, series: DataFrame, year: int = SNAPSHOT_YEAR, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Rate values of one year and period, each with its series record."""
    picked = rate_rows(values).where((F.col("year") == year) & (F.col("period") == period))
    return picked.select("series_id", "year", "period", "value").join(
        series.select("series_id", "area_code", "title"), "series_id"
    ).select("series_id", "year", "period", "value", "area_code", "title")


def _rates_on_map(values: DataFrame, series: DataFrame, centroids: DataFrame) -> DataFrame:
    matches = series_county_matches(series.select("series_id", "title"), centroids)
    return rate_rows(values).join(matches, "series_id")


def county_unemployment_map(
    values: DataFrame, series: DataFrame, centroids: DataFrame, year: int = SNAPSHOT_YEAR, period: str = SNAPSHOT_PERIOD
) -> DataFrame:
    """One month's rates placed at every county centroid named in the title."""
    picked = values.where((F.col("year") == year) & (F.col("period") == period))
    return _rates_on_map(picked, series, centroids).select("series_id", "title", "value", "county", "state", "lat", "lon")


def county_unemployment_history(values: DataFrame, series: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every month's rates placed at the county centroids named in the title."""
    return _rates_on_map(values, series, centroids).select(
        "series_id", "year", "period", "title", "value", "county", "state", "lat", "lon"
    )


def county_peak_decade_map(peaks: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each rate series' worst decade placed at the centroids its title names."""
    placed = join_on_contained(
        peaks, centroids.select(*CENTROID_COLUMNS), "title", "county", condition=F.col("title").contains(F.col("state"))
    )
    return placed.select("series_id", "title", "area_text", "decade", "mean_rate", "county", "state", "lat", "lon")


def unmatched_series_areas(series: DataFrame, areas: DataFrame) -> DataFrame:
    """Series whose area (taken from the id) is not in the area list."""
    per_id = series.groupBy("series_id").agg(
        F.max(area_code_of(F.col("series_id"))).alias("area_code"), F.count(F.lit(1)).alias("lines")
    )
    return per_id.join(areas.select("area_code"), "area_code", "left_anti").select("series_id", "area_code", "lines")


def unmatched_county_centroids(centroids: DataFrame, series: DataFrame) -> DataFrame:
    """Centroids that no rate-series title names (null counties included)."""
    rate_series = series.where(F.col("series_id").endswith(RATE_SUFFIX)).select("series_id", "title")
    named = series_county_matches(rate_series, centroids).select("county", "state").distinct()
    return centroids.join(named, ["county", "state"], "left_anti").select(*CENTROID_COLUMNS)


def series_value_latest(values: DataFrame) -> DataFrame:
    """Current value per (source, series, year, period): the line with the
    highest line number wins, null values included; versions counts lines."""
    return best_row(values, VALUE_KEY, [F.col("line_no")], ["value", "line_no"], count_as="versions")


def merge_series_value_latest(current: DataFrame, values: DataFrame) -> DataFrame:
    """Merge parsed value rows into a table of ``series_value_latest``.

    Files only grow, so rows up to the line that the table holds for their key
    have been merged before and are skipped. Merging the same rows again
    changes nothing.
    """
    merged = current.select(*VALUE_KEY, F.col("line_no").alias("_merged"))
    new = values.join(merged, VALUE_KEY, "left").where(F.col("_merged").isNull() | (F.col("line_no") > F.col("_merged")))
    both = current.unionByName(series_value_latest(new))
    return both.groupBy(*VALUE_KEY).agg(
        F.max_by("value", "line_no").alias("value"), F.max("line_no").alias("line_no"), F.sum("versions").alias("versions")
    )


def rate_percentiles_approx(values: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of county rates per year and
    period. Each returned value is one of the group's values with a rank
    error of at most n / accuracy."""
    county = values.where(
        F.col("series_id").startswith(COUNTY_PREFIX) & F.col("series_id").endswith(RATE_SUFFIX) & F.col("value").isNotNull()
    )
    q = county.groupBy("year", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("year", "period", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def series_value_quality_report(lines: DataFrame) -> DataFrame:
    """Per value file: lines, headers, rejected lines, unavailable values,
    immediate repeats and revised rows (footnote R)."""
    classified = classify_series_value_lines(lines)
    previous = lines.select("source", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_previous_line"))
    marked = classified.join(previous, ["source", "line_no"], "left")
    ok = F.col("status") == "ok"
    return marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").contains(VALUE_MARKER)).alias("headers"),
        F.count_if(F.col("status").isin("too_few_fields", "bad_year_or_period")).alias("rejected"),
        F.count_if(ok & F.col("value").isNull()).alias("unavailable"),
        F.count_if(F.col("line") == F.col("_previous_line")).alias("repeats"),
        F.count_if(ok & (F.col("footnote") == "R")).alias("revised"),
    )


# Jobs over a data folder ------------------------------------------------------


def _values(tables: RawTables) -> DataFrame:
    return parse_series_value_lines(tables.series_value_lines).rows


def _csv_values(tables: RawTables) -> DataFrame:
    return read_series_value_csv_lines(tables.series_value_lines)


def _series(tables: RawTables) -> DataFrame:
    return parse_series_lines(tables.series_lines).rows


def _areas(tables: RawTables) -> DataFrame:
    return parse_area_lines(tables.area_lines).rows


def _centroids(tables: RawTables) -> DataFrame:
    return zip_code_centroids(tables.zip_codes)


def area_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_area_lines(RawTables(spark, data_dir).area_lines)
    save_table(parsed.rejects, "area_lines_quarantine")
    return parsed.rows


def series_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_series_lines(RawTables(spark, data_dir).series_lines)
    save_table(parsed.rejects, "series_lines_quarantine")
    return parsed.rows


def series_value_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monthly values into a table that keeps rejected lines apart."""
    classified = classify_series_value_lines(RawTables(spark, data_dir).series_value_lines)
    marked = classified.where(F.col("status") != "header").withColumn("line", F.when(F.col("status") != "ok", F.col("line")))
    rows = save_with_rejects(marked, "series_value_lines", REJECT_COLUMNS)
    return rows.select("source", "line_no", "series_id", "year", "period", "value")


def series_value_csv_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csv_values(RawTables(spark, data_dir))


def zip_code_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _centroids(RawTables(spark, data_dir))


def decade_mean_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decade_mean_rates(_values(RawTables(spark, data_dir)))


def series_peak_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_peak_decade(decade_mean_rates(_values(RawTables(spark, data_dir))))


def peak_unemployment_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return peak_unemployment_decade(_values(t), _series(t), _areas(t))


def county_rate_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return county_rate_snapshot(_csv_values(t), _series(t))


def county_unemployment_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return county_unemployment_map(_csv_values(t), _series(t), _centroids(t))


def county_unemployment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the history as a table partitioned by year and returns it."""
    t = RawTables(spark, data_dir)
    history = county_unemployment_history(_csv_values(t), _series(t), _centroids(t))
    return save_table(history, "county_unemployment_history", partition_by=["year"])


def series_county_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return series_county_matches(_series(t), _centroids(t)).select("series_id", "title", "county", "state")


def county_peak_decade_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return county_peak_decade_map(peak_unemployment_decade(_values(t), _series(t), _areas(t)), _centroids(t))


def unmatched_series_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return unmatched_series_areas(_series(t), _areas(t))


def unmatched_county_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return unmatched_county_centroids(_centroids(t), _series(t))


def series_value_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the folder's lines into its table of current values, which is
    keyed by series, year and period, and returns the table."""
    name, values = folder_table("series_value_latest", data_dir), _values(RawTables(spark, data_dir))
    current = stored_table(spark, name)
    latest = series_value_latest(values) if current is None else merge_series_value_latest(current, values)
    return save_table(latest, name, key=["series_id", "year", "period"])


def rate_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_percentiles_approx(_values(RawTables(spark, data_dir)))


def series_value_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_value_quality_report(RawTables(spark, data_dir).series_value_lines)


# DuckDB checks, over views named after the input tables ---------------------

_JVM_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = r"[+-]?[0-9]+"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _fields(table: str, marker: str) -> str:
    trim = _JVM_TRIM.format(x="x")
    return (
        f"SELECT source, line_no, line, list_transform(string_split(line, chr(9)), lambda x: {trim}) AS f "
        f"FROM {table} WHERE NOT contains(line, '{marker}')"
    )


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '{_INT}') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


AREA_LINES_PARSE_DUCKDB_SQL = (
    f"SELECT source, line_no, f[2] AS area_code, f[3] AS area_text FROM ({_fields('area_lines', 'area_type')}) "
    "WHERE len(f) >= 3"
)

SERIES_LINES_PARSE_DUCKDB_SQL = (
    "SELECT source, line_no, f[1] AS series_id, f[3] AS area_code, f[4] AS measure_code, f[7] AS title "
    f"FROM ({_fields('series_lines', 'area_code')}) WHERE len(f) >= 7"
)

SERIES_VALUE_LINES_PARSE_DUCKDB_SQL = (
    "SELECT source, line_no, f[1] AS series_id, CAST(f[2] AS INTEGER) AS year, "
    "CAST(substring(f[3], 2) AS INTEGER) AS period, "
    f"CASE WHEN regexp_full_match(f[4], '{_NUM}') THEN CAST(f[4] AS DOUBLE) END AS value "
    f"FROM ({_fields('series_value_lines', 'year')}) "
    f"WHERE len(f) >= 4 AND {_int_ok('f[2]')} AND {_int_ok('substring(f[3], 2)')}"
)

SERIES_VALUE_CSV_READ_DUCKDB_SQL = """
SELECT source, line_no, CASE WHEN f[1] <> '' THEN trim(f[1], ' ') END AS series_id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
       nullif(f[3], '') AS period,
       TRY_CAST(trim(f[4], ' ') AS DOUBLE) AS value
FROM (SELECT source, line_no, string_split(line, chr(9)) AS f FROM series_value_lines WHERE line_no <> 1)
"""

ZIP_CODE_CENTROIDS_DUCKDB_SQL = """
SELECT county, state, avg(lat) AS lat, avg(lon) AS lon, count(*) AS zips
FROM zip_codes WHERE lat IS NOT NULL GROUP BY county, state
"""

_VALUES = "v AS (" + SERIES_VALUE_LINES_PARSE_DUCKDB_SQL + ")"
_CSV = "cv AS (" + SERIES_VALUE_CSV_READ_DUCKDB_SQL + ")"
_SERIES = "s AS (" + SERIES_LINES_PARSE_DUCKDB_SQL + ")"
_AREAS = "a AS (" + AREA_LINES_PARSE_DUCKDB_SQL + ")"
_CENTROIDS = "z AS (" + ZIP_CODE_CENTROIDS_DUCKDB_SQL + ")"
_DECADES = (
    "dm AS (SELECT series_id, CAST(year - year % 10 AS INTEGER) AS decade, avg(value) AS mean_rate, "
    "count(value) AS \"values\", count(*) AS lines FROM v WHERE suffix(series_id, '03') GROUP BY ALL)"
)
_PEAKS = (
    "pk AS (SELECT series_id, decade, mean_rate FROM (SELECT *, row_number() OVER "
    "(PARTITION BY series_id ORDER BY mean_rate DESC, decade) AS rn FROM dm WHERE mean_rate IS NOT NULL) WHERE rn = 1)"
)
_PEAK_ROWS = (
    "pr AS (SELECT substring(pk.series_id, 4, length(pk.series_id) - 5) AS area_code, a.area_text, pk.series_id, "
    "s.title, pk.decade, pk.mean_rate FROM pk JOIN s ON s.series_id = pk.series_id "
    "JOIN a ON a.area_code = substring(pk.series_id, 4, length(pk.series_id) - 5))"
)
_MATCH = "contains({t}, z.county) AND contains({t}, z.state)"

DECADE_MEAN_RATES_DUCKDB_SQL = f"WITH {_VALUES}, {_DECADES} SELECT * FROM dm"

SERIES_PEAK_DECADE_DUCKDB_SQL = f"WITH {_VALUES}, {_DECADES}, {_PEAKS} SELECT * FROM pk"

PEAK_UNEMPLOYMENT_DECADE_DUCKDB_SQL = f"WITH {_VALUES}, {_SERIES}, {_AREAS}, {_DECADES}, {_PEAKS}, {_PEAK_ROWS} SELECT * FROM pr"

COUNTY_RATE_SNAPSHOT_DUCKDB_SQL = f"""WITH {_CSV}, {_SERIES}
SELECT cv.series_id, cv.year, cv.period, cv.value, s.area_code, s.title
FROM cv JOIN s ON s.series_id = cv.series_id
WHERE suffix(cv.series_id, '03') AND cv.year = 2016 AND cv.period = 'M10'"""

COUNTY_UNEMPLOYMENT_MAP_DUCKDB_SQL = f"""WITH {_CSV}, {_SERIES}, {_CENTROIDS}
SELECT cv.series_id, s.title, cv.value, z.county, z.state, z.lat, z.lon
FROM cv JOIN s ON s.series_id = cv.series_id JOIN z ON {_MATCH.format(t='s.title')}
WHERE suffix(cv.series_id, '03') AND cv.year = 2016 AND cv.period = 'M10'"""

COUNTY_UNEMPLOYMENT_HISTORY_DUCKDB_SQL = f"""WITH {_CSV}, {_SERIES}, {_CENTROIDS}
SELECT cv.series_id, cv.year, cv.period, s.title, cv.value, z.county, z.state, z.lat, z.lon
FROM cv JOIN s ON s.series_id = cv.series_id JOIN z ON {_MATCH.format(t='s.title')}
WHERE suffix(cv.series_id, '03')"""

SERIES_COUNTY_MATCHES_DUCKDB_SQL = f"""WITH {_SERIES}, {_CENTROIDS}
SELECT s.series_id, s.title, z.county, z.state FROM s JOIN z ON {_MATCH.format(t='s.title')}"""

COUNTY_PEAK_DECADE_MAP_DUCKDB_SQL = f"""WITH {_VALUES}, {_SERIES}, {_AREAS}, {_CENTROIDS}, {_DECADES}, {_PEAKS}, {_PEAK_ROWS}
SELECT pr.series_id, pr.title, pr.area_text, pr.decade, pr.mean_rate, z.county, z.state, z.lat, z.lon
FROM pr JOIN z ON {_MATCH.format(t='pr.title')}"""

UNMATCHED_SERIES_AREAS_DUCKDB_SQL = f"""WITH {_SERIES}, {_AREAS}
SELECT series_id, max(substring(series_id, 4, length(series_id) - 5)) AS area_code, count(*) AS lines
FROM s GROUP BY series_id
HAVING max(substring(series_id, 4, length(series_id) - 5)) NOT IN (SELECT area_code FROM a WHERE area_code IS NOT NULL)"""

UNMATCHED_COUNTY_CENTROIDS_DUCKDB_SQL = f"""WITH {_SERIES}, {_CENTROIDS}
SELECT county, state, lat, lon, zips FROM z
WHERE NOT EXISTS (SELECT 1 FROM s WHERE suffix(s.series_id, '03') AND {_MATCH.format(t='s.title')})"""

SERIES_VALUE_LATEST_DUCKDB_SQL = f"""WITH {_VALUES}
SELECT source, series_id, year, period, arg_max(value, line_no) AS value, max(line_no) AS line_no, count(*) AS versions
FROM v GROUP BY source, series_id, year, period"""

SERIES_VALUE_QUALITY_REPORT_DUCKDB_SQL = f"""WITH {_VALUES},
f AS (SELECT source, line_no, line, list_transform(string_split(line, chr(9)), lambda x: {_JVM_TRIM.format(x='x')}) AS f
      FROM series_value_lines)
SELECT l.source, count(*) AS lines,
       count(*) FILTER (WHERE contains(l.line, 'year')) AS headers,
       count(*) FILTER (WHERE NOT contains(l.line, 'year') AND v.line_no IS NULL) AS rejected,
       count(*) FILTER (WHERE v.line_no IS NOT NULL AND v.value IS NULL) AS unavailable,
       count(*) FILTER (WHERE l.line = p.line) AS repeats,
       count(*) FILTER (WHERE v.line_no IS NOT NULL AND f.f[5] = 'R') AS revised
FROM series_value_lines l
LEFT JOIN v ON v.source = l.source AND v.line_no = l.line_no
LEFT JOIN f ON f.source = l.source AND f.line_no = l.line_no
LEFT JOIN series_value_lines p ON p.source = l.source AND p.line_no = l.line_no - 1
GROUP BY l.source"""
