"""Fixed-width station list.

Character ranges are zero-based and end-exclusive, counted in characters:
sid [0,11), lat [12,20), lon [21,30), elevation [31,37) in metres, state
[38,40), name [41,71), GSN flag [72,75), HCN/CRN flag [76,79), WMO id [80,85).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.text import is_number
from almanac.sources.parsed import Parsed

# Field layout of a station line: name -> (start, end), zero-based, end-exclusive.
STATION_LAYOUT = {
    "sid": (0, 11),
    "lat": (12, 20),
    "lon": (21, 30),
    "elev": (31, 37),
    "state": (38, 40),
    "name": (41, 71),
    "gsn_flag": (72, 75),
    "hcn_flag": (76, 79),
    "wmo_id": (80, 85),
}
MIN_LENGTH = 71

STATION_COLUMNS = [
    "source", "line_no", "sid", "lat", "lon", "elev", "state", "name", "gsn_flag", "hcn_flag", "wmo_id",
]


def cut(line: Column, name: str) -> Column:
    """Characters [start, end) of the named field; shorter or empty past the end."""
    start, end = STATION_LAYOUT[name]
    return F.substring(line, start + 1, end - start)


def _blank_to_null(col: Column) -> Column:
    trimmed = F.trim(col)
    return F.when(trimmed != "", trimmed)


def parse_station_lines(lines: DataFrame) -> Parsed:
    """Typed station records, and lines too short or with unreadable numbers.

    A line is accepted with at least 71 characters and a number (after
    trimming spaces) in each of the lat, lon and elevation ranges. The name
    keeps its 30-character padding and case; flags are trimmed and null when
    blank or past the end of the line.
    """
    line = F.col("line")
    coords = {k: F.trim(cut(line, k)) for k in ("lat", "lon", "elev")}
    accepted = (F.length(line) >= MIN_LENGTH) & is_number(coords["lat"]) & is_number(coords["lon"]) & is_number(
        coords["elev"]
    )
    reason = (
        F.when(F.length(line) < MIN_LENGTH, F.lit("too_short"))
        .otherwise(F.lit("bad_coordinates"))
    )
    marked = lines.withColumn("_accepted", accepted)
    rows = marked.where("_accepted").select(
        "source",
        "line_no",
        cut(line, "sid").alias("sid"),
        coords["lat"].try_cast("double").alias("lat"),
        coords["lon"].try_cast("double").alias("lon"),
        coords["elev"].try_cast("double").alias("elev"),
        _blank_to_null(cut(line, "state")).alias("state"),
        cut(line, "name").alias("name"),
        _blank_to_null(cut(line, "gsn_flag")).alias("gsn_flag"),
        _blank_to_null(cut(line, "hcn_flag")).alias("hcn_flag"),
        _blank_to_null(cut(line, "wmo_id")).alias("wmo_id"),
    )
    rejects = marked.where(~F.col("_accepted")).select("source", "line_no", "line", reason.alias("reason"))
    return Parsed(rows, rejects)


# DuckDB statement of the station list reader, over a view ``station_lines``;
# used as an independent check of ``parse_station_lines``.
STATION_CATALOG_DUCKDB_SQL = r"""
SELECT source, line_no,
       substring(line, 1, 11) AS sid,
       CAST(trim(substring(line, 13, 8), ' ') AS DOUBLE) AS lat,
       CAST(trim(substring(line, 22, 9), ' ') AS DOUBLE) AS lon,
       CAST(trim(substring(line, 32, 6), ' ') AS DOUBLE) AS elev,
       nullif(trim(substring(line, 39, 2), ' '), '') AS state,
       substring(line, 42, 30) AS name,
       nullif(trim(substring(line, 73, 3), ' '), '') AS gsn_flag,
       nullif(trim(substring(line, 77, 3), ' '), '') AS hcn_flag,
       nullif(trim(substring(line, 81, 5), ' '), '') AS wmo_id
FROM station_lines
WHERE length(line) >= 71
  AND regexp_full_match(trim(substring(line, 13, 8), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(trim(substring(line, 22, 9), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(trim(substring(line, 32, 6), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""
