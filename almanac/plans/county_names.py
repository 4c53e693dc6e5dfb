"""Counties that the postal code list and the labor area list spell differently.

Rates are placed on the county map by name, so a county that is spelled
otherwise in one of the lists silently drops off it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.extremes import rows_at_group_max
from almanac.operators.similar_names import join_similar_names
from almanac.plans.labor import AREA_LINES_PARSE_DUCKDB_SQL
from almanac.sources.labor import parse_area_lines
from almanac.sources.tables import RawTables

#: Between the name of a county and its state in the area list.
COUNTY_MARK = " County, "
TYPING_ERRORS = 2


def listed_counties(areas: DataFrame) -> DataFrame:
    """Names and states of the counties in the labor area list."""
    text = F.col("area_text")
    state = F.substring_index(text, COUNTY_MARK, -1)
    name = F.left(text, F.length(text) - F.length(state) - len(COUNTY_MARK))
    return areas.where(text.contains(COUNTY_MARK)).select(name.alias("listed_county"), state.alias("listed_state")).distinct()


def _compared(text: str) -> Column:
    """Case and outer white space don't count in comparisons."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def county_name_repairs(zip_codes: DataFrame, areas: DataFrame) -> DataFrame:
    """Counties of the postal code list that the area list doesn't have under
    that name, each with the most similar listed names of its state.

    ``distance`` counts the characters to insert, delete or replace; names more
    than ``TYPING_ERRORS`` apart are not suggested. Equally similar names are
    all given; a county without any has one row of nulls. ``zips`` counts the
    postal codes concerned.
    """
    listed = listed_counties(areas)
    counties = zip_codes.where(F.col("county").isNotNull()).groupBy("county", "state").agg(F.count(F.lit(1)).alias("zips"))
    same = (F.col("county") == F.col("listed_county")) & (F.col("state") == F.col("listed_state"))
    unknown = counties.join(listed, same, "left_anti")
    near = join_similar_names(
        unknown.select("county", "state", _compared("county").alias("_name"), _compared("state").alias("_state")),
        listed.withColumns({"_listed": _compared("listed_county"), "_state": _compared("listed_state")}),
        ("_name", "_listed"), ["_state"], TYPING_ERRORS,
    )
    nearest = rows_at_group_max(near.withColumn("_closeness", -F.col("distance")), ["county", "state"], "_closeness")
    found = nearest.select("county", "state", "listed_county", "listed_state", "distance")
    return unknown.join(found, ["county", "state"], "left").select(
        "county", "state", "listed_county", "listed_state", "distance", "zips"
    )


def county_name_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return county_name_repairs(tables.zip_codes, parse_area_lines(tables.area_lines).rows)


# DuckDB check by all pairs of a state, over views named after the input tables.
# It counts bytes, which are characters in plain English names.
COUNTY_NAME_REPAIRS_DUCKDB_SQL = rf"""WITH listed AS (
  SELECT DISTINCT regexp_extract(area_text, '^(.*) County, (.*)$', 1, 's') AS listed_county,
         regexp_extract(area_text, '^(.*) County, (.*)$', 2, 's') AS listed_state
  FROM ({AREA_LINES_PARSE_DUCKDB_SQL}) WHERE contains(area_text, ' County, ')),
unknown AS (
  SELECT county, state, count(*) AS zips FROM zip_codes z WHERE county IS NOT NULL
  AND NOT EXISTS (FROM listed WHERE listed_county = z.county AND listed_state = z.state) GROUP BY ALL),
near AS (
  SELECT county, state, listed_county, listed_state,
         CAST(levenshtein(lower(trim(county)), lower(trim(listed_county))) AS INTEGER) AS distance
  FROM unknown JOIN listed ON lower(trim(state)) = lower(trim(listed_state)) WHERE distance <= 2
  QUALIFY distance = min(distance) OVER (PARTITION BY county, state))
SELECT county, state, listed_county, listed_state, distance, zips FROM unknown LEFT JOIN near USING (county, state)"""
