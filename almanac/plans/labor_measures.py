"""Comparisons between the labor measures of an area.

A series id is a three-letter prefix (``LAU`` unadjusted, ``LAS`` seasonally
adjusted), the area code and a two-digit measure: 03 is the unemployment rate,
04 the unemployed, 05 the employed and 06 the labor force. Every comparison
uses one current value per series, year and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.extremes import best_row
from almanac.plans.labor import AREA_LINES_PARSE_DUCKDB_SQL, SERIES_VALUE_LATEST_DUCKDB_SQL, area_code_of
from almanac.sources.labor import parse_area_lines, parse_series_value_lines
from almanac.sources.tables import RawTables

ADJUSTED, UNADJUSTED = "LAS", "LAU"
RATE, UNEMPLOYED, EMPLOYED, LABOR_FORCE = "03", "04", "05", "06"
COUNTY_AREA = "CN"


def current_measures(values: DataFrame, *measures: str) -> DataFrame:
    """The current value of each series of the given measures: prefix,
    area_code, measure, year, period, value.

    The last line of the source with the greatest name wins, null values
    included. Ids too short to hold all three parts are left out.
    """
    series = F.col("series_id")
    picked = values.where((F.length(series) >= 5) & F.right(series, F.lit(2)).isin(*measures))
    current = best_row(picked, ["series_id", "year", "period"], [F.col("source"), F.col("line_no")], ["value"])
    return current.select(
        F.left(series, F.lit(3)).alias("prefix"), area_code_of(series).alias("area_code"),
        F.right(series, F.lit(2)).alias("measure"), "year", "period", "value",
    )


def _value_of(column: str, name: str) -> Column:
    # At most one row of a group has the name, so the maximum is its value.
    return F.max(F.when(F.col(column) == name, F.col("value")))


def _percent(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, 100 * F.col(part) / F.col(whole))


def series_seasonal_adjustment_check(values: DataFrame) -> DataFrame:
    """Adjusted minus unadjusted unemployment rate per area and month, where
    both exist; null if either value is."""
    rates = current_measures(values, RATE)
    rates = rates.where(F.col("period").between(1, 12) & F.col("prefix").isin(ADJUSTED, UNADJUSTED))
    paired = rates.groupBy("area_code", "year", "period").agg(
        _value_of("prefix", ADJUSTED).alias("adjusted"),
        _value_of("prefix", UNADJUSTED).alias("unadjusted"),
        F.count(F.lit(1)).alias("_series"),
    )
    return paired.where(F.col("_series") == 2).drop("_series").withColumn(
        "difference", F.col("adjusted") - F.col("unadjusted")
    )


def area_labor_wide(values: DataFrame) -> DataFrame:
    """The four measures of an area side by side, with the rate recomputed
    from the counts and what the labor force exceeds its two parts by."""
    names = {"rate": RATE, "unemployed": UNEMPLOYED, "employed": EMPLOYED, "labor_force": LABOR_FORCE}
    measures = current_measures(values, *names.values())
    wide = measures.groupBy("prefix", "area_code", "year", "period").agg(
        *[_value_of("measure", code).alias(name) for name, code in names.items()]
    )
    return wide.withColumns(
        {
            "computed_rate": _percent("unemployed", "labor_force"),
            "force_gap": F.col("labor_force") - F.col("employed") - F.col("unemployed"),
        }
    )


def state_unemployment_rates(values: DataFrame, areas: DataFrame) -> DataFrame:
    """Unemployment rate per state and period from the counts of its counties,
    beside the rate of the same period a year earlier.

    A county's state is what follows the last comma of its name. Counties
    without a state, or without both counts, take no part.
    """
    named = areas.where(F.col("area_code").startswith(COUNTY_AREA) & F.col("area_text").contains(", "))
    states = named.select("area_code", F.substring_index("area_text", ", ", -1).alias("state")).distinct()
    counts = current_measures(values, UNEMPLOYED, LABOR_FORCE).where(F.col("prefix") == UNADJUSTED)
    counties = counts.where(F.col("area_code").startswith(COUNTY_AREA)).groupBy("area_code", "year", "period").agg(
        _value_of("measure", UNEMPLOYED).alias("unemployed"), _value_of("measure", LABOR_FORCE).alias("labor_force")
    )
    complete = counties.where(F.col("unemployed").isNotNull() & F.col("labor_force").isNotNull())
    rates = complete.join(states, "area_code").groupBy("state", "year", "period").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("unemployed").alias("unemployed"), F.sum("labor_force").alias("labor_force")
    ).withColumn("rate", _percent("unemployed", "labor_force"))
    year_ago = Window.partitionBy("state", "period").orderBy("year").rangeBetween(-1, -1)
    return rates.withColumn("rate_year_ago", F.max("rate").over(year_ago))


# Jobs over a data folder ------------------------------------------------------


def _values(tables: RawTables) -> DataFrame:
    return parse_series_value_lines(tables.series_value_lines).rows


def series_seasonal_adjustment_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_seasonal_adjustment_check(_values(RawTables(spark, data_dir)))


def area_labor_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_labor_wide(_values(RawTables(spark, data_dir)))


def state_unemployment_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return state_unemployment_rates(_values(tables), parse_area_lines(tables.area_lines).rows)


# DuckDB checks, over views named after the input tables ---------------------

_CURRENT = f"""cur AS (
  SELECT left(series_id, 3) AS prefix, substring(series_id, 4, length(series_id) - 5) AS area_code,
         right(series_id, 2) AS measure, year, period, value
  FROM ({SERIES_VALUE_LATEST_DUCKDB_SQL}) WHERE length(series_id) >= 5
  QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY source DESC) = 1)"""

SERIES_SEASONAL_ADJUSTMENT_CHECK_DUCKDB_SQL = f"""WITH {_CURRENT}
SELECT s.area_code, s.year, s.period, s.value AS adjusted, u.value AS unadjusted, s.value - u.value AS difference
FROM cur s JOIN cur u ON s.area_code = u.area_code AND s.year = u.year AND s.period = u.period
WHERE s.prefix = 'LAS' AND u.prefix = 'LAU' AND s.measure = '03' AND u.measure = '03' AND s.period BETWEEN 1 AND 12"""

AREA_LABOR_WIDE_DUCKDB_SQL = f"""WITH {_CURRENT}, wide AS (
  SELECT prefix, area_code, year, period,
         max(value) FILTER (WHERE measure = '03') AS rate, max(value) FILTER (WHERE measure = '04') AS unemployed,
         max(value) FILTER (WHERE measure = '05') AS employed, max(value) FILTER (WHERE measure = '06') AS labor_force
  FROM cur WHERE measure IN ('03', '04', '05', '06') GROUP BY ALL)
SELECT *, CASE WHEN labor_force <> 0 THEN 100 * unemployed / labor_force END AS computed_rate,
       labor_force - employed - unemployed AS force_gap FROM wide"""

STATE_UNEMPLOYMENT_RATES_DUCKDB_SQL = f"""WITH {_CURRENT},
st AS (SELECT DISTINCT area_code, string_split(area_text, ', ')[-1] AS state FROM ({AREA_LINES_PARSE_DUCKDB_SQL})
       WHERE contains(area_text, ', ') AND starts_with(area_code, 'CN')),
r AS (SELECT st.state, u.year, u.period, count(*) AS counties, sum(u.value) AS unemployed, sum(f.value) AS labor_force
      FROM cur u JOIN cur f ON u.area_code = f.area_code AND u.year = f.year AND u.period = f.period
      JOIN st ON st.area_code = u.area_code
      WHERE u.prefix = 'LAU' AND f.prefix = 'LAU' AND u.measure = '04' AND f.measure = '06'
        AND u.value IS NOT NULL AND f.value IS NOT NULL
      GROUP BY ALL),
p AS (SELECT *, CASE WHEN labor_force <> 0 THEN 100 * unemployed / labor_force END AS rate FROM r)
SELECT p.*, o.rate AS rate_year_ago
FROM p LEFT JOIN p o ON o.state = p.state AND o.period = p.period AND o.year = p.year - 1"""
