"""Labor-force statistics files: areas, series and monthly series values.

All three are tab separated with a header line. Two reading styles exist:

- split readers, which drop header lines by a marker word, split on tabs and
  trim every field the way the JVM's ``String.trim`` does;
- a CSV reader for the value files, which skips the first line of each file,
  binds fields by position under a declared schema and leaves unparseable
  fields null without dropping the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.text import field, is_integer, number_or, split_fields, with_computed_once
from almanac.sources.parsed import Parsed

AREA_MARKER = "area_type"
SERIES_MARKER = "area_code"
VALUE_MARKER = "year"

SERIES_VALUE_CSV_DDL = "series_id STRING, year INT, period STRING, value DOUBLE"
SERIES_VALUE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _split_tab_lines(lines: DataFrame, marker: str) -> DataFrame:
    return lines.where(~F.col("line").contains(marker)).withColumn("_f", split_fields(F.col("line"), "\t"))


def _rejects(df: DataFrame, bad, reason: str) -> DataFrame:
    return df.where(bad).select("source", "line_no", "line", F.lit(reason).alias("reason"))


def parse_area_lines(lines: DataFrame) -> Parsed:
    """Area code (field 1) and area name (field 2) of the area list."""
    f = _split_tab_lines(lines, AREA_MARKER)
    short = F.size("_f") < 3
    rows = f.where(~short).select(
        "source", "line_no", field(F.col("_f"), 1, trim="jvm").alias("area_code"), field(F.col("_f"), 2, trim="jvm").alias("area_text")
    )
    return Parsed(rows, _rejects(f, short, "too_few_fields"))


def parse_series_lines(lines: DataFrame) -> Parsed:
    """Series id (0), area code (2), measure code (3) and title (6)."""
    f = _split_tab_lines(lines, SERIES_MARKER)
    short = F.size("_f") < 7
    c = F.col("_f")
    rows = f.where(~short).select(
        "source",
        "line_no",
        field(c, 0, trim="jvm").alias("series_id"),
        field(c, 2, trim="jvm").alias("area_code"),
        field(c, 3, trim="jvm").alias("measure_code"),
        field(c, 6, trim="jvm").alias("title"),
    )
    return Parsed(rows, _rejects(f, short, "too_few_fields"))


def classify_series_value_lines(lines: DataFrame) -> DataFrame:
    """Every value line with its status and, for good lines, typed fields.

    Status is ``header`` for lines containing ``year``, ``too_few_fields``
    for fewer than 4 tab fields, ``bad_year_or_period`` when the year or the
    period number is not an integer, else ``ok``. ``footnote`` is the trimmed
    field 4 of non-header lines. Intermediates are staged as columns so each
    is computed once per line.
    """
    split = lines.select("source", "line_no", "line", split_fields(F.col("line"), "\t").alias("_parts"))
    fields = split.select(
        "source", "line_no", "line", F.size("_parts").alias("_n"),
        *[field(F.col("_parts"), i, trim="jvm").alias(f"_f{i}") for i in range(5)],
    )
    f = {i: F.col(f"_f{i}") for i in range(5)}
    staged = fields.withColumn("_period", F.substring(f[2], 2, 1 << 30))
    status = (
        F.when(F.col("line").contains(VALUE_MARKER), F.lit("header"))
        .when(F.col("_n") < 4, F.lit("too_few_fields"))
        .when(~is_integer(f[1]) | ~is_integer(F.col("_period")), F.lit("bad_year_or_period"))
        .otherwise(F.lit("ok"))
    )
    marked = staged.withColumn("_status", status)
    good = F.col("_status") == "ok"
    typed = {
        "status": F.col("_status"),
        "series_id": F.when(good, f[0]),
        "year": F.when(good, f[1].try_cast("int")),
        "period": F.when(good, F.col("_period").try_cast("int")),
        "value": F.when(good, number_or(f[3], None)),
        "footnote": F.when(F.col("_status") != "header", f[4]),
    }
    return with_computed_once(marked.select("source", "line_no", "line", "_status", "_period", *f.values()), typed).select(
        "source", "line_no", "line", *typed
    )


def parse_series_value_lines(lines: DataFrame) -> Parsed:
    """Series id, year, period number and value of the monthly value files.

    The period ``M10`` becomes 10 and ``M13`` (annual average) 13. A value
    that is not a number (``-`` when unavailable) becomes null. Lines with
    fewer than 4 fields, a non-integer year or a non-integer period number are
    quarantined.
    """
    classified = classify_series_value_lines(lines)
    rows = classified.where(F.col("status") == "ok").select("source", "line_no", "series_id", "year", "period", "value")
    rejects = classified.where(F.col("status").isin("too_few_fields", "bad_year_or_period")).select(
        "source", "line_no", "line", F.col("status").alias("reason")
    )
    return Parsed(rows, rejects)


def read_series_value_csv_lines(lines: DataFrame) -> DataFrame:
    """The value files read as headed, tab-separated CSV with a declared schema.

    Line 1 of each file is the header and is skipped, whatever it holds.
    Fields bind by position; a field that does not parse, or is missing,
    becomes null on its own and the row stays; extra fields are ignored.
    The series id is trimmed of spaces.
    """
    parsed = lines.where(F.col("line_no") != 1).select(
        "source",
        "line_no",
        F.from_csv(F.col("line"), SERIES_VALUE_CSV_DDL, {"sep": "\t", "mode": "PERMISSIVE"}).alias("r"),
    )
    return parsed.select(
        "source", "line_no", F.trim("r.series_id").alias("series_id"), "r.year", "r.period", "r.value"
    )


def read_series_value_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The same reading rules applied directly to value files on storage."""
    df = (
        spark.read.schema(SERIES_VALUE_CSV_SCHEMA)
        .option("header", True)
        .option("sep", "\t")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    return df.withColumn("series_id", F.trim("series_id"))
