"""Daily weather history files: one comma-separated file per station.

Each file starts with the header ``Day,JD,Month,State_id,Year,PRCP,SNOW,TAVE,
TMAX,TMIN``. Fields are positional: day of month (0), day of year (1), month
(2), an unused station code (3), year (4), precipitation and snowfall in
inches (5, 6), mean, high and low temperature in Fahrenheit (7, 8, 9).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.text import (
    drop_trailing_cr,
    field,
    is_integer,
    is_number,
    number_or,
    split_fields,
    with_computed_once,
)
from almanac.sources.parsed import Parsed

HEADER_MARKER = "Day"
MISSING = "."
FIELD_COUNT = 10
# Value given to precipitation or snowfall that is not a number (T, M, .).
NOT_A_NUMBER = -1.0

WEATHER_COLUMNS = ["source", "line_no", "day", "doy", "month", "year", "precip", "snow", "tave", "tmax", "tmin"]

STATUS_HEADER = "header"
STATUS_TOO_SHORT = "too_few_fields"
STATUS_MISSING = "missing_temperature"
STATUS_BAD_NUMBER = "bad_number"
STATUS_OK = "ok"
REJECTED = (STATUS_TOO_SHORT, STATUS_BAD_NUMBER)


def classify_weather_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status and, for good lines, the typed fields.

    Rules, in order: one trailing CR is dropped; a line containing ``Day``
    is a header; fewer than 10 comma fields is rejected; a ``.`` in field 7,
    8 or 9 drops the day silently; non-integer fields 0, 1, 2, 4 or
    non-numeric 7, 8, 9 are rejected.

    The work is staged so each intermediate (the split, each trimmed field,
    the status) is a column computed once per line and then referenced.
    """
    text = lines.select("source", "line_no", "line", drop_trailing_cr(F.col("line")).alias("_text"))
    split = text.select("*", split_fields(F.col("_text"), ",").alias("_parts"))
    fields = split.select(
        "source", "line_no", "line", "_text", F.size("_parts").alias("_n"),
        *[field(F.col("_parts"), i, trim="space").alias(f"_f{i}") for i in range(FIELD_COUNT)],
    )
    f = {i: F.col(f"_f{i}") for i in range(FIELD_COUNT)}
    ints_ok = is_integer(f[0]) & is_integer(f[1]) & is_integer(f[2]) & is_integer(f[4])
    nums_ok = is_number(f[7]) & is_number(f[8]) & is_number(f[9])
    status = (
        F.when(F.col("_text").contains(HEADER_MARKER), F.lit(STATUS_HEADER))
        .when(F.col("_n") < FIELD_COUNT, F.lit(STATUS_TOO_SHORT))
        .when((f[7] == MISSING) | (f[8] == MISSING) | (f[9] == MISSING), F.lit(STATUS_MISSING))
        .when(~(ints_ok & nums_ok), F.lit(STATUS_BAD_NUMBER))
        .otherwise(F.lit(STATUS_OK))
    )
    marked = fields.withColumn("_status", status)
    good = F.col("_status") == STATUS_OK
    typed = {
        "status": F.col("_status"),
        "day": F.when(good, f[0].try_cast("int")),
        "doy": F.when(good, f[1].try_cast("int")),
        "month": F.when(good, f[2].try_cast("int")),
        "year": F.when(good, f[4].try_cast("int")),
        "precip": F.when(good, number_or(f[5], NOT_A_NUMBER)),
        "snow": F.when(good, number_or(f[6], NOT_A_NUMBER)),
        "tave": F.when(good, f[7].try_cast("double")),
        "tmax": F.when(good, f[8].try_cast("double")),
        "tmin": F.when(good, f[9].try_cast("double")),
    }
    return with_computed_once(marked.select("source", "line_no", "line", "_status", *f.values()), typed).select(
        "source", "line_no", "line", *typed
    )


def parse_weather_lines(lines: DataFrame) -> Parsed:
    """Typed daily rows of the history files, and the rejected lines."""
    classified = classify_weather_lines(lines)
    rows = classified.where(F.col("status") == STATUS_OK).select(*WEATHER_COLUMNS)
    rejects = classified.where(F.col("status").isin(*REJECTED)).select(
        "source", "line_no", "line", F.col("status").alias("reason")
    )
    return Parsed(rows, rejects)
