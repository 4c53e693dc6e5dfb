"""Column expressions shared by readers and analyses.

All of these are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from almanac.functions.dates import day_of_year_angle, parse_day, year_of
from almanac.functions.text import (
    drop_ends,
    drop_trailing_cr,
    field,
    is_integer,
    is_number,
    jvm_trim,
    number_or,
    split_fields,
)
from almanac.functions.units import decade_of, midrange_fahrenheit, tenths_c_to_fahrenheit

__all__ = [
    "day_of_year_angle",
    "decade_of",
    "drop_ends",
    "drop_trailing_cr",
    "field",
    "is_integer",
    "is_number",
    "jvm_trim",
    "midrange_fahrenheit",
    "number_or",
    "parse_day",
    "split_fields",
    "tenths_c_to_fahrenheit",
    "year_of",
]
