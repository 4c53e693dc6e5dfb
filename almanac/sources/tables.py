"""Access to the raw input tables of a data folder.

A data folder holds one Parquet table per input, named ``<name>.parquet``:
the observation feed (typed), the zip-code list (typed), and five tables of
raw text lines (``source``, ``line_no``, ``line``) for the station list, the
daily weather history files and the three labor files. Readers always apply
the declared schema instead of inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("sid", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ZIP_CODE_SCHEMA = T.StructType(
    [
        T.StructField("zip", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()),
    ]
)

LINE_TABLES = ("station_lines", "weather_lines", "area_lines", "series_lines", "series_value_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    path = table_path(data_dir, name)
    if name == "observations":
        return spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
    if name == "zip_codes":
        return spark.read.schema(ZIP_CODE_SCHEMA).parquet(path)
    if name in LINE_TABLES:
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return spark.read.parquet(path)


class RawTables:
    """Named accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
