"""Readers: raw tables and files in, typed rows plus a quarantine out."""

from almanac.sources.labor import (
    parse_area_lines,
    parse_series_lines,
    parse_series_value_lines,
    read_series_value_csv_files,
    read_series_value_csv_lines,
)
from almanac.sources.observations import load_observations, valid_observations
from almanac.sources.parsed import Parsed
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import RawTables, read_table
from almanac.sources.weather_files import parse_weather_lines

__all__ = [
    "Parsed",
    "RawTables",
    "load_observations",
    "parse_area_lines",
    "parse_series_lines",
    "parse_series_value_lines",
    "parse_station_lines",
    "parse_weather_lines",
    "read_series_value_csv_files",
    "read_series_value_csv_lines",
    "read_table",
    "valid_observations",
]
