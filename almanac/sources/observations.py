"""The daily observation feed.

One row per reported value: station id, day as ``yyyyMMdd`` text, element
code, value in the element's unit, three one-letter flags, time of reading
and arrival time. The day is checked once here; every analysis works on the
typed ``date`` column and never re-parses the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.dates import parse_day
from almanac.functions.text import with_computed_once
from almanac.sources.parsed import Parsed

OBSERVATION_COLUMNS = ["sid", "date", "element", "value", "mflag", "qflag", "sflag", "obs_time", "received_at"]
RAW_COLUMNS = ["sid", "obs_date", "element", "value", "mflag", "qflag", "sflag", "obs_time", "received_at"]

TMAX, TMIN, PRCP, SNOW, SNWD = "TMAX", "TMIN", "PRCP", "SNOW", "SNWD"
SENTINEL = -9999.0


def with_day(observations: DataFrame) -> DataFrame:
    """Add ``date``: the parsed day, null when obs_date is not a real day.

    The day is computed once per row even when a filter on it is pushed
    down (see ``with_computed_once``).
    """
    return with_computed_once(observations, {"date": parse_day(F.col("obs_date"))})


def valid_observations(observations: DataFrame) -> DataFrame:
    """Rows with a real calendar day, typed: obs_date becomes ``date``."""
    return with_day(observations).where(F.col("date").isNotNull()).select(*OBSERVATION_COLUMNS)


def load_observations(observations: DataFrame) -> Parsed:
    """Valid rows with their typed day, and invalid rows with reason bad_date.

    Values, flags and texts stay exactly as given: no trimming, no case
    change, nulls and the -9999 sentinel kept, repeated rows kept.
    """
    dated = with_day(observations)
    rows = dated.where(F.col("date").isNotNull()).select(*OBSERVATION_COLUMNS)
    rejects = dated.where(F.col("date").isNull()).select(*RAW_COLUMNS, F.lit("bad_date").alias("reason"))
    return Parsed(rows, rejects)


def element_rows(observations: DataFrame, *elements: str, valid_day: bool = True, non_null: bool = False) -> DataFrame:
    """Rows whose element text is exactly one of ``elements``.

    The element (and value) test comes first, so it reaches the Parquet scan
    and only the kept rows have their day parsed.
    """
    cond = F.col("element").isin(*elements)
    if non_null:
        cond = cond & F.col("value").isNotNull()
    picked = observations.where(cond)
    return valid_observations(picked) if valid_day else with_day(picked)


# DuckDB statement of the typed feed (rows with a real day), over a view
# ``observations``; shared by the DuckDB checks of the feed analyses.
VALID_OBSERVATIONS_DUCKDB_SQL = r"""
SELECT sid, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS date, element, value,
       mflag, qflag, sflag, obs_time, received_at
FROM observations
WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
"""
