"""Station list jobs: typed catalog and current metadata per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.extremes import best_row
from almanac.session import folder_table, save_table, stored_table
from almanac.sources.stations import STATION_CATALOG_DUCKDB_SQL, parse_station_lines
from almanac.sources.tables import RawTables

METADATA_COLUMNS = ["lat", "lon", "elev", "state", "name"]


def station_latest_metadata(stations: DataFrame) -> DataFrame:
    """One record per sid: the listing with the greatest source name, then
    the greatest line number, supplies the fields; listings counts rows."""
    return best_row(
        stations, ["sid"], [F.col("source"), F.col("line_no")], METADATA_COLUMNS, count_as="listings"
    ).select("sid", *METADATA_COLUMNS, "listings")


def station_table(stations: DataFrame) -> DataFrame:
    """``station_latest_metadata`` with what later merges need: the winning
    listing's source and line_no, and ``merged_to``, the last line of the sid
    in each source."""
    per_source = stations.groupBy("sid", "source").agg(
        F.max(F.struct("line_no", *METADATA_COLUMNS)).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    per_sid = per_source.groupBy("sid").agg(
        F.max(F.struct("source", "_last")).alias("_best"),
        F.sum("_rows").alias("listings"),
        F.map_from_entries(F.collect_list(F.struct("source", "_last.line_no"))).alias("merged_to"),
    )
    return per_sid.select("sid", "_best.source", "_best._last.*", "listings", "merged_to")


def merge_station_table(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Merge parsed station listings into a table of ``station_table``.

    The greatest (source, line_no) wins and listings add up. Listings up to
    the line that the table has merged for their sid and source are skipped,
    so merging the same ones again changes nothing.
    """
    known = stations.join(current.select("sid", "merged_to"), "sid", "left")
    merged_to = F.try_element_at("merged_to", F.col("source"))
    fresh = station_table(known.where(merged_to.isNull() | (F.col("line_no") > merged_to)))

    old, new = current.alias("old"), fresh.alias("new")
    fields = ["source", "line_no", *METADATA_COLUMNS]
    # A side without the sid has nulls only, which are the smallest.
    winner = F.greatest(*[F.struct(*[F.col(f"{side}.{f}").alias(f) for f in fields]) for side in ("old", "new")])
    merged = F.map_zip_with("old.merged_to", "new.merged_to", lambda _, a, b: F.greatest(a, b))
    return old.join(new, "sid", "full").select(
        "sid",
        winner.alias("_winner"),
        (F.coalesce("old.listings", F.lit(0)) + F.coalesce("new.listings", F.lit(0))).alias("listings"),
        F.coalesce(merged, "old.merged_to", "new.merged_to").alias("merged_to"),
    ).select("sid", "_winner.*", "listings", "merged_to")


def station_catalog_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station list; rejected lines go to a quarantine table."""
    parsed = parse_station_lines(RawTables(spark, data_dir).station_lines)
    save_table(parsed.rejects, "station_lines_quarantine")
    return parsed.rows


def station_latest_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the folder's listings into its station table, keyed by sid, and
    returns the current metadata."""
    name, stations = folder_table("station_latest_metadata", data_dir), parse_station_lines(RawTables(spark, data_dir).station_lines).rows
    current = stored_table(spark, name)
    latest = station_table(stations) if current is None else merge_station_table(current, stations)
    return save_table(latest, name, key=["sid"]).select("sid", *METADATA_COLUMNS, "listings")


STATION_LATEST_METADATA_DUCKDB_SQL = f"""WITH st AS ({STATION_CATALOG_DUCKDB_SQL})
SELECT sid, lat, lon, elev, state, name, listings FROM (
  SELECT *, count(*) OVER (PARTITION BY sid) AS listings,
         row_number() OVER (PARTITION BY sid ORDER BY source DESC, line_no DESC) AS rn FROM st)
WHERE rn = 1"""
