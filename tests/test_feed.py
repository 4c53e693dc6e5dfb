"""Observation feed jobs against DuckDB statements and stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, duck_rows, spark_rows
from almanac.plans import feed as fd
from almanac.plans import stations as st
from almanac.sources.stations import STATION_CATALOG_DUCKDB_SQL
from almanac.sources.tables import read_table

CASES = [
    ("observations_load", fd.observations_load_job, fd.OBSERVATIONS_LOAD_DUCKDB_SQL),
    ("observation_quality_report", fd.observation_quality_report_job, fd.OBSERVATION_QUALITY_REPORT_DUCKDB_SQL),
    ("unmatched_station_ids", fd.unmatched_station_ids_job, fd.UNMATCHED_STATION_IDS_DUCKDB_SQL),
    ("duplicate_observation_keys", fd.duplicate_observation_keys_job, fd.DUPLICATE_OBSERVATION_KEYS_DUCKDB_SQL),
    ("observation_latest_values", fd.observation_latest_values_job, fd.OBSERVATION_LATEST_VALUES_DUCKDB_SQL),
    ("observation_value_history", fd.observation_value_history_job, fd.OBSERVATION_VALUE_HISTORY_DUCKDB_SQL),
    ("late_observation_counts", fd.late_observation_counts_job, fd.LATE_OBSERVATION_COUNTS_DUCKDB_SQL),
    ("station_element_inventory", fd.station_element_inventory_job, fd.STATION_ELEMENT_INVENTORY_DUCKDB_SQL),
    ("daily_station_wide", fd.daily_station_wide_job, fd.DAILY_STATION_WIDE_DUCKDB_SQL),
    ("station_catalog_parse", st.station_catalog_parse_job, STATION_CATALOG_DUCKDB_SQL),
    ("station_latest_metadata", st.station_latest_metadata_job, st.STATION_LATEST_METADATA_DUCKDB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def test_sample_is_a_bounded_sub_multiset(spark):
    root = data_dir("sf0.01")
    sample = spark_rows(fd.observation_sample_job(spark, root))
    again = spark_rows(fd.observation_sample_job(spark, root))
    assert sorted(map(repr, sample)) == sorted(map(repr, again))
    full = duck_rows(root, "SELECT * FROM observations")
    from collections import Counter

    have, pool = Counter(sample), Counter(full)
    assert all(pool[r] >= c for r, c in have.items())
    n, f = len(full), fd.SAMPLE_FRACTION
    assert abs(len(sample) - f * n) <= 4 * math.sqrt(f * (1 - f) * n)
    per_element_all = Counter(r[2] for r in full)
    per_element = Counter(r[2] for r in sample)
    for e, m in per_element_all.items():
        assert abs(per_element[e] - f * m) <= 4 * math.sqrt(f * (1 - f) * m) + 1e-9


def test_tmax_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r.sid: r for r in fd.station_tmax_quantiles_approx_job(spark, root).collect()}
    groups = duck_rows(
        root,
        "SELECT sid, list(value ORDER BY value) FROM observations WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY sid",
    )
    assert set(got) == {g[0] for g in groups}
    for sid, vals in groups:
        n = len(vals)
        row = got[sid]
        assert row.n == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_active_stations_within_error(spark):
    root = data_dir("sf0.01")
    got = {r.date: r for r in fd.daily_active_stations_approx_job(spark, root).collect()}
    exact = duck_rows(
        root,
        "WITH obs AS (" + fd.VALID_OBSERVATIONS_DUCKDB_SQL + ") SELECT date, count(*), count(DISTINCT sid) FROM obs GROUP BY date",
    )
    assert len(got) == len(exact)
    for day, rows, stations in exact:
        assert got[day].rows == rows
        assert abs(got[day].stations - stations) <= 0.05 * stations + 1


def test_merging_later_listings_equals_one_pass(spark):
    from pyspark.sql import functions as F

    from almanac.sources.stations import parse_station_lines
    from almanac.sources.tables import read_table

    rows = parse_station_lines(read_table(spark, data_dir("odd"), "station_lines")).rows
    # The list again under another name, as a station can stand in several.
    rows = rows.unionByName(rows.where("line_no % 3 = 0").withColumn("source", F.lit("a_later_list.txt")))
    merged = st.merge_station_table(st.station_table(rows.where(F.col("line_no") <= 20)), rows)
    again = st.merge_station_table(merged, rows)
    for table in (merged, again):
        got = table.select("sid", *st.METADATA_COLUMNS, "listings")
        assert_same_rows(spark_rows(got), spark_rows(st.station_latest_metadata(rows)))


def test_station_table_keeps_its_counts_when_the_job_runs_again(spark):
    first, again = (spark_rows(st.station_latest_metadata_job(spark, data_dir("odd"))) for _ in range(2))
    assert_same_rows(again, first)
    assert_same_rows(again, duck_rows(data_dir("odd"), st.STATION_LATEST_METADATA_DUCKDB_SQL))


def test_history_gives_the_readings_known_at_any_moment(spark):
    feed = read_table(spark, data_dir("odd"), "observations")
    history = fd.observation_value_history(feed).persist()
    cuts = feed.selectExpr("min(received_at)", "mode(received_at)", "max(received_at)").first()
    for moment in cuts:
        known = fd.readings_known_at(history, F.lit(moment))
        received = feed.where(F.col("received_at") <= F.lit(moment))
        shown = ["sid", "date", "element", "value", "received_at", "versions"]
        assert_same_rows(spark_rows(known.select(*shown)), spark_rows(fd.observation_latest_values(received).select(*shown)))


def test_repeats_are_counted_with_few_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(fd, "DISTINCT_ROWS", 5_000)
    root = data_dir("odd")
    assert_same_rows(spark_rows(fd.observation_quality_report_job(spark, root)), duck_rows(root, fd.OBSERVATION_QUALITY_REPORT_DUCKDB_SQL))
