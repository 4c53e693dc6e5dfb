"""Labor jobs against DuckDB statements, plus hand-made series and zips."""

import pytest
from support import assert_same_rows, data_dir, duck_rows, spark_rows

from almanac.plans import labor as lb

CASES = [
    ("area_lines_parse", lb.area_lines_parse_job, lb.AREA_LINES_PARSE_DUCKDB_SQL),
    ("series_lines_parse", lb.series_lines_parse_job, lb.SERIES_LINES_PARSE_DUCKDB_SQL),
    ("series_value_lines_parse", lb.series_value_lines_parse_job, lb.SERIES_VALUE_LINES_PARSE_DUCKDB_SQL),
    ("series_value_csv_read", lb.series_value_csv_read_job, lb.SERIES_VALUE_CSV_READ_DUCKDB_SQL),
    ("zip_code_centroids", lb.zip_code_centroids_job, lb.ZIP_CODE_CENTROIDS_DUCKDB_SQL),
    ("decade_mean_rates", lb.decade_mean_rates_job, lb.DECADE_MEAN_RATES_DUCKDB_SQL),
    ("series_peak_decade", lb.series_peak_decade_job, lb.SERIES_PEAK_DECADE_DUCKDB_SQL),
    ("peak_unemployment_decade", lb.peak_unemployment_decade_job, lb.PEAK_UNEMPLOYMENT_DECADE_DUCKDB_SQL),
    ("county_rate_snapshot", lb.county_rate_snapshot_job, lb.COUNTY_RATE_SNAPSHOT_DUCKDB_SQL),
    ("county_unemployment_map", lb.county_unemployment_map_job, lb.COUNTY_UNEMPLOYMENT_MAP_DUCKDB_SQL),
    ("county_unemployment_history", lb.county_unemployment_history_job, lb.COUNTY_UNEMPLOYMENT_HISTORY_DUCKDB_SQL),
    ("series_county_matches", lb.series_county_matches_job, lb.SERIES_COUNTY_MATCHES_DUCKDB_SQL),
    ("county_peak_decade_map", lb.county_peak_decade_map_job, lb.COUNTY_PEAK_DECADE_MAP_DUCKDB_SQL),
    ("unmatched_series_areas", lb.unmatched_series_areas_job, lb.UNMATCHED_SERIES_AREAS_DUCKDB_SQL),
    ("unmatched_county_centroids", lb.unmatched_county_centroids_job, lb.UNMATCHED_COUNTY_CENTROIDS_DUCKDB_SQL),
    ("series_value_latest", lb.series_value_latest_job, lb.SERIES_VALUE_LATEST_DUCKDB_SQL),
    ("series_value_quality_report", lb.series_value_quality_report_job, lb.SERIES_VALUE_QUALITY_REPORT_DUCKDB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def test_percentile_rank_bounds(spark):
    root = data_dir("sf0.01")
    got = {(r.year, r.period): r for r in lb.rate_percentiles_approx_job(spark, root).collect()}
    values = duck_rows(
        root,
        "WITH v AS (" + lb.SERIES_VALUE_LINES_PARSE_DUCKDB_SQL + ") SELECT year, period, list(value ORDER BY value) "
        "FROM v WHERE prefix(series_id, 'LAUCN') AND suffix(series_id, '03') AND value IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(values)
    for year, period, vals in values:
        row = got[(year, period)]
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "returned value must be one of the group's values"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


# Series, areas and zip codes below are made up for the test.
@pytest.fixture()
def hand_tables(spark):
    values = spark.createDataFrame(
        [
            ("f", 1, "LAUCN990010000000003", 1999, 1, 4.0),
            ("f", 2, "LAUCN990010000000003", 1999, 13, 6.0),
            ("f", 3, "LAUCN990010000000003", 2000, 1, 5.0),
            ("f", 4, "LAUCN990010000000003", 2016, 10, 3.0),
            ("f", 5, "LAUCN990010000000004", 2016, 10, 900.0),
        ],
        "source string, line_no bigint, series_id string, year int, period int, value double",
    )
    series = spark.createDataFrame(
        [
            ("s", 1, "LAUCN990010000000003", "CN9900100000000", "03", "Unemployment Rate: Pine Lake County, MN"),
            ("s", 2, "LAUCN990010000000004", "CN9900100000000", "04", "Unemployment: Pine Lake County, MN"),
        ],
        "source string, line_no bigint, series_id string, area_code string, measure_code string, title string",
    )
    areas = spark.createDataFrame(
        [("a", 1, "CN9900100000000", "Pine Lake County, MN")], "source string, line_no bigint, area_code string, area_text string"
    )
    zips = spark.createDataFrame(
        [
            ("00001", 46.0, -93.0, "Alder", "MN", "Pine Lake"),
            ("00002", 47.0, -94.0, "Birch", "MN", "Pine Lake"),
            ("00003", None, -90.0, "Cedar", "MN", "Pine Lake"),
            ("00004", 44.0, -92.0, "Dogwood", "MN", "Pine"),
            ("00005", 43.0, -89.0, "Elm", "WI", "Pine"),
            ("00006", 42.0, None, "Fir", "MN", None),
        ],
        "zip string, lat double, lon double, city string, state string, county string",
    )
    return values, series, areas, zips


def test_hand_peak_decade_counts_annual_average_and_prefers_earlier_tie(hand_tables):
    values, series, areas, _ = hand_tables
    rows = lb.peak_unemployment_decade(values, series, areas).collect()
    assert [(r.decade, r.mean_rate, r.area_text) for r in rows] == [(1990, 5.0, "Pine Lake County, MN")]


def test_hand_county_map_matches_every_contained_county(hand_tables):
    values, series, _, zips = hand_tables
    csv_like = values.withColumn("period", (values.period.cast("string")).alias("p"))
    csv_like = csv_like.withColumn("period", lb.F.concat(lb.F.lit("M"), lb.F.lpad("period", 2, "0")))
    rows = lb.county_unemployment_map(csv_like, series, lb.zip_code_centroids(zips)).collect()
    got = sorted((r.county, r.state, r.value, r.lat, r.lon) for r in rows)
    assert got == [("Pine", "MN", 3.0, 44.0, -92.0), ("Pine Lake", "MN", 3.0, 46.5, -93.5)]
    unmatched = {(r.county, r.state) for r in lb.unmatched_county_centroids(lb.zip_code_centroids(zips), series).collect()}
    assert unmatched == {("Pine", "WI"), (None, "MN")}


def test_merging_later_lines_equals_one_pass(spark):
    from pyspark.sql import functions as F

    from almanac.sources.labor import parse_series_value_lines
    from almanac.sources.tables import read_table

    rows = parse_series_value_lines(read_table(spark, data_dir("odd"), "series_value_lines")).rows
    cut = rows.approxQuantile("line_no", [0.5], 0.01)[0]
    first = lb.series_value_latest(rows.where(F.col("line_no") < cut))
    merged = lb.merge_series_value_latest(first, rows)
    for table in (merged, lb.merge_series_value_latest(merged, rows)):
        assert_same_rows(spark_rows(table), spark_rows(lb.series_value_latest(rows)))


def test_lines_added_to_a_folder_update_its_table(spark, tmp_path):
    from almanac.sources.tables import LINE_SCHEMA, table_path

    def add(*lines):
        rows = [("values.txt", number, line) for number, line in lines]
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(table_path(str(tmp_path), "series_value_lines"))
        return sorted(tuple(r)[1:] for r in lb.series_value_latest_job(spark, str(tmp_path)).collect())

    first = add((1, "series_id\tyear\tperiod\tvalue"), (2, "S1\t2020\tM01\t5.0"), (3, "S2\t2020\tM01\t6.0"))
    assert first == [("S1", 2020, 1, 5.0, 2, 1), ("S2", 2020, 1, 6.0, 3, 1)]
    assert add((4, "S1\t2020\tM01\t-")) == [("S1", 2020, 1, None, 4, 2), ("S2", 2020, 1, 6.0, 3, 1)]
