"""Station temperature jobs against DuckDB statements of the same rules."""

import pytest
from support import assert_same_rows, data_dir, duck_rows, spark_rows

from almanac.plans import temperature as t

CASES = [
    ("station_mean_temperature", t.station_mean_temperature_job, t.STATION_MEAN_TEMPERATURE_DUCKDB_SQL),
    ("station_mean_temperature_sql", t.station_mean_temperature_sql_job, t.STATION_MEAN_TEMPERATURE_DUCKDB_SQL),
    ("station_mean_temperature_capped", t.station_mean_temperature_capped_job, t.STATION_MEAN_TEMPERATURE_DUCKDB_SQL),
    ("paired_daily_temperatures", t.paired_daily_temperatures_job, t.PAIRED_DAILY_TEMPERATURES_DUCKDB_SQL),
    ("station_temperature_spread", t.station_temperature_spread_job, t.STATION_TEMPERATURE_SPREAD_DUCKDB_SQL),
    ("station_monthly_normals", t.station_monthly_normals_job, t.STATION_MONTHLY_NORMALS_DUCKDB_SQL),
    ("station_yearly_mean_high", t.station_yearly_mean_high_job, t.STATION_YEARLY_MEAN_HIGH_DUCKDB_SQL),
    ("station_hottest_days", t.station_hottest_days_job, t.STATION_HOTTEST_DAYS_DUCKDB_SQL),
    ("observation_tmax_histogram", t.observation_tmax_histogram_job, t.OBSERVATION_TMAX_HISTOGRAM_DUCKDB_SQL),
    ("station_yearly_precip", t.station_yearly_precip_job, t.STATION_YEARLY_PRECIP_DUCKDB_SQL),
    (
        "station_yearly_mean_temperature",
        t.station_yearly_mean_temperature_job,
        t.STATION_YEARLY_MEAN_TEMPERATURE_DUCKDB_SQL,
    ),
]


PAIRWISE = [
    ("station_mean_temperature", t.station_mean_temperature_job, t.STATION_MEAN_TEMPERATURE_PAIRWISE_DUCKDB_SQL),
    (
        "station_yearly_mean_temperature",
        t.station_yearly_mean_temperature_job,
        t.STATION_YEARLY_MEAN_TEMPERATURE_PAIRWISE_DUCKDB_SQL,
    ),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRWISE, ids=[c[0] for c in PAIRWISE])
def test_pair_means_match_mean_over_every_pair(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql), rel=1e-8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql), rel=1e-8)


def test_dataframe_and_sql_forms_agree_exactly(spark):
    root = data_dir("sf0.01")
    a = sorted(spark_rows(t.station_mean_temperature_job(spark, root)))
    b = sorted(spark_rows(t.station_mean_temperature_sql_job(spark, root)))
    assert a == b


def _capped_sql(n: int) -> str:
    from almanac.sources.observations import VALID_OBSERVATIONS_DUCKDB_SQL
    from almanac.sources.stations import STATION_CATALOG_DUCKDB_SQL

    cut = (
        "(SELECT sid, date, value FROM obs WHERE element = '{e}' ORDER BY sid, date, value NULLS FIRST LIMIT " + str(n) + ")"
    )
    return (
        "WITH stations AS (" + STATION_CATALOG_DUCKDB_SQL + "), obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + "), "
        "hi AS " + cut.format(e="TMAX") + ", lo AS " + cut.format(e="TMIN") + ", "
        "pairs AS (SELECT hi.sid, (hi.value + lo.value) / 20.0 * CAST(1.8 AS DOUBLE) + 32.0 AS tave_f "
        "FROM hi JOIN lo ON hi.sid = lo.sid AND hi.date = lo.date) "
        "SELECT m.sid, m.tave, s.lat, s.lon, s.name FROM (SELECT sid, avg(tave_f) AS tave FROM pairs GROUP BY sid) m "
        "JOIN stations s ON m.sid = s.sid"
    )


@pytest.mark.parametrize("n", [1, 700, 5000])
def test_capped_cuts_each_element_in_order(spark, n):
    from almanac.sources.stations import parse_station_lines
    from almanac.sources.tables import RawTables

    root = data_dir("odd")
    tables = RawTables(spark, root)
    got = t.station_mean_temperature_capped(tables.observations, parse_station_lines(tables.station_lines).rows, n)
    assert_same_rows(spark_rows(got), duck_rows(root, _capped_sql(n)), rel=1e-8)


# Station ids, readings and station lines below are made up for the test.
_FIXTURE_READINGS = [
    ("ST000000001", "20170101", "TMAX", 300.0),
    ("ST000000001", "20170101", "TMIN", 100.0),
    ("ST000000001", "20170101", "PRCP", 5.0),
    ("ST000000001", "20170102", "TMAX", 100.0),
    ("ST000000001", "20170102", "TMIN", -100.0),
    ("ST000000001", "20170103", "TMAX", 500.0),
    ("ST000000002", "20170101", "TMAX", -400.0),
    ("ST000000002", "20170101", "TMIN", -400.0),
    ("ST000000003", "20170101", "TMAX", 10.0),
    ("ST000000003", "20170101", "TMIN", 0.0),
]


def _fixture_frames(spark, readings):
    import datetime

    from almanac.sources.stations import parse_station_lines

    t0 = datetime.datetime(2017, 1, 5)
    obs = spark.createDataFrame(
        [(s, d, e, v, None, None, "N", None, t0) for s, d, e, v in readings],
        "sid string, obs_date string, element string, value double, mflag string, qflag string, sflag string, "
        "obs_time string, received_at timestamp_ntz",
    )
    lines = [
        "ST000000001  45.0000  -93.0000  250.0 MN NORTH FIELD                    END",
        "ST000000002 -77.5000  166.2500   24.0    ICE CAMP                       END",
    ]
    stations = parse_station_lines(
        spark.createDataFrame([("s", i + 1, line) for i, line in enumerate(lines)], "source string, line_no bigint, line string")
    ).rows
    return obs, stations


def test_fixture_station_means_and_repeats(spark):
    obs, stations = _fixture_frames(spark, _FIXTURE_READINGS)
    got = {r.sid: (r.tave, r.name) for r in t.station_mean_temperature(obs, stations).collect()}
    assert set(got) == {"ST000000001", "ST000000002"}
    assert got["ST000000001"][0] == pytest.approx(50.0) and got["ST000000002"][0] == pytest.approx(-40.0)
    assert len(got["ST000000001"][1]) == 30
    repeated, stations = _fixture_frames(spark, [_FIXTURE_READINGS[0], *_FIXTURE_READINGS])
    again = {r.sid: r.tave for r in t.station_mean_temperature(repeated, stations).collect()}
    assert again["ST000000001"] == pytest.approx(56.0)
    sql = {r.sid: r.tave for r in t.station_mean_temperature_sql(spark, repeated, stations).collect()}
    assert sql == again
