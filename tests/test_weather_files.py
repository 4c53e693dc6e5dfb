"""Daily history file jobs against DuckDB statements, plus hand-made lines."""

import pytest
from support import assert_same_rows, data_dir, duck_rows, spark_rows

from almanac.plans import weather_files as w
from almanac.sources.weather_files import parse_weather_lines

CASES = [
    ("weather_lines_parse", w.weather_lines_parse_job, w.WEATHER_LINES_PARSE_DUCKDB_SQL),
    ("weather_summary", w.weather_summary_job, w.WEATHER_SUMMARY_DUCKDB_SQL),
    ("hottest_days", w.hottest_days_job, w.HOTTEST_DAYS_DUCKDB_SQL),
    ("hottest_day", w.hottest_day_job, w.HOTTEST_DAY_DUCKDB_SQL),
    ("monthly_mean_temperatures", w.monthly_mean_temperatures_job, w.MONTHLY_MEAN_TEMPERATURES_DUCKDB_SQL),
    ("yearly_mean_high", w.yearly_mean_high_job, w.YEARLY_MEAN_HIGH_DUCKDB_SQL),
    ("tmax_histogram", w.tmax_histogram_job, w.TMAX_HISTOGRAM_DUCKDB_SQL),
    ("measured_precip_series", w.measured_precip_series_job, w.MEASURED_PRECIP_SERIES_DUCKDB_SQL),
    ("weather_file_quality_report", w.weather_file_quality_report_job, w.WEATHER_FILE_QUALITY_REPORT_DUCKDB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


# Made-up history lines for the test, with deliberately broken ones.
HAND_LINES = [
    "Day,Doy,Month,Unused,Year,Precip,Snow,Tave,Tmax,Tmin",
    "1,1,1,x,2000,0.0,2.0,5,10,0",
    "2,2,1,x,2000,1.0,.,15,20,10",
    "3,3,1,x,2000,2.0,0,.,.,.",
    "1,183,7,x,2000,.,0,90,107,73",
    "5,5,1,x,2001,0.99,0,-30,-25,-35",
    "1,182,7,x,2001,1.5,0,88,107,69\r",
    "9,221,8,000\r",
    "",
    "x,1,1,x,2001,0,0,1,2,3",
]


@pytest.fixture()
def hand_days(spark):
    lines = spark.createDataFrame(
        [("hand.csv", i + 1, line) for i, line in enumerate(HAND_LINES)], "source string, line_no bigint, line string"
    )
    return lines, parse_weather_lines(lines)


def test_hand_lines_parse(hand_days):
    _, parsed = hand_days
    rows = parsed.rows.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 5, 6, 7]
    assert rows[1].snow == -1.0 and rows[2].precip == -1.0
    assert rows[4].tmin == 69.0
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [8, 9, 10]


def test_hand_summary_and_extremes(hand_days):
    _, parsed = hand_days
    s = w.weather_summary(parsed.rows).collect()[0]
    assert (s.days, s.max_tmax, s.rainy_days) == (5, 107.0, 2)
    assert s.rainy_pct == pytest.approx(40.0) and s.rainy_mean_tmax == pytest.approx(63.5)
    assert s.tmax_sd == pytest.approx(53.722993, abs=1e-6)
    assert sorted(r.line_no for r in w.hottest_days(parsed.rows).collect()) == [5, 7]
    assert w.hottest_day(parsed.rows).collect()[0].year == 2000
    assert w.weather_summary(parsed.rows, rain=5.0).collect()[0].rainy_mean_tmax is None


def test_hand_histogram(hand_days):
    _, parsed = hand_days
    hist = {r.bucket: r.rows for r in w.tmax_histogram(parsed.rows).collect()}
    assert len(hist) == 127 and hist[30] == 1 and hist[40] == 1 and hist[126] == 2
    assert sum(hist.values()) == 4


def test_hand_precip_sequence(hand_days):
    _, parsed = hand_days
    got = [(r.seq, r.precip) for r in w.measured_precip_series(parsed.rows).orderBy("seq").collect()]
    assert got == [(1, 0.0), (2, 0.99), (3, 1.0), (4, 1.5)]
