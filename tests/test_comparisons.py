"""Departures from normals and comparisons of labor measures, against DuckDB
statements of the same rules and small made-up rows."""

import datetime

import pytest
from support import assert_same_rows, data_dir, duck_rows, spark_rows

from almanac.plans import anomalies, county_names, county_weather, labor_measures, neighbours

JOBS = [
    (module, name[: -len("_job")])
    for module in (anomalies, county_names, county_weather, labor_measures, neighbours)
    for name in sorted(dir(module))
    if name.endswith("_job")
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
def test_job_matches_duckdb(spark, module, name, folder):
    root = data_dir(folder)
    expected = duck_rows(root, getattr(module, f"{name.upper()}_DUCKDB_SQL"))
    got = spark_rows(getattr(module, f"{name}_job")(spark, root))
    assert expected or name in ("station_heat_waves", "state_unemployment_rates", "series_seasonal_adjustment_check")
    assert_same_rows(got, expected)


def _days(spark, rows):
    return spark.createDataFrame(
        [(sid, datetime.date.fromisoformat(day), 300.0 + a, a) for sid, day, a in rows],
        "sid string, date date, tmax double, anomaly double",
    )


def test_heat_waves_cross_months_and_end_at_gaps(spark):
    hot = ["2020-12-30", "2020-12-31", "2021-01-01", "2021-01-03", "2021-01-04"]
    found = anomalies.station_heat_waves(_days(spark, [("A", d, 60.0 + k) for k, d in enumerate(hot)] + [("A", "2021-01-02", 50.0)]))
    first, last = datetime.date(2020, 12, 30), datetime.date(2021, 1, 1)
    assert spark_rows(found) == [("A", first, last, 3, 362.0, 61.0)]


def test_trend_is_the_median_slope(spark):
    rows = [("A", f"{year}-07-01", a) for year, a in ((2000, 0.0), (2001, 1.0), (2002, 90.0), (2004, 4.0))]
    found = {r.sid: r for r in anomalies.station_temperature_trend(_days(spark, [*rows, ("B", "2001-01-01", 2.0)])).collect()}
    # Slopes: 1, 45, 1, 89, 1 and -43.
    assert found["A"].trend == pytest.approx(10.0) and found["A"].years == 4
    assert found["B"].trend is None and found["B"].first_year == found["B"].last_year == 2001


def test_grid_cells_at_the_edges_of_the_map(spark):
    rows = [(sid, "2020-01-05", a) for sid, a in (("N", 8.0), ("M", 4.0), ("E", 2.0), ("W", 6.0), ("X", 99.0))]
    places = [("N", 90.0, 0.0), ("M", 87.0, 1.0), ("E", 0.0, 180.0), ("W", 1.0, -178.0), ("X", 91.0, 0.0)]
    stations = spark.createDataFrame(places, "sid string, lat double, lon double")
    (row,) = anomalies.gridded_temperature_anomalies(_days(spark, rows), stations).collect()
    assert (row.cells, row.stations) == (2, 4)
    assert 4.0 < row.anomaly < 4.1  # the polar cell (6) weighs little beside the one at the equator (4)
