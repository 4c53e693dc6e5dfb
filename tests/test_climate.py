"""Seasonal fits, support gate, profiles and clustering.

Fits are checked against numpy least squares; clustering against the laws
that any k-means result must satisfy and against brute-force assignment.
"""

import datetime
import math

import numpy as np
from pyspark.sql import functions as F
import pytest
from support import assert_same_rows, data_dir, duck_rows, spark_rows

from almanac.plans import climate as cl
from almanac.sources.observations import VALID_OBSERVATIONS_DUCKDB_SQL

RAW = "sid string, obs_date string, element string, value double, mflag string, qflag string, sflag string, obs_time string, received_at timestamp_ntz"


def _obs(spark, rows):
    t = datetime.datetime(2020, 1, 1)
    return spark.createDataFrame([(s, d, e, v, None, None, None, None, t) for s, d, e, v in rows], RAW)


def _theta(day: datetime.date) -> float:
    return day.timetuple().tm_yday / 365 * 2 * math.pi


def test_harmonic_fit_recovers_known_curve(spark):
    rows = []
    for doy in range(1, 366):
        day = datetime.date(2017, 1, 1) + datetime.timedelta(days=doy - 1)
        th = _theta(day)
        rows.append(("S1", day.strftime("%Y%m%d"), "TMAX", 100 + 30 * math.sin(th) + 40 * math.cos(th)))
    for k in range(20):
        rows.append(("S2", "20170101" if k % 2 else "20170102", "TMAX", 5.0 + k))
    fits = {r.sid: r for r in cl.station_seasonal_fit(_obs(spark, rows)).collect()}
    f = fits["S1"]
    assert (f.a, f.b, f.c, f.amplitude) == pytest.approx((30, 40, 100, 50), abs=1e-6)
    assert fits["S2"].amplitude is None and fits["S2"].rows == 20


def test_seasonal_fit_matches_least_squares(spark):
    root = data_dir("sf0.01")
    fits = {(r.sid, r.element): r for r in cl.station_seasonal_fit_job(spark, root).collect()}
    data = duck_rows(
        root,
        "WITH obs AS (" + VALID_OBSERVATIONS_DUCKDB_SQL + ") SELECT sid, element, list(date), list(value) FROM obs "
        "WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL GROUP BY ALL",
    )
    assert len(fits) == len(data)
    for sid, element, days, values in data:
        got = fits[(sid, element)]
        assert got.rows == len(values)
        if len({d.timetuple().tm_yday % 365 for d in days}) < 3:
            assert got.amplitude is None
            continue
        th = np.array([_theta(d) for d in days])
        x = np.column_stack([np.sin(th), np.cos(th), np.ones_like(th)])
        (a, b, c), *_ = np.linalg.lstsq(x, np.array(values), rcond=None)
        assert (got.a, got.b, got.c) == pytest.approx((a, b, c), rel=1e-6, abs=1e-6)
        assert got.amplitude == pytest.approx(math.hypot(a, b), rel=1e-6, abs=1e-6)


def test_fitted_values_reproduce_fit(spark):
    root = data_dir("sf0.01")
    fitted = cl.seasonal_fitted_values_job(spark, root).limit(500).collect()
    fits = {(r.sid, r.element): r for r in cl.station_seasonal_fit_job(spark, root).collect()}
    for r in fitted:
        f = fits[(r.sid, r.element)]
        if f.a is None:
            assert r.fitted is None and r.residual is None
            continue
        th = _theta(r.date)
        expect = f.a * math.sin(th) + f.b * math.cos(th) + f.c
        assert r.fitted == pytest.approx(expect, rel=1e-9, abs=1e-9)
        assert r.residual == pytest.approx(r.value - expect, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_support_gate_matches_duckdb(spark, folder):
    root = data_dir(folder)
    assert_same_rows(spark_rows(cl.station_support_gate_job(spark, root)), duck_rows(root, cl.STATION_SUPPORT_GATE_DUCKDB_SQL))


def test_gate_thresholds(spark):
    rows = []
    for sid, (nx, nn, np_) in {"A": (20, 20, 3), "B": (19, 20, 3), "C": (20, 19, 3), "D": (20, 20, 2)}.items():
        rows += [(sid, "20170101", "TMAX", 1.0)] * nx + [(sid, "20170101", "TMIN", 1.0)] * nn
        rows += [(sid, "20170101", "PRCP", 1.0)] * np_
    gate = {r.sid: r.passes for r in cl.station_support_gate(_obs(spark, rows)).collect()}
    assert gate == {"A": True, "B": False, "C": False, "D": False}


def test_climate_profile_matches_stats_and_fit(spark):
    root = data_dir("sf0.01")
    prof = cl.station_climate_profile_job(spark, root)
    stats = prof.select("sid", "tmax", "tmin", "tmaxstd", "tminstd", "precip")
    assert_same_rows(spark_rows(stats), duck_rows(root, cl.STATION_CLIMATE_PROFILE_STATS_DUCKDB_SQL))
    fits = {(r.sid, r.element): r.amplitude for r in cl.station_seasonal_fit_job(spark, root).collect()}
    for r in prof.collect():
        for element, amp in (("TMAX", r.tmax_amplitude), ("TMIN", r.tmin_amplitude)):
            want = fits.get((r.sid, element))
            assert (amp is None) == (want is None)
            if amp is not None:
                assert amp == pytest.approx(want, rel=1e-9)


def test_cluster_location_uses_every_joined_row(spark):
    rows = [("S1", "20170101", "TMAX", 1.0)] * 45 + [("S2", "20170101", "SNOW", 1.0)] * 5
    rows += [("S1", "20170101", "TMIN", 1.0)] * 20 + [("S1", "20170101", "PRCP", 1.0)] * 3
    assignment = spark.createDataFrame(
        [("f", 1, "S1", 10.0, 0.0, 0, 0.0, 0.0), ("f", 2, "S2", 20.0, 0.0, 0, 0.0, 0.0)],
        "source string, line_no bigint, sid string, lat double, lon double, cluster int, centre_lat double, centre_lon double",
    )
    out = cl.climate_regions(_obs(spark, rows), assignment).collect()
    assert len(out) == 1
    lat = [10.0] * 68 + [20.0] * 5
    assert out[0].lat == pytest.approx(np.mean(lat)) and out[0].latstd == pytest.approx(np.std(lat, ddof=1))


def test_assignment_to_fixed_centres_is_brute_force_nearest(spark):
    root = data_dir("sf0.01")
    centres = spark.createDataFrame(
        [(0, 0.0, 0.0), (1, 40.0, -90.0), (2, -30.0, 140.0), (3, 40.0, -90.0), (4, 55.0, 10.0)],
        "cluster int, centre_lat double, centre_lon double",
    )
    stations = cl._stations(cl.RawTables(spark, root))
    got = cl.cluster_assign(stations, centres).collect()
    cs = [(0, 0.0, 0.0), (1, 40.0, -90.0), (2, -30.0, 140.0), (3, 40.0, -90.0), (4, 55.0, 10.0)]
    assert len(got) == stations.count()
    for r in got:
        best = min(cs, key=lambda c: ((r.lat - c[1]) ** 2 + (r.lon - c[2]) ** 2, c[0]))
        assert (r.cluster, r.centre_lat, r.centre_lon) == best


def test_station_clusters_laws(spark):
    root = data_dir("sf0.01")
    rows = cl.station_clusters_job(spark, root).collect()
    centres = {}
    for r in rows:
        centres.setdefault(r.cluster, set()).add((r.centre_lat, r.centre_lon))
    assert all(len(v) == 1 for v in centres.values())
    assert len(centres) <= cl.CLUSTERS
    points = {(c, *next(iter(v))) for c, v in centres.items()}
    for r in rows:
        d = [(r.lat - la) ** 2 + (r.lon - lo) ** 2 for _, la, lo in points]
        assert (r.lat - r.centre_lat) ** 2 + (r.lon - r.centre_lon) ** 2 <= min(d) + 1e-9


def test_three_blobs_are_recovered(spark):
    rows = []
    for i, (la, lo) in enumerate([(0.0, 0.0), (50.0, 50.0), (-40.0, 120.0)]):
        for j in range(10):
            rows.append(("f", i * 10 + j, f"S{i}{j}", la + 0.01 * j, lo - 0.01 * j))
    stations = spark.createDataFrame(rows, "source string, line_no bigint, sid string, lat double, lon double")
    assignment, _ = cl.station_clusters(spark, stations, k=3, seed=3)
    by_blob = {}
    for r in assignment.collect():
        by_blob.setdefault(r.sid[1], set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_blob.values())
    assert len({next(iter(v)) for v in by_blob.values()}) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fit_and_profile_match_duckdb(spark, folder):
    root = data_dir(folder)
    assert_same_rows(
        spark_rows(cl.station_seasonal_fit_job(spark, root)), duck_rows(root, cl.STATION_SEASONAL_FIT_DUCKDB_SQL), rel=1e-7
    )
    assert_same_rows(
        spark_rows(cl.station_climate_profile_job(spark, root)),
        duck_rows(root, cl.STATION_CLIMATE_PROFILE_DUCKDB_SQL),
        rel=1e-7,
    )
    assert_same_rows(
        spark_rows(cl.seasonal_fitted_values_job(spark, root)),
        duck_rows(root, cl.SEASONAL_FITTED_VALUES_DUCKDB_SQL),
        rel=1e-7,
    )


def test_climate_regions_match_duckdb_for_fixed_assignment(spark):
    from almanac.sources.stations import STATION_CATALOG_DUCKDB_SQL
    from support import duck_connection

    root = data_dir("sf0.01")
    stations = cl._stations(cl.RawTables(spark, root))
    # Five clusters by line number, so a station listed twice may sit in two.
    assignment = stations.select("source", "line_no", "sid", "lat", "lon", (F.col("line_no") % 5).cast("int").alias("cluster"))
    got = spark_rows(cl.climate_regions(cl.RawTables(spark, root).observations, assignment))
    con = duck_connection(root)
    con.execute("CREATE VIEW assignment AS SELECT sid, lat, lon, CAST(line_no % 5 AS INTEGER) AS cluster FROM (" + STATION_CATALOG_DUCKDB_SQL + ")")
    sql = """
    WITH obs AS (SELECT o.*, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS date
                 FROM observations o),
    j AS (SELECT obs.*, a.cluster, a.lat, a.lon FROM obs JOIN assignment a ON a.sid = obs.sid),
    r AS (SELECT cluster, element, value AS y, sin(CAST(dayofyear(date) AS DOUBLE) / 365.0 * 2.0 * pi()) AS s,
                 cos(CAST(dayofyear(date) AS DOUBLE) / 365.0 * 2.0 * pi()) AS c, dayofyear(date) % 365 AS d
          FROM j WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND date IS NOT NULL),
    f AS (SELECT cluster, element, CASE WHEN count(DISTINCT d) >= 3 THEN
                 sqrt(power((covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(s, c)), 2)
                    + power((covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(s, c)), 2))
                 / (var_pop(s) * var_pop(c) - covar_pop(s, c) * covar_pop(s, c)) END AS amp
          FROM r GROUP BY cluster, element),
    p AS (SELECT cluster, avg(lat) AS lat, avg(lon) AS lon, stddev_samp(lat) AS latstd, stddev_samp(lon) AS lonstd,
                 avg(value) FILTER (WHERE element = 'TMAX') AS tmax, avg(value) FILTER (WHERE element = 'TMIN') AS tmin,
                 stddev_samp(value) FILTER (WHERE element = 'TMAX') AS tmaxstd,
                 stddev_samp(value) FILTER (WHERE element = 'TMIN') AS tminstd,
                 avg(value) FILTER (WHERE element = 'PRCP') AS precip
          FROM j GROUP BY cluster
          HAVING count(*) FILTER (WHERE element = 'TMAX') >= 20 AND count(*) FILTER (WHERE element = 'TMIN') >= 20
             AND count(*) FILTER (WHERE element = 'PRCP') >= 3)
    SELECT p.cluster, p.lat, p.lon, p.latstd, p.lonstd, p.tmax, p.tmin, p.tmaxstd, p.tminstd, p.precip, hi.amp, lo.amp
    FROM p LEFT JOIN f hi ON hi.cluster = p.cluster AND hi.element = 'TMAX'
           LEFT JOIN f lo ON lo.cluster = p.cluster AND lo.element = 'TMIN'
    """
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    con.close()
    assert len(want) > 0
    assert_same_rows(got, want, rel=1e-7)
