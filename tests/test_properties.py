"""Property tests on generated rows: ordered numbering and histogram buckets
against plain Python, over varied sizes, ties, nulls and partitionings."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almanac.operators.histogram import unit_histogram

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=200,
)


edge_values = st.sampled_from([-20.0, -19.999999, 106.999999, 107.0, 107.000001, -20.000001, 0.0, -0.0])
values_strategy = st.lists(
    st.one_of(st.none(), edge_values, st.floats(-40, 130, allow_nan=False, allow_infinity=False)), min_size=0, max_size=150
)


@SETTINGS
@given(values=values_strategy)
def test_histogram_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.bucket: r.rows for r in unit_histogram(df, F.col("x"), -20, 107).collect()}
    want = {b: 0 for b in range(127)}
    for v in values:
        if v is not None and -20 <= v <= 107:
            want[min(math.floor(v) + 20, 126)] += 1
    assert got == want


text_alphabet = st.sampled_from(list("abAB é,"))


@SETTINGS
@given(
    titles=st.lists(st.one_of(st.none(), st.text(text_alphabet, max_size=12)), min_size=0, max_size=25),
    names=st.lists(st.one_of(st.none(), st.text(text_alphabet, max_size=4)), min_size=0, max_size=10),
)
def test_contained_join_matches_nested_loop(spark, titles, names):
    from almanac.operators.substring_join import join_on_contained

    left = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, title string")
    right = spark.createDataFrame([(j, n) for j, n in enumerate(names)], "nid int, name string")
    got = sorted((r.id, r.nid) for r in join_on_contained(left, right, "title", "name").collect())
    want = sorted(
        (i, j) for i, t in enumerate(titles) for j, n in enumerate(names) if t is not None and n is not None and n in t
    )
    assert got == want


readings_strategy = st.lists(
    st.tuples(
        st.sampled_from(["S1", "S1", "S2"]),
        st.sampled_from(["20170101", "20170102", "20170103"]),
        st.sampled_from(["TMAX", "TMIN"]),
        st.one_of(st.none(), st.integers(-300, 400)),
    ),
    min_size=0,
    max_size=60,
)


@SETTINGS
@given(readings=readings_strategy)
def test_pair_statistics_match_product(spark, readings):
    import datetime
    import statistics

    import pytest

    from almanac.plans import temperature as t

    stamp = datetime.datetime(2017, 2, 1)
    obs = spark.createDataFrame(
        [(s, d, e, None if v is None else float(v), None, None, None, None, stamp) for s, d, e, v in readings],
        "sid string, obs_date string, element string, value double, mflag string, qflag string, sflag string, "
        "obs_time string, received_at timestamp_ntz",
    )
    pairs = [
        (s, hi, lo)
        for s, d, e, hi in readings
        if e == "TMAX"
        for s2, d2, e2, lo in readings
        if e2 == "TMIN" and (s2, d2) == (s, d)
    ]
    spread = {r.sid: r for r in t.station_temperature_spread(obs).collect()}
    assert set(spread) == {p[0] for p in pairs}
    for sid, row in spread.items():
        mine = [p for p in pairs if p[0] == sid]
        assert row.pairs == len(mine)
        highs = [float(h) for _, h, _ in mine if h is not None]
        lows = [float(lo) for _, _, lo in mine if lo is not None]
        midranges = [(h + lo) / 20 * 1.8 + 32 for _, h, lo in mine if h is not None and lo is not None]
        for got, vals in ((row.tmax_sd, highs), (row.tmin_sd, lows), (row.tave_sd, midranges)):
            if not vals:
                assert got is None
            else:
                assert got == pytest.approx(statistics.pstdev(vals), rel=1e-9, abs=1e-9)


@SETTINGS
@given(readings=readings_strategy, n=st.integers(0, 40))
def test_station_means_and_cut_match_brute_force(spark, readings, n):
    import datetime

    import pytest

    from almanac.plans import temperature as t

    stamp = datetime.datetime(2017, 2, 1)
    obs = spark.createDataFrame(
        [(s, d, e, None if v is None else float(v), None, None, None, None, stamp) for s, d, e, v in readings],
        "sid string, obs_date string, element string, value double, mflag string, qflag string, sflag string, "
        "obs_time string, received_at timestamp_ntz",
    )
    # Station records made up for the test; S2 is listed twice.
    stations = spark.createDataFrame(
        [("S1", 1.0, 2.0, "ONE"), ("S2", 3.0, 4.0, "TWO"), ("S2", 3.5, 4.5, "TWO B")], "sid string, lat double, lon double, name string"
    )

    def means(rows):
        out = {}
        for s, d, e, hi in rows:
            if e != "TMAX":
                continue
            for s2, d2, e2, lo in rows:
                if e2 == "TMIN" and (s2, d2) == (s, d):
                    out.setdefault(s, []).append(None if hi is None or lo is None else (hi + lo) / 20 * 1.8 + 32)
        return {s: (sum(v for v in vals if v is not None) / len([v for v in vals if v is not None])
                    if any(v is not None for v in vals) else None) for s, vals in out.items()}

    def check(got_df, expect):
        got = sorted((r.sid, r.tave, r.name) for r in got_df.collect())
        want = sorted((s, m, name) for s, m in expect.items() for sid, name in (("S1", "ONE"), ("S2", "TWO"), ("S2", "TWO B")) if sid == s)
        assert [(g[0], g[2]) for g in got] == [(w[0], w[2]) for w in want]
        for g, w in zip(got, want):
            assert (g[1] is None and w[1] is None) or g[1] == pytest.approx(w[1], rel=1e-12)

    check(t.station_mean_temperature(obs, stations), means(readings))

    def first_n(element):
        rows = sorted((r for r in readings if r[2] == element), key=lambda r: (r[0], r[1], r[3] is not None, r[3] or 0))
        return rows[:n]

    check(t.station_mean_temperature_capped(obs, stations, n), means(first_n("TMAX") + first_n("TMIN")))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["k1", "k1", "k2"]), st.integers(0, 3), st.one_of(st.none(), st.integers(-2, 2))),
        min_size=0,
        max_size=40,
    )
)
def test_latest_by_key_matches_python(spark, rows):
    from almanac.operators.extremes import latest_by_key

    df = spark.createDataFrame(rows, "k string, arrived int, value int")
    got = {r.k: (r.arrived, r.value, r.versions) for r in latest_by_key(df, ["k"], [F.col("arrived"), F.col("value")], ["arrived", "value"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        best = max(mine, key=lambda r: (r[1], r[2] is not None, r[2] if r[2] is not None else 0))
        want[k] = (best[1], best[2], len(mine))
    assert got == want
