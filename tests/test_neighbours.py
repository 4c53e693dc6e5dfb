"""Nearby readings against all pairs, where maps have their edges."""

import datetime
import math
import random
import statistics

from almanac.operators.nearby import EARTH_KM, daily_weighted_mean, with_nearby
from almanac.plans.neighbours import station_daily_highs_filled, station_neighbour_check

DAY = datetime.date(2020, 1, 5)
PLACES = "sid string, lat double, lon double"


def _km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1, math.sqrt(h)))


def _places():
    rng = random.Random(8)
    around = [(90, 0), (-90, 77), (88, 120), (0, 180), (0, -180), (52, 179.9), (45, 7)]
    places = [(max(-90, min(90, lat + rng.uniform(-6, 6))), (lon + rng.uniform(-9, 9) + 180) % 360 - 180) for lat, lon in around * 12]
    return {f"S{k:03}": place for k, place in enumerate(places + around)}


def _highs(spark, rows):
    return spark.createDataFrame(rows, "sid string, date date, tmax double, anomaly double")


def test_neighbours_equal_all_pairs(spark):
    places, rng = _places(), random.Random(9)
    value = {sid: rng.uniform(-50, 50) for sid in places}
    rows = [(sid, DAY + datetime.timedelta(d), 0.0, v) for sid, v in value.items() for d in range(2) if d == 0 or v > 0]
    stations = spark.createDataFrame([(s, *map(float, p)) for s, p in places.items()] + [("none", None, None)], PLACES)
    found = station_neighbour_check(_highs(spark, [*rows, ("none", DAY, 0.0, 1.0), ("unlisted", DAY, 0.0, 1.0)]), stations).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        if r.sid == "none":
            assert (r.neighbours, r.neighbour_anomaly, r.difference) == (0, None, None)
            continue
        near = [v for s, v in value.items() if s != r.sid and _km(places[s], places[r.sid]) <= 500 and (r.date == DAY or v > 0)]
        assert r.neighbours == len(near)
        assert not near or abs(r.neighbour_anomaly - statistics.median(near)) < 1e-9


def test_nearby_distances(spark):
    places = _places()
    stations = spark.createDataFrame([(s, *map(float, p)) for s, p in places.items()], PLACES)
    readings = spark.createDataFrame([(s, DAY, float(k)) for k, s in enumerate(places)], "sid string, date date, value double")
    names = list(places)
    for radius in (60.0, 3000.0):
        for r in with_nearby(readings.drop("value"), readings, stations, radius).collect():
            expected = {k: _km(places[s], places[r.sid]) for k, s in enumerate(names) if s != r.sid and _km(places[s], places[r.sid]) <= radius}
            assert {int(n.value) for n in r.nearby} == set(expected)
            assert all(abs(n.km - expected[int(n.value)]) < 1e-4 for n in r.nearby)


def test_withheld_days_are_estimated_well(spark):
    # Made-up weather: a wave that all stations of a region share, and a little noise of their own.
    rng = random.Random(10)
    days = [datetime.date(2019, 1, 1) + datetime.timedelta(k) for k in range(400)]
    wave = {d: 60 * math.sin(k / 5) for k, d in enumerate(days)}
    places = {f"S{k}": (45 + k / 3, 7.0) for k in range(6)}
    high = {(s, d): 200 + 10 * k + wave[d] + rng.gauss(0, 5) for k, s in enumerate(places) for d in days}
    withheld = {("S2", d) for d in days[20:390:9]}
    normal = {}
    for s in places:
        for month in range(1, 13):
            own = [v for (t, d), v in high.items() if t == s and d.month == month and (t, d) not in withheld]
            normal[s, month] = statistics.mean(own)
    rows = [(s, d, v, v - normal[s, d.month]) for (s, d), v in high.items() if (s, d) not in withheld]
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()], PLACES)
    filled = {(r.sid, r.date): r for r in station_daily_highs_filled(_highs(spark, rows), stations).collect()}
    assert len(filled) == len(high)
    errors = [abs(filled[k].tmax - high[k]) for k in withheld]
    assert all(filled[k].observed is None for k in withheld) and statistics.mean(errors) < 8
    assert all(filled[s, d].tmax == v for s, d, v, _ in rows)


def test_figures_of_nearby_readings_equal_those_of_the_listed_ones(spark):
    places, rng = _places(), random.Random(11)
    stations = spark.createDataFrame([(s, *map(float, p)) for s, p in places.items()], PLACES)
    rows = [(s, DAY + datetime.timedelta(d), rng.uniform(-50, 50)) for s in places for d in (0, 1, 300) if rng.random() < 0.7]
    readings = spark.createDataFrame(rows, "sid string, date date, value double")
    asked = readings.drop("value")
    listed = {(r.sid, r.date): r.nearby for r in with_nearby(asked, readings, stations, 800.0).collect()}
    for r in with_nearby(asked, readings, stations, 800.0, daily_weighted_mean).collect():
        near = listed[r.sid, r.date]
        assert r.nearby.neighbours == len(near)
        weights = [1 / max(n.km**2, 1) for n in near]
        expected = sum(w * n.value for w, n in zip(weights, near, strict=True)) / sum(weights) if near else None
        assert r.nearby.figure == expected or abs(r.nearby.figure - expected) < 1e-9
