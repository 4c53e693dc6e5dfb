"""Level breaks against every possible cut, and fits of known distributions."""

import datetime
import itertools
import math

import numpy as np
import pytest
from support import data_dir, duck_rows

from almanac.plans import station_records as sr
from almanac.plans.anomalies import STATION_NORMALS_ANOMALY_DUCKDB_SQL

HIGHS = "sid string, date date, tmax double, anomaly double"
POSSIBLE_HIGHS_SQL = STATION_NORMALS_ANOMALY_DUCKDB_SQL.replace("value <> -9999", "value BETWEEN -900 AND 600")


def _cheapest(values, least):
    n = len(values)
    penalty = sr.CUT_COST * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    options = []
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), count):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= least:
                options.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * count, 6), count, cuts))
    return [0, *min(options)[2]]


def test_cuts_equal_all_possible_ones():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = int(rng.integers(4, 17))
        steps = np.repeat(rng.integers(-9, 9, n // 4 + 1) * 20.0, 4)[:n]
        values = steps + rng.normal(0, rng.choice([0.0, 0.5, 3.0]), n)
        assert sr.segment_starts(values, least=3) == _cheapest(values, 3)
    assert sr.segment_starts(np.full(30, 7.1)) == [0]
    assert sr.segment_starts(np.zeros(11)) == []


def test_planted_shift_is_found(spark):
    # Made-up record: one station moves in July 2005, the other one never does.
    rng, rows = np.random.default_rng(2), []
    for k in range(120):
        day = datetime.date(2000 + k // 12, k % 12 + 1, 3)
        noise = float(rng.normal(0, 6))
        rows += [("moved", day, 0.0, noise + (35.0 if k >= 66 else 0.0)), ("kept", day, 0.0, noise)]
    found = sorted(map(tuple, sr.station_level_breaks(spark.createDataFrame(rows, HIGHS)).collect()))
    assert [(f[:4]) for f in found] == [("kept", 2000, 1, 120), ("moved", 2000, 1, 66), ("moved", 2005, 7, 54)]
    assert found[1][5] is None and found[2][5] == pytest.approx(35, abs=4) == found[2][4] - found[1][4]


@pytest.mark.parametrize("shape", [-0.3, 0.0, 0.2, 1.5])
def test_known_distribution_is_recovered(shape):
    chances = (np.arange(200_000) + 0.5) / 200_000
    reduced = np.log(-np.log(chances))
    sample = 300 - 20 * (reduced if shape == 0 else np.expm1(shape * reduced) / shape)
    fit = sr.extreme_value_fit(sample)
    assert fit == pytest.approx((300, 20, shape), abs=0.05)
    assert sr.return_level(fit, 50) == pytest.approx(np.quantile(sample, 0.98), rel=1e-3)
    assert sr.extreme_value_fit(np.full(20, 31.7)) is None


def test_years_with_all_months_count(spark):
    root = data_dir("sf0.01")
    found = {r.sid: r for r in sr.station_return_levels_job(spark, root).collect()}
    years = duck_rows(root, f"""SELECT sid, count(*), max(top), list(top) FROM (
        SELECT sid, max(tmax) AS top FROM ({POSSIBLE_HIGHS_SQL}) GROUP BY sid, year(date) HAVING count(DISTINCT month(date)) = 12) GROUP BY sid""")
    assert {sid: (r.years, r.highest) for sid, r in found.items()} == {sid: (n, top) for sid, n, top, _ in years}
    for sid, n, _, tops in years:
        fit = sr.extreme_value_fit(np.array(tops)) if n >= 10 else None
        assert found[sid].level_100 == (pytest.approx(sr.return_level(fit, 100)) if fit else None)


def test_breaks_of_the_given_stations(spark):
    root = data_dir("sf0.01")
    found = sr.station_level_breaks_job(spark, root).collect()
    months = duck_rows(root, f"SELECT sid, count(DISTINCT (year(date), month(date))) FROM ({POSSIBLE_HIGHS_SQL}) GROUP BY sid")
    assert {sid: n for sid, n in months if n >= 12} == {sid: sum(r.months for r in found if r.sid == sid) for sid in {r.sid for r in found}}
