"""Patterns of the gridded departures against a dense solution."""

import numpy as np
import pytest
from support import data_dir

from almanac.plans import anomaly_patterns as ap
from almanac.session import TABLE_PREFIX, folder_table

CELLS = "year int, month int, _south int, _west int, departure double"


def _dense(rows):
    """Eigenvectors of the products of all pairs of cells, by falling share."""
    cells = sorted({(r.lat, r.lon) for r in rows})
    months = sorted({(r.year, r.month) for r in rows})
    x = np.zeros((len(months), len(cells)))
    for r in rows:
        x[months.index((r.year, r.month)), cells.index((r.lat, r.lon))] = r.x
    values, vectors = np.linalg.eigh(x.T @ x)
    return cells, months, x, values[::-1] / values.sum(), vectors[:, ::-1]


def _compare(patterns, dense):
    cells, _, _, shares, vectors = dense
    found = {}
    for r in patterns:
        found.setdefault(r.pattern, {})[(r.lat, r.lon)] = (r.loading, r.share)
    assert set(found) == set(range(1, 1 + min(5, int((shares > 1e-9).sum()))))
    for k, own in found.items():
        loadings = np.array([own[cell][0] for cell in cells])
        assert loadings[np.abs(loadings).round(12).argmax()] > 0
        assert abs(loadings @ vectors[:, k - 1]) == pytest.approx(1, abs=1e-6) and np.linalg.norm(loadings) == pytest.approx(1)
        assert own[cells[0]][1] == pytest.approx(shares[k - 1], rel=1e-6)


def test_small_grid_with_gaps_equals_the_dense_solution(spark):
    rng = np.random.default_rng(9)
    swing = rng.normal(0, 20, 90)
    rows = [
        (2000 + m // 12, m % 12 + 1, south, west, float(swing[m] * (1 if south > 0 else -0.5) + rng.normal(0, 4) + 7))
        for m in range(90) for south in (-40, 0, 60) for west in (-100, 20) if (m + west) % 11
    ]
    departures = ap.weighted_departures(spark.createDataFrame(rows, CELLS))
    patterns = ap.anomaly_patterns(departures)
    dense = _dense(departures.collect())
    _compare(patterns.collect(), dense)
    cells, months, x, _, _ = dense
    first = {(r.lat, r.lon): r.loading for r in patterns.where("pattern = 1").collect()}
    wanted = x @ np.array([first[cell] for cell in cells])
    got = {(r.year, r.month): r.strength for r in ap.pattern_strengths(departures, patterns).where("pattern = 1").collect()}
    assert [got[m] for m in months] == pytest.approx(list(wanted))


def test_no_variation_gives_no_pattern(spark):
    still = spark.createDataFrame([(2000, m, 0, 0, 1.5) for m in range(1, 4)], CELLS)
    for cells in (still, still.limit(1), still.limit(0)):
        assert ap.anomaly_patterns(ap.weighted_departures(cells)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patterns_of_the_given_stations(spark, folder):
    patterns = ap.gridded_anomaly_patterns_job(spark, data_dir(folder)).collect()
    strengths = spark.table(TABLE_PREFIX + folder_table(ap.STRENGTHS_TABLE, data_dir(folder)))
    assert {r.pattern for r in patterns} == {r.pattern for r in strengths.select("pattern").distinct().collect()}
