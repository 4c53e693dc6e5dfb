"""Gamma fits against numeric integration, and scores of rain totals."""

import math

import numpy as np
import pytest
from support import assert_same_rows, data_dir, duck_rows, spark_rows

from almanac.plans import drought
from almanac.sources.tables import RawTables


@pytest.mark.parametrize("shape", [0.3, 1.0, 4.5, 80.0, 3000.0])
def test_tails_equal_numeric_integration(shape):
    x = shape * np.array([0.5, 0.9, 1.0, 1.02, 1.3, 2.0])
    below, above = drought.gamma_tails(shape, x)
    power = max(1.0, 3 / shape)  # takes the pole at zero out of the integral
    u = (np.arange(400_000) + 0.5) / 400_000
    for value, b in zip(x, below, strict=True):
        log_t = math.log(value) + power * np.log(u)
        assert b == pytest.approx((np.exp(shape * log_t - np.exp(log_t) - math.lgamma(shape)) * power / u).mean(), abs=1e-7)
    assert below + above == pytest.approx(np.ones(len(x)))
    assert (np.diff(below) >= 0).all()


def test_very_large_shapes_join_smoothly():
    x = drought.LARGE_SHAPE + np.array([-2000.0, 0.0, 500.0, 3000.0])
    for own, other in zip(drought.gamma_tails(drought.LARGE_SHAPE, x), drought.gamma_tails(drought.LARGE_SHAPE * (1 + 1e-12), x), strict=True):
        assert own == pytest.approx(other, rel=1e-5, abs=1e-9)


def test_fit_is_the_likeliest_one():
    sample = np.random.default_rng(4).gamma(2.5, 130.0, 400)

    def likelihood(shape, scale):
        return ((shape - 1) * np.log(sample) - sample / scale - shape * math.log(scale) - math.lgamma(shape)).sum()

    shape, scale = drought.gamma_fit(sample)
    best = likelihood(shape, scale)
    assert shape == pytest.approx(2.5, rel=0.2)
    assert all(likelihood(shape * a, scale * b) < best for a, b in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.001, 0.999)))
    assert drought.gamma_fit(np.full(12, 0.1) + 1e-14) is None


def test_scores_are_standard_normal_and_ordered():
    totals = np.random.default_rng(5).gamma(3.0, 200.0, 5000)
    scores = drought.wetness_scores(totals)
    assert scores.mean() == pytest.approx(0, abs=0.01) and scores.std() == pytest.approx(1, abs=0.02)
    dry = np.where(np.arange(5000) % 4 == 0, 0.0, totals)
    scores = drought.wetness_scores(np.append(dry, 1e7))
    assert set(scores[:5000:4]) == {scores.min()} and scores[0] == pytest.approx(-0.6745, abs=1e-3)
    assert (np.diff(scores[np.argsort(np.append(dry, 1e7))]) >= 0).all() and np.isfinite(scores).all()
    assert drought.wetness_scores(np.array([0.0] * 30 + [5.0, 6.0] * 4)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_equal_duckdb_and_order_the_index(spark, folder):
    root = data_dir(folder)
    expected = duck_rows(root, drought.SPELL_TOTALS_DUCKDB_SQL)
    assert_same_rows(spark_rows(drought.spell_totals(RawTables(spark, root).observations)), expected)
    seasons = {}
    for row in drought.station_drought_index_job(spark, root).collect():
        seasons.setdefault((row.sid, row.month), []).append(row)
    assert sum(map(len, seasons.values())) == len(expected)
    for rows in seasons.values():
        assert all(r.years == len(rows) for r in rows)
        known = [r["index"] for r in sorted(rows, key=lambda r: r.total) if r["index"] is not None]
        assert len(known) in (0, len(rows)) and known == sorted(known)
        assert bool(known) == (sum(r.total > 0 for r in rows) >= 10)
