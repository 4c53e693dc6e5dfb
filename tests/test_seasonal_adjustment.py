"""Seasonal adjustment against a plain statement of the method."""

import numpy as np
import pytest
from support import data_dir, duck_rows

from almanac.plans import seasonal_adjustment as sa
from almanac.plans.labor import SERIES_VALUE_LATEST_DUCKDB_SQL


def _line_at(x, y, at, span):
    """A line through the nearest values, fitted by weighted least squares."""
    near = np.argsort(np.abs(x - at), kind="stable")[:span]
    away = np.abs(x[near] - at)
    weight = np.sqrt((1 - (away / away.max()) ** 3) ** 3)
    design = np.stack([np.ones(span), x[near] - at], axis=1)
    return np.linalg.lstsq(design * weight[:, None], y[near] * weight, rcond=None)[0][0]


def _plain_split(y):
    n, trend = len(y), np.zeros(len(y))
    for _ in range(2):
        cycle = {}
        for month in range(12):
            own = np.arange(month, n, 12.0)
            for at in [own[0] - 12, *own, own[-1] + 12]:
                cycle[int(at)] = _line_at(own / 12, (y - trend)[own.astype(int)], at / 12, 13)
        level = np.array([cycle[k] for k in range(-12, n + 12)])
        for span in (12, 12, 3):
            level = np.array([level[i : i + span].mean() for i in range(len(level) - span + 1)])
        at = np.arange(n, dtype=float)
        season = np.array([cycle[k] - _line_at(at, level, k, 13) for k in range(n)])
        trend = np.array([_line_at(at, y - season, k, 21) for k in range(n)])
    return trend, season


@pytest.mark.parametrize("n", [156, 187])
def test_split_equals_the_plain_method(n):
    at = np.arange(n)
    y = 6 + 0.01 * at + np.sin(at / 6 * np.pi) * (1 + at / n) + np.random.default_rng(n).normal(0, 0.3, n)
    for own, plain in zip(sa.trend_and_season(y), _plain_split(y), strict=True):
        assert own == pytest.approx(plain, abs=1e-9)


def test_a_steady_cycle_on_a_line_is_removed():
    at = np.arange(240)
    trend, season = sa.trend_and_season(3 + 0.02 * at + np.cos(at / 6 * np.pi))
    assert trend == pytest.approx(3 + 0.02 * at, abs=0.02) and season == pytest.approx(np.cos(at / 6 * np.pi), abs=0.02)


def _lines(spark, series, months, value, source="f1"):
    rows = [(source, k, series, 2000 + k // 12, k % 12 + 1, value(k)) for k in months]
    return spark.createDataFrame(rows, "source string, line_no long, series_id string, year int, period int, value double")


def test_gaps_sources_and_short_series(spark):
    whole = [k for k in range(160) if k not in (50, 51, 52)]
    values = (
        _lines(spark, "LAUX03", whole, lambda k: k * 1.0).union(_lines(spark, "LAUX03", [159], lambda k: None, "f2"))
        .union(_lines(spark, "LASX03", [7, 8], lambda k: 70.0 + k)).union(_lines(spark, "LAUY03", range(155), float))
    )
    rows = {(r.series_id, (r.year - 2000) * 12 + r.period - 1): r for r in sa.series_seasonal_adjustment(values).collect()}
    # The later source withdraws month 159; a gap on a straight line leaves the line unchanged.
    assert set(rows) == {("LAUX03", k) for k in whole if k < 159} | {("LAUY03", k) for k in range(155)}
    assert all(r.adjusted == pytest.approx(r.value, abs=1e-9) == r.trend for (sid, _), r in rows.items() if sid == "LAUX03")
    assert all(r.trend is None and r.seasonal is None and r.adjusted is None for (sid, _), r in rows.items() if sid == "LAUY03")
    assert {k: r.published for (_, k), r in rows.items() if r.published is not None} == {7: 77.0, 8: 78.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_of_the_given_series(spark, folder):
    root = data_dir(folder)
    expected = duck_rows(root, f"""WITH cur AS (SELECT * FROM ({SERIES_VALUE_LATEST_DUCKDB_SQL}) WHERE period BETWEEN 1 AND 12
        QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY source DESC) = 1)
      SELECT u.series_id, u.year, u.period, u.value, s.value FROM cur u LEFT JOIN cur s
      ON s.series_id = 'LAS' || u.series_id[4:] AND s.year = u.year AND s.period = u.period
      WHERE starts_with(u.series_id, 'LAU') AND u.value IS NOT NULL""")
    rows = sa.series_seasonal_adjustment_job(spark, root).collect()
    assert sorted((r.series_id, r.year, r.period, r.value, str(r.published)) for r in rows) == sorted((*e[:4], str(e[4])) for e in expected)
