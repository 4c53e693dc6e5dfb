"""Helpers shared by the tests: data folders, DuckDB views, row comparison."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "observations",
    "station_lines",
    "weather_lines",
    "area_lines",
    "series_lines",
    "series_value_lines",
    "zip_codes",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duck_connection(folder)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-7) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality of rows; floating values within a tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    exact_a = Counter(tuple(_norm(v) for v in r) for r in actual)
    exact_e = Counter(tuple(_norm(v) for v in r) for r in expected)
    if exact_a == exact_e:
        return

    def exact_part(r):
        return tuple("<f>" if isinstance(_norm(v), float) else _norm(v) for v in r)

    def float_part(r):
        return tuple(_norm(v) for v in r if isinstance(_norm(v), float))

    groups_a: dict = {}
    groups_e: dict = {}
    for r in actual:
        groups_a.setdefault(exact_part(r), []).append(r)
    for r in expected:
        groups_e.setdefault(exact_part(r), []).append(r)
    assert set(groups_a) == set(groups_e), (
        f"rows differ: only got {list(set(groups_a) - set(groups_e))[:3]}, "
        f"only expected {list(set(groups_e) - set(groups_a))[:3]}"
    )
    for k, rows_a in groups_a.items():
        rows_e = groups_e[k]
        assert len(rows_a) == len(rows_e), f"count differs for {k}: {len(rows_a)} != {len(rows_e)}"
        for ra, re_ in zip(sorted(rows_a, key=float_part), sorted(rows_e, key=float_part)):
            for x, y in zip(float_part(ra), float_part(re_)):
                assert _close(x, y, rel=rel, abs_tol=2e-6), f"row differs:\n  got      {ra}\n  expected {re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
