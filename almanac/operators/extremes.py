"""Maxima, arg-maxima and latest-per-key selections.

All of these are aggregations with map-side partial aggregation, so a group
holding a large share of the rows is reduced inside every task before the
shuffle; no operator here gathers a whole group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_at_group_max(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the maximum of its group; ties kept.

    The maxima are one row per group; the semi join matches on the group and
    the value together, so a large group spreads over its distinct values.
    """
    top = df.groupBy(*group).agg(F.max(value).alias(value))
    return df.join(top, [*group, value], "left_semi")


def best_row(
    df: DataFrame,
    group: list[str],
    ranking: list[Column],
    columns: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per group: the row with the largest ``ranking`` tuple.

    ``ranking`` is compared left to right, larger wins, nulls lowest; negate a
    numeric column to prefer small values. ``columns`` are the fields of the
    winning row to return. With ``count_as``, the group's row count is added.
    """
    payload = F.struct(*[F.col(c) for c in columns]).alias("_row")
    key = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(ranking)], payload)
    aggs = [F.max(key).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*group).agg(*aggs)
    picked = [F.col(f"_best._row.{c}").alias(c) for c in columns if c not in group]
    extra = [count_as] if count_as else []
    return out.select(*group, *picked, *extra)


def latest_by_key(
    df: DataFrame,
    key: list[str],
    newest_first: list[Column],
    columns: list[str],
    count_as: str = "versions",
) -> DataFrame:
    """Current row per key: the largest ``newest_first`` tuple wins; the
    number of rows seen for the key is kept as ``count_as``."""
    return best_row(df, key, newest_first, columns, count_as=count_as)
