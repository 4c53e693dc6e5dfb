"""Samples of a fixed size that are the same however often they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, key: str, size: int, *ties: str) -> DataFrame:
    """The ``size`` rows with the lowest hashes of their key; rows that share a
    key stand by ``ties``.

    Sorting out the lowest makes every task send up to ``size`` rows on. So the
    rows are counted first, and only hashes below a bound that about twice
    ``size`` rows stay under take part, however many tasks there are.
    """
    share = min(1.0, 2 * size / max(1, rows.count()))
    bound = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    order = F.xxhash64(key)
    return rows.where(order <= F.lit(bound)).orderBy(order, key, *ties).limit(size)
