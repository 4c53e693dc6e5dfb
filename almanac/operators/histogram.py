"""Fixed-width histograms with every bucket present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_histogram(
    df: DataFrame,
    value: Column,
    low: int,
    high: int,
    group: list[str] | None = None,
) -> DataFrame:
    """Counts in one-unit buckets from ``low`` to ``high``.

    Bucket b holds ``low + b <= x < low + b + 1``; the last bucket is closed
    on the right, so it also holds ``x == high``. Values outside
    ``[low, high]`` are left out. Every bucket appears, with 0 when empty,
    for every group present in ``df`` (or once, without groups).
    Columns: group..., bucket, lower, upper, rows.
    """
    group = group or []
    n = high - low
    # floor() first keeps the bucket edges exact for any double input.
    bucket = F.least(F.floor(value) - F.lit(low), F.lit(n - 1)).cast("int")
    counts = (
        df.where((value >= F.lit(low)) & (value <= F.lit(high)))
        .groupBy(*group, bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    buckets = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bucket")
    if group:
        frame = df.select(*group).distinct().select(*group, buckets)
    else:
        frame = df.sparkSession.range(n).select(F.col("id").cast("int").alias("bucket"))
    return frame.join(counts, [*group, "bucket"], "left").select(
        *group,
        "bucket",
        (F.col("bucket") + F.lit(low)).cast("double").alias("lower"),
        (F.col("bucket") + F.lit(low + 1)).cast("double").alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
