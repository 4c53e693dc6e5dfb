"""Connected components of a table of links, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The linked nodes as (``node``, ``component``), where ``component`` is
    the smallest node reachable.

    Rounds of two steps turn the links into stars around those smallest nodes:
    first every node's larger neighbours are linked to its smallest one, then
    every node and its smaller neighbours are. The number of rounds grows with
    the logarithm of the longest chain. Each round is checkpointed.
    """
    larger, smaller = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    stars = links.where(F.col(a) != F.col(b)).select(larger, smaller).distinct().checkpoint()
    before = None
    while (now := _checksum(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("v"), F.col("u"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = inner.union(least).distinct().checkpoint()
    hubs = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.toDF("node", "component").union(hubs)
