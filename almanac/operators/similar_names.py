"""Join of names that differ by a few typing errors.

Comparing all pairs of names is avoided by a pigeonhole argument: if a name is
cut into one segment more than there may be errors, at least one segment
survives whole in the other name, moved by no more places than there are
errors. Names are therefore joined on such segments, and only the pairs found
are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(k: Column, length: Column, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``k`` of a name of that length."""
    start = F.floor(k * length / segments).cast("int")
    return start, F.floor((k + 1) * length / segments).cast("int") - start


def _own_segments(name: Column, errors: int) -> Column:
    length = F.length(name)

    def one(k: Column) -> Column:
        start, size = _segment(k, length, errors + 1)
        return F.struct(length.alias("length"), k.alias("k"), F.substring(name, start + 1, size).alias("segment"))

    return F.transform(F.sequence(F.lit(0), F.lit(errors)), one)


def _possible_segments(name: Column, errors: int) -> Column:
    """Every segment that a name within ``errors`` edits could have kept."""
    lengths = F.sequence(F.greatest(F.length(name) - errors, F.lit(0)), F.length(name) + errors)

    def moved(length: Column, k: Column) -> Column:
        start, size = _segment(k, length, errors + 1)
        places = F.transform(F.sequence(F.lit(-errors), F.lit(errors)), lambda shift: start + shift)
        inside = F.filter(places, lambda place: (place >= 0) & (place + size <= F.length(name)))
        return F.transform(
            inside, lambda place: F.struct(length.alias("length"), k.alias("k"), F.substring(name, place + 1, size).alias("segment"))
        )

    def of_length(length: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(errors)), lambda k: moved(length, k)))

    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def join_similar_names(left: DataFrame, right: DataFrame, names: tuple[str, str], on: list[str], errors: int = 2) -> DataFrame:
    """Pairs of rows that agree in ``on`` and whose names are at most
    ``errors`` insertions, deletions or replacements of single characters
    apart, with that ``distance``.

    Both sides must have distinct rows and, but for ``on``, distinct column
    names. Rows with a null name or a null in ``on`` find no partner.
    """
    mine, other = names
    keyed = left.withColumn("_key", F.explode(_possible_segments(F.col(mine), errors)))
    listed = right.withColumn("_key", F.explode(_own_segments(F.col(other), errors)))
    near = keyed.join(listed, [*on, "_key"]).withColumn("distance", F.levenshtein(mine, other))
    return near.where(F.col("distance") <= errors).drop("_key").distinct()
