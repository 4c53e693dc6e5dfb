"""Joining rows whose text contains a name from another table.

A join on ``text.contains(name)`` has no equality to hash on, so Spark would
compare every text with every name. Instead, each text is expanded into its
distinct substrings of exactly the lengths that names have (a short list,
gathered in the plan by a scalar subquery), and those are equi-joined with
the names. The match is raw and case-sensitive, and each (text row, name row)
pair is produced once however often the name occurs in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LENS = "_needle_lengths"
_CAND = "_candidate"


def substrings_of_lengths(text: Column, lengths: Column) -> Column:
    """Distinct substrings of ``text`` whose lengths are in ``lengths``."""
    per_length = F.transform(
        lengths,
        lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
            lambda i: text.substr(i, n),
        ),
    )
    return F.array_distinct(F.flatten(per_length))


def join_on_contained(
    left: DataFrame,
    right: DataFrame,
    text: str,
    needle: str,
    condition: Column | None = None,
) -> DataFrame:
    """Inner join of every left row with every right row whose ``needle``
    occurs in the left row's ``text``. A null needle or text matches nothing.
    ``condition`` is an extra filter over the joined columns."""
    names = right.where(F.col(needle).isNotNull())
    lengths = names.select(F.collect_set(F.length(needle))).scalar()
    candidates = left.withColumn(_LENS, lengths).withColumn(
        _CAND, F.explode(substrings_of_lengths(F.col(text), F.col(_LENS)))
    )
    joined = candidates.join(names, candidates[_CAND] == names[needle]).drop(_LENS, _CAND)
    if condition is not None:
        joined = joined.where(condition)
    return joined
