"""Pairing daily highs with daily lows.

Long-form readings hold TMAX and TMIN as separate rows. Two forms of pairing
are offered:

- ``pair_rows`` emits one row per (TMAX row, TMIN row) of the same station
  and day, the product of the two sides. Duplicated readings multiply, which
  is the defined result. Keys whose product would overload a task are split
  over several salted tasks (``split_plan``).
- ``paired_days`` never builds the product. One aggregation per station-day
  reduces both sides to statistics (rows, non-null count, sum, mean, sum of
  squared deviations), from which statistics over all pairs follow. A day
  with m highs and n lows contributes m * n pairs without m * n rows ever
  existing, so a station that resends one day thousands of times costs
  nothing extra.

Over the pairs of one day with highs x_i (m rows, m' non-null) and lows y_j
(n rows, n' non-null): each non-null x_i appears n times; each non-null y_j
appears m times; the m' * n' pairs with both values have
sum(x + y) = n' * sum(x) + m' * sum(y), and their sum of squared deviations
from the pair mean is n' * M2(x) + m' * M2(y).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.units import midrange_fahrenheit
from almanac.sources.observations import TMAX, TMIN

# Fahrenheit degrees per tenth of a degree Celsius of tmax + tmin: 1.8 / 20.
F_PER_TENTH_PAIR = 1.8 / 20.0


# Pairs one task should produce for a single key before the key is split.
PAIRS_PER_TASK = 2_000_000


def split_plan(highs: DataFrame, lows: DataFrame, key: list[str], pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Keys whose pair count needs several tasks, with how many splits.

    Exact per-key counts of both sides; a key is split when m * n exceeds
    ``pairs_per_task``, into as many parts as its pairs ask for.
    """
    m = highs.groupBy(*key).agg(F.count(F.lit(1)).alias("_m"))
    n = lows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    root = max(1, int(pairs_per_task**0.5))
    # A key can only exceed the limit if one side has at least sqrt(limit) rows.
    candidates = m.where(F.col("_m") >= root).select(*key).unionByName(n.where(F.col("_n") >= root).select(*key)).distinct()
    sized = candidates.join(m, key).join(n, key).withColumn("_pairs", F.col("_m") * F.col("_n"))
    hot = sized.where(F.col("_pairs") > pairs_per_task)
    splits = F.ceil(F.col("_pairs") / F.lit(float(pairs_per_task))).cast("int")
    return hot.select(*key, splits.alias("_splits"))


def pair_rows(highs: DataFrame, lows: DataFrame, key: list[str], pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every high with every low of the same key: key, tmax, tmin, tave_f.

    A key whose pairs would overload one task is split: its highs are
    spread over ``_splits`` salts and its lows are copied to each salt, so
    the key's pairs are produced by that many tasks. Every pair is still
    produced exactly once. The salt comes from a seeded random number that is
    drawn where the highs are read, so a row that is computed again after a
    failure gets the same one.
    """
    plan = split_plan(highs, lows, key, pairs_per_task)
    hi = highs.select(*key, F.col("value").alias("tmax"), F.rand(17).alias("_draw")).join(plan, key, "left")
    lo = lows.select(*key, F.col("value").alias("tmin")).join(plan, key, "left")
    hi = hi.withColumn("_salt", F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.floor(F.col("_draw") * F.col("_splits"))).cast("int"))
    lo = lo.withColumn(
        "_salt",
        F.explode(F.when(F.col("_splits").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_splits") - 1))),
    )
    pairs = hi.drop("_splits", "_draw").join(lo.drop("_splits"), [*key, "_salt"])
    return pairs.select(*key, "tmax", "tmin", midrange_fahrenheit(F.col("tmax"), F.col("tmin")).alias("tave_f"))


def pair_arriving_rows(arrived: DataFrame, earlier: DataFrame, key: list[str]) -> DataFrame:
    """The pairs that newly arrived readings complete: their highs with every
    low of the same key, and the earlier highs with their lows.

    Both tables have ``key``, ``element`` and ``value``. Over a feed that
    arrives in parts, each pair comes up once, with the later of its rows.
    """
    high, low = F.col("element") == TMAX, F.col("element") == TMIN
    known = arrived.unionByName(earlier)
    completed = pair_rows(arrived.where(high), known.where(low), key)
    return completed.unionByName(pair_rows(earlier.where(high), arrived.where(low), key))


def paired_days(readings: DataFrame, key: list[str], weight: str | None = None, spread: bool = False) -> DataFrame:
    """One row per key having both a TMAX and a TMIN reading.

    A single aggregation per key with conditional aggregates gives, for the
    highs (x_*) and the lows (y_*): rows, n (non-null values) and total (sum
    of values), and with ``spread`` (unweighted only) the mean and the sum of
    squared deviations m2. With ``weight``, each row stands for that many
    identical readings. Derived: ``pairs`` = x_rows * y_rows, ``valid_pairs``
    = x_n * y_n (pairs with both values), ``pair_sum`` = sum of tmax + tmin
    over the valid pairs.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    v = F.col("value")
    zero = F.lit(0).cast("long")
    aggs = []
    for side, element in (("x", TMAX), ("y", TMIN)):
        is_side = F.col("element") == element
        aggs += [
            F.coalesce(F.sum(F.when(is_side, w)), zero).alias(f"{side}_rows"),
            F.coalesce(F.sum(F.when(is_side & v.isNotNull(), w)), zero).alias(f"{side}_n"),
            F.sum(F.when(is_side, v * w)).alias(f"{side}_total"),
        ]
        if spread:
            side_v = F.when(is_side, v)
            aggs += [F.avg(side_v).alias(f"{side}_mean"), (F.var_pop(side_v) * F.count(side_v)).alias(f"{side}_m2")]
    days = (
        readings.where(F.col("element").isin(TMAX, TMIN))
        .groupBy(*key)
        .agg(*aggs)
        .where((F.col("x_rows") > 0) & (F.col("y_rows") > 0))
    )
    return days.select(
        "*",
        (F.col("x_rows") * F.col("y_rows")).alias("pairs"),
        (F.col("x_n") * F.col("y_n")).alias("valid_pairs"),
        (
            F.coalesce(F.col("y_n") * F.col("x_total"), F.lit(0.0)) + F.coalesce(F.col("x_n") * F.col("y_total"), F.lit(0.0))
        ).alias("pair_sum"),
    )


def mean_pair_fahrenheit(valid_pairs: Column, pair_sum: Column) -> Column:
    """Mean daily midrange in Fahrenheit over pairs, from their count and
    the sum of tmax + tmin; null when there is no valid pair."""
    mean_sum = F.try_divide(pair_sum, valid_pairs.cast("double"))
    return mean_sum / F.lit(20.0) * F.lit(1.8) + F.lit(32.0)


def pooled_spread(
    parts: DataFrame,
    group: list[str],
    specs: dict[str, tuple[Column, Column, Column]],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Population standard deviations pooled from per-part statistics.

    ``specs`` maps an output name to (weight, mean, m2) of each part. The
    pooled mean is laid beside the parts by a window over each group, and then
    sum(m2 + w * (mean - pooled)^2) is taken, which stays accurate where raw
    sums of squares would cancel. The parts are computed and shuffled once;
    all parts of a group meet in one task, so they must be few (one per day,
    say). Output is 0
    for a single value and null when the total weight is 0. ``extra`` are
    further aggregates over the parts (name -> aggregate), returned alongside.
    """
    extra = extra or {}
    named = parts.select(
        *group,
        *[F.col(c) for c in parts.columns if c not in group],
        *[e.alias(f"_{name}_{k}") for name, triple in specs.items() for k, e in zip(("w", "mu", "m2"), triple)],
    )
    whole = Window.partitionBy(*group)
    pooled = named.withColumns(
        {f"_{n}_pooled": F.try_divide(F.sum(F.col(f"_{n}_w") * F.col(f"_{n}_mu")).over(whole), F.sum(f"_{n}_w").over(whole)) for n in specs}
    )
    second = pooled.groupBy(*group).agg(
        *[
            F.sum(
                F.when(F.col(f"_{n}_w") > 0, F.col(f"_{n}_m2") + F.col(f"_{n}_w") * F.pow(F.col(f"_{n}_mu") - F.col(f"_{n}_pooled"), 2))
            ).alias(f"_{n}_m2sum")
            for n in specs
        ],
        *[F.sum(f"_{n}_w").alias(f"_{n}_wsum") for n in specs],
        *[e.alias(name) for name, e in extra.items()],
    )
    return second.select(
        *group,
        *extra,
        *[
            F.when(F.col(f"_{n}_wsum") > 0, F.sqrt(F.greatest(F.col(f"_{n}_m2sum") / F.col(f"_{n}_wsum"), F.lit(0.0)))).alias(n)
            for n in specs
        ],
    )
