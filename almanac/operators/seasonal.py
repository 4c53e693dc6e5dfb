"""Per-group least-squares fit of a yearly sine and cosine cycle.

For each group the model ``y = a * sin(theta) + b * cos(theta) + c`` with
``theta = doy / 365 * 2 * pi`` is fitted by ordinary least squares. With
population moments of s = sin, c = cos and y over the group's rows,

    det = Vss * Vcc - Csc^2
    a   = (Csy * Vcc - Ccy * Csc) / det
    b   = (Ccy * Vss - Csy * Csc) / det
    c   = mean(y) - a * mean(s) - b * mean(c)

and the amplitude is hypot(a, b). The moments are ordinary Spark aggregates
(mergeable, computed with partial aggregation), so every group of a table is
fitted in one aggregation instead of one model fit per group. The fit is
unique only when the rows cover at least 3 distinct values of doy mod 365;
below that a, b, c and the amplitude are null. The distinct days are kept
as a 365-bit set in six ``bit_or`` words, so the check needs no collected
sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.functions.dates import YEAR_PERIOD_DAYS, day_of_year_angle

MIN_DISTINCT_DAYS = 3


def harmonic_moments(prefix: str, value: Column, date: Column, where: Column | None = None) -> list[Column]:
    """Aggregate expressions for the fit of ``value`` against the day of ``date``.

    Only rows where ``where`` holds and both value and date are non-null take
    part; s, c and y are nulled together so every moment sees the same rows.
    """
    use = value.isNotNull() & date.isNotNull()
    if where is not None:
        use = use & where
    theta = day_of_year_angle(date)
    s = F.when(use, F.sin(theta))
    c = F.when(use, F.cos(theta))
    y = F.when(use, value)
    day = F.when(use, F.pmod(F.dayofyear(date), F.lit(YEAR_PERIOD_DAYS)))
    return [
        F.count(y).alias(f"{prefix}_rows"),
        F.var_pop(s).alias(f"{prefix}_vss"),
        F.var_pop(c).alias(f"{prefix}_vcc"),
        F.covar_pop(s, c).alias(f"{prefix}_csc"),
        F.covar_pop(s, y).alias(f"{prefix}_csy"),
        F.covar_pop(c, y).alias(f"{prefix}_ccy"),
        F.avg(s).alias(f"{prefix}_ms"),
        F.avg(c).alias(f"{prefix}_mc"),
        F.avg(y).alias(f"{prefix}_my"),
        *_day_bitmap(prefix, day),
    ]


_WORDS = (YEAR_PERIOD_DAYS + 63) // 64


def _day_bitmap(prefix: str, day: Column) -> list[Column]:
    """Which days of the cycle occur, as bits of six 64-bit words.

    ``bit_or`` keeps a fixed-width buffer, so the whole profile stays in a
    hash aggregation; the distinct-day count is the number of set bits.
    """
    one = F.lit(1).cast("long")
    return [
        F.bit_or(F.when((day >= 64 * w) & (day < 64 * (w + 1)), F.call_function("shiftleft", one, (day - 64 * w).cast("int")))).alias(f"{prefix}_w{w}")
        for w in range(_WORDS)
    ]


def distinct_days(prefix: str) -> Column:
    """Number of distinct days of the cycle seen by the moments ``prefix``."""
    counts = [F.bit_count(F.coalesce(F.col(f"{prefix}_w{w}"), F.lit(0).cast("long"))) for w in range(_WORDS)]
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return total


def harmonic_coefficients(prefix: str) -> dict[str, Column]:
    """Columns a, b, c and amplitude from the moments named by ``prefix``."""
    m = {k: F.col(f"{prefix}_{k}") for k in ("vss", "vcc", "csc", "csy", "ccy", "ms", "mc", "my")}
    ok = distinct_days(prefix) >= MIN_DISTINCT_DAYS
    det = m["vss"] * m["vcc"] - m["csc"] * m["csc"]
    a = F.when(ok, F.try_divide(m["csy"] * m["vcc"] - m["ccy"] * m["csc"], det))
    b = F.when(ok, F.try_divide(m["ccy"] * m["vss"] - m["csy"] * m["csc"], det))
    c = m["my"] - a * m["ms"] - b * m["mc"]
    return {"a": a, "b": b, "c": c, "amplitude": F.hypot(a, b)}


def moment_columns(prefix: str) -> list[str]:
    names = ["rows", "vss", "vcc", "csc", "csy", "ccy", "ms", "mc", "my"] + [f"w{w}" for w in range(_WORDS)]
    return [f"{prefix}_{k}" for k in names]
