"""String column helpers for positional text formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that the JVM's String.trim removes: U+0000 through U+0020.
JVM_BLANKS = "".join(chr(c) for c in range(0x21))

# An optional sign and decimal digits.
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"
# A decimal number with an optional fraction and exponent.
NUMBER_PATTERN = "\\A[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def jvm_trim(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends (tabs, CR and NUL included)."""
    return F.trim(col, F.lit(JVM_BLANKS))


def drop_trailing_cr(col: Column) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def split_fields(col: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty trailing
    fields. A plain character that is not a regex metacharacter takes the
    JVM's fast non-regex split."""
    pattern = sep if sep not in ".$|()[{^?*+\\" else "\\" + sep
    return F.split(col, pattern, -1)


def field(fields: Column, i: int, trim: str | None = None) -> Column:
    """Zero-based field ``i`` of a split array; null past the end.

    ``trim`` is ``"space"`` for SQL trim (spaces only), ``"jvm"`` for the
    JVM rule, or ``None`` to keep the field as it is.
    """
    value = F.get(fields, i)
    if trim == "space":
        return F.trim(value)
    if trim == "jvm":
        return jvm_trim(value)
    return value


def with_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that later filters and projections use many times.

    The values are produced by a one-row generator, so the optimizer cannot
    copy their expressions into pushed-down filters: each is evaluated once
    per row however often it is referenced.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def is_integer(col: Column) -> Column:
    """True when the text is a whole number that fits a 32-bit int."""
    return F.coalesce(col.rlike(INTEGER_PATTERN) & col.try_cast("int").isNotNull(), F.lit(False))


def is_number(col: Column) -> Column:
    """True when the text is a plain decimal number."""
    return F.coalesce(col.rlike(NUMBER_PATTERN), F.lit(False))


def number_or(col: Column, default: float | None) -> Column:
    """The text as a double, or ``default`` when it is not a number."""
    parsed = F.when(is_number(col), col.try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def drop_ends(col: Column, left: int, right: int) -> Column:
    """Drop ``left`` characters at the start and ``right`` at the end."""
    return col.substr(F.lit(left + 1), F.greatest(F.length(col) - left - right, F.lit(0)))
