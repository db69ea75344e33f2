"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds and hashes are unsigned 32-bit values held in a long.
TWO_POW_32 = 4294967296


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """True division that gives NULL when the divisor is zero or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def round_half_away(x: str | Column, places: int = 0) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does (not banker's rounding)."""
    return F.round(col(x), places)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to the date of ``end``; negative when ``start`` is later."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("long")


def ratio_round_half_away(numerator: str | Column, denominator: str | Column, scale: int, places: int) -> Column:
    """``round(numerator * scale / denominator, places)`` computed exactly on integers.

    Rounding applies to the exact rational value, half away from zero, so no
    binary approximation of the ratio can move a tie. NULL when the
    denominator is zero or NULL.
    """
    factor = scale * (10 ** places)
    num = col(numerator).cast("long") * F.lit(factor)
    den = col(denominator).cast("long")
    magnitude = F.floor((F.abs(num) * 2 + den) / (den * 2)).cast("long")
    rounded = F.signum(num).cast("long") * magnitude
    return F.when(den != 0, rounded.cast("double") / F.lit(10 ** places))


def seeded_hash32(seed: int, key: str | Column) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit integer."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone setting."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def day_start(ts: str | Column) -> Column:
    """Start of the half-open day window [d, d+1) holding ``ts``, as timestamp_ntz."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


