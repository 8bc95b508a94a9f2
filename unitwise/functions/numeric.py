"""Arithmetic helpers with explicit null semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_sum(x: str | Column, when: Column | None = None) -> Column:
    """Sum that is null when any counted value is null (Spark's sum skips nulls).

    With ``when``, only rows meeting the condition count; no such row gives null.
    """
    v = _col(x)
    if when is None:
        return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))
    cond = F.coalesce(when, F.lit(False))
    n_rows = F.count(F.when(cond, F.lit(1)))
    n_vals = F.count(F.when(cond, v))
    return F.when((n_rows > 0) & (n_rows == n_vals), F.sum(F.when(cond, v)))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Division that gives null for a zero or null divisor."""
    return F.try_divide(_col(a), _col(b))


# Digits kept before rounding: sums and means of short decimals carry binary noise in the last
# bits (3.925 may be stored as 3.9250000000000003), which would otherwise decide the tie.
NOISE_DIGITS = 9


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to the even digit, judging ties on the value's first nine decimals."""
    return F.bround(F.bround(_col(x), NOISE_DIGITS), digits)
