"""Half-up rounding that is exact where the inputs allow it.

Floating-point ``round`` can land on the wrong side of a tie (23/40 = 0.575
is stored as 0.57499...).  Shares and money are therefore rounded in integer
arithmetic wherever the value is a ratio of integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def half_up_ratio(numerator: Column | str, denominator: Column | str, digits: int = 2,
                  scale: int = 1) -> Column:
    """round_half_up(scale * n / d, digits) for non-negative integer n and positive d.

    Computed as floor((2 * 10^digits * scale * n + d) / (2 d)) / 10^digits in
    64-bit integers; NULL when d is 0 or either side is NULL.
    """
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    unit = 10 ** digits
    return (_floor_div(n * (2 * unit * scale) + d, d * 2) / F.lit(float(unit))).cast("double")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for 64-bit integers with b > 0 (NULL otherwise)."""
    return F.when(b > 0, ((a - F.pmod(a, b)) / b).cast("long"))


def half_up_integer_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """round_half_up(n / d) to a whole number, exactly, for integers n and d > 0."""
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    return _floor_div(n * 2 + d, d * 2)


def round_half_up(x: Column | str, digits: int = 2) -> Column:
    """Half-up rounding of a double via its shortest decimal form (Spark's ``round``)."""
    return F.round(_c(x), digits)


def hundredths(x: Column | str) -> Column:
    """A value already rounded to 2 decimals, as an exact integer count of hundredths."""
    return F.round(_c(x) * 100).cast("long")
