"""Numeric expressions with explicit rules for zero divisors and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """True division as a double; NULL when either side is NULL or ``b`` is 0.

    Never infinite or NaN, and never fails under ANSI mode.
    """
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def floor_div(column: str, n: int) -> Column:
    """Floor division of a named integer column by a positive constant.

    ``floor_div(-7, 4) == -2``.  The remainder is removed first, so the integer
    division that follows is exact (``div`` alone truncates toward zero).
    """
    if n <= 0:
        raise ValueError("divisor must be positive")
    return F.expr(f"(`{column}` - pmod(`{column}`, {n})) div {n}")


def floor_mod(column: str, n: int) -> Column:
    """Modulo of a named integer column with a result in ``0..n-1``."""
    if n <= 0:
        raise ValueError("divisor must be positive")
    return F.pmod(F.col(column), F.lit(n))


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals of the value's shortest decimal form."""
    return F.bround(c, places)


def fixed_point_text(c: Column, places: int) -> Column:
    """Render with exactly ``places`` digits after the point, no exponent."""
    return F.format_string(f"%.{places}f", c)
