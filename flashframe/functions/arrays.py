"""Element-wise arithmetic on array columns with explicit NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flashframe.functions.numeric import safe_divide


def _check_sizes(a: Column, b: Column, result: Column) -> Column:
    # zip_with pads the shorter array with NULL; refuse unequal sizes instead.
    return F.when(F.size(a) == F.size(b), result).otherwise(
        F.raise_error(F.lit("array sizes differ"))
    )


def elementwise(a: Column, b: Column, op: str) -> Column:
    """``a op b`` per element for ``op`` in ``+ - * /``.

    An element is NULL when either operand is; ``/`` is true division giving
    doubles, NULL for a zero divisor.  Arrays of different sizes raise.
    """
    if op == "+":
        res = F.zip_with(a, b, lambda x, y: x + y)
    elif op == "-":
        res = F.zip_with(a, b, lambda x, y: x - y)
    elif op == "*":
        res = F.zip_with(a, b, lambda x, y: x * y)
    elif op == "/":
        res = F.zip_with(a, b, lambda x, y: safe_divide(x, y))
    else:
        raise ValueError(f"unknown operator {op!r}")
    return _check_sizes(a, b, res)


def repeat_concat(head: Column, value: Column, n: int) -> Column:
    """``head`` followed by ``n`` copies of ``value``."""
    return F.concat(head, F.array_repeat(value, n))
