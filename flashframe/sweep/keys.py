"""Exact ordering keys packed into one decimal, so selections stay hash aggregates.

``min_by(value, key)`` picks the value at the smallest key.  A struct key
would force a sort-based aggregate; two parts packed into a
``decimal(38,0)`` keep the aggregate hash-based (decimal buffers are
mutable in Spark's aggregation map) and make the choice unique, so a task
retried after an executor loss picks the same row.

The major part is shifted to lie around zero and multiplied by 2**64, which
exceeds the range of the minor part, so the packed order is the lexicographic
order of the parts.  A minor part may be any 64-bit value, and so may a major
part that is ordered by magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF = 2**62


def _integer(v: int) -> Column:
    return F.expr(f"CAST({v} AS DECIMAL(20,0))")


def pack2(
    major: Column,
    minor: Column,
    major_abs: bool = False,
    major_nulls_last: bool = False,
) -> Column:
    """A key ordering by ``major`` (or ``|major|``) then ``minor``.

    NULL when ``minor`` is NULL, or ``major`` is NULL and ``major_nulls_last``
    is false; ``min_by`` skips rows whose key is NULL.  A signed ``major``
    beyond 2**62 in magnitude ranks as 2**62.
    """
    rank = major.cast("decimal(20,0)")
    if major_abs:
        rank = F.abs(rank) - _integer(_HALF)
    else:
        rank = F.when(rank.isNotNull(), F.greatest(_integer(-_HALF), F.least(_integer(_HALF), rank)))
    if major_nulls_last:
        rank = F.coalesce(rank, _integer(_HALF + 1))
    return (rank.cast("decimal(38,0)") * _integer(2**64) + minor.cast("decimal(20,0)")).cast("decimal(38,0)")
