"""Joins with explicit NULL rules.

Whether a lookup table is broadcast is Spark's choice, by its size in bytes;
adaptive execution splits the skewed partitions of a shuffle join.

Outer joins against a large fact table are decomposed so that the fact side
is never the build side of a shuffle join whose skewed partitions AQE cannot
split (right and full outer joins): the matched rows come from an inner or
left join, and the unmatched rows of the small side from an anti join against
the distinct keys of the fact side (partially aggregated before the shuffle).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashframe.functions.numeric import safe_divide


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a large table to a lookup table.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``: the join
    types for which the right (small) side can be the broadcast build side.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"lookup_join does not support how={how!r}")
    return big.join(small, on, how)


def right_join_to_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dim_key: str,
) -> DataFrame:
    """Every dimension row with each matching fact row, or one row of NULL facts.

    Equal to ``facts RIGHT JOIN dimension ON fact_key = dim_key`` with NULL
    keys never matching.  Matched rows come from a join that can broadcast the
    dimension; unmatched dimension rows from an anti join with the distinct
    fact keys.
    """
    matched = facts.join(dimension, F.col(fact_key) == F.col(dim_key), "inner")
    fact_keys = facts.select(F.col(fact_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    unmatched = dimension.join(fact_keys, F.col(dim_key) == F.col("__k"), "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def full_join_to_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dim_key: str,
) -> DataFrame:
    """``facts FULL OUTER JOIN dimension ON fact_key = dim_key`` (NULL keys never match).

    The left join keeps every fact row (the dimension may be broadcast); the
    dimension rows without facts are added by an anti join.
    """
    left = facts.join(dimension, F.col(fact_key) == F.col(dim_key), "left")
    fact_keys = facts.select(F.col(fact_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    unmatched = dimension.join(fact_keys, F.col(dim_key) == F.col("__k"), "left_anti")
    return left.unionByName(unmatched, allowMissingColumns=True)


def combine(df: DataFrame, keys: Sequence[str], a: str, b: str) -> DataFrame:
    """``keys``, ``a`` and ``b`` with ``s = a + b``, ``d = b - a``, ``p = a * b`` and
    ``q = b / a`` (a double, NULL for a zero divisor); any NULL operand gives NULL."""
    return df.select(
        *keys,
        a,
        b,
        (F.col(a) + F.col(b)).alias("s"),
        (F.col(b) - F.col(a)).alias("d"),
        (F.col(a) * F.col(b)).alias("p"),
        safe_divide(F.col(b), F.col(a)).alias("q"),
    )


def combine_by_position(a: DataFrame, b: DataFrame, position: str = "position") -> DataFrame:
    """Arithmetic between two tables, row by row and column by column.

    Rows belong together by ``position``, which no table may repeat, and columns by name.
    One row per position of either table and ``op``: ``add`` (a + b), ``sub`` (a - b), ``mul``
    (a * b) and ``div`` (a / b).  Results are doubles.  A value that either table lacks makes
    the result NULL, and so does a zero divisor.
    """
    names = [c for c in dict.fromkeys([*a.columns, *b.columns]) if c != position]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.col(c).cast("double").alias(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in names]
        return df.select(position, F.struct(*values).alias(name))

    def row(op: str, combine: Callable[[Column, Column], Column]) -> Column:
        values = [combine(F.col("a")[c], F.col("b")[c]).alias(c) for c in names]
        return F.struct(F.lit(op).alias("op"), F.col(position), *values)

    rows = [
        row("add", lambda x, y: x + y),
        row("sub", lambda x, y: x - y),
        row("mul", lambda x, y: x * y),
        row("div", safe_divide),
    ]
    return side(a, "a").join(side(b, "b"), position, "full").select(F.inline(F.array(*rows)))


def join_in_force(rows: DataFrame, versions: DataFrame, keys: Mapping[str, str], at: str, since: str) -> DataFrame:
    """Every row with the version that was in force at its time, or with NULLs if there was none.

    A version holds from ``since`` until the next one of its key; no key may have two from the
    same time.  ``keys`` maps columns of ``rows`` to those of ``versions``, which are dropped.
    Ends are worked out first, so a row meets one version at most and nothing is ranked per row.
    """
    until = F.lead(since).over(Window.partitionBy(*keys.values()).orderBy(since))
    spans = versions.withColumn("_until", until)
    same = [F.col(a) == F.col(b) for a, b in keys.items()]
    holds = (F.col(since) <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return rows.join(spans, [*same, holds], "left").drop("_until", *keys.values())
