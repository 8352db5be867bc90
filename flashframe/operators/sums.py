"""Sums that are exact whatever the order of rows and however they are divided.

* :func:`exact_sum` adds the decimal numbers of text cells;
* :func:`float_parts` and :func:`sum_float_parts` add 64-bit floats.  Each float is a whole
  number times a power of two.  Whole numbers with the same power are added exactly, on all
  tasks, and the few sums of a group are joined and rounded once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flashframe.functions.cells import is_number, parse_decimal

_LOWEST_SCALE = -1074  # every float is a multiple of 2**-1074
_FRACTION = "decimal(38,28)"


def exact_sum(df: DataFrame, keys: list[str], cell: Column, places: int = 10) -> DataFrame:
    """Per ``keys``: ``n`` numbers in ``cell`` and their ``total``, rounded once at the end.

    Whole parts and fractions are summed apart, so the total keeps every digit
    of numbers with up to 38 digits.  The total of a group is NULL if it or one of
    its numbers is too large for ``decimal(38, places)``; other cells are left out.
    """
    # As many places as the size of the number leaves room for.
    value = [parse_decimal(cell, scale) for scale in (28, 19, places)]
    whole = F.coalesce(*[F.floor(v).cast("decimal(38,0)") for v in value])
    part = F.coalesce(*[F.pmod(v, F.lit(Decimal(1))).cast(_FRACTION) for v in value])
    parts = df.where(is_number(cell)).select(*keys, whole.alias("whole"), part.alias("part"))
    kind = f"decimal(37,{places})"
    total = F.try_add(F.try_sum("whole").try_cast(kind), F.round(F.sum("part"), places).cast(kind))
    fits = F.count("whole") == F.count(F.lit(1))
    return parts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.when(fits, total).try_cast(f"decimal(38,{places})").alias("total")
    )


def _power_of_two(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent)


def float_parts(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """The double ``value`` summed per ``keys`` and power of two: ``scale``, ``whole`` and ``n`` values.

    NULL, NaN and infinite values are left out; a group that has no others keeps a row.
    Parts of several groups can be summed together.
    """
    # The size of a number may come out one too high or too low; its whole part is exact all the same.
    size = F.floor(F.log2(F.abs("value"))).cast("int")
    scale = F.when(F.col("value") == 0, 0).otherwise(F.greatest(size - 53, F.lit(_LOWEST_SCALE)))
    # Two steps, because 2**1074 is no float.
    up = F.floor(-F.col("scale") / 2)
    whole = F.col("value") * _power_of_two(up) * _power_of_two(-F.col("scale") - up)
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return (
        df.select(*keys, F.when(finite, value).alias("value"))
        .withColumn("scale", scale)
        .withColumn("whole", whole.cast("long").cast("decimal(28,0)"))
        .groupBy(*keys, "scale")
        .agg(F.sum("whole").alias("whole"), F.count("value").alias("n"))
    )


def _join_parts(parts: list) -> float | None:
    """The sum of ``whole * 2**scale``, rounded to the nearest float; NULL without parts or beyond all floats."""
    if not parts:
        return None
    total = sum(int(part["whole"]) << (part["scale"] - _LOWEST_SCALE) for part in parts)
    try:
        return total / (1 << -_LOWEST_SCALE)
    except OverflowError:
        return None


def sum_float_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the number ``n`` of values and their exact ``total``, a double rounded once."""
    # A group has one part per power of two: about 2100 at most.
    sums = parts.groupBy(*keys, "scale").agg(F.sum("whole").cast("decimal(38,0)").alias("whole"), F.sum("n").alias("n"))
    part = F.when(F.col("whole").isNotNull(), F.struct("whole", "scale"))
    joined = sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.collect_list(part).alias("parts"))
    return joined.select(*keys, "n", F.udf(_join_parts, DoubleType())("parts").alias("total"))
