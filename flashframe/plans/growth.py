"""How fail bit counts grow with wear, retention and word line."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.plans.reliability import usual_page
from flashframe.sources.tables import read_table

FEATURES = ("WECyc", "DR", "WL")


def _least_squares(products):
    """Least-squares fit from the exact sums of products of (1, features, target).

    Clearing the feature columns leaves the coefficients in the last column and the sum of
    squared errors in the corner.  A zero pivot means that the rows don't determine the fit.
    """
    m = [[Fraction(int(x)) for x in row] for row in products]
    last = len(m) - 1
    n = m[0][0]
    spread = m[last][last] - m[0][last] ** 2 / n
    for i in range(last):
        if m[i][i] == 0:
            return None
        m[i] = [x / m[i][i] for x in m[i]]
        for j in range(len(m)):
            if j != i:
                m[j] = [x - m[j][i] * y for x, y in zip(m[j], m[i])]
    errors = m[last][last]
    r2 = float(1 - errors / spread) if spread else None
    return [float(m[i][last]) for i in range(last)], math.sqrt(errors / n), r2


def fbc_growth_model(spark: SparkSession, d: str) -> DataFrame:
    """Per page, the line FBC = intercept + b_wecyc * WECyc + b_dr * DR + b_wl * WL with the least squared error.

    The facts are summed per condition and word line first, which leaves few rows at any
    size; their products are summed as whole numbers, so the fit has no rounding errors and
    doesn't depend on the partitions.  One row per page reaches the solver.
    """
    fbc = F.col("FBC").cast("decimal(19,0)")
    cells = (
        read_table(spark, d, "fbc_facts")
        .withColumn("Page", usual_page())
        .where(F.col("Page").isNotNull() & F.col("WL").isNotNull() & F.col("FBC").isNotNull())
        .groupBy("Page", *FEATURES)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(fbc).alias("total"), F.sum(fbc * fbc).alias("squares"))
    )

    def whole(c: F.Column) -> F.Column:
        return c.cast("decimal(38,0)")

    terms = [F.lit(1), *[F.col(c) for c in FEATURES]]
    rows = [[whole(F.sum(whole(F.col("n")) * a * b)) for b in terms] + [whole(F.sum(F.col("total") * a))] for a in terms]
    rows.append([row[-1] for row in rows] + [whole(F.sum("squares"))])
    products = F.array(*[F.array(*row) for row in rows])
    fits = cells.groupBy("Page").agg(F.sum("n").alias("n"), products.alias("products"))
    solve = F.udf(_least_squares, "coefficients array<double>, rmse double, r2 double")
    fit = fits.select("Page", "n", solve("products").alias("fit"))
    names = ("intercept", "b_wecyc", "b_dr", "b_wl")
    return fit.select(
        "Page", "n", *[F.col("fit.coefficients")[i].alias(c) for i, c in enumerate(names)], "fit.rmse", "fit.r2"
    )
