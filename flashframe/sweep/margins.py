"""Read margins: how far a page's read offsets can move before its fail bits double."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flashframe.sweep.layout import Layout


def read_window(lines: DataFrame, layout: Layout) -> DataFrame:
    """One row per file, ``Unit`` and ``Page`` with a known count.

    A page's count at a ``shiftIndex`` adds up its levels over all lines there and is unknown
    if a level has none.  ``best_fbc`` is the smallest count and ``best_index`` its index; ties go
    to the index nearest zero, then to the lower one.  ``first_index`` to ``last_index`` is the
    longest run of neighbouring indexes around it with at most twice ``best_fbc``.  Lines with a
    NULL unit or index are left out.
    """
    sums = (
        lines.where("Unit is not null and shiftIndex is not null")
        .groupBy("file_id", "Unit", F.col("shiftIndex").alias("i"))
        .agg(*[F.sum(layout.fbc(x)).alias(x) for x in layout.levels])
    )
    pages = [
        F.struct(F.lit(page).alias("Page"), reduce(add, [F.col(x) for x in levels]).alias("count"))
        for page, levels in layout.pages
        if levels
    ]
    # All that follows works within a unit's page and needs one shuffle.
    page = Window.partitionBy("file_id", "Unit", "Page")
    best = F.min(F.struct("count", F.abs("i").alias("far"), "i")).over(page)
    within = (F.col("i") == F.col("best.i")) | (F.col("count") <= 2 * F.col("best.count"))
    runs = (
        sums.select("file_id", "Unit", "i", F.inline(F.array(*pages)))
        .where("count is not null")
        .withColumn("best", best)
        .where(within)
        .withColumn("run", F.col("i") - F.row_number().over(page.orderBy("i")))
    )
    return (
        runs.groupBy("file_id", "Unit", "Page", "best", "run")
        .agg(F.min("i").alias("first_index"), F.max("i").alias("last_index"))
        .where("best.i between first_index and last_index")
        .select("file_id", "Unit", "Page", F.col("best.i").alias("best_index"), F.col("best.count").alias("best_fbc"), "first_index", "last_index")
    )
