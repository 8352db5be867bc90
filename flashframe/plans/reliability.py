"""Reliability reports over the fact table: tails of fail bit counts and repeated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flashframe.functions.cells import strip_ws
from flashframe.sources.tables import FACT_COLUMNS, read_table

PAGES = ("Lower", "Middle", "Upper", "Top")
# Shares of a group's counts that lie at or below the reported value.
TAILS = {"p50": 500, "p99": 990, "p999": 999}  # in thousandths


def usual_page(name: str = "Page") -> F.Column:
    """Page in its usual spelling; anything else is NULL."""
    page = F.initcap(strip_ws(F.col(name)))
    return F.when(page.isin(*PAGES), page)


def fbc_tail_report(spark: SparkSession, d: str) -> DataFrame:
    """Median, 99 % and 99.9 % points and maximum of FBC per page and condition, per
    condition, per wear level and for the whole table (``scope``).

    Facts are first counted per distinct FBC, so the exact percentiles work on a table
    whose size depends on the values and not on the rows.
    """
    counts = (
        read_table(spark, d, "fbc_facts")
        .groupBy("WECyc", "DR", usual_page().alias("Page"), "FBC")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = ["scope", "WECyc", "DR", "Page"]
    none = F.lit(None)

    def scope(name: str, wear: F.Column, retention: F.Column, page: F.Column) -> F.Column:
        return F.struct(
            F.lit(name).alias("scope"),
            wear.cast("long").alias("WECyc"),
            retention.cast("long").alias("DR"),
            page.cast("string").alias("Page"),
        )

    wear, retention = F.col("WECyc"), F.col("DR")
    scopes = F.inline(
        F.array(
            scope("page", wear, retention, F.col("Page")),
            scope("condition", wear, retention, none),
            scope("wear", wear, none, none),
            scope("all", none, none, none),
        )
    )
    scoped = counts.select(scopes, "FBC", "n").groupBy(*keys, "FBC").agg(F.sum("n").alias("n"))
    known = F.when(F.col("FBC").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy(*keys)
    upto = group.orderBy(F.col("FBC").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = scoped.withColumns({"upto": F.sum(known).over(upto), "total": F.sum(known).over(group)})
    tails = [
        F.min(F.when(F.col("upto") * 1000 >= F.col("total") * share, F.col("FBC"))).alias(name)
        for name, share in TAILS.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.sum(known).alias("n_fbc"), *tails, F.max("FBC").alias("max_fbc")
    )


_PAGE_SQL = (
    "CASE lower(regexp_replace(Page, '^\\s+|\\s+$', '', 'g')) "
    + " ".join(f"WHEN '{p.lower()}' THEN '{p}'" for p in PAGES)
    + " END"
)

FBC_TAIL_REPORT_SQL = f"""
WITH f AS (SELECT WECyc, DR, {_PAGE_SQL} AS Page, FBC FROM fbc_facts),
s AS (SELECT 'page' AS scope, WECyc, DR, Page, FBC FROM f
  UNION ALL SELECT 'condition', WECyc, DR, NULL, FBC FROM f
  UNION ALL SELECT 'wear', WECyc, NULL, NULL, FBC FROM f
  UNION ALL SELECT 'all', NULL, NULL, NULL, FBC FROM f)
SELECT scope, WECyc, DR, Page, count(*) AS n_rows, count(FBC) AS n_fbc,
  {", ".join(f"quantile_disc(FBC, {share / 1000}) AS {name}" for name, share in TAILS.items())}, max(FBC) AS max_fbc
FROM s GROUP BY ALL
"""


def fbc_read_repeatability(spark: SparkSession, d: str) -> DataFrame:
    """How far a cell's count moves from one reading to the next, per wear condition and page."""
    cell = ["DR", "WECyc", "Page", "Block", "WL", "String", "Uid"]
    readings = (
        read_table(spark, d, "fbc_facts")
        .select(*FACT_COLUMNS)
        .withColumn("Page", usual_page())
        .where(F.col("Page").isNotNull() & F.col("WL").isNotNull() & F.col("FBC").isNotNull())
        .distinct()
    )
    before = F.lag("FBC").over(Window.partitionBy(*cell).orderBy("measured_at", "loaded_at", "FBC"))
    changes = readings.withColumn("before", before).withColumn("change", F.col("FBC") - F.col("before"))
    return changes.groupBy("WECyc", "Page").agg(
        F.count_if(F.col("before").isNull()).alias("n_cells"),
        F.count("before").alias("n_rereads"),
        F.avg("change").alias("mean_change"),
        F.avg(F.abs("change")).alias("mean_abs_change"),
        F.max(F.abs("change")).alias("max_abs_change"),
    )


FBC_READ_REPEATABILITY_SQL = f"""
WITH r AS (SELECT DISTINCT * REPLACE ({_PAGE_SQL} AS Page) FROM fbc_facts),
c AS (SELECT WECyc, Page, FBC - lag(FBC) OVER (PARTITION BY DR, WECyc, Page, Block, WL, String, Uid
        ORDER BY measured_at, loaded_at, FBC) AS change
      FROM r WHERE Page IS NOT NULL AND WL IS NOT NULL AND FBC IS NOT NULL)
SELECT WECyc, Page, count(*) - count(change) AS n_cells, count(change) AS n_rereads, avg(change) AS mean_change,
  avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM c GROUP BY WECyc, Page
"""
