"""Queries over the fail bit count fact table (and the device list).

Column and tie rules follow SQL: NULL keys form their own group, NULL values
are skipped by aggregates, Page is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flashframe.functions.cells import strip_ws
from flashframe.functions.numeric import fixed_point_text
from flashframe.operators import ordering, table, windows
from flashframe.operators.joins import combine, combine_by_position, full_join_to_dimension, lookup_join, right_join_to_dimension
from flashframe.operators.udfs import apply_column as udf_column
from flashframe.sources.tables import FACT_CELL_KEY, FACT_COLUMNS, read_table

PAGES = ("Lower", "Middle", "Upper", "Top")
RETENTION_GRID = (0, 480, 3)  # DR from 0 to 480 in steps of 3
FACT_ORDER = ("measured_at", "loaded_at", "DR", "WECyc", "Block", "WL", "String", "Page", "FBC")
_FACT_ORDER_LIST = ", ".join(FACT_ORDER)


def _facts(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "fbc_facts")


def _devices(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "devices")


# --- aggregation and reshaping -------------------------------------------

def group_mean(spark: SparkSession, d: str) -> DataFrame:
    """Mean, row count and count count per (WECyc, DR, Page)."""
    return _facts(spark, d).groupBy("WECyc", "DR", "Page").agg(
        F.avg("FBC").alias("mean_fbc"), F.count(F.lit(1)).alias("n_rows"), F.count("FBC").alias("n_fbc")
    )


GROUP_MEAN_SQL = """
SELECT WECyc, DR, Page, avg(FBC) AS mean_fbc, count(*) AS n_rows, count(FBC) AS n_fbc
FROM fbc_facts GROUP BY WECyc, DR, Page
"""


def pivot(spark: SparkSession, d: str) -> DataFrame:
    """Total FBC per (WECyc, DR), one column per page (conditional sums in one aggregate)."""
    return _facts(spark, d).groupBy("WECyc", "DR").agg(
        *[F.sum(F.when(F.col("Page") == p, F.col("FBC"))).alias(p) for p in PAGES]
    )


PIVOT_SQL = "SELECT WECyc, DR, " + ", ".join(
    f"CAST(sum(FBC) FILTER (WHERE Page = '{p}') AS BIGINT) AS {p}" for p in PAGES
) + " FROM fbc_facts GROUP BY WECyc, DR"


def dedup_keep_first(spark: SparkSession, d: str) -> DataFrame:
    """Per fact cell, the first-loaded reading (earliest loaded_at, measured_at,
    then smallest FBC with NULL last); partial aggregation merges repeats early."""
    f = _facts(spark, d)
    best = F.min(F.struct(
        F.col("loaded_at").alias("l"), F.col("measured_at").alias("m"),
        F.col("FBC").isNull().alias("n"), F.col("FBC").alias("f"),
    )).alias("w")
    kept = f.groupBy(*FACT_CELL_KEY).agg(best)
    return kept.select(
        *FACT_CELL_KEY, F.col("w.f").alias("FBC"), F.col("w.m").alias("measured_at"), F.col("w.l").alias("loaded_at")
    ).select(*FACT_COLUMNS)


DEDUP_KEEP_FIRST_SQL = """
SELECT DR, WECyc, Page, Block, WL, String, Uid, FBC, measured_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY DR, WECyc, Page, Block, WL, String, Uid
    ORDER BY loaded_at, measured_at, FBC NULLS LAST) AS rn FROM fbc_facts) WHERE rn = 1
"""


def distinct_rows(spark: SparkSession, d: str) -> DataFrame:
    """Fact rows with exact repeats dropped (one of each identical row, NULLs equal).

    The hash aggregate is keyed by every column, so a hot device's rows spread
    over all shuffle partitions, and repeats merge before the shuffle.
    """
    return _facts(spark, d).select(*FACT_COLUMNS).distinct()


DISTINCT_ROWS_SQL = f"SELECT DISTINCT {', '.join(FACT_COLUMNS)} FROM fbc_facts"


def table_arithmetic(spark: SparkSession, d: str) -> DataFrame:
    """Per (Block, WL, String, Page): sums at wear 1500 (a) and 3000 (b) side by
    side, with a + b, b - a, a * b and b / a.  Both come from one scan."""
    keys = ["Block", "WL", "String", "Page"]
    wear = F.col("WECyc")
    known = F.col("WL").isNotNull() & F.col("Page").isNotNull() & wear.isin(1500, 3000)
    sums = _facts(spark, d).where(known).groupBy(*keys).agg(
        F.sum(F.when(wear == 1500, F.col("FBC"))).alias("a"), F.sum(F.when(wear == 3000, F.col("FBC"))).alias("b")
    )
    return combine(sums, keys, "a", "b")


TABLE_ARITHMETIC_SQL = """
WITH a AS (SELECT Block, WL, String, Page, CAST(sum(FBC) AS BIGINT) AS a FROM fbc_facts
           WHERE WECyc = 1500 AND WL IS NOT NULL AND Page IS NOT NULL GROUP BY ALL),
     b AS (SELECT Block, WL, String, Page, CAST(sum(FBC) AS BIGINT) AS b FROM fbc_facts
           WHERE WECyc = 3000 AND WL IS NOT NULL AND Page IS NOT NULL GROUP BY ALL)
SELECT COALESCE(a.Block, b.Block) AS Block, COALESCE(a.WL, b.WL) AS WL, COALESCE(a.String, b.String) AS String,
  COALESCE(a.Page, b.Page) AS Page, a.a, b.b, a.a + b.b AS s, b.b - a.a AS d, a.a * b.b AS p,
  CASE WHEN a.a = 0 THEN NULL ELSE CAST(b.b AS DOUBLE) / a.a END AS q
FROM a FULL JOIN b ON a.Block = b.Block AND a.WL = b.WL AND a.String = b.String AND a.Page = b.Page
"""


def arithmetic_by_position(spark: SparkSession, d: str) -> DataFrame:
    """The readings at wear 1500 and at wear 3000, both in the order of measurement, combined
    row by row: sums, differences, products and quotients of the columns that both have."""

    def numbered(wear: int, columns: list[str]) -> DataFrame:
        rows = _facts(spark, d).where(F.col("WECyc") == wear).select("measured_at", "loaded_at", *columns)
        order = [F.asc_nulls_first(c) for c in ("measured_at", "loaded_at", *columns)]
        return ordering.number_rows(rows, order, "position").select("position", *columns)

    return combine_by_position(numbered(1500, ["FBC", "DR", "WL"]), numbered(3000, ["FBC", "DR"]))


_NUMBERED = """SELECT row_number() OVER (ORDER BY measured_at, loaded_at, FBC NULLS FIRST, DR) - 1 AS position, FBC, DR
  FROM fbc_facts WHERE WECyc = """
ARITHMETIC_BY_POSITION_SQL = f"""
WITH j AS (SELECT position, a.FBC::DOUBLE AS af, b.FBC::DOUBLE AS bf, a.DR::DOUBLE AS ad, b.DR::DOUBLE AS bd
  FROM ({_NUMBERED}1500) a FULL JOIN ({_NUMBERED}3000) b USING (position))
""" + " UNION ALL ".join(
    f"SELECT '{op}' AS op, position, af {sign} {b} AS FBC, ad {sign} {d} AS DR, NULL::DOUBLE AS WL FROM j"
    for op, sign, b, d in [
        ("add", "+", "bf", "bd"), ("sub", "-", "bf", "bd"), ("mul", "*", "bf", "bd"),
        ("div", "/", "nullif(bf, 0)", "nullif(bd, 0)"),
    ]
)


# --- joins with the device list ------------------------------------------

_JOINED = ("Uid", "DR", "WECyc", "Page", "Block", "WL", "String", "FBC", "measured_at", "lot", "product", "wafer")
_JOINED_SELECT = "f.Uid, f.DR, f.WECyc, f.Page, f.Block, f.WL, f.String, f.FBC, f.measured_at, d.lot, d.product, d.wafer"


def _device_cols(spark: SparkSession, d: str) -> DataFrame:
    # Column names are case-insensitive in Spark SQL, so the device id gets a
    # distinct name while both sides are in one plan.
    return _devices(spark, d).select(F.col("uid").alias("dev_uid"), "lot", "product", "wafer")


def join_inner(spark: SparkSession, d: str) -> DataFrame:
    """Fact rows with their device; the device list is broadcast when its size allows."""
    j = lookup_join(_facts(spark, d), _device_cols(spark, d), F.col("Uid") == F.col("dev_uid"), "inner")
    return j.select(*_JOINED)


JOIN_INNER_SQL = f"SELECT {_JOINED_SELECT} FROM fbc_facts f JOIN devices d ON d.uid = f.Uid"


def join_left(spark: SparkSession, d: str) -> DataFrame:
    """Every fact row, with its device where one exists."""
    j = lookup_join(_facts(spark, d), _device_cols(spark, d), F.col("Uid") == F.col("dev_uid"), "left")
    return j.select(*_JOINED)


JOIN_LEFT_SQL = f"SELECT {_JOINED_SELECT} FROM fbc_facts f LEFT JOIN devices d ON d.uid = f.Uid"


def join_right(spark: SparkSession, d: str) -> DataFrame:
    """Every device with each of its fact rows, or one row of NULL facts."""
    j = right_join_to_dimension(_facts(spark, d), _device_cols(spark, d), "Uid", "dev_uid")
    return j.select(F.col("dev_uid").alias("uid"), *_JOINED[1:])


JOIN_RIGHT_SQL = f"SELECT d.uid, {_JOINED_SELECT.split(', ', 1)[1]} FROM fbc_facts f RIGHT JOIN devices d ON d.uid = f.Uid"


def join_full(spark: SparkSession, d: str) -> DataFrame:
    """Facts and devices, matched on Uid, with unmatched rows of both sides.

    The device's identifier is ``device_uid``: stored tables can't have two
    columns whose names differ only in case.
    """
    j = full_join_to_dimension(_facts(spark, d), _device_cols(spark, d), "Uid", "dev_uid")
    return j.select("Uid", F.col("dev_uid").alias("device_uid"), *_JOINED[1:])


JOIN_FULL_SQL = f"SELECT f.Uid, d.uid AS device_uid, {_JOINED_SELECT.split(', ', 1)[1]} FROM fbc_facts f FULL JOIN devices d ON d.uid = f.Uid"


def fbc_lot_summary(spark: SparkSession, d: str) -> DataFrame:
    """Counts per (lot, Page), lot normalised (trimmed, upper case); no device -> NULL lot."""
    dev = _devices(spark, d).select(F.col("uid").alias("dev_uid"), F.upper(strip_ws(F.col("lot"))).alias("lot"))
    j = lookup_join(_facts(spark, d), dev, F.col("Uid") == F.col("dev_uid"), "left")
    return j.groupBy("lot", "Page").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Uid").alias("n_devices"),
        F.sum("FBC").alias("total_fbc"),
        F.max("FBC").alias("max_fbc"),
    )


FBC_LOT_SUMMARY_SQL = r"""
SELECT upper(regexp_replace(d.lot, '^\s+|\s+$', '', 'g')) AS lot, f.Page, count(*) AS n_rows,
  count(DISTINCT f.Uid) AS n_devices, CAST(sum(f.FBC) AS BIGINT) AS total_fbc, max(f.FBC) AS max_fbc
FROM fbc_facts f LEFT JOIN devices d ON d.uid = f.Uid GROUP BY 1, 2
"""


def fbc_orphan_uids(spark: SparkSession, d: str) -> DataFrame:
    """Uids in facts with no device: aggregated per Uid first, then an anti join."""
    per_uid = _facts(spark, d).groupBy("Uid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("measured_at").alias("first_measured"),
        F.max("measured_at").alias("last_measured"),
    )
    known = _devices(spark, d).select(F.col("uid").alias("Uid"))
    return per_uid.join(known, "Uid", "left_anti")


FBC_ORPHAN_UIDS_SQL = """
SELECT Uid, count(*) AS n_rows, min(measured_at) AS first_measured, max(measured_at) AS last_measured
FROM fbc_facts WHERE Uid NOT IN (SELECT uid FROM devices) GROUP BY Uid
"""


# --- reports ---------------------------------------------------------------

def fbc_top_cells(spark: SparkSession, d: str) -> DataFrame:
    """Ten highest counts per (WECyc, DR) with a fixed tie order."""
    order = [
        F.col("FBC").desc(), *[F.col(c).asc_nulls_last() for c in ("Uid", "Block", "WL", "String")],
        F.col("Page").asc_nulls_last(), F.col("measured_at").asc(),
    ]
    f = _facts(spark, d).where(F.col("FBC").isNotNull())
    top = ordering.top_n_per_group(f, ["WECyc", "DR"], order, 10)
    return top.select("WECyc", "DR", F.col("rank").cast("int"), "FBC", "Uid", "Block", "WL", "String", "Page", "measured_at")


FBC_TOP_CELLS_SQL = """
SELECT WECyc, DR, CAST(rank AS INTEGER) AS rank, FBC, Uid, Block, WL, String, Page, measured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY WECyc, DR
    ORDER BY FBC DESC, Uid NULLS LAST, Block NULLS LAST, WL NULLS LAST, String NULLS LAST, Page NULLS LAST, measured_at) AS rank
  FROM fbc_facts WHERE FBC IS NOT NULL) WHERE rank <= 10
"""


def fbc_late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Per load day: rows loaded, rows loaded more than 24 hours after measurement,
    and the largest such delay in hours."""
    f = _facts(spark, d)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("loaded_at"))
    late = delay_us > F.lit(24 * 3600 * 1_000_000)
    return f.groupBy(F.to_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, delay_us / F.lit(3600 * 1_000_000.0))).alias("max_delay_hours"),
    )


FBC_LATE_ARRIVALS_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 86400000000) AS n_late,
  max((epoch_us(loaded_at) - epoch_us(measured_at)) / 3600000000.0)
    FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 86400000000) AS max_delay_hours
FROM fbc_facts GROUP BY 1
"""


def fbc_retention_curve(spark: SparkSession, d: str) -> DataFrame:
    """Mean FBC per (WECyc, Page, DR) on the full retention grid, gaps interpolated by DR."""
    f = _facts(spark, d)
    observed = f.where(F.col("Page").isin(*PAGES)).groupBy("WECyc", "Page", "DR").agg(
        F.avg("FBC").alias("observed"), F.count("FBC").alias("n")
    )
    lo, hi, step = RETENTION_GRID
    grid = (
        f.select("WECyc").distinct()
        .withColumn("Page", F.explode(F.array(*[F.lit(p) for p in PAGES])))
        .withColumn("DR", F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long"), F.lit(step).cast("long"))))
    )
    curve = grid.join(observed, ["WECyc", "Page", "DR"], "left")
    # Running frames both ways (the next observed point over descending DR),
    # so each point is visited once per direction.
    part = Window.partitionBy("WECyc", "Page")
    back = part.orderBy(F.col("DR").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = part.orderBy(F.col("DR").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known_dr = F.when(F.col("observed").isNotNull(), F.col("DR"))
    c = curve.withColumns({
        "_d0": F.last(known_dr, ignorenulls=True).over(back),
        "_v0": F.last("observed", ignorenulls=True).over(back),
        "_d1": F.last(known_dr, ignorenulls=True).over(ahead),
        "_v1": F.last("observed", ignorenulls=True).over(ahead),
    })
    mean = (
        F.when(F.col("observed").isNotNull(), F.col("observed"))
        .when(F.col("_d0").isNull(), F.lit(None).cast("double"))
        .when(F.col("_d1").isNull(), F.col("_v0"))
        .otherwise(F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("DR") - F.col("_d0")) / (F.col("_d1") - F.col("_d0")))
    )
    return c.select("WECyc", "Page", "DR", "observed", mean.alias("mean_fbc"), F.coalesce("n", F.lit(0)).alias("n"))


FBC_RETENTION_CURVE_SQL = f"""
WITH obs AS (SELECT WECyc, Page, DR, avg(FBC) AS observed, count(FBC) AS n FROM fbc_facts
             WHERE Page IN ({", ".join(repr(p) for p in PAGES)}) GROUP BY ALL),
grid AS (SELECT w.WECyc, p.Page, CAST(r.range AS BIGINT) AS DR
         FROM (SELECT DISTINCT WECyc FROM fbc_facts) w, (SELECT unnest([{", ".join(repr(p) for p in PAGES)}]) AS Page) p,
              range({RETENTION_GRID[0]}, {RETENTION_GRID[1] + 1}, {RETENTION_GRID[2]}) r),
j AS (SELECT g.WECyc, g.Page, g.DR, o.observed, COALESCE(o.n, 0) AS n FROM grid g
      LEFT JOIN obs o ON o.WECyc = g.WECyc AND o.Page = g.Page AND o.DR = g.DR),
f AS (SELECT *,
  last_value(CASE WHEN observed IS NOT NULL THEN DR END IGNORE NULLS) OVER (PARTITION BY WECyc, Page ORDER BY DR ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d0,
  last_value(observed IGNORE NULLS) OVER (PARTITION BY WECyc, Page ORDER BY DR ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
  first_value(CASE WHEN observed IS NOT NULL THEN DR END IGNORE NULLS) OVER (PARTITION BY WECyc, Page ORDER BY DR ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS d1,
  first_value(observed IGNORE NULLS) OVER (PARTITION BY WECyc, Page ORDER BY DR ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM j)
SELECT WECyc, Page, DR, observed,
  CASE WHEN observed IS NOT NULL THEN observed WHEN d0 IS NULL THEN NULL WHEN d1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * (DR - d0) / (d1 - d0) END AS mean_fbc, n
FROM f
"""


# --- per-row expressions -------------------------------------------------

def apply_column(spark: SparkSession, d: str) -> DataFrame:
    """A caller's scalar function (x + 2) run over batches of FBC."""
    f = _facts(spark, d)
    return f.select("Uid", "measured_at", "FBC", udf_column(f, "FBC", lambda s: s + 2, "bigint").alias("fbc_applied"))


APPLY_COLUMN_SQL = "SELECT Uid, measured_at, FBC, FBC + 2 AS fbc_applied FROM fbc_facts"


def col_add_constant(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).select("Uid", "measured_at", "FBC", (F.col("FBC") + F.lit(10)).alias("fbc_plus"))


COL_ADD_CONSTANT_SQL = "SELECT Uid, measured_at, FBC, FBC + 10 AS fbc_plus FROM fbc_facts"


def select_columns(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).select(F.col("Uid").alias("device"), F.col("Page").alias("page"), F.col("FBC").alias("fbc"))


SELECT_COLUMNS_SQL = "SELECT Uid AS device, Page AS page, FBC AS fbc FROM fbc_facts"


def drop_columns(spark: SparkSession, d: str) -> DataFrame:
    return table.drop_columns(_facts(spark, d), ["measured_at", "loaded_at"])


DROP_COLUMNS_SQL = "SELECT DR, WECyc, Page, Block, WL, String, Uid, FBC FROM fbc_facts"

_ALL = ", ".join(FACT_COLUMNS)


def filter_compare(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).where(F.col("FBC") > 5000)


FILTER_COMPARE_SQL = f"SELECT {_ALL} FROM fbc_facts WHERE FBC > 5000"


def filter_all(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).where((F.col("WECyc") == 3000) & (F.col("DR") >= 240) & (F.col("Page") == "Upper"))


FILTER_ALL_SQL = f"SELECT {_ALL} FROM fbc_facts WHERE WECyc = 3000 AND DR >= 240 AND Page = 'Upper'"


def filter_null(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).where(F.col("FBC").isNull())


FILTER_NULL_SQL = f"SELECT {_ALL} FROM fbc_facts WHERE FBC IS NULL"


def drop_null_rows(spark: SparkSession, d: str) -> DataFrame:
    return table.drop_null_rows(_facts(spark, d))


DROP_NULL_ROWS_SQL = f"SELECT {_ALL} FROM fbc_facts WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FACT_COLUMNS)


def fill_null(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).withColumn("FBC", F.coalesce(F.col("FBC"), F.lit(0).cast("long")))


FILL_NULL_SQL = f"SELECT {_ALL.replace('FBC', 'COALESCE(FBC, 0) AS FBC')} FROM fbc_facts"


def case_when(spark: SparkSession, d: str) -> DataFrame:
    level = F.when(F.col("FBC") > 10, F.lit("High")).otherwise(F.lit("Low"))
    return _facts(spark, d).select("Uid", "Page", "FBC", "measured_at", level.alias("level"))


CASE_WHEN_SQL = "SELECT Uid, Page, FBC, measured_at, CASE WHEN FBC > 10 THEN 'High' ELSE 'Low' END AS level FROM fbc_facts"


def delete_where(spark: SparkSession, d: str) -> DataFrame:
    return table.delete_where(_facts(spark, d), F.col("FBC") < 20)


DELETE_WHERE_SQL = f"SELECT {_ALL} FROM fbc_facts WHERE NOT COALESCE(FBC < 20, false)"


def to_categorical(spark: SparkSession, d: str) -> DataFrame:
    value, code = table.to_categorical(F.col("Page"), PAGES)
    return _facts(spark, d).select("Uid", "Page", "FBC", value.alias("page_cat"), code.alias("page_code"))


TO_CATEGORICAL_SQL = f"""
SELECT Uid, Page, FBC, CASE WHEN Page IN ({", ".join(repr(p) for p in PAGES)}) THEN Page END AS page_cat,
  CAST(COALESCE(list_position([{", ".join(repr(p) for p in PAGES)}], Page), 0) - 1 AS INTEGER) AS page_code
FROM fbc_facts
"""


def date_year(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).select("Uid", "measured_at", F.year("measured_at").alias("year"))


DATE_YEAR_SQL = "SELECT Uid, measured_at, CAST(year(measured_at) AS INTEGER) AS year FROM fbc_facts"


def date_month(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).select("Uid", "measured_at", F.month("measured_at").alias("month"))


DATE_MONTH_SQL = "SELECT Uid, measured_at, CAST(month(measured_at) AS INTEGER) AS month FROM fbc_facts"


def date_day(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).select("Uid", "measured_at", F.dayofmonth("measured_at").alias("day"))


DATE_DAY_SQL = "SELECT Uid, measured_at, CAST(day(measured_at) AS INTEGER) AS day FROM fbc_facts"

ROUND_DIVISOR = 39370  # the divisor of the rounding example: 12345.12345 / 39370


def round_format(spark: SparkSession, d: str) -> DataFrame:
    """FBC / 39370 rounded half-even at 6 places and written with 6 decimals."""
    ratio = F.bround(F.col("FBC") / F.lit(float(ROUND_DIVISOR)), 6)
    f = _facts(spark, d).where(F.col("FBC").isNotNull())
    return f.select("Uid", "FBC", ratio.alias("ratio")).withColumn("ratio_text", fixed_point_text(F.col("ratio"), 6))


ROUND_FORMAT_SQL = f"""
SELECT Uid, FBC, round_even(FBC / {ROUND_DIVISOR}.0, 6) AS ratio, printf('%.6f', round_even(FBC / {ROUND_DIVISOR}.0, 6)) AS ratio_text
FROM fbc_facts WHERE FBC IS NOT NULL
"""


# --- order and windows ---------------------------------------------------

def cumulative_sum(spark: SparkSession, d: str) -> DataFrame:
    """Running FBC total per Uid over measured_at (ties share a total), in bounded position buckets."""
    f = _facts(spark, d).select("Uid", "measured_at", "Block", "WL", "String", "Page", "FBC")
    return windows.running_total(f, ["Uid"], "measured_at", "FBC", "running_fbc").select(
        "Uid", "measured_at", "Block", "WL", "String", "Page", "FBC", "running_fbc"
    )


CUMULATIVE_SUM_SQL = """
SELECT Uid, measured_at, Block, WL, String, Page, FBC,
  CAST(sum(FBC) OVER (PARTITION BY Uid ORDER BY measured_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_fbc
FROM fbc_facts
"""

_MA_COLS = ("Uid", "measured_at", "loaded_at", "DR", "WECyc", "Block", "WL", "String", "Page", "FBC")


def moving_average(spark: SparkSession, d: str) -> DataFrame:
    """Mean of FBC over each row and the two before it in fact order, per Uid."""
    f = _facts(spark, d).select(*_MA_COLS)
    return windows.trailing_mean(f, ["Uid"], ordering.order_spec(FACT_ORDER), "FBC", 3, "avg_fbc")


MOVING_AVERAGE_SQL = f"""
SELECT {", ".join(_MA_COLS)}, avg(FBC) OVER (PARTITION BY Uid ORDER BY {_FACT_ORDER_LIST}
  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_fbc FROM fbc_facts
"""


def interpolate_linear(spark: SparkSession, d: str) -> DataFrame:
    """Missing FBC filled linearly by row position in fact order, per Uid."""
    f = _facts(spark, d).select(*_MA_COLS)
    return windows.interpolate_by_position(f, ["Uid"], ordering.order_spec(FACT_ORDER), "FBC", "fbc_filled")


INTERPOLATE_LINEAR_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY Uid ORDER BY {_FACT_ORDER_LIST}) AS p FROM fbc_facts),
w AS (SELECT *,
  last_value(CASE WHEN FBC IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY Uid ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
  last_value(FBC IGNORE NULLS) OVER (PARTITION BY Uid ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
  first_value(CASE WHEN FBC IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY Uid ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1,
  first_value(FBC IGNORE NULLS) OVER (PARTITION BY Uid ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM p)
SELECT {", ".join(_MA_COLS)},
  CASE WHEN FBC IS NOT NULL THEN CAST(FBC AS DOUBLE) WHEN p0 IS NULL THEN NULL WHEN p1 IS NULL THEN CAST(v0 AS DOUBLE)
       ELSE v0 + (v1 - v0) * CAST(p - p0 AS DOUBLE) / (p1 - p0) END AS fbc_filled
FROM w
"""


def percent_of_total(spark: SparkSession, d: str) -> DataFrame:
    """Each Uid's share of all fail bits; the grand total is a scalar subquery."""
    f = _facts(spark, d)
    grand = f.select(F.sum("FBC")).scalar()
    per_uid = f.groupBy("Uid").agg(F.sum("FBC").alias("total_fbc"))
    pct = F.try_divide(F.col("total_fbc").cast("double") * 100.0, F.nullif(grand.cast("double"), F.lit(0.0)))
    return per_uid.select("Uid", "total_fbc", pct.alias("pct"))


PERCENT_OF_TOTAL_SQL = """
SELECT Uid, CAST(sum(FBC) AS BIGINT) AS total_fbc,
  100.0 * sum(FBC) / NULLIF((SELECT sum(FBC) FROM fbc_facts), 0) AS pct
FROM fbc_facts GROUP BY Uid
"""

_INDEX_ORDER = ("measured_at", "loaded_at", "Uid", "DR", "WECyc", "Block", "WL", "String", "Page", "FBC")


def reset_index(spark: SparkSession, d: str) -> DataFrame:
    """Rows numbered 0..n-1 in a fixed order, without a single-task window."""
    f = _facts(spark, d)
    numbered = ordering.number_rows(f, ordering.order_spec(_INDEX_ORDER), "row_index")
    return numbered.select("row_index", "Uid", "DR", "WECyc", "Page", "Block", "WL", "String", "FBC", "measured_at", "loaded_at")


RESET_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(_INDEX_ORDER)}) - 1 AS row_index,
  Uid, DR, WECyc, Page, Block, WL, String, FBC, measured_at, loaded_at FROM fbc_facts
"""

_SORT_TIES = ("measured_at", "loaded_at", "Uid", "DR", "WECyc", "Block", "WL", "String", "Page")


def sort_rows(spark: SparkSession, d: str) -> DataFrame:
    """All rows by FBC descending (NULL last) with a full tie order, and their position."""
    f = _facts(spark, d).select("FBC", *_SORT_TIES)
    order = ordering.order_spec(("FBC",) + _SORT_TIES, descending=("FBC",))
    return ordering.number_rows(f, order, "pos").select("pos", "FBC", *_SORT_TIES)


SORT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY FBC DESC NULLS LAST, {", ".join(_SORT_TIES)}) - 1 AS pos,
  FBC, {", ".join(_SORT_TIES)} FROM fbc_facts
"""


def row_with_max(spark: SparkSession, d: str) -> DataFrame:
    """The row with the largest FBC (a top-1: each task keeps one row)."""
    f = _facts(spark, d).where(F.col("FBC").isNotNull())
    order = ordering.order_spec(("FBC",) + _SORT_TIES, descending=("FBC",))
    return f.orderBy(*order).limit(1)


ROW_WITH_MAX_SQL = f"SELECT {_ALL} FROM fbc_facts WHERE FBC IS NOT NULL ORDER BY FBC DESC, {', '.join(_SORT_TIES)} LIMIT 1"


def row_with_min(spark: SparkSession, d: str) -> DataFrame:
    """The row with the smallest non-NULL FBC."""
    f = _facts(spark, d).where(F.col("FBC").isNotNull())
    return f.orderBy(*ordering.order_spec(("FBC",) + _SORT_TIES)).limit(1)


ROW_WITH_MIN_SQL = f"SELECT {_ALL} FROM fbc_facts WHERE FBC IS NOT NULL ORDER BY FBC, {', '.join(_SORT_TIES)} LIMIT 1"

_HEAD_ORDER = ("loaded_at", "measured_at", "Uid", "DR", "WECyc", "Block", "WL", "String", "Page", "FBC")


def head_rows(spark: SparkSession, d: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows to be loaded, with their position."""
    head = ordering.first_rows(_facts(spark, d), ordering.order_spec(_HEAD_ORDER), n)
    return head.select("pos", *FACT_COLUMNS)


HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(_HEAD_ORDER)}) - 1 AS INTEGER) AS pos, {_ALL}
FROM (SELECT * FROM fbc_facts ORDER BY {", ".join(_HEAD_ORDER)} LIMIT 5)
"""
