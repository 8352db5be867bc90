"""Queries over raw sweep lines (tlc_rows, qlc_rows): column arithmetic,
reshaping, per-unit positions and callers' Python functions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.arrays import elementwise, repeat_concat
from flashframe.functions.numeric import floor_div, floor_mod, safe_divide
from flashframe.operators import ordering, table, windows
from flashframe.operators.udfs import apply_group as udf_group
from flashframe.operators.udfs import apply_row as udf_row
from flashframe.sources.tables import read_table
from flashframe.sweep.layout import QLC, TLC
from flashframe.sweep.job import merge_segments
from flashframe.sweep.variants import relabel_in_set as relabel
from flashframe.sweep.variants import segment_page

IDS = ("file_id", "Unit", "seg", "shiftIndex")
_IDS_LIST = ", ".join(IDS)


def _tlc(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "tlc_rows")


def unpivot(spark: SparkSession, d: str) -> DataFrame:
    """One row per line and level (level, shift, fbc); rows with both NULL dropped."""
    pairs = F.array(*[
        F.struct(F.lit(x).alias("level"), F.col(TLC.shift(x)).alias("shift"), F.col(TLC.fbc(x)).alias("fbc"))
        for x in TLC.levels
    ])
    long = _tlc(spark, d).select(*IDS, F.inline(pairs))
    return long.where(F.col("shift").isNotNull() | F.col("fbc").isNotNull())


UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT {_IDS_LIST}, '{x}' AS level, shift{x} AS shift, fbc{x} AS fbc FROM tlc_rows "
    f"WHERE shift{x} IS NOT NULL OR fbc{x} IS NOT NULL"
    for x in TLC.levels
)


def col_add(spark: SparkSession, d: str) -> DataFrame:
    return _tlc(spark, d).select(*IDS, (F.col("fbcA") + F.col("fbcC")).alias("sum_ac"))


COL_ADD_SQL = f"SELECT {_IDS_LIST}, fbcA + fbcC AS sum_ac FROM tlc_rows"


def col_subtract(spark: SparkSession, d: str) -> DataFrame:
    return _tlc(spark, d).select(*IDS, (F.col("fbcB") - F.col("fbcE")).alias("diff_be"))


COL_SUBTRACT_SQL = f"SELECT {_IDS_LIST}, fbcB - fbcE AS diff_be FROM tlc_rows"


def col_multiply(spark: SparkSession, d: str) -> DataFrame:
    return _tlc(spark, d).select(*IDS, (F.col("shiftA") * F.col("fbcA")).cast("long").alias("prod_a"))


COL_MULTIPLY_SQL = f"SELECT {_IDS_LIST}, shiftA * fbcA AS prod_a FROM tlc_rows"


def col_divide(spark: SparkSession, d: str) -> DataFrame:
    """True division; a zero or NULL divisor gives NULL, never infinity."""
    return _tlc(spark, d).select(*IDS, safe_divide(F.col("fbcA"), F.col("fbcB")).alias("ratio_ab"))


COL_DIVIDE_SQL = f"SELECT {_IDS_LIST}, CAST(fbcA AS DOUBLE) / NULLIF(fbcB, 0) AS ratio_ab FROM tlc_rows"


def col_abs(spark: SparkSession, d: str) -> DataFrame:
    return _tlc(spark, d).select(*IDS, *[F.abs(F.col(TLC.shift(x))).alias(f"abs_shift{x}") for x in TLC.levels])


COL_ABS_SQL = f"SELECT {_IDS_LIST}, " + ", ".join(f"abs(shift{x}) AS abs_shift{x}" for x in TLC.levels) + " FROM tlc_rows"


def floor_div_mod(spark: SparkSession, d: str) -> DataFrame:
    """Floor quotient and non-negative remainder of shiftA by 4."""
    return _tlc(spark, d).select("file_id", "Unit", "shiftA", floor_div("shiftA", 4).alias("q"), floor_mod("shiftA", 4).alias("r"))


FLOOR_DIV_MOD_SQL = """
SELECT file_id, Unit, shiftA, CAST(floor(shiftA / 4.0) AS BIGINT) AS q, shiftA - 4 * CAST(floor(shiftA / 4.0) AS BIGINT) AS r
FROM tlc_rows
"""


def array_arithmetic(spark: SparkSession, d: str) -> DataFrame:
    """Per (file_id, Unit, shiftIndex): the seven-level count vectors of segments
    0 and 1 (sums over their lines), combined element by element."""
    f = _tlc(spark, d).where(F.col("file_id").isNotNull() & F.col("Unit").isNotNull() & F.col("shiftIndex").isNotNull())
    aggs = [F.count_if(F.col("seg") == s).alias(f"_n{s}") for s in (0, 1)]
    for s in (0, 1):
        aggs += [F.sum(F.when(F.col("seg") == s, F.col(TLC.fbc(x)))).alias(f"_{s}{x}") for x in TLC.levels]
    g = f.groupBy("file_id", "Unit", "shiftIndex").agg(*aggs).where((F.col("_n0") > 0) & (F.col("_n1") > 0))
    v0 = F.array(*[F.col(f"_0{x}") for x in TLC.levels])
    v1 = F.array(*[F.col(f"_1{x}") for x in TLC.levels])
    return g.select(
        "file_id", "Unit", "shiftIndex",
        elementwise(v0, v1, "+").alias("v_sum"), elementwise(v0, v1, "-").alias("v_diff"),
        elementwise(v0, v1, "*").alias("v_prod"), elementwise(v0, v1, "/").alias("v_quot"),
    )


def _vec(seg: int) -> str:
    return "[" + ", ".join(f"CAST(sum(fbc{x}) FILTER (WHERE seg = {seg}) AS BIGINT)" for x in TLC.levels) + "]"


ARRAY_ARITHMETIC_SQL = f"""
WITH g AS (SELECT file_id, Unit, shiftIndex, {_vec(0)} AS v0, {_vec(1)} AS v1
  FROM tlc_rows WHERE file_id IS NOT NULL AND Unit IS NOT NULL AND shiftIndex IS NOT NULL
  GROUP BY ALL HAVING count(*) FILTER (WHERE seg = 0) > 0 AND count(*) FILTER (WHERE seg = 1) > 0)
SELECT file_id, Unit, shiftIndex,
  list_transform(range(1, 8), lambda i: v0[i] + v1[i]) AS v_sum,
  list_transform(range(1, 8), lambda i: v0[i] - v1[i]) AS v_diff,
  list_transform(range(1, 8), lambda i: v0[i] * v1[i]) AS v_prod,
  list_transform(range(1, 8), lambda i: CAST(v0[i] AS DOUBLE) / NULLIF(v1[i], 0)) AS v_quot
FROM g
"""


def flag_cells(spark: SparkSession, d: str) -> DataFrame:
    cols = [TLC.shift(x) for x in TLC.levels]
    return _tlc(spark, d).select(*IDS, *table.flag_cells(cols, [f"flag{x}" for x in TLC.levels]))


FLAG_CELLS_SQL = f"SELECT {_IDS_LIST}, " + ", ".join(
    f"CASE WHEN shift{x} < 0 THEN 'red' ELSE 'black' END AS flag{x}" for x in TLC.levels
) + " FROM tlc_rows"


def distinct_values(spark: SparkSession, d: str) -> DataFrame:
    return _tlc(spark, d).select("file_id", "Unit").distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT file_id, Unit FROM tlc_rows"

_CYCLE_ORDER = ("seg", "shiftIndex") + TLC.shift_columns + TLC.fbc_columns


def group_row_cycle(spark: SparkSession, d: str) -> DataFrame:
    """0-based position of each line in its (file_id, Unit) and that position mod 4."""
    f = _tlc(spark, d).where(F.col("Unit").isNotNull())
    out = windows.cycle_position(f, ["file_id", "Unit"], ordering.order_spec(_CYCLE_ORDER), 4, "pos", "cycle")
    return out.select("file_id", "Unit", "seg", "shiftIndex", "pos", "cycle")


GROUP_ROW_CYCLE_SQL = f"""
SELECT file_id, Unit, seg, shiftIndex, pos, pos % 4 AS cycle FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, Unit ORDER BY {", ".join(_CYCLE_ORDER)}) - 1 AS pos
  FROM tlc_rows WHERE Unit IS NOT NULL)
"""

UNION_COLUMNS = ("cell_type",) + IDS + TLC.shift_columns + TLC.fbc_columns + QLC.shift_columns + QLC.fbc_columns


def union_by_name(spark: SparkSession, d: str) -> DataFrame:
    """TLC then QLC lines stacked by column name, with their cell type."""
    tlc = _tlc(spark, d).withColumn("cell_type", F.lit("TLC"))
    qlc = read_table(spark, d, "qlc_rows").withColumn("cell_type", F.lit("QLC"))
    return table.union_by_name([tlc, qlc]).select(*UNION_COLUMNS)


UNION_BY_NAME_SQL = f"""
SELECT {", ".join(UNION_COLUMNS)} FROM (
  SELECT 'TLC' AS cell_type, * FROM tlc_rows UNION ALL BY NAME SELECT 'QLC' AS cell_type, * FROM qlc_rows)
"""


def relabel_in_set(spark: SparkSession, d: str) -> DataFrame:
    """The QLC draft's page label: by segment, then segments 1-3 become Top."""
    return read_table(spark, d, "qlc_rows").select(*IDS, relabel(F.col("seg")).alias("Page"))


RELABEL_IN_SET_SQL = f"SELECT {_IDS_LIST}, CASE WHEN seg IN (1, 2, 3) THEN 'Top' WHEN seg = 0 THEN 'Lower' ELSE 'Top' END AS Page FROM qlc_rows"


def case_first_match(spark: SparkSession, d: str) -> DataFrame:
    """The page of every sweep line: the first true condition on its segment names it, else Top."""
    return _tlc(spark, d).select(*IDS, segment_page(F.col("seg")).alias("Page"))


CASE_FIRST_MATCH_SQL = f"""
SELECT {_IDS_LIST}, CASE WHEN seg = 0 THEN 'Lower' WHEN seg = 1 THEN 'Middle' WHEN seg = 2 THEN 'Upper' ELSE 'Top' END AS Page
FROM tlc_rows
"""


def array_build(spark: SparkSession, d: str) -> DataFrame:
    """TLC count vectors padded with zeros to one element per QLC read level."""
    counts = F.array(*[F.col(c) for c in TLC.fbc_columns])
    padding = len(QLC.levels) - len(TLC.levels)
    return _tlc(spark, d).select(*IDS, repeat_concat(counts, F.lit(0).cast("long"), padding).alias("counts"))


ARRAY_BUILD_SQL = f"""
SELECT {_IDS_LIST}, list_concat([{", ".join(TLC.fbc_columns)}], [{", ".join(["0"] * (len(QLC.levels) - len(TLC.levels)))}]) AS counts
FROM tlc_rows
"""


def group_agg_spec(spark: SparkSession, d: str) -> DataFrame:
    """Lines grouped by file, unit and shift index, with one function per column: the sum
    of each count and the first offset by segment."""
    columns = [c(x) for c in (TLC.shift, TLC.fbc) for x in TLC.levels]
    return merge_segments(_tlc(spark, d), TLC).select("file_id", "Unit", "shiftIndex", *columns)


GROUP_AGG_SPEC_SQL = (
    "SELECT file_id, Unit, shiftIndex, "
    + ", ".join(
        f"first({TLC.shift(x)} ORDER BY seg NULLS LAST, {TLC.shift(x)}) FILTER (WHERE {TLC.shift(x)} IS NOT NULL) AS {TLC.shift(x)}"
        for x in TLC.levels
    )
    + ", "
    + ", ".join(f"CAST(coalesce(sum({TLC.fbc(x)}), 0) AS BIGINT) AS {TLC.fbc(x)}" for x in TLC.levels)
    + " FROM tlc_rows WHERE Unit IS NOT NULL AND shiftIndex IS NOT NULL GROUP BY ALL"
)


def _row_total(rows: pd.DataFrame) -> pd.Series:
    """A caller's row function: total of the seven counts, NULLs skipped, NULL if all are."""
    return rows.sum(axis=1, min_count=1).astype("Int64")


def apply_row(spark: SparkSession, d: str) -> DataFrame:
    """A caller's function of whole rows (total count over the levels), as a pandas UDF."""
    f = _tlc(spark, d)
    return f.select(*IDS, udf_row(f, TLC.fbc_columns, _row_total, "bigint").alias("fbc_total"))


APPLY_ROW_SQL = f"""
SELECT {_IDS_LIST}, CAST(list_sum(list_filter([{", ".join(TLC.fbc_columns)}], lambda c: c IS NOT NULL)) AS BIGINT) AS fbc_total
FROM tlc_rows
"""

APPLY_GROUP_SCHEMA = "file_id bigint, Unit bigint, level string, shift bigint, FBC bigint"


def _unit_nearest_zero(g: pd.DataFrame) -> pd.DataFrame:
    """A caller's group function: per unit, merge segments and pick, per level,
    the merged count at the offset nearest zero (ties to the lower shiftIndex).

    Groups are small and many, so all levels are handled at once on plain arrays: pandas
    takes longer to set up an operation on a few rows than to do it.
    """
    level, index = g["level"].to_numpy(np.int64), g["shiftIndex"].to_numpy(np.int64)
    seg = g["seg"].to_numpy(np.int64, na_value=2**62)
    missing = g["shift"].isna().to_numpy()
    shift, count = g["shift"].to_numpy(np.int64, na_value=0), g["fbc"].to_numpy(np.int64, na_value=0)
    order = np.lexsort((shift, seg, missing, index, level))
    level, index, missing, shift = level[order], index[order], missing[order], shift[order]
    # Merged rows: the offset of the first segment that has one, and the total count.
    first = np.flatnonzero(np.concatenate([[True], (level[1:] != level[:-1]) | (index[1:] != index[:-1])]))
    total = np.add.reduceat(count[order], first)
    total, first = total[~missing[first]], first[~missing[first]]
    nearest = np.lexsort((index[first], np.abs(shift[first]), level[first]))
    found, place = np.unique(level[first][nearest], return_index=True)
    best = nearest[place]
    none = np.ones(len(TLC.levels), dtype=bool)
    none[found] = False
    shifts, counts = np.zeros(len(none), np.int64), np.zeros(len(none), np.int64)
    shifts[found], counts[found] = shift[first][best], total[best]
    return pd.DataFrame(
        {
            "file_id": g["file_id"].iloc[0], "Unit": g["Unit"].iloc[0],
            "level": list(TLC.levels),
            "shift": pd.arrays.IntegerArray(shifts, none),
            "FBC": pd.arrays.IntegerArray(counts, none.copy()),
        }
    )


def apply_group(spark: SparkSession, d: str) -> DataFrame:
    """A caller's function per (file_id, Unit) group, run on Arrow data.

    Lines are first merged natively per (file_id, Unit, shiftIndex, seg), so
    a group holds at most one row per level, shift index and segment however many
    repeated lines the input has.
    """
    f = _tlc(spark, d).where(F.col("Unit").isNotNull() & F.col("shiftIndex").isNotNull())
    aggs = []
    for x in TLC.levels:
        aggs += [F.sum(TLC.fbc(x)).alias(TLC.fbc(x)), F.min(TLC.shift(x)).alias(TLC.shift(x))]
    pre = f.groupBy("file_id", "Unit", "shiftIndex", "seg").agg(*aggs)
    levels = F.array(*[
        F.struct(F.lit(i).alias("level"), F.col(TLC.shift(x)).alias("shift"), F.col(TLC.fbc(x)).alias("fbc"))
        for i, x in enumerate(TLC.levels)
    ])
    # Dealt out before the levels become rows of their own, which then need no shuffle.
    long = pre.repartition("file_id", "Unit").select(*IDS, F.inline(levels))
    return udf_group(long, ["file_id", "Unit"], _unit_nearest_zero, APPLY_GROUP_SCHEMA)
