"""The sweep batch job over one layout (TLC or QLC).

Plan, per accepted file:

1. merge segments: per (file, Unit, shiftIndex) sum each level's count over
   the segments (all-NULL sums to 0) and keep the offset of the lowest
   segment that has one;
2. nearest zero: per (file, Unit) and for each level separately, take the
   merged count at the shiftIndex whose offset is nearest zero (ties to the
   lower shiftIndex; a NULL offset is never chosen);
3. pages: one row per page, the sum of its levels' selected counts;
4. address: WL = Unit div strings_per_wl, String = Unit mod strings_per_wl;
5. the file's condition and ids, joined after the aggregates, where the data
   is 60 times smaller than the raw lines.

Steps 1 and 2 are hash aggregates with partial (map-side) aggregation, so
repeated lines and hot files are combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashframe.functions.numeric import floor_div, floor_mod
from flashframe.sweep.keys import pack2
from flashframe.sweep.layout import Layout

OUTPUT_COLUMNS = ("path", "DR", "WECyc", "Page", "BlockID", "WL", "String", "uid", "FBC")


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines that take part in the job: both Unit and shiftIndex present."""
    return lines.where(F.col("Unit").isNotNull() & F.col("shiftIndex").isNotNull())


def merge_segments(lines: DataFrame, layout: Layout) -> DataFrame:
    """Step 5: one row per (file_id, Unit, shiftIndex).

    ``fbcX`` is the sum over all lines (repeats included; 0 when every count
    is NULL); ``shiftX`` the offset from the lowest ``seg`` having one (a NULL
    seg sorts last; among lines of one seg the smallest offset).
    """
    aggs = []
    for x in layout.levels:
        s, f = layout.shift(x), layout.fbc(x)
        key = F.when(F.col(s).isNotNull(), pack2(F.col("seg"), F.col(s), major_nulls_last=True))
        aggs.append(F.coalesce(F.sum(f), F.lit(0)).alias(f))
        aggs.append(F.min_by(F.col(s), key).alias(s))
    return keyed_lines(lines).groupBy("file_id", "Unit", "shiftIndex").agg(*aggs)


def nearest_zero(merged: DataFrame, layout: Layout) -> DataFrame:
    """Step 7: one row per (file_id, Unit) with each level's count and offset
    at the offset nearest zero, chosen for each level separately."""
    aggs = []
    for x in layout.levels:
        s, f = layout.shift(x), layout.fbc(x)
        key = pack2(F.col(s), F.col("shiftIndex"), major_abs=True)  # NULL offset -> NULL key
        aggs.append(F.min_by(F.col(f), key).alias(f))
        aggs.append(F.min_by(F.col(s), key).alias(s))
    return merged.groupBy("file_id", "Unit").agg(*aggs)


def page_count(layout: Layout, levels: tuple[str, ...] | None) -> Column:
    """Sum of the levels' selected counts; a NULL term gives NULL."""
    if levels is None:
        return F.lit(None).cast("long")
    total = None
    for x in levels:
        c = F.col(layout.fbc(x))
        total = c if total is None else total + c
    return total


def pages(selected: DataFrame, layout: Layout) -> DataFrame:
    """Step 9: one row per unit and page (Page, FBC), via one generator."""
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("Page"), page_count(layout, lv).alias("FBC"))
            for name, lv in layout.pages
        ]
    )
    return selected.select("file_id", "Unit", F.inline(rows))


def address(df: DataFrame, layout: Layout) -> DataFrame:
    """Steps 10-11: WL and String from Unit (floor division and modulo)."""
    return df.withColumns(
        {
            "WL": floor_div("Unit", layout.strings_per_wl),
            "String": floor_mod("Unit", layout.strings_per_wl),
        }
    )


def page_table(lines: DataFrame, layout: Layout) -> DataFrame:
    """Steps 5-11 on the lines: file_id, Unit, WL, String, Page, FBC."""
    selected = nearest_zero(merge_segments(lines, layout), layout)
    return address(pages(selected, layout), layout)


def sweep_job(lines: DataFrame, accepted: DataFrame, layout: Layout) -> DataFrame:
    """Fail bit counts per accepted file, page and address.

    ``lines``: the layout's sweep lines (file_id, Unit, seg, shiftIndex and the
    level columns).  ``accepted``: the accepted files of this layout with
    their condition and ids (see :func:`flashframe.sweep.files.accepted_files`).
    Lines of other files are dropped before the aggregates; the file's columns
    are joined to the few rows that the aggregates leave.
    """
    files = accepted.where(F.col("cell_type") == layout.cell_type).select(
        "file_id", "path", "DR", "WECyc", "BlockID", "uid"
    )
    table = page_table(lines.join(files.select("file_id"), "file_id", "left_semi"), layout)
    return table.join(files, "file_id", "inner").select(*OUTPUT_COLUMNS)
