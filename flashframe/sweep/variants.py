"""Variants and checks of the sweep job's steps.

* :func:`nearest_zero_rowwise` - step 7 read across a merged row: the level
  whose offset is nearest zero (a per-row array expression, no shuffle);
* :func:`pages_by_segment` - step 9 on raw lines, with the page chosen by segment;
* :func:`page_audit` - per unit, the page counts must add up to the selected counts;
* :func:`address_grid` - the expected WL x String x Page grid per file and
  which of its cells the job produced;
* :func:`expand_plan` - a synthetic sweep from a list of units, with seeded counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashframe.functions.ids import DEFAULT_SEED, seeded_int
from flashframe.operators.table import case_first_match
from flashframe.sweep.job import merge_segments, nearest_zero, page_count
from flashframe.sweep.layout import TLC, Layout


def nearest_zero_rowwise(merged: DataFrame, layout: Layout = TLC) -> DataFrame:
    """Per merged row: level, shift and FBC of the level with the smallest
    |shift|; ties go to the earlier level; no level with a shift gives NULLs."""
    cands = F.array(
        *[
            F.struct(
                F.abs(F.col(layout.shift(x)).cast("decimal(20,0)")).alias("a"),
                F.lit(i).alias("i"),
                F.lit(x).alias("level"),
                F.col(layout.shift(x)).alias("shift"),
                F.col(layout.fbc(x)).alias("FBC"),
            )
            for i, x in enumerate(layout.levels)
        ]
    )
    best = F.array_min(F.filter(cands, lambda c: c["shift"].isNotNull()))
    return merged.select(
        "file_id",
        "Unit",
        "shiftIndex",
        best["level"].alias("level"),
        best["shift"].alias("shift"),
        best["FBC"].alias("FBC"),
    )


def segment_page(seg: Column) -> Column:
    """Segment 0, 1, 2 -> Lower, Middle, Upper; anything else (NULL included) -> Top."""
    names = ("Lower", "Middle", "Upper")
    return case_first_match([seg == i for i in range(len(names))], [F.lit(n) for n in names], F.lit("Top"))


def pages_by_segment(lines: DataFrame, layout: Layout = TLC) -> DataFrame:
    """One row per raw line: Page from its segment, FBC from that page's
    formula on the line's own counts; Top counts 0.  First true condition wins."""
    formulas = dict(layout.pages)
    seg = F.col("seg")
    fbc = (
        F.when(seg == 0, page_count(layout, formulas["Lower"]))
        .when(seg == 1, page_count(layout, formulas["Middle"]))
        .when(seg == 2, page_count(layout, formulas["Upper"]))
        .otherwise(F.lit(0).cast("long"))
    )
    return lines.select(
        "file_id", "Unit", "seg", "shiftIndex", segment_page(seg).alias("Page"), fbc.alias("FBC")
    )


def relabel_in_set(seg: Column, top_segments: tuple[int, ...] = (1, 2, 3)) -> Column:
    """The QLC draft's rule: label by segment, then segments in the set become Top."""
    return F.when(seg.isin(*top_segments), F.lit("Top")).otherwise(segment_page(seg))


def page_audit(lines: DataFrame, layout: Layout = TLC) -> DataFrame:
    """Per (file_id, Unit): selected_total, page_total, n_null_levels, ok.

    The page counts are generated from the selected counts and summed back
    per unit; both sides keep the (file_id, Unit) partitioning of the
    selection, so the audit adds no shuffle of its own.
    """
    selected = nearest_zero(merge_segments(lines, layout), layout)
    counts = F.array(*[F.col(layout.fbc(x)) for x in layout.levels])
    known = F.filter(counts, lambda c: c.isNotNull())
    page_vals = F.array(*[page_count(layout, lv) for _, lv in layout.pages])
    known_pages = F.filter(page_vals, lambda c: c.isNotNull())

    def total(arr: Column) -> Column:
        return F.when(
            F.size(arr) > 0, F.aggregate(arr, F.lit(0).cast("long"), lambda acc, c: acc + c)
        )

    n_null = (F.lit(len(layout.levels)) - F.size(known)).cast("int")
    return selected.select(
        "file_id",
        "Unit",
        total(known).alias("selected_total"),
        total(known_pages).alias("page_total"),
        n_null.alias("n_null_levels"),
    ).withColumn(
        "ok",
        (F.col("n_null_levels") == 0)
        & F.coalesce(F.col("selected_total") == F.col("page_total"), F.lit(False)),
    )


def address_grid(files: DataFrame, produced: DataFrame, layout: Layout = TLC) -> DataFrame:
    """The full WL x String x Page grid of each file, flagged with the job's cells.

    ``files``: (file_id, path) of the accepted files; ``produced``: the pages
    made from their lines (file_id, WL, String, Page, FBC).  The grid is generated per file with
    ``explode`` (no cross join); a left join marks present cells.
    """
    n_wl = layout.units_per_file // layout.strings_per_wl
    grid = (
        files.select("file_id", "path")
        .withColumn("WL", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_wl - 1).cast("long"))))
        .withColumn(
            "String",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(layout.strings_per_wl - 1).cast("long"))),
        )
        .withColumn("Page", F.explode(F.array(*[F.lit(p) for p in layout.page_names])))
    )
    cells = produced.select(
        "file_id", "WL", "String", "Page", F.lit(True).alias("_present"), F.col("FBC").isNotNull().alias("_has")
    )
    joined = grid.join(cells, ["file_id", "WL", "String", "Page"], "left")
    return joined.select(
        "path",
        "WL",
        "String",
        "Page",
        F.coalesce(F.col("_present"), F.lit(False)).alias("present"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_fbc"),
    )


def expand_plan(units: DataFrame, layout: Layout = TLC, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expand (uid, Unit) rows into uid x seg x shiftIndex sweep lines.

    ``shiftX = 3 * shiftIndex + base``.  Counts are seeded hashes of the row
    key and level: the first two levels in 0..100 at index 0 and 10..1000
    elsewhere, the others in 0..1000 and 10..10000.  The same seed gives the
    same rows on any partitioning.
    """
    rows = units.select("uid", "Unit").withColumn(
        "seg", F.explode(F.array(*[F.lit(s).cast("long") for s in layout.segments]))
    ).withColumn("shiftIndex", F.explode(F.array(*[F.lit(i).cast("long") for i in layout.shift_indexes])))
    si = F.col("shiftIndex")
    shifts = {layout.shift(x): (F.lit(3) * si + F.lit(b)).cast("long") for x, b in zip(layout.levels, layout.bases)}
    fbcs = {}
    for j, x in enumerate(layout.levels):
        small = j < 2
        lo0, hi0 = (0, 100) if small else (0, 1000)
        lo, hi = (10, 1000) if small else (10, 10000)
        key = (F.col("uid"), F.col("seg"), si, F.lit(x))
        fbcs[layout.fbc(x)] = F.when(si == 0, seeded_int(seed, lo0, hi0, *key)).otherwise(
            seeded_int(seed, lo, hi, *key)
        ).cast("long")
    return rows.withColumns({**shifts, **fbcs})
