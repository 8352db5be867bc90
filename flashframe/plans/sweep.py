"""Sweep queries: the TLC and QLC batch jobs, their file verdicts, variants and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flashframe.functions.cells import strip_ws
from flashframe.functions.ids import DEFAULT_SEED, UID_LOW, UID_SPAN
from flashframe.operators.joins import join_in_force, lookup_join
from flashframe.session import work_path
from flashframe.sources.sinks import current_output, publish, read_partitioned, write_parquet, write_partitioned
from flashframe.sources.tables import FACT_COLUMNS, read_table
from flashframe.sweep import variants
from flashframe.sweep.files import CONDITION_PATTERN, accepted_files, classify_files, reject_report
from flashframe.sweep.job import merge_segments, nearest_zero, page_table, sweep_job
from flashframe.sweep.layout import QLC, TLC, Layout
from flashframe.sweep.margins import read_window
from flashframe.sweep.routing import route_by_cell_type

LINE_TABLES = {"TLC": "tlc_rows", "QLC": "qlc_rows"}


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "raw_files"),
        read_table(spark, tables_dir, "block_map"),
    )


def _store(spark: SparkSession, df: DataFrame, job: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Write ``df`` partitioned, make it the job's current output and return the stored table.

    A job has one current output.  Each run writes to a folder of its own, so readers of
    the earlier output are not disturbed and an interrupted run leaves it current.

    Rows are rebalanced on the partition columns first: adaptive execution
    splits a hot condition over several tasks and merges small ones, so each
    output folder gets a few well-sized files.
    """
    path = work_path(spark, job)
    write_partitioned(df.hint("rebalance", *partition_by), path, partition_by, mode="overwrite")
    publish(spark, job, path)
    return read_partitioned(spark, current_output(spark, job), df.schema)


def run_layout_job(spark: SparkSession, tables_dir: str, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """(result, rejects) of the sweep job for one layout."""
    raw_files, block_map = _inputs(spark, tables_dir)
    classified = classify_files(raw_files)
    accepted = accepted_files(classified, block_map)
    lines = read_table(spark, tables_dir, LINE_TABLES[layout.cell_type])
    result = sweep_job(lines, accepted, layout)
    rejects = reject_report(classified).where(F.col("cell_type") == layout.cell_type)
    return result, rejects


def _job(spark: SparkSession, tables_dir: str, layout: Layout, name: str) -> DataFrame:
    result, rejects = run_layout_job(spark, tables_dir, layout)
    write_parquet(rejects, work_path(spark, f"{name}_rejects"))
    return _store(spark, result, name, ("WECyc", "DR"))


def sweep_tlc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TLC sweep files to fail bit counts per file, page and address (stored, partitioned)."""
    return _job(spark, tables_dir, TLC, "sweep_tlc_job")


def sweep_qlc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QLC sweep files to fail bit counts per file, page and address (stored, partitioned)."""
    return _job(spark, tables_dir, QLC, "sweep_qlc_job")


def sweep_route_by_cell_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both jobs over the mixed tree, stacked with their cell type; one reject table."""
    raw_files, block_map = _inputs(spark, tables_dir)
    lines = {t: read_table(spark, tables_dir, name) for t, name in LINE_TABLES.items()}
    result, rejects = route_by_cell_type(raw_files, lines, block_map)
    write_parquet(rejects, work_path(spark, "sweep_route_rejects"))
    return _store(spark, result, "sweep_route_by_cell_type", ("cell_type", "WECyc", "DR"))


def sweep_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep files set aside, with the first reason that applies."""
    raw_files, _ = _inputs(spark, tables_dir)
    return reject_report(classify_files(raw_files))


def sweep_file_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sweep files with WECyc and DR from the name, BlockID and uid."""
    raw_files, block_map = _inputs(spark, tables_dir)
    acc = accepted_files(classify_files(raw_files), block_map)
    return acc.select("file_id", "path", "cell_type", "WECyc", "DR", "BlockID", "uid")


def sweep_name_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV file in the index, bad names included: the lot folder (first
    path part), the file name, and the first two '_'-separated fields of the
    name without its '.csv' ending (the wear and retention text of a sweep
    file).  A missing field is the empty string."""
    raw_files, _ = _inputs(spark, tables_dir)
    name = F.regexp_extract(F.col("path"), r"[^/]*$", 0)
    stem = F.regexp_replace(name, r"\.csv$", "")
    return raw_files.where(F.col("path").endswith(".csv")).select(
        "file_id",
        "path",
        _nth_field(F.col("path"), "/", 1).alias("lot"),
        name.alias("name"),
        _nth_field(stem, "_", 1).alias("field1"),
        _nth_field(stem, "_", 2).alias("field2"),
    )


def _nth_field(text: Column, delimiter: str, n: int) -> Column:
    """The n-th (1-based) ``delimiter``-separated field of ``text``; '' when absent."""
    return F.split_part(text, F.lit(delimiter), F.lit(n))


def _level_columns(layout: Layout) -> list[str]:
    return [layout.shift(x) for x in layout.levels] + [layout.fbc(x) for x in layout.levels]


def _accepted_file_list(spark: SparkSession, tables_dir: str, layout: Layout) -> DataFrame:
    """(file_id, path) of the layout's accepted files."""
    raw_files, block_map = _inputs(spark, tables_dir)
    acc = accepted_files(classify_files(raw_files), block_map)
    return acc.where(F.col("cell_type") == layout.cell_type).select("file_id", "path")


def _accepted_layout_lines(spark: SparkSession, tables_dir: str, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """(lines of the layout's accepted files, the file list (file_id, path)).

    Other files' lines are dropped by a semi join; results are joined to the
    file list for their path, so the path never travels through a shuffle
    and the line table is read once.
    """
    files = _accepted_file_list(spark, tables_dir, layout)
    lines = read_table(spark, tables_dir, LINE_TABLES[layout.cell_type]).join(
        files.select("file_id"), "file_id", "left_semi"
    )
    return lines, files


def sweep_merge_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TLC job's first stage on its own: per accepted file, Unit and
    shiftIndex, each level's count summed over the segments and the offset of
    the lowest segment that has one.

    Other files' lines are dropped by a semi join before the aggregate; the
    path is joined to the aggregated rows, never carried through the shuffle.
    """
    lines, files = _accepted_layout_lines(spark, tables_dir, TLC)
    merged = merge_segments(lines, TLC)
    return merged.join(files, "file_id").select("file_id", "path", "Unit", "shiftIndex", *_level_columns(TLC))


def sweep_nearest_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TLC job's selection stage on its own: per accepted file and Unit,
    for each level separately, the merged count and offset at the shift
    nearest zero (ties to the lower shiftIndex; a NULL offset never chosen)."""
    lines, files = _accepted_layout_lines(spark, tables_dir, TLC)
    selected = nearest_zero(merge_segments(lines, TLC), TLC)
    return selected.join(files, "file_id").select("file_id", "path", "Unit", *_level_columns(TLC))


def sweep_nearest_zero_rowwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged row of accepted TLC files: the level whose offset is nearest zero."""
    lines, files = _accepted_layout_lines(spark, tables_dir, TLC)
    picked = variants.nearest_zero_rowwise(merge_segments(lines, TLC), TLC)
    return picked.join(files, "file_id").select("path", "Unit", "shiftIndex", "level", "shift", "FBC")


def sweep_pages_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 9 on raw lines of accepted TLC files, page chosen by segment."""
    lines, files = _accepted_layout_lines(spark, tables_dir, TLC)
    out = variants.pages_by_segment(lines, TLC)
    return out.join(files, "file_id").select(
        "path", "Unit", "seg", "shiftIndex", "Page", "FBC"
    )


def sweep_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted TLC file and unit: do the page counts add up to the selected counts?"""
    lines, files = _accepted_layout_lines(spark, tables_dir, TLC)
    audit = variants.page_audit(lines, TLC)
    return audit.join(files, "file_id").select(
        "path", "Unit", "selected_total", "page_total", "n_null_levels", "ok"
    )


def sweep_address_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected address grid of each accepted TLC file, flagged with the job's cells."""
    lines, files = _accepted_layout_lines(spark, tables_dir, TLC)
    return variants.address_grid(files, page_table(lines, TLC), TLC)


def sweep_read_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell type, wear, retention and read level: the offset with the lowest median
    fail bit count, next to the median at the offset nearest zero.

    Readings are first counted per distinct count, so medians are exact and no group
    of readings has to be held.
    """
    raw_files, _ = _inputs(spark, tables_dir)
    files = classify_files(raw_files).where(F.col("reason").isNull())
    parts = []
    for layout in (TLC, QLC):
        levels = F.inline(
            F.array(
                *[
                    F.struct(F.lit(x).alias("level"), F.col(layout.shift(x)).alias("shift"), F.col(layout.fbc(x)).alias("fbc"))
                    for x in layout.levels
                ]
            )
        )
        own = files.where(F.col("cell_type") == layout.cell_type).select("file_id", "cell_type", "WECyc", "DR")
        lines = read_table(spark, tables_dir, LINE_TABLES[layout.cell_type])
        parts.append(lines.join(own, "file_id").select("cell_type", "WECyc", "DR", levels))
    group = ["cell_type", "WECyc", "DR", "level"]
    counts = parts[0].union(parts[1]).where("shift is not null and fbc is not null").groupBy(*group, "shift", "fbc").count()
    shift = Window.partitionBy(*group, "shift")
    ranked = counts.withColumns({"upto": F.sum("count").over(shift.orderBy("fbc")), "n": F.sum("count").over(shift)})
    # The middle reading, or the mean of the two in the middle.
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("n"), F.col("fbc")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("n"), F.col("fbc")))
    medians = ranked.groupBy(*group, "shift").agg(((lower + upper) / 2).alias("median"), F.max("n").alias("n"))
    distance = F.abs(F.col("shift").cast("decimal(20,0)"))
    return medians.groupBy(*group).agg(
        F.min_by("shift", F.struct("median", distance, "shift")).alias("best_shift"),
        F.min("median").alias("best_fbc"),
        F.min_by("median", F.struct(distance, "shift")).alias("default_fbc"),
        F.sum("n").alias("n_readings"),
    )


def sweep_expand_plan(
    spark: SparkSession, tables_dir: str, wecyc: int = 3000, dr: int = 0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A synthetic TLC sweep for each device (Unit = uid mod 448), stored under
    the folder of its test condition (``WECyc=<wecyc>/DR=<dr>``) and read back."""
    devices = read_table(spark, tables_dir, "devices")
    units = devices.select("uid", F.pmod(F.col("uid"), F.lit(TLC.units_per_file)).alias("Unit"))
    plan = variants.expand_plan(units, TLC, seed=seed)
    tagged = plan.withColumns({"WECyc": F.lit(wecyc).cast("long"), "DR": F.lit(dr).cast("long")})
    stored = _store(spark, tagged, "sweep_expand_plan", ("WECyc", "DR"))
    return stored.where((F.col("WECyc") == wecyc) & (F.col("DR") == dr)).select(*plan.columns)


def sweep_retest_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repeated TLC sweep of a lot and condition against the first one, page by page.

    The first test is the file modified earliest (then the smallest ``file_id``).  The lines
    go through the sweep job once: each file's page counts are handed to the comparisons that
    it takes part in, where the two counts of an address meet in one aggregate.
    """
    raw_files, block_map = _inputs(spark, tables_dir)
    tests = (
        accepted_files(classify_files(raw_files), block_map)
        .where(F.col("cell_type") == TLC.cell_type)
        .select("file_id", "path", "WECyc", "DR", _nth_field(F.col("path"), "/", 1).alias("lot"))
        .join(raw_files.select("file_id", "modified_at"), "file_id")
    )
    group = ["lot", "WECyc", "DR"]
    firsts = tests.groupBy(*group).agg(F.min(F.struct("modified_at", "file_id", "path")).alias("first"))
    retests = tests.join(firsts, group).where(F.col("file_id") != F.col("first.file_id"))
    sides = F.array(
        F.struct(F.col("file_id").alias("source_id"), F.lit(True).alias("again")),
        F.struct(F.col("first.file_id").alias("source_id"), F.lit(False).alias("again")),
    )
    parts = retests.select(F.col("file_id").alias("retest_id"), F.inline(sides))

    lines = read_table(spark, tables_dir, LINE_TABLES[TLC.cell_type])
    used = lines.join(parts.select(F.col("source_id").alias("file_id")), "file_id", "left_semi")
    counts = page_table(used, TLC).where(F.col("FBC").isNotNull())
    addresses = (
        counts.join(parts, F.col("file_id") == F.col("source_id"))
        .groupBy("retest_id", "Page", "WL", "String")
        .agg(F.max(F.when(F.col("again"), F.col("FBC"))).alias("new"), F.max(F.when(~F.col("again"), F.col("FBC"))).alias("old"))
        .withColumn("change", F.col("new") - F.col("old"))
    )
    compared = addresses.groupBy(F.col("retest_id").alias("file_id"), "Page").agg(
        F.count("change").alias("n_both"),
        F.count_if(F.col("change").isNull()).alias("n_one"),
        F.avg("change").alias("mean_change"),
        F.max(F.abs("change")).alias("max_change"),
    )
    names = F.explode(F.array(*[F.lit(p) for p in TLC.page_names]))
    every = retests.select("file_id", "path", F.col("first.path").alias("first_path"), "WECyc", "DR", names.alias("Page"))
    return every.join(compared, ["file_id", "Page"], "left").select(
        "file_id",
        "path",
        "first_path",
        "WECyc",
        "DR",
        "Page",
        F.coalesce("n_both", F.lit(0)).cast("long").alias("n_both"),
        F.coalesce("n_one", F.lit(0)).cast("long").alias("n_one"),
        "mean_change",
        "max_change",
    )


def sweep_read_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and page of each accepted TLC file: the read offset with the fewest fail bits,
    and how far it can move before they double."""
    lines, _ = _accepted_layout_lines(spark, tables_dir, TLC)
    return read_window(lines, TLC)


def fbc_sweep_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with the sweep in force when it was measured: the latest earlier one of its
    device's lot and product at its wear.  Lots are compared without case and outer white space."""
    raw_files, _ = _inputs(spark, tables_dir)

    def plain(lot: Column) -> Column:
        return F.upper(strip_ws(lot))

    accepted = classify_files(raw_files).where("reason is null").select("file_id", "cell_type", F.col("WECyc").alias("wear"))
    sweeps = (
        accepted.join(raw_files.select("file_id", "path", "modified_at"), "file_id")
        .groupBy(plain(_nth_field(F.col("path"), "/", 1)).alias("sweep_lot"), "cell_type", "wear", F.col("modified_at").alias("sweep_at"))
        .agg(F.min("file_id").alias("sweep_file_id"))
    )
    devices = read_table(spark, tables_dir, "devices").select(F.col("uid").alias("device"), plain(F.col("lot")).alias("lot"), "product")
    facts = read_table(spark, tables_dir, "fbc_facts").select(*FACT_COLUMNS)
    rows = lookup_join(facts, devices, F.col("Uid") == F.col("device"), "left")
    keys = {"lot": "sweep_lot", "product": "cell_type", "WECyc": "wear"}
    return join_in_force(rows, sweeps, keys, "measured_at", "sweep_at").select(*FACT_COLUMNS, "sweep_file_id", "sweep_at")
