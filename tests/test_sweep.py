import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flashframe.plans import lines as plan_lines
from flashframe.plans import sweep as plan_sweep
from flashframe.sources.sinks import current_output
from flashframe.sources.tables import read_table
from flashframe.streaming.ingest import read_ingested, read_rejects, run_ingest
from flashframe.sweep import variants
from flashframe.sweep.files import accepted_files, classify_files, reject_report
from flashframe.sweep.job import merge_segments, nearest_zero, sweep_job
from flashframe.sweep.layout import QLC, TLC
from flashframe.sweep.routing import route_by_cell_type
from tests.oracle import data_dir, diff, spark_rows
from tests.sweep_rows import INDEX_SCHEMA, LINE_SCHEMA, TLC_HEADER, WORKED, index_row, unit_lines

BLOCKS = "wecyc bigint, block_id bigint"


def _run(spark, index, lines, blocks=((3000, 1), (10000, 2))):
    raw = spark.createDataFrame(index, INDEX_SCHEMA)
    acc = accepted_files(classify_files(raw), spark.createDataFrame(list(blocks), BLOCKS))
    return sweep_job(spark.createDataFrame(lines, LINE_SCHEMA), acc, TLC)


def test_worked_unit_gives_expected_pages(spark):
    out = _run(spark, [index_row(1, "LT/TLC/3000_0.csv")], unit_lines(1, 0), blocks=[(3000, 38)])
    got = {r.Page: r.FBC for r in out.collect()}
    assert got == {"Lower": 33, "Middle": 1126, "Upper": 70}
    row = out.first()
    assert (row.WECyc, row.DR, row.BlockID, row.WL, row.String) == (3000, 0, 38, 0, 0)
    parts = row.uid.split("_")
    assert len(parts) == 4 and all(len(p) == 8 and p.isdigit() for p in parts)


def test_address_from_unit(spark):
    lines = unit_lines(1, 5) + unit_lines(1, 447)
    out = _run(spark, [index_row(1, "TLC/100_3.csv")], lines)
    addr = {(r.WL, r.String) for r in out.collect()}
    assert addr == {(1, 1), (111, 3)}


def test_tied_offsets_go_to_lower_shift_index_and_null_offset_never_wins(spark):
    # Level D: offsets -1 at index -1 and +1 at index 0 (a made-up ladder for the test).
    rows = []
    for si, shift, fbc in ((-1, -1, 100), (0, 1, 200), (1, None, 300), (2, 5, 400)):
        rows.append((1, 0, 0, si, 9, 9, 9, shift, 9, 9, 9, 1, 1, 1, fbc, 1, 1, 1))
    lines = [r[:1] + r[1:] for r in rows]
    out = _run(spark, [index_row(1, "TLC/100_3.csv")], lines)
    got = {r.Page: r.FBC for r in out.collect()}
    assert got["Lower"] == 100


def test_all_null_counts_sum_to_zero_and_segments_merge(spark):
    rows = [
        (1, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, None, 5, 5, None, 5, 5, 5),
        (1, 0, 1, 0, 2, 2, 2, 2, 2, 2, 2, None, 5, 5, None, 5, 5, 5),
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    merged = merge_segments(df, TLC).first()
    assert merged.fbcA == 0 and merged.fbcD == 0 and merged.fbcB == 10
    assert merged.shiftA == 1  # the offset of the lowest segment


def test_lines_without_unit_or_index_are_skipped(spark):
    lines = unit_lines(1, 0) + [(1, None, 0, 0) + (1,) * 14, (1, 3, 0, None) + (1,) * 14]
    out = _run(spark, [index_row(1, "TLC/3000_0.csv")], lines)
    assert out.count() == 3


def test_reject_reasons_and_candidates(spark):
    reordered = ",".join(reversed(TLC.required_columns))
    index = [
        index_row(1, "a/TLC/3000_0.csv"),
        index_row(2, "a/TLC/run1/x/3000-0.csv"),
        index_row(3, "a/TLC/we3000_0.csv"),
        index_row(4, "a/TLC/3000_x0.csv"),
        index_row(5, "a/TLC/3000_0_old.csv"),
        index_row(6, "a/TLC/100_3.csv", None),
        index_row(7, "a/TLC/100_4.csv", TLC_HEADER.replace("shiftA,", "")),
        index_row(8, "a/tlc/100_5.csv"),
        index_row(9, "a/TLC/100_6.csv", "﻿" + reordered + ",comment"),
        index_row(10, "a/QLC/100_7.csv", TLC_HEADER),
        index_row(11, "a/TLC/100_8.txt"),
        index_row(12, "TLC_extra/100_9.csv", " Unit , " + TLC_HEADER.split(",", 1)[1]),
    ]
    raw = spark.createDataFrame(index, INDEX_SCHEMA)
    classified = classify_files(raw)
    rej = {r.file_id: (r.reason, r.missing) for r in reject_report(classified).collect()}
    assert rej[2][0] == rej[3][0] == rej[4][0] == "bad_name"
    assert rej[6] == ("empty", [])
    assert rej[7] == ("missing_columns", ["shiftA"])
    assert rej[10][0] == "missing_columns" and rej[10][1] == list(QLC.required_columns[3:])
    assert set(rej) == {2, 3, 4, 6, 7, 10}
    cells = {r.file_id: r.cell_type for r in classified.collect()}
    assert 8 not in cells and 11 not in cells and cells[12] == "TLC"
    acc = {r.file_id: (r.WECyc, r.DR) for r in accepted_files(classified, spark.createDataFrame([], BLOCKS)).collect()}
    assert acc == {1: (3000, 0), 5: (3000, 0), 9: (100, 6), 12: (100, 9)}


def test_same_name_in_two_folders_are_two_files(spark):
    index = [index_row(1, "x/TLC/3000_0.csv"), index_row(2, "y/TLC/3000_0.csv")]
    lines = unit_lines(1, 0) + unit_lines(2, 0, counts={k: (v[0], (1, 1, 1, 1)) for k, v in unit_lines.__defaults__[1].items()})
    out = _run(spark, index, lines)
    by_path = {(r.path, r.Page): r.FBC for r in out.collect()}
    assert by_path[("x/TLC/3000_0.csv", "Lower")] == 33
    assert by_path[("y/TLC/3000_0.csv", "Lower")] == 4
    uids = {r.path: r.uid for r in out.collect()}
    assert uids["x/TLC/3000_0.csv"] != uids["y/TLC/3000_0.csv"]


def test_result_does_not_depend_on_partitioning(spark):
    lines = [r for u in range(12) for r in unit_lines(1, u, seed=u)]
    index = [index_row(1, "TLC/1500_48.csv")]
    raw = spark.createDataFrame(index, INDEX_SCHEMA)
    acc = accepted_files(classify_files(raw), spark.createDataFrame([], BLOCKS))
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    a = sorted(sweep_job(df.repartition(1), acc, TLC).collect())
    b = sorted(sweep_job(df.repartition(7), acc, TLC).collect())
    assert a == b and len(a) == 36


def test_pages_sum_to_selected_counts(spark):
    lines = [r for u in range(8) for r in unit_lines(1, u, seed=u)]
    audit = variants.page_audit(spark.createDataFrame(lines, LINE_SCHEMA), TLC)
    assert audit.where(~F.col("ok")).count() == 0


def test_rowwise_nearest_zero_prefers_earlier_level_on_ties(spark):
    row = (1, 0, 0, 0, 2, -1, 1, 3, 9, 9, 9, 10, 20, 30, 40, 50, 60, 70)
    merged = merge_segments(spark.createDataFrame([row], LINE_SCHEMA), TLC)
    got = variants.nearest_zero_rowwise(merged, TLC).first()
    assert (got.level, got.shift, got.FBC) == ("B", -1, 20)


def test_route_stacks_both_kinds(spark):
    raw = spark.createDataFrame([index_row(1, "a/TLC/3000_0.csv"), index_row(2, "a/QLC/3000_0.csv", None)], INDEX_SCHEMA)
    lines = {"TLC": spark.createDataFrame(unit_lines(1, 0), LINE_SCHEMA)}
    result, rejects = route_by_cell_type(raw, lines, spark.createDataFrame([(3000, 38)], BLOCKS))
    assert {r.cell_type for r in result.collect()} == {"TLC"}
    assert [(r.file_id, r.cell_type, r.reason) for r in rejects.collect()] == [(2, "QLC", "empty")]


def test_expand_plan_is_seeded_and_in_range(spark):
    units = spark.createDataFrame([(30000001, 1), (30000002, 2)], "uid bigint, Unit bigint")
    a = variants.expand_plan(units, TLC, seed=5)
    b = variants.expand_plan(units.repartition(3), TLC, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 120
    at0 = a.where(F.col("shiftIndex") == 0)
    assert at0.agg(F.max("fbcA"), F.max("fbcC")).first() == (at0.agg(F.max("fbcA")).first()[0], at0.agg(F.max("fbcC")).first()[0])
    assert a.agg(F.max("fbcA")).first()[0] <= 1000 and a.agg(F.max("fbcG")).first()[0] <= 10000
    assert at0.agg(F.max("fbcA")).first()[0] <= 100 and at0.agg(F.max("fbcG")).first()[0] <= 1000
    assert a.where(F.col("shiftD") != 3 * F.col("shiftIndex") + 1).count() == 0


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_group_function_matches_native_selection(spark, size):
    # The per-unit pandas function of apply_group and the two native aggregate
    # stages must pick the same offset and count for every file, unit and level.
    d = data_dir(size)
    lines = read_table(spark, d, "tlc_rows")
    native = nearest_zero(merge_segments(lines, TLC), TLC)
    per_level = F.array(
        *[
            F.struct(F.lit(x).alias("level"), F.col(TLC.shift(x)).alias("shift"), F.col(TLC.fbc(x)).alias("FBC"))
            for x in TLC.levels
        ]
    )
    want = native.select("file_id", "Unit", F.inline(per_level))
    got = plan_lines.apply_group(spark, d)
    assert spark_rows(got) == spark_rows(want), diff(spark_rows(got), spark_rows(want))


def test_group_function_is_quick_on_small_groups(spark, scratch):
    # Made-up lines of 2000 units.
    lines = spark.range(2000).select(
        F.lit(1).cast("long").alias("file_id"), F.col("id").alias("Unit"), F.lit(0).cast("long").alias("seg"),
        F.explode(F.sequence(F.lit(-2).cast("long"), F.lit(2).cast("long"))).alias("shiftIndex"),
    )
    values = {c(x): F.col("shiftIndex") for c in (TLC.shift, TLC.fbc) for x in TLC.levels}
    lines.withColumns(values).write.parquet(os.path.join(scratch, "tlc_rows.parquet"))
    start = time.perf_counter()
    got = plan_lines.apply_group(spark, scratch).groupBy("level", "shift", "FBC").count().collect()
    assert time.perf_counter() - start < 20
    assert sorted(map(tuple, got)) == [(x, 0, 0, 2000) for x in TLC.levels]


@pytest.mark.parametrize("extreme", [2**62, -(2**63), 2**63 - 1])
def test_extreme_offsets_stop_nothing(spark, extreme):
    index = [index_row(1, "TLC/3000_0.csv"), index_row(2, "TLC/bad.csv")]
    odd = [(f, 0, 0, 99, *[extreme] * 7, *[5] * 7) for f in (1, 2)]
    want = _run(spark, index, unit_lines(1, 0)).collect()
    got = _run(spark, index, unit_lines(1, 0) + odd).collect()
    assert sorted(got) == sorted(want) and len(got) == 3
    alone = _run(spark, index, odd).collect()
    assert {r.Page: r.FBC for r in alone} == {"Lower": 5, "Middle": 15, "Upper": 15}


def test_files_are_ingested_once(spark, scratch):
    lines = spark.createDataFrame(unit_lines(1, 0) + unit_lines(2, 0), LINE_SCHEMA)
    path = os.path.join(scratch, "lines")
    lines.write.partitionBy("file_id").parquet(path)
    stored = {"TLC": spark.read.schema(lines.schema).parquet(path)}
    blocks = spark.createDataFrame([(3000, 1)], BLOCKS)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    batches = [[(1, "TLC/3000_0.csv")] * 2 + [(3, "TLC/bad.csv")], [(1, "TLC/3000_0.csv"), (2, "TLC/3000_3.csv"), (3, "TLC/bad.csv")]]
    for i, files in enumerate(batches):
        raw = spark.createDataFrame([index_row(*f) for f in files], INDEX_SCHEMA)
        raw.coalesce(1).write.parquet(os.path.join(scratch, "index", str(i)))
        run_ingest(spark, os.path.join(scratch, "index", "*"), raw.schema, stored, blocks, out, checkpoint)
    assert Counter(r.path for r in read_ingested(spark, out).collect()) == {"TLC/3000_0.csv": 3, "TLC/3000_3.csv": 3}
    assert [r.file_id for r in read_rejects(spark, out).collect()] == [3]


def test_a_second_run_takes_the_place_of_the_first(spark):
    first = plan_sweep.sweep_tlc_job(spark, data_dir("sf0.001")).count()
    second = plan_sweep.sweep_tlc_job(spark, data_dir("odd")).count()
    stored = spark.read.parquet(current_output(spark, "sweep_tlc_job")).count()
    assert first != second and stored == second


def test_retests_are_compared_with_the_earliest_test(spark, scratch):
    """Made-up files: 2 is the first test of its lot and condition, 1 repeats it with one unit more, 3 has no lines."""
    paths = ["L1/TLC/b/100_3.csv", "L1/TLC/a/100_3.csv", "L1/TLC/c/100_3.csv", "L2/TLC/100_3.csv", "L1/TLC/100-3.csv"]
    index = [index_row(i, path) for i, path in enumerate(paths, 1)]
    index[0] = (*index[0][:4], index[0][4].replace(month=2), None)
    index[2] = (*index[2][:4], index[2][4].replace(month=3), None)
    more = WORKED | {"D": (0, (8, 7, 11, 17))}
    lines = unit_lines(1, 0, counts=more) + unit_lines(1, 1) + unit_lines(2, 0) + unit_lines(4, 0)
    spark.createDataFrame(index, INDEX_SCHEMA).write.parquet(f"{scratch}/raw_files.parquet")
    spark.createDataFrame([(3000, 1)], BLOCKS).write.parquet(f"{scratch}/block_map.parquet")
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{scratch}/tlc_rows.parquet")
    got = {(r.file_id, r.Page): tuple(r)[2:5] + tuple(r)[6:] for r in plan_sweep.sweep_retest_compare(spark, scratch).collect()}
    first = paths[1]
    assert got == {
        (1, "Lower"): (first, 100, 3, 1, 1, 10.0, 10),
        (1, "Middle"): (first, 100, 3, 1, 1, 0.0, 0),
        (1, "Upper"): (first, 100, 3, 1, 1, 0.0, 0),
        **{(3, page): (first, 100, 3, 0, 1, None, None) for page in ("Lower", "Middle", "Upper")},
    }
