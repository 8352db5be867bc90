import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flashframe.sources.facts_store import (
    _laid_out,
    cell_history,
    current,
    load_partitioned,
    read_partitioned_facts,
    upsert_batch,
)
from flashframe.streaming.daily_totals import daily_totals, read_totals, run_daily_totals

SCHEMA = ("DR bigint, WECyc bigint, Page string, Block bigint, WL bigint, String bigint, Uid bigint, "
          "FBC bigint, measured_at timestamp_ntz, loaded_at timestamp_ntz")
T0 = dt.datetime(2026, 3, 1)


def _row(dr, wecyc, page, fbc, m_hours, l_hours, wl=1):
    return (dr, wecyc, page, 12345678, wl, 0, 30000001, fbc, T0 + dt.timedelta(hours=m_hours), T0 + dt.timedelta(hours=l_hours))


def test_partitioned_load_is_idempotent_and_replaces_only_present_pairs(spark, scratch):
    path = os.path.join(scratch, "facts")
    a = spark.createDataFrame([_row(0, 100, "Lower", 5, 0, 1), _row(0, 100, "Lower", 5, 0, 1), _row(3, 100, "Upper", None, 0, 1)], SCHEMA)
    load_partitioned(a, path)
    load_partitioned(a, path)
    stored = read_partitioned_facts(spark, path, a.schema)
    assert sorted(stored.collect()) == sorted(a.distinct().collect())
    b = spark.createDataFrame([_row(3, 100, "Top", 7, 0, 1), _row(6, 100, "Top", 8, 0, 1)], SCHEMA)
    load_partitioned(b, path)
    stored = read_partitioned_facts(spark, path, a.schema)
    assert sorted((r.DR, r.Page) for r in stored.collect()) == [(0, "Lower"), (3, "Top"), (6, "Top")]
    assert sorted(os.listdir(os.path.join(path, "WECyc=100"))) == ["DR=0", "DR=3", "DR=6"]


def test_stored_rows_of_an_address_lie_together(spark, scratch):
    path = os.path.join(scratch, "facts")
    cells = spark.range(200_000).select(
        F.lit(0).cast("long").alias("DR"), F.lit(100).cast("long").alias("WECyc"), F.lit("Lower").alias("Page"),
        F.expr("if(id % 500 = 0, null, 10000000 + 1234567 * (id % 48))").alias("Block"),
        F.expr("if(id % 700 = 0, null, 1 + id div 48 % 162)").alias("WL"),
        F.lit(0).cast("long").alias("String"), (F.col("id") + 30000000).alias("Uid"), F.col("id").alias("FBC"),
        F.lit(T0).cast("timestamp_ntz").alias("measured_at"), F.lit(T0).cast("timestamp_ntz").alias("loaded_at"),
    ).repartition(4)
    load_partitioned(cells, path, row_group_bytes=1 << 15)
    stored = read_partitioned_facts(spark, path, cells.schema)
    assert stored.count() == 200_000 and stored.exceptAll(cells.select(stored.columns)).isEmpty()
    block, wl = 10000000 + 1234567 * 20, 80
    groups, may_hold = 0, {"Block": 0, "WL": 0, "both": 0}
    for f in glob.glob(f"{path}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            columns = {c["path_in_schema"]: c["statistics"] for c in meta.row_group(g).to_dict()["columns"]}
            inside = {k: columns[k]["min"] <= v <= columns[k]["max"] for k, v in (("Block", block), ("WL", wl))}
            groups += 1
            for k, v in {**inside, "both": all(inside.values())}.items():
                may_hold[k] += v
    assert groups > 50
    assert may_hold["both"] * 10 < groups and max(may_hold.values()) * 3 < groups


def test_rows_are_sorted_by_columns_only(spark, capsys):
    facts = spark.createDataFrame([_row(0, 100, "Lower", i, 0, 1, wl=i) for i in range(50)], SCHEMA)
    _laid_out(facts).explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Sort [" in line]
    assert len(sorts) == 1 and "CASE" not in sorts[0] and "_place" in sorts[0]


def test_upsert_newest_wins_and_replays_do_nothing(spark, scratch):
    root = os.path.join(scratch, "store")
    b1 = spark.createDataFrame([_row(0, 100, "Lower", 5, 10, 11), _row(0, 100, "Upper", 9, 1, 2)], SCHEMA)
    b2 = spark.createDataFrame([_row(0, 100, "Lower", 7, 20, 21), _row(0, 100, "Lower", 7, 20, 21), _row(0, 100, None, 1, 0, 1)], SCHEMA)
    late = spark.createDataFrame([_row(0, 100, "Lower", 99, 5, 40)], SCHEMA)  # measured earlier, loaded later
    assert upsert_batch(spark, root, b1, "b1")
    assert upsert_batch(spark, root, b2, "b2")
    assert not upsert_batch(spark, root, b2, "b2")
    assert upsert_batch(spark, root, late, "late")
    cur = {r.Page: (r.FBC, r.n_rows) for r in current(spark, root, b1.schema).collect()}
    assert cur == {"Lower": (7, 4), "Upper": (9, 1)}
    assert spark.read.parquet(os.path.join(root, "aside")).count() == 1


def test_late_readings_split_and_join_versions(spark, scratch):
    root = os.path.join(scratch, "store")
    loads = [
        [_row(0, 100, "Top", 5, 0, 1), _row(0, 100, "Top", 5, 10, 11), _row(0, 100, "Top", None, 30, 31)],
        [_row(0, 100, "Top", 9, 4, 40), _row(0, 100, "Top", 8, 4, 41), _row(0, 100, "Top", 7, 4, 41)],  # late: splits
        [_row(0, 100, "Top", 5, 4, 50)],  # corrects the late one: joins again
    ]
    want = [[(0, None, 5, 2)], [(0, 4, 5, 1), (4, 10, 8, 1), (10, None, 5, 1)], [(0, None, 5, 3)]]
    for i, (rows, versions) in enumerate(zip(loads, want)):
        batch = spark.createDataFrame(rows, SCHEMA)
        assert upsert_batch(spark, root, batch, f"b{i}", each_reading=True)
        upsert_batch(spark, root, batch, f"b{i} again", each_reading=True)
        got = cell_history(current(spark, root, batch.schema)).orderBy("valid_from").collect()
        hours = [tuple(None if t is None else (t - T0).total_seconds() / 3600 for t in (r.valid_from, r.valid_to)) for r in got]
        assert [(*h, r.FBC, r.n_readings) for h, r in zip(hours, got)] == versions


def test_cell_history_shuffles_and_sorts_stored_readings_once(spark, scratch, capsys):
    root = os.path.join(scratch, "store")
    batch = spark.createDataFrame([_row(0, 100, "Top", 5, 0, 1), _row(0, 100, "Top", 5, 10, 11)], SCHEMA)
    assert upsert_batch(spark, root, batch, "b", each_reading=True)
    capsys.readouterr()
    cell_history(current(spark, root, batch.schema)).explain()
    plan = capsys.readouterr().out.splitlines()
    assert len([line for line in plan if " Exchange " in line]) == 1
    assert len([line for line in plan if " Sort [" in line]) == 1


def test_upsert_leaves_other_conditions_alone(spark, scratch):
    root = os.path.join(scratch, "store")

    def files(condition):
        return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f"/{condition}" in d}

    upsert_batch(spark, root, spark.createDataFrame([_row(0, 100, "Lower", 5, 0, 1), _row(3, 100, "Top", 1, 0, 1)], SCHEMA), "a")
    before = files("WECyc=100/DR=0"), files("WECyc=100/DR=3")
    upsert_batch(spark, root, spark.createDataFrame([_row(3, 100, "Top", 2, 5, 6)], SCHEMA), "b")
    assert files("WECyc=100/DR=0") == before[0] and files("WECyc=100/DR=3") > before[1]
    rows = current(spark, root, spark.createDataFrame([], SCHEMA).schema).collect()
    assert {(r.DR, r.FBC, r.n_rows) for r in rows} == {(0, 5, 1), (3, 2, 2)}


def test_upsert_writes_stored_cells_again_only_now_and_then(spark, scratch):
    root = os.path.join(scratch, "store")
    written = []
    for i in range(6):
        batch = spark.createDataFrame([_row(0, 100, "Lower", i, i, i), _row(0, 100, "Top", i, 0, i, wl=i)], SCHEMA)
        assert upsert_batch(spark, root, batch, f"b{i}")
        written.append(spark.read.parquet(os.path.join(root, "cells")).count())
        got = {(r.Page, r.WL, r.FBC, r.n_rows) for r in current(spark, root, batch.schema).collect()}
        assert got == {("Lower", 1, i, i + 1), *(("Top", k, k, 1) for k in range(i + 1))}
    assert written == [2, 4, 6, 11, 13, 15]  # the fourth batch writes all five cells as one run


def test_upsert_reads_a_batch_once_for_the_rows_aside_and_once_to_merge(spark, scratch):
    root = os.path.join(scratch, "store")
    seen = spark.sparkContext.accumulator(0)

    def read(row):
        seen.add(1)
        return row

    reads = []
    for i in range(5):
        rows = [_row(0, 100, "Lower", i, i, i), _row(3, 100, "Top", i, i, i), _row(3, 100, None, i, i, i)]
        before = seen.value
        assert upsert_batch(spark, root, spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(read), SCHEMA), f"b{i}")
        reads.append((seen.value - before) / len(rows))
    assert reads == [2, 2, 2, 3, 2]  # the fourth also looks for conditions whose stored cells are due


def test_cells_merged_into_a_later_run_are_not_read(spark, scratch):
    root = os.path.join(scratch, "store")
    runs = []
    for i in range(5):
        batch = spark.createDataFrame([_row(0, 100, "Lower", i, i, i)], SCHEMA)
        assert upsert_batch(spark, root, batch, f"b{i}")
        files = current(spark, root, batch.schema).inputFiles()
        runs.append(len({f.split("run=")[1].split("/")[0] for f in files if "/cells/" in f}))
    assert runs == [1, 2, 3, 1, 2]


def test_upsert_of_batches_without_cells_or_conditions(spark, scratch):
    root = os.path.join(scratch, "store")
    empty = spark.createDataFrame([], SCHEMA)
    unkeyed = spark.createDataFrame([_row(0, 100, None, 1, 0, 1)], SCHEMA)
    assert upsert_batch(spark, root, empty, "empty") and upsert_batch(spark, root, unkeyed, "unkeyed")
    assert not upsert_batch(spark, root, empty, "empty")
    assert current(spark, root, empty.schema) is None
    assert upsert_batch(spark, root, spark.createDataFrame([_row(None, 100, "Top", 1, 0, 1)], SCHEMA), "no DR")
    assert current(spark, root, empty.schema).collect() == []
    mixed = spark.createDataFrame([_row(0, None, "Top", 2, 0, 1), _row(0, 100, "Top", 3, 0, 1)], SCHEMA)
    assert upsert_batch(spark, root, mixed, "mixed")
    assert [(r.DR, r.WECyc, r.FBC) for r in current(spark, root, empty.schema).collect()] == [(0, 100, 3)]


def test_streaming_daily_totals_resume_after_stop(spark, scratch):
    rows = [_row(0, 100 if i % 2 else 3000, "Lower", None if i % 5 == 0 else i, -24 * (i % 20), i) for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    df.where(F.col("FBC") % 2 == 0).write.parquet(os.path.join(landing, "c1"))
    run_daily_totals(spark, landing + "/*", df.schema, store, ckpt)
    df.where(~(F.col("FBC") % 2 == 0) | F.col("FBC").isNull()).write.parquet(os.path.join(landing, "c2"))
    run_daily_totals(spark, landing + "/*", df.schema, store, ckpt)
    run_daily_totals(spark, landing + "/*", df.schema, store, ckpt)  # nothing new: unchanged
    assert sorted(read_totals(spark, store).collect()) == sorted(daily_totals(df).collect())


def test_small_files_share_a_micro_batch(spark, scratch):
    df = spark.createDataFrame([_row(0, 100, "Lower", i, -24 * (i % 20), i) for i in range(60)], SCHEMA)
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    df.repartition(12).write.parquet(os.path.join(landing, "c1"))
    assert len(glob.glob(f"{landing}/c1/*.parquet")) == 12
    run_daily_totals(spark, landing + "/*", df.schema, store, ckpt)
    assert len(glob.glob(f"{store}/totals/run=*")) == 1  # one for each batch
    assert sorted(read_totals(spark, store).collect()) == sorted(daily_totals(df).collect())
