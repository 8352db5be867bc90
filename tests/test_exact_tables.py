"""Exact sums of floats, arithmetic by position, damaged archives, quoted CSV trees and withdrawals."""

import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flashframe.operators.joins import combine_by_position
from flashframe.operators.sums import float_parts, sum_float_parts
from flashframe.plans import quality
from flashframe.sources.archive import load_archive
from flashframe.sources.tables import read_table
from flashframe.sources.withdrawal import create_table, current_rows, withdraw, withdrawn_rows
from tests.oracle import data_dir


def test_float_sums_equal_fsum_on_any_partitioning(spark):
    rng = random.Random(3)
    groups = {
        "tiny beside large": [1e8] + [1e-8] * 2000 + [-1e8],
        "every size": [rng.uniform(-1, 1) * 2.0 ** rng.randrange(-1074, 1020) for _ in range(3000)],
        "cancels": [1e308, 1.5, -1e308, 5e-324],
        "powers": [2.0**k for k in range(-1074, 1000, 7)],
        "zeros": [0.0, -0.0],
        "half way": [1.0, 2.0**-53, 2.0**-1000],
    }
    rows = [(k, v) for k, values in groups.items() for v in values]
    rows += [("none", None), ("none", math.nan), ("none", math.inf), ("too large", 1.7e308), ("too large", 1.7e308)]
    rng.shuffle(rows)
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "k string, v double").repartition(parts)
        got = {r.k: (r.n, r.total) for r in sum_float_parts(float_parts(df, ["k"], F.col("v")), ["k"]).collect()}
        want = {k: (len(values), math.fsum(values)) for k, values in groups.items()}
        assert got == want | {"none": (0, None), "too large": (2, None)}


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_control_totals_equal_fsum(spark, size):
    d = data_dir(size)
    cells = read_table(spark, d, "quotations").select("file_id", "tracking_marker", "read_crinkle", "tape_temp", "ink_cycle")
    want = {}
    for row in cells.collect():
        for column, cell in list(row.asDict().items())[1:]:
            for file_id in (row.file_id, None):
                values = want.setdefault((file_id, column), [])
                text = (cell or "").strip()
                if text and set(text) <= set("0123456789.eE+-"):
                    try:
                        values.append(float(text))
                    except ValueError:
                        pass
    got = {(r.file_id, r.column_name): (r.n_values, r.total) for r in quality.quotation_control_totals(spark, d).collect()}
    assert got == {k: (len(v), math.fsum(v) if v else None) for k, v in want.items()}


def test_tables_of_different_length_combine_like_pandas(spark):
    a = pd.DataFrame({"position": range(4), "x": [1.0, 2.0, None, 4.0], "only a": [1.0] * 4})
    b = pd.DataFrame({"position": range(6), "x": [5.0, 0.0, 7.0, 8.0, 9.0, 1.0], "only b": [2.0] * 6})
    both = combine_by_position(*[spark.createDataFrame(t.astype(object).where(t.notna(), None)) for t in (a, b)])
    x, y = a.set_index("position"), b.set_index("position")
    for op, want in {"add": x + y, "sub": x - y, "mul": x * y, "div": x / y.replace(0, math.nan)}.items():
        got = both.where(F.col("op") == op).drop("op").toPandas().set_index("position").sort_index().astype(float)
        pd.testing.assert_frame_equal(got[sorted(got)], want[sorted(want)], check_index_type=False)


def test_archive_takes_whole_files_only(spark, scratch):
    root = os.path.join(scratch, "in")
    os.makedirs(os.path.join(root, "deep", "er"))
    whole = pd.DataFrame({"b": ["x", "x", None], "a": [1, 1, 2]})
    whole.to_parquet(os.path.join(root, "whole.parquet"))
    whole[["a"]].to_parquet(os.path.join(root, "deep", "er", "fewer.parquet"))
    whole[:0].to_parquet(os.path.join(root, "no_lines.parquet"))
    content = open(os.path.join(root, "whole.parquet"), "rb").read()
    # Made-up damage: cut off, overwritten in the middle of the lines, and four bytes long.
    for name, data in {"cut": content[: len(content) // 2], "hole": content[:4] + bytes(60) + content[64:], "tiny": content[:4]}.items():
        with open(os.path.join(root, f"{name}.parquet"), "wb") as f:
            f.write(data)
    lines, files = load_archive(spark, root, StructType.fromDDL("a long, b string"), os.path.join(scratch, "out"))
    rows = [(os.path.basename(r.file_path), r.a, r.b) for r in lines.collect()]
    assert sorted(rows, key=str) == sorted(
        [("whole.parquet", 1, "x")] * 2 + [("whole.parquet", 2, None)] + [("fewer.parquet", a, None) for a in (1, 1, 2)], key=str
    )
    got = {os.path.basename(r.file_path): (r.n_lines, r.reason is None) for r in files.collect()}
    assert got == {
        "whole.parquet": (3, True), "fewer.parquet": (3, True), "no_lines.parquet": (0, True),
        "cut.parquet": (None, False), "hole.parquet": (None, False), "tiny.parquet": (None, False),
    }


def test_withdrawn_rows_leave_files_alone_and_replays_do_nothing(spark, scratch):
    root = os.path.join(scratch, "table")
    df = spark.range(1000).selectExpr("id", "id % 10 as k", "if(id % 7 = 0, null, 'v') as v").union(spark.sql("select 5000L, null, 'v'"))
    create_table(df, root)

    def files():
        return {f: os.stat(os.path.join(root, "rows", f)).st_mtime_ns for f in os.listdir(os.path.join(root, "rows"))}

    before, schema = files(), df.schema
    assert withdrawn_rows(spark, root, schema).count() == 0
    keys = spark.createDataFrame([(3,), (3,), (77,), (None,)], "k long")
    for _ in range(2):
        withdraw(spark, root, schema, keys)
        assert sorted(current_rows(spark, root, schema).collect()) == sorted(df.where("k is null or k <> 3").collect())
        assert sorted(withdrawn_rows(spark, root, schema).collect()) == sorted(df.where("k = 3").collect())
    withdraw(spark, root, schema, spark.createDataFrame([(4,)], "k long"))
    assert current_rows(spark, root, schema).count() == 801 and withdrawn_rows(spark, root, schema).count() == 200
    # A withdrawal that stopped before its ledger row counts for nothing.
    df.where("k = 5").selectExpr("*", "'f' as _file", "0L as _place").write.parquet(f"{root}/moved/run=stopped")
    assert withdrawn_rows(spark, root, schema).count() == 200
    assert files() == before
