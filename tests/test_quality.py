import os
import uuid

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flashframe.functions.cells import fits, is_missing, parse_decimal
from flashframe.plans import quality
from flashframe.quality.validate import reconcile_precision, validate_columns, validate_primary_key, validate_values

INDEX = "file_id bigint, path string, header string, n_bytes bigint, modified_at timestamp_ntz, tester string"
T = dt.datetime(2026, 2, 1)

# Made-up quotation cells for the tests; the third file has a bad integer and an extra column.
GOOD = [
    (1, "1", "10", "3", "0", " 96", "0.326", "0.259", "40", "3 mon", "25", "3000"),
    (1, "2", "11", "3", "1", "97", "1", "1e-3", "60", "3mon", "62.5", "1250"),
    (1, "2", "11", "3", "1", "97", "1", "1e-3", "60", "3mon", "62.5", "1250"),
]
BAD = [(2, "3", "abc", "3", "0", "1", "0.1", "0.2", "1.5", "2w", "NaN", "1")]
from tests.oracle import data_dir


def _new(folder):
    return os.path.join(folder, uuid.uuid4().hex)


def test_cell_rules(spark):
    cells = [" 12 ", "+3", "1.5", "1,5", "--", "abc", "NaN", "n/a", "", None, "99999999999999999999", "1e5", ".5"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    out = df.select(is_missing(F.col("c")).alias("m"), fits(F.col("c"), "integer").alias("i"), fits(F.col("c"), "float").alias("f")).collect()
    missing = [r.m for r in out]
    assert missing == [False] * 6 + [True] * 4 + [False] * 3
    assert [r.i for r in out][:6] == [True, True, False, False, False, False]
    assert out[10].i is False and out[11].f is True and out[12].f is True and out[3].f is False


def test_primary_key_report(spark):
    lines = spark.createDataFrame([("1",), (" 1",), ("2",), ("x",), (None,)], "ID string")
    got = sorted((r.ID, r.n_rows) for r in validate_primary_key(lines).collect() if r.ID is not None)
    nulls = [r.n_rows for r in validate_primary_key(lines).collect() if r.ID is None]
    assert got == [(1, 2)] and nulls == [2]


def test_reconcile_precision_and_exact_sum(spark):
    df = spark.createDataFrame([("0.125", "0.1251"), ("2.675", "2.675"), ("x", "1")], "a string, b string")
    rep = {r.d: (r.n_rows, r.n_equal) for r in reconcile_precision(df, "a", "b", 5).collect()}
    assert rep[1] == (2, 2) and rep[4] == (2, 1)
    # Exact decimal sums do not depend on order: one large value and many small ones.
    vals = ["100000000"] + ["0.00000001"] * 127
    d = spark.createDataFrame([(v,) for v in vals], "v string")
    total = lambda frame: frame.select(F.sum(parse_decimal(F.col("v"), 10))).first()[0]
    assert total(d) == total(d.repartition(7).orderBy(F.rand(3))) and str(total(d)) == "100000000.0000012700"


def test_clean_condition_files_load(spark):
    rows = quality.condition_validated_load(spark, data_dir("sf0.001"))
    assert rows.count() == 5
