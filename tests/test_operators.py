import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flashframe.functions import cells
from flashframe.functions.arrays import elementwise, repeat_concat
from flashframe.functions.numeric import floor_div, floor_mod, safe_divide
from flashframe.operators import ordering, table, udfs, windows
from flashframe.operators.sums import exact_sum
from flashframe.sources.sinks import read_csv, write_csv
from flashframe.sweep.keys import pack2


def _rows(spark):
    # Keys with repeats, ties and NULLs, including a hot key holding most rows.
    data = [(1, t % 5, None if t % 7 == 0 else t) for t in range(60)]
    data += [(2, 1, 5), (2, 1, 5), (2, 1, None), (3, None, 4)]
    return spark.createDataFrame(data, "k bigint, t bigint, v bigint")


def test_number_rows_is_a_gapless_global_order(spark):
    df = _rows(spark)
    order = ordering.order_spec(["t", "k", "v"])
    got = ordering.number_rows(df, order, "pos", n_buckets=5)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)) - 1)
    assert sorted(got.collect()) == sorted(want.select("pos", *df.columns).collect())
    assert [r.pos for r in got.collect()] == list(range(df.count()))  # partitions come in order


def test_number_rows_descending_with_nulls_last(spark):
    df = _rows(spark)
    order = ordering.order_spec(["v", "k", "t"], descending=["v"])
    got = [r.v for r in ordering.number_rows(df, order).orderBy("pos").collect()]
    non_null = [v for v in got if v is not None]
    assert non_null == sorted(non_null, reverse=True) and got[len(non_null):] == [None] * (len(got) - len(non_null))


def test_running_total_equals_plain_window(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    data = [(k, base + dt.timedelta(hours=7 * i % 100), None if i % 9 == 0 else i) for i in range(80) for k in (1, 2) if k == 1 or i % 3 == 0]
    df = spark.createDataFrame(data, "k bigint, t timestamp_ntz, v bigint")
    got = windows.running_total(df, ["k"], "t", "v", "r")
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("r", F.sum("v").over(w))
    assert sorted(got.select("k", "t", "v", "r").collect()) == sorted(want.collect())


@pytest.mark.parametrize("bucket_rows", [1, 2, 3, 7])
def test_running_total_across_small_buckets(spark, bucket_rows):
    # A hot key spanning many buckets, repeated order values, NULL values,
    # a NULL key and NULL order values (which sort last).
    data = [(1, t // 2, None if t % 4 == 1 else t) for t in range(40)]
    data += [(2, 5, 3), (2, 5, 3), (2, None, 4), (2, 1, None)]
    data += [(None, 1, 2), (None, 1, None), (None, 3, 5), (3, 2, None)]
    df = spark.createDataFrame(data, "k bigint, t bigint, v bigint")
    got = windows.running_total(df, ["k"], "t", "v", "r", bucket_rows=bucket_rows)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    want = df.withColumn("r", F.sum("v").over(w))
    assert Counter(got.collect()) == Counter(want.collect())


def test_interpolate_by_position(spark):
    df = spark.createDataFrame([(1, p, v) for p, v in enumerate([None, 10, None, None, 40, None])], "k bigint, p bigint, v bigint")
    out = windows.interpolate_by_position(df, ["k"], [F.col("p")], "v", "f").orderBy("p")
    assert [r.f for r in out.collect()] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def _positional_rows(spark):
    # A hot key with long NULL runs across bucket edges, a NULL key, exact repeats
    # and a key with no counted value at all.
    data = [(1, t, None if t % 5 in (1, 2, 3) or 20 <= t < 37 else t * 3) for t in range(90)]
    data += [(2, 4, 7), (2, 4, 7), (2, 1, None), (2, 9, 2), (2, 9, None)]
    data += [(None, 1, 5), (None, 2, None), (None, 3, 11), (4, 1, None), (4, 2, None)]
    return spark.createDataFrame(data, "k bigint, t bigint, v bigint")


def _plain_interpolation(df):
    w = Window.partitionBy("k").orderBy("t", F.col("v").asc_nulls_last())
    rows = sorted(df.withColumn("p", F.row_number().over(w)).collect(), key=lambda r: (r.k is None, r.k or 0, r.p))
    out = []
    for i, r in enumerate(rows):
        same = [x for x in rows if x.k == r.k]
        before = [x for x in same if x.p <= r.p and x.v is not None]
        after = [x for x in same if x.p >= r.p and x.v is not None]
        if r.v is not None:
            f = float(r.v)
        elif not before:
            f = None
        elif not after:
            f = float(before[-1].v)
        else:
            a, b = before[-1], after[0]
            f = a.v + (b.v - a.v) * (r.p - a.p) / (b.p - a.p)
        out.append((r.k, r.t, r.v, f))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bucket_rows", [1, 4, 7, 1 << 20])
def test_bucketed_interpolation_matches_per_key_positions(spark, bucket_rows):
    df = _positional_rows(spark)
    order = ordering.order_spec(["t", "v"])
    got = windows.interpolate_by_position(df, ["k"], order, "v", "f", bucket_rows=bucket_rows)
    assert got.columns == ["k", "t", "v", "f"]
    got_rows = sorted(((r.k, r.t, r.v, r.f) for r in got.collect()), key=repr)
    want = _plain_interpolation(df)
    assert len(got_rows) == len(want) == df.count()
    for g, w in zip(got_rows, want):
        assert g[:3] == w[:3] and (g[3] is None) == (w[3] is None) and (g[3] is None or abs(g[3] - w[3]) < 1e-9)


def test_interpolated_rows_are_not_joined_to_what_other_buckets_hold(spark, capsys):
    order = ordering.order_spec(["t", "v"])
    got = windows.interpolate_by_position(_positional_rows(spark), ["k"], order, "v", "f", bucket_rows=7)
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize("bucket_rows", [1, 2, 5, 1 << 20])
def test_bucketed_trailing_mean_matches_plain_window(spark, bucket_rows):
    df = _positional_rows(spark)
    order = ordering.order_spec(["t", "v"])
    got = windows.trailing_mean(df, ["k"], order, "v", 3, "m", bucket_rows=bucket_rows)
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(-2, 0)
    want = df.withColumn("m", F.avg("v").over(w))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_top_n_per_group_keeps_ties_as_separate_ranks(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (1, 9), (2, 1)], "g bigint, v bigint")
    out = ordering.top_n_per_group(df, ["g"], [F.col("v").desc()], 3)
    assert sorted((r.g, r.rank, r.v) for r in out.collect()) == [(1, 1, 9), (1, 2, 5), (1, 3, 5), (2, 1, 1)]


def test_first_rows(spark):
    out = ordering.first_rows(_rows(spark), ordering.order_spec(["v", "k"]), 3).orderBy("pos").collect()
    assert [r.pos for r in out] == [0, 1, 2] and [r.v for r in out] == [1, 2, 3]


def test_drop_and_rename_reject_unknown_columns(spark):
    df = _rows(spark)
    with pytest.raises(ValueError):
        table.drop_columns(df, ["nope"])
    assert table.drop_columns(df, ["nope", "v"], missing_ok=True).columns == ["k", "t"]
    with pytest.raises(ValueError):
        table.rename_columns(df, {"nope": "x"})


def test_delete_where_keeps_unknown_rows_and_update_where(spark):
    df = spark.createDataFrame([(1,), (30,), (None,)], "v bigint")
    assert sorted(r.v for r in table.delete_where(df, F.col("v") < 20).collect() if r.v) == [30]
    assert table.delete_where(df, F.col("v") < 20).count() == 2
    upd = table.update_where(df, "v", F.col("v") > 10, F.lit(0).cast("long"))
    assert sorted((r.v for r in upd.collect()), key=lambda x: (x is None, x)) == [0, 1, None]


def test_case_first_match_and_categorical(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (None,)], "s bigint")
    pick = table.case_first_match([F.col("s") == 0, F.col("s") >= 0], [F.lit("a"), F.lit("b")], F.lit("z"))
    assert [r[0] for r in df.select(pick).collect()] == ["a", "b", "b", "z"]
    with pytest.raises(ValueError):
        table.case_first_match([F.lit(True)], [])
    pages = spark.createDataFrame([("Upper",), ("upper",), (None,), ("Top",)], "p string")
    v, c = table.to_categorical(F.col("p"), ["Lower", "Middle", "Upper", "Top"])
    assert [tuple(r) for r in pages.select(v, c).collect()] == [("Upper", 2), (None, -1), (None, -1), ("Top", 3)]


def test_numeric_rules(spark):
    df = spark.createDataFrame([(-7, 4), (7, 0), (None, 2), (8, -4)], "a bigint, b bigint")
    out = df.select(floor_div("a", 4).alias("q"), floor_mod("a", 4).alias("r"), safe_divide(F.col("a"), F.col("b")).alias("d")).collect()
    assert [(r.q, r.r) for r in out] == [(-2, 1), (1, 3), (None, None), (2, 0)]
    assert [r.d for r in out] == [-1.75, None, None, -2.0]
    with pytest.raises(ValueError):
        floor_div("a", 0)


def test_elementwise_arrays(spark):
    df = spark.createDataFrame([([1, 2, None], [3, 0, 1])], "a array<bigint>, b array<bigint>")
    r = df.select(elementwise(F.col("a"), F.col("b"), "+").alias("s"), elementwise(F.col("a"), F.col("b"), "/").alias("q")).first()
    assert r.s == [4, 2, None] and r.q == [1 / 3, None, None]
    bad = spark.createDataFrame([([1, 2], [3])], "a array<bigint>, b array<bigint>")
    with pytest.raises(Exception):
        bad.select(elementwise(F.col("a"), F.col("b"), "+")).collect()


def test_packed_key_orders_like_the_pair(spark):
    vals = [(a, b) for a in (-(2**63), -3, 0, 2, 2**62, None) for b in (-(2**63), -5, 7, 2**63 - 1)]
    df = spark.createDataFrame(vals, "a bigint, b bigint")
    keyed = df.select("a", "b", pack2(F.col("a"), F.col("b"), major_abs=True, major_nulls_last=True).alias("k")).collect()
    got = [(r.a, r.b) for r in sorted(keyed, key=lambda r: r.k)]
    want = sorted(vals, key=lambda p: (p[0] is None, abs(p[0]) if p[0] is not None else 0, p[1]))
    assert got == want


@pytest.mark.parametrize("bucket_rows", [1, 3, 1 << 20])
def test_bucketed_cycle_position_matches_row_number(spark, bucket_rows):
    df = _positional_rows(spark)
    order = ordering.order_spec(["t", "v"])
    got = windows.cycle_position(df, ["k"], order, 4, "pos", "cycle", bucket_rows=bucket_rows)
    assert got.columns == ["k", "t", "v", "pos", "cycle"]
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("pos", (F.row_number().over(w) - 1).cast("long")).withColumn("cycle", F.col("pos") % 4)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_repeat_concat_appends_copies(spark):
    # One large value followed by many tiny ones, as in an order-dependent sum.
    df = spark.createDataFrame([([1.0e8], 1.0e-8), ([], 2.0), (None, 1.0)], "a array<double>, v double")
    got = [r.x for r in df.select(repeat_concat(F.col("a"), F.col("v"), 3).alias("x")).collect()]
    assert got == [[1.0e8, 1.0e-8, 1.0e-8, 1.0e-8], [2.0, 2.0, 2.0], None]


def test_numbers_keep_all_digits(spark):
    # Made-up cells at the edge of what doubles can hold.
    big = 9007199254740993
    df = spark.createDataFrame([(1, big, None), (1, None, 1), (2, big, big)], "k long, a long, b long").coalesce(1)
    assert {r[0] for r in df.select(udfs.apply_column(df, "a", lambda s: s + 2, "bigint")).collect()} == {big + 2, None}
    total = udfs.apply_row(df, ["a", "b"], lambda rows: rows.sum(axis=1, min_count=1), "bigint")
    assert [r[0] for r in df.select(total).collect()] == [big, 1, 2 * big]
    largest = udfs.apply_group(df, ["k"], lambda g: g[["k", "a"]].sort_values("a").head(1), "k bigint, a bigint")
    assert {tuple(r) for r in largest.collect()} == {(1, big), (2, big)}

    texts = [str(big), " -2.7 ", "62.5", "1e3", "nan", None, "0." + "9" * 30, "9223372036854775807", "1e30"]
    cells_ = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in cells_.select(cells.truncate_to_integer(F.col("t"))).collect()]
    assert got == [big, -2, 62, 1000, None, None, 0, 2**63 - 1, None]


def test_exact_sums(spark):
    def total(*texts):
        df = spark.createDataFrame([("x", t) for t in texts], "k string, t string").repartition(3)
        return tuple(exact_sum(df, ["k"], F.col("t")).first())[1:]

    assert total(*["0.00000000004"] * 10) == (10, Decimal("0.0000000004"))
    assert total("1e25", "-0.5", "0.25", "abc", None) == (3, Decimal("9999999999999999999999999.75"))
    assert total("1e30", "1") == total(*["9e27"] * 2) == (2, None)


def test_buckets_follow_the_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BUCKET_ROWS", 100)
    monkeypatch.setattr(ordering, "MAX_COPIES", 7)
    assert ordering.bucket_count(spark.range(800)) == 8 < ordering.bucket_count(spark.range(5000)) == 50
    copies = spark.range(2500).select((F.col("id") % 3).alias("v"))
    numbered = ordering.number_rows(copies, ordering.order_spec(["v"]), "pos")
    assert [r.v for r in sorted(numbered.collect())] == sorted(i % 3 for i in range(2500))
    assert [r.pos for r in sorted(numbered.collect())] == list(range(2500))


def test_csv_export_keeps_every_value(spark, scratch):
    texts = [None, "", " ", "a,b", 'say "hi"', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "  padded  ", "ünï 😀", "#x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for _ in range(2):
        write_csv(df, os.path.join(scratch, "out"))
    assert [r.t for r in sorted(read_csv(spark, os.path.join(scratch, "out"), df.schema).collect())] == texts
