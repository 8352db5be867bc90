"""Windowed computations per key that stay balanced when one key is huge.

A window partitioned by a device id sends all of that device's rows to one
task; a device holding a third of the table would make that task the whole
job.  Every window here instead numbers the whole table in (key, order)
without a single-task window, cuts the positions into buckets of a fixed
number of rows and works per (bucket, key); what a frame needs from earlier
or later buckets travels as a few context rows or through a small per-bucket
summary.  :func:`running_total` first sums rows per (key, order value)
(partial aggregation merges repeats before any shuffle), so its buckets
count distinct order values and a burst of rows with one timestamp costs one
row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashframe.operators import ordering


# Rows per position bucket in the positional windows below: a hot key is cut
# into buckets of this many rows, and each bucket is one window partition.
BUCKET_ROWS = 1 << 20


def _position_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket_rows: int, n_ranges: int | None = None
) -> DataFrame:
    """Add ``_pos`` (row position over the whole table in (keys, order)) and
    ``_b`` (``_pos`` div ``bucket_rows``).

    Rows of one key get consecutive positions, so differences of ``_pos``
    within a key equal differences of the key's own row numbers; numbering
    the whole table avoids a window that holds a key in one task.
    """
    key_order = [F.col(k).asc_nulls_last() for k in keys]
    numbered = ordering.number_rows(df, [*key_order, *order], "_pos", n_ranges)
    return numbered.withColumn("_b", F.expr(f"_pos div {int(bucket_rows)}"))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``out_col``: sum of non-NULL ``value_col`` over rows of the same keys
    (NULL keys form a group) whose ``order_col`` is at or before this row's,
    NULL order values last; ties share one total.  NULL while no such row has
    a value.

    Each bucket holds at most ``bucket_rows`` distinct (key, order value)
    pairs; a bucket's carry-in is the sum of the key's earlier buckets, from a
    window over one summary row per (key, bucket).
    """
    keys = list(keys)
    per_value = df.groupBy(*keys, order_col).agg(
        F.sum(value_col).alias("_s"), F.count(value_col).alias("_c")
    )
    # Counting the table's own rows needs no aggregate, and there are no fewer of them.
    n_ranges = ordering.bucket_count(df)
    nb = _position_buckets(per_value, keys, [F.col(order_col).asc_nulls_last()], bucket_rows, n_ranges)
    per_bucket = nb.groupBy(*keys, "_b").agg(F.sum("_s").alias("_bs"), F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *[F.col(k).alias(f"_ck_{k}") for k in keys],
        F.col("_b").alias("_cb"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_carry_s"),
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_carry_c"),
    )
    within = Window.partitionBy("_b", *keys).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = nb.withColumns(
        {"_rs": F.coalesce(F.sum("_s").over(within), F.lit(0)), "_rc": F.sum("_c").over(within)}
    )
    same_bucket = [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys] + [F.col("_b") == F.col("_cb")]
    totals = local.join(carry, same_bucket, "inner").select(
        *[F.col(k).alias(f"_tk_{k}") for k in keys],
        F.col(order_col).alias("_t_order"),
        F.when(F.col("_rc") + F.col("_carry_c") > 0, F.col("_rs") + F.col("_carry_s")).alias(out_col),
    )
    same_value = [F.col(k).eqNullSafe(F.col(f"_tk_{k}")) for k in keys] + [
        F.col(order_col).eqNullSafe(F.col("_t_order"))
    ]
    return df.join(totals, same_value, "left").select(*df.columns, out_col)


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    n: int,
    out_col: str,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Mean of non-NULL ``value_col`` over this row and the ``n - 1`` rows
    before it in ``order`` within the same keys.

    ``order`` with ``keys`` must decide between any two rows that are not
    identical.  Each key is cut into position buckets; a row is also sent
    as context to the later buckets whose frames reach back to it (at most
    ``n - 1`` rows per bucket edge), so every frame is complete inside one
    (bucket, key) window partition.
    """
    if n < 1:
        raise ValueError("window length must be at least 1")
    cols = df.columns
    nb = _position_buckets(df, keys, order, bucket_rows)
    # A row at position p lies in the frames of rows p .. p + n - 1: it goes to
    # its own bucket and to each later bucket those rows fall in.
    reach = F.expr(f"(_pos + {n - 1}) div {int(bucket_rows)}")
    spread = nb.withColumn("_wb", F.explode(F.sequence(F.col("_b"), reach)))
    w = Window.partitionBy("_wb", *keys).orderBy("_pos").rowsBetween(1 - n, 0)
    out = spread.withColumn(out_col, F.avg(value_col).over(w)).where(F.col("_wb") == F.col("_b"))
    return out.select(*cols, out_col)


def interpolate_by_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    out_col: str,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Fill NULL ``value_col`` linearly by row position within each key.

    Between counted rows (p0, v0) and (p1, v1): v0 + (v1 - v0) * (p - p0) / (p1 - p0);
    after the last counted row: v0; before the first: NULL.

    The nearest counted rows are found inside each (bucket, key) window
    partition with running frames only (the "next" one over descending
    positions).  Where a key goes on in other buckets, its last counted row
    before a bucket and its first one after it are sent there as context rows,
    at most two per (key, bucket), so the rows themselves need no join.
    """
    cols = df.columns
    nb = _position_buckets(df, keys, order, bucket_rows)
    known = F.when(F.col(value_col).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value_col).alias("v")))
    summary = nb.groupBy(*keys, "_b").agg(F.max(known).alias("_last"), F.min(known).alias("_first"))
    per_key = Window.partitionBy(*keys)
    earlier = per_key.orderBy(F.col("_b").asc()).rowsBetween(Window.unboundedPreceding, -1)
    later = per_key.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nearest = F.array(F.last("_last", True).over(earlier), F.last("_first", True).over(later))
    context = (
        summary.select(*keys, "_b", nearest.alias("_nearest"))
        .select(*keys, "_b", F.explode("_nearest").alias("_k"))
        .where(F.col("_k").isNotNull())
        .select(*keys, "_b", F.col("_k.p").alias("_pos"), F.col("_k.v").alias(value_col))
    )

    part = Window.partitionBy("_b", *keys)
    back = part.orderBy(F.col("_pos").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = part.orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted_pos = F.when(F.col(value_col).isNotNull(), F.col("_pos"))
    filled = nb.unionByName(context, allowMissingColumns=True).withColumns(
        {
            "_p0": F.last(counted_pos, True).over(back),
            "_v0": F.last(value_col, True).over(back).cast("double"),
            "_p1": F.last(counted_pos, True).over(ahead),
            "_v1": F.last(value_col, True).over(ahead).cast("double"),
        }
    )
    v0, v1, p0, p1 = (F.col(c) for c in ("_v0", "_v1", "_p0", "_p1"))
    value = (
        F.when(F.col(value_col).isNotNull(), F.col(value_col).cast("double"))
        .when(p0.isNull(), F.lit(None).cast("double"))
        .when(p1.isNull(), v0)
        .otherwise(v0 + (v1 - v0) * (F.col("_pos") - p0).cast("double") / (p1 - p0).cast("double"))
    )
    # A context row's position lies in another bucket.
    own = filled.where(F.expr(f"_pos div {int(bucket_rows)}") == F.col("_b"))
    return own.select(*cols, value.alias(out_col))


def cycle_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    pos_col: str,
    cycle_col: str,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """0-based position within each group and that position modulo ``n``.

    A row's place in its group is its position over the whole table minus the
    group's first position.  The first position comes from a per-(key,
    bucket) minimum, so the join back is on (key, bucket) and a hot group is
    spread over its buckets.
    """
    cols = df.columns
    nb = _position_buckets(df, keys, order, bucket_rows)
    starts = nb.groupBy(*keys, "_b").agg(F.min("_pos").alias("_bmin"))
    first = starts.select(
        *[F.col(k).alias(f"_ck_{k}") for k in keys],
        F.col("_b").alias("_cb"),
        F.min("_bmin").over(Window.partitionBy(*keys)).alias("_start"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys] + [F.col("_b") == F.col("_cb")]
    pos = (F.col("_pos") - F.col("_start")).cast("long")
    return nb.join(first, same, "inner").select(
        *cols, pos.alias(pos_col), F.pmod(pos, F.lit(n)).alias(cycle_col)
    )
