"""Row order over a whole table without moving it into one task.

pandas numbers rows by position; a Spark window without ``partitionBy``
would do the same by sending every row to a single task.  Here the table is
range-partitioned on the order, each partition is sorted, and a row's
position is its partition's offset (from a tiny per-partition count table
that is broadcast) plus its place in the partition.  Exact repeated rows are
counted once and expanded at the end, so a block of copies costs one row in
the shuffle.

The counts and the rows must see the same range buckets.  Two separately
planned range exchanges each sample their own bounds, and those differ when
the input order is not fixed, so the sorted buckets are checkpointed once to
the shared checkpoint folder and both read that copy.  A lost executor
re-reads the checkpoint instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashframe.session import ensure_checkpointing

BUCKET_ROWS = 1 << 21
MAX_COPIES = 1 << 20
_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row in partition


def order_spec(cols: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Ascending NULLs-last order on ``cols``; names in ``descending`` sort
    descending, still NULLs last."""
    out = []
    for c in cols:
        out.append(F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_last())
    return out


def bucket_count(df: DataFrame) -> int:
    """How many range buckets keep each near ``BUCKET_ROWS`` rows, whatever the table's size."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-df.count() // BUCKET_ROWS))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    pos_col: str = "pos",
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``pos_col`` = 0-based position of each row in ``order`` over the whole table.

    ``order`` must decide between any two rows that are not identical; rows
    equal on the whole order take consecutive positions.  The result's
    partitions are range buckets in order and sorted within, so reading it in
    partition order gives the rows in position order.
    """
    cols = df.columns
    spark = df.sparkSession
    n = n_buckets or bucket_count(df)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_all"))
    # Very many copies of a row are dealt out in several parts.
    part = F.sequence(F.lit(0).cast("long"), F.expr(f"(_all - 1) div {MAX_COPIES}"))
    counted = counted.withColumn("_copies_part", F.explode(part)).withColumn(
        "_copies", F.least(F.lit(MAX_COPIES), F.col("_all") - F.col("_copies_part") * MAX_COPIES).cast("long")
    )
    order = [*order, F.col("_copies_part")]
    ensure_checkpointing(spark)
    ranged = counted.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    sizes = ranged.groupBy(F.spark_partition_id().alias("_part")).agg(F.sum("_copies").alias("_size"))
    # One row per range bucket: a window over it is tiny.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    rows = (
        ranged.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumns(
            {
                "_part": F.shiftright("_mid", _LOCAL_BITS).cast("int"),
                "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
            }
        )
    )
    out = rows.join(F.broadcast(offsets), "_part", "inner")
    return out.select((F.col("_offset") + F.col("_local")).cast("long").alias(pos_col), *cols)


def curve_place(df: DataFrame, cols: Sequence[str], bits: int = 5) -> Column:
    """Each row's place on a Z-order curve through the numeric ``cols``, for sorting rows before a write.

    Rows near each other on the curve are near in every column, so a filter on any of them finds
    its rows in few places.  Each column is cut into ``2**bits`` ranges of about equal numbers of
    rows, whose limits come from a quantile sketch of ``df``.  A NULL counts as lowest.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    place = F.lit(0).cast("long")
    for i, (c, limits) in enumerate(zip(cols, df.approxQuantile(list(cols), shares, 2.0**-bits / 4), strict=True)):
        # Limits repeat where one value has many rows.
        above = [F.when(F.col(c) >= limit, 1).otherwise(0) for limit in sorted(set(limits))]
        number = reduce(add, above, F.lit(0))
        for bit in range(bits):
            one = F.shiftright(number, bit).bitwiseAND(1).cast("long")
            place = place.bitwiseOR(F.shiftleft(one, bit * len(cols) + i))
    return place


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based rank.

    Ties get distinct ranks (row_number).  Spark plans a per-partition
    group limit before the shuffle, so a huge group sends only ``n`` rows per
    input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_rows(df: DataFrame, order: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps n rows) with 0-based positions."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(pos_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
