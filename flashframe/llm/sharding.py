"""Document shards from a consistent-hash ring with bounded loads.

The ring has ``CELLS`` positions.  Every shard owns ``replicas`` virtual nodes
on it, and a document belongs to the first node clockwise of its hash.  A
shard takes documents up to its quota; documents beyond it continue clockwise
to the next node whose shard has room.  Quotas add up to the number of
documents and differ by at most one, so counts do too, and only the overflow
of crowded shards is placed away from its own node.

Where documents go is decided from one count per ring position, a table of
fixed size.  The documents themselves are moved once, to the task that numbers
their ring position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14

# The walk over the virtual nodes, twice round the ring.  Overflow waiting from
# earlier nodes fills the room that the node's shard has left, first come first
# served; each filling is one segment of the overflow.
_WALK = """
aggregate(
  concat(nodes, transform(nodes, n -> named_struct('shard', n.shard, 'overflow', 0L))),
  named_struct('room', room, 'placed', 0L, 'waiting', 0L,
    'segments', cast(array() as array<struct<start: bigint, stop: bigint, shard: int, slot: bigint>>)),
  (s, n) -> if(s.waiting = 0 or s.room[n.shard] = 0,
    named_struct('room', s.room, 'placed', s.placed, 'waiting', s.waiting + n.overflow,
      'segments', s.segments),
    named_struct(
      'room', transform(s.room, (r, i) -> if(i = n.shard, r - least(r, s.waiting), r)),
      'placed', s.placed + least(s.waiting, s.room[n.shard]),
      'waiting', s.waiting - least(s.waiting, s.room[n.shard]) + n.overflow,
      'segments', concat(s.segments, array(named_struct(
        'start', s.placed, 'stop', s.placed + least(s.waiting, s.room[n.shard]),
        'shard', n.shard, 'slot', quota[n.shard] - s.room[n.shard]))))),
  s -> s.segments)
"""


def _ring(counts: DataFrame, n_shards: int, replicas: int) -> DataFrame:
    """Ring positions with their count, the node ahead (``arc``) and its ``shard``."""
    spark = counts.sparkSession
    nodes = (
        spark.range(n_shards * replicas)
        .select(
            F.pmod(F.xxhash64(F.lit("node"), F.col("id")), F.lit(CELLS)).alias("cell"),
            F.floor(F.col("id") / replicas).cast("int").alias("owner"),
        )
        .groupBy("cell")
        .agg(F.min("owner").alias("owner"))
    )
    ahead = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    around = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(CELLS)
        .withColumnRenamed("id", "cell")
        .join(nodes, "cell", "left")
        .join(counts, "cell", "left")
        .withColumn("node", F.when(F.col("owner").isNotNull(), F.col("cell")))
        .select(
            "cell",
            F.coalesce("count", F.lit(0)).alias("count"),
            # Positions behind the last node belong to the first one.
            F.coalesce(F.last("node", ignorenulls=True).over(ahead), F.lit(CELLS)).alias("arc"),
            F.coalesce(
                F.last("owner", ignorenulls=True).over(ahead), F.first("owner", ignorenulls=True).over(around)
            ).alias("shard"),
        )
    )


def _placements(counts: DataFrame, n_shards: int, replicas: int) -> DataFrame:
    """Per ring position: its first ``own`` documents stay with ``shard``, from
    ``slot`` on; the others follow from ``over_from`` on in the overflow, whose
    ``segments`` say which shard and slots they take."""
    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    earlier_in_shard = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    quota = f"total div {n_shards} + if({{}} < total % {n_shards}, 1L, 0L)"
    cells = (
        _ring(counts, n_shards, replicas)
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
        .withColumn("slot", F.coalesce(F.sum("count").over(earlier_in_shard), F.lit(0)))
        .withColumn("own", F.greatest(F.lit(0), F.least("count", F.expr(quota.format("shard")) - F.col("slot"))))
        .withColumn("overflow", F.col("count") - F.col("own"))
        .withColumn("over_from", F.coalesce(F.sum("overflow").over(earlier), F.lit(0)))
        .withColumn("arc_overflow", F.sum("overflow").over(Window.partitionBy("arc")))
        .withColumn("arc_rank", F.row_number().over(Window.partitionBy("arc").orderBy("cell")))
    )
    cell = F.struct("cell", "shard", "slot", "own", "overflow", "over_from", "arc_overflow", "arc_rank")
    return (
        cells.groupBy()
        .agg(F.array_sort(F.collect_list(cell)).alias("cells"), F.max("total").alias("total"))
        .withColumn("quota", F.expr(f"transform(sequence(0, {n_shards - 1}), s -> {quota.format('s')})"))
        .withColumn(
            "room",
            F.expr("transform(quota, (q, s) -> q - aggregate(filter(cells, c -> c.shard = s), 0L, (a, c) -> a + c.own))"),
        )
        .withColumn(
            "nodes",
            F.expr(
                "transform(filter(cells, c -> c.arc_rank = 1),"
                " c -> named_struct('shard', c.shard, 'overflow', c.arc_overflow))"
            ),
        )
        .select("cells", F.expr(_WALK).alias("segments"))
        .select(F.explode("cells").alias("c"), "segments")
        .select(
            "c.cell",
            "c.shard",
            "c.slot",
            "c.own",
            "c.over_from",
            F.expr(
                "if(c.overflow = 0, array(), filter(segments,"
                " s -> s.start < c.over_from + c.overflow and s.stop > c.over_from))"
            ).alias("segments"),
        )
    )


def shard_documents(
    docs: DataFrame, n_shards: int, key_cols: tuple[str, ...] = ("doc_id",), replicas: int = 64
) -> DataFrame:
    """``docs`` as struct ``row`` with its ``shard`` (0 to ``n_shards`` - 1) and
    ``slot``, its gapless place there from 0.

    Row counts of shards differ by at most one.  ``key_cols`` decide a row's
    place on the ring; rows with equal or NULL keys share one and are told
    apart by their place in it.  An empty table gives no rows.
    """
    if n_shards < 1 or n_shards * replicas * 4 > CELLS:
        raise ValueError(f"n_shards * replicas must be between 1 and {CELLS // 4}")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(*key_cols).alias("hash")).withColumn(
        "cell", F.pmod("hash", F.lit(CELLS))
    )
    plan = _placements(rows.groupBy("cell").count(), n_shards, replicas)
    in_cell = Window.partitionBy("cell").orderBy("hash", *[F.col("row")[c] for c in key_cols])
    placed = (
        rows.withColumn("rank", F.row_number().over(in_cell) - F.lit(1).cast("long"))
        # One row per ring position: at most CELLS rows.
        .join(F.broadcast(plan), "cell")
        .withColumn("over", F.col("over_from") + F.col("rank") - F.col("own"))
        .withColumn(
            "moved", F.expr("if(rank < own, null, filter(segments, s -> s.start <= over and over < s.stop)[0])")
        )
    )
    return placed.select(
        "row",
        F.coalesce("moved.shard", "shard").cast("int").alias("shard"),
        F.coalesce(F.col("moved.slot") + F.col("over") - F.col("moved.start"), F.col("slot") + F.col("rank")).alias(
            "slot"
        ),
    )
