"""Wafer maps: where on a wafer the devices with high fail bit counts lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.cells import strip_ws
from flashframe.operators.components import connected_components
from flashframe.sources.sinks import stored
from flashframe.sources.tables import read_table

WAFER = ["lot", "wafer"]
PLACE = [*WAFER, "die_x", "die_y"]
# Half of the eight places around a die; the other half sees the same links from the far side.
STEPS = ((1, -1), (1, 0), (1, 1), (0, 1))


def _high_devices(facts: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices whose mean count exceeds the mean over all readings of their wafer.

    The means are compared as exact products, so equal means never differ by rounding.
    """
    readings = (
        facts.where(F.col("FBC").isNotNull())
        .groupBy(F.col("Uid").alias("uid"))
        .agg(F.sum("FBC").alias("total"), F.count("FBC").alias("n"))
    )
    placed = devices.where(F.col("wafer").isNotNull()).select(
        "uid", F.upper(strip_ws(F.col("lot"))).alias("lot"), "wafer", "die_x", "die_y"
    )
    measured = placed.join(readings, "uid")
    wafers = measured.groupBy(*WAFER).agg(F.sum("total").alias("wafer_total"), F.sum("n").alias("wafer_n"))

    def exact(name: str) -> F.Column:
        return F.col(name).cast("decimal(19,0)")

    above = exact("total") * exact("wafer_n") > exact("wafer_total") * exact("n")
    return measured.join(wafers, WAFER).where(above).select("uid", *PLACE)


def wafer_fail_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Each high device with its cluster: the high devices that a chain of adjoining dies connects.

    Dies adjoin sideways, up and down, and across corners.  A place's neighbours are found by
    an equality join on their coordinates, and ``cluster`` is the smallest uid of the group.
    """
    high = stored(_high_devices(read_table(spark, d, "fbc_facts"), read_table(spark, d, "devices")), "high_devices")
    places = high.groupBy(*PLACE).agg(F.min("uid").alias("place"))
    steps = F.array(
        *[
            F.struct((F.col("die_x") + F.lit(dx).cast("long")).alias("die_x"), (F.col("die_y") + F.lit(dy).cast("long")).alias("die_y"))
            for dx, dy in STEPS
        ]
    )
    around = places.select(*WAFER, F.col("place").alias("neighbour"), F.inline(steps))
    chains = connected_components(around.join(places, PLACE).select("neighbour", "place"))
    clustered = (
        high.join(places, PLACE)
        .join(chains, F.col("place") == F.col("node"), "left")
        .select("uid", *PLACE, F.coalesce("component", "place").alias("cluster"))
    )
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_devices"))
    return clustered.join(sizes, "cluster").select("uid", *PLACE, "cluster", "n_devices")


WAFER_FAIL_CLUSTERS_SQL = r"""
WITH RECURSIVE r AS (
  SELECT d.uid, upper(regexp_replace(d.lot, '^\s+|\s+$', '', 'g')) AS lot, d.wafer, d.die_x, d.die_y, f.FBC
  FROM devices d JOIN fbc_facts f ON f.Uid = d.uid WHERE d.wafer IS NOT NULL AND f.FBC IS NOT NULL),
w AS (SELECT lot, wafer, sum(FBC) AS total, count(*) AS n FROM r GROUP BY ALL),
h AS (SELECT uid, lot, wafer, die_x, die_y FROM r JOIN w USING (lot, wafer)
  GROUP BY uid, lot, wafer, die_x, die_y, w.total, w.n HAVING sum(FBC) * w.n > w.total * count(*)),
links AS (SELECT a.uid, b.uid AS other FROM h a JOIN h b ON a.lot = b.lot AND a.wafer = b.wafer
  AND abs(a.die_x - b.die_x) <= 1 AND abs(a.die_y - b.die_y) <= 1),
reach AS (SELECT uid, other FROM links
  UNION SELECT reach.uid, links.other FROM reach JOIN links ON reach.other = links.uid)
SELECT h.uid, lot, wafer, die_x, die_y, min(other) AS cluster, count(*) AS n_devices
FROM h JOIN reach ON reach.uid = h.uid GROUP BY ALL
"""
