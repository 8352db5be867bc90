"""Streaming daily totals of fail bit counts by measurement day and wear condition.

Rows arrive in load order; a late row (measured days before it arrives) is
added to its measurement day.  The running totals are keyed by (day, WECyc),
a result bounded by the calendar, so the stream keeps them in state without
a watermark (no late row is ever dropped) and each micro-batch stores the
complete, updated table in a folder of its own.  Readers get the one finished
last, so they always find a whole table.  A replayed batch stores the same again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def daily_totals(rows: DataFrame) -> DataFrame:
    """(measure_day, WECyc, n_rows, total_fbc) over a batch or a stream of fact rows."""
    return rows.groupBy(F.to_date("measured_at").alias("measure_day"), "WECyc").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("FBC").alias("total_fbc")
    )


def run_daily_totals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: str,
    checkpoint: str,
    bytes_per_batch: int = 1 << 30,
) -> None:
    """Process every fact file that has landed under ``source`` and stop.

    A micro-batch takes files of ``bytes_per_batch`` together, or one larger file, so that
    many small files cost no more than a few large ones.

    Progress is saved in ``checkpoint``; calling again later picks up only
    files that landed since.  ``store`` holds the current totals.
    """
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        run = uuid.uuid4().hex
        batch.write.parquet(f"{store}/totals/run={run}")
        finished = batch.sparkSession.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("at"))
        finished.write.mode("append").parquet(f"{store}/finished")

    q = (
        daily_totals(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    latest = spark.read.parquet(f"{store}/finished").agg(F.max_by("run", "at")).first()[0]
    return spark.read.parquet(f"{store}/totals/run={latest}").select("measure_day", "WECyc", "n_rows", "total_fbc")
