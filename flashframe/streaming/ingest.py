"""Streaming ingest of sweep files as they appear in the file index.

The file index is read as a stream; each micro-batch holds whole index rows,
so a file is never split across batches.  For each batch, files that an earlier one has
seen are left out.  The others are classified, the lines of the accepted ones
are taken from the line tables and run through the routed sweep job, and the
results, the rejects and the ids seen are written to folders named after the
batch id.  Line tables stored by ``file_id`` (as partition column) are best:
dynamic pruning then reads only the batch's own files.  A batch replayed after a
failure overwrites its own folders, so the stored table never holds a row
twice; progress is kept in the checkpoint folder.  File ids are hashes of
the path, so a file's BlockID fallback and uid never change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flashframe.sweep.routing import route_by_cell_type


def run_ingest(
    spark: SparkSession,
    index_source: str,
    index_schema: StructType,
    lines_by_type: Mapping[str, DataFrame],
    block_map: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Process every index file that has landed under ``index_source``, then stop."""
    stream = spark.readStream.schema(index_schema).option("maxFilesPerTrigger", files_per_batch).parquet(index_source)

    def process(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("file_id").distinct()
        if batch_id:
            seen = spark.read.parquet(f"{out}/seen").where(F.col("batch") < batch_id).select("file_id")
            ids = ids.join(seen, "file_id", "left_anti")
        ids.write.mode("overwrite").parquet(f"{out}/seen/batch={batch_id}")
        new = spark.read.parquet(f"{out}/seen/batch={batch_id}")
        files = batch.join(new, "file_id", "left_semi").dropDuplicates(["file_id"])
        result, rejects = route_by_cell_type(files, lines_by_type, block_map)
        result.write.mode("overwrite").parquet(f"{out}/result/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")

    q = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_ingested(spark: SparkSession, out: str, schema: StructType | None = None) -> DataFrame:
    """All result rows written so far."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{out}/result").drop("batch")


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rejects").drop("batch")
