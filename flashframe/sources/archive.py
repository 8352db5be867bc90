"""Loading a folder of Parquet files of which some may be damaged.

A task reads a file as a whole and passes its lines on only after all of them could be
decoded, so a damaged file gives a reason instead of lines and stops nothing.  This is
made for archives of many files of moderate size: a file may have up to 2 GB.  Files of
zero bytes are passed over, as in any Spark scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_VERDICT = "file_path string, n_lines long, reason string"
_BATCH_LINES = 1 << 16


def _batches(content: pa.Buffer, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The file's lines in the columns of ``schema``; columns that it lacks are NULL."""
    import pyarrow.parquet as pq

    file = pq.ParquetFile(pa.BufferReader(content), page_checksum_verification=True)
    names = [name for name in schema.names if name in file.schema_arrow.names]
    for batch in file.iter_batches(_BATCH_LINES, columns=names):
        columns = [
            batch.column(field.name).cast(field.type) if field.name in names else pa.nulls(len(batch), field.type)
            for field in schema
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def load_archive(spark: SparkSession, root: str, schema: StructType, path: str) -> tuple[DataFrame, DataFrame]:
    """Store the lines of all whole ``*.parquet`` files at any depth below ``root`` under ``path``.

    Returns (lines, files), both read back from there: ``lines`` has the columns of ``schema`` and
    ``file_path``; ``files`` has one row per file with ``file_path``, its number ``n_lines``, and
    for a damaged file NULL and the ``reason``.  A value that does not fit its type damages the file.
    """
    verdict = StructType.fromDDL(_VERDICT)
    line_type = to_arrow_schema(schema)
    out = StructType([*verdict.fields]).add("line", schema)
    out_type = to_arrow_schema(out)

    def rows(n: int, file_path: str | None, n_lines: int | None, reason: str | None, lines: pa.Array) -> pa.RecordBatch:
        values = [pa.repeat(pa.scalar(v, f.type), n) for v, f in zip((file_path, n_lines, reason), out_type)]
        return pa.RecordBatch.from_arrays([*values, lines], schema=out_type)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        no_line = pa.nulls(1, out_type.field("line").type)
        for batch in batches:
            for file_path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                try:
                    n_lines = sum(len(lines) for lines in _batches(content.as_buffer(), line_type))
                except (pa.ArrowException, OSError) as damage:
                    yield rows(1, file_path, None, str(damage) or type(damage).__name__, no_line)
                    continue
                yield rows(1, file_path, n_lines, None, no_line)
                for lines in _batches(content.as_buffer(), line_type):
                    struct = pa.StructArray.from_arrays(lines.columns, fields=list(line_type))
                    yield rows(len(lines), file_path, None, None, struct)

    folder = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    content = folder.option("ignoreCorruptFiles", True).load(root).select("path", "content")
    read_files = content.mapInArrow(read, out).withColumn("is_line", F.col("line").isNotNull())
    read_files.write.partitionBy("is_line").parquet(path)
    stored = spark.read.schema(StructType([*out.fields]).add("is_line", "boolean")).parquet(path)
    verdicts = stored.where("not is_line").select(F.lit(True).alias("read"), *verdict.names)
    # A file that storage itself fails to deliver is in the listing only.
    listed = folder.load(root).select(F.col("path").alias("file_path"))
    reason = F.when(F.col("read").isNull(), "the storage could not read the file").otherwise(F.col("reason"))
    files = listed.join(verdicts, "file_path", "left").select("file_path", "n_lines", reason.alias("reason"))
    return stored.where("is_line").select("line.*", "file_path"), files
