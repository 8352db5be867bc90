"""Writers for job outputs.

Partitioned writes use dynamic partition overwrite, so a rerun replaces only
the partitions present in its input and leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flashframe.session import shared_root, work_path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "dynamic",
    fmt: str = "parquet",
    options: Mapping[str, str | int] | None = None,
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``.

    ``mode``: ``"dynamic"`` replaces only partitions present in ``df``;
    ``"overwrite"`` replaces the whole output; ``"append"`` adds files.
    The folder layout is ``col=value/...`` so later reads prune partitions.
    ``options`` go to the format's writer.
    """
    writer = df.write.partitionBy(*partition_by).format(fmt).options(**(options or {}))
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode(mode)
    writer.save(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned output back with its declared schema.

    The schema pins partition column types (otherwise inferred from folder
    names) and the column order is restored to the schema's order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


# Quotes are doubled inside quoted text, NULL is an empty cell and empty text is "".
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# For reading them back.  The reader compares text with its NULL mark, which therefore must not be the empty text.
QUOTED_CELLS = {k: v for k, v in _CSV_OPTIONS.items() if k != "header"} | {"emptyValue": "", "nullValue": "\0"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV with a header line; the output is a folder of part files."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows that :func:`write_csv` has written, equal in every value (line breaks included)."""
    return spark.read.schema(schema).options(**QUOTED_CELLS, header=True, multiLine=True).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder for ``name`` in the shared folder and read back.

    For a stage that is read more than once: a lost executor costs no recomputation, and
    Spark plans the joins that follow from the table's real size.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, job: str, path: str) -> None:
    """Make ``path`` the current output of ``job``, in place of any earlier one."""
    row = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("written_at"))
    row.write.mode("append").parquet(f"{shared_root(spark)}/flashframe/{job}/outputs")


def current_output(spark: SparkSession, job: str) -> str:
    """The folder that ``job`` published last."""
    outputs = spark.read.parquet(f"{shared_root(spark)}/flashframe/{job}/outputs")
    return outputs.agg(F.max_by("path", F.struct("written_at", "path"))).first()[0]
