"""A stored table from which rows can be withdrawn without writing its files again.

A withdrawal copies the matching rows to a table of their own and marks their places
in the stored files, 64 rows to a number.  Reads leave marked rows out.  Both parts of a
withdrawal count from the moment its ledger row is written, so one that stopped halfway
has no effect, and running it again moves what still matches.

Below the table's folder: ``rows`` (the files as first written), ``moved/run=...`` and
``marks/run=...`` (one folder per withdrawal) and ``ledger``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MARKS = "run string, file string, word long, bits long"


def create_table(df: DataFrame, root: str) -> None:
    """Store ``df`` as the current rows of a new table under ``root``."""
    df.write.parquet(f"{root}/rows")


def _runs(spark: SparkSession, root: str) -> DataFrame | None:
    """The finished withdrawals, or None before the first one."""
    try:
        return spark.read.schema("run string").parquet(f"{root}/ledger")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows that are not withdrawn, with their ``_file`` and their ``_place`` in it."""
    place = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place")]
    rows = spark.read.schema(schema).parquet(f"{root}/rows").select("*", *place)
    runs = _runs(spark, root)
    if runs is None:
        return rows
    marks = (
        spark.read.schema(_MARKS)
        .parquet(f"{root}/marks")
        .join(runs, "run", "left_semi")
        .groupBy(F.col("file").alias("_file"), F.col("word").alias("_word"))
        .agg(F.bit_or("bits").alias("_bits"))
    )
    marked = F.getbit(F.coalesce("_bits", F.lit(0)), F.col("_place").bitwiseAND(63).cast("int")) == 1
    return (
        rows.withColumn("_word", F.shiftright("_place", 6))
        .join(marks, ["_file", "_word"], "left")
        .where(~marked)
        .select(*schema.names, "_file", "_place")
    )


def current_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of the table that were not withdrawn."""
    return _current(spark, root, schema).select(*schema.names)


def withdrawn_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows that were withdrawn, as they were stored."""
    runs = _runs(spark, root)
    if runs is None:
        return spark.createDataFrame([], schema)
    moved = spark.read.schema(StructType([*schema.fields]).add("run", "string")).parquet(f"{root}/moved")
    return moved.join(runs, "run", "left_semi").select(*schema.names)


def withdraw(spark: SparkSession, root: str, schema: StructType, keys: DataFrame) -> None:
    """Withdraw the current rows whose values in the columns of ``keys`` occur there; NULL never does."""
    run = uuid.uuid4().hex
    matching = _current(spark, root, schema).join(keys, keys.columns, "left_semi")
    matching.write.parquet(f"{root}/moved/run={run}")
    # Marks come from the rows that were moved, so both always agree.
    moved = spark.read.schema(StructType().add("_file", "string").add("_place", "long")).parquet(f"{root}/moved/run={run}")
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    marks = moved.groupBy(F.col("_file").alias("file"), F.shiftright("_place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marks.write.parquet(f"{root}/marks/run={run}")
    spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{root}/ledger")
