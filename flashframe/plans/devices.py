"""Queries over the device list, the file index and the block lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.operators import table
from flashframe.session import work_path
from flashframe.sources.sinks import current_output, publish, read_csv, write_csv, write_parquet
from flashframe.sources.tables import read_table

DEVICE_COLUMNS = ("uid", "lot", "product", "wafer", "die_x", "die_y", "registered_at", "note")
_DEV = ", ".join(DEVICE_COLUMNS)


def _devices(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "devices")


def rename_columns(spark: SparkSession, d: str) -> DataFrame:
    return table.rename_columns(_devices(spark, d), {"die_x": "x", "die_y": "y"})


RENAME_COLUMNS_SQL = "SELECT uid, lot, product, wafer, die_x AS x, die_y AS y, registered_at, note FROM devices"


def filter_not_null(spark: SparkSession, d: str) -> DataFrame:
    return _devices(spark, d).where(F.col("note").isNotNull())


FILTER_NOT_NULL_SQL = f"SELECT {_DEV} FROM devices WHERE note IS NOT NULL"


def update_where(spark: SparkSession, d: str) -> DataFrame:
    """Placeholder notes (empty or 'ok' after trimming spaces, any case) become NULL."""
    placeholder = F.lower(F.trim(F.col("note"))).isin("", "ok")
    return table.update_where(_devices(spark, d), "note", placeholder, F.lit(None).cast("string"))


UPDATE_WHERE_SQL = f"""
SELECT {_DEV.replace("note", "CASE WHEN lower(trim(note)) IN ('', 'ok') THEN NULL ELSE note END AS note")} FROM devices
"""


def str_concat(spark: SparkSession, d: str) -> DataFrame:
    label = F.concat(F.col("lot"), F.lit("-"), F.col("wafer").cast("string"))
    return _devices(spark, d).select("uid", label.alias("label"))


STR_CONCAT_SQL = "SELECT uid, lot || '-' || CAST(wafer AS VARCHAR) AS label FROM devices"


def str_length(spark: SparkSession, d: str) -> DataFrame:
    return _devices(spark, d).select("uid", F.length("note").alias("note_len"))


STR_LENGTH_SQL = "SELECT uid, CAST(length(note) AS INTEGER) AS note_len FROM devices"


def str_upper(spark: SparkSession, d: str) -> DataFrame:
    return _devices(spark, d).select("uid", F.upper("lot").alias("lot_upper"))


STR_UPPER_SQL = "SELECT uid, upper(lot) AS lot_upper FROM devices"


def str_lower(spark: SparkSession, d: str) -> DataFrame:
    return _devices(spark, d).select("uid", F.lower("lot").alias("lot_lower"))


STR_LOWER_SQL = "SELECT uid, lower(lot) AS lot_lower FROM devices"


def str_strip(spark: SparkSession, d: str) -> DataFrame:
    """Spaces (U+0020 only) removed from both ends of the note."""
    return _devices(spark, d).select("uid", F.trim(F.col("note")).alias("note_trim"))


STR_STRIP_SQL = "SELECT uid, trim(note, ' ') AS note_trim FROM devices"

RAW_FILE_COLUMNS = ("file_id", "path", "header", "n_bytes", "modified_at", "tester")


def filter_contains(spark: SparkSession, d: str) -> DataFrame:
    """Files whose path contains the literal 'retest'."""
    return read_table(spark, d, "raw_files").where(F.col("path").contains("retest"))


FILTER_CONTAINS_SQL = f"SELECT {', '.join(RAW_FILE_COLUMNS)} FROM raw_files WHERE contains(path, 'retest')"


def str_replace(spark: SparkSession, d: str) -> DataFrame:
    new = F.replace(F.col("path"), F.lit("retest"), F.lit("rt"))
    return read_table(spark, d, "raw_files").select("file_id", "path", new.alias("new_path"))


STR_REPLACE_SQL = "SELECT file_id, path, replace(path, 'retest', 'rt') AS new_path FROM raw_files"

NEW_BLOCKS = [(1500, 3), (100, 4)]  # (wecyc, block_id) rows appended to the lookup


def insert_rows(spark: SparkSession, d: str) -> DataFrame:
    """Append literal rows to a stored copy of the block lookup table and read it back."""
    blocks = read_table(spark, d, "block_map").select("wecyc", "block_id")
    path = work_path(spark, "insert_rows")
    write_parquet(blocks, path, mode="overwrite")
    extra = table.insert_rows(blocks.limit(0), NEW_BLOCKS)
    write_parquet(extra, path, mode="append")
    return spark.read.schema(blocks.schema).parquet(path)


INSERT_ROWS_SQL = "SELECT wecyc, block_id FROM block_map UNION ALL SELECT * FROM (VALUES (1500, 3), (100, 4))"


def sink_csv(spark: SparkSession, d: str) -> DataFrame:
    """The device list exported as CSV, which takes the place of the last export, and read back."""
    devices = _devices(spark, d).select(*DEVICE_COLUMNS)
    path = work_path(spark, "device_export")
    write_csv(devices, path)
    publish(spark, "device_export", path)
    return read_csv(spark, current_output(spark, "device_export"), devices.schema)


SINK_CSV_SQL = f"SELECT {_DEV} FROM devices"
