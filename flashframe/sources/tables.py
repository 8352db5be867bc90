"""Reading the named Parquet tables of a data folder.

Each table lives at ``<tables_dir>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_COLUMNS = (
    "DR", "WECyc", "Page", "Block", "WL", "String", "Uid", "FBC", "measured_at", "loaded_at",
)
# The key of one fact cell: a page at an address of a device under one condition.
FACT_CELL_KEY = ("DR", "WECyc", "Page", "Block", "WL", "String", "Uid")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fbc_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fbc_facts")


def devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "devices")
