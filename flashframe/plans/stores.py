"""Stored copies of the fact table: a partitioned load, and rows withdrawn for a retest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.session import work_path
from flashframe.sources.facts_store import load_partitioned, read_partitioned_facts
from flashframe.sources.tables import FACT_COLUMNS, read_table
from flashframe.sources.withdrawal import create_table, current_rows, withdraw, withdrawn_rows


def fbc_fact_partitioned_load(spark: SparkSession, d: str) -> DataFrame:
    """Distinct fact rows stored by (WECyc, DR) and read back.

    The load overwrites only the partitions present in its input, so rerunning
    it after a failure leaves the same table.
    """
    facts = read_table(spark, d, "fbc_facts")
    path = work_path(spark, "fbc_fact_partitioned_load")
    load_partitioned(facts, path)
    return read_partitioned_facts(spark, path, facts.schema)


FBC_FACT_PARTITIONED_LOAD_SQL = f"SELECT DISTINCT {', '.join(FACT_COLUMNS)} FROM fbc_facts"


def fbc_retest_withdrawal(spark: SparkSession, d: str) -> DataFrame:
    """Fact rows of devices whose note asks for a retest, moved out of the stored table.

    Returns the rows of both tables; ``withdrawn`` tells them apart.
    """
    facts = read_table(spark, d, "fbc_facts").select(*FACT_COLUMNS)
    root = work_path(spark, "fbc_retest_withdrawal")
    create_table(facts, root)
    marked = read_table(spark, d, "devices").where(F.lower("note").contains("retest")).select(F.col("uid").alias("Uid"))
    withdraw(spark, root, facts.schema, marked.distinct())
    stays = current_rows(spark, root, facts.schema).withColumn("withdrawn", F.lit(False))
    return stays.union(withdrawn_rows(spark, root, facts.schema).withColumn("withdrawn", F.lit(True)))


FBC_RETEST_WITHDRAWAL_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)}, Uid IN (SELECT uid FROM devices WHERE lower(note) LIKE '%retest%') AS withdrawn
FROM fbc_facts
"""
