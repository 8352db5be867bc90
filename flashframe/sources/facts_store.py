"""Stored fact tables: a partitioned load and a cell-level upsert.

* :func:`load_partitioned` writes distinct rows partitioned by (WECyc, DR)
  with dynamic partition overwrite: a rerun with the same input leaves the
  table unchanged, and new input replaces only the partitions it contains.
  Rows lie along a curve through (Block, WL), so a filter on either or both
  skips most row groups.
* :func:`upsert_batch` merges a batch into the current table by cell, the
  newest reading winning.  Its cells go to a folder of their own, a run.  Only
  conditions (WECyc, DR) that the batch touches and that have ``MOST_RUNS`` runs
  with it are read and written again, as one run; :func:`current` merges the few
  others.  A ledger records the runs of each condition, so runs that were merged into
  a later one are not even listed.  A batch in the ledger is skipped, and a merge
  interrupted before its ledger rows is simply redone.
* :func:`cell_history` tells what each cell's count was from when until when.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flashframe.operators.ordering import curve_place
from flashframe.sources.sinks import write_partitioned
from flashframe.sources.tables import FACT_CELL_KEY, FACT_COLUMNS

PARTITION_COLUMNS = ("WECyc", "DR")
ADDRESS_COLUMNS = ("Block", "WL")
MOST_RUNS = 4  # of a condition, before they are written again as one
LEDGER_SCHEMA = "batch_id string, version long, run string, WECyc long, DR long, whole boolean, each_reading boolean"


def _laid_out(facts: DataFrame) -> DataFrame:
    """Distinct rows in the order in which they are stored."""
    place = curve_place(facts, ADDRESS_COLUMNS)
    distinct = facts.select(*FACT_COLUMNS).distinct().hint("rebalance", *PARTITION_COLUMNS)
    # A column of its own: an expression to sort by is evaluated again in every comparison.
    placed = distinct.withColumn("_place", place)
    return placed.sortWithinPartitions(*PARTITION_COLUMNS, "_place").drop("_place")


def load_partitioned(facts: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Distinct rows (NULL equal to NULL) written under ``path`` by (WECyc, DR).

    ``row_group_bytes`` is the size of the pieces that a filter on Block and WL can skip.
    """
    write_partitioned(
        _laid_out(facts),
        path,
        PARTITION_COLUMNS,
        mode="dynamic",
        options={"parquet.block.size": row_group_bytes},
    )


def read_partitioned_facts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*FACT_COLUMNS)


def _winner() -> F.Column:
    # Latest measured_at, then latest loaded_at, then largest FBC (NULL lowest).
    return F.max(
        F.struct(
            F.col("measured_at").alias("m"),
            F.col("loaded_at").alias("l"),
            F.col("FBC").isNotNull().alias("k"),
            F.col("FBC").alias("f"),
        )
    )


def _collapse(rows: DataFrame, each_reading: bool) -> DataFrame:
    """One row per cell (and time of measurement, if ``each_reading``): the winner's values and
    the number of rows seen."""
    key = [*FACT_CELL_KEY, "measured_at"] if each_reading else FACT_CELL_KEY
    agg = rows.groupBy(*key).agg(_winner().alias("w"), F.sum("n_rows").alias("n_rows"))
    return agg.select(
        *FACT_CELL_KEY,
        F.col("w.f").alias("FBC"),
        # As a grouping column it keeps the order of rows that the aggregate leaves.
        "measured_at" if each_reading else F.col("w.m").alias("measured_at"),
        F.col("w.l").alias("loaded_at"),
        F.col("n_rows").cast("long"),
    )


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per merged batch and condition that it touched; a batch without any has one row."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger")
    except AnalysisException as missing:  # no batch yet
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _live_runs(ledger: DataFrame) -> list[Row]:
    """The runs that make up each condition: its last whole one and those after it.

    These are fewer than ``MOST_RUNS`` rows per condition, each of which is a folder.
    """
    # Ledgers without the column are from stores that wrote whole runs only.
    whole = F.coalesce("whole", F.lit(True))
    runs = ledger.where(F.col("WECyc").isNotNull())
    last = runs.groupBy(*PARTITION_COLUMNS).agg(F.max(F.when(whole, F.col("version"))).alias("since"))
    live = runs.join(last, list(PARTITION_COLUMNS)).where("since is null or version >= since")
    return live.select("run", *PARTITION_COLUMNS).collect()


def _stored_cells(spark: SparkSession, root: str, runs: list[Row], facts_schema: StructType) -> DataFrame:
    types = {f.name: f.dataType for f in facts_schema.fields}
    schema = StructType()
    for name in FACT_COLUMNS:
        schema = schema.add(name, types[name])
    cells = f"{root}/cells"
    # Without any run the join drops all rows, whichever folder is read.
    folders = [f"{cells}/run={run}" for run in sorted({r.run for r in runs})] or [cells]
    stored = spark.read.schema(schema.add("n_rows", "long").add("run", "string")).option("basePath", cells).parquet(*folders)
    wanted = F.broadcast(spark.createDataFrame(runs, "run string, WECyc long, DR long"))
    return stored.join(wanted, ["run", *PARTITION_COLUMNS], "left_semi").select(*FACT_COLUMNS, "n_rows")


def current(spark: SparkSession, root: str, facts_schema: StructType) -> DataFrame | None:
    """The merged table with ``n_rows``, the rows seen per cell, or None before the first merge."""
    ledger = _ledger(spark, root)
    n_runs, each_reading = ledger.agg(F.count("WECyc"), F.bool_or("each_reading")).first()
    if not n_runs:
        return None
    cells = _stored_cells(spark, root, _live_runs(ledger), facts_schema)
    # Where no run tells, each is whole, and its rows differ in cell and time.
    each_reading = each_reading is not False
    if each_reading:
        # Runs hold few readings in common, so aggregating before the shuffle saves nothing, and
        # with a cell's readings in one place its history needs no other shuffle or sort.
        cells = cells.repartition(*FACT_CELL_KEY)
    return _collapse(cells, each_reading).select(*FACT_COLUMNS, "n_rows")


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str, each_reading: bool = False) -> bool:
    """Merge ``batch`` (fact rows) into the table under ``root``.

    The table keeps the newest reading of a cell or, if ``each_reading``, one for each time of
    measurement.  Rows with NULL Page or WL, and readings without FBC if each one is kept, are
    written aside under ``root/aside`` and not merged.  Returns False when ``batch_id`` was
    merged before (nothing done).
    """
    ledger = _ledger(spark, root)
    last, merged = ledger.agg(F.max("version"), F.count_if(F.col("batch_id") == batch_id)).first()
    if merged:
        return False
    keyed = F.col("Page").isNotNull() & F.col("WL").isNotNull()
    if each_reading:
        keyed = keyed & F.col("FBC").isNotNull()
    batch.where(~keyed).write.mode("overwrite").parquet(f"{root}/aside/batch={batch_id}")
    incoming = batch.where(keyed).select(*FACT_COLUMNS).withColumn("n_rows", F.lit(1).cast("long"))
    live = _live_runs(ledger)
    n_runs = Counter((r.WECyc, r.DR) for r in live)
    full = {condition for condition, n in n_runs.items() if n >= MOST_RUNS - 1}
    if full:
        full &= {tuple(r) for r in incoming.select(*PARTITION_COLUMNS).distinct().collect()}
    rows = incoming
    if full:
        prior = _stored_cells(spark, root, [r for r in live if (r.WECyc, r.DR) in full], batch.schema)
        rows = rows.unionByName(prior)
    run = uuid.uuid4().hex
    # The write itself tells which conditions it had, so the batch is not read again for them.
    written = Observation()
    condition = F.struct(*[F.col(c).cast("long").alias(c) for c in PARTITION_COLUMNS])
    merged_rows = _collapse(rows, each_reading).hint("rebalance", *PARTITION_COLUMNS)
    merged_rows = merged_rows.observe(written, F.collect_set(condition).alias("conditions"))
    write_partitioned(merged_rows, f"{root}/cells/run={run}", PARTITION_COLUMNS, mode="append")
    entry = (batch_id, (last or 0) + 1, run)
    entries = [(*entry, c.WECyc, c.DR, (c.WECyc, c.DR) in full, each_reading) for c in written.get["conditions"]]
    ledger_rows = spark.createDataFrame(entries or [(*entry, None, None, None, None)], LEDGER_SCHEMA)
    ledger_rows.coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return True


def cell_history(readings: DataFrame) -> DataFrame:
    """What each cell's count was, from when until when, from a table that keeps each reading.

    Neighbouring readings with equal FBC are one version with ``n_readings``.  ``valid_to`` is
    the ``valid_from`` of the cell's next version and NULL for its newest.
    """
    cell = Window.partitionBy(*FACT_CELL_KEY)
    order = cell.orderBy("measured_at")
    numbered = readings.withColumns(
        {
            "before": F.lag("FBC").over(order),
            "place": F.row_number().over(order),
            "after_last": F.count(F.lit(1)).over(cell) + 1,
        }
    )
    starts = numbered.where("before is null or before <> FBC")
    return starts.select(
        *FACT_CELL_KEY,
        F.col("measured_at").alias("valid_from"),
        F.lead("measured_at").over(order).alias("valid_to"),
        "FBC",
        (F.coalesce(F.lead("place").over(order), "after_last") - F.col("place")).cast("long").alias("n_readings"),
    )
