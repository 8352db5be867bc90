"""Validated loads: lenient read, column-set and value checks, typed projection.

Lines arrive as raw text cells, so loading never fails on a bad value.  A
file passes when its header matches the contract exactly (as a set) and
every cell is present and fits its type; only passing files' lines are
projected to typed columns.  Failing files are returned in a report with
their faults instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flashframe.operators.joins import lookup_join
from flashframe.quality.contracts import Contract
from flashframe.quality.validate import file_faults, typed_columns


def validated_load(
    raw_files: DataFrame, lines: DataFrame, contract: Contract, verdicts_path: str
) -> tuple[DataFrame, DataFrame]:
    """(typed rows of passing files, report of failing files with their faults).

    Every file's verdict is written to ``verdicts_path`` once, and both results
    read it from there.
    """
    file_faults(raw_files, lines, contract).write.parquet(verdicts_path)
    faults = lines.sparkSession.read.parquet(verdicts_path)
    passing = faults.where(F.col("ok")).select("file_id")
    rows = lookup_join(lines, passing, "file_id", "left_semi").select("file_id", *typed_columns(contract))
    report = faults.where(~F.col("ok")).select("file_id", "path", "faults")
    return rows, report


def stored_schema(contract: Contract) -> StructType:
    """The schema a stored table of the contract's typed rows must have."""
    from pyspark.sql.types import DoubleType, LongType, StringType

    types = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
    return StructType(
        [StructField("file_id", LongType())]
        + [StructField(n, types[contract.spark_type(n)]) for n in contract.names]
    )


def check_stored(df: DataFrame, contract: Contract) -> None:
    """Raise ValueError unless ``df`` has exactly the contract's typed schema and no NULL value.

    The NULL check is one aggregate whose one-row result reaches the driver.
    """
    want = [(f.name, f.dataType.simpleString()) for f in stored_schema(contract).fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if sorted(got) != sorted(want):
        raise ValueError(f"stored schema differs: got {got}, want {want}")
    nulls = df.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n, _ in want]).first()
    bad = {n: nulls[n] for n, _ in want if nulls[n]}
    if bad:
        raise ValueError(f"stored table has NULL values: {bad}")
