"""Validated loading of quotation and condition files, and numeric checks on quotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.cells import FLOAT_PATTERN, INTEGER_PATTERN, parse_float, truncate_to_integer
from flashframe.operators.sums import exact_sum, float_parts, sum_float_parts
from flashframe.quality import validate
from flashframe.quality.contracts import CONDITION, QUOTATION, Contract
from flashframe.quality.load import check_stored, validated_load
from flashframe.session import work_path
from flashframe.sources.sinks import current_output, publish, write_parquet
from flashframe.sources.tables import read_table


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "raw_files")


def _quotations(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "quotations")


def _all_quotations(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """Index and lines of all quotation files, those checked before they were sent included."""
    return (
        _raw(spark, d).unionByName(read_table(spark, d, "checked_files")),
        _quotations(spark, d).unionByName(read_table(spark, d, "checked_quotations")),
    )


def validate_columns(spark: SparkSession, d: str) -> DataFrame:
    """Missing and extra columns of every quotation and condition file."""
    return validate.validate_columns(_raw(spark, d))


def validate_values(spark: SparkSession, d: str) -> DataFrame:
    """Missing and ill-typed cells per quotation file and column."""
    return validate.validate_values(_raw(spark, d), _quotations(spark, d), QUOTATION)


def quotation_validated_load(spark: SparkSession, d: str) -> DataFrame:
    """Typed rows of quotation files that pass both checks."""
    path = work_path(spark, "quotation_verdicts")
    return validated_load(*_all_quotations(spark, d), QUOTATION, path)[0]


def condition_validated_load(spark: SparkSession, d: str) -> DataFrame:
    """Typed rows of condition files that pass both checks."""
    path = work_path(spark, "condition_verdicts")
    return validated_load(_raw(spark, d), read_table(spark, d, "condition_rows"), CONDITION, path)[0]


def quotation_parquet_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Typed quotation rows written as Parquet, read back and checked."""
    verdicts = work_path(spark, "quotation_verdicts")
    rows, _ = validated_load(*_all_quotations(spark, d), QUOTATION, verdicts)
    path = work_path(spark, "quotation_parquet")
    write_parquet(rows, path)
    publish(spark, "quotation_parquet", path)
    stored = spark.read.parquet(current_output(spark, "quotation_parquet"))
    check_stored(stored, QUOTATION)
    return stored.select("file_id", *QUOTATION.names)


def validate_primary_key(spark: SparkSession, d: str) -> DataFrame:
    """Quotation ID values that are missing or not unique, with their line counts."""
    return validate.validate_primary_key(_quotations(spark, d), "ID")


def reconcile_precision(spark: SparkSession, d: str) -> DataFrame:
    """Agreement of tracking_marker and read_crinkle after rounding at 1..20 places."""
    return validate.reconcile_precision(_quotations(spark, d), "tracking_marker", "read_crinkle", 20)


def stable_sum(spark: SparkSession, d: str) -> DataFrame:
    """Exact per-tape totals of read_crinkle as decimal(38,10): independent of order."""
    return exact_sum(_quotations(spark, d), ["tape"], F.col("read_crinkle"))


def quotation_control_totals(spark: SparkSession, d: str) -> DataFrame:
    """Number and exact sum of each numeric column's values, per quotation file and over all files.

    The totals have the same bits on every run, so two loads of the same files can be compared.
    """
    columns = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell"))
        for c in ("tracking_marker", "read_crinkle", "tape_temp", "ink_cycle")
    ])
    cells = _quotations(spark, d).select("file_id", F.inline(columns))
    parts = float_parts(cells, ["file_id", "column_name"], parse_float(F.col("cell")))
    per_file = sum_float_parts(parts, ["file_id", "column_name"])
    overall = sum_float_parts(parts, ["column_name"])
    return per_file.unionByName(overall, allowMissingColumns=True).withColumnRenamed("n", "n_values")


def cast_column(spark: SparkSession, d: str) -> DataFrame:
    """tape_temp text to an integer, truncated toward zero; non-numbers give NULL."""
    q = _quotations(spark, d)
    return q.select("file_id", "ID", "tape_temp", truncate_to_integer(F.col("tape_temp")).alias("tape_temp_int"))


# --- reference SQL -------------------------------------------------------

def _t(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR lower({_t(c)}) IN ('', 'nan', 'na', 'n/a', 'null'))"


def _fits(c: str, kind: str) -> str:
    if kind == "integer":
        return f"(regexp_full_match({_t(c)}, '{INTEGER_PATTERN}') AND TRY_CAST({_t(c)} AS BIGINT) IS NOT NULL)"
    if kind == "float":
        return f"regexp_full_match({_t(c)}, '{FLOAT_PATTERN}')"
    return "true"


def _typed(c: str, kind: str) -> str:
    if kind == "integer":
        return f"TRY_CAST({_t(c)} AS BIGINT) AS {c}"
    if kind == "float":
        return f"TRY_CAST({_t(c)} AS DOUBLE) AS {c}"
    return c


def _names(header: str) -> str:
    return f"list_transform(string_split(regexp_replace({header}, '^﻿', ''), ','), lambda x: {_t('x')})"


def _cols_sql(c: Contract, files: str = "raw_files") -> str:
    req = "[" + ", ".join(f"'{n}'" for n in c.names) + "]"
    return f"""
SELECT file_id, path, '{c.name}' AS contract,
  CASE WHEN header IS NULL THEN {req} ELSE list_filter({req}, lambda n: NOT list_contains({_names('header')}, n)) END AS missing,
  CASE WHEN header IS NULL THEN []::VARCHAR[] ELSE list_filter({_names('header')}, lambda n: NOT list_contains({req}, n)) END AS extra
FROM {files} WHERE regexp_matches(path, '(^|/){c.folder}/')"""


VALIDATE_COLUMNS_SQL = (
    "SELECT *, len(missing) = 0 AND len(extra) = 0 AS ok FROM ("
    + " UNION ALL ".join(_cols_sql(c) for c in (QUOTATION, CONDITION))
    + ")"
)


def _values_sql(c: Contract, table: str, files: str = "raw_files") -> str:
    parts = [
        f"SELECT f.file_id, '{n}' AS column_name, count(l.file_id) AS n_rows, "
        f"count(l.file_id) FILTER (WHERE {_missing('l.' + n)}) AS n_missing, "
        f"count(l.file_id) FILTER (WHERE NOT {_missing('l.' + n)} AND NOT {_fits('l.' + n, k)}) AS n_bad "
        f"FROM {files} f LEFT JOIN {table} l ON l.file_id = f.file_id "
        f"WHERE regexp_matches(f.path, '(^|/){c.folder}/') GROUP BY f.file_id"
        for n, k in c.columns
    ]
    return " UNION ALL ".join(parts)


VALIDATE_VALUES_SQL = _values_sql(QUOTATION, "quotations")


def _load_sql(c: Contract, table: str, files: str = "raw_files") -> str:
    return f"""
WITH cols AS ({_cols_sql(c, files)}),
vals AS ({_values_sql(c, table, files)}),
bad AS (SELECT file_id FROM vals WHERE n_missing > 0 OR n_bad > 0
        UNION SELECT file_id FROM cols WHERE len(missing) > 0 OR len(extra) > 0)
SELECT l.file_id, {", ".join(_typed(n, k) for n, k in c.columns)}
FROM {table} l JOIN cols ON cols.file_id = l.file_id WHERE l.file_id NOT IN (SELECT file_id FROM bad)
"""


QUOTATION_VALIDATED_LOAD_SQL = _load_sql(
    QUOTATION,
    "(FROM quotations UNION ALL BY NAME FROM checked_quotations)",
    "(FROM raw_files UNION ALL BY NAME FROM checked_files)",
)
CONDITION_VALIDATED_LOAD_SQL = _load_sql(CONDITION, "condition_rows")
QUOTATION_PARQUET_ROUNDTRIP_SQL = QUOTATION_VALIDATED_LOAD_SQL

VALIDATE_PRIMARY_KEY_SQL = f"""
SELECT ID, n_rows FROM (
  SELECT CASE WHEN regexp_full_match({_t('ID')}, '{INTEGER_PATTERN}') THEN TRY_CAST({_t('ID')} AS BIGINT) END AS ID,
         count(*) AS n_rows FROM quotations GROUP BY 1)
WHERE ID IS NULL OR n_rows > 1
"""

_DEC = "CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20))"

_PARSED = f"""SELECT TRY_CAST({_t('tracking_marker')} AS DOUBLE) AS a, TRY_CAST({_t('read_crinkle')} AS DOUBLE) AS b
  FROM quotations WHERE regexp_full_match({_t('tracking_marker')}, '{FLOAT_PATTERN}')
    AND regexp_full_match({_t('read_crinkle')}, '{FLOAT_PATTERN}')"""

RECONCILE_PRECISION_SQL = f"WITH r AS ({_PARSED})\n" + "\nUNION ALL ".join(
    f"SELECT CAST({d} AS INTEGER) AS d, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE round_even({_DEC.format(x='a')}, {d}) = round_even({_DEC.format(x='b')}, {d})) AS n_equal FROM r"
    for d in range(1, 21)
)

STABLE_SUM_SQL = f"""
SELECT tape, count(*) AS n, CAST(sum(TRY_CAST({_t('read_crinkle')} AS DECIMAL(38,10))) AS DECIMAL(38,10)) AS total
FROM quotations WHERE regexp_full_match({_t('read_crinkle')}, '{FLOAT_PATTERN}')
  AND TRY_CAST({_t('read_crinkle')} AS DECIMAL(38,10)) IS NOT NULL GROUP BY tape
"""

CAST_COLUMN_SQL = f"""
SELECT file_id, ID, tape_temp,
  CASE WHEN regexp_full_match({_t('tape_temp')}, '{FLOAT_PATTERN}') THEN TRY_CAST(trunc(TRY_CAST({_t('tape_temp')} AS DOUBLE)) AS BIGINT) END AS tape_temp_int
FROM quotations
"""
