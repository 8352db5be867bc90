"""Row and column edits with the SQL rules for NULLs made explicit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, cols: Sequence[str], missing_ok: bool = False) -> DataFrame:
    """Remove ``cols``; an unknown name raises unless ``missing_ok``."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown and not missing_ok:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*[c for c in cols if c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str], missing_ok: bool = False) -> DataFrame:
    """Rename by a map, keeping column order; an unknown name raises unless ``missing_ok``."""
    unknown = [c for c in mapping if c not in df.columns]
    if unknown and not missing_ok:
        raise ValueError(f"unknown columns: {unknown}")
    return df.withColumnsRenamed(dict(mapping))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``subset`` (all columns when omitted)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def update_where(df: DataFrame, column: str, condition: Column, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` on rows where ``condition`` is true (a new table)."""
    return df.withColumn(column, F.when(F.coalesce(condition, F.lit(False)), value).otherwise(F.col(column)))


def case_first_match(conditions: Sequence[Column], choices: Sequence[Column], default: Column | None = None) -> Column:
    """The choice of the first true condition, else ``default`` (0 when not given)."""
    if len(conditions) != len(choices):
        raise ValueError("conditions and choices differ in length")
    if not conditions:
        return default if default is not None else F.lit(0)
    expr = F.when(conditions[0], choices[0])
    for c, v in zip(conditions[1:], choices[1:]):
        expr = expr.when(c, v)
    return expr.otherwise(default if default is not None else F.lit(0))


def to_categorical(c: Column, categories: Sequence[str]) -> tuple[Column, Column]:
    """(value if it is a category else NULL, 0-based category code or -1)."""
    cats = F.array(*[F.lit(x) for x in categories])
    value = F.when(c.isin(*categories), c)
    code = (F.coalesce(F.array_position(cats, value), F.lit(0)) - 1).cast("int")
    return value, code


def flag_cells(cols: Sequence[str], names: Sequence[str]) -> list[Column]:
    """'red' for a negative value, else 'black' (NULL included), one column per input."""
    return [
        F.when(F.col(c) < 0, F.lit("red")).otherwise(F.lit("black")).alias(n) for c, n in zip(cols, names)
    ]


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def insert_rows(df: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """``df`` plus literal ``rows`` with ``df``'s column names and types."""
    extra = df.sparkSession.createDataFrame(list(rows), df.schema)
    return df.unionByName(extra)
