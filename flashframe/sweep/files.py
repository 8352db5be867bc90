"""Which sweep files a job reads, and which it sets aside and why.

Everything here works on the file index (one row per file: id, path, header)
and never reads a data line, so a verdict costs one narrow scan of the index
no matter how large the files are.  Bad files are reported and left out; the
other files go on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashframe.functions.ids import fallback_block_id, file_uid
from flashframe.operators.joins import lookup_join
from flashframe.sweep.layout import QLC, TLC, Layout

# Folder patterns tried in order: a file belongs to the first pattern that
# one of its folder names contains (case-sensitive).
DEFAULT_ROUTES: tuple[tuple[str, Layout], ...] = (("TLC", TLC), ("QLC", QLC))

BOM = "﻿"
# <WECyc>_<DR> followed by '_' or '.', each an optional sign and digits.
CONDITION_PATTERN = r"^([+-]?[0-9]+)_([+-]?[0-9]+)[._]"

REASON_EMPTY = "empty"
REASON_BAD_NAME = "bad_name"
REASON_MISSING = "missing_columns"


def path_parts(path: Column) -> Column:
    return F.split(path, "/")


def folder_names(path: Column) -> Column:
    """All path components but the last (the file name)."""
    parts = path_parts(path)
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def file_name(path: Column) -> Column:
    return F.element_at(path_parts(path), -1)


def header_names(header: Column) -> Column:
    """Column names of a header line: split on commas, without a leading BOM
    and without white space around each name."""
    body = F.regexp_replace(header, f"^{BOM}", "")
    return F.transform(F.split(body, ","), lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))


def missing_columns(names: Column, required: Sequence[str]) -> Column:
    """The required names absent from ``names``, in required order."""
    req = F.array(*[F.lit(c) for c in required])
    return F.filter(req, lambda c: ~F.array_contains(names, c))


def _contains(pattern: str):
    return lambda name: name.contains(pattern)


def route(path: Column, routes: Sequence[tuple[str, Layout]] = DEFAULT_ROUTES) -> Column:
    """Cell type of a ``.csv`` file: the first pattern contained in one of its
    folder names; NULL when none matches or the file is not a ``.csv``."""
    folders = folder_names(path)
    expr = None
    for pattern, layout in routes:
        hit = F.exists(folders, _contains(pattern))
        expr = F.when(hit, F.lit(layout.cell_type)) if expr is None else expr.when(hit, F.lit(layout.cell_type))
    return F.when(file_name(path).endswith(".csv"), expr)


def condition_from_name(name: Column) -> tuple[Column, Column]:
    """(WECyc, DR) parsed from a file name such as ``3000_0.csv``; NULL when
    the name does not follow the pattern or a number does not fit 64 bits."""
    wecyc = F.regexp_extract(name, CONDITION_PATTERN, 1).try_cast("long")
    dr = F.regexp_extract(name, CONDITION_PATTERN, 2).try_cast("long")
    return wecyc, dr


def classify_files(
    raw_files: DataFrame, routes: Sequence[tuple[str, Layout]] = DEFAULT_ROUTES
) -> DataFrame:
    """One row per candidate sweep file with its verdict.

    Columns: file_id, path, cell_type, WECyc, DR, reason (NULL when the file
    is accepted), missing (array of required columns absent from the header,
    filled only for ``missing_columns``).  The first applicable reason wins:
    empty file, unparsable name, then missing columns.  Extra columns, another
    column order and header-only files are accepted.
    """
    cell_type = route(F.col("path"), routes)
    files = raw_files.select("file_id", "path", "header", cell_type.alias("cell_type")).where(
        F.col("cell_type").isNotNull()
    )
    wecyc, dr = condition_from_name(file_name(F.col("path")))
    names = header_names(F.col("header"))
    missing = None
    for _, layout in routes:
        m = missing_columns(names, layout.required_columns)
        hit = F.col("cell_type") == layout.cell_type
        missing = F.when(hit, m) if missing is None else missing.when(hit, m)
    files = files.withColumns({"WECyc": wecyc, "DR": dr, "_missing": missing})
    reason = (
        F.when(F.col("header").isNull(), F.lit(REASON_EMPTY))
        .when(F.col("WECyc").isNull() | F.col("DR").isNull(), F.lit(REASON_BAD_NAME))
        .when(F.size("_missing") > 0, F.lit(REASON_MISSING))
    )
    files = files.withColumn("reason", reason)
    empty = F.array().cast("array<string>")
    return files.select(
        "file_id",
        "path",
        "cell_type",
        "WECyc",
        "DR",
        "reason",
        F.when(F.col("reason") == REASON_MISSING, F.col("_missing")).otherwise(empty).alias("missing"),
    )


def reject_report(classified: DataFrame) -> DataFrame:
    """The files set aside, with their reason: file_id, path, cell_type, reason, missing."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_id", "path", "cell_type", "reason", "missing"
    )


def accepted_files(
    classified: DataFrame, block_map: DataFrame, seed: int | None = None
) -> DataFrame:
    """Accepted files with their test condition and ids.

    BlockID is the lookup table's block id for the file's WECyc, otherwise a
    value in 1..48 fixed per file; uid is four 8-digit numbers fixed per file.
    Both are hashes of the path, so a rerun gives a file the same ids.
    """
    kwargs = {} if seed is None else {"seed": seed}
    ok = classified.where(F.col("reason").isNull())
    # One block per condition: Spark can then leave the lookup out of plans that
    # need no block, and sees how small the file list is.
    lookup = block_map.groupBy(F.col("wecyc").alias("_wecyc")).agg(F.min("block_id").alias("_block_id"))
    joined = lookup_join(ok, lookup, F.col("WECyc") == F.col("_wecyc"), "left")
    return joined.select(
        "file_id",
        "path",
        "cell_type",
        "WECyc",
        "DR",
        F.coalesce(F.col("_block_id"), fallback_block_id(F.col("path"), **kwargs)).alias("BlockID"),
        file_uid(F.col("path"), **kwargs).alias("uid"),
    )
