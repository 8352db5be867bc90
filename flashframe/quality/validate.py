"""Column-set and value checks per file, as report tables.

Both checks are single aggregates over the file index and the line table;
their reports are small (one row per file, or per file and column) and feed
the validated loads, which keep only the lines of passing files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.functions.cells import fits, is_missing, parse_as, parse_float, parse_integer
from flashframe.quality.contracts import CONTRACTS, Contract, under_folder
from flashframe.sweep.files import header_names


def contract_files(raw_files: DataFrame, contract: Contract) -> DataFrame:
    """file_id, path, header of the files under the contract's folder."""
    return raw_files.where(under_folder(F.col("path"), contract.folder)).select("file_id", "path", "header")


def validate_columns(raw_files: DataFrame, contracts: Sequence[Contract] = CONTRACTS) -> DataFrame:
    """Per file: contract, missing (contract order), extra (header order), ok."""
    parts = []
    for c in contracts:
        names = header_names(F.col("header"))
        req = F.array(*[F.lit(n) for n in c.names])
        missing = F.when(
            F.col("header").isNull(), req
        ).otherwise(F.filter(req, lambda n: ~F.array_contains(names, n)))
        extra = F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(
            F.filter(names, lambda n: ~F.array_contains(req, n))
        )
        parts.append(
            contract_files(raw_files, c).select(
                "file_id", "path", F.lit(c.name).alias("contract"), missing.alias("missing"), extra.alias("extra")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", (F.size("missing") == 0) & (F.size("extra") == 0))


def validate_values(raw_files: DataFrame, lines: DataFrame, contract: Contract) -> DataFrame:
    """Per file and contract column: n_rows, n_missing, n_bad (one aggregate, unpivoted).

    Files without lines are reported with zero counts.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, kind in contract.columns:
        c = F.col(name)
        aggs.append(F.count_if(is_missing(c)).alias(f"m_{name}"))
        aggs.append(F.count_if(~is_missing(c) & ~fits(c, kind)).alias(f"b_{name}"))
    counts = lines.groupBy("file_id").agg(*aggs)
    files = contract_files(raw_files, contract).select("file_id")
    joined = files.join(counts, "file_id", "left")
    per_col = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.col(f"m_{name}"), F.lit(0)).alias("n_missing"),
            F.coalesce(F.col(f"b_{name}"), F.lit(0)).alias("n_bad"),
        )
        for name, _ in contract.columns
    ])
    return joined.select("file_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.inline(per_col)).select(
        "file_id", "column_name", "n_rows", "n_missing", "n_bad"
    )


def file_faults(raw_files: DataFrame, lines: DataFrame, contract: Contract) -> DataFrame:
    """Per contract file: the list of faults (empty when the file passes) and ``ok``.

    A fault is ``missing:<col>``, ``extra:<col>``, ``missing_values:<col>`` or
    ``bad_values:<col>``.
    """
    cols = validate_columns(raw_files, [contract]).select("file_id", "path", "missing", "extra")
    vals = validate_values(raw_files, lines, contract)
    per_file = vals.groupBy("file_id").agg(
        F.filter(
            F.collect_list(F.when(F.col("n_missing") > 0, F.concat(F.lit("missing_values:"), "column_name"))),
            lambda x: x.isNotNull(),
        ).alias("_mv"),
        F.filter(
            F.collect_list(F.when(F.col("n_bad") > 0, F.concat(F.lit("bad_values:"), "column_name"))),
            lambda x: x.isNotNull(),
        ).alias("_bv"),
    )
    j = cols.join(per_file, "file_id", "left")
    faults = F.concat(
        F.transform("missing", lambda x: F.concat(F.lit("missing:"), x)),
        F.transform("extra", lambda x: F.concat(F.lit("extra:"), x)),
        F.array_sort(F.coalesce("_mv", F.array().cast("array<string>"))),
        F.array_sort(F.coalesce("_bv", F.array().cast("array<string>"))),
    )
    return j.select("file_id", "path", faults.alias("faults")).withColumn("ok", F.size("faults") == 0)


def typed_columns(contract: Contract) -> list:
    """The typed projection of a contract's raw text cells (white space ignored)."""
    out = []
    for name, kind in contract.columns:
        out.append(parse_as(F.col(name), kind).cast(contract.spark_type(name)).alias(name))
    return out


def validate_primary_key(lines: DataFrame, column: str = "ID") -> DataFrame:
    """Values of ``column`` (parsed as integers) that are NULL or on more than one line."""
    ids = lines.select(parse_integer(F.col(column)).alias(column))
    counts = ids.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(column).isNull() | (F.col("n_rows") > 1))


def reconcile_precision(lines: DataFrame, a: str, b: str, max_places: int = 20) -> DataFrame:
    """For d = 1..max_places: n_rows (both columns parse as floats) and n_equal
    (rows equal after rounding both half-even at d places); one aggregate."""
    va, vb = parse_float(F.col(a)), parse_float(F.col(b))
    both = lines.select(va.alias("a"), vb.alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(F.bround("a", d) == F.bround("b", d)).alias(f"e{d}") for d in range(1, max_places + 1)
    ]
    row = both.agg(*aggs)
    per_d = F.array(*[F.struct(F.lit(d).alias("d"), F.col(f"e{d}").alias("n_equal")) for d in range(1, max_places + 1)])
    return row.select("n_rows", F.inline(per_d)).select(F.col("d").cast("int"), "n_rows", "n_equal")
