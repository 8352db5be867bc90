"""Exact deduplication of texts by sorting their content.

Sampled splitters range-partition the texts, an external sort places equal
texts side by side, and neighbouring rows are compared in full.

Splitters are taken from a text's first characters and its hash, so sampling
moves a few bytes per row however long the texts are.  A text with very many
copies would fill one range.  A count by hash finds such texts first; their rows
carry a small salt taken from the identifier, so that their copies form up to
``SALTS`` runs which different tasks sort.  Each run is reduced to one row
before the runs of a text meet.

NULL texts count as empty and are copies of each other.  Rows that repeat both
text and identifier are copies too, and exactly one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashframe.sources.sinks import stored

SALTS = 256
# Copies of a text that one task may sort, by number and by characters.
MAX_RUN_ROWS = 1 << 12
MAX_RUN_CHARS = 1 << 25
_HEAD_CHARS = 24


def _very_frequent(text: DataFrame) -> DataFrame:
    """``hash`` of texts with too many copies for one run."""
    counts = text.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"))
    many = counts.where(f"n > {MAX_RUN_ROWS} or (n > 1 and chars > {MAX_RUN_CHARS})")
    return stored(many.select("hash", F.lit(SALTS).alias("salts")), "frequent-texts")


def _sorted_runs(docs: DataFrame, id_col: str, text: Column, keep: str) -> DataFrame:
    """Every input row (as struct ``row``) with its run: ``run_rank`` (1: the run's
    first choice), ``run_keep`` and ``run_size``."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumns({"head": F.substring("text", 1, _HEAD_CHARS), "hash": F.xxhash64("text")})
    salt = F.pmod(F.xxhash64("id"), F.coalesce("salts", F.lit(1)))
    rows = rows.join(_very_frequent(rows.select("hash", "text")), "hash", "left").withColumn("salt", salt)
    ranged = rows.repartitionByRange("head", "hash", "salt")
    first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    run = Window.partitionBy("head", "hash", "salt", "text").orderBy(first)
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ranged.select(
        "row",
        "id",
        "text",
        "salt",
        F.row_number().over(run).alias("run_rank"),
        F.first("id").over(whole).alias("run_keep"),
        F.count(F.lit(1)).over(whole).alias("run_size"),
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest (or largest) identifier among equal texts;
    NULL identifiers give way to any other.  An empty table gives no rows.
    """
    runs = _sorted_runs(docs.select(id_col, text_col), id_col, F.col(text_col), keep)
    thin = stored(
        runs.select("id", F.sha2("text", 256).alias("sha"), "salt", "run_rank", "run_keep", "run_size"),
        "exact-duplicates",
    )
    choose = F.min if keep == "smallest" else F.max
    # A text has at most SALTS runs.  Each hears of the whole group by itself, so
    # the copies of a text stay spread over their runs.
    group = Window.partitionBy("sha")
    runs = thin.where("run_rank = 1").select(
        "sha",
        "salt",
        choose("run_keep").over(group).alias("keep_id"),
        F.sum("run_size").over(group).alias("group_size"),
    )
    return thin.join(runs, ["sha", "salt"]).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        ((F.col("run_rank") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged."""
    firsts = _sorted_runs(docs, id_col, F.col(text_col), keep).where("run_rank = 1")
    first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    # At most SALTS rows of a text are left here.
    group = Window.partitionBy(F.sha2("text", 256)).orderBy(first)
    return firsts.withColumn("choice", F.row_number().over(group)).where("choice = 1").select("row.*")
