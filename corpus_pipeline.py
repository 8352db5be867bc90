"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.  Results are written as Parquet between stages, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.exact_dedup import drop_exact_duplicates
from flashframe.llm.jaccard import similar_documents
from flashframe.llm.language import UNKNOWN, language_of, train_language_model
from flashframe.llm.mixing import mix_sources
from flashframe.llm.packing import pack_documents, token_number
from flashframe.sources.sinks import stored
from flashframe.sources.tables import read_table

MAX_REPEATS = 1.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language; those without text or without a letter go.

    If no document is labelled with a language there is nothing to learn from, and
    every text with a letter stays.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), model)["lang_pred"].alias("lang"))
    return found.where(F.col("lang") != UNKNOWN).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest ``doc_id``."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 % from
    document to document.

    Rows are told apart by ``doc_id``.  Where it is NULL or repeated, a hash of identifier
    and text, below all identifiers, takes its place; the texts differ by now.
    """
    repeated = docs.groupBy(F.col("doc_id").alias("repeated")).count().where("count > 1 and repeated is not null")
    rows = docs.select(F.struct("*").alias("row")).join(
        stored(repeated.select("repeated"), "repeated-ids"), F.col("row.doc_id") == F.col("repeated"), "left"
    )
    unique = F.col("row.doc_id").isNotNull() & F.col("repeated").isNull()
    own = F.lit(-(1 << 62)) - F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 62))
    rows = rows.select("row", F.when(unique, F.col("row.doc_id")).otherwise(own).alias("row_id"))
    groups = similar_documents(rows.select("row_id", "row.text"), id_col="row_id")
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(dropped, "row_id", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and those of smaller sources up to 1.5 times on average."""
    return mix_sources(docs, max_repeats=MAX_REPEATS, tokens=token_number(F.col("text"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
