"""Corpus jobs over a folder of tables (``documents``, ``pages``, ``embeddings``).

Each function takes a session and the folder and returns a DataFrame: the
operator's result on the whole table, with sizes and checksums in place of
long texts, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.curve_packing import pack_along_curve
from flashframe.llm.exact_dedup import exact_duplicates
from flashframe.llm.filter_audit import audit_text_filters
from flashframe.llm.html_text import extract_text
from flashframe.llm.jaccard import similar_documents
from flashframe.llm.language import identify_languages, train_language_model
from flashframe.llm.lattice import near_duplicate_vectors
from flashframe.llm.licenses import scan_licenses
from flashframe.llm.mixing import mix_sources
from flashframe.llm.packing import pack_documents, token_number
from flashframe.llm.phrases import collocations, frequent_phrases
from flashframe.llm.sharding import shard_documents
from flashframe.llm.token_counts import count_tokens
from flashframe.sources.tables import read_table

SHARDS = 24
MAX_REPEATS = 1.5


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its place there; shards differ by one row at most."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return placed.select(
        "row.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text; the newest (largest ``doc_id``) stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier expressions in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of a document in a mix that repeats small sources up to 1.5 times."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, max_repeats=MAX_REPEATS, tokens=token_number(F.col("text"))).select(
        "row.doc_id", "row.source", "source_weight", "pass", "position"
    )


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to 90 %."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.98)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to five words."""
    return collocations(frequent_phrases(read_table(spark, tables_dir, "documents")))


def curve_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 4096 tokens along a Hilbert curve."""
    pieces = pack_along_curve(read_table(spark, tables_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in all of their 120 orders."""
    return audit_text_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
