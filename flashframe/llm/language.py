"""Language identification with a string kernel.

Two texts are alike by the short byte sequences that both contain: the blended
spectrum of 1- to 4-byte n-grams, counted by presence and normalised to 1 for
equal sets.  Kernel ridge regression learns one scorer per language against
the rest, on the kernel's values at a few landmark texts (Nyström), so a model
does not grow with the texts it learned from.

The kernel at a landmark is a product of presence vectors.  The regression
weights can therefore be multiplied into the landmarks once, and a batch of
texts is scored by a single matrix product.

Executors sum up the kernel's values over the training texts.  What the driver
receives depends on the number of landmarks, not on the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashframe.llm.textbytes import LOWER, text_slices
from flashframe.sources.sinks import stored

FEATURE_BITS = 15
MAX_GRAM = 4
UNKNOWN = "und"
_TEXTS_AT_ONCE = 64  # unpacked to 128 kB each


class LanguageModel(NamedTuple):
    """``languages`` in order, and for each a weight per n-gram feature and a constant."""

    languages: list[str]
    weights: np.ndarray
    constant: np.ndarray


def _presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text flagging the (hashed) n-grams that it contains."""
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n, dtype=np.int64) << FEATURE_BITS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    flags = np.zeros(n << FEATURE_BITS, dtype=np.float32)
    low = LOWER[data].astype(np.uint32)
    gram = np.zeros(len(data), dtype=np.uint32)
    for k in range(1, MAX_GRAM + 1):
        gram = (gram[: len(data) - k + 1] << np.uint32(8)) | low[k - 1 :]
        feature = ((gram + np.uint32(k)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
        whole = left[: len(gram)] >= k
        flags[(rows[: len(gram)] + feature)[whole]] = 1
    return flags.reshape(n, 1 << FEATURE_BITS)


def _unit(flags: np.ndarray) -> np.ndarray:
    return flags / np.sqrt(np.maximum(flags.sum(axis=1, keepdims=True), 1))


def _features(docs: DataFrame, text: Column, label: Column) -> DataFrame:
    """Packed presence vectors of whole texts: a few kB each, however long the text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = [
                np.packbits(row.astype(bool)).tobytes()
                for texts in text_slices(b.column(1), 1 << 18)
                for row in _presence(texts.data, texts.offsets)
            ]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(packed, pa.binary())], names=["label", "bits"])

    return docs.select(label.cast("string").alias("label"), text.alias("text")).mapInArrow(
        pack, "label string, bits binary"
    )


def _training_texts(docs: DataFrame, per_language: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_language`` rows of each ``lang``.

    Labels sort the first choice of every language before the second ones.
    """
    hashed = F.xxhash64("id")
    # Stored, so that Spark knows how small it is and does not shuffle the texts by language.
    sizes = stored(docs.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")), "language-sizes")
    # A threshold on the hash leaves about twice the rows that are needed.
    likely = F.pmod(hashed, F.lit(1 << 30)) * F.col("texts") < 2.0 * per_language * (1 << 30)
    order = Window.partitionBy("lang").orderBy(hashed, "id")
    chosen = (
        docs.select("id", "lang")
        .join(sizes, "lang")
        .where(likely)
        .select("id", F.row_number().over(order).alias("choice"))
        .where(F.col("choice") <= per_language)
    )
    # Choose by identifier alone, then fetch the few texts.
    label = F.concat_ws("\t", F.lpad("choice", 9, "0"), "lang")
    return docs.join(F.broadcast(chosen), "id").select("text", label.alias("label"))


def _unpack(bits: list[bytes]) -> np.ndarray:
    flags = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8)).reshape(len(bits), -1)
    return _unit(flags.astype(np.float32))


def _kernel_sums(features: DataFrame, landmarks: list[bytes], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """With k(x) as the kernel's values between text x and the landmarks: the sum of k(x) k(x)' over
    all texts, and for each language the sum of k(x) over its texts."""
    m = len(landmarks)
    shared = features.sparkSession.sparkContext.broadcast(landmarks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares, sums = np.zeros((m, m)), np.zeros((len(languages), m))
        marks = _unpack(shared.value)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                k = (_unpack(part.column("bits").to_pylist()) @ marks.T).astype(np.float64)
                squares += k.T @ k
                names = [label.split("\t", 1)[1] for label in part.column("label").to_pylist()]
                np.add.at(sums, np.searchsorted(languages, names), k)
        columns = [pa.array([x.tobytes()], pa.binary()) for x in (squares, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["squares", "sums"])

    squares, sums = np.zeros((m, m)), np.zeros((len(languages), m))
    for row in features.mapInArrow(add, "squares binary, sums binary").toLocalIterator():
        squares += np.frombuffer(row["squares"]).reshape(m, m)
        sums += np.frombuffer(row["sums"]).reshape(-1, m)
    return squares, sums


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    per_language: int = 400,
    landmarks: int = 256,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Learn from the rows of ``docs`` whose text and language are known.

    At most ``per_language`` texts of each language are used, those whose
    identifiers have the smallest hashes.  The first ``landmarks`` of them, dealt
    out evenly over the languages, are the landmarks; each language has one at least.
    """
    known = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    chosen = _training_texts(known, per_language)
    features = stored(_features(chosen, F.col("text"), F.col("label")), "language-features")
    counts = dict(features.groupBy(F.expr("substring(label, 11)")).count().collect())
    if not counts:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros(0))
    languages = sorted(counts)
    first = features.orderBy("label", "bits").limit(max(landmarks, len(languages)))
    marks = [row["bits"] for row in first.toLocalIterator()]
    squares, sums = _kernel_sums(features, marks, languages)
    texts = np.array([counts[name] for name in languages], dtype=np.float64)
    # Targets are 1 for a language's own texts and -1 for all others, less their mean.
    constant = 2 * texts / texts.sum() - 1
    aims = 2 * sums - (1 + constant[:, None]) * sums.sum(axis=0)
    between = np.zeros((len(marks), len(marks)))
    blocks = [slice(i, i + _TEXTS_AT_ONCE) for i in range(0, len(marks), _TEXTS_AT_ONCE)]
    for a in blocks:
        for b in blocks:
            between[a, b] = _unpack(marks[a]) @ _unpack(marks[b]).T
    left = squares + ridge * texts.sum() * (between + 1e-6 * np.eye(len(marks)))
    alpha = np.linalg.solve(left, aims.T).astype(np.float32)
    return LanguageModel(languages, sum(_unpack(marks[a]).T @ alpha[a] for a in blocks), constant)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for every text, scored as a whole.

    Texts of millions of characters hold most short byte sequences of any language, so
    their scores come out lower.

    NULL texts and texts without a letter are ``und`` with score 0, and so is
    everything if the model knows no language.
    """
    languages, weights, constant = model
    names = np.array([*languages, UNKNOWN], dtype=object)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(languages))
        score = np.zeros(len(texts))
        if languages:
            for run in text_slices(texts, 1 << 18):
                at = slice(run.first, run.first + len(run.offsets) - 1)
                marks = _unit(_presence(run.data, run.offsets)) @ weights + constant
                best[at] = marks.argmax(axis=1)
                score[at] = np.clip((marks.max(axis=1) + 1) / 2, 0, 1)
        unread = texts.is_null().to_numpy(zero_copy_only=False)
        best[unread], score[unread] = len(languages), 0
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(score)], names=["lang_pred", "score"]
        )

    return predict(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``."""
    return docs.select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), model).alias("found")).select(
        "doc_id", "found.*"
    )
