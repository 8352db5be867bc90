"""Packing of tokenised documents into fixed-length training sequences.

Pieces have whole lengths from 1 to the sequence length, so an instance of any
size is a histogram of at most that many counts.  The histogram is packed on
the driver in three steps:

1. **Dominance reduction** (Martello and Toth).  Taking lengths from the
   longest, a set that no other set with that piece can beat is fixed for good:
   the piece alone if nothing fits beside it, the piece with its exact
   complement, or with the longest partner that fits if no two pieces fit.
2. What is left shrinks to fewer lengths, and the reduction starts again.
3. **Best fit** places the remainder, longest first, always into the fullest
   open sequence that has room.

Equal lengths are interchangeable, so every step handles all pieces of a
length at once.  Spark numbers the pieces of each length and looks up the
sequence that the number belongs to.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashframe.sources.sinks import stored

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Markers that are one token wherever they stand in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
_LONG = 10_000
_LONG_BLANK = re.compile(rf"\s{{{_LONG}}}")
_BUCKETS = 256
_BATCH_BYTES = 4 << 20


@cache
def _fast_encoding(tokenizer_dir: str):
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@cache
def _full_tokenizer(tokenizer_dir: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def encode_text(text: str | None, tokenizer_dir: str) -> list[int]:
    """Byte-level BPE ids of ``text``; NULL has none."""
    if not text:
        return []
    if len(text) >= _LONG and _LONG_BLANK.search(text):
        # The faster library's split pattern fails on a very long run of white space.
        return _full_tokenizer(tokenizer_dir).encode(text, add_special_tokens=False).ids
    return _fast_encoding(tokenizer_dir).encode(text, allowed_special="all")


def _tokenizer_dir(given: str | None) -> str:
    return given or os.environ["TOKENIZER_DIR"]


def token_number(text: Column, tokenizer_dir: str | None = None) -> Column:
    """How many byte-level BPE ids every text has; a NULL text has none.

    ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``.
    """
    tokenizer_dir = _tokenizer_dir(tokenizer_dir)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(encode_text(text.as_py(), tokenizer_dir)) for text in texts], pa.int64())

    return count(text)


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str,
    length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    Each document is its byte-level BPE ids followed by ``end_id``; a NULL text
    is empty.  Only documents longer than ``length`` are cut: their first piece
    takes what is left over, so all others are full.  Columns: ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    schema = docs.select(F.col(id_col).alias("doc_id")).schema
    out = schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            cols = list(zip(*rows, strict=True))
            types = [ids.type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(cols, types, strict=True)], names=out.names
            )

        for b in batches:
            ids, texts = b.column(0), b.column(1)
            for doc_id, text in zip(ids, texts, strict=True):
                tokens = np.array([*encode_text(text.as_py(), tokenizer_dir), end_id], dtype="<u4")
                start, piece = 0, 0
                stop = (len(tokens) - 1) % length + 1
                while start < len(tokens):
                    rows.append((doc_id.as_py(), piece, start, stop - start, tokens[start:stop].tobytes()))
                    start, stop, piece = stop, stop + length, piece + 1
                held += 4 * len(tokens)
                if held > _BATCH_BYTES:
                    yield batch()
                    rows.clear()
                    held = 0
        if rows:
            yield batch()

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pieces, out)


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``histogram`` (pieces by length) as (lengths in it, how many such sequences)."""
    left = Counter({size: n for size, n in histogram.items() if n > 0})
    if any(not 0 < size <= capacity for size in left):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    done: list[tuple[tuple[int, ...], int]] = []

    def fix(sizes: tuple[int, ...]) -> None:
        n = min(left[s] // k for s, k in Counter(sizes).items())
        done.append((sizes, n))
        for s in sizes:
            left[s] -= n
            if not left[s]:
                del left[s]

    changed = True
    while changed:
        changed = False
        for size in sorted(left, reverse=True):
            while left[size]:
                room = capacity - size
                # What could lie beside one piece of this size.
                others = sorted(s for s, n in left.items() if s <= room and n > (s == size))
                if not others:
                    fix((size,))
                elif others[-1] == room or _two_smallest(left, size) > room:
                    fix((size, others[-1]))
                else:
                    break
                changed = True
    return done + _best_fit(left, capacity)


def _two_smallest(left: Counter, taken: int) -> int:
    """The least total length of two pieces beside one of length ``taken``."""
    sizes: list[int] = []
    for s in sorted(left):
        sizes += [s] * min(2, left[s] - (s == taken))
        if len(sizes) >= 2:
            return sizes[0] + sizes[1]
    return 1 << 62


def _best_fit(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest open sequence that has room."""
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by room: sequences alike, and their number
    rooms: list[int] = []

    def put(sizes: tuple[int, ...], n: int) -> None:
        room = capacity - sum(sizes)
        if not open_[room]:
            insort(rooms, room)
        open_[room][sizes] = open_[room].get(sizes, 0) + n

    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                k = capacity // size
                if n >= k:
                    put((size,) * k, n // k)
                    n %= k
                else:
                    put((size,) * n, 1)
                    n = 0
                continue
            room = rooms[at]
            sizes, alike = open_[room].popitem()
            if not open_[room]:
                rooms.pop(at)
            k = min(room // size, n)  # a sequence stays the fullest with room until nothing more fits
            used = min(alike, n // k)
            put(sizes + (size,) * k, used)
            if alike > used:
                put(sizes, alike - used)
            n -= used * k
    return [(sizes, n) for alike in open_.values() for sizes, n in alike.items()]


def _segments(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: pieces numbered ``start`` to ``stop`` lie ``per`` to a
    sequence, from sequence ``first`` and place ``at`` on."""
    out, taken, first = [], Counter(), 0
    for sizes, n in plan:
        at = 0
        for size, per in sorted(Counter(sizes).items(), reverse=True):
            out.append((size, taken[size], taken[size] + n * per, per, first, at))
            taken[size] += n * per
            at += size * per
        first += n
    return out


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of at most
    ``capacity`` as the plan finds, each filled from 0 without gaps.

    ``pieces`` is read twice, so pass a stored table.  The driver sees one count
    per length; pieces of a length are numbered in ``_BUCKETS`` groups.  Lengths
    that are NULL or outside 1 to ``capacity`` raise an error.
    """
    spark = pieces.sparkSession
    rows = pieces.select(F.struct("*").alias("row"), F.col(length_col).cast("long").alias("size")).withColumn(
        "bucket", F.pmod(F.xxhash64(*[F.col("row")[c] for c in pieces.columns]), F.lit(_BUCKETS))
    )
    counts = stored(rows.groupBy("size", "bucket").count(), "piece-counts")
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    if None in histogram:
        raise ValueError("a piece has no length")
    segments = spark.createDataFrame(
        _segments(plan_packing(histogram, capacity)),
        "size long, start long, stop long, per long, first long, at long",
    )
    earlier = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .join(segments, "size")
        .where("start < before + count and stop > before")
        .groupBy("size", "bucket", "before")
        .agg(F.collect_list(F.struct("start", "stop", "per", "first", "at")).alias("segments"))
    )
    in_bucket = Window.partitionBy("size", "bucket").orderBy(*[F.col("row")[c] for c in pieces.columns])
    return (
        rows.withColumn("rank", F.row_number().over(in_bucket) - 1)
        .join(buckets, ["size", "bucket"])
        .withColumn("number", F.col("before") + F.col("rank"))
        .withColumn("s", F.expr("filter(segments, s -> s.start <= number and number < s.stop)[0]"))
        .select(
            "row.*",
            F.expr("s.first + (number - s.start) div s.per").alias("sequence_id"),
            F.expr("s.at + (number - s.start) % s.per * size").alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, length: int = 1024, end_id: int = 2
) -> DataFrame:
    """Where every token of ``docs`` lies in training sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` (its span
    in the document's tokens), ``ids_crc32``, ``sequence_id`` and ``offset``.
    ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``.
    """
    pieces = token_pieces(docs, _tokenizer_dir(tokenizer_dir), length, end_id)
    spans = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(spans, "pieces"), length)
