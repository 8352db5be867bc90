"""Training sequences of documents that lie near each other on a space-filling curve.

Every document is a vector of hashed words.  Random signs project it to a few
dimensions, whose quantiles make a grid, and a Hilbert curve visits the grid's cells
so that neighbours on the curve are neighbours in the grid.  Documents are
range-sorted along the curve, and each range of it is one stream of tokens that is
cut into full sequences.  Documents on one subject therefore share sequences.

Nothing is padded: what is left at a range's end is cut into sequences whose lengths
are powers of two.

NULL texts are empty and consist of the end token.  Equal texts lie side by side,
and so many of them that they fill several ranges are told apart by their
identifiers.  An empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from tokenizers import Tokenizer

from flashframe.llm.textbytes import SPACES, mix, text_slices, word_bounds, word_hashes
from flashframe.sources.sinks import stored

DIMENSIONS = 4
GRID_BITS = 6
_SLICE_BYTES = 4 << 20
_ID = np.dtype("<u2")  # the vocabulary has fewer than 65,536 tokens
# Words of letters whose lower case and composition depend on nothing around them.
_COMMON = "^[!-~À-žА-яЁё]+$"
# The parts into which the vocabulary's library divides such words before it merges bytes, and line breaks.
_LETTERS = "a-zß-öø-žа-яё"
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\n0-9{_LETTERS}]+|\n")
_END = "\x7f"


@cache
def _common_encoder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from ``_COMMON`` words to their token ids, as the vocabulary's own library gives them,
    with one more after each word, and how many each word has with that one.

    ``tiktoken`` merges bytes several times faster, but knows no word ends.  Each part of a word
    therefore ends in a byte that no such word holds, and so do the vocabulary's word ends.
    """
    with open(path, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    # Byte-level vocabularies write a printable byte as itself and the others as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {}
    for token, number in vocab.items():
        word = token.removesuffix("</w>")
        if not word.startswith("<|") or len(word) < 4:  # the special tokens are not made of bytes
            ranks[bytes(map(byte_of.__getitem__, word)) + _END.encode() * (word != token)] = number
    merger = tiktoken.Encoding("words", pat_str=rf"[^{_END}\n]+{_END}|\n", mergeable_ranks=ranks, special_tokens={})
    line = ranks[b"\n"]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = _PARTS.findall("\n".join(words).lower())
        found = merger.encode_to_numpy(_END.join([*parts, "\n"]))
        # A line break follows each word.
        breaks = np.flatnonzero(found == line)
        return found.astype(_ID), np.diff(breaks, prepend=-1)

    return encode


@cache
def _word_encoder(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function from words to their token ids: all ids, where each word's begin and how many it has."""
    tokenizer = Tokenizer.from_file(path)
    encode_common = _common_encoder(path)

    def encode_any(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(" ".join(words), add_special_tokens=False)
        # A token belongs to the word in which it starts.
        starts = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
        cuts = np.searchsorted(starts, np.cumsum([0, *(len(word) + 1 for word in words)]))
        return np.array(found.ids, _ID), np.diff(cuts)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        common = pc.and_not(pc.match_substring_regex(words, _COMMON), pc.match_substring(words, "<|"))
        ids, ends = encode_common(words.filter(common).to_numpy(zero_copy_only=False).tolist())
        other_ids, sizes = encode_any(words.filter(pc.invert(common)).to_numpy(zero_copy_only=False).tolist())
        common = common.to_numpy(zero_copy_only=False)
        first, size = np.empty((2, len(words)), np.int64)
        size[common], size[~common] = ends - 1, sizes  # without the line break
        first[common] = np.cumsum(ends) - ends
        first[~common] = len(ids) + np.cumsum(sizes) - sizes
        return np.concatenate([ids, other_ids]), first, size

    return encode


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every row of ``cells``, whose columns hold 0 to ``2**bits - 1``.

    Rows at neighbouring places differ by one in a single column.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            high = (axis & q) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            axis ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> b) & 1)
    return key


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 16-bit, with ``end_id`` at the end) and
    ``point``, the document's projection.

    The vocabulary drops white space, so a text's ids are those of its words in turn.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    out = rows.select("doc_id").schema.add("ids", "binary").add("point", ArrayType(FloatType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(tokenizer_path)
        end = _ID.type(end_id)
        for batch in batches:
            for texts in text_slices(batch.column(1), _SLICE_BYTES):
                n = len(texts.offsets) - 1
                starts, ends = word_bounds(texts, SPACES)
                edges = np.concatenate([[0], np.cumsum(ends - starts)])
                letters = pa.py_buffer(texts.data[~SPACES[texts.data]])
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges.astype(np.int64)), letters)
                words = words.dictionary_encode()
                ids, first, size = encoder(words.dictionary)
                # The end token is one more word, which follows each text.
                ids, first, size = np.append(ids, end), np.append(first, len(ids)), np.append(size, 1)
                n_words = np.searchsorted(starts, texts.offsets[1:])  # up to the end of each text
                code = np.insert(words.indices.to_numpy(), n_words, len(size) - 1)
                stops = np.cumsum(size[code])
                tokens = ids[np.repeat(first[code] - stops + size[code], size[code]) + np.arange(stops[-1])]
                edges = np.append(0, stops[n_words + np.arange(n)]) * _ID.itemsize
                spans = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer(edges), pa.py_buffer(tokens)]
                )
                doc = np.searchsorted(texts.offsets, starts, side="right") - 1
                points = _project(doc, word_hashes(texts.data, starts, ends), n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, n),
                        spans.cast(pa.binary()),
                        pa.array(list(points), pa.list_(pa.float32())),
                    ],
                    names=out.names,
                )

    return rows.mapInArrow(encode, out)


def _project(doc: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """``DIMENSIONS`` sums of random signs over the different words of each of ``n`` documents."""
    pairs = np.stack([doc.astype(np.uint64), hashes], axis=1)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    new = np.ones(len(pairs), dtype=bool)
    new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
    doc, bits = pairs[new, 0].astype(np.int64), mix(pairs[new, 1])
    scale = np.sqrt(np.maximum(np.bincount(doc, minlength=n), 1))
    signs = [1.0 - 2.0 * ((bits >> np.uint64(k)) & np.uint64(1)).astype(np.float64) for k in range(DIMENSIONS)]
    return np.stack([np.bincount(doc, s, n) / scale for s in signs], axis=1).astype(np.float32)


def curve_place(points: DataFrame) -> Column:
    """The place on the curve of the column ``point``, on a grid of the quantiles in ``points``."""
    shares = F.lit([k / (1 << GRID_BITS) for k in range(1, 1 << GRID_BITS)])
    row = points.agg(*[F.approx_percentile(F.col("point")[k], shares) for k in range(DIMENSIONS)]).first()
    edges = [np.array(cuts or [], dtype=np.float32) for cuts in row]

    @F.arrow_udf("long")
    def place(point: pa.Array) -> pa.Array:
        at = point.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
        cells = np.stack([np.searchsorted(cuts, at[:, k], side="right") for k, cuts in enumerate(edges)], axis=1)
        return pa.array(hilbert_key(cells, GRID_BITS))

    return place(F.col("point"))


def _cut(spans: list[tuple], lengths: Iterator[int]) -> Iterator[tuple]:
    """``spans`` (document, start, ids, tokens of the document) laid end to end and cut into
    sequences of ``lengths``: the pieces with the sequence's number and their offset in it."""
    number, room, size = -1, 0, 0
    for doc_id, start, ids, total in spans:
        done = 0
        while done < len(ids):
            if not room:
                room = size = next(lengths)
                number += 1
            take = min(room, len(ids) - done)
            yield doc_id, start + done, take, ids[done : done + take], total, number, size - room
            done += take
            room -= take


def _powers_of_two(total: int) -> Iterator[int]:
    for b in reversed(range(total.bit_length())):
        if total >> b & 1:
            yield 1 << b


def pack_along_curve(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    length: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where every token of ``docs`` lies in training sequences of ``length`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` and ``length`` (its span in the
    document's tokens), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Sequences are full but for at most one per power of two
    at the end of each range of the curve.  ``tokenizer_dir`` defaults to the environment's
    ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = stored(encode_documents(docs, path, end_id, id_col, text_col), "token-ids")
    order = ["place", "doc_id", "ids"]
    placed = encoded.select("doc_id", "ids", curve_place(encoded).alias("place"))
    ranged = placed.repartitionByRange("place", "doc_id").sortWithinPartitions(*order)
    out = encoded.select("doc_id").schema
    for name, kind in zip(
        ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"], ["long", "long", "binary", "long", "long", "long"]
    ):
        out = out.add(name, kind)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # the start of a sequence that is not full yet

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 7
            columns[3] = [ids.astype("<u4").tobytes() for ids in columns[3]]
            columns[5] = [first + number for number in columns[5]]
            types = [doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=out.names)

        doc_type = pa.null()
        for rows in batches:
            doc_type = rows.column(0).type
            spans = waiting
            for doc_id, ids in zip(rows.column(0).to_pylist(), rows.column(1)):
                tokens = np.frombuffer(ids.as_buffer(), _ID)
                spans.append((doc_id, 0, tokens, len(tokens)))
            full = sum(len(s[2]) for s in spans) // length
            pieces = list(_cut(spans, iter([length] * full + [1 << 62])))
            waiting = [(d, start, ids.copy(), total) for d, start, _, ids, total, n, _ in pieces if n == full]
            yield batch([p for p in pieces if p[5] < full])
            first += full
        left = sum(len(s[2]) for s in waiting)
        if left:
            yield batch(list(_cut(waiting, _powers_of_two(left))))

    return stored(ranged.select("doc_id", "ids").mapInArrow(pack, out), "curve-sequences")
