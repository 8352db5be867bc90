"""Word-piece counts of texts from a linear longest-match automaton.

Greedy longest-match tokenisation takes the longest vocabulary entry at the
start of a word, then the longest at what follows, and so on.  The automaton
is the vocabulary's trie with a failure link at every node: the node from which
matching goes on once the longest entry, and perhaps more, has been taken off
the front.  How many entries that takes off is computed beforehand, so a word's
length in pieces is found in one pass, without building any piece or going back.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flashframe.llm.textbytes import SPACES, text_slices, word_bounds, word_hashes

WORD_START = "Ġ"
_CACHED_WORDS = 1 << 19


class LongestMatch:
    """Counts greedy longest-match pieces of strings over ``vocabulary``.

    A string that cannot be cut into entries has no count (None).
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._next: list[dict[str, int]] = [{}]
        entry = [False]
        for word in vocabulary:
            node = 0
            for ch in word:
                if ch not in self._next[node]:
                    self._next[node][ch] = len(self._next)
                    self._next.append({})
                    entry.append(False)
                node = self._next[node][ch]
            entry[node] = node > 0
        # fail: node to go on from after taking entries off the front (-1: none);
        # popped: how many entries that takes off.
        self._fail, self._popped = [-1] * len(entry), [0] * len(entry)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for ch, node in self._next[parent].items():
                queue.append(node)
                if entry[node]:
                    self._fail[node], self._popped[node] = 0, 1
                    continue
                at, popped = self._fail[parent], self._popped[parent]
                while at >= 0 and ch not in self._next[at]:
                    popped += self._popped[at]
                    at = self._fail[at]
                if at >= 0:
                    self._fail[node], self._popped[node] = self._next[at][ch], popped

    def count(self, text: str) -> int | None:
        """Number of pieces of ``text``."""
        step, fail, popped = self._next, self._fail, self._popped
        node = pieces = 0
        for ch in text:
            while ch not in step[node]:
                pieces += popped[node]
                node = fail[node]
                if node < 0:
                    return None
            node = step[node][ch]
        while node > 0:
            pieces += popped[node]
            node = fail[node]
        return pieces if node == 0 else None


def byte_symbols() -> list[str]:
    """The printable symbol that byte-level vocabularies write for each byte:
    printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def count_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are runs of characters other than ASCII white space.  Each is cut
    greedily into the longest entries of the byte-level vocabulary in
    ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``), its first
    piece carrying the word-start mark.  Every byte is an entry, so any text has
    a count; NULL and empty texts have 0 words and 0 tokens.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = docs.select(F.col(id_col).alias("doc_id"))
    schema = StructType([*ids.schema.fields]).add("n_words", "long").add("n_tokens", "long")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(path, encoding="utf-8") as f:
            automaton = LongestMatch(json.load(f)["model"]["vocab"])
        symbols = byte_symbols()
        known: dict[int, int] = {}
        for b in batches:
            n_words = np.zeros(b.num_rows, dtype=np.int64)
            n_tokens = np.zeros(b.num_rows, dtype=np.int64)
            for texts in text_slices(b.column(1)):
                starts, ends = word_bounds(texts, SPACES)
                words, first, each = np.unique(
                    word_hashes(texts.data, starts, ends), return_index=True, return_inverse=True
                )
                if len(known) > _CACHED_WORDS:
                    known.clear()
                lengths = np.empty(len(words), dtype=np.int64)
                raw = texts.data.tobytes()
                for i, (h, s, e) in enumerate(
                    zip(words.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True)
                ):
                    n = known.get(h)
                    if n is None:
                        n = known[h] = automaton.count(WORD_START + "".join([symbols[c] for c in raw[s:e]]))
                    lengths[i] = n
                upto = np.concatenate([[0], np.cumsum(lengths[each])])
                cut = np.searchsorted(starts, texts.offsets)
                rows = slice(texts.first, texts.first + len(texts.offsets) - 1)
                n_words[rows] = np.diff(cut)
                n_tokens[rows] = np.diff(upto[cut])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n_words), pa.array(n_tokens)], names=schema.names
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(counts, schema)
