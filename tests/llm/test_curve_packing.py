"""Sequences along the curve hold every token once, and neighbours belong together."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flashframe.llm.curve_packing import _word_encoder, hilbert_key, pack_along_curve

from .conftest import TEXTS


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_words_have_the_ids_of_the_vocabulary():
    """Random made-up words: pieces of the vocabulary, single characters and long repetitions."""
    draw = random.Random(5)
    pieces = [p.removesuffix("</w>") for p in sorted(tokenizer().get_vocab()) if p.isascii() and p.isprintable()]
    signs = [*map(chr, range(0x21, 0x180)), *map(chr, range(0x400, 0x460)), "\u0301", "\u4e2d", "\x7f", "'s", "'LL"]
    signs = [c for c in signs if not c.isspace()]
    words = ["".join(draw.choices(pieces, k=draw.randint(1, 4))) for _ in range(20_000)]
    words += ["".join(draw.choices(signs, k=draw.randint(1, 6))) for _ in range(20_000)]
    words += [c * n for c in signs for n in (1, 2, 3, 7, 40)]
    words = [w for w in dict.fromkeys(words) if w]
    ids, first, size = _word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))(pa.array(words))
    expected = tokenizer().encode_batch(words, add_special_tokens=False)
    for word, start, n, own in zip(words, first, size, expected, strict=True):
        assert ids[start : start + n].tolist() == own.ids, word


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def check_sequences(pieces, length):
    """Every sequence is gapless from 0 and either full or a power of two long."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans in sequences.values():
        end = 0
        for offset, n in sorted(spans):
            assert offset == end and n > 0
            end += n
        assert end == length or (end < length and end & (end - 1) == 0)


def test_every_token_lies_in_one_piece(spark, documents):
    # Made-up text with marks that are tokens of their own, composed letters and odd spaces.
    odd = "It's <|endoftext|> é ́x ΟΔΟΣ Σ Σ  12,5%\u0085\x1c don't\tstop <|startoftext|>ing" + " \n" * 50_000
    more = spark.createDataFrame([(100, odd), (101, "İstanbul ǅ ﻿word " * 900)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(more)
    pieces = pack_along_curve(docs, length=256).collect()
    check_sequences(pieces, 256)
    texts = {i: t or "" for i, t, *_ in TEXTS} | {r.doc_id: r.text for r in more.collect()}
    by_doc = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
    assert by_doc.keys() == texts.keys()
    encode = tokenizer().encode
    for doc_id, parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}


def test_documents_on_one_subject_share_sequences(spark):
    # Made-up documents on 20 subjects, each with words of its own.
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"{chr(97 + i % 20)}{w}" for w in rng.integers(0, 60, 80))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    sequences = defaultdict(set)
    for p in pack_along_curve(docs, length=1024).collect():
        sequences[p.sequence_id].add(p.doc_id % 20)
    assert np.mean([len(s) for s in sequences.values()]) < 3


def test_repeated_rows_and_empty_tables(spark, no_documents):
    docs = spark.createDataFrame([(7, "same text here")] * 5000 + [(None, "same text here")], "doc_id long, text string")
    pieces = pack_along_curve(docs, length=64).collect()
    check_sequences(pieces, 64)
    assert sum(p.length for p in pieces) == 5001 * 4
    assert pack_along_curve(no_documents).count() == 0
