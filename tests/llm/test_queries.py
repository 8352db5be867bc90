"""Columns that the corpus queries derive from the operators' results, against plain Python."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from flashframe.llm import queries

from .conftest import TEXTS


def test_sizes_checksums_and_places(spark, documents, scratch):
    documents.write.parquet(os.path.join(scratch, "documents.parquet"))
    texts = {i: text or "" for i, text, *_ in TEXTS}

    shards = defaultdict(list)
    for r in queries.document_shards(spark, scratch).collect():
        data = texts.pop(r.doc_id).encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        shards[r.shard].append(r.slot)
    assert not texts and set(shards) <= set(range(24)) and max(map(len, shards.values())) == 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = defaultdict(list)
    for r in queries.curve_packed_sequences(spark, scratch).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for i, text, *_ in TEXTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        end = 0
        for start, length, checksum, total in sorted(pieces[i]):
            assert (start, total) == (end, len(ids))
            end = start + length
            assert checksum == zlib.crc32(ids[start:end].tobytes())
        assert end == len(ids)


def test_page_texts_count_code_points(spark, scratch):
    pages = [(1, "u", "<p>Grüße 😀</p>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(os.path.join(scratch, "pages.parquet"))
    assert {tuple(r) for r in queries.page_texts(spark, scratch).collect()} == {(1, "u", "Grüße 😀", 7), (2, None, "", 0)}
