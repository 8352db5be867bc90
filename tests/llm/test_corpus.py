"""Shards, packed sequences, source mixes and the whole pipeline."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flashframe.llm.mixing import entropy, find_exponent, mix_sources, repeats
from flashframe.llm.packing import encode_text, pack_documents, pack_pieces, plan_packing, token_number, token_pieces
from flashframe.llm.queries import mixed_sources
from flashframe.llm.sharding import shard_documents

from .conftest import TEXTS


def test_shards_are_even_and_move_little(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {r.row.doc_id: (r.shard, r.slot) for r in shard_documents(docs, 12).collect()}
    after = {r.row.doc_id: (r.shard, r.slot) for r in shard_documents(docs, 13).collect()}
    for placed, n in ((before, 12), (after, 13)):
        slots = defaultdict(list)
        for shard, slot in placed.values():
            slots[shard].append(slot)
        assert sorted(slots) == list(range(n))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    moved = sum(before[i][0] != after[i][0] for i in before) / len(before)
    assert moved < 0.3  # dealing rows out anew would move 12 of 13


def test_shards_of_odd_tables(documents, no_documents):
    placed = shard_documents(documents.union(documents), 24)
    assert placed.select("row.*").columns == documents.columns
    assert sorted(Counter(r.shard for r in placed.collect()).values()) == [1] * 22 + [2] * 2
    assert shard_documents(no_documents, 24).count() == 0
    with pytest.raises(ValueError):
        shard_documents(documents, 0)


def test_packing_plans():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([7, 20, 100])
        histogram = dict(Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 60))))
        plan = plan_packing(histogram, capacity)
        packed = Counter()
        for sizes, n in plan:
            assert sum(sizes) <= capacity and n > 0
            for s in sizes:
                packed[s] += n
        assert packed == Counter(histogram)
        least = -(-sum(s * n for s, n in histogram.items()) // capacity)
        assert sum(n for _, n in plan) <= 11 * least / 9 + 1
    # Pieces that only fit in pairs: the reduction finds the optimum alone.
    assert sum(n for _, n in plan_packing({6: 5, 4: 3, 5: 4}, 10)) == 3 + 2 + 2


def test_pieces_lie_side_by_side(spark):
    rng = random.Random(2)
    pieces = spark.createDataFrame([(i, rng.randint(1, 50)) for i in range(3000)], "id long, length int")
    places = defaultdict(list)
    for r in pack_pieces(pieces, 50).collect():
        places[r.sequence_id].append((r.offset, r.length))
    for row in places.values():
        end = 0
        for offset, length in sorted(row):
            assert offset == end
            end += length
        assert end <= 50
    assert sum(map(len, places.values())) == 3000


def test_token_pieces_match_the_tokenizer(documents, no_documents):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = defaultdict(dict)
    for r in token_pieces(documents, folder, 64, 2).collect():
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids[r.doc_id][r.start]) and (r.length == 64 or r.piece == 0)
    for i, text, *_ in TEXTS:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [t for _, part in sorted(ids[i].items()) for t in part] == want
    assert pack_documents(documents).select("doc_id").distinct().count() == len(TEXTS)
    assert pack_documents(no_documents).count() == 0


def test_end_markers_in_texts_are_one_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "One text. \n <|endoftext|>  Another<|endoftext|><|endoftext|>", "<|endoftext| >"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_pieces(docs, folder, 64, 2).collect():
        want = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == [*want, 2]
        assert want.count(50256) == texts[r.doc_id].count("<|endoftext|>")


def test_exponents_meet_their_targets():
    bins = [(1, 9000.0), (3, 500.0), (10, 20.0)]
    assert find_exponent(bins, max_repeats=1) == pytest.approx(1)
    assert repeats(bins, find_exponent(bins, max_repeats=4)) == pytest.approx(4)
    assert entropy(bins, find_exponent(bins, target_entropy=2.0)) == pytest.approx(2.0)
    assert find_exponent(bins, target_entropy=99.0) == pytest.approx(0, abs=1e-9)
    assert find_exponent([], max_repeats=2) == 1


def test_mix_repeats_small_sources(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "if(id < 9000, 'big', if(id < 11000, 'mid', null)) as source")
    mixed = mix_sources(docs, max_repeats=2.5, tokens=F.lit(10))
    count = {r.source: (r.n, r.ids) for r in mixed.groupBy("row.source").agg(F.count("*").alias("n"), F.countDistinct("row.doc_id").alias("ids")).collect()}
    assert count["big"] == (9000, 9000)
    assert count["mid"][1] == 2000 and 1 < count["mid"][0] / 2000 < 2.5
    assert count[None][1] == 1000 and count[None][0] / 1000 == pytest.approx(2.5, abs=0.05)
    weights = {r.source: r.w for r in mixed.groupBy("row.source").agg(F.first("source_weight").alias("w")).collect()}
    assert sum(weights.values()) == pytest.approx(1, abs=0.02)
    assert weights["big"] / weights["mid"] == pytest.approx(9000 / count["mid"][0], rel=0.03)


def test_documents_without_language_labels_stay(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5, 6, 7, 9, 10, 12}


def test_sources_weigh_by_their_tokens(spark, scratch):
    # Both sources have as many bytes, but the Cyrillic one more tokens.
    texts = [("latin", "the city and the sea " * 20), ("cyrillic", ("город и море у реки " * 20).encode()[:420].decode(errors="ignore"))]
    docs = spark.createDataFrame([(i, *texts[i % 2]) for i in range(200)], "doc_id long, source string, text string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    n = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(token_number(F.col("text"))).alias("n")).collect()}
    assert n["cyrillic"] > 1.5 * n["latin"]
    weights = {r.source: r.source_weight for r in mixed_sources(spark, scratch).collect()}
    exponent = find_exponent([(1, n["latin"]), (1, n["cyrillic"])], max_repeats=1.5)
    assert weights["cyrillic"] / weights["latin"] == pytest.approx((n["cyrillic"] / n["latin"]) ** exponent, rel=0.03)
    read = Counter(r.source for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert read["cyrillic"] == 100 < read["latin"]


def test_pipeline_on_odd_rows(spark, documents, no_documents):
    kept = documents.union(documents)
    expected = [{1, 2, 5, 6, 7, 9, 10, 12}, {1, 5, 6, 7, 9, 10, 12}, {1, 5, 9, 10, 12}, {1, 5, 9, 10, 12}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected, strict=False):
        kept = stage(spark, kept, "")
        assert kept.columns == documents.columns, name
        assert {r.doc_id for r in kept.collect()} == ids, name
    empty = no_documents
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, "")
    assert empty.count() == 0


def test_near_copies_under_one_identifier(spark):
    """Made-up rows: identifiers 7 and NULL stand for two different texts each."""
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (7, " ".join([*words, "more"])), (7, "quite another text that nothing else is like")]
    rows += [(None, "a text without an identifier that stays"), (None, " ".join(["first", *words]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert len(kept) == 3 and {rows[2][1], rows[3][1]} < set(kept)


def test_very_long_white_space_has_the_ids_of_the_full_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + " b", "a" + " " * 9_999 + "b"):
        assert encode_text(text, folder) == tokenizer.encode(text, add_special_tokens=False).ids
