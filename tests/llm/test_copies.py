"""Exact copies, near copies and near-duplicate vectors against brute force."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flashframe.llm import exact_dedup
from flashframe.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from flashframe.llm.jaccard import _parts, similar_documents
from flashframe.llm.lattice import lattice_blocks, lattice_cells, near_duplicate_vectors, nearest_e8, shortest_vectors
from flashframe.llm.textbytes import mix
from flashframe.operators.components import connected_components

from .conftest import TEXTS


def groups(nodes, links):
    """Smallest node that each node is connected to."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_exact_duplicates(documents, keep, best):
    copies = {}
    for i, text, *_ in TEXTS:
        copies.setdefault(text or "", []).append(i)
    got = {r.doc_id: r for r in exact_duplicates(documents, keep=keep).collect()}
    assert sorted(got) == [i for i, *_ in TEXTS]
    for text, ids in copies.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (best(ids), len(ids), i == best(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = drop_exact_duplicates(documents, keep=keep)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(best(ids) for ids in copies.values())


def test_neighbours_merge_copies_and_frequent_texts_spread(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_RUN_ROWS", 500)
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id < 2000, 'hot', concat('text ', id % 100)) as text").repartition(8)
    runs = exact_dedup._sorted_runs(docs, "doc_id", F.col("text"), "smallest").where("run_rank = 1")
    sizes = {r.text: (r.runs, r.rows) for r in runs.groupBy("text").agg(F.count("*").alias("runs"), F.sum("run_size").alias("rows")).collect()}
    assert sizes.pop("hot") == (exact_dedup.SALTS, 2000)
    assert sizes == {f"text {i}": (1, 10) for i in range(100)}
    got = {(r.doc_id, r.group_size) for r in exact_duplicates(docs).where("kept").collect()}
    assert got == {(0, 2000), *((2000 + i, 10) for i in range(100))}


def test_repeated_rows_leave_one(documents):
    twice = documents.union(documents)
    assert exact_duplicates(twice).where("kept").count() == drop_exact_duplicates(twice).count() == 10


def test_empty_tables(no_documents):
    assert exact_duplicates(no_documents).count() == 0
    assert drop_exact_duplicates(no_documents).count() == 0
    assert similar_documents(no_documents).count() == 0


def shingles(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, documents, k, percent):
    rng = random.Random(k)
    # Made-up texts: families with small changes, one of them large, and a passage that many share.
    passage = [f"p{i}" for i in range(40)]
    texts = {i: t for i, t, *_ in TEXTS}
    for family, size in enumerate([2] * 20 + [6] * 5 + [60]):
        words = [f"f{family}x{i}" for i in range(rng.randint(8, 120))]
        for _ in range(size):
            copy = words.copy()
            for _ in range(rng.randint(0, max(1, len(words) // 30))):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(9999)}"
            texts[100 + len(texts)] = " ".join(copy + (passage if rng.random() < 0.5 else []))
    sets = {i: shingles(t, k) for i, t in texts.items()}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = groups(sets, links)
    assert len(links) > 100
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(rows, k, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_only_similar_documents_share_parts():
    """However common its shingles are, a document meets others only if most of them are the same."""
    rng = np.random.default_rng(2)
    parts = _parts(90)

    def published(shingles):
        s = np.unique(shingles)
        return set(parts(s, mix(s + np.uint64(1))).tolist())

    vocabulary = mix(np.arange(1, 2001, dtype=np.uint64))
    unlike = [published(rng.choice(vocabulary, 300, replace=False)) for _ in range(200)]
    assert sum(bool(a & b) for a, b in combinations(unlike, 2)) < 200
    for n in range(10, 400):
        s = mix(rng.integers(1, 1 << 62, n, dtype=np.uint64))
        assert published(s) & published(s[n // 10 :])
        changed = (n - 1) // 20
        assert published(s) & published(np.concatenate([s[changed:], mix(s[:changed])]))


def test_connected_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(50, 120), rng.randint(50, 120)) for _ in range(40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = groups({n for link in links for n in link}, links)
    assert {n: got.get(n, n) for n in want} == want


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 8)) * 2
    point = nearest_e8(x)
    near = point[:, None, :] + shortest_vectors()
    own = ((x - point) ** 2).sum(axis=1)
    assert len(shortest_vectors()) == 240
    assert (own <= ((x[:, None, :] - near) ** 2).sum(axis=2).min(axis=1) + 1e-9).all()
    assert (own <= 1 + 1e-9).all()  # no place is further than 1 from the lattice


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for centre in rng.standard_normal((40, 16)):
        for scale in rng.choice([0, 0.03, 0.05, 0.08], 8):
            rows.append((centre + scale * rng.standard_normal(16)).tolist())
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    data = [(i, v, i % 2 if i % 11 else None) for i, v in enumerate(rows + odd)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in data if i < len(rows) and label is not None}
    links = [(a, b) for a, b in combinations(usable, 2) if a % 2 == b % 2 and usable[a] @ usable[b] >= 0.98]
    want = groups(range(len(data)), links)
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(data) and len(links) > 100
    found = sum(r.n_links for r in got.values()) / (2 * len(links))
    assert 0.98 <= found <= 1
    assert np.mean([got[i].component_id == want[i] for i in want]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert near_duplicate_vectors(table.where("false")).count() == 0


def test_cells_follow_the_number_of_vectors():
    assert [lattice_blocks(n) for n in (0, 1000, 200_000, 10**8, 10**10)] == [2, 2, 2, 3, 4]
    rng = np.random.default_rng(11)
    a, other = rng.standard_normal((2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + (1 - 0.98**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    chance = []
    for blocks in (2, 3):
        (own_a, near_a), (own_b, near_b) = lattice_cells(a, blocks), lattice_cells(b, blocks)
        assert own_a.shape == (4000, blocks + 1)

        def meet(shift):
            x, y = np.roll(own_b, shift, axis=0), np.roll(near_b, shift, axis=0)
            return ((own_a == x) | (near_a == x[..., None]).any(2) | (y == own_a[..., None]).any(2)).any(1).mean()

        assert meet(0) > 0.99  # pairs at the threshold itself
        chance.append(np.mean([meet(shift) for shift in range(1, 200)]))
    assert chance[0] < 1e-3 and chance[1] < chance[0] / 10
