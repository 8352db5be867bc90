"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two sets that are similar enough must share rare elements.  All shingles are put
in one order, rare ones first, and each document publishes only a prefix of its
shingles in that order.  Similar documents then share at least one published
shingle; if a document publishes l - 1 more, they share at least l.  Documents
whose prefix holds costly (frequent) shingles lengthen it and ask for more
matches, so that a passage found in many documents makes few candidates.

The order takes a bitmap of frequent shingles, counted over the whole corpus.
Any order that is the same everywhere gives right results, so its fixed size
costs speed at most.

If sets must be very similar, they are cut into parts by the shingles' hashes
instead, a few more parts than the shingles in which similar sets can differ.
Some part is then equal in both, and documents publish a hash of each part.  A
part holds several shingles, so however large the corpus and however common its
phrases, hardly any but similar documents meet.

1. Documents with equal sets are one node.
2. Shingles or parts published by few documents give pairs, which must share
   enough of them and are then compared in full.
3. Documents that meet in widely shared ones form clusters.  A cluster is
   compared in blocks, as matrix products, and each pair of blocks returns only
   as many links as connect its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flashframe.llm.textbytes import LOWER, SPACES, Texts, mix, text_slices, word_bounds, word_hashes
from flashframe.operators.components import connected_components
from flashframe.sources.sinks import stored

FEW = 16  # documents that may meet in a shingle as pairs
PARTS_FROM = 88  # percent of similarity from which a part holds about six shingles or more
BITMAP_BITS = 1 << 26
MAX_MATCHES = 4
# A block of a cluster holds about so many shingles and documents at most.
BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 1 << 10
_MATRIX_COLUMNS = 4096


def _shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    data = LOWER[texts.data]
    starts, ends = word_bounds(Texts(0, data, texts.offsets), SPACES)
    hashes = word_hashes(data, starts, ends)
    cut = np.searchsorted(starts, texts.offsets)
    joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(joined)]
    joined = mix(joined)
    sets = []
    for lo, hi in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
        if hi - lo >= words:
            s = np.sort(joined[lo : hi - words + 1])
            sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif hi > lo:  # too short for a shingle: the whole sequence is one
            whole = np.array([hi - lo], dtype=np.uint64)
            for i in range(lo, hi):
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + hashes[i])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _map_sets(docs: DataFrame, words: int, columns: str, make) -> DataFrame:
    """``id`` and ``columns`` (a schema), which the function that ``make`` returns
    computes from the shingle sets of a run of documents."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, {columns}"
    names = ["id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for b in batches:
            for texts in text_slices(b.column(1)):
                sets = _shingle_sets(texts, words)
                ids = b.column(0).slice(texts.first, len(sets))
                yield pa.RecordBatch.from_arrays([ids, *work(sets)], names=names)

    return docs.select("id", "text").mapInArrow(run, schema)


def _below(region: int):
    """The shingles of a set below ``region``."""
    return lambda s, _: s[: np.searchsorted(s, np.uint64(region))]


def _parts(percent: int):
    """Hashes of a set's parts, at least one of which a similar set has too."""
    if percent == 100:
        return lambda s, _: s[:0]  # only an equal set is similar enough

    @lru_cache(maxsize=None)
    def cut(group: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Where parts end, and their names, for comparing the size classes ``group`` and ``group + 1``."""
        largest = math.ceil((100 / percent) ** (group + 2))
        differ = (100 - percent) * 2 * largest // (100 + percent)
        if not differ:
            return None
        n = differ + 2  # so that two parts are equal at least
        ends = np.array([(i << 64) // n for i in range(1, n)], dtype=np.uint64)
        return ends, mix(np.arange(n, dtype=np.uint64) + np.uint64((group + 1) << 32))

    def parts(s: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        if not len(s):
            return s
        sums = np.zeros(len(s) + 1, dtype=np.uint64)
        np.cumsum(mixed, out=sums[1:])
        # Sizes of similar sets lie in the same class or in neighbouring ones.
        size_class = math.floor(math.log(len(s)) / math.log(100 / percent) + 1e-9)
        found = [s[:0]]
        for ends, names in filter(None, map(cut, (size_class - 1, size_class))):
            at = np.concatenate([[0], np.searchsorted(s, ends), [len(s)]])
            hashes = sums[at[1:]] - sums[at[:-1]] + names
            full = at[1:] > at[:-1]
            # One part may be left out for being empty, since another one is equal too.
            found.append(hashes[full] if len(full) - np.count_nonzero(full) < 2 else hashes)
        return np.concatenate(found)

    return parts


def _describe(chooser, argument: int):
    """Set size, two order-free checksums of the set, and what ``chooser(argument)`` takes from it."""

    def make():
        choose = chooser(argument)

        def work(sets: list[np.ndarray]) -> list[pa.Array]:
            mixed = [mix(s + np.uint64(1)) for s in sets]
            sums = np.array([m.sum(dtype=np.uint64) for m in mixed], dtype=np.uint64)
            folds = np.array([np.bitwise_xor.reduce(mix(s ^ np.uint64(0x5BD1E995))) for s in sets], dtype=np.uint64)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            chosen = _lists([choose(s, m) for s, m in zip(sets, mixed, strict=True)])
            return [sizes, pa.array(sums.view(np.int64)), pa.array(folds.view(np.int64)), chosen]

        return work

    return make


def _publish(percent: int, bitmap, frequent: int):
    """Set size, number of matches asked for, and the published shingles."""

    def make():
        bits = np.frombuffer(bitmap.value, dtype=np.uint8)

        def one(s: np.ndarray) -> tuple[int, np.ndarray]:
            n = len(s)
            shared = -(-percent * n // 100)  # shingles that a similar set has at least
            if n - shared < 1 and n * (100 - percent) < percent:
                return 1, s[:0]  # only an equal set is similar enough
            place = s & np.uint64(BITMAP_BITS - 1)
            costly = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
            # Rare shingles first; within a class in the order of their hashes.
            order = np.concatenate([np.flatnonzero(costly == 0), np.flatnonzero(costly)])
            cost = np.cumsum(np.where(costly[order], float(frequent), 1.0))
            base = n - shared
            matches = np.arange(1, min(MAX_MATCHES, shared) + 1)
            # Reading what a prefix matches, plus comparing candidates, which each
            # further match asked for makes about four times fewer.
            price = cost[base + matches - 1] * (1 + 16 * 0.25 ** (matches - 1.0))
            best = int(matches[price.argmin()])
            return best, s[order[: base + best]]

        def work(sets: list[np.ndarray]) -> list[pa.Array]:
            chosen = [one(s) for s in sets]
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([m for m, _ in chosen], pa.int32()),
                _lists([p for _, p in chosen]),
            ]

        return work

    return make


def _frequent_bitmap(low: DataFrame) -> tuple[bytes, int]:
    """Bitmap of shingles that more than ``FEW`` sets contain, and about how many
    sets the least of them has.  The limit rises until the bitmap is sparse."""
    counts = stored(low.groupBy("shingle").count().where(F.col("count") > FEW), "frequent-shingles")
    sizes = counts.groupBy(F.floor(F.log2("count")).alias("size")).count().orderBy(F.desc("size")).collect()
    limit, total = FEW, 0
    for size, n in sizes:
        total += n
        if total > BITMAP_BITS // 8:
            limit = 2 ** (size + 1)
            break
    place = F.col("shingle").bitwiseAND(BITMAP_BITS - 1)
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    # At most one row per 64 bits of the bitmap.
    words = (
        counts.where(F.col("count") > limit)
        .groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 as int))")).alias("bits"))
        .toArrow()
    )
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.tobytes(), max(limit, FEW)


def _block_links(percent: int):
    """Links that connect the similar documents of one pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        sets = table["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy()).astype(np.float32)
        rows = np.repeat(np.arange(len(ids)), sizes.astype(np.int64))
        _, column, uses = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        several = uses > 1
        number = np.cumsum(several) - 1
        keep = several[column]
        rows, column = rows[keep], number[column[keep]]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        common = np.zeros((len(ids), len(ids)), dtype=np.float32)
        for first in range(0, int(several.sum()), _MATRIX_COLUMNS):
            lo, hi = np.searchsorted(column, [first, first + _MATRIX_COLUMNS])
            part = np.zeros((len(ids), _MATRIX_COLUMNS), dtype=np.float32)
            part[rows[lo:hi], column[lo:hi] - first] = 1
            common += part @ part.T
        union = sizes[:, None] + sizes[None, :] - common
        linked = np.triu(100 * common.astype(np.float64) >= percent * union.astype(np.float64), 1)
        a, b = spanning_links(*np.nonzero(linked), len(ids))
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array([ids[i] for i in a], kind), "b": pa.array([ids[i] for i in b], kind)})

    return run


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links ``a[i]``-``b[i]`` between ``n`` nodes as connect the same nodes."""
    group = np.arange(n)
    kept = []
    links = np.flatnonzero(group[a] != group[b])
    while len(links):
        high, low = np.maximum(group[a[links]], group[b[links]]), np.minimum(group[a[links]], group[b[links]])
        # One link leads from each group to one with a smaller number: no circles.
        choice = np.full(n, -1)
        choice[high] = np.arange(len(links))
        choice = choice[choice >= 0]
        kept.append(links[choice])
        into = np.arange(n)
        into[high[choice]] = low[choice]
        while (further := into[into]).tolist() != into.tolist():
            into = further
        group = into[group]
        links = links[group[a[links]] != group[b[links]]]
    chosen = np.concatenate(kept) if kept else np.zeros(0, dtype=np.int64)
    return a[chosen], b[chosen]


def _cluster_links(published: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among documents that meet in widely shared shingles."""
    centres = published.groupBy("shingle").agg(F.min("id").alias("centre"))
    meets = published.join(centres, "shingle").select("id", "centre").distinct()
    clusters = connected_components(meets)
    members = meets.select("id").union(meets.select("centre")).distinct()
    # Similar sets differ in size by the similarity at most, so they lie in the
    # same size class or in neighbouring ones.
    size_class = F.floor(F.log("n") / math.log(100 / percent) + 1e-9)
    members = (
        members.join(clusters, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("component", "id").alias("cluster"))
        .join(sets, "id")
        .withColumn("class", size_class)
    )
    classes = members.groupBy("cluster", "class").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    near = classes.select("cluster", (F.col("class") - 1).alias("class"), F.col("blocks").alias("above")).join(
        classes.select("cluster", "class"), ["cluster", "class"], "right"
    )
    near = near.join(
        classes.select("cluster", (F.col("class") + 1).alias("class"), F.col("blocks").alias("below")),
        ["cluster", "class"],
        "left",
    )
    blocked = (
        members.join(classes, ["cluster", "class"])
        .join(near, ["cluster", "class"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    )
    # Every pair of blocks has one name; a block is sent to all pairs that it is in.
    pairs = F.expr(
        """concat(
          transform(sequence(0, blocks - 1), o -> struct(class as low, least(o, block) as x, greatest(o, block) as y, 0 as step)),
          if(above is null, array(), transform(sequence(0, above - 1), o -> struct(class as low, block as x, o as y, 1 as step))),
          if(below is null, array(), transform(sequence(0, below - 1), o -> struct(class - 1 as low, o as x, block as y, 1 as step))))"""
    )
    kind = sets.schema["id"].dataType.simpleString()
    return (
        blocked.select("cluster", F.explode(pairs).alias("pair"), "id", "shingles")
        .groupBy("cluster", "pair")
        .applyInArrow(_block_links(percent), f"a {kind}, b {kind}")
    )


def _shared_parts(chosen: DataFrame) -> DataFrame:
    """Parts that several documents publish: ``shingle``, ``id``, ``n``, ``matches`` and ``documents``, their number."""
    published = chosen.select(F.explode("chosen").alias("shingle"), "id", "n", F.lit(1).alias("matches"))
    meeting = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    return published.withColumn("documents", meeting).where("documents > 1")


def _shared_shingles(docs: DataFrame, words: int, percent: int, chosen: DataFrame) -> DataFrame:
    """The same for the shingles in the documents' prefixes; ``chosen`` holds some shingles of each node."""
    bitmap, frequent = _frequent_bitmap(chosen.select(F.explode("chosen").alias("shingle")))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    prefixes = stored(
        _map_sets(docs, words, "n bigint, matches int, prefix array<bigint>", _publish(percent, shared, frequent)),
        "shingle-prefixes",
    )
    published = prefixes.join(chosen.select("id"), "id", "left_semi").select(
        "id", "n", "matches", F.explode("prefix").alias("shingle")
    )
    meeting = published.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    return published.join(meeting, "shingle")


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are separated by ASCII white space, with A-Z in lower case; a set holds
    the distinct runs of ``words`` words.  Documents are linked when their sets'
    Jaccard similarity is at least ``percent`` / 100, and ``component_id`` is the
    smallest identifier that links lead to, the document's own included.  A text
    with fewer words is one shingle.  NULL texts and texts without words have none
    and stand alone.  Identifiers must be unique and not NULL.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    by_parts = percent >= PARTS_FROM
    region = min((1 << 64) - 1, int((1 << 64) * 1.6 * (100 - percent) / 100))
    describe = _describe(_parts, percent) if by_parts else _describe(_below, region)
    described = stored(
        _map_sets(docs, words, "n bigint, s1 bigint, s2 bigint, chosen array<bigint>", describe), "shingle-sets"
    )
    equal = ["n", "s1", "s2"]
    nodes = stored(described.where("n > 0").groupBy(*equal).agg(F.min("id").alias("node")), "shingle-nodes")
    chosen = described.join(nodes.select(F.col("node").alias("id")), "id", "left_semi")
    published = stored(
        _shared_parts(chosen) if by_parts else _shared_shingles(docs, words, percent, chosen), "shared-shingles"
    )

    few = published.where(F.col("documents") <= FEW).drop("documents")
    many = published.where(F.col("documents") > FEW)
    other = few.toDF("shingle", "other", "other_n", "other_matches")
    pairs = stored(
        few.join(other, "shingle")
        .where("id < other")
        .where(f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)")
        .groupBy("id", "other")
        .agg(F.count(F.lit(1)).alias("found"), F.min(F.least("matches", "other_matches")).alias("needed"))
        .where("found >= needed")
        .select("id", "other"),
        "similar-pairs",
    )
    wanted = pairs.select("id").union(pairs.select("other")).union(many.select("id")).distinct()
    sets = stored(
        _map_sets(
            docs.join(wanted, "id", "left_semi"),
            words,
            "n bigint, shingles array<bigint>",
            lambda: lambda sets: [pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
        ),
        "candidate-sets",
    )
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    links = (
        pairs.join(sets, "id")
        .join(sets.toDF("other", "other_n", "other_shingles"), "other")
        .where(100 * common >= percent * (F.col("n") + F.col("other_n") - common))
        .select(F.col("id").alias("a"), F.col("other").alias("b"))
    )
    components = connected_components(links.union(_cluster_links(many.select("shingle", "id"), sets, percent)))
    labels = nodes.join(components, "node", "left").select(*equal, F.coalesce("component", "node").alias("component"))
    return described.drop("chosen").join(labels, equal, "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )
