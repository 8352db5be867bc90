"""Near-duplicate embeddings by lattice hashing.

Random projections map a unit vector to several blocks of eight dimensions.  In
each block the nearest point of the E8 lattice, the densest packing there is, is
found, and together these points name the vector's cell.  Close vectors mostly
share a cell, or lie on either side of a border: each vector also probes the cells
next to its own that are nearest to it.  Several independent tables make a miss
unlikely, and every pair that meets is verified by its cosine.

The number of blocks follows the number of vectors of a label, so that about as few
vectors meet by chance in a large table as in a small one.

Equal vectors are one node with a count of copies.  A cell with many vectors is
compared in blocks, as matrix products.  Pairs are never listed: a block returns
how many links each vector has and the few links that connect them.  A pair that
meets more than once counts where it meets first, which its cells tell.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.llm.jaccard import spanning_links
from flashframe.llm.textbytes import mix
from flashframe.operators.components import connected_components
from flashframe.sources.sinks import stored

CELL_WIDTH = 2.0
NEIGHBOURS = 2  # cells next to a vector's own that it probes in each block of dimensions
BLOCK_PARTS = 500  # about one in so many vectors shares a lattice point by chance
BLOCK = 1024


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of every row: whole or half-odd coordinates with an even sum."""

    def nearest_d8(x: np.ndarray) -> np.ndarray:
        point = np.rint(x)
        rest = x - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return point

    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """Steps from a lattice point to its 240 neighbours."""
    steps = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((-1.0, 1.0), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = a, b
            steps.append(step)
    halves = np.array(list(itertools.product((-0.5, 0.5), repeat=8)))
    return np.concatenate([np.array(steps), halves[halves.sum(axis=1) % 2 == 0]])


def _names(points: np.ndarray) -> np.ndarray:
    """A 64-bit name for every lattice point (last axis)."""
    twice = np.rint(points * 2).astype(np.int64).view(np.uint64)
    name = np.zeros(points.shape[:-1], dtype=np.uint64)
    for k in range(8):
        name = mix(name * np.uint64(31) + twice[..., k] + np.uint64(k + 1))
    return name


def lattice_blocks(vectors: int) -> int:
    """Blocks of eight dimensions that keep ``vectors`` unrelated vectors apart."""
    return max(2, math.ceil(math.log(max(vectors, 2), BLOCK_PARTS)))


def lattice_cells(vectors: np.ndarray, blocks: int = 2, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Own cell per vector and table, and the cells that it probes there.

    There is one table more than ``blocks``.  Vectors with a cosine of 0.98 meet in a table of
    two blocks nine times out of ten, and more often the closer they are.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng([seed, vectors.shape[1]])
    steps = shortest_vectors()
    tables = []
    for _ in range(blocks + 1):
        cells = np.zeros((len(unit), 1), dtype=np.uint64)
        for _ in range(blocks):
            x = unit @ rng.standard_normal((unit.shape[1], 8)) / CELL_WIDTH
            point = nearest_e8(x)
            nearest = np.argsort(-(x - point) @ steps.T, axis=1, kind="stable")[:, :NEIGHBOURS]
            points = np.concatenate([point[:, None, :], point[:, None, :] + steps[nearest]], axis=1)
            # Every choice of the own point or a neighbour in each block; the first is all own points.
            cells = mix(cells[:, :, None] * np.uint64(31) + _names(points)[:, None, :]).reshape(len(unit), -1)
        tables.append(cells.view(np.int64))
    cells = np.stack(tables, axis=1)
    return cells[:, :, 0], cells[:, :, 1:]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _hash(blocks: int):
    """Adds ``own`` and ``near`` cells to (id, label, copies, vector); vectors of each length apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = b.column(3)
            lengths = np.diff(vectors.offsets.to_numpy())
            for width in np.unique(lengths):
                part = b.filter(pa.array(lengths == width))
                lists = []
                for cells in lattice_cells(_matrix(part.column(3), int(width)), blocks):
                    ends = np.arange(len(part) + 1, dtype=np.int32) * (cells.size // len(part))
                    lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel())))
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], names=[*part.schema.names, "own", "near"])

    return run


def _meet(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray) -> np.ndarray:
    """Which pairs meet in a table, by their own and probed cells there."""
    return (a == b) | (near_a == b[:, None]).any(axis=1) | (near_b == a[:, None]).any(axis=1)


def _compare(cosine: float):
    """Links inside each group of rows with the same cell and pair of blocks."""

    def links(rows: pa.Table) -> tuple[np.ndarray, ...]:
        ids = rows["id"].to_numpy()
        copies = rows["copies"].to_numpy()
        vector_lists = rows["vector"].combine_chunks()
        lengths = np.diff(vector_lists.offsets.to_numpy())
        none = np.zeros(0, np.int64)
        if len(np.unique(lengths)) > 1:  # cells of different spaces share a name
            parts = [links(rows.filter(pa.array(lengths == w))) for w in np.unique(lengths)]
            return tuple(np.concatenate(p) for p in zip(*parts, strict=True))
        vectors = _matrix(vector_lists, int(lengths[0]))
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        home = rows["home"].to_numpy()
        table, probing, x, y = (rows[c][0].as_py() for c in ("table", "probing", "x", "y"))
        if probing:
            left, right = np.flatnonzero(home), np.flatnonzero(~home)
        else:
            block = rows["block"].to_numpy()
            left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
        if not (len(left) and len(right)):
            return none, none, none, none
        i, j = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
        i, j = left[i], right[j]
        once = i < j if not probing and x == y else i != j
        i, j = i[once], j[once]
        own, near = (np.array(rows[c].combine_chunks().flatten()).reshape(len(ids), -1) for c in ("own", "near"))
        near = near.reshape(*own.shape, -1)
        new = np.ones(len(i), dtype=bool)
        for t in range(table):
            new &= ~_meet(own[i, t], own[j, t], near[i, t], near[j, t])
        if probing:  # each may probe the other's cell: the smaller cell counts
            both = (near[i, table] == own[j, table][:, None]).any(axis=1)
            new &= ~(both & (own[j, table] < own[i, table]))
        i, j = i[new], j[new]
        n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = np.flatnonzero(n)
        a, b = spanning_links(i, j, len(ids))
        return ids[some], n[some].astype(np.int64), ids[a], ids[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["label_code", "table", "cell", "probing", "x", "y"]
        held: list[pa.Table] = []

        def result(rows: pa.Table) -> pa.RecordBatch:
            found = []
            changes = np.zeros(len(rows) + 1, dtype=bool)
            changes[[0, -1]] = True
            for k in keys:
                column = rows[k].to_numpy()
                changes[1:-1] |= column[1:] != column[:-1]
            cuts = np.flatnonzero(changes)
            for lo, hi in itertools.pairwise(cuts.tolist()):
                if hi - lo > 1:
                    found.append(links(rows.slice(lo, hi - lo)))
            node, n, a, b = (np.concatenate([np.zeros(0, np.int64), *p]) for p in zip(*found, strict=True)) if found else [
                np.zeros(0, np.int64)
            ] * 4
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([node, a])),
                    pa.concat_arrays([pa.nulls(len(node), pa.int64()), pa.array(b, pa.int64())]),
                    pa.array(np.concatenate([n, np.zeros(len(a), np.int64)])),
                ],
                names=["a", "b", "n"],
            )

        for b in batches:
            if not b.num_rows:
                continue
            held.append(pa.Table.from_batches([b]))
            rows = pa.concat_tables(held).combine_chunks()
            # The last group may go on in the next batch.
            same = np.ones(len(rows), dtype=bool)
            for k in keys:
                column = rows[k].to_numpy()
                same &= column == column[-1]
            cut = len(rows) - int(same.sum())
            if cut:
                yield result(rows.slice(0, cut))
            held = [rows.slice(cut)]
        if held:
            yield result(pa.concat_tables(held).combine_chunks())

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal, non-NULL labels are linked if they meet in a lattice cell
    and their cosine, in double precision, is at least ``cosine``.  ``n_links``
    counts the vectors linked directly, copies included; ``component_id`` is the
    smallest identifier that links lead to, the vector's own included; ``kept``
    says that it is the vector's own.  Vectors that are NULL, empty or zero, or
    hold a NULL or a value that is not finite, have no links.  Identifiers are
    integers, unique and not NULL.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    usable = F.expr(
        "label is not null and vector is not null and exists(vector, v -> v <> 0)"
        " and forall(vector, v -> v is not null and abs(v) < double('inf'))"
    )
    # 0.0 and -0.0 are the same value.
    vector = F.expr("transform(vector, v -> v + 0.0D)")
    members = rows.where(usable).select(
        "id", "label", F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2")
    )
    equal = ["label", "h1", "h2"]
    nodes = stored(members.groupBy(*equal).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    kind = rows.schema["label"].dataType.simpleString()
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
    blocks = lattice_blocks(largest or 0)
    coded = stored(
        rows.join(nodes.select(F.col("node").alias("id"), "copies"), "id")
        .select("id", "label", "copies", "vector")
        .mapInArrow(
            _hash(blocks),
            f"id bigint, label {kind}, copies bigint, vector array<double>, own array<bigint>, near array<bigint>",
        ),
        "vector-cells",
    )
    visits = coded.select(
        "id",
        F.xxhash64("label").alias("label_code"),
        F.inline(
            F.expr(
                """concat(transform(own, (c, i) -> struct(i as table, c as cell, true as home)),
                    transform(near, (c, i) -> struct(i div (size(near) div size(own)) as table, c as cell, false as home)))"""
            )
        ),
    ).withColumn("table", F.col("table").cast("int"))
    place = ["label_code", "table", "cell"]
    busy = (
        visits.groupBy(*place)
        .agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("guests"))
        .where("homes > 0 and homes + guests > 1")
        .select(
            *place,
            F.ceil(F.col("homes") / BLOCK).cast("int").alias("homes"),
            F.ceil(F.col("guests") / BLOCK).cast("int").alias("guests"),
        )
    )
    # Every pair of blocks has one name; a block goes to each pair that it is in.
    pairs = F.expr(
        """if(home,
          concat(transform(sequence(0, homes - 1), o -> struct(false as probing, least(o, block) as x, greatest(o, block) as y)),
                 if(guests = 0, array(), transform(sequence(0, guests - 1), o -> struct(true as probing, block as x, o as y)))),
          transform(sequence(0, homes - 1), o -> struct(true as probing, o as x, block as y)))"""
    )
    keys = [*place, "probing", "x", "y"]
    found = stored(
        visits.join(busy, place)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests"))).cast("int"))
        .select("id", *place, "home", "block", F.inline(pairs))
        .join(coded.drop("label"), "id")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_compare(cosine), "a bigint, b bigint, n bigint"),
        "vector-links",
    )
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    labelled = members.join(
        nodes.join(linked, "node", "left")
        .join(components, "node", "left")
        .select(
            *equal,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        equal,
    ).select("id", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(labelled, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
