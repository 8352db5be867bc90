"""Mixing the sources of a corpus to target weights.

Sampling every source by its share of tokens lets the largest ones drown the
rest.  Temperature mixing raises the shares to an exponent between 0 and 1 and
normalises them: 1 keeps the shares, 0 makes all sources equal.  The exponent is
found by bisection, as the smallest that meets a limit on how often a document
may be repeated, or the one that meets a target entropy.

A source's weight is realised as whole passes over its documents plus one
partial pass.  The documents lie in ``BLOCKS`` blocks, each pass has its own
permutation of them, and the partial pass stops inside the block in which the
source's token budget runs out.  No document is dropped: the budget is the
smallest one that uses every source in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashframe.sources.sinks import stored

BLOCKS = 1024
# Sources with nearly the same number of tokens share one bin (steps of 1.1 %),
# so the driver sees at most a few thousand bins however many sources there are.
_BINS_PER_DOUBLING = 64


def entropy(bins: list[tuple[int, float]], exponent: float) -> float:
    """Entropy, in nats, of the weights at ``exponent``; ``bins`` holds numbers of
    sources and the tokens that each of them has."""
    largest = max(t for _, t in bins)
    powers = [(n, (t / largest) ** exponent) for n, t in bins]
    total = sum(n * p for n, p in powers)
    return -sum(n * (p / total) * math.log(p / total) for n, p in powers if p > 0)


def repeats(bins: list[tuple[int, float]], exponent: float) -> float:
    """How often the smallest source is read while the largest is read once."""
    sizes = [t for _, t in bins]
    return (max(sizes) / min(sizes)) ** (1 - exponent)


def find_exponent(
    bins: list[tuple[int, float]], max_repeats: float | None = None, target_entropy: float | None = None
) -> float:
    """Bisect the exponent in [0, 1] for one of the two targets.

    Both measures fall as the exponent grows.  A target out of reach gives the
    nearer end: equal weights, or the shares as they are.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    if not bins:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        over = repeats(bins, middle) > max_repeats if max_repeats is not None else entropy(bins, middle) > target_entropy
        low, high = (middle, high) if over else (low, middle)
    return high


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = None,
    target_entropy: float | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` as struct ``row``, once per time that it is read, with ``source_weight``,
    ``pass`` (from 0) and ``position`` (rows in this order within a source and pass
    follow the permuted blocks).

    ``tokens`` counts a document's tokens; by default it is estimated as a quarter
    of the bytes of ``text``, at least 1.  A NULL source is a source of its own.
    An empty table gives no rows.
    """
    tokens = F.greatest(
        F.lit(1), F.coalesce((F.octet_length("text") / 4).cast("long"), F.lit(0)) if tokens is None else tokens
    ).cast("long")
    rows = docs.select(
        F.struct("*").alias("row"),
        # A NULL source must not meet the source "".
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("block"), id_col), F.lit(BLOCKS)).alias("block"),
        F.xxhash64(F.lit(seed), F.lit("place"), id_col).alias("place"),
        tokens.alias("tokens"),
    )
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    step = F.floor(F.log2("total") * _BINS_PER_DOUBLING)
    bins = [
        (r["n"], r["mean"])
        for r in sources.groupBy(step).agg(F.count(F.lit(1)).alias("n"), F.avg("total").alias("mean")).collect()
    ]
    exponent = find_exponent(bins, max_repeats, target_entropy)
    largest = max((t for _, t in bins), default=1.0)
    norm = sum(n * (t / largest) ** exponent for n, t in bins) or 1.0
    # How often a source is read, the largest once: (total / largest) ** (exponent - 1).
    times = F.greatest(F.lit(1.0), F.pow(F.col("total") / F.lit(largest), F.lit(exponent - 1)))
    plan = sources.select(
        "source",
        (F.pow(F.col("total") / F.lit(largest), F.lit(exponent)) / norm).alias("source_weight"),
        F.floor(times).cast("int").alias("passes"),
        ((times - F.floor(times)) * F.col("total")).alias("budget"),
    )
    # In the last, partial pass, blocks are read in permuted order until the budget is spent.
    turn = _turn(F.col("source"), F.col("block"), F.col("passes"), seed)
    spent = Window.partitionBy("source").orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        blocks.join(plan, "source")
        .withColumn("turn", turn)
        .withColumn("part", (F.col("budget") - F.coalesce(F.sum("tokens").over(spent), F.lit(0))) / F.col("tokens"))
        .where("part > 0")
        .groupBy("source")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", F.least("part", F.lit(1.0))))).alias("parts"))
    )
    plan = stored(plan.join(last, "source", "left").drop("budget"), "mixing-plan")
    # A document's place in its block decides whether the block's read part has it.
    share = (F.col("place").cast("double") + 2.0**63) / 2.0**64
    extra = (share < F.coalesce(F.try_element_at("parts", "block"), F.lit(0.0))).cast("int")
    return (
        rows.join(plan, "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") + extra - 1)))
        .select(
            "row",
            "source_weight",
            "pass",
            F.struct(_turn(F.col("source"), F.col("block"), F.col("pass"), seed).alias("turn"), "place").alias("position"),
        )
    )


def _turn(source: Column, block: Column, number: Column, seed: int) -> Column:
    """Where a block comes in a source's permutation for pass ``number``."""
    return F.xxhash64(F.lit(seed), F.lit("turn"), source, number, block)
