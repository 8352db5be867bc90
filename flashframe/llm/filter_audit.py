"""What each filter of a cleaning chain removes, in every order of the filters.

A document is described by the set of filters that it fails.  The sets of filters
applied so far form a lattice, and applying one more filter is an edge in it.  What an
edge removes does not depend on how its lower end was reached: the documents that pass
all filters below and fail the new one.

One sweep up the lattice counts the orders that reach each set, another one down
counts those that lead on from it to the full set.  Their product says how many orders
use an edge.  A filter's removals weighted by it and summed over its edges give its
Shapley value, and the steps of any single order are read from the same edges.

Spark counts the documents by part and failed set; one part then takes at most
``2 ** filters`` rows, whatever its number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTERS = 8
_STEP = "kept long, removed long, redundant long, unique_fails long"


def first_of_copies(rows: DataFrame, text_hash: str, id_col: str, carry: Sequence[str]) -> DataFrame:
    """How many rows of each text have its smallest identifier, by their ``carry`` values: ``n``.

    Rows that repeat both text and identifier all count; NULL identifiers are larger
    than any other.  Copies are merged before each shuffle.
    """
    by_id = rows.groupBy(text_hash, id_col, *carry).agg(F.count(F.lit(1)).alias("n"))
    alike = by_id.groupBy(text_hash, id_col).agg(F.collect_list(F.struct(*carry, "n")).alias("alike"))
    first = F.min_by("alike", F.struct(F.col(id_col).isNull(), F.col(id_col)))
    return alike.groupBy(text_hash).agg(first.alias("alike")).select(F.inline("alike"))


def failed_set(failures: Mapping[str, Column]) -> Column:
    """The failed filters as bits, the first filter lowest; a NULL condition is not a failure."""
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())]
    return sum(bits[1:], bits[0]).cast("int")


def lattice_orders(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every set of ``n`` filters: the orders that reach it from the empty set, and those that
    lead on to the full set."""
    reach, leave = np.zeros((2, 1 << n), dtype=np.int64)
    reach[0] = leave[-1] = 1
    for applied in range(1 << n):
        for f in range(n):
            if not applied >> f & 1:
                reach[applied | 1 << f] += reach[applied]
    for applied in reversed(range(1 << n)):
        for f in range(n):
            if not applied >> f & 1:
                leave[applied] += leave[applied | 1 << f]
    return reach, leave


def audit_orders(counts: DataFrame, filters: Sequence[str], lost: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of ``filters`` and step of the order.

    ``counts`` has ``part``, ``failed`` (the set as bits, see :func:`failed_set`), ``n``
    and for every name in ``lost`` a count of such documents among the ``n``.  Columns:
    ``part``, ``filter_order`` (the names joined), ``step`` from 1; ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but removed before) and
    ``unique_fails`` (failing no other filter); ``<name>_lost``, those of ``lost`` that
    the step removes; and ``shapley``, the removals of the step's filter summed over all orders.
    """
    size = len(filters)
    if not 0 < size <= MAX_FILTERS:
        raise ValueError(f"there must be 1 to {MAX_FILTERS} filters")
    tallies = ["n", *lost]
    totals = counts.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in tallies])
    lost_names = [f"{name}_lost" for name in lost]
    schema = ", ".join(
        [counts.select("part").schema.simpleString()[7:-1].replace(":", " "), "filter_order string, step int", _STEP]
        + [f"{c} long" for c in [*lost_names, "shapley"]]
    )

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        failing = np.zeros((1 << size, len(tallies)), dtype=np.int64)
        failing[part["failed"].to_numpy()] = part[tallies].to_numpy()
        sets = np.arange(1 << size)
        passing = np.array([failing[sets & applied == 0].sum(axis=0) for applied in sets])
        reach, leave = lattice_orders(size)
        fails = [failing[sets >> f & 1 == 1, 0].sum() for f in range(size)]
        shapley = [
            sum(
                int(reach[s]) * int(leave[s | 1 << f]) * int(passing[s, 0] - passing[s | 1 << f, 0])
                for s in sets.tolist()
                if not s >> f & 1
            )
            for f in range(size)
        ]
        rows = []
        for order in permutations(range(size)):
            name, applied = "".join(filters[f] for f in order), 0
            for step, f in enumerate(order, 1):
                after = applied | 1 << f
                removed = passing[applied] - passing[after]
                own = [passing[after, 0], removed[0], fails[f] - removed[0], failing[1 << f, 0]]
                rows.append([part["part"].iloc[0], name, step, *own, *removed[1:], shapley[f]])
                applied = after
        names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost_names, "shapley"]
        return pd.DataFrame(rows, columns=names)

    return totals.groupBy("part").applyInPandas(audit, schema)


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of four cheap text filters: A too short (under 200 words), B repetitive
    (less than half of the words differ), C shouting (over 2 % capitals), D holds mark-up signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * n_capitals.cast("long") > 2 * F.char_length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """:func:`audit_orders` of the :func:`text_filters` and E, copies of a text with a smaller identifier.

    Parts are the values of ``part_col``, NULL being the empty string; NULL texts are empty.
    ``labels`` names good (``quality`` 1) and toxic (``toxic`` 1) documents; a document is
    what any of its labels says, and without one it is neither.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        failed_set(text_filters(text)).alias("failed"),
        F.sha2(text, 256).alias("sha"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = ["part", "failed", "good", "toxic"]
    rows = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # All rows of a text fail E but those with its smallest identifier.
    copy = 1 << 4
    firsts = first_of_copies(rows, "sha", "id", kinds)
    counts = (
        rows.select(*kinds, F.lit(1).alias("all"), F.lit(0).alias("first"))
        .union(firsts.select(*kinds, F.lit(0), "n"))
        .groupBy(*kinds)
        .agg(F.sum("all").alias("all"), F.sum("first").alias("first"))
        .select(*kinds, F.inline(F.array(*[
            F.struct(n.alias("n"), F.lit(bit).alias("copy"))
            for n, bit in ((F.col("first"), 0), (F.col("all") - F.col("first"), copy))
        ])))
    )
    by_set = counts.select(
        "part",
        (F.col("failed") + F.col("copy")).alias("failed"),
        "n",
        (F.col("good") * F.col("n")).alias("good"),
        (F.col("toxic") * F.col("n")).alias("toxic"),
    )
    return audit_orders(by_set, "ABCDE", ["good", "toxic"])
