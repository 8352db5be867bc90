"""Removals in every order of the filters, against applying the filters one by one."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from flashframe.llm.filter_audit import audit_orders, audit_text_filters, lattice_orders


def failures(doc_id, text, smallest):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id != smallest[text],
    }


def plain_audit(docs, labels):
    """Every order applied to every document."""
    smallest = {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    rows = {}
    for part in {source or "" for *_, source in docs}:
        here = [(i, failures(i, text or "", smallest)) for i, text, source in docs if (source or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, f in enumerate(order, 1):
                removed = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                shapley[f] += len(removed)
                rows[part, order, step] = [
                    len(left),
                    len(removed),
                    sum(fails[f] for _, fails in here) - len(removed),
                    sum(fails[f] and sum(fails.values()) == 1 for _, fails in here),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i, _ in removed),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


@pytest.fixture(scope="module")
def docs():
    """Made-up documents that fail different filters, with copies in and across sources."""
    rng = random.Random(3)
    out = [(1, None, None), (2, "", "a"), (3, "É " * 300, "a"), (4, "AB\u000bcd\u0085ef " * 10, "")]
    for i in range(5, 260):
        n, varied = rng.choice([20, 199, 200, 201, 400]), rng.choice([20, 1000])
        words = [rng.choice(["W", "w"] if rng.random() < 0.1 else ["w"]) + str(rng.randrange(varied)) for _ in range(n)]
        words += rng.choice([[], [], ["50%"]])
        text = rng.choice(out)[1] if rng.random() < 0.3 else rng.choice([" ", "\n\t"]).join(words)
        out.append((i, text, rng.choice(["a", "b", None])))
    return rng.sample(out, len(out))


def test_audit_equals_applying_the_filters(spark, docs):
    rng = random.Random(4)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in docs[::2]}
    # A repeated label and one for a document that is not there change nothing.
    rows = [(i, *marks) for i, marks in labels.items()]
    marks = spark.createDataFrame([*rows, rows[0], (9999, 1, 1)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(4)
    got = audit_text_filters(table, marks).collect()
    assert len(got) == 3 * 120 * 5
    assert {tuple(r) for r in got} == plain_audit(docs, labels)


def test_orders_through_the_lattice():
    reach, leave = lattice_orders(5)
    assert reach[-1] == leave[0] == 120
    assert reach[0b00111] == 6 and leave[0b00111] == 2


def test_odd_tables(spark, documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_text_filters(no_documents, labels).count() == 0
    # Rows that repeat an identifier are no copies of each other: only a smaller one counts.
    twice = audit_text_filters(documents.union(documents), labels).where("filter_order = 'EABCD' and step = 1")
    assert sum(r.removed for r in twice.collect()) == 2 * 3  # texts 2, 4 and 13
    with pytest.raises(ValueError):
        audit_orders(no_documents, "ABCDEFGHI")
