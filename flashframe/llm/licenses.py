"""Licence notices and identifier expressions in texts.

One Aho-Corasick automaton looks for notice phrases and for the identifier tag
in each text's words.  Where a text has the tag, a shunting-yard parser reads
the expression behind it (``MIT OR (Apache-2.0 AND BSD-3-Clause)``) and
evaluates it: ``AND`` binds all its licences, ``OR`` offers a choice, ``WITH``
adds an exception to a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flashframe.llm.textbytes import LOWER, text_slices, word_bounds

# Licence names as a text's words spell them, with the label of each.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further notices, and names that stand without the word "license".
OTHER_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
# Identifier prefixes (lower case) with the label and whether the terms are permissive.
IDENTIFIERS = {
    "mit": ("mit", True),
    "apache": ("apache", True),
    "bsd": ("bsd", True),
    "isc": ("isc", True),
    "bsl": ("bsl", True),
    "cc0": ("cc0", True),
    "unlicense": ("unlicense", True),
    "lgpl": ("lgpl", False),
    "agpl": ("agpl", False),
    "gpl": ("gpl", False),
    "mpl": ("mpl", False),
    "epl": ("epl", False),
}
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][\w.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str]:
    """The licence expression at the start of ``text`` in postfix order.

    Operators are ``and``, ``or`` and ``with`` in lower case; other items are
    identifiers.  Reading stops where the expression does, so trailing words or
    comment marks do no harm; an unfinished operator or bracket is left out.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    end = 0
    for m in _TOKEN.finditer(text):
        if text[end : m.start()].strip():
            break
        token, end = m[0], m.end()
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            if operand_next or "(" not in waiting:
                break
            while (op := waiting.pop()) != "(":
                output.append(op)
        elif (op := token.lower()) in _BINDS:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[op]:
                output.append(waiting.pop())
            waiting.append(op)
            operand_next = True
        elif operand_next:
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next and waiting:  # an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return output + [op for op in reversed(waiting) if op != "("]


def _identifier(name: str) -> tuple[str, bool]:
    low = name.lower()
    return next((v for k, v in IDENTIFIERS.items() if low.startswith(k)), (low, False))


def evaluate_expression(postfix: list[str]) -> tuple[set[str], bool] | None:
    """Labels that an expression names, and whether permissive terms can be chosen."""
    stack: list[tuple[set[str], bool]] = []
    for item in postfix:
        if item not in _BINDS:
            label, free = _identifier(item)
            stack.append(({label}, free))
            continue
        if len(stack) < 2:
            return None
        (right, right_free), (left, left_free) = stack.pop(), stack.pop()
        if item == "with":  # the exception is no licence of its own
            stack.append((left, left_free))
        else:
            stack.append((left | right, (left_free or right_free) if item == "or" else (left_free and right_free)))
    return stack[-1] if stack else None


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in every document.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the places where a base phrase
    stands; ``first_word`` and ``last_word``, the smallest and largest word number
    (from 0) at which one starts, else NULL; ``base_labels`` and ``labels``,
    distinct, sorted and joined by commas, the latter with identifier expressions
    and further notices; ``score``, 1 for an identifier expression, 0.9 for a base
    phrase, 0.6 for other notices, 0 without any; ``permissive``, whether every
    expression offers permissive terms, NULL without one.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z in lower case.  NULL and empty texts have no words and empty labels.
    """
    ids = docs.select(F.col(id_col).alias("doc_id"))
    schema = StructType([*ids.schema.fields])
    for name, kind in (
        ("n_words", "long"),
        ("n_base", "long"),
        ("first_word", "long"),
        ("last_word", "long"),
        ("base_labels", "string"),
        ("labels", "string"),
        ("score", "double"),
        ("permissive", "boolean"),
    ):
        schema = schema.add(name, kind)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in [*BASE_PHRASES, *OTHER_PHRASES, TAG]:
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()
        for b in batches:
            column = b.column(1)
            rows = []
            for texts in text_slices(column):
                starts, ends = word_bounds(texts, _SEPARATORS)
                first_of = np.searchsorted(starts, texts.offsets)
                # Separators become spaces, and only the one before each word stays.
                plain = np.where(_SEPARATORS[texts.data], np.uint8(32), LOWER[texts.data])
                keep = plain != 32
                gap = starts[starts > 0] - 1
                keep[gap[plain[gap] == 32]] = True
                upto = np.concatenate([[0], np.cumsum(keep)])
                words = plain[keep].tobytes().decode("latin-1")
                for i in range(len(texts.offsets) - 1):
                    lo, hi = texts.offsets[i], texts.offsets[i + 1]
                    line = f" {words[upto[lo] : upto[hi]].strip(' ')} "
                    found = [(at, phrase) for at, phrase in automaton.iter(line)]
                    n = int(first_of[i + 1] - first_of[i])
                    rows.append(_summary(n, line, found, column, texts.first + i))
            cols = list(zip(*rows, strict=True)) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(c, t) for c, t in zip(cols, _TYPES, strict=True))], names=schema.names
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)


_TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]


def _summary(n_words: int, line: str, found: list[tuple[int, str]], column: pa.Array, row: int) -> tuple:
    """One text's output columns from the phrases found in its words."""
    if not found:
        return n_words, 0, None, None, "", "", 0.0, None
    base, places = set(), []
    others: dict[int, str] = {}  # the longest other notice from each place
    permissive = None
    for end, phrase in found:
        start = end - len(phrase)
        if phrase in BASE_PHRASES:
            base.add(BASE_PHRASES[phrase])
            places.append(start)
        elif phrase in OTHER_PHRASES:
            others[start] = max(others.get(start, ""), phrase, key=len)
    # A word's number is that of the space before it.
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    places = (np.searchsorted(spaces, places) - 1).tolist()
    labels = {OTHER_PHRASES[phrase] for phrase in others.values()}
    score = 0.9 if base else 0.6 if labels else 0.0
    if any(phrase == TAG for _, phrase in found):
        for m in _EXPRESSION.finditer(column[row].as_py()):
            if named := evaluate_expression(parse_expression(m[1])):
                labels |= named[0]
                permissive = named[1] and permissive is not False
                score = 1.0
    return (
        n_words,
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | labels)),
        score,
        permissive,
    )
