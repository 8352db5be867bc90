"""Collocations: phrases whose words stand together more often than chance.

Frequent phrases are mined by Toivonen's method.  A sample of the texts proposes
phrases.  One pass over all texts then counts, exactly, every proposed phrase and
the negative border: phrases that were not proposed although all their parts were.
A border phrase that turns out frequent joins the proposals, and another pass
counts what it makes countable, until no border phrase is frequent.  As every part
of a frequent phrase is frequent too, none can be missed, whatever the sample held.

A phrase is counted under two 64-bit hashes, that of all its words but the last and that
of the last one.  Proposals are remembered as a bitmap of fixed size; phrases that share a
bit only cost a count that was not needed.  The sample also spells the frequent words; only
words that it lacks are looked up in all texts.  A frequent phrase gets its spelling by joins,
as it is a shorter frequent phrase and a word.

A phrase lies within a piece of text between punctuation marks or line breaks.
A-Z are lower-cased, NULL texts are empty and a NULL language is ``und``.  An empty
table gives no rows, and repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flashframe.llm.textbytes import LOWER, Texts, mix, text_slices, word_bounds, word_hashes
from flashframe.operators.ordering import top_n_per_group
from flashframe.sources.sinks import stored

FILTER_BITS = 26
_SLICE_BYTES = 2 << 20
_LONG_PIECE = 256  # bytes
_BUCKET_BITS = 1 << 15  # bits in one bitmap that Spark builds
_HELD_BYTES = 16 << 20  # of phrases that a task counts before it hands them on
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True


class Words(NamedTuple):
    """The words of some texts in turn: each one's ``spelling`` and language by number, and its piece."""

    word: np.ndarray
    spelling: pa.Array
    piece: np.ndarray
    lang: np.ndarray


def _short_runs(texts: Texts, codes: np.ndarray) -> Iterator[tuple[Texts, np.ndarray]]:
    """``texts`` as they are, but a very long text in runs that end at a break."""
    if len(texts.data) <= 2 * _SLICE_BYTES:
        yield texts, codes
        return
    breaks = np.flatnonzero(_BREAKS[texts.data])
    cuts = [0]
    while cuts[-1] < len(texts.data):
        at = np.searchsorted(breaks, cuts[-1] + _SLICE_BYTES)
        cuts.append(int(breaks[at]) + 1 if at < len(breaks) else len(texts.data))
    for start, stop in zip(cuts, cuts[1:]):
        offsets = np.clip(texts.offsets, start, stop) - start
        yield Texts(texts.first, texts.data[start:stop], offsets), codes


def _is_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7)) & 1 == 1


def _words(texts: Texts, codes: np.ndarray) -> Words:
    starts, ends = word_bounds(texts, _SEPARATORS)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = LOWER[texts.data[~_SEPARATORS[texts.data]]]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(letters)).dictionary_encode()
    text_no = np.searchsorted(texts.offsets, starts, side="right") - 1
    piece = np.cumsum(_BREAKS[texts.data])[starts] + text_no
    return Words(words.indices.to_numpy(), words.dictionary, piece, codes[text_no].astype(np.int64))


def _text_hashes(texts: pa.Array) -> np.ndarray:
    data = [text.encode() for text in texts.to_pylist()]
    edges = np.cumsum([0, *map(len, data)])
    return word_hashes(np.frombuffer(b"".join(data), np.uint8), edges[:-1], edges[1:])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _phrase_hashes(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all their words but the last, and of the last ones."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + last)


@F.pandas_udf(LongType())
def _phrase_key(before: pd.Series, last: pd.Series) -> pd.Series:
    hashes = _phrase_hashes(before.to_numpy().view(np.uint64), last.to_numpy().view(np.uint64))
    return pd.Series(hashes.view(np.int64))


def _spelling_hashes(spelling: pa.Array) -> np.ndarray:
    edges = np.frombuffer(spelling.buffers()[1], np.int32)[: len(spelling) + 1].astype(np.int64)
    return word_hashes(np.frombuffer(spelling.buffers()[2] or b"", np.uint8), edges[:-1], edges[1:])


def _countable(
    words: Words, langs: pa.Array, longest: int, proposed: np.ndarray, earlier: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The different phrases of each length whose parts are all ``proposed``, without those that
    ``earlier`` proposals had made countable before.

    For each length: the hash of each phrase without its last word (of its language if that
    leaves none), the hash of the last word, and the phrase's number of places.  Length 0
    stands for all words of a language, whose hash comes last.
    """
    word, spelling, piece, lang = words
    word_hash = _spelling_hashes(spelling)
    at = np.arange(len(word))  # where a phrase of the current length starts
    last = word
    key = lang * len(spelling) + word
    lang_hash = _text_hashes(langs)
    before = lang_hash[lang]
    if earlier is None:
        totals = np.bincount(lang, minlength=len(langs))
        there = np.flatnonzero(totals)
        yield 0, np.zeros(len(there), np.uint64), lang_hash[there], totals[there]
    counted_before = np.full(len(word), earlier is not None)
    for size in range(1, longest + 1):
        if not len(at):
            return
        ids, unique = pd.factorize(key)
        first = np.empty(len(unique), dtype=np.int64)
        first[ids[::-1]] = np.arange(len(ids))[::-1]
        new = np.flatnonzero(~counted_before[first])
        first_before, first_last = before[first], word_hash[last[first]]
        yield size, first_before[new], first_last[new], np.bincount(ids, minlength=len(unique))[new]
        if size == longest:
            return
        # A longer phrase counts where both this phrase and its right neighbour are proposed.
        hashes = _phrase_hashes(first_before, first_last)
        slots = _slots(hashes)
        known = _is_set(proposed, slots)[ids]
        known_before = counted_before & _is_set(earlier, slots)[ids] if earlier is not None else counted_before
        pairs = np.flatnonzero((at[1:] == at[:-1] + 1) & known[1:] & known[:-1])
        pairs = pairs[piece[at[pairs]] == piece[at[pairs + 1]]]
        counted_before = known_before[pairs] & known_before[pairs + 1]
        last = word[at[pairs] + size]
        key = ids[pairs].astype(np.int64) * len(spelling) + last
        before = hashes[ids[pairs]]
        at = at[pairs]


def _map_words(
    docs: DataFrame,
    schema: str,
    work: Callable[[Words, pa.Array], Iterator[list[pa.Array]]],
    finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """The rows of ``schema`` that ``work`` makes from the words of a run of texts and their languages,
    after ``finish`` has gone through those of a task."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(0).dictionary_encode()
            codes = lang.indices.to_numpy()
            for texts in text_slices(batch.column(1), _SLICE_BYTES):
                here = codes[texts.first : texts.first + len(texts.offsets) - 1]
                for part, part_codes in _short_runs(texts, here):
                    for columns in work(_words(part, part_codes), lang.dictionary):
                        yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(lambda batches: finish(run(batches)), schema)


def _count(docs: DataFrame, longest: int, proposed: np.ndarray, earlier: np.ndarray | None) -> DataFrame:
    """Total ``n`` of the phrases that ``proposed`` makes countable, by their ``n_words`` and the
    hashes of the words ``before`` the last and of the ``last`` one."""
    shared = docs.sparkSession.sparkContext.broadcast((proposed, earlier))

    def count(words: Words, langs: pa.Array) -> Iterator[list[pa.Array]]:
        for size, before, last, n in _countable(words, langs, longest, *shared.value):
            n_words = pa.array(np.full(len(n), size, np.int32))
            yield [pa.array(before.view(np.int64)), pa.array(last.view(np.int64)), n_words, pa.array(n)]

    rows = _map_words(docs, "before long, last long, n_words int, n long", count)
    return rows.groupBy("before", "last", "n_words").agg(F.sum("n").alias("n"))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` with their last column ``n`` summed over rows that are otherwise equal, as far as
    ``_HELD_BYTES`` of them reach: texts mostly repeat the phrases of those before them."""
    held: list[pa.RecordBatch] = []
    summed = 0

    def total() -> pa.Table:
        table = pa.Table.from_batches(held)
        return table.group_by(table.column_names[:-1]).aggregate([("n", "sum")]).rename_columns(table.column_names)

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > summed + _HELD_BYTES:
            held = total().to_batches()
            summed = sum(b.nbytes for b in held)
            if summed > _HELD_BYTES:
                yield from held
                held, summed = [], 0
    if held:
        yield from total().to_batches()
    held = []
    pa.default_memory_pool().release_unused()  # Spark keeps the Python process for later tasks


def _spelled(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``hash`` and ``text`` of each language (``n_words`` 0) and of each word that is ``frequent`` in one (1)."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def spell(words: Words, langs: pa.Array) -> Iterator[list[pa.Array]]:
        def rows(n_words: int, hashes: np.ndarray, texts: pa.Array) -> list[pa.Array]:
            sizes, n = np.full(len(hashes), n_words, np.int32), np.ones(len(hashes), np.int64)
            return [pa.array(sizes), pa.array(hashes.view(np.int64)), texts, pa.array(n)]

        lang_hash, word_hash = _text_hashes(langs), _spelling_hashes(words.spelling)
        yield rows(0, lang_hash, langs)
        lang, word = np.divmod(pd.unique(words.lang * len(word_hash) + words.word), max(1, len(word_hash)))
        word = np.unique(word[_is_set(shared.value, _slots(_phrase_hashes(lang_hash[lang], word_hash[word])))])
        yield rows(1, word_hash[word], words.spelling.take(pa.array(word)))

    return _map_words(docs, "n_words int, hash long, text string, n long", spell, _add_up).drop("n").distinct()


def _spelling(counts: DataFrame, sample: DataFrame, docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """What :func:`_spelled` gives for all words in ``counts``: from the ``sample``, and from ``docs`` what it lacks."""
    spelled = stored(_spelled(sample, frequent), "phrases")
    known = spelled.where("n_words = 1").select(F.col("hash").alias("last"))
    lacking = _bitmap(counts.where("n_words = 1").join(known, "last", "left_anti"))
    if lacking.any():
        spelled = stored(spelled.unionAll(_spelled(docs, lacking)).distinct(), "phrases")
    return spelled


def _named(counts: DataFrame, spelled: DataFrame, longest: int) -> DataFrame:
    """``counts`` of all frequent phrases, and of all words of a language as the empty phrase, with
    their ``lang`` and ``phrase`` in place of hashes."""
    columns = ["lang", "n_words", "phrase", "n"]
    langs = spelled.where("n_words = 0").select(F.col("hash").alias("last"), F.col("text").alias("lang"))
    words = spelled.where("n_words = 1").select(F.col("hash").alias("last"), F.col("text").alias("word"))
    named = counts.where("n_words = 0").join(langs, "last").withColumn("phrase", F.lit("")).select(columns)
    shorter = langs.select(F.col("last").alias("before"), "lang", F.lit(None).cast("string").alias("start"))
    for size in range(1, longest + 1):
        phrases = counts.where(F.col("n_words") == size).join(shorter, "before").join(words, "last")
        phrases = phrases.withColumn("phrase", F.concat_ws(" ", "start", "word")).select(*columns, "key")
        phrases = stored(phrases, "phrases")
        named = named.unionAll(phrases.select(columns))
        shorter = phrases.select(F.col("key").alias("before"), "lang", F.col("phrase").alias("start"))
    return named


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` with the bits of every ``key`` set; its size does not depend on the rows."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1  # Spark's bitmaps count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bits = np.zeros((1 << FILTER_BITS) >> 3, dtype=np.uint8)
    for bucket, part in parts.collect():  # one job, where an iterator runs one for each partition
        start = (bucket - 1) * _BUCKET_BITS >> 3
        bits[start : start + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _close(docs: DataFrame, least: int, longest: int, proposed: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Counts of every phrase of ``docs`` that occurs ``least`` times or more, each with its ``key``, and
    a bitmap of those that can be part of a longer one."""
    found = []
    frequent = np.zeros_like(proposed)
    earlier = None
    while True:
        counts = _count(docs, longest, proposed, earlier).where((F.col("n") >= least) | (F.col("n_words") == 0))
        found.append(stored(counts, "phrases").withColumn("key", _phrase_key("before", "last")))
        parts = _bitmap(found[-1].where(F.col("n_words").between(1, longest - 1)))
        frequent |= parts
        if not (parts & ~proposed).any():
            return reduce(DataFrame.unionAll, found), frequent
        earlier, proposed = proposed, proposed | parts


def _some_pieces(docs: DataFrame, share: float, seed: int) -> DataFrame:
    """``docs`` with about ``share`` of the pieces of every text, and with all long pieces: a single
    one of them may repeat a phrase often enough to make it frequent."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for texts in text_slices(batch.column(1), _SLICE_BYTES):
                piece = np.cumsum(_BREAKS[texts.data])
                size = np.bincount(piece)
                kept = ((random.random(len(size)) < share) | (size > _LONG_PIECE))[piece]
                offsets = np.concatenate([[0], np.cumsum(kept)])[texts.offsets].astype(np.int32)
                n = len(offsets) - 1
                some = pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(texts.data[kept]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, n), some], names=["lang", "text"])

    return docs.mapInArrow(choose, "lang string, text string")


def frequent_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 100,
    longest: int = 5,
    sample: float = 0.25,
    seed: int = 1,
) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times
    or more in their language: ``lang``, ``n_words``, ``phrase`` (joined by spaces), ``n``.

    The row with ``n_words`` 0 counts all words of a language.  ``sample`` is the
    share of the texts' pieces that proposes phrases; it changes the time taken, not the result.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    expected = least * sample
    none = np.zeros((1 << FILTER_BITS) >> 3, dtype=np.uint8)
    # So low that a frequent phrase is rarely missed: each pass for missed ones reads all texts again.
    likely = max(2, int(expected - 3.5 * expected**0.5))
    some = stored(_some_pieces(texts, sample, seed), "phrase-sample")
    _, proposed = _close(some, likely, longest, none)
    counts, frequent = _close(texts, least, longest, proposed)
    return _named(counts, _spelling(counts, some, texts, frequent), longest)


def _part(first: Column | int, n_words: Column | int) -> Column:
    """``n_words`` words of the phrase, from the ``first`` one (1-based) on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, n_words), " ")


def collocations(frequent: DataFrame, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their words meet than by chance.

    ``frequent`` comes from :func:`frequent_phrases`.  A phrase with count ``a`` is cut
    in two parts with counts ``l`` and ``r`` where ``floor(1000 * a * n / (l * r))`` is
    least, ``n`` being all words of the language; that is its ``score``.  A phrase that
    never occurs outside a longer frequent one is left out.  Equal scores go by count,
    then by phrase.
    """
    exact = "decimal(38,0)"
    longer = frequent.where("n_words > 2")
    counts = frequent.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    inner = (
        longer.select("lang", "n", F.explode(F.array(_part(1, F.col("n_words") - 1), _part(2, F.col("n_words")))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("within"))
    )
    own = (
        frequent.where("n_words > 1")
        .join(inner, ["lang", "phrase"], "left")
        .where("within is null or within < n")
        .select("lang", "phrase", F.col("n").alias("a"), "n_words")
    )
    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    left = counts.select("lang", F.col("part").alias("first"), F.col("part_n").alias("l"))
    right = counts.select("lang", F.col("part").alias("rest"), F.col("part_n").alias("r"))
    words = frequent.where("n_words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    chance = F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    together = F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * F.col("n").cast("decimal(19,0)")
    scored = (
        cuts.withColumns({"first": _part(1, F.col("cut")), "rest": _part(F.col("cut") + 1, F.col("n_words"))})
        .join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .join(words, "lang")
        .withColumns({"together": together.cast(exact), "chance": chance.cast(exact)})
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(F.expr("together div chance").alias("score"), "cut", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_n_per_group(scored, ["lang"], order, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
