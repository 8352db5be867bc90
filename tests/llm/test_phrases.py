"""Phrases that belong together, against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from flashframe.llm.phrases import collocations, frequent_phrases


def plain_counts(rows, longest):
    """Counts by (language, words) with one loop per place."""
    counts = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ()] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    return counts


def plain_collocations(counts, least, top):
    frequent = {k: n for k, n in counts.items() if n >= least and k[1]}
    by_lang = defaultdict(list)
    for (lang, words), a in frequent.items():
        size = len(words)
        inside = any(
            n >= a
            for (other, longer), n in frequent.items()
            if other == lang
            and len(longer) > size
            and any(longer[i : i + size] == words for i in range(len(longer) - size + 1))
        )
        if size == 1 or inside:
            continue
        n = counts[lang, ()]
        cuts = [(frequent[lang, words[:k]], frequent[lang, words[k:]], k) for k in range(1, size)]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
        by_lang[lang].append((-score, -a, " ".join(words).encode(), left, right, n))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, found in by_lang.items()
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words with set phrases, some of them only in a few rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(25)] + ["Été", "日本", "IT'S"]
    sets = ["new york city hall", "machine\t learning", "in order to", "q r s t u v"]
    out = []
    for i in range(300):
        parts = []
        for _ in range(rng.randrange(40)):
            parts.append(rng.choice(sets) if rng.random() < 0.15 else rng.choice(words))
            if rng.random() < 0.1:
                parts.append(rng.choice([".", ",", "\n", "  ", "!?"]))
        out.append((" ".join(parts), rng.choice(["en", "de", None])))
    rare = ("only in one row " * 60, "en")
    return [*out, out[0], out[0], (None, "en"), ("", None), (" . ", "fr"), rare]


@pytest.mark.parametrize("sample", [0.02, 0.5, 1.0])
def test_counts_equal_plain_counting_whatever_the_sample(spark, rows, sample):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = frequent_phrases(docs, least=12, longest=4, sample=sample)
    got = {(r.lang, r.phrase): r.n for r in found.where("n_words > 0").collect()}
    want = {(lang, " ".join(w)): n for (lang, w), n in plain_counts(rows, 4).items() if n >= 12 and w}
    assert got == want
    assert found.where("n_words > 0").count() == len(want)


def test_collocations_equal_plain_scores(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = collocations(frequent_phrases(docs, least=12), top=30)
    assert {tuple(r) for r in found.collect()} == plain_collocations(plain_counts(rows, 5), 12, 30)


def test_number_of_jobs_does_not_follow_the_partitions(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    jobs = {}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (2, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.sparkContext.setJobGroup(f"phrases-{partitions}", "phrases")
            frequent_phrases(docs, least=12, longest=2, sample=1.0).count()
            jobs[partitions] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"phrases-{partitions}"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert 0 < jobs[40] < jobs[2] + 20


def test_scores_stay_exact_beyond_64_bits(spark):
    n, left, right, both = 9 * 10**17 + 7, 10**15 + 3, 10**14 + 9, 99_999_999_999_989
    rows = [("en", 0, "", n), ("en", 1, "a", left), ("en", 1, "b", right), ("en", 2, "a b", both)]
    found = collocations(spark.createDataFrame(rows, "lang string, n_words int, phrase string, n long"))
    assert found.first().score == 1000 * both * n // (left * right)


def test_very_long_text_and_empty_tables(spark, documents, no_documents):
    text = "Alpha beta gamma. " * 600_000
    found = frequent_phrases(spark.createDataFrame([(text, "en")], "text string, lang string"), longest=3)
    assert {r.phrase: r.n for r in found.collect()} == {
        "": 1_800_000,
        **dict.fromkeys(["alpha", "beta", "gamma", "alpha beta", "beta gamma", "alpha beta gamma"], 600_000),
    }
    assert collocations(frequent_phrases(no_documents)).count() == 0
    assert collocations(frequent_phrases(documents)).where("lang = 'de'").count() > 0
