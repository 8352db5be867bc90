"""Token counts, languages, licences and page texts."""

import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from flashframe.llm.html_text import extract_text, main_text
from flashframe.llm.language import identify_languages, train_language_model
from flashframe.llm.licenses import evaluate_expression, parse_expression, scan_licenses
from flashframe.llm.token_counts import WORD_START, LongestMatch, byte_symbols, count_tokens

from .conftest import TEXTS


def greedy(text, vocabulary):
    pieces = 0
    while text:
        size = next((n for n in range(len(text), 0, -1) if text[:n] in vocabulary), None)
        if size is None:
            return None
        text, pieces = text[size:], pieces + 1
    return pieces


def test_longest_match_is_greedy():
    vocabulary = {"a", "ab", "abcd", "b", "bc", "c", "cde", "e", "xyz", "x"}
    automaton = LongestMatch(vocabulary)
    for text in ["", "abcde", "abce", "aabbcc", "xyz", "xy", "abcdabcx", "bcdea", "q", "cdecde"]:
        assert automaton.count(text) == greedy(text, vocabulary), text


def test_token_counts(documents, no_documents):
    import json

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = set(json.load(f)["model"]["vocab"])
    symbols = byte_symbols()
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(documents).collect()}
    for i, text, *_ in TEXTS:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        pieces = {w: greedy(WORD_START + "".join(symbols[b] for b in w), vocabulary) for w in set(words)}
        assert got[i] == (len(words), sum(pieces[w] for w in words)), i
    assert count_tokens(no_documents).count() == 0


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), model).join(docs, "doc_id")
    right, low, high = found.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")
    ).first()
    assert right > 0.98 and 0 <= low <= high <= 1


def test_model_equals_plain_kernel_ridge_regression(spark):
    """With every text a landmark, the model is ridge regression on the kernel itself."""
    rng = np.random.default_rng(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "lo"], "cc": ["tion", "ou", "mi", "er"]}
    rows = [(i, " ".join(rng.choice(syllables[lang], 12)), lang) for i, lang in enumerate(["aa", "bb", "cc", "aa"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    grams = [{text[i : i + k] for k in range(1, 5) for i in range(len(text) - k + 1)} for _, text, _ in rows]
    kernel = np.array([[len(a & b) / np.sqrt(len(a) * len(b)) for b in grams] for a in grams])
    own = np.array([[1.0 if lang == name else -1.0 for name in sorted(syllables)] for *_, lang in rows])
    weights = np.linalg.solve(kernel + 1e-1 * len(rows) * np.eye(len(rows)), own - own.mean(axis=0))
    want = kernel @ weights + own.mean(axis=0)
    model = train_language_model(docs, landmarks=len(rows), ridge=1e-1)
    assert model.languages == sorted(syllables)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    for (i, *_), marks in zip(rows, want):
        assert got[i][0] == sorted(syllables)[marks.argmax()]
        assert got[i][1] == pytest.approx((marks.max() + 1) / 2, abs=0.02)


def test_texts_without_letters_have_no_language(documents, no_documents):
    got = {r.doc_id: r.lang_pred for r in identify_languages(documents, train_language_model(documents)).collect()}
    assert {i for i, lang in got.items() if lang == "und"} == {3, 4, 8, 11, 13}
    assert got[10] == "de"
    empty = train_language_model(no_documents)
    assert {r.lang_pred for r in identify_languages(documents, empty).collect()} == {"und"}


@pytest.mark.parametrize(
    ("text", "postfix", "labels", "free"),
    [
        ("MIT", ["MIT"], {"mit"}, True),
        ("MIT OR GPL-3.0-only AND BSD-3-Clause", ["MIT", "GPL-3.0-only", "BSD-3-Clause", "and", "or"], {"mit", "gpl", "bsd"}, True),
        ("(MIT OR GPL-2.0) AND LGPL-2.1", ["MIT", "GPL-2.0", "or", "LGPL-2.1", "and"], {"mit", "gpl", "lgpl"}, False),
        ("GPL-2.0 WITH Classpath-exception-2.0 */", ["GPL-2.0", "Classpath-exception-2.0", "with"], {"gpl"}, False),
        ("MIT AND", ["MIT"], {"mit"}, True),
        ("Apache-2.0 some words", ["Apache-2.0"], {"apache"}, True),
    ],
)
def test_licence_expressions(text, postfix, labels, free):
    assert parse_expression(text) == postfix
    assert evaluate_expression(postfix) == (labels, free)


def test_licence_scan(spark, documents, no_documents):
    texts = [  # made up for the test
        "Under the MIT License. mit-license! The Apache\nLicense",
        "// SPDX-License-Identifier: MPL-2.0 OR MIT\ncode",
        "summit license, mit licenses, Licensed under CC BY-NC 4.0",
        None,
        "GNU General Public License" + " x" * 5000 + " mit license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert got[0] == (9, 3, 2, 7, "apache,mit", "apache,mit", 0.9, None)
    assert got[1] == (9, 0, None, None, "", "mit,mpl", 1.0, True)
    assert got[2][1:6] == (0, None, None, "", "cc-by-nc")
    assert got[3] == (0, 0, None, None, "", "", 0.0, None)
    assert got[4][:5] == (5006, 2, 1, 5004, "gpl,mit")
    assert scan_licenses(documents).count() == len(TEXTS)
    assert scan_licenses(no_documents).count() == 0


def test_many_notices_take_linear_time(spark):
    texts = ["mit license " * 40_000, "GNU Lesser General Public License or GNU Affero General Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.labels) for r in scan_licenses(docs).collect()}
    assert time.monotonic() - start < 5
    assert got == {0: (40_000, 0, 79_998, "mit"), 1: (2, 2, 8, "agpl,gpl,lgpl")}


LONG = "It was the best of times and it was the worst of times, as they say in the books that we read."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>unclosed", "unclosed"),
        ("<div><h1>Closed today</h1><p>The office is shut until Monday.</p></div>", "Closed today\n\nThe office is shut until Monday."),
        ("<nav><p>Home</p></nav><form><p>Name</p></form><p>Back soon.</p><footer>2024</footer>", "Back soon."),
        (f"<article><p>{LONG} <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math></p></article>", f"{LONG} x=2"),
        (
            f"<table><tr><td class=sidebar><p>{LONG}<td><p>{LONG}</p>Yes.<tr><th id=menu>{LONG}</th><td>{LONG}</table><p>{LONG}</p>",
            f"{LONG}\n\nYes.\n\n{LONG}\n\n{LONG}",
        ),
        (f"<article><h1>A &amp; B</h1><p>Short.<p>Two&nbsp;\n lines<br>here</article><footer>{LONG}</footer>", "A & B\n\nShort.\n\nTwo lines here"),
        (
            f"<nav><a href='/'>Home</a></nav><div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div>"
            f"<div class='cookie-notice'><p>{LONG}</p></div><section id=comments><p>{LONG}</p></section>",
            f"{LONG}\n\nYes.\n\n{LONG}",
        ),
        (f"<main><form><p>{LONG}</p></form><p>1 &lt; 2 < 3</p><aside>{LONG}</aside><script>if (a</b) '<p>'</script></main>", "1 < 2 < 3"),
        (f"<article><p>{LONG}</p><!-- <p>no</p> --><ul><li><a href='x'>More like this</a></li></ul></article>", LONG),
        (f"<body><p>{LONG}</p><p class='", LONG),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_attribute_values_end_at_their_quote():
    value = "x > y " * 1000
    html = f"""<div data-state="{value}"><p title='{value}'>{LONG}</p><p class="a"">{LONG}</p><p>5" wide</p><p>{LONG}</p></div>"""
    assert main_text(html) == f'{LONG}\n\n{LONG}\n\n5" wide\n\n{LONG}'
    assert main_text(f"""<div data-state="a hidden class=menu"><p>{LONG}</p></div>""") == LONG


@pytest.mark.parametrize(
    "text",
    [
        "Miasto leży na północy kraju i słynie z mostów, a każdego roku przyjeżdża tu pociągiem wielu gości z zagranicy.",
        "Ogni anno molti visitatori arrivano in treno, e quasi tutti restano due giorni prima di ripartire verso i monti.",
        "Город лежит на севере страны и известен своими мостами, и каждый год сюда приезжают поездом многие гости.",
    ],
)
def test_languages_without_stop_words(text):
    menu = "<ul><li><a href='x'>More like this</a></li></ul>"
    assert main_text(f"<div><p>{text}</p><p>2024</p><p>{text}</p></div>{menu}") == f"{text}\n\n2024\n\n{text}"
    assert main_text(f"<article><p>{text}</p>{menu}<p>{text}</p></article>") == f"{text}\n\n{text}"
    assert main_text(f"<html lang='it-IT'><p>{text}</p><p>{LONG}</p>") == f"{text}\n\n{LONG}"


def test_stop_words_decide_where_they_are_listed():
    goods = "Lamp 40 W, lamp 60 W, " * 20
    assert main_text(f"<html lang=en><p>{LONG}</p><p>{goods}</p><p>{LONG}</p>") == f"{LONG}\n\n{LONG}"
    assert main_text("<article><p>Two</p><p>lines</p><p><a href='x'>More</a></p></article>") == "Two\n\nlines"


@pytest.mark.parametrize("end", ["", "</head>", "<body>", "</head><body>"])
def test_head_ends_without_its_end_tag(end):
    head = "<head><meta charset=utf-8><title>T</title><style>p {}</style><noscript><p>no</p></noscript><link href=x>"
    assert main_text(f"<!DOCTYPE html>{head}{end}<p>{LONG}</p><p>Yes.") == f"{LONG}\n\nYes."


@pytest.mark.parametrize(
    "start",
    ["<form id=f>", "<div class='site has-sidebar'>", "<div class='with-comments'>", "<div id='sidebar-layout'>", "<form><div class='nav-page'>"],
)
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_wrappers_of_the_whole_page(start, article):
    beside = (
        f"<nav><p>{LONG}</p></nav><div class='comment-list'><article><p>{LONG} No.</p></article></div>"
        f"<footer><article><p>{LONG}</p></article></footer><div class='cookie-notice'><p>{LONG}</p></div>"
    )
    text = f"<{article}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></{article}>"
    assert main_text(f"<body>{start}{text}{beside}") == f"Title\n\n{LONG}\n\n{LONG}"


def test_articles_in_forms_and_comments():
    article = f"<article><p>{LONG}</p></article>"
    assert main_text(f"{article}<form>{article}</form><div id=comments>{article}</div>") == f"{LONG}\n\n{LONG}"
    assert main_text(f"<div><p>{LONG}</p></div><div class='comments-area'>{article}</div>") == LONG
    assert main_text(f"<main><div class='page-widget'>{article}</div><div class='page-widget'>{article}</div></main>") == f"{LONG}\n\n{LONG}"


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", f"<p>{LONG}")], "page_id long, url string, html string")
    assert {tuple(r) for r in extract_text(pages).collect()} == {(1, None, ""), (2, "u", LONG)}
