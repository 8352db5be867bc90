"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text at its block-level tags.  The first pass
judges each block on its own: blocks in menus, forms, adverts and the like, and
blocks made of links, are out; long blocks rich in stop words are in, and so are
all other long ones if the page's language has no list of stop words.  Short
blocks stay open.  In the second pass an open block takes the label of its
nearest decided neighbour, so a short line between paragraphs stays and one
among menu entries goes.  A page of short blocks only is text where it is not out.

If a page marks its article, only its blocks are looked at, without the menus and
forms inside it.  Long ones are text whatever their words.

Forms, and containers of which one part of a class name speaks against them, may
also wrap the whole page.  They count as text if no text lies outside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Tags that start or end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Block tags whose content belongs to them until they are closed.
CONTAINERS = BLOCK_TAGS - frozenset("body dd dt h1 h2 h3 h4 h5 h6 hr html li p tr".split())
CELLS = frozenset(("td", "th"))
# Tags before which a table cell ends, even without its end tag.
AFTER_CELL = CELLS | {"tr", "tbody", "thead", "tfoot"}
# Elements whose content is never text of the page.  The head is not among them: its
# tags may be left out, and all that it can hold is listed here or has no content.
SKIPPED = frozenset(
    "script style title textarea noscript noframes template iframe svg annotation annotation-xml select button object "
    "canvas audio video".split()
)
NOT_MARKUP = frozenset("script style title textarea noscript noframes iframe".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog search".split())
# Words in a class, id or role that mark a container as no part of the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer gdpr menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promotion related reply replies respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those of blocks that list other articles or comments, each perhaps an <article> of its own.
LISTING_NAMES = frozenset(
    "breadcrumb breadcrumbs comment comments contentinfo disqus footer menu nav navbar navigation pager pagination "
    "related replies reply respond sidebar".split()
)
# Class names with these say what a container has or how it is, as in "has-sidebar".
STATE_NAMES = frozenset("has with without no open closed".split())
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from have he in is it not of on or that the this to was with you "
    "avec au aux ce dans de des du elle en est et il je la le les ne par pas pour qui que se sur un une "
    "auf das dem den der des die ein eine einer er es ich im ist mit nicht sich sie und von zu "
    "al con como del el ella es la las lo los no para por se su una y".split()
)
MAX_LINK_DENSITY = 0.5
LONG = 80
STOP_DENSITY = 0.15
# Languages of the stop words, and the share that they have at least in text written in one.
# Related languages share some of the words: Italian text has 13 % of them, Portuguese 18 %.
STOP_LANGUAGES = frozenset(("en", "fr", "de", "es"))
LISTED_DENSITY = 0.25

# Quotes enclose a value only right after "="; anywhere else they are plain characters.
_NAME = r"[^\s/>=]++|=[^\s/>=]*+"
_VALUE = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|(?:{_NAME})(?:\s*+=\s*+(?:{_VALUE}))?+)*+)>")
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+({_VALUE}))?")
_HTML = re.compile(r"<html[\s>]", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """``text`` with single spaces; ``linked``: its characters inside links;
    ``wrapper``: number of the innermost wrapper around it, or -1."""

    text: str
    linked: int
    boilerplate: bool
    in_article: bool
    wrapper: int


class Wrapper(NamedTuple):
    """A container that is boilerplate unless it holds the article.

    ``sign`` is the tag or word that speaks against it, "" if only a marked article
    in it can be text.  ``outer`` and ``listing`` are numbers of wrappers, or -1: the
    next one around it, and the innermost one whose articles are judged with it.
    """

    sign: str
    in_article: bool
    outer: int
    listing: int


def _attributes(written: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(written):
        found.setdefault(m[1].lower(), (m[2] or "").strip("\"'"))
    return found


def _sign(tag: str, written: str, in_article: bool) -> tuple[bool, str | None]:
    """Whether a container is boilerplate for certain, and else its sign as a wrapper, if any."""
    if tag in BOILERPLATE_TAGS:
        return True, None
    if tag in ("form", "fieldset"):
        return False, "form"
    sign = "" if tag == "header" and not in_article else None
    if not written or tag in ("article", "main", "body", "html"):
        return False, sign
    given = _attributes(written)
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true":
        return True, None
    for name in " ".join(given.get(a, "") for a in ("class", "id", "role")).lower().split():
        parts = _PARTS.findall(name)
        found = BOILERPLATE_NAMES.intersection(parts)
        if not found or not STATE_NAMES.isdisjoint(parts):
            continue
        if len(parts) > 1:
            sign = min(found & LISTING_NAMES or found) if sign is None else sign
        elif in_article or found & LISTING_NAMES:
            return True, None
        else:
            sign = ""
    return False, sign


def page_blocks(html: str) -> tuple[list[Block], list[Wrapper]]:
    """Blocks of ``html`` in page order, with character references decoded, and the wrappers around them."""
    blocks: list[Block] = []
    wrappers: list[Wrapper] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    open_: list[tuple[str, bool, bool, int]] = []  # containers with what holds around them
    boilerplate = in_article = False
    wrapper = -1
    skipping = ""

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, linked, boilerplate, in_article, wrapper))
            parts.clear()
        linked = 0

    at, end = 0, len(html)
    while at < end:
        lt = html.find("<", at)
        if lt < 0:
            lt = end
        if lt > at and not skipping:
            parts.append(html[at:lt])
            linked += (lt - at) * in_link
        if lt == end:
            break
        m = _TAG.match(html, lt)
        if not m:
            if html.startswith("<!--", lt):
                close = html.find("-->", lt + 4)
                at = end if close < 0 else close + 3
            elif html[lt + 1 : lt + 2] in ("!", "?", "/"):
                close = html.find(">", lt)
                at = end if close < 0 else close + 1
            elif html[lt + 1 : lt + 2].isalpha():  # a tag that the page's end cuts off
                break
            else:  # a plain "<"
                if not skipping:
                    parts.append("<")
                at = lt + 1
            continue
        closing, tag, at = bool(m[1]), m[2].lower(), m.end()
        if skipping:
            # Only the end of the element leads out of it.
            if closing and tag == skipping:
                skipping = ""
            elif tag in NOT_MARKUP and not closing:
                at = _after(html, tag, at)
            continue
        if tag in SKIPPED:
            if closing or m[3].endswith("/"):
                continue
            if tag in NOT_MARKUP:
                at = _after(html, tag, at)
            else:
                skipping = tag
            continue
        if tag == "a":
            in_link = not closing
        elif tag in ("br", "img", "input"):
            parts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        flush()
        if tag in AFTER_CELL and not closing:
            inner = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == "table" or open_[i][0] in CELLS), -1)
            if inner >= 0 and open_[inner][0] in CELLS:
                _, boilerplate, in_article, wrapper = open_[inner]
                del open_[inner:]
        if tag not in CONTAINERS:
            continue
        if not closing:
            open_.append((tag, boilerplate, in_article, wrapper))
            if boilerplate:
                continue
            boilerplate, sign = _sign(tag, m[3], in_article)
            if tag in ("article", "main"):
                wrapper = wrappers[wrapper].listing if tag == "article" and wrapper >= 0 else -1
                in_article = True
            elif sign is not None:
                listing = wrappers[wrapper].listing if wrapper >= 0 else -1
                if sign in LISTING_NAMES or (in_article and sign != "form"):
                    listing = len(wrappers)
                wrappers.append(Wrapper(sign, in_article, wrapper, listing))
                wrapper = len(wrappers) - 1
        elif any(tag == name for name, *_ in open_):
            name = ""
            while name != tag:
                name, boilerplate, in_article, wrapper = open_.pop()
    flush()
    return blocks, wrappers


def _around_text(blocks: list[Block], labels: list[bool | None], wrappers: list[Wrapper]) -> set[int]:
    """The wrappers that hold the article, and -1 for the page itself.

    From the page inwards, as long as no text has been found: the wrapper with the
    most text, and those beside it that have the same sign.
    """
    texts = {b.wrapper for b, label in zip(blocks, labels, strict=True) if label}
    beside = {b.wrapper for b, label in zip(blocks, labels, strict=True) if b.in_article and label is not False}
    size = [0] * len(wrappers)
    for b, label in zip(blocks, labels, strict=True):
        if label and b.wrapper >= 0:
            size[b.wrapper] += len(b.text)
    inner: dict[int, list[int]] = {}
    for i, w in reversed(list(enumerate(wrappers))):
        if w.outer >= 0:
            size[w.outer] += size[i]
        # A form within an article wraps it only if nothing else is there.
        if size[i] and w.sign and not (w.sign == "form" and w.in_article and w.outer in beside):
            inner.setdefault(w.outer, []).append(i)
    level = {-1}
    found = {-1}
    while level and level.isdisjoint(texts):
        within = [i for outer in level for i in inner.get(outer, ())]
        sign = wrappers[max(within, key=size.__getitem__)].sign if within else ""
        level = {i for i in within if wrappers[i].sign == sign}
        found |= level
    return found


def _after(html: str, tag: str, at: int) -> int:
    """The place behind the end tag of an element that holds no markup."""
    m = re.compile(rf"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
    return m.end() if m else len(html)


def _stop_words(text: str) -> tuple[int, int]:
    """Number of stop words in ``text``, and of all words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _language(html: str) -> str:
    """The language that the page declares, without its region, or ""."""
    start = _HTML.search(html)
    tag = _TAG.match(html, start.start()) if start else None
    return re.split("[-_]", _attributes(tag[3]).get("lang", "").strip().lower())[0] if tag else ""


def _judge(blocks: list[Block], language: str) -> list[bool | None]:
    """First pass: text, no text, or open (None).  If no block is text, the open ones are."""
    labels: list[bool | None] = []
    long: dict[int, tuple[int, int]] = {}
    for i, b in enumerate(blocks):
        if b.boilerplate or b.linked > MAX_LINK_DENSITY * len(b.text):
            labels.append(False)
        elif len(b.text) < LONG:
            labels.append(None)
        else:
            labels.append(True)
            if not b.in_article:
                long[i] = _stop_words(b.text)
    # The density around the average stop word, so that lists of names or goods do not lower it.
    around = sum(n * n / of for n, of in long.values())
    if language in STOP_LANGUAGES | {""} and around > LISTED_DENSITY * sum(n for n, _ in long.values()):
        for i, (n, of) in long.items():
            labels[i] = n >= STOP_DENSITY * of
    return labels if True in labels else [label is None for label in labels]


def main_text(html: str | None) -> str:
    """The page's article: its blocks in page order, joined by blank lines."""
    blocks, wrappers = page_blocks(html or "")
    language = _language(html or "")
    if wrappers:
        around = _around_text(blocks, _judge(blocks, language), wrappers)
        blocks = [b._replace(boilerplate=b.boilerplate or b.wrapper not in around) for b in blocks]
    marked = any(b.in_article and not b.boilerplate for b in blocks)
    if marked:
        blocks = [b for b in blocks if b.in_article and not b.boilerplate]
    labels = _judge(blocks, language)
    # Second pass: how far back and ahead the nearest decided neighbour is.
    nearest: list[tuple[int, bool]] = [(len(labels) + 1, False)] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in order:
            if labels[i] is not None:
                last = i
            elif last is not None:
                # At equal distance, text wins.
                nearest[i] = min(nearest[i], (abs(i - last), labels[last]), key=lambda x: (x[0], not x[1]))
    return "\n\n".join(
        b.text
        for b, own, (_, inherited) in zip(blocks, labels, nearest, strict=True)
        if (inherited if own is None else own)
    )


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, its main text.

    A page without main text, an empty page and NULL give an empty text.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    schema = StructType(rows.schema.fields[:2]).add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(html.as_py()) for html in b.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), texts], names=schema.names)

    return rows.mapInArrow(extract, schema)
