"""Main text of web pages as the best-scoring stretch of the page.

A page is read as a sequence of words and tags. Tags score negative; a word scores by the
elements around it, positive where such words usually belong to the article. The stretch with
the largest sum, found in one scan, is the article; words in it that score negative (an advert
between two paragraphs) are left out. The scores are log odds, counted on pages that mark
their main text with ``<article>`` or ``<main>``; common names of page furniture have
prior counts, so that they count where the labelled pages have none of them. An element with
such a name that holds the page's main part, like a form around the whole page, is a wrapper
and no furniture.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Never goes back over what it has read: a comment, tag or quoted value without an end reaches to the end of the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
MARKED = re.compile(r"""(?<![\w-])(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody)(?![\w-])""", re.I)
UNSEEN = re.compile(r"""hidden=(?!false)|aria-hidden=true|style=(?:.*[;\s])?display\s*:\s*none""", re.I | re.S)
SPACE = re.compile(r"\s+")

# Elements whose content is no markup, and whose text no reader sees.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend",
          "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Blocks that a new block of the same kind ends, if it stands in them directly.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Elements that say little about what they hold.
PLAIN = BLOCKS - {"article", "aside", "footer", "form", "header", "main", "nav"} | {"a", "b", "br", "em", "i", "span", "strong"}
# Names of elements, classes and roles for what surrounds an article.
FURNITURE = {"ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "breadcrumbs", "button", "comment", "comments",
             "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "discussion", "disqus", "footer", "form", "hidden", "masthead",
             "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
             "search", "select", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar"}
# The name of every element that marks the main text: ``<article>``, ``<main>``, ``role=main`` and ``itemprop=articleBody``.
# Classes and ids do not, since ``main-menu`` or ``article-list`` are no main text.
MAIN = {"*main text*"}
# Elements that begin the main part of a page.
HEADS = ("h1", *MAIN)
# Elements below this level stand beside each other, as in browsers.
DEEPEST = 512

PRIOR = 1000.0
FEW = 50.0
BASE = 1.0
LIMITS = {"plain": 1.0, "named": 6.0, "furniture": 12.0}
QUOTES = "\"'"
TAG_SCORE = "<>"
WORD_SCORE = "word"


def features(tag: str, attributes: str) -> frozenset[str]:
    """The names an element goes by: its tag and the parts of its class, id and role."""
    found = {tag, *MAIN} if tag in ("article", "main") or MARKED.search(attributes or "") else {tag}
    if attributes and tag not in ("html", "body"):
        for groups in NAMES.findall(attributes):
            for name in "".join(groups).lower().split():
                parts = set(re.split(r"[-_]+", name))
                found |= {name, *(parts - {"hidden"} if "overflow" in parts else parts)}
        if any(UNSEEN.match(f"{name}={value.strip(QUOTES)}") for name, value in ATTRIBUTE.findall(attributes)):
            found.add("hidden")
    return frozenset(found - {""})


Part = tuple[str, frozenset[str], bool]


def read_page(page: str) -> list[Part]:
    """The page as tags and texts in order: text (empty for a tag), names of all elements around it, whether a block ends or begins.

    Wrappers go without their names of furniture: elements that hold more than half of the page's words and the
    beginning of its main part.
    """
    parts, furniture = read_parts(page, set())
    if not furniture:
        return parts
    words = np.cumsum([0, *(len(text.split()) for text, _, _ in parts)])
    heads = {name: np.cumsum([0, *(name in around for _, around, _ in parts)]) for name in HEADS}
    wrappers = {at for at, outer, start, end in furniture if 2 * (words[end] - words[start]) > words[-1]
                and any(name not in outer and inside[end] > inside[start] for name, inside in heads.items())}
    return read_parts(page, wrappers)[0] if wrappers else parts


def read_parts(page: str, wrappers: set[int]) -> tuple[list[Part], list[tuple[int, frozenset[str], int, int]]]:
    """The parts of ``read_page``, and its elements with names of furniture: position, names around it, first part and end.

    Elements at the positions ``wrappers`` go without such names.
    """
    found: list[Part] = []
    furniture: list[tuple[int, frozenset[str], int, int]] = []
    open_tags: list[tuple[str, frozenset[str], int, int]] = [("", frozenset(), 0, 0)]
    unclosed: Counter[str] = Counter()
    at, low = 0, ""

    def close(depth: int) -> None:
        for i in range(depth, len(open_tags)):
            name, around, position, start = open_tags[i]
            unclosed[name] -= 1
            outer = open_tags[i - 1][1]
            if (around - outer) & FURNITURE:
                furniture.append((position, outer, start, len(found)))
        del open_tags[depth:]

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            found.append((text, open_tags[-1][1], False))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            depth = next(i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name) if unclosed[name] else 0
            found.append(("", open_tags[-1][1], name in BLOCKS))
            if depth:
                close(depth)
        else:
            if name in RAW:
                low = low or page.lower()
                end = low.find(f"</{name}", at)
                at = len(page) if end < 0 else end
            if name in BLOCKS and open_tags[-1][0] == "p" or name in SELF_ENDING and open_tags[-1][0] == name:
                close(len(open_tags) - 1)
            elif len(open_tags) > DEEPEST:
                close(DEEPEST)
            names = features(name, tag[3])
            around = open_tags[-1][1] | (names - FURNITURE if tag.start() in wrappers else names)
            found.append((" " if name == "br" else "", around, name in BLOCKS))
            if name not in VOID:
                open_tags.append((name, around, tag.start(), len(found)))
                unclosed[name] += 1
    close(1)
    return found, furniture


def page_counts(page: str) -> dict[str, list[int]]:
    """For each name the number of words it stands around, outside and inside the marked main text; empty without a mark."""
    parts, counts = read_page(page), {}
    if not any(around & MAIN for _, around, _ in parts):
        return {}
    for text, around, _ in parts:
        inside = bool(around & MAIN)
        words = len(text.split())
        # Page furniture explains why its words are outside, so they say nothing against the other elements around them.
        names = (not inside and around & FURNITURE or (*around, WORD_SCORE)) if words else () if text else (TAG_SCORE,)
        for name in names:
            counts.setdefault(name, [0, 0])[inside] += words or 1
    return counts


def learn_scores(pages: DataFrame, sample: int = 2000, words: int = 20) -> dict[str, float]:
    """Scores by name, from about ``sample`` pages chosen by a hash of their ids, for all names around at least ``words`` words in them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, *c) for page in batch.column(0).to_pylist() for n, c in page_counts(page).items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                             ["name", "outside", "inside"])

    share = sample / max(pages.count(), 1)
    chosen = pages.where(F.col("html").isNotNull() & (F.xxhash64("page_id", F.lit(9)).cast("double") / 2.0**64 + 0.5 < share))
    counts = (chosen.select("html").mapInArrow(count, "name string, outside long, inside long").groupBy("name")
              .agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
              .where(F.col("outside") + F.col("inside") >= words).collect())
    return scores_from({r["name"]: (r["outside"], r["inside"]) for r in counts})


def scores_from(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Log odds of words inside elements of each name to be main text, against the odds of any word.

    Names with few words are drawn towards those odds, and names of page furniture towards the lowest score,
    which they leave as more of their words are main text. A plain element (``p``, ``li``) says little about
    a page unlike the labelled ones, so its score is kept small.
    """
    outside, inside = counts.get(WORD_SCORE, (0, 0))
    usual = min(0.95, max(0.05, inside / max(inside + outside, 1)))
    found = {}
    for name in {*counts, *FURNITURE, *MAIN, "header"} - {TAG_SCORE, WORD_SCORE}:
        out, within = counts.get(name, (0, 0))
        share = within / (out + within + PRIOR)
        if name in FURNITURE and share < usual:
            found[name] = LIMITS["furniture"] * (share / usual - 1)
            continue
        out, within = out + PRIOR * (name == "header") + FEW * (1 - usual), within + PRIOR * (name in MAIN) + FEW * usual
        limit = LIMITS["plain" if name in PLAIN else "named"]
        found[name] = min(limit, max(-limit, log(within / out) - log(usual / (1 - usual))))
    out, within = counts.get(TAG_SCORE, (0, 0))
    found[TAG_SCORE] = min(-0.1, max(-0.4, log((within + 1) / (out + 1) * (outside + 1) / (inside + 1))))
    return found


def word_score(around: frozenset[str], scores: dict[str, float], marked: bool) -> float:
    """The score of a word with these names around it; on a page that marks its main text, words outside it score negative."""
    total = BASE + sum(scores.get(name, 0.0) for name in around)
    if marked and not around & MAIN:
        total -= LIMITS["named"]
    return min(3.0, max(-1.0, total))


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous part with the largest sum, the earliest and shortest of equal ones; (0, 0) if none is positive."""
    if not len(scores):
        return 0, 0
    sums = np.r_[0.0, np.cumsum(scores)]
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums[1:] - lowest[:-1])) + 1
    if sums[end] - lowest[end - 1] <= 0:
        return 0, 0
    return int(np.flatnonzero(sums[:end] == lowest[end - 1])[-1]), end


def main_text(page: str, scores: dict[str, float]) -> str:
    """The blocks of the page's main text, separated by an empty line."""
    parts = read_page(page)
    marked = any(around & MAIN and text.strip() for text, around, _ in parts)
    known = {around: word_score(around, scores, marked) for around in {around for _, around, _ in parts}}
    start, end = best_stretch(np.array([len(text.split()) * known[around] if text else scores[TAG_SCORE] for text, around, _ in parts]))
    blocks, current = [], []
    for text, around, edge in parts[start:end]:
        if edge:
            blocks.append("".join(current))
            current = []
        if text and known[around] > 0:
            current.append(text)
    blocks.append("".join(current))
    clean = (SPACE.sub(" ", html.unescape(block)).strip() for block in blocks)
    return "\n\n".join(block for block in clean if block)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, with the article's text taken from ``html``.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by an empty line in page order. A page that is null or empty or has no main text gives an empty text.
    Rows with equal or null ids are read on their own.
    """
    scores = learn_scores(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page, scores) for page in pc.fill_null(part.column(2), "").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, T.StructType(
        [pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())]))
