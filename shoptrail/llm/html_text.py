"""Extract the main text of web pages as a maximum-scoring region.

A page is a sequence of words and tags. Words score by where they stand (a paragraph, a list item,
a footer ...) and tags cost points, so the article is the stretch with the highest total, found
in one pass. The scores are learned from pages that label themselves: those that mark their
content with ``<article>`` or ``<main>``.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import corpus_table

# Places that get a score of their own, at most: the most frequent ones.
MAX_PLACES = 5000

# Elements whose content is no text of the page.
RAW = "script|style|noscript|template|textarea|title|iframe|svg|object|select"
# Elements that never belong to the main text; a header does if it is the article's own.
APART = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
# Words in a class, id or role that mark such parts.
APART_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "copyright",
    "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pager", "pagination", "popup", "promo", "promoted", "related", "replies", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
# Class names that start or end like this tell what state an element is in, not what it is:
# "has-sidebar" or "comments-open" stand on the element that holds the whole article.
STATE_STARTS = {"has", "no", "with", "without"}
STATE_ENDS = {"closed", "disabled", "enabled", "open"}
CONTENT = {"article", "main"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog",
    "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr",
}

# How often words of a place lie in and outside the content, before any page is seen.
PRIOR = {
    "p": (20, 2), "h1": (10, 2), "h2": (10, 2), "h3": (10, 2), "blockquote": (10, 2), "pre": (10, 2),
    "li": (6, 3), "td": (6, 3), "div": (6, 3), "": (6, 3),
}
TAG_COST = 0.3
LINK_COST = 1.0

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text between two block borders: its place, the tags before it and whether it is apart.

    ``named`` numbers the elements around it that only their names set apart.
    """

    place: str
    apart: bool
    labelled: bool
    named: tuple[int, ...] = ()
    tags: int = 0
    links: int = 0
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def sets_apart(attributes: list[str]) -> bool:
    """Whether a class, id or role among ``attributes`` names a part that isn't main text."""
    for value in " ".join(attributes).split():
        words = _NAME.findall(value)
        state = len(words) > 1 and (words[0] in STATE_STARTS or words[-1] in STATE_ENDS)
        if not state and not APART_NAMES.isdisjoint(words):
            return True
    return False


def settle_names(blocks: list[Block], titled: set[int]) -> list[Block]:
    """Set apart the ``blocks`` in elements named like menus, comments and so on.

    An element that holds the page's title and most of its text is the article, however it is named.
    """
    words: Counter[int] = Counter()
    if titled:
        for block in blocks:
            size = len(block.text.split())
            words.update(dict.fromkeys((-1, *block.named), size))
    content = {n for n in titled if 2 * words[n] > words[-1]}
    for block in blocks:
        block.apart = block.apart or not content.issuperset(block.named)
    return blocks


def blocks_of(page: str) -> list[Block]:
    """The text blocks of ``page`` in order, whatever is unclosed or misplaced in it."""
    found: list[Block] = []
    open_tags: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    titled: set[int] = set()
    opened: Counter[str] = Counter()
    block = Block("", False, False)
    at = 0

    def border() -> None:
        nonlocal block
        if any(not part.isspace() for part in block.parts):
            found.append(block)
            block = Block("", False, False)
        else:
            block.parts = []
        _, block.place, block.apart, block.labelled, block.named = open_tags[-1]

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            block.parts.append(html.unescape(page[at : token.start()]))
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        is_block = tag in BLOCKS
        if closing:
            if opened[tag]:
                while True:
                    name = open_tags.pop()[0]
                    opened[name] -= 1
                    if name == tag:
                        break
        elif tag not in VOID:
            _, place, apart, labelled, named = open_tags[-1]
            values = [a.lower() for a in _NAMES.findall(attributes)]
            names = {n for a in values for n in _NAME.findall(a)}
            apart = apart or tag in APART or (tag == "header" and not labelled)
            if tag not in ("body", "html") and not names.isdisjoint(APART_NAMES) and sets_apart(values):
                named = (*named, token.start())
            if tag == "h1":
                titled.update(named)
            if is_block:
                place = " ".join([tag, *sorted(names)[:3]])
            open_tags.append((tag, place, apart, labelled or tag in CONTENT or "main" in names, named))
            opened[tag] += 1
        if is_block:
            border()
        elif tag == "br":
            block.parts.append(" ")
        block.tags += 1
        block.links += tag == "a" and not closing
    if at < len(page):
        block.parts.append(html.unescape(page[at:]))
    border()
    return settle_names(found, titled)


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The blocks of the best-scoring stretch of ``page``, without those that stand apart."""
    best = total = 0.0
    blocks = blocks_of(page or "")
    start = best_start = best_end = 0
    for i, block in enumerate(blocks):
        total -= TAG_COST * block.tags
        if total <= 0:
            total, start = 0.0, i
        if not block.apart:
            score = scores.get(block.place, scores.get(block.place.split(" ")[0], scores[""]))
            total += score * len(block.text.split()) - LINK_COST * block.links
        if total > best:
            best, best_start, best_end = total, start, i + 1
    return "\n".join(b.text for b in blocks[best_start:best_end] if not b.apart)


def word_scores(pages: DataFrame) -> dict[str, float]:
    """Log odds that a word of a place belongs to the content, from all pages that mark theirs.

    A place is an element's name and up to three words of its class, id or role.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside: Counter[str] = Counter()
            outside: Counter[str] = Counter()
            for page in batch["html"].to_pylist():
                for block in blocks_of(page):
                    if block.apart:  # never scored
                        continue
                    counts = inside if block.labelled else outside
                    for place in {block.place, block.place.split(" ")[0], ""}:
                        counts[place] += len(block.text.split())
            places = [*{*inside, *outside}]
            yield pa.RecordBatch.from_pydict(
                {"place": pa.array(places, pa.string()),
                 "inside": pa.array([inside[p] for p in places], pa.int64()),
                 "outside": pa.array([outside[p] for p in places], pa.int64())}
            )

    marked = pages.select(F.col("html").cast("string")).where(
        F.lower("html").rlike("<(article|main)[\\s>]")
    )
    rows = (
        marked.mapInArrow(counted, "place string, inside long, outside long")
        .groupBy("place")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "place")
        .limit(MAX_PLACES)
        .collect()
    )
    counts = {r["place"]: (r["inside"], r["outside"]) for r in rows}
    scores = {}
    for place in {*PRIOR, *counts}:
        (inside, outside), prior = counts.get(place, (0, 0)), PRIOR.get(place, (1, 1))
        odds = math.log((inside + prior[0]) / (outside + prior[1]))
        scores[place] = max(-3.0, min(3.0, odds))
    scores[""] = max(scores[""], 0.5)  # a place never seen before counts as text
    return scores


def extract_main_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars. Character references are decoded, white space within a
    block is one space, and blocks are joined by line breaks. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and comments are left out. Null, empty and textless
    pages have an empty text; repeated rows and null keys stay; other columns are ignored.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, scores) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    slim = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    )
    return slim.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")


def extract_main_text_job(spark: SparkSession, path: str) -> DataFrame:
    """The main text of all pages, with scores learned from those that mark their content."""
    pages = corpus_table(spark, path, "pages")
    return extract_main_text(pages, word_scores(pages))
