"""The main text of web pages, from flat text blocks.

A page is read as a flat list of text blocks.  A decision tree, trained on the small
table below, tells article text from the rest by each block's word count and share of
linked words, those of its neighbours, and the kind of element it stands in.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled blocks.  aside: stands in a menu, an advert, comments or the like; named: stands in a
# widget, which may still hold text; body: stands in an article; then words and linked share of the block, of the one before and the one after.
LABELLED_BLOCKS = """
aside named body words linked words- linked- words+ linked+ keep
1 0 0 1 1.0 0 0.0 1 1.0 0
1 0 0 2 1.0 1 1.0 2 1.0 0
1 0 0 12 0.0 3 1.0 60 0.0 0
1 0 0 45 0.1 80 0.0 30 0.0 0
1 0 0 150 0.0 90 0.0 0 0.0 0
1 0 1 4 0.0 70 0.0 90 0.0 0
1 0 1 35 0.0 60 0.0 12 0.0 0
1 0 1 120 0.0 60 0.0 40 0.0 0
1 0 1 3 1.0 3 1.0 3 1.0 0
0 0 1 1 0.0 9 0.0 110 0.0 1
0 0 1 7 0.0 12 0.0 85 0.0 1
0 0 1 2 0.0 1 0.0 3 0.0 1
0 0 1 1 0.0 0 0.0 0 0.0 1
0 0 1 5 1.0 70 0.0 60 0.1 1
0 0 1 60 0.1 8 0.0 75 0.0 1
0 0 1 240 0.0 55 0.0 2 0.0 1
0 0 1 18 0.9 35 0.2 40 0.0 1
0 0 1 30 0.0 40 0.0 3 1.0 1
0 0 1 9 0.0 0 0.0 2 1.0 1
0 0 1 3 0.0 2 1.0 4 1.0 1
0 0 1 6 1.0 5 1.0 7 1.0 1
0 0 1 14 0.0 9 1.0 0 0.0 1
0 0 1 2 1.0 30 0.0 0 0.0 1
0 0 1 90 0.0 70 0.0 5 1.0 1
0 0 0 1 1.0 1 1.0 1 1.0 0
0 0 0 2 1.0 1 1.0 0 0.0 0
0 0 0 1 1.0 60 0.0 2 1.0 0
0 0 0 3 1.0 50 0.0 0 0.0 0
0 0 0 10 1.0 0 0.0 40 0.0 0
0 0 0 9 1.0 70 0.0 80 0.0 0
0 0 0 15 0.0 80 0.0 3 1.0 1
0 0 0 28 0.0 30 0.0 2 1.0 1
0 0 0 6 1.0 5 1.0 7 1.0 0
0 0 0 14 0.8 9 1.0 6 1.0 0
0 0 0 3 0.0 2 1.0 4 1.0 0
0 0 0 4 0.0 0 0.0 2 1.0 0
0 0 0 5 0.0 6 0.0 4 0.0 0
0 0 0 8 0.1 60 0.0 0 0.0 0
0 0 0 25 0.7 80 0.0 50 0.0 0
0 0 0 6 0.0 3 1.0 70 0.0 1
0 0 0 2 0.0 0 0.0 25 0.1 1
0 0 0 3 0.0 5 1.0 30 0.0 1
0 0 0 2 0.0 25 0.1 14 0.0 1
0 0 0 1 0.0 60 0.0 90 0.0 1
0 0 0 7 0.0 80 0.0 95 0.0 1
0 0 0 12 0.0 45 0.0 60 0.1 1
0 0 0 22 0.0 5 0.0 30 0.0 1
0 0 0 30 0.1 4 1.0 45 0.0 1
0 0 0 60 0.0 0 0.0 0 0.0 1
0 0 0 75 0.2 60 0.0 8 0.0 1
0 0 0 130 0.0 2 1.0 3 1.0 1
0 1 0 2 0.0 1 1.0 25 0.0 0
0 1 0 8 0.0 5 1.0 60 0.0 0
0 1 0 22 0.0 2 1.0 2 0.0 0
0 1 0 35 0.0 40 0.0 30 0.0 0
0 1 0 3 1.0 3 1.0 3 1.0 0
0 1 0 70 0.9 3 1.0 60 0.0 0
0 1 0 60 0.0 2 0.0 80 0.0 1
0 1 0 90 0.1 60 0.0 3 1.0 1
0 1 0 200 0.0 0 0.0 0 0.0 1
0 1 1 4 0.0 70 0.0 90 0.0 0
0 1 1 12 0.0 60 0.0 45 0.0 0
0 1 1 35 0.0 60 0.0 12 0.0 0
0 1 1 5 1.0 30 0.0 4 1.0 0
0 1 1 80 0.9 60 0.0 40 0.0 0
0 1 1 60 0.0 40 0.0 90 0.0 1
0 1 1 120 0.1 8 0.0 75 0.0 1
"""

# Elements beside an article.  An article or main element in one of the first kind is still one: menus are
# left open by mistake, and forms may wrap the whole page.
OUTER = frozenset("nav form menu".split())
ASIDE = frozenset("footer aside dialog".split())
SILENT = frozenset("script style noscript template iframe svg math head title object audio video canvas button select textarea".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Classes, ids and roles name a part of the page by their last word (site-footer), and some by their first (comment-list).
OUTER_NAME = re.compile(r"banner|complementary|login|menu|modal|popup|search|sidebar|toolbar", re.IGNORECASE)
ASIDE_NAME = re.compile(
    r"ads?|advert\w*|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|nav\w*|newsletter|notices?|pagination|promo\w*|related|repl(?:y|ies)|"
    r"shar(?:e|ing)|signup|social|sponsor\w*|subscribe",
    re.IGNORECASE,
)
FIRST_NAME = re.compile(r"ads?|advert\w*|comments?|cookies?|disqus|gdpr|newsletter|sponsor\w*", re.IGNORECASE)
FULL_NAME = re.compile(r"related[-_](articles|content|links|posts|stories|videos)", re.IGNORECASE)
# Words that tell of a layout around such a part.
AROUND = frozenset("with without has have no non".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@lru_cache(maxsize=10_000)
def name_level(names: str) -> int:
    """0: no part beside the article; 1: one that articles may still stand in; 2: one whose articles are its own, like comments."""
    level = 0
    for name in names.split():
        words = re.split(r"[-_]+", name.strip("-_"))
        if not AROUND.intersection(map(str.lower, words)):
            if ASIDE_NAME.fullmatch(words[-1]) or FIRST_NAME.fullmatch(words[0]) or FULL_NAME.fullmatch(name):
                return 2
            level = max(level, int(bool(OUTER_NAME.fullmatch(words[-1]))))
    return level


def aside_level(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """The level that an element's name, classes, id and role give it; a heading's id only repeats its words."""
    if tag in ("html", "body"):
        return 0
    level = 2 if tag in ASIDE else int(tag in OUTER)
    return max([level, *(name_level(v) for k, v in attrs if v and (k in ("class", "role") or (k == "id" and tag not in HEADINGS)))])


class BlockReader(HTMLParser):
    """Collects ``(text, aside, named, body, words, linked words)`` for each text block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool, bool, int, int]] = []
        # Open elements: name, then whether text in it is silent, how far it is aside, and whether it is in a widget, in an article, linked.
        self.open: list[tuple[str, bool, int, bool, bool, bool]] = [("", False, 0, False, False, False)]
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            _, _, aside, named, body, _ = self.open[-1]
            self.blocks.append((" ".join(words), aside > 0, named, body, len(words), min(self.linked, len(words))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.end_block()
            # A paragraph ends where another block begins, a list item where the next does.
            self.leave("p", BLOCK - {"p"})
            if tag == "li":
                self.leave("li", {"ul", "ol", "menu"})
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, silent, aside, named, body, linked = self.open[-1]
        own = tag in ("article", "main")
        level = 1 if tag == "header" and not body else aside_level(tag, attrs)
        # An article is one whatever layout it stands in, but not among comments or adverts.
        aside = level * (level > 1) if own and aside < 2 else max(aside, level)
        named = not own and (named or any(k == "class" and "widget" in (v or "").lower().split() for k, v in attrs))
        # Within a paragraph, a part that does not belong to it cannot be a block of its own.
        silent = silent or tag in SILENT or (level > 0 and tag not in BLOCK)
        self.open.append((tag, silent, aside, named, body or own, linked or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def leave(self, tag: str, limits: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost ``tag`` and all in it, unless one of ``limits`` stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in limits:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            if self.open[-1][5]:
                self.linked += len(data.split())


def fit_tree(x: np.ndarray, keep: np.ndarray, depth: int = 6) -> tuple | bool:
    """A binary decision tree: ``(column, limit, tree up to the limit, tree above it)`` or a decision."""
    if depth == 0 or keep.min() == keep.max():
        return bool(keep.mean() >= 0.5)
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            impurity = sum(part.sum() * keep[part].var() for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, limit, low
    if best is None:
        return bool(keep.mean() >= 0.5)
    _, column, limit, low = best
    return int(column), float(limit), fit_tree(x[low], keep[low], depth - 1), fit_tree(x[~low], keep[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple | bool:
    table = np.array([row.split() for row in LABELLED_BLOCKS.strip().splitlines()[1:]], float)
    return fit_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The page's article text, blocks in page order joined by one space."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    size = [(0, 0.0), *((words, linked / words) for *_, words, linked in reader.blocks), (0, 0.0)]
    kept = []
    for i, (text, aside, named, body, _, _) in enumerate(reader.blocks, 1):
        row, node = (aside, named, body, *size[i], *size[i - 1], *size[i + 1]), block_tree()
        while isinstance(node, tuple):
            column, limit, low, high = node
            node = low if row[column] <= limit else high
        if node:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``; empty if there is none or ``html`` is null.

    A column of that name is replaced; all other columns and rows stay as they are.
    """
    return pages.withColumn("text", F.pandas_udf(lambda pages: pages.map(main_text, na_action=None).astype(object), "string")("html"))
