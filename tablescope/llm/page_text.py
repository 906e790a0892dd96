"""Main text of web pages.

A page is cut into flat blocks of text.  Each is described by its words, the
share of them inside links, the same of its neighbours, and whether the markup
around it names a page part.  A decision tree, fitted on a small labelled
table, tells article text from the rest (after Kohlschütter et al., 2010).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Blocks labelled by hand.  Columns: words and link share of the block, of the
#: one before and of the one after; page part by markup (-1 boilerplate, 0 not
#: named, 1 article); label (1 article text).
LABELLED = """
  6 1.0   0 0.0   5 1.0   0   0
  2 1.0   2 1.0   2 1.0   0   0
  2 1.0   0 0.0  60 0.0   0   0
  2 1.0   2 1.0  60 0.0   0   0
  5 0.8   2 1.0  75 0.1   0   0
  2 1.0  60 0.0   0 0.0   0   0
  4 1.0  60 0.0   2 1.0   0   0
  8 0.9  30 0.0  40 0.0   0   0
 15 1.0  20 0.1  25 0.0   0   0
 11 0.8  45 0.0   0 0.0   0   0
  5 1.0   6 1.0   4 1.0   0   0
  2 1.0   5 1.0  40 0.0   0   0
  8 0.0   2 1.0  60 0.0   0   1
 60 0.0   8 0.0  75 0.0   0   1
 75 0.1  60 0.0  12 0.0   0   1
 12 0.0  75 0.1  80 0.0   0   1
 25 0.0  40 0.0  30 0.1   0   1
 18 0.0   3 1.0  45 0.0   0   1
  4 0.0   3 1.0   6 0.9   0   0
  3 0.0   0 0.0   4 1.0   0   0
  7 0.0  90 0.0   3 1.0   0   0
  5 0.0   4 0.0   3 0.5   0   0
 30 0.8  50 0.0  20 0.9   0   0
 22 0.7  12 1.0   9 1.0   0   0
  9 0.6   7 1.0  11 0.8   0   0
  6 0.0   2 1.0   0 0.0   0   0
 35 0.2   9 0.0  28 0.0   0   1
100 0.0  30 0.0   4 1.0   0   1
 40 0.0  50 0.0   0 0.0   0   1
 20 0.0   0 0.0   0 0.0   0   1
 45 0.0   3 1.0   5 1.0   0   1
 16 0.0  45 0.0   5 0.0   0   1
 13 0.1  20 0.0   2 1.0   0   1
  8 0.0   3 1.0   6 1.0   0   0
  9 0.0  25 1.0  10 1.0   0   0
  1 0.0   0 0.0  30 0.0   1   1
  7 0.0   9 0.0  55 0.0   1   1
 55 0.0   7 0.0  40 0.0   1   1
  2 0.0  40 0.0   3 0.0   1   1
  3 0.0   2 0.0   5 1.0   1   1
 14 0.5  33 0.0  20 0.0   1   1
 90 0.1  14 0.5   6 0.0   1   1
  6 1.0  90 0.1  50 0.0   1   1
  1 0.0  12 1.0   8 0.0   1   1
 10 0.0  60 0.0   0 0.0   1   1
  3 0.0   0 0.0  60 0.0  -1   0
  2 0.0   0 0.0   8 0.0  -1   0
  8 0.9   2 0.0  90 0.0  -1   0
 10 0.2  40 0.0  70 0.0  -1   0
  5 0.0  80 0.0 120 0.0  -1   0
  9 0.0   6 1.0   7 0.0  -1   0
 50 0.0   9 0.0  30 0.0  -1   0
  6 1.0   5 1.0   8 0.0  -1   0
 70 0.0  65 0.0  80 0.1  -1   0
 12 0.3  70 0.0   0 0.0  -1   0
  1 0.0  30 0.0  45 0.0  -1   0
 25 0.0  80 0.0  90 0.0  -1   0
"""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_ARTICLE = {"article", "main"}
_OTHER_PARTS = set("nav footer aside form button select textarea head dialog menu".split())
#: Words in class, id and role names of what isn't the article.
_OTHER_NAMES = set(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice alert popup modal "
    "newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar aside footer header masthead "
    "comment comments reply replies disqus share sharing social related recommended widget copyright search".split()
)


@dataclass
class Block:
    text: str
    words: int
    link_share: float
    part: int


def _part(tag: str, attributes: str, around: int) -> int:
    """The page part that an element belongs to, given the one around it."""
    if around < 0 or tag in _OTHER_PARTS or tag == "header" and not around:
        return -1
    if attributes and tag not in ("html", "body"):
        for names in _NAMES.findall(attributes):
            for name in names.strip("\"'").lower().split():
                words = re.split(r"[-_]+", name)
                if words[0] in _OTHER_NAMES or len(words) > 1 and words[0] not in ("has", "with", "no") and words[-1] in _OTHER_NAMES:
                    return around if around and words[-1] == "header" else -1
        if _HIDDEN.search(attributes):
            return -1
    return 1 if tag in _ARTICLE else around


class _Open(NamedTuple):
    """An element not yet closed: its name, the page part around it, and, if it
    stands in a run of inline elements and paragraphs, where that run starts and
    whether a paragraph is in it."""

    name: str
    around: int
    run: int | None
    paragraph: bool


def _without_open_tags(html: str) -> str:
    """A tag that never ends is text.  Said once, it need not be looked for again
    at each of them."""
    end = html.rfind(">") + 1
    return html[:end] + html[end:].partition("<!--")[0].replace("<", "&lt;")


def blocks(html: str) -> list[Block]:
    """Text between block-level tags, in page order.  Elements left open end
    with the element around them; a paragraph ends where the next block starts.
    Takes time in proportion to the page, however broken its markup."""
    found: list[Block] = []
    open_tags: list[_Open] = []
    names: Counter = Counter()
    pieces: list[str] = []
    linked: list[str] = []
    part = 0

    def end_block() -> None:
        words = unescape("".join(pieces)).split()
        if words:
            in_links = len(unescape(" ".join(linked)).split())
            found.append(Block(" ".join(words), len(words), min(1.0, in_links / len(words)), part))
        pieces.clear()
        linked.clear()

    def close_from(at: int) -> int:
        around = open_tags[at].around
        names.subtract(element.name for element in open_tags[at:])
        del open_tags[at:]
        return around

    for token in _TOKEN.finditer(_without_open_tags(html)):
        if (text := token["text"]) is not None:
            pieces.append(text)
            if names["a"]:
                linked.append(text)
            continue
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in _INLINE:
            end_block()
        if token["close"]:
            if names[tag]:
                part = close_from(next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i].name == tag))
        elif tag not in _VOID:
            last = open_tags[-1] if open_tags else None
            if tag not in _INLINE and last and last.paragraph:
                part = close_from(last.run)
                last = None
            in_run = tag in _INLINE or tag == "p"
            run = None if not in_run else last.run if last and last.run is not None else len(open_tags)
            open_tags.append(_Open(tag, part, run, in_run and (tag == "p" or bool(last and last.paragraph))))
            names[tag] += 1
            part = _part(tag, token["attributes"], part)
    end_block()
    return found


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: a label, or (column, limit, the tree up
    to the limit, the tree above)."""
    majority = int(labels.mean() >= 0.5)
    if depth == 0 or labels.min() == labels.max():
        return majority
    best = None
    for column in range(rows.shape[1] - 1, -1, -1):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(side.sum() * (p := labels[side].mean()) * (1 - p) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(limit), low
    if best is None:
        return majority
    _, column, limit, low = best
    return column, limit, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def article_tree():
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return fit_tree(table[:, :-1], table[:, -1])


def is_article(row: tuple) -> bool:
    """The tree's verdict on a block, described as in ``LABELLED``."""
    node = article_tree()
    while isinstance(node, tuple):
        column, limit, low, high = node
        node = low if row[column] <= limit else high
    return bool(node)


def main_text(html: str | None) -> str:
    """Article text, blocks two line ends apart; empty if there is none."""
    found = blocks(html or "")
    nothing, kept = Block("", 0, 0.0, 0), []
    for before, block, after in zip([nothing, *found], found, [*found[1:], nothing], strict=False):
        if is_article((block.words, block.link_share, before.words, before.link_share, after.words, after.link_share, block.part)):
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(html: Column) -> Column:
    """The main text of each page; null and empty pages give the empty text."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype=object), "string")(html)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
