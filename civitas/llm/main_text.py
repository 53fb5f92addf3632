"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a flat list of text blocks.  Each block is described by its word count, the
share of its words inside links, the text and the links of the blocks next to it, and whether its
surroundings are marked up as article or plainly as page furniture.  A decision tree learned from the
small labelled table below tells content from the rest: a short block counts as a heading next to long
text, and as part of a menu next to links.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tags that may stand inside a sentence; every other tag ends the block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
# Elements without text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas",
          "head", "title", "select", "textarea", "button", "noframes", "audio", "video")
# Elements whose text is page furniture, and those that hold the main text.
FURNITURE = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"))
CONTENT = frozenset(("article", "main"))
# Silent elements whose text runs to the end of the page where the end tag is missing.
RAW = frozenset("script style noscript template iframe title textarea noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id and role attributes that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads adsbox advert adverts advertisement advertising sponsor sponsored promo promotion "
    "banner nav navbar navigation menu breadcrumb breadcrumbs sidebar header masthead footer "
    "cookie cookies consent gdpr notice notices alert popup modal overlay comment comments "
    "disqus reply replies respond share sharing social related recommended newsletter subscribe "
    "signup login search pagination pager widget copyright legal disclaimer toolbar "
    "contentinfo complementary".split())
# Those, and elements, whose own articles are furniture too: comments and teasers.
TEASER_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo comment comments disqus reply replies "
    "respond related recommended".split())
TEASERS = FURNITURE - {"form", "fieldset", "header"}
# Parts of names that say nothing about what an element holds.  A name marks furniture only if its other
# parts all do: "site-footer" does, "sidebar-right", "legal-text" and "post-header" don't.
NEUTRAL = frozenset(
    "site main page global top bottom primary secondary wrapper container inner box list links bar area "
    "section block item items buttons".split())
# First parts of names that tell how a page is laid out, such as "has-sidebar".
LAYOUT = frozenset("has with without no is".split())

# A quote opens a value only after an equals sign; what a tag has matched is never tried again.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
                   r"|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NAMING = frozenset(("class", "id", "role"))
ENDS = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I) for tag in SILENT}

# Labelled blocks: 1 if in page furniture, 1 if in an article element, words, share of linked words, words
# outside links of the longer neighbour, the larger share of linked words of the neighbours, and the label: 1
# for main text.
LABELLED_BLOCKS = """
0 1    6 0.00   80 0.00   1
0 1   80 0.00   60 0.00   1
0 1    1 0.00   30 0.00   1
0 1    5 0.00    2 0.00   1
0 1    7 0.00    0 1.00   1
0 1    3 1.00   60 0.00   1
0 1    4 1.00   45 0.10   1
0 1    5 0.60    9 0.20   1
0 1   25 0.30    9 1.00   1
0 1    2 1.00   45 1.00   0
0 1    1 1.00    0 1.00   0
0 1    4 0.90    2 1.00   0
0 1    8 0.80   30 0.90   0
1 0    1 1.00    0 1.00   0
1 0    9 0.00    7 1.00   0
1 0   25 0.00   40 0.00   0
1 0   60 0.00   35 0.00   0
1 0  120 0.02    0 0.00   0
1 1   30 0.00   12 0.00   0
1 1   80 0.00   60 0.00   0
1 1   10 0.50   70 1.00   0
0 0    3 1.00    0 1.00   0
0 0    2 1.00   60 1.00   0
0 0    5 0.80   12 1.00   0
0 0   12 0.60   40 0.90   0
0 0   20 0.70    8 1.00   0
0 0    4 0.00    2 1.00   0
0 0    6 0.00    4 0.00   0
0 0    5 0.00    0 0.00   0
0 0    7 0.00   60 0.00   1
0 0    3 0.00   40 0.00   1
0 0    1 0.00   30 0.00   1
0 0    4 0.00   25 1.00   1
0 0    3 1.00   60 0.00   1
0 0   13 0.00    0 0.00   1
0 0   15 0.00    3 1.00   1
0 0   60 0.00   70 0.00   1
0 0   25 0.05   90 0.10   1
0 0  120 0.02    0 0.00   1
"""


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree by Gini impurity: a label, or (feature, threshold, low, high)."""
    if depth == 0 or len(set(y)) == 1:
        return int(2 * y.sum() >= len(y))
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < cut
            cost = sum(part.size * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, f, cut, low)
    if best is None:
        return int(2 * y.sum() >= len(y))
    _, f, cut, low = best
    return f, float(cut), fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def block_tree(table: str = LABELLED_BLOCKS) -> tuple | int:
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return fit_tree(rows[:, :-1], rows[:, -1].astype(int))


def classify(tree: tuple | int, row: tuple) -> int:
    while isinstance(tree, tuple):
        f, cut, low, high = tree
        tree = low if row[f] < cut else high
    return tree


def text_blocks(html: str) -> list[tuple[str, int, float, bool, bool]]:
    """The page's blocks in order: text, words, share of linked words, in an article, in furniture.

    Character references are decoded and white space becomes one space.  Markup may be broken or
    cut off: an end tag closes what is open inside its element, and one without a start is ignored.

    What stands in furniture is furniture, but for a main element, and for an article unless it is
    among comments or teasers: pages often wrap all they hold in a form or a "sidebar" layout.
    """
    blocks: list[tuple[str, int, float, bool, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    # Open elements: tag, whether it holds the main text, and 1 in furniture or 2 among teasers.
    opened: list[tuple[str, bool, int]] = []
    in_link = False

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            links = len(unescape(" ".join(linked)).split())
            content = any(o[1] for o in opened)
            blocks.append((text, words, min(links / words, 1.0), content,
                           bool(opened and opened[-1][2])))
        parts.clear()
        linked.clear()

    at = 0
    while at < len(html):
        m = TOKEN.search(html, at)
        text = html[at:m.start() if m else len(html)]
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        if m[1]:
            if tag == "a":
                in_link = False
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == tag:
                    del opened[k:]
                    break
            continue
        if tag in ("svg", "math") and m[3].endswith("/"):
            continue
        if tag in ENDS:
            end = ENDS[tag].search(html, at)
            # Without an end tag, others hide only the text up to the next tag.
            at = end.end() if end else len(html) if tag in RAW else html.find("<", at)
            if at < 0:
                break
        elif tag == "a":
            in_link = True
        elif tag not in VOID and tag not in INLINE:
            if tag in ("p", "li") and opened and opened[-1][0] == tag:
                opened.pop()
            furniture = teaser = False
            named = [v for name, *v in ATTRIBUTE.findall(m[3]) if name.lower() in NAMING]
            for name in " ".join(map("".join, named)).lower().split():
                words = set(re.split(r"[\W_]+", name)) - {""}
                if words and re.split(r"[\W_]+", name)[0] not in LAYOUT:
                    told = words - NEUTRAL
                    teaser = teaser or bool(words & TEASER_WORDS)
                    furniture = furniture or teaser or bool(told) and told <= FURNITURE_WORDS
            around = opened[-1][2] if opened else 0
            if tag == "main" or tag == "article" and around == 1:
                around = 0
            own = 0
            if tag in FURNITURE:
                heading = tag == "header" and any(o[1] for o in opened)
                own = 0 if heading else 1 + (tag in TEASERS)
            elif tag not in ("html", "body", "article", "main") and furniture:
                own = 1 + teaser
            opened.append((tag, tag in CONTENT, max(around, own)))
    close_block()
    return blocks


def main_text(html: str, tree: tuple | int) -> str:
    """The text of the blocks the tree takes for content, joined by one space."""
    blocks = text_blocks(html)
    shape = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    kept = []
    for k, (text, words, links, content, furniture) in enumerate(blocks):
        beside = shape[k], shape[k + 2]
        if classify(tree, (furniture, content, words, links, max(n * (1 - share) for n, share in beside),
                           max(share for _, share in beside))):
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: its id and url, ``text`` and ``n_chars``, its length in code points.

    A null or empty page, and one without content blocks, has an empty text.  Repeated rows give
    equal results; an empty table gives an empty one; other columns are ignored.
    """
    tree = block_tree()

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: main_text(h, tree))

    return pages.select(id_col, url_col, extract(F.coalesce(html_col, F.lit(""))).alias("text")
                        ).withColumn("n_chars", F.char_length("text").cast("long"))
