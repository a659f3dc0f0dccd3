"""Extract the main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one per block element.  Menus, forms, adverts,
comments and the like are left out, unless one of them frames the page: it holds
most of the text and parts such as a heading or a menu of its own.  Links carry
no text weight; lines that the page declares as an article or main part carry more.  Text weights are summed over a
sliding window of lines: a part of the page begins where the sum surges and ends
where it dives to nothing or where a declared part begins or ends.  The part with
most text is kept, where declared text counts several times over, but each of
several articles for itself: a row of teasers does not outweigh a main text.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by line feeds.  Null or empty html gives an empty text.
Repeated rows are each returned; columns other than page_id, url and html are
ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm.common import read_table, text_of

WINDOW = 3
#: Characters in a window that count as a surge.
SURGE = 80
#: How many times text of a declared article or main part counts.
DECLARED = 4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")

#: Elements that end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that are no part of a main text.
ASIDE = frozenset("nav header footer aside form button menu dialog".split())
#: Words in the class, id or role of elements that are no part of a main text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie"
    " cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promotion recommended"
    " related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that stand in a frame around a page, and not in one of its side parts.
FRAMED = frozenset("h1 article main nav header footer".split())
#: Names that say what a page's layout has, not what an element is.
_LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        names = attributes.lower() if name == "article" else ""
        return "comment" in names
    return any(not ASIDE_NAMES.isdisjoint(_LETTERS.findall(_LAYOUT.sub("", "".join(m)).lower())) for m in _NAMES.findall(attributes))


def _tags(page: str) -> Iterator[re.Match[str]]:
    """Tags, comments and scripts; what follows the last '>' holds no tag and is not searched for one."""
    return _TOKEN.finditer(page, 0, page.rfind(">") + 1)


def _is_open(m: re.Match[str]) -> bool:
    """Whether a comment or script runs on to the end of the page."""
    return m[0].startswith("<!--") and not m[0].endswith("-->") or bool(m[1]) and not re.search(rf"</{m[1]}\s*>\Z", m[0], re.I)


class _Side:
    """A part of the page that may be left out: a menu, a form, comments and the like."""

    def __init__(self, name: str, attributes: str, level: int, around: _Side | None):
        self.name, self.level, self.around, self.chars, self.framing = name, level, around, 0, False
        #: Menus and comments cannot frame a page, however long they are.
        self.never = name in FRAMED or name in ("button", "menu", "dialog") or "comment" in attributes.lower() or (around is not None and around.never)
        self.left_out = True


def _lines(page: str) -> list[tuple[str, int, int]]:
    """Text lines with their characters outside links and the number of the declared part they are in, or 0."""
    lines: list[tuple[str, int, int, _Side | None]] = []
    parts: list[str] = []
    sides: list[_Side] = []  # all of them, the outer ones first
    around: _Side | None = None
    levels: Counter[str] = Counter()  # open elements of each name
    open_sides: dict[str, list[_Side]] = defaultdict(list)
    linked, link_chars = False, 0
    main = {"article": 0, "main": 0}
    declared, number = "article" if re.search(r"<article\b", page, re.I) else "main", 0

    def end_line() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, max(0, len(text) - link_chars), number if main[declared] else 0, around))
        parts.clear()
        link_chars = 0

    at = 0
    for m in _tags(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            if linked:
                link_chars += m.start() - at
        at = m.end() if m.end() < m.endpos or not _is_open(m) else len(page)
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        closing, attributes = bool(m[2] or m[5]), m[4] or m[7] or ""
        if name in BLOCKS or open_sides.get(name):
            end_line()
        elif name == "br":
            parts.append(" ")
        if name == "a":
            linked = not closing
        levels[name] = max(0, levels[name] + (-1 if closing else 1))
        while closing and open_sides.get(name) and open_sides[name][-1].level > levels[name]:
            ended = open_sides[name][-1]
            while open_sides[name] and open_sides[name][-1] is ended:  # with whatever stands open in it
                open_sides[around.name].pop()
                around = around.around
        if around and name in FRAMED and not closing:
            around.framing = True
        if not closing and name not in VOID and _is_aside(name, attributes):
            end_line()
            around = _Side(name, attributes, levels[name], around)
            sides.append(around)
            open_sides[name].append(around)
        elif name in main:
            number += name == declared and not closing and not main[name]
            main[name] = max(0, main[name] + (-1 if closing else 1))
    parts.append(page[at:])
    end_line()

    total = 0
    for _, chars, _, side in lines:
        if side is None or not side.never:
            total += chars
        if side:
            side.chars += chars
    for side in reversed(sides):
        if side.around and not side.never:
            side.around.chars += side.chars
        if side.around:
            side.around.framing |= side.framing
    for side in sides:
        side.left_out = side.never or not side.framing or 2 * side.chars <= total or (side.around is not None and side.around.left_out)
    return [line[:3] for line in lines if line[3] is None or not line[3].left_out]


def dense_parts(weights: list[int], surge: int) -> Iterator[tuple[int, int]]:
    """First line and line after the last of each part between a surge and a dive of the window sums."""
    sums, i = [sum(weights[i : i + WINDOW]) for i in range(len(weights))], 0
    while i < len(weights):
        if not sums[i]:
            i += 1
            continue
        end = next((k for k in range(i, len(weights)) if not sums[k]), len(weights))
        first = next((k for k in range(i, end) if sums[k] >= surge and weights[k]), None)
        if first is not None:
            yield first, max(k for k in range(first, end) if weights[k]) + 1
        i = end


def extract(page: str) -> str:
    """The main text of one page."""
    runs = [list(run) for _, run in groupby(_lines(page), lambda line: line[2] > 0)]
    for surge in (SURGE, 1):  # a page of few words has no surge
        best, text = -1, ""
        for run in runs:
            declared = run[0][2] > 0
            # A declared line is a surge by itself, so that headings and lists of links stay with their article.
            weights = [chars + SURGE * declared for _, chars, _ in run]
            for first, after in dense_parts(weights, surge):
                sizes: Counter[int] = Counter()
                for _, chars, number in run[first:after]:
                    sizes[number] += chars
                size = max(sizes.values()) * (DECLARED if declared else 1)
                if size > best:
                    best, text = size, "\n".join(line for line, _, _ in run[first:after])
        if text:
            return text
    return ""


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = pa.array([extract(page.as_py()) for page in part.column(2)], pa.string())
            yield pa.record_batch([part.column(0), part.column(1), texts], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the main text of each page."""
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), text_of("html").alias("html"))
    return pages.mapInArrow(_extracted, "page_id bigint, url string, text string")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
