"""Main text of web pages: a minimum cut between what reads like an article and what does not.

A page is a row of text blocks.  What its markup says about a block, or else a
small classifier, gives the cost of keeping it or dropping it; neighbours and
blocks in one element are tied together, so that labelling them differently
costs something too.  The labelling that costs least is a minimum cut.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources.tables import table_path

TRAINING_PAGES = 2_000

# Costs in hundredths.
CERTAIN = 100_000
NEIGHBOURS = 600  # divided by the number of elements that end or start between two blocks, plus one
SAME_ELEMENT = 100

# Elements whose content is never page text, as far as their end or the page's.
SILENT = "script|style|title|noscript|template|svg|iframe|object|textarea|select"
# No part can run over the next tag, so that a page is read once however broken it is.
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({SILENT})\b[^<>]*>.*?(?:</\1\b[^<>]*>|\Z)|<[!?][^<>]*>"""
    r"""|<(/?)([a-z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
# Elements that a new one of the same group ends: their end tags are often left out.
ENDED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "td": "td th", "th": "td th", "tr": "tr", "option": "option"}
ARTICLE = frozenset(["article", "main"])
BOILERPLATE = frozenset("nav aside footer button dialog menu option legend".split())
# Words in class, id and role that name parts of a page outside its article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs captcha comment comments complementary consent"
    " contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter"
    " notice notification pager pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar".split()
)
ARTICLE_WORDS = frozenset(["articlebody", "main"])

# What is believed before any page is seen: (blocks of articles, other blocks) by feature.
PRIOR = {
    "words 0": (1, 4), "words 1": (2, 3), "words 2": (3, 2), "words 3": (4, 1),
    "links 0": (7, 3), "links 1": (2, 1), "links 2": (1, 6),
    "sentence": (7, 2), "heading": (1, 1), "no sentence": (2, 7),
}


def _evidence(tag: str, attributes: str) -> tuple[int, int]:
    """What an element says of its content, for certain and by its names: 1 article, -1 not, 0 nothing."""
    words = {w for value in NAMES.findall(attributes) for w in re.findall("[a-z]+", value.lower())}
    named = -1 if words & BOILERPLATE_WORDS or tag in ("form", "header") else 0
    return (1 if tag in ARTICLE or words & ARTICLE_WORDS else -1 if tag in BOILERPLATE else 0), named


class Page:
    """Blocks of a page in order: their text, element, share of linked text and distance from the block before."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.elements: list[int] = []
        self.linked: list[float] = []
        self.steps: list[int] = []
        self.parents, self._evidence, self.names = [0], [(0, 0)], [""]
        self._start = 0  # the first article, or the first heading of a page without one
        self._read(html)
        self.marks = self._marks()

    def _read(self, html: str) -> None:
        open_elements, still_open = [0], Counter()
        parts: list[str] = []
        in_link, link_size, steps, at = False, 0, 0, 0

        def finish() -> None:
            nonlocal link_size, steps
            text = " ".join("".join(parts).split())
            if text:
                self.texts.append(text)
                self.elements.append(open_elements[-1])
                self.linked.append(min(1.0, link_size / len(text)))
                self.steps.append(steps)
                steps = 0
            parts.clear()
            link_size = 0

        def end(name: str) -> None:
            nonlocal steps
            while still_open[name]:
                ended = self.names[open_elements.pop()]
                still_open[ended] -= 1
                steps += 1
                if ended == name:
                    return

        for token in TOKEN.finditer(html):
            if token.start() > at:
                text = unescape(html[at : token.start()])
                parts.append(text)
                link_size += len(text) * in_link
            at = token.end()
            closing, tag = token[2], (token[3] or "").lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            elif tag in BLOCKS:
                finish()
                if closing:
                    end(tag)
                    continue
                if still_open["p"]:
                    end("p")
                for other in ENDED_BY_NEXT.get(tag, "").split():
                    if self.names[open_elements[-1]] == other:
                        end(other)
                if tag == "hr":
                    continue
                self.parents.append(open_elements[-1])
                self.names.append(tag)
                self._evidence.append(_evidence(tag, token[4]) if tag not in ("html", "body") else (0, 0))
                open_elements.append(len(self.names) - 1)
                still_open[tag] += 1
                steps += 1
                began = self.names[self._start]
                if (tag in ARTICLE and began not in ARTICLE) or (tag == "h1" and not began):
                    self._start = open_elements[-1]
        parts.append(unescape(html[at:]))
        finish()

    def _marks(self) -> list[int]:
        """Per block: 1 in an article, -1 outside, 0 if the markup does not say.

        Names such as ``form`` or ``cookie-page`` say nothing where the element
        holds the whole article.
        """
        holds_article = set()
        node = self._start
        while node:
            holds_article.add(node)
            node = self.parents[node]
        marks = [0]
        for node in range(1, len(self.parents)):
            above, (sure, named) = marks[self.parents[node]], self._evidence[node]
            if self.names[node] == "header" and above == 1:
                named = 0  # the heading of the article itself
            if node in holds_article:
                named = 0
            marks.append(-1 if -1 in (above, sure, named) else max(above, sure))
        return [marks[node] for node in self.elements]

    def features(self, block: int) -> tuple[str, str, str]:
        text, linked = self.texts[block], self.linked[block]
        words = text.count(" ") + 1
        heading = re.fullmatch("h[1-6]", self.names[self.elements[block]])
        return (
            f"words {(words > 2) + (words > 9) + (words > 24)}",
            f"links {(linked > 0) + (linked >= 0.5)}",
            "heading" if heading else "sentence" if text.rstrip("\"'”’»)")[-1:] in tuple(".!?…。！？") else "no sentence",
        )


def minimum_cut(excess: list[int], links: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``excess`` is the capacity from the source (above zero) or to the sink
    (below) of every node; ``links`` are (node, node, capacity both ways).  Flow
    is sent along shortest paths, level by level, until none is left.
    """
    excess = list(excess)
    out: list[list[int]] = [[] for _ in excess]
    ends, room = [], []
    for a, b, capacity in links:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends += (b, a)
        room += (capacity, capacity)
    while True:
        queue = [v for v, x in enumerate(excess) if x > 0]
        level = [-1] * len(excess)
        for v in queue:
            level[v] = 0
        sources, reached = len(queue), False
        for v in queue:
            reached = reached or excess[v] < 0
            for e in out[v]:
                if room[e] and level[ends[e]] < 0:
                    level[ends[e]] = level[v] + 1
                    queue.append(ends[e])
        if not reached:
            return [x >= 0 for x in level]
        tried = [0] * len(excess)
        for start in queue[:sources]:
            path, v = [], start
            while excess[start] > 0:
                if excess[v] < 0:
                    amount = min(excess[start], -excess[v], *(room[e] for e in path))
                    excess[start] -= amount
                    excess[v] += amount
                    for e in path:
                        room[e] -= amount
                        room[e ^ 1] += amount
                    path, v = [], start
                elif tried[v] < len(out[v]):
                    e = out[v][tried[v]]
                    if room[e] and level[ends[e]] == level[v] + 1:
                        path.append(e)
                        v = ends[e]
                    else:
                        tried[v] += 1
                elif path:
                    v = ends[path.pop() ^ 1]
                    tried[v] += 1
                else:
                    break


def article_text(html: str | None, weights: dict[str, float]) -> str:
    """Blocks of the article, one a line; ``weights`` are log-odds by feature."""
    page = Page(html or "")
    n = len(page.texts)
    excess = [CERTAIN * mark or round(100 * sum(weights[f] for f in page.features(i))) for i, mark in enumerate(page.marks)]
    links = [(i - 1, i, NEIGHBOURS // (1 + page.steps[i])) for i in range(1, n)]
    # Blocks of one element, and of elements side by side, meet in a node of the element around them.
    around: dict[int, int] = {}
    for i, element in enumerate(page.elements):
        links.append((i, n + around.setdefault(page.parents[element], len(around)), SAME_ELEMENT))
    kept = minimum_cut(excess + [0] * len(around), links)
    return "\n".join(text for text, keep in zip(page.texts, kept, strict=False) if keep)


def train_weights(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """Log-odds of being in an article by feature, from blocks whose markup says where they are.

    Learnt from at most ``max_pages`` pages, chosen by a hash of their id; only
    counts by feature reach the driver.  Where the pages say nothing, `PRIOR` holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for html in batch.column("html"):
                page = Page(html.as_py() or "")
                seen.update((f, mark > 0) for i, mark in enumerate(page.marks) if mark for f in page.features(i))
        rows = [{"feature": f, "article": article, "blocks": k} for (f, article), k in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("feature", pa.string()), ("article", pa.bool_()), ("blocks", pa.int64())]))

    chosen = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html")
    found = sample.mapInArrow(count, "feature string, article boolean, blocks long").groupBy("feature", "article").agg(F.sum("blocks").alias("blocks"))
    counts = {(f, bool(side)): PRIOR[f][1 - side] for f in PRIOR for side in (0, 1)}
    for row in found.collect():
        counts[row.feature, row.article] += row.blocks
    # Every block has one feature of each kind, so the totals of a side are the same for all kinds.
    total = {side: sum(counts[f, side] for f in PRIOR if f.startswith("words")) for side in (True, False)}
    return {f: math.log(counts[f, True] / total[True]) - math.log(counts[f, False] / total[False]) for f in PRIOR}


def main_text(weights: dict[str, float]) -> Column:
    """Column function from HTML to the article's text; null and empty pages have none."""

    def extract(html: pa.Array) -> pa.Array:
        return pa.array([article_text(page.as_py(), weights) for page in html], pa.string())

    extract.__annotations__ = {"html": pa.Array, "return": pa.Array}
    return F.arrow_udf(extract, "string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page without menus, adverts, comments and other parts around it."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    text = main_text(train_weights(pages))
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
