"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. For each block a classifier gives the cost
of calling it content and of calling it boilerplate; neighbours in the page and in the
document tree pay for having different labels. The cheapest labelling is a
minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|<(?=/?[a-zA-Z])[^>]*(?:>|$)",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_SHOWN = re.compile(r"(?:^|[;\s])display\s*:\s*none\b", re.IGNORECASE)

INLINE = set("""a abbr acronym b bdi bdo big cite code data dfn em font i img ins del kbd label mark q ruby rp rt s samp
small span strike strong sub sup time tt u var wbr""".split())
# A head counts as empty, as all that may stand in it has no text of its own; anything else belongs to the body.
EMPTY = set("area base br col embed head hr img input link meta param source track wbr".split())
# What an opening tag ends when it is still open.
ENDED = {"li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"},
         "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}

# Evidence for content, by element and by words in class, id and role.
ELEMENTS = {"article": 4, "main": 3, "nav": -8, "footer": -8, "aside": -8, "form": -8, "menu": -8, "button": -8,
            "dialog": -8, "header": -5, "p": 1, "h1": 1}
CONTENT_WORDS = set("article content entry main post story text body".split())
ARTICLE_WORDS = set("article entry post story".split())
BOILERPLATE_WORDS = set("""ad ads advert advertisement advertising alert author banner bio breadcrumb breadcrumbs byline
comment comments commentlist consent contentinfo cookie cookies copyright discussion disqus footer gdpr header login
masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
replies reply respond responses search share sharing sidebar signup skip social sponsor sponsored subscribe tags
toolbar widget""".split())
# An article's own classes name its topics too, so only these count there.
NOT_ARTICLES = set("ad ads advert comment comments promo recommended related replies reply response sponsored".split())
# Classes that describe what else a page has, not what the element is.
LAYOUT_WORDS = set("has layout no with".split())
MOST_EVIDENCE = 6
WORDS_PER_POINT = 25
SMOOTH, KIN = 1.0, 0.5


@dataclass
class Block:
    text: str
    evidence: float
    parent: int


@dataclass
class Element:
    name: str
    number: int
    evidence: float
    inside: bool  # in an article or main element
    form: bool = False  # in a form that may hold the whole page, and in no other boilerplate

    def open(self, name: str, number: int, attributes: str) -> Element:
        """The element ``name`` inside this one; nothing inside boilerplate counts as content again.

        The exception is content in a form, as some sites put whole pages into one.
        """
        body = name in ("article", "main")
        own = _named(name, attributes, self.inside)
        if name != "header" or not (self.inside or own > 0):  # the header of an article is part of it
            own += ELEMENTS.get(name, 0)
        above = 0 if self.form and (body or own > 0 and name == "div") else self.evidence
        evidence = min(above, 0) + own if own < 0 else above if above < 0 else min(above + own, MOST_EVIDENCE)
        whole_page = name == "form" and own == ELEMENTS[name] and self.evidence >= 0 and not self.inside
        form = evidence < 0 and (whole_page or self.form and own >= 0)
        return Element(name, number, evidence, self.inside or body, form)


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with the evidence that each is content."""
    found: list[Block] = []
    stack = [Element("", 0, 0.0, False)]
    pieces: list[str] = []
    linked, anchor, number, at = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            evidence = stack[-1].evidence + min(3.0, words / WORDS_PER_POINT) - 1 - 4 * min(1.0, linked / len(text))
            found.append(Block(text, evidence, stack[-1].number))
        pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) if anchor else 0

    for match in MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if match[1]:
            end_block()
            continue
        if not name:
            continue
        if name == "br":
            add(" ")
        elif name == "a":
            anchor = 0 if match[2] else 1
        elif name not in INLINE:
            end_block()
            if match[2]:
                if any(e.name == name for e in stack):
                    while stack.pop().name != name:
                        pass
                continue
            while len(stack) > 1 and stack[-1].name in ENDED.get(name, {"p"}):
                stack.pop()
            if name not in EMPTY:
                number += 1
                stack.append(stack[-1].open(name, number, match[4]))
    add(page[at:])
    end_block()
    return found


def _named(name: str, attributes: str, inside: bool) -> float:
    """Evidence from an element's attributes; ``inside`` tells that it is part of an article."""
    if not attributes:
        return 0
    values: dict[str, str] = {}
    for key, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(key.lower(), "".join(value))  # the first of a name counts
    hidden = ("hidden" in values or values.get("aria-hidden", "").strip().lower() == "true"
              or NOT_SHOWN.search(values.get("style", "")))
    names = [set(re.split(r"[^a-z]+", part.lower())) for key in ("class", "id", "role")
             for part in values.get(key, "").split()]
    words = set().union(*(part for part in names if not part & LAYOUT_WORDS))
    if name in ("html", "body"):
        words = set()
    elif name in ("article", "main"):
        words &= NOT_ARTICLES | CONTENT_WORDS
    elif inside or words & ARTICLE_WORDS:
        words.discard("header")
    return -8 * bool(hidden) + (-8 if words & BOILERPLATE_WORDS else 3 if words & CONTENT_WORDS else 0)


class Network:
    """A flow network; capacities are floats."""

    def __init__(self, size: int) -> None:
        self.edges: list[list[int]] = [[] for _ in range(size)]
        self.to: list[int] = []
        self.room: list[float] = []

    def link(self, a: int, b: int, there: float, back: float = 0.0) -> None:
        self.edges[a].append(len(self.to))
        self.edges[b].append(len(self.to) + 1)
        self.to += [b, a]
        self.room += [there, back]

    def reached(self, source: int) -> list[int]:
        """Steps from ``source`` to each node over edges with room, -1 where there is no way."""
        level = [-1] * len(self.edges)
        level[source], queue = 0, deque([source])
        while queue:
            node = queue.popleft()
            for edge in self.edges[node]:
                if self.room[edge] > 1e-9 and level[self.to[edge]] < 0:
                    level[self.to[edge]] = level[node] + 1
                    queue.append(self.to[edge])
        return level

    def cut(self, source: int, sink: int) -> list[bool]:
        """Which nodes are on the source's side of a minimum cut."""
        while (level := self.reached(source))[sink] >= 0:
            turn, path, node = [0] * len(self.edges), [], source
            while True:
                if node == sink:
                    flow = min(self.room[edge] for edge in path)
                    for edge in path:
                        self.room[edge] -= flow
                        self.room[edge ^ 1] += flow
                    path, node = [], source
                    continue
                while turn[node] < len(self.edges[node]):
                    edge = self.edges[node][turn[node]]
                    if self.room[edge] > 1e-9 and level[self.to[edge]] == level[node] + 1:
                        path.append(edge)
                        node = self.to[edge]
                        break
                    turn[node] += 1
                else:
                    if node == source:
                        break
                    node = self.to[path.pop() ^ 1]
                    turn[node] += 1
        return [step >= 0 for step in level]


def main_text(page: str) -> list[str]:
    """The blocks of ``page`` that the minimum cut labels as content."""
    found = blocks(page)
    source, sink = len(found), len(found) + 1
    network, last = Network(len(found) + 2), {}
    for i, block in enumerate(found):
        if block.evidence > 0:
            network.link(source, i, block.evidence)
        else:
            network.link(i, sink, -block.evidence)
        if i:
            network.link(i - 1, i, SMOOTH, SMOOTH)
        if block.parent in last:
            network.link(last[block.parent], i, KIN, KIN)
        last[block.parent] = i
    content = network.cut(source, sink)
    return [block.text for i, block in enumerate(found) if content[i]]


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages`` (page_id, url, html).

    ``text`` is the page's main text: blocks with single spaces, joined by an
    empty line; it is empty for a page that is null, empty or has no content. Repeated rows are
    kept and other columns are ignored.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = ["\n\n".join(main_text(page or "")) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(found, pa.string()),
                     pa.array([len(text) for text in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return pages.mapInArrow(texts, "page_id long, url string, text string, n_chars long")
