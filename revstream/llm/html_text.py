"""Main text of web pages by minimum cut.

A page is split into blocks of text. A classifier weighs what speaks for a
block as content: its length, links and wording, with weights learned from
pages whose markup names their parts, and the names of the elements around it.
These costs are the capacities to the two terminals of a graph. Neighbouring
blocks are tied by edges that are stronger the closer they stand in the
document tree. The minimum cut labels all blocks at the least total cost: a
short line between two paragraphs goes with them, a run of such lines does not.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive throughout, so no character is looked at twice. A tag with an odd quote ends at the next ">".
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]++|"[^"]*+"|'[^']*+')*+)[^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|style|aria-hidden)\b(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without text of their own page; their whole inside is skipped.
RAW = frozenset("script style noscript template iframe textarea title svg math object canvas audio video xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# A start tag of the key's kind ends an open element of the value's kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div aside nav footer header main body form".split())
# Elements nested deeper than this count as siblings.
DEEPEST = 128

# Elements and words of class names, ids and roles that name a part of a page.
BOILERPLATE_TAGS = frozenset("nav footer aside header button select menu dialog fieldset".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments commentlist complementary "
    "consent contentinfo cookie cookies copyright disclaimer disqus dialog footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion related replies reply search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar topbar widget widgets".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main text".split())
# Words that say nothing beside the others of a name, as do those of up to three letters.
PLAIN_WORDS = CONTENT_WORDS | frozenset(
    "area articles block bottom buttons container desktop fixed global group inner item items left links list mobile module outer page "
    "panel posts primary right secondary section site title wrap wrapper".split())
# Log-odds for content that these names give to all text inside. A name such as "share-price" only hints at boilerplate.
ARTICLE, CONTENT, HINT, FORM, BOILERPLATE = 4.0, 2.0, -1.5, -3.0, -6.0
# Log-odds for text outside the part that is named as content, where that part holds all text.
OUTSIDE = -3.0

# What a block's text tells: log-odds for each of ``text_signs``, from which learning starts.
SIGNS = ("any", "length", "linked", "sentence", "paragraph", "headline", "legal")
START = (-1.4, 2.6, -3.0, 1.0, 0.4, 3.0, -2.5)
# Weights are learned from about so many pages, of each so many blocks at most.
FIT_PAGES, FIT_BLOCKS = 2000, 50
# How firmly they are held to where they start.
PULL = 0.2
# The strongest edge, between two siblings; each two steps more between blocks halve it.
TIE = 1.0


@dataclass
class Element:
    """An open element: its weight counts for everything inside."""

    tag: str
    weight: float
    path: tuple[int, ...]
    linked: bool


@dataclass
class Block:
    """A stretch of text between block elements."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    weight: float = 0.0
    path: tuple[int, ...] = ()
    tag: str = ""
    text: str = ""


@lru_cache(maxsize=10_000)
def _named(names: str) -> tuple[float, bool]:
    """The log-odds that a class attribute, id or role gives, and whether it names the head of an article."""
    weight, head = 0.0, False
    for name in names.split():
        words = {word.lower() for word in _WORD.findall(name)}
        signs = words & BOILERPLATE_WORDS
        if signs == {"header"} and words & ARTICLE_WORDS:
            head = True
        elif signs:
            other = any(len(word) > 3 for word in words - BOILERPLATE_WORDS - PLAIN_WORDS)
            weight = min(weight, HINT if other else BOILERPLATE)
        elif words & CONTENT_WORDS and weight >= 0:
            weight = max(weight, ARTICLE if words & ARTICLE_WORDS and len(words & CONTENT_WORDS) > 1 else CONTENT)
    return weight, head


def _weight_inside(tag: str, attributes: str, outer: float) -> float:
    """The log-odds for text in an element, from those around it."""
    weight, head = BOILERPLATE if tag in BOILERPLATE_TAGS else FORM if tag == "form" else ARTICLE if tag in ("article", "main") else 0.0, False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            return 2 * BOILERPLATE
        if name in ("class", "id", "role", "itemprop") and tag not in ("body", "html"):
            named, is_head = _named(value)
            weight, head = min(weight, named) if min(weight, named) < 0 else max(weight, named), head or is_head
            if outer > 0 and named == BOILERPLATE and "header" == value.lower():
                head = True
    if tag == "header" and (head or outer > 0) and weight == BOILERPLATE or head:
        return outer  # the head of an article belongs to it
    if weight > 0:
        # Articles in a sidebar or among comments are none of the page's own; a form may hold a whole page.
        return max(outer, weight) if outer > BOILERPLATE else outer
    return outer + weight if weight > BOILERPLATE else min(outer, 0.0) + weight


def page_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order. Faulty markup is read as browsers do, roughly: missing end tags are implied."""
    blocks, block, opened, at, serial = [], Block(), [Element("", 0.0, (), False)], 0, 0
    counts, last_end = Counter(), page.rfind(">")

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            if not block.parts:
                top = opened[-1]
                block.weight, block.path = top.weight, top.path
                block.tag = next((x.tag for x in reversed(opened) if x.tag not in INLINE), "")
            block.parts.append(text)
            if opened[-1].linked:
                block.linked += len(text.strip())

    def cut() -> None:
        nonlocal block
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
        block = Block()

    def close(first: int) -> None:
        counts.subtract(element.tag for element in opened[first:])
        del opened[first:]

    # What follows the last ">" holds no tag.
    while (match := _TOKEN.search(page, at)) and not (match[2] and match.start() > last_end):
        add(page[at:match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            cut()
        if match[1]:
            for i in range(len(opened) - 1, 0, -1) if counts[tag] else ():
                if opened[i].tag == tag:
                    close(i)
                    break
                if tag in INLINE and opened[i].tag not in INLINE:
                    break  # a stray end tag
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*+>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag not in INLINE:
                ends = CLOSES.get(tag, set()) | {"p"}
                for i in range(len(opened) - 1, 0, -1):
                    if opened[i].tag in ends:
                        close(i)
                        break
                    if opened[i].tag in SCOPES:
                        break
            if len(opened) >= DEEPEST:
                close(len(opened) - 1)
            top, serial = opened[-1], serial + 1
            weight = _weight_inside(tag, match[3], top.weight)
            path = top.path if tag in INLINE else (*top.path[:31], serial)
            opened.append(Element(tag, weight, path, top.linked or tag == "a"))
            counts[tag] += 1
    add(page[at:])
    cut()
    return blocks


def text_signs(block: Block) -> tuple[float, ...]:
    """What a block's text tells, by ``SIGNS``, each from 0 to 1."""
    text = block.text
    return (1.0, min(1.0, math.log(text.count(" ") + 2) / math.log(41)), min(1.0, block.linked / len(text)),
            float(text.rstrip("\"'”’»)]")[-1:] in tuple(".!?…:;。！？।؟")), float(block.tag in ("p", "h1", "h2", "h3", "blockquote", "pre")),
            float(block.tag == "h1"), float(text[0] == "©" or re.match(r"(?i)copyright\b|all rights reserved", text) is not None))


def block_costs(blocks: Sequence[Block], weights: Sequence[float] = START) -> list[float]:
    """Log-odds that each block of a page is content."""
    sizes = {sign: sum(len(block.text) for block in blocks if block.weight > 0 or sign == 0 and block.weight == 0) for sign in (0, 1)}
    outside = OUTSIDE * sizes[1] / sizes[0] if sizes[0] else 0.0
    odds = [block.weight + (outside if block.weight == 0 else 0.0) + sum(w * x for w, x in zip(weights, text_signs(block))) for block in blocks]
    return [round(x, 1) or 0.1 for x in odds]  # tiny costs would make the flow long


class Network:
    """Maximum flow by shortest augmenting paths in layers."""

    def __init__(self, size: int):
        self.source, self.sink = size, size + 1
        self.edges: list[list[int]] = [[] for _ in range(size + 2)]
        self.to: list[int] = []
        self.room: list[float] = []

    def tie(self, a: int, b: int, forward: float, back: float = 0.0) -> None:
        self.edges[a].append(len(self.to))
        self.edges[b].append(len(self.to) + 1)
        self.to += (b, a)
        self.room += (forward, back)

    def layers(self) -> list[int]:
        """Steps from the source along edges with room left; -1 where none leads."""
        depth = [-1] * len(self.edges)
        depth[self.source], queue = 0, deque([self.source])
        while queue:
            node = queue.popleft()
            for e in self.edges[node]:
                if self.room[e] > 1e-9 and depth[self.to[e]] < 0:
                    depth[self.to[e]] = depth[node] + 1
                    queue.append(self.to[e])
        return depth

    def source_side(self) -> list[bool]:
        """Saturate the network; the nodes still reached from the source are on its side of a minimum cut."""
        while (depth := self.layers())[self.sink] >= 0:
            tried, path = [0] * len(self.edges), []
            node = self.source
            while True:
                if node == self.sink:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    node, path = self.source, []
                edges = self.edges[node]
                while tried[node] < len(edges):
                    e = edges[tried[node]]
                    if self.room[e] > 1e-9 and depth[self.to[e]] == depth[node] + 1:
                        break
                    tried[node] += 1
                if tried[node] < len(edges):
                    path.append(e)
                    node = self.to[e]
                elif path:
                    node = self.to[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break
        return [d >= 0 for d in self.layers()[:-2]]


def label_blocks(costs: list[float], paths: list[tuple[int, ...]]) -> list[bool]:
    """True for content: the labels of least total cost."""
    network, last = Network(len(costs)), {}
    for i, cost in enumerate(costs):
        if cost > 0:
            network.tie(network.source, i, cost)
        elif cost < 0:
            network.tie(i, network.sink, -cost)
        parent = paths[i][:-1]
        # The block before, and the last one under the same parent if others stand between.
        for j in {i - 1, last.get(parent, i - 1)} - {-1}:
            shared = sum(1 for a, b in zip(paths[i], paths[j]) if a == b)
            near = TIE * 2.0 ** (1 - max(2, len(paths[i]) + len(paths[j]) - 2 * shared) / 2)
            network.tie(i, j, near, near)
        last[parent] = i
    return network.source_side()


def main_text(page: str | None, weights: Sequence[float] = START) -> str:
    """The text of a page's content blocks, white space single, joined by spaces.

    Where nothing looks like content, as on a page of a few short lines, all
    text counts that neither stands in a named part of another kind nor is
    mostly links.
    """
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    content = label_blocks(block_costs(blocks, weights), [block.path for block in blocks])
    if not any(content):
        content = [block.weight > FORM and 2 * block.linked < len(block.text) for block in blocks]
    return " ".join(block.text for block, keep in zip(blocks, content) if keep)


def fit_weights(signs: np.ndarray, is_content: np.ndarray) -> tuple[float, ...]:
    """Logistic regression, both kinds of blocks counting alike, held to ``START`` by ``PULL``."""
    start = np.array(START)
    if is_content.all() or not is_content.any():
        return START
    share, weights = np.where(is_content, 0.5 / is_content.sum(), 0.5 / (~is_content).sum()), start.copy()
    for _ in range(20):
        p = 1 / (1 + np.exp(-signs @ weights))
        slope = signs.T @ (share * (p - is_content)) + PULL * (weights - start)
        bend = (signs.T * (share * p * (1 - p))) @ signs + PULL * np.eye(len(start))
        weights -= np.linalg.solve(bend, slope)
    return tuple(weights.tolist())


def learn_weights(pages: DataFrame, html_col: str = "html") -> tuple[float, ...]:
    """Weights of ``SIGNS`` from the blocks of about ``FIT_PAGES`` pages whose
    markup names them as an article's or as boilerplate; ``START`` if there
    are none of either kind."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page in batch.column(0):
                blocks = [block for block in page_blocks(page.as_py() or "") if block.weight >= ARTICLE or block.weight <= BOILERPLATE]
                rows += [(text_signs(block), block.weight > 0) for block in blocks[::1 + len(blocks) // FIT_BLOCKS]]
            yield pa.RecordBatch.from_arrays([pa.array([signs for signs, _ in rows], pa.list_(pa.float64())),
                                              pa.array([kind for _, kind in rows], pa.bool_())], ["signs", "is_content"])

    chosen = pages.select(html_col).sample(min(1.0, FIT_PAGES / max(1, pages.count())), seed=6).limit(2 * FIT_PAGES)
    found = chosen.mapInArrow(named, "signs array<double>, is_content boolean").toArrow()
    if not found.num_rows:
        return START
    return fit_weights(np.array(found["signs"].to_pylist()), found["is_content"].to_numpy())


def extract_text(page: str | Column, weights: Sequence[float] = START) -> Column:
    """``main_text`` of a column of HTML; null and empty pages give an empty text."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py(), weights) for page in pages], pa.string())

    extract.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(extract, "string")(page)
