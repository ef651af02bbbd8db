"""The main text of web pages, by a tree-structured graphical model over their elements.

Every block element of a page is a node that either belongs to the main text or does not.
Its own traits speak for one or the other: what the element is, how it is named, how much prose and how many
links it holds. Parent and child influence each other as well, so that a short paragraph in
an article stays and a long one among reader comments goes. Sum-product messages, first from
the leaves up and then from the root down, give each node's exact probability. The weights are
learned from labelled pages (see page_examples) by maximum likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.llm.page_examples import MARK, labelled_pages
from plotline.llm.shared import ship_package

#: Elements that are part of a line of text. All others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose text is not shown as text of the page, or belongs to a form's controls.
SILENT = frozenset(
    "audio button canvas datalist head iframe math noembed noframes noscript object option script select style svg "
    "template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that a new one of the same group closes, up to the element that holds them.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HOLDERS = frozenset("ul ol dl table menu select".split())

#: Kinds of elements that the model tells apart.
KINDS = (
    "article main", "section", "div center", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol dl menu", "li dt dd",
    "table thead tbody tfoot tr td th caption", "nav", "header", "footer", "aside dialog", "form fieldset legend label",
    "html body", "figure figcaption", "address details summary",
)
#: Beginnings of the names that pages give their parts. The first kind is the main text.
NAMES = (
    "article content entry main post story text",
    "breadcrumb menu nav pager pagination tabs toolbar",
    "brand head logo masthead topbar",
    "copyright foot imprint legal",
    "aside rail sidebar widget",
    "comment disqus discussion feedback replies reply respond",
    "ads adv banner promo sponsor teaser",
    "alert consent cookie gdpr modal notice notification overlay popup warning",
    "form login newsletter search signup subscribe",
    "author byline meta more related share social tags trending",
)
#: Elements nested deeper than this count as children of the last one above it.
DEPTH = 512
STOPS = re.compile(r"[.,;:!?。、]")
_PART = re.compile(r"[a-z]+|[A-Z]+[a-z]*")
_KIND = {tag: i for i, kind in enumerate(KINDS) for tag in kind.split()}
#: Nodes whose messages are passed together.
CHUNK_NODES = 200_000


@cache
def _named(name: str) -> int:
    """Bits of the kinds of NAMES that a class, id or role names."""
    parts = [part.lower() for part in _PART.findall(name)]
    bits = sum(1 << i for i, kind in enumerate(NAMES) if any(part.startswith(tuple(kind.split())) for part in parts))
    return bits | ("ad" in parts) << 6


class Page(HTMLParser):
    """The block elements of a page, in page order, and its blocks of text.

    `nodes` has parent, depth, kind, names, label and own text characters, link characters, stops,
    and the number of the first node behind the element; `blocks` has the node and the text of each block.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # The body is there even if its tag is not; the html element is one with it.
        self.nodes, self.blocks = [[-1, 0, _KIND["body"], 0, 0, 0, 0, 0, 0]], []
        self.stack, self.open = [("", 0)], {"": 1}
        self.silent, self.links, self.text, self.linked = 0, 0, [], 0
        self.feed(html)
        self.close()
        self._pop(0)

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            node = self.nodes[self.stack[-1][1]]
            node[5] += len(text)
            node[6] += min(self.linked, len(text))
            node[7] += len(STOPS.findall(text))
            self.blocks.append((self.stack[-1][1], text))
        self.text, self.linked = [], 0

    def _pop(self, depth: int) -> None:
        """Close all elements from this depth on."""
        self._flush()
        while len(self.stack) > depth:
            tag, node = self.stack.pop()
            self.open[tag] -= 1
            self.silent -= tag in SILENT
            self.nodes[node][8] = len(self.nodes)

    def _close(self, tags: str, holders: frozenset = frozenset()) -> None:
        """Close the innermost element of these tags, if it is open within its holder."""
        tags = tags.split()
        if any(self.open.get(tag) for tag in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth][0] in tags:
                    return self._pop(depth)
                if self.stack[depth][0] in holders:
                    return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open.get("head") and tag not in IN_HEAD:
            self._close("head")
        if tag in INLINE:
            self.links += tag == "a"
            if tag in ("br", "img"):
                self.text.append(" ")
            return
        if tag in VOID:
            return
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], HOLDERS)
        elif tag not in SILENT:
            self._close("p", HOLDERS)
        self._flush()
        self.links = 0
        parent = self.stack[-1][1]
        names, label = 0, self.nodes[parent][4]
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names |= _named(value)
            elif name == MARK:
                label = int(value == "1")
        if tag in ("html", "body"):
            self.nodes[0][3:5] = self.nodes[0][3] | names, label
            return
        if tag not in SILENT:
            depth = self.nodes[parent][1] + 1
            if depth > DEPTH:
                parent, depth = self.nodes[parent][0], DEPTH
            self.nodes.append([parent, depth, _KIND.get(tag, len(KINDS)), names, label, 0, 0, 0, 0])
            parent = len(self.nodes) - 1
        self.stack.append((tag, parent))
        self.open[tag] = self.open.get(tag, 0) + 1
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void elements end at once; browsers ignore the slash elsewhere.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag not in INLINE:
            self._close(tag, HOLDERS if tag in SIBLINGS else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.linked += len(data.strip()) * (self.links > 0)


class Tree(NamedTuple):
    """Nodes of many pages: parents, the nodes of each depth, traits, traits of the edge to the parent, labels."""

    parent: np.ndarray
    levels: list[np.ndarray]
    traits: np.ndarray
    edges: np.ndarray
    label: np.ndarray


def build_tree(pages: list[Page]) -> Tree:
    sizes = np.array([len(page.nodes) for page in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    nodes = np.array([node for page in pages for node in page.nodes], np.int64).reshape(-1, 9)
    parent, depth, kind, names, label, own, links, stops, end = nodes.T
    own_sums = [np.append(0, np.cumsum(column)) for column in (own, links, stops)]
    place = np.arange(len(nodes))
    whole, linked, stopped = (sums[end + first] - sums[place] for sums in own_sums)
    page_text = np.maximum(whole[first], 1)
    named = names[:, None] >> np.arange(len(NAMES)) & 1
    traits = [np.ones(len(nodes)), *(kind == k for k in range(len(KINDS) + 1)), *named.T]
    traits += [np.log1p(whole) / 5, np.log1p(own) / 5, own > 0, whole == 0, linked / np.maximum(whole, 1)]
    traits += [links / np.maximum(own, 1), np.minimum(10 * stopped / np.maximum(whole, 1), 1), whole / page_text, own / page_text]
    traits += [(own_sums[0][place] - own_sums[0][first]) / page_text]
    elsewhere = named[:, 1:].any(1) | np.isin(kind, [_KIND[tag] for tag in ("nav", "header", "footer", "aside", "form")])
    inside = (named[:, 0] > 0) | (kind == _KIND["article"])
    edges = np.stack([np.ones(len(nodes)), elsewhere, inside], 1)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    return Tree(np.where(parent < 0, -1, parent + first), levels, np.stack(traits, 1).astype(np.float64), edges, label)


class PageModel:
    """Weights of the nodes' traits, and of each pair of parent's and child's states."""

    def __init__(self, traits: int, edges: int):
        self.node, self.edge = np.zeros(traits), np.zeros((edges, 2, 2))

    def marginals(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability to be main text, and those of its parent's and its own state together."""
        own = np.zeros((len(tree.traits), 2))
        own[:, 1] = tree.traits @ self.node
        pair = (tree.edges @ self.edge.reshape(-1, 4)).reshape(-1, 2, 2)
        message = np.zeros_like(own)
        for level in tree.levels[:0:-1]:  # from the leaves up
            both = own[level][:, None, :] + pair[level]
            message[level] = np.logaddexp(both[:, :, 0], both[:, :, 1])
            np.add.at(own, tree.parent[level], message[level])
        joint = np.zeros_like(pair)
        for level in tree.levels[1:]:  # from the root down
            above = own[tree.parent[level]] - message[level]
            both = above[:, :, None] + pair[level] + own[level][:, None, :]
            own[level] = np.logaddexp(both[:, 0], both[:, 1])
            joint[level] = np.exp(both - np.logaddexp(own[level, 0], own[level, 1])[:, None, None])
        return 1 / (1 + np.exp(np.clip(own[:, 0] - own[:, 1], -50, 50))), joint

    def fit(self, tree: Tree, steps: int = 250, ridge: float = 1e-4) -> PageModel:
        """Maximum likelihood with Adam: what the labels show against what the model expects."""
        y, child = tree.label, tree.parent >= 0
        seen = np.zeros((len(y), 2, 2))
        seen[np.flatnonzero(child), y[tree.parent[child]], y[child]] = 1
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.node, self.edge)]
        for step in range(1, steps + 1):
            probability, joint = self.marginals(tree)
            slopes = (
                tree.traits.T @ (y - probability) / len(y) - ridge * self.node,
                (tree.edges.T @ (seen - joint).reshape(-1, 4)).reshape(-1, 2, 2) / len(y) - ridge * self.edge,
            )
            for weights, slope, (mean, square) in zip((self.node, self.edge), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weights += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self


@cache
def example_model() -> PageModel:
    """The model that the composed example pages give; learned once in a process."""
    return fit_pages(labelled_pages())


def fit_pages(pages: list[str]) -> PageModel:
    """Learn from pages whose elements carry the attribute MARK: "1" for the main text, "0" for what
    is none. It holds for all elements within, up to the next mark."""
    tree = build_tree([Page(html) for html in pages])
    return PageModel(tree.traits.shape[1], tree.edges.shape[1]).fit(tree)


def main_texts(pages: list[Page], model: PageModel) -> list[str]:
    """Of each page the blocks that are more likely main text than not, in page order."""
    chosen = model.marginals(build_tree(pages))[0] >= 0.5
    found, first = [], 0
    for page in pages:
        found.append(" ".join(text for node, text in page.blocks if chosen[first + node]))
        first += len(page.nodes)
    return found


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """The main text of every page: the article without menus, notices, adverts, forms and comments.

    Returns per input row of `pages` (page_id, url, html) page_id, url and text. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by one space. Null and
    empty pages, and pages without main text, give an empty text. Markup that is broken
    off or closed wrongly is read as browsers do in the common cases. Repeated rows each give a row. Without a
    `model` one is learned from the labelled pages of page_examples.
    """
    ship_package(pages.sparkSession)
    model = model or example_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting, held = [], [], 0
            for html in batch.column("html"):
                waiting.append(Page(html.as_py() or ""))
                held += len(waiting[-1].nodes)
                if held >= CHUNK_NODES:
                    found += main_texts(waiting, model)
                    waiting, held = [], 0
            if waiting:
                found += main_texts(waiting, model)
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    return pages.select("page_id", "url", F.col("html")).mapInArrow(run, "page_id bigint, url string, text string")
