"""Main text of web pages by a tree-structured graphical model of the DOM.

Every element is content or boilerplate.  What an element looks like (its tag,
the words of its class and id, its share of link text, its length) speaks for
one of the two, and a parent's state for that of its children.  Messages passed
up the tree and down again give each element's exact probability of being
content.  The potentials are learned from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import bounded_sample

# What follows a tag's name, up to its ">".  No part is ever tried twice, and an unquoted "<" ends the
# attempt, so pages full of unfinished tags take no longer than others.
_REST = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b{_REST}(?:(?<=/)>|>.*?(?:</(?P=raw)\s*+>|\Z))"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<more>{_REST})>|<[!?/][^<>]*+>",
    re.I | re.S,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")
# Elements that stay within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag on the left ends an open element on the right.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Element and class names of page parts that are never the article, known beforehand.
BOILERPLATE = (
    "nav menu header footer aside sidebar ad ads advert advertisement banner promo sponsored notice cookie consent popup modal form newsletter "
    "subscribe signup login search comment comments reply disqus share social related recommended breadcrumb breadcrumbs pagination pager copyright "
    "button select widget toolbar skip"
).split()
PARTS = frozenset(BOILERPLATE)
CONTENT = "article main content post entry story body text".split()
MARKS = ("article", "main")
# Articles and menus are both made of these, so the tag alone says nothing.
NEUTRAL = frozenset("div section ul ol li dl dt dd table tbody tr td th".split())
SHELL = ("html", "head", "body")


@dataclass
class Node:
    tag: str
    parent: int
    names: list[str]
    own: int = 0  # characters of text directly inside
    linked: int = 0  # and those inside links


@dataclass
class Page:
    nodes: list[Node]
    texts: list[tuple[int, int, str]]  # block, element, text


def parse(source: str | None) -> Page:
    """The block elements of a page and its pieces of text, in page order.

    An inline element that is named like a page part, such as an advert within
    a sentence, is an element of its own but starts no block.
    """
    source = source or ""
    page = Page([Node("html", -1, [])], [])
    stack, block, links, last = [0], 0, 0, 0
    opened = Counter()  # how many elements of each tag are on the stack
    inner = 0  # elements inside the open inline element that have its tag

    def text(piece: str) -> None:
        if piece:
            plain = html.unescape(piece)
            size = len(plain.strip())
            page.nodes[stack[-1]].own += size
            page.nodes[stack[-1]].linked += size if links else 0
            page.texts.append((block, stack[-1], plain))

    def top(under: int = 1) -> str:
        return page.nodes[stack[-under]].tag

    def enter(name: str, names: list[str]) -> None:
        page.nodes.append(Node(name, stack[-1], names))
        stack.append(len(page.nodes) - 1)
        opened[name] += 1

    def leave() -> None:
        opened[top()] -= 1
        stack.pop()

    for m in _TAG.finditer(source):
        text(source[last : m.start()])
        last = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        names = [w.lower() for g in _NAMED.findall(m["more"]) for w in _WORD.findall("".join(g))] if m["more"] else []
        if name in INLINE:
            if name == "a":
                links = 0 if m["end"] else 1
            elif name == "br":
                page.texts.append((block, stack[-1], " "))
            if top() in INLINE:
                if name == top() and m["end"] and not inner:
                    leave()
                elif name == top():
                    inner += -1 if m["end"] else 1
            elif name not in VOID and not m["end"] and not PARTS.isdisjoint(names):
                enter(name, names)
                inner = 0
            continue
        block += 1
        links = 0
        if m["end"]:
            if opened[name]:
                while top() != name:
                    leave()
                leave()
            continue
        ends = CLOSED_BY.get(name) or ("p",)
        while len(stack) > 1 and (top() in ends or (top() in INLINE and top(2) in ends)):
            leave()
        enter(name, names)
        if name in VOID or m["more"].endswith("/"):
            leave()
    # An open "<" without an end is no tag but text.
    text(source[last:])
    return page


def evidence(page: Page) -> list[list[str]]:
    """The features of every element."""
    n = len(page.nodes)
    size, linked = [x.own for x in page.nodes], [x.linked for x in page.nodes]
    for i in range(n - 1, 0, -1):
        size[page.nodes[i].parent] += size[i]
        linked[page.nodes[i].parent] += linked[i]
    return [
        [*([] if x.tag in NEUTRAL else [f"tag {x.tag}"]), *{f"name {w}" for w in x.names}, f"links {4 * linked[i] // max(size[i], 1)}", f"size {min(size[i].bit_length() // 2, 6)}"]
        for i, x in enumerate(page.nodes)
    ]


@dataclass
class TreeModel:
    """Potentials: of each feature for content against boilerplate, and between parent and child."""

    feature: dict[str, float]
    #: [parent is the page's shell, parent's state, child's state], content being 1
    edge: np.ndarray

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content, by the sum-product algorithm."""
        nodes, get, edge = page.nodes, self.feature.get, self.edge.tolist()
        own = [min(max(sum(get(f, 0.0) for f in found), -30.0), 30.0) for found in evidence(page)]
        odds = np.exp(own).tolist()  # of content, with what the children report
        up = [1.0] * len(nodes)
        between = [edge[nodes[x.parent].tag in SHELL] for x in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            (bb, bc), (cb, cc) = between[i]
            up[i] = (cb + cc * odds[i]) / (bb + bc * odds[i])
            parent = nodes[i].parent
            odds[parent] = min(max(odds[parent] * up[i], 1e-100), 1e100)
        for i in range(1, len(nodes)):
            (bb, bc), (cb, cc) = between[i]
            above = odds[nodes[i].parent] / up[i]  # the parent's belief without this child
            odds[i] = min(max(odds[i] * (bc + cc * above) / (bb + cb * above), 1e-100), 1e100)
        return [x / (1 + x) for x in odds]


def labels_of(page: Page) -> list[bool] | None:
    """Labels of a page that marks its article itself, else None.

    An element around the article counts as content too, unless it is the
    page's shell; what it holds besides is judged by itself.
    """
    if not any(x.tag in MARKS for x in page.nodes):
        return None
    out: list[bool] = []
    for x in page.nodes:
        marked = x.tag in MARKS or (x.parent >= 0 and out[x.parent])
        out.append(marked and x.tag not in PARTS and PARTS.isdisjoint(x.names))
    for i in range(len(out) - 1, 0, -1):
        parent = page.nodes[i].parent
        out[parent] = out[parent] or (out[i] and page.nodes[parent].tag not in SHELL)
    return out


def fit(pages: Iterable[str | None], most: float = 4.0, known: float = 8.0) -> TreeModel:
    """Learn the potentials from labelled pages.

    Each page also counts with its telling tags hidden, so that the model learns
    how content looks on pages that do not mark it.  A learned feature weighs
    ``most`` at most, and the listed names weigh ``known``.
    """
    seen, edges, states = (Counter(), Counter()), np.ones((2, 2, 2)), np.ones(2)
    for source in pages:
        page = parse(source)
        labels = labels_of(page)
        if labels is None:
            continue
        for hidden in (False, True):
            for x, label, found in zip(page.nodes, labels, evidence(page)):
                seen[label].update(f for f in found if not (hidden and f.removeprefix("tag ") in MARKS))
                states[int(label)] += 1
                if x.parent >= 0:
                    edges[int(page.nodes[x.parent].tag in SHELL), int(labels[x.parent]), int(label)] += 1
    rates = [{f: (seen[k][f] + 0.5) / states[k] for f in seen[0] | seen[1]} for k in (0, 1)]
    feature = {f: float(np.clip(np.log(rates[1][f] / rates[0][f]), -most, most)) for f in rates[0]}
    feature |= {f"{kind} {name}": -known for name in BOILERPLATE for kind in ("tag", "name")}
    feature |= {f"name {name}": most for name in CONTENT} | {f"tag {name}": known for name in MARKS} | {f"tag {name}": -known for name in SHELL}
    edge = edges / edges.sum(2, keepdims=True)
    # However rare in the sample, an article may hold a part that is none, and a shell an article.
    edge = np.maximum(edge, [[[0, 0.005], [0.05, 0]], [[0, 0.1], [0.05, 0]]])
    return TreeModel(feature, edge / edge.sum(2, keepdims=True))


def main_text(model: TreeModel, source: str | None) -> str:
    """The content blocks of one page, joined by line feeds."""
    page = parse(source)
    marginal = model.marginals(page)
    blocks: dict[int, list[str]] = {}
    for block, node, piece in page.texts:
        if marginal[node] > 0.5:
            blocks.setdefault(block, []).append(piece)
    lines = (" ".join("".join(pieces).split()) for pieces in blocks.values())
    return "\n".join(line for line in lines if line)


def train(pages: DataFrame, sample_rows: int = 400) -> TreeModel:
    """Learn from about ``sample_rows`` pages that mark their article themselves."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("page_id", "html")
    return fit(row.html for row in bounded_sample(marked, F.col("page_id"), sample_rows).orderBy("page_id").toLocalIterator())


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    Other columns but ``html`` are ignored.  A null or empty page, and one without
    content, has an empty text.
    """

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(model, s) for s in sources], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text"))
