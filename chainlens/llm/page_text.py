"""The main text of web pages, by a graphical model over the DOM tree.

Every element of a page either holds main text or does not.  Its tag, names and
text speak for one or the other, and so does its parent's state.  Sum-product
messages, first from the leaves up and then from the root down, give each
element's marginal probability; text of the likely elements is kept.  The
weights are learned from a small set of labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from html.parser import HTMLParser
from math import exp, log1p

from pyspark.sql import DataFrame, SparkSession

from chainlens.llm.arrow import map_columns
from chainlens.llm.labelled_pages import PAGES

#: Elements that run within a line of text and are no nodes of the tree.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content, however deeply nested, is never text of the page.
SILENT = frozenset("script style noscript template head title select button textarea svg iframe object".split())
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end an open paragraph, and those that end an open one of their kind.
NOT_IN_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Parts of class and id names that tell what an element is for.
NAMES = re.compile(r"(?<![a-z])(ad|ads|advert|banner|promo|sponsor|sidebar|menu|nav|footer|header|comment|cookie|notice|share|social|related|widget|newsletter|login|popup|content|article|main|post|entry|story)(?:s|ment|isement)?(?![a-z])")
SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """A page as a tree of block elements and its text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.keep = [-1], ["page"], [""], [None]
        self.open: list[tuple[str, int]] = [("page", 0)]  # open elements and their nodes
        self.texts: list[tuple[int, int, str]] = []  # node, block, text
        self.linked, self.silent = [0], [False]
        self.opened: Counter[str] = Counter()
        self.block = 0
        self.feed(html)
        self.close()

    def _end(self, tags: frozenset | set, within: frozenset | set = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless ``within`` is met first."""
        if not any(self.opened[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self.opened.subtract(tag for tag, _ in self.open[at:])
                del self.open[at:]
                self.block += 1
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag, attributes):
        if tag == "br":
            self.handle_data("\n")
        if tag in VOID:
            return
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end({"head"})
        node = self.open[-1][1]
        if tag not in INLINE:
            if tag in NOT_IN_PARAGRAPH:
                self._end({"p"}, {"td", "th", "li", "div", "article", "section"})
            if tag in SIBLINGS:
                self._end(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
            named = dict(attributes)
            self.parents.append(self.open[-1][1])
            self.tags.append(tag)
            self.names.append(f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower())
            self.keep.append("keep" in named)
            self.linked.append(0)
            self.silent.append(tag in SILENT or self.silent[node])
            node = len(self.tags) - 1
            self.block += 1
        self.open.append((tag, node))
        self.opened[tag] += 1

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in INLINE:
            if self.open[-1][0] == tag:
                self.open.pop()
                self.opened[tag] -= 1
        else:
            self._end({tag})

    def handle_data(self, data):
        tag, node = self.open[-1]
        if not self.silent[node]:
            self.texts.append((node, self.block, data))
            if tag == "a":
                self.linked[node] += len(data)

    def features(self) -> list[list[str]]:
        """What speaks for each node's state."""
        lengths = [0] * len(self.tags)
        for node, _, text in self.texts:
            lengths[node] += len(text.strip())
        out = []
        for tag, names, length, linked in zip(self.tags, self.names, lengths, self.linked):
            found = ["any", f"tag {tag}", "long" if length > 40 else "short" if length else "empty"]
            if names.strip():
                found += {f"name {n}" for n in NAMES.findall(names)}
            if 2 * linked > length:
                found.append("links")
            out.append(found)
        return out


def _or(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return (a + log1p(exp(b - a))) if a > b else (b + log1p(exp(a - b)))


class TreeModel:
    """Weights of features, and potentials of a parent's and a child's state."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.pair = [[0.0, 0.0], [0.0, 0.0]]

    def marginals(self, parents: list[int], features: list[list[str]]) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of each node, and the part of it from below and from above."""
        (a, b), (c, d) = self.pair
        get = self.weights.get
        below = [sum(get(f, 0.0) for f in found) for found in features]
        up = [0.0] * len(parents)
        for i in range(len(parents) - 1, 0, -1):  # children come after their parents
            up[i] = _or(c, d + below[i]) - _or(a, b + below[i])
            below[parents[i]] += up[i]
        odds, above = below[:], [0.0] * len(parents)
        for i in range(1, len(parents)):
            above[i] = odds[parents[i]] - up[i]
            odds[i] += _or(b, d + above[i]) - _or(a, c + above[i])
        return odds, below, above

    def fit(self, pages: list[tuple[list[int], list[list[str]], list[int]]], steps: int = 1000, rate: float = 1.0, decay: float = 0.0005) -> None:
        """Climb the likelihood of whole labelled trees."""
        for _ in range(steps):
            change: dict[str, float] = {}
            pairs = [[0.0, 0.0], [0.0, 0.0]]
            for parents, features, states in pages:
                odds, below, above = self.marginals(parents, features)
                for i, state in enumerate(states):
                    miss = state - 1 / (1 + exp(-odds[i]))
                    for f in features[i]:
                        change[f] = change.get(f, 0.0) + miss
                    if i:
                        joint = [[exp(self.pair[p][s] + s * below[i] + p * above[i] - max(0, below[i]) - max(0, above[i])) for s in (0, 1)] for p in (0, 1)]
                        total = sum(map(sum, joint))
                        for p in (0, 1):
                            for s in (0, 1):
                                pairs[p][s] += (states[parents[i]] == p and state == s) - joint[p][s] / total
            for f, g in change.items():
                self.weights[f] = self.weights.get(f, 0.0) * (1 - decay) + rate * g / len(pages)
            self.pair = [[v * (1 - decay) + rate * g / len(pages) for v, g in zip(*rows)] for rows in zip(self.pair, pairs)]


@cache
def trained_model() -> TreeModel:
    """The model of the labelled pages; each process trains it once, alike."""
    labelled = []
    for html in PAGES:
        page = Page(html)
        page.keep[0] = "html" not in page.tags  # a piece of a page, or plain text
        labelled.append((page.parents, page.features(), [int(k) for k in page.keep]))
    model = TreeModel()
    model.fit(labelled)
    return model


def main_text(html: str | None, model: TreeModel) -> str:
    """The main text: blocks in page order, one a line, white space made single."""
    page = Page(html or "")
    odds = model.marginals(page.parents, page.features())[0]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if odds[node] > 0:
            blocks.setdefault(block, []).append(text)
    lines = (SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", url_column: str = "url") -> DataFrame:
    """The id, URL and main ``text`` of every page, with its code points ``n_chars``.

    Null and empty pages, and pages without main text, give an empty text.
    Repeated rows give a row each; other columns are ignored.
    """

    def extract(ids, urls, htmls):
        texts = [main_text(h, trained_model()) for h in htmls]
        return ids, urls, texts, list(map(len, texts))

    kind = pages.schema[id_column].dataType.simpleString()
    return map_columns(pages.select(id_column, url_column, html_column), extract, f"`{id_column}` {kind}, `{url_column}` string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
