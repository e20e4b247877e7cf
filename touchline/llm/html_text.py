"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A classifier, trained here, gives each block a cost for being called content and
one for being called boilerplate; these become capacities to the two terminals of a graph. Neighbouring blocks and
blocks of one container are joined by smoothness edges. The minimum cut, found by maximum flow, labels all blocks at
once, so a short paragraph follows its surroundings.

The classifier learns from pages that mark their parts with elements such as `article` and `nav`. Half of the
training blocks hide that mark, so that text and link features count on pages without it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

TRAINING_PAGES = 400
NEIGHBOUR, CONTAINER = 0.8, 0.4

# A tag that never closes reaches to the end of the page, and a quote without a partner is a plain character. So every
# `<` before a letter starts a tag, and no part of a page is searched again and again.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"']++|\"(?![^\"]*+\")|'(?![^']*+'))*+)(?:>|\Z)",
    re.S,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose text is never shown as text of the page.
HIDDEN = {"script", "style", "template", "noscript", "title", "textarea", "select", "svg", "iframe", "object", "button"}
# Hidden elements whose inside is plain text up to their closing tag, so that `<` does not start a tag there.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe"}
SCRIPT_MARK = re.compile(r"<!--(?!-*>)|-->|<(/?)script(?=[\s/>])", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CONTENT_TAGS = {"article", "main"}
CONTENT_TAG = re.compile(r"<(?:article|main)[\s/>]", re.I)
SIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in class, id or role that mark a part of a page.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|footer|header|masthead"
    r"|comments?|replies|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|sharing|social"
    r"|related|recommended|widget|pagination|pager|search|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
# Names that say how a page or wrapper looks, such as `has-sidebar`; they mark no part.
LOOKS = re.compile(r"(?<!\S)(?:(?:has|no|with|without|is|hide|show)-\S*|\S*-(?:enabled|disabled|fixed|sticky|layout))(?!\S)", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body)(?:$|[\s_-])", re.I)


@dataclass
class Block:
    """A run of text without a block-level tag inside. mark: 1 in marked content, -1 in a marked side part, else 0."""

    text: str
    links: int
    mark: int
    container: int


def _mark(tag: str, attributes: str, inside: int, ahead: bool) -> int:
    """The mark of an element: 1 for content, -1 for a side part by its names, -2 by its tag, else that around it.

    Side parts hold no content, but names can mislead: the first article or main element of a page is content unless
    its own names or an element such as `nav` around it say otherwise. While it lies `ahead`, names mark no content.
    """
    if inside == -2 or tag in SIDE_TAGS or tag == "header" and inside == 0:
        return -2
    names = LOOKS.sub(" ", " ".join("".join(found) for found in NAMES.findall(attributes))) if attributes else ""
    side = bool(names and SIDE_NAMES.search(names))
    if tag in CONTENT_TAGS and (inside >= 0 or ahead and not side):
        return 1
    if inside < 0 or side and tag not in ("html", "body"):
        return -1
    return 1 if inside or not ahead and names and CONTENT_NAMES.search(names) and tag != "body" else 0


def _raw_end(page: str, tag: str, start: int) -> int:
    """Where the closing tag of a raw element begins; the end of the page if there is none.

    A script may hold a whole script element inside `<!--` and `-->`, whose closing tag does not count.
    """
    if tag != "script":
        found = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, start)
        return found.start() if found else len(page)
    comment = nested = False
    for found in SCRIPT_MARK.finditer(page, start):
        if found[1] is None:
            comment, nested = found[0] == "<!--", nested and found[0] == "<!--"
        elif not found[1]:
            nested = comment
        elif nested:
            nested = False
        else:
            return found.start()
    return len(page)


def _tags(page: str) -> Iterator[re.Match[str]]:
    """The tags, comments and declarations of a page in order, without what only looks like one in a raw element."""
    place, drawing = 0, False
    while found := TAG.search(page, place):
        yield found
        place, tag = found.end(), (found[2] or "").lower()
        opens = tag and not found[1] and not found[3].endswith("/")
        if tag == "svg":
            drawing = bool(opens)
        elif opens and tag in RAW and not drawing:
            place = _raw_end(page, tag, place)


def split_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    stack = [("", 0, 0)]
    parts: list[str] = []
    links = count = place = 0

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(links, len(text)), max(stack[-1][1], -1), stack[-1][2]))
        parts.clear()
        links = 0

    hidden, ahead = "", bool(CONTENT_TAG.search(page))
    for found in _tags(page):
        tag = (found[2] or "").lower()
        if hidden and not (found[1] and tag == hidden):
            if hidden not in ("script", "style"):
                place = found.end()
            continue
        if not hidden:
            parts.append(page[place : found.start()])
            if any(name == "a" for name, _, _ in stack[-3:]):
                links += found.start() - place
        place, hidden = found.end(), ""
        if not tag:
            continue
        if tag not in INLINE and tag not in HIDDEN:
            close()
        elif tag == "br":
            parts.append(" ")
        if found[1]:
            names = [name for name, _, _ in stack]
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
        elif tag in HIDDEN:
            hidden = "" if found[3].endswith("/") else tag
        elif tag not in EMPTY:
            if tag not in INLINE:
                opened = [name for name, _, _ in stack]
                if "p" in opened:
                    del stack[opened.index("p") :]
                if tag == stack[-1][0] == "li":
                    stack.pop()
            count += tag not in INLINE and tag not in ("p", "li")
            container = count if tag not in INLINE and tag not in ("p", "li") else stack[-1][2]
            mark = _mark(tag, found[3], stack[-1][1], ahead)
            ahead = ahead and not (tag in CONTENT_TAGS and mark == 1)
            stack.append((tag, mark, container))
    if not hidden:
        parts.append(page[place:])
    close()
    return blocks


def features(block: Block) -> list[float]:
    """What the classifier sees of a block: its mark, length, links, sentence marks and a constant."""
    ends = sum(block.text.count(mark) for mark in ".!?") / (1 + len(block.text) / 80)
    return [float(block.mark == 1), float(block.mark == -1), min(1.0, len(block.text) / 400), block.links / len(block.text), min(2.0, ends), 1.0]


def marked_features(page: str) -> list[list[float]]:
    """The features of the marked blocks of a page, rounded, so that many blocks share theirs."""
    return [[round(value, 2) for value in features(block)] for block in split_blocks(page) if block.mark]


def train_classifier(pages: list[str]) -> np.ndarray:
    """Fit the classifier to the marked blocks of some pages."""
    rows = [row for page in pages for row in marked_features(page)]
    return fit_classifier(np.array(rows or np.empty((0, 6))), np.ones(len(rows)))


def fit_classifier(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression on features of marked blocks, each row counted so often; positive scores mean content.

    Two further examples, a content mark and a side mark alone, define the classifier where no page is marked.
    """
    hidden = rows.copy()
    hidden[:, :2] = 0
    x = np.concatenate([rows, hidden, [[1, 0, 0, 0, 0, 1], [0, 1, 0, 0, 0, 1]]])
    y = np.concatenate([rows[:, 0], rows[:, 0], [1, 0]])
    number = np.concatenate([counts, counts, [1, 1]])
    share = number * np.where(y == 1, 0.5 / (number @ y), 0.5 / (number @ (1 - y)))
    weights = np.zeros(6)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (share * chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(6)
        weights -= np.linalg.solve(curve, x.T @ (share * (chance - y)) + 1e-3 * weights)
    return weights


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that minimise the sum of |score| of blocks labelled against it and the weights of cut edges.

    A positive score is capacity from the source, a negative one to the sink. Flow is sent along shortest paths; the
    blocks that the source still reaches are content.
    """
    source, sink = len(scores), len(scores) + 1
    heads: list[int] = []
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(len(scores) + 2)]

    def connect(start: int, end: int, there: float, back: float) -> None:
        for node, other, capacity in ((start, end, there), (end, start, back)):
            leaving[node].append(len(heads))
            heads.append(other)
            room.append(capacity)

    for block, score in enumerate(scores):
        connect(*((source, block) if score > 0 else (block, sink)), abs(score), 0.0)
    for one, two, weight in edges:
        connect(one, two, weight, weight)
    while True:
        level = {source: 0}
        waiting = deque([source])
        while waiting:
            node = waiting.popleft()
            for edge in leaving[node]:
                if room[edge] > 1e-9 and heads[edge] not in level:
                    level[heads[edge]] = level[node] + 1
                    waiting.append(heads[edge])
        if sink not in level:
            return [block in level for block in range(len(scores))]
        following = [0] * len(leaving)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                least = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= least
                    room[edge ^ 1] += least
                path, node = [], source
            while following[node] < len(leaving[node]):
                edge = leaving[node][following[node]]
                if room[edge] > 1e-9 and level.get(heads[edge]) == level[node] + 1:
                    break
                following[node] += 1
            else:
                if not path:
                    break
                node = heads[path.pop() ^ 1]
                following[node] += 1
                continue
            path.append(edge)
            node = heads[edge]


def main_text(page: str, weights: np.ndarray) -> str:
    """The content blocks of a page, one line each."""
    blocks = split_blocks(page)
    if not blocks:
        return ""
    edges, latest = [], {}
    for number, block in enumerate(blocks):
        before = latest.get(block.container)
        if number:
            edges.append((number - 1, number, NEIGHBOUR if before == number - 1 else NEIGHBOUR / 2))
        if before is not None:
            edges.append((before, number, CONTAINER))
        latest[block.container] = number
    labels = minimum_cut((np.array([features(block) for block in blocks]) @ weights).tolist(), edges)
    return "\n".join(block.text for block, content in zip(blocks, labels) if content)


def main_text_column(weights: np.ndarray, page: str | Column) -> Column:
    """The main text of a page's HTML; empty for null or where nothing is content."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(each.as_py() or "", weights) for each in pages], pa.string())

    return extract(page)


@F.arrow_udf(ArrayType(ArrayType(DoubleType())))
def page_features(pages: pa.Array) -> pa.Array:
    return pa.array([marked_features(page.as_py() or "") for page in pages], pa.list_(pa.list_(pa.float64())))


def extract_main_text(pages: DataFrame, most: int = TRAINING_PAGES) -> DataFrame:
    """Per page: page_id, url, main text and its length in characters.

    The classifier is trained on at most `most` different pages, chosen by a hash and read whole.
    """
    hashed = pages.where("html IS NOT NULL").select("html", F.xxhash64("html").alias("order"))
    chosen = hashed.select("order").distinct().orderBy("order").limit(most)
    sample = hashed.join(F.broadcast(chosen), "order").dropDuplicates(["order"])
    blocks = sample.select(F.explode(page_features("html")).alias("row")).groupBy("row").count().orderBy("row").toArrow().to_pydict()
    weights = fit_classifier(np.array(blocks["row"] or np.empty((0, 6))), np.array(blocks["count"], float))
    found = pages.select("page_id", "url", main_text_column(weights, "html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
