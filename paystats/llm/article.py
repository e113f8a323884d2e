"""The main text of web pages, labelled by a minimum cut.

A page becomes a row of text blocks. For each block, weights for its tags, class names, links and
length give a cost of calling it boilerplate and one of calling it content. Neighbouring blocks, and
blocks that follow each other in one container, pay for having different labels. The cheapest
labelling is a minimum cut of that graph: blocks on the source's side are content.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paystats.llm.tables import prepare_workers, read_table

# What speaks for content (above 0) or boilerplate, for a block inside such an element.
TAG_WEIGHTS = {"article": 14, "main": 8, "nav": -40, "footer": -30, "aside": -40, "form": -40, "header": -10, "menu": -40,
               "button": -40, "select": -40, "dialog": -40, "address": -6}
# The same for words in an element's class, id and role.
NAME_WEIGHTS = {
    **dict.fromkeys("nav navbar navigation menu breadcrumb breadcrumbs sidebar ad ads advert adverts advertisement sponsored promo banner "
                    "cookie cookies consent notice alert popup modal newsletter subscribe comment comments reply respond disqus share social "
                    "related footer masthead toolbar pagination pager login search widget copyright".split(), -40),
    **dict.fromkeys("article content post story entry main body text".split(), 6),
}
BLOCK_WEIGHT = -2
SENTENCE_WEIGHT, LONG_WEIGHT, LINK_WEIGHT = 3, 4, -12
LONG_CHARS = 80
# What two neighbouring blocks pay for different labels, in all and if they share a container.
NEXT_COST, CONTAINER_COST = 1, 3

_DROPPED = ("script", "style", "noscript", "template", "iframe", "svg", "title", "textarea")
# The end of a head, or the first sign that it has none
_HEAD_END = re.compile(r"(?P<end></head\s*>)|<(?:head|body|main|article|section|header|nav|div|p|h[1-6]|ul|ol|table|form|a|span)\b", re.I)
# Elements that never surround a page's article
_ASIDE = frozenset("nav footer aside menu button select dialog".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                    "sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose start closes an open element of the same kind
_CLOSES_SELF = frozenset("p li dt dd tr td th option".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>" + "|".join(_DROPPED) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)


def _element_weight(tag: str, attributes: str) -> int:
    weight = TAG_WEIGHTS.get(tag, 0)
    if attributes:
        names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))).lower()
        weight += sum(NAME_WEIGHTS.get(name, 0) for name in set(re.split(r"[^a-z]+", names)))
        if _HIDDEN.search(attributes):
            weight -= 40
    return weight


def _without_wrappers(tags: list[str], parents: list[int], weights: list[int], lengths: list[int]) -> list[int]:
    """The weight of all that surrounds each element's text; what wraps the page's article counts as no boilerplate.

    Elements are numbered from 1 in page order, and ``lengths`` counts the text right inside each. The
    article is the longest <article>, else <main>, else <h1>. Its wrappers keep their weights if more
    text elsewhere is free of boilerplate marks.
    """
    def totals() -> list[int]:
        out = [0] * len(tags)
        for i in range(1, len(tags)):
            out[i] = out[parents[i]] + weights[i]
        return out

    found = totals()
    if min(found) >= 0:
        return found
    inside, free, aside = list(lengths), [n * (w >= 0) for n, w in zip(lengths, found)], [False] * len(tags)
    for i in range(len(tags) - 1, 0, -1):
        inside[parents[i]] += inside[i]
        free[parents[i]] += free[i]
    for i in range(1, len(tags)):
        aside[i] = aside[parents[i]] or tags[i] in _ASIDE
    for kind in ("article", "main", "h1"):
        known = [i for i, tag in enumerate(tags) if tag == kind and weights[i] >= 0 and inside[i] and not aside[i]]
        if known:
            at = max(known, key=inside.__getitem__)
            if inside[at] > free[0] - free[at]:
                while at := parents[at]:
                    weights[at] = max(0, weights[at])
                return totals()
            break
    return found


class Block:
    """A run of text between block elements."""

    __slots__ = ("text", "weight", "container", "links")

    def __init__(self, text: str, weight: int, container: int, links: float):
        self.text, self.weight, self.container, self.links = text, weight, container, links


def page_blocks(html: str) -> list[Block]:
    """The page's blocks in page order, with character references decoded and white space folded."""
    blocks: list[Block] = []
    # Open elements as (tag, number of the element), and all elements by number
    stack, at = [("", 0)], 0
    tags, parents, weights, lengths = [""], [0], [0], [0]
    pieces: list[str] = []
    linked, in_link = 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            inner = next(e for e in reversed(stack) if e[0] not in _CLOSES_SELF and e[0] not in _INLINE)
            # The weight is filled in when all elements are known
            blocks.append(Block(text, stack[-1][1], inner[1], min(1.0, linked / len(text))))
            lengths[stack[-1][1]] += len(text)
        pieces.clear()
        linked = 0

    def text_to(end: int) -> None:
        nonlocal linked
        if end > at:
            pieces.append(html[at:end])
            linked += (end - at) * bool(in_link)

    # Without another ">" no tag can end, and looking for one would read the rest again for every "<"
    last_end = html.rfind(">")
    while at <= last_end and (m := _TOKEN.search(html, at)):
        text_to(m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "head" and not m["end"]:
            ends = _HEAD_END.search(html, at)
            if ends and ends["end"]:
                at = ends.end()
                continue
        if tag == "br":
            pieces.append(" ")
        if tag == "a":
            in_link = 0 if m["end"] else 1
        if tag not in _INLINE:
            close()
        if m["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in _INLINE and stack[i][0] not in _INLINE:
                    break  # a stray end of an inline element closes no block
        elif tag not in _VOID:
            if tag not in _INLINE:
                while len(stack) > 1 and (stack[-1][0] in _INLINE or tag in _CLOSES_SELF and stack[-1][0] == tag or stack[-1][0] == "p"):
                    stack.pop()
                in_link = 0
            weight = _element_weight(tag, m["attributes"])
            tags.append(tag)
            parents.append(stack[-1][1])
            weights.append(max(0, weight) if tag in ("html", "body") else weight)
            lengths.append(0)
            stack.append((tag, len(tags) - 1))
    comment = html.find("<!--", at)
    text_to(len(html) if comment < 0 else comment)
    close()
    around = _without_wrappers(tags, parents, weights, lengths)
    for block in blocks:
        block.weight = around[block.weight]
    return blocks


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes are on the source's side of a minimum cut.

    A node with score s > 0 is tied to the source with capacity s, one with s < 0 to the sink with
    -s. Edges (a, b, capacity) count in both directions. Flow is sent along shortest paths. Nodes that
    can't reach the sink never will again, so each is searched in vain once.
    """
    room: list[dict[int, int]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    spare, closed = list(scores), [False] * len(scores)
    sources = deque(i for i, s in enumerate(scores) if s > 0)
    while sources:
        start = sources[0]
        if closed[start]:
            sources.popleft()
            continue
        came, queue, end = {start: start}, deque([start]), None
        while queue and end is None:
            node = queue.popleft()
            for other, capacity in room[node].items():
                if capacity > 0 and other not in came and not closed[other]:
                    came[other] = node
                    if spare[other] < 0:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            for node in came:
                closed[node] = True
            continue
        path = [end]
        while path[-1] != start:
            path.append(came[path[-1]])
        flow = min(spare[start], -spare[end], *(room[b][a] for a, b in zip(path, path[1:])))
        for a, b in zip(path, path[1:]):
            room[b][a] -= flow
            room[a][b] += flow
        spare[start] -= flow
        spare[end] += flow
        if not spare[start]:
            sources.popleft()
    content = [s > 0 for s in spare]
    queue = deque(i for i, c in enumerate(content) if c)
    while queue:
        for other, capacity in room[queue.popleft()].items():
            if capacity > 0 and not content[other]:
                content[other] = True
                queue.append(other)
    return content


def main_text(html: str | None) -> str:
    """The blocks labelled as content, one per line; empty if there are none or no page."""
    blocks = page_blocks(html or "")
    scores, edges, last = [], [], {}
    for i, block in enumerate(blocks):
        sentence = block.text[-1] in ".!?:;\"»”"
        scores.append(BLOCK_WEIGHT + block.weight + SENTENCE_WEIGHT * sentence + LONG_WEIGHT * (len(block.text) >= LONG_CHARS)
                      + round(LINK_WEIGHT * block.links))
        if i:
            edges.append((i - 1, i, NEXT_COST))
        if block.container in last:
            edges.append((last[block.container], i, CONTAINER_COST))
        last[block.container] = i
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(scores, edges)) if content)


def _texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(html) for html in pages], dtype=object)


def extracted_text(spark: SparkSession, html: str = "html") -> Column:
    """The main text of a column of pages; an empty text for a null or empty page."""
    prepare_workers(spark)
    return F.pandas_udf(_texts, "string")(F.col(html))


def article_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extracted_text(spark).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
