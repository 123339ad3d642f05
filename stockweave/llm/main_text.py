"""Extract the article from a web page by tag-path ratios.

Every piece of text has a tag path: the elements from the root down to it. Menus, notices and
adverts have paths with many short pieces and little punctuation, articles have few paths
that hold most sentences. Per path, the length of text outside links and the punctuation are
related to the number of pieces and fused into one ratio, which is smoothed over the
neighbouring pieces in page order. The paths whose weight is near that of most of the text
are the article; lists, code, quotations and tables beside its paragraphs belong to it.
"""

from __future__ import annotations

import re
from functools import cached_property
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no running text.
SKIPPED = frozenset("button canvas head iframe noscript object option script select style svg template textarea".split())
#: Elements that seldom hold article text.
FRAME = frozenset("aside dialog footer form menu nav".split())
#: Elements that are never the article while there is text outside them.
BESIDE = frozenset("aside footer header menu nav".split())
#: Elements that can stand in a page's head; any other one begins its body.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that hold short pieces of an article.
PARTS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
#: Words in a class, id or role of reader comments, and the share of the text that an article outside them has at least.
REPLIES = frozenset("comment comments disqus replies respond".split())
LEAST_ARTICLE = 0.05
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that speak against an element.
MARKS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
                  "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar "
                  "social sponsored subscribe toolbar widget complementary contentinfo".split())
#: An open element that ends where one of these begins.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                   "nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
#: An end tag or an implied end doesn't reach beyond these.
BARRIERS = frozenset("article aside body div footer header html main nav section table td th ul ol".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The least weight of an article's path, as a share of the mean over all characters that nothing speaks against.
LEAST_WEIGHT = 0.35
#: What is left of a path's weight below an element that its tag or a mark speaks against.
DOUBTED = 0.1
PUNCTUATION = re.compile(r"[.,;:!?、。，？！]")


class Node:
    """An open element, with the elements from the root down to it."""

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, doubted: bool = False, replies: bool = False) -> None:
        self.tag, self.parent, self.skipped, self.doubted, self.replies, self.length = tag, parent, skipped, doubted, replies, 0
        self.linked: bool = tag == "a" or parent is not None and parent.linked
        self.path: tuple[Node, ...] = (*parent.path, self) if parent else (self,)
        self.name: str = f"{parent.name}/{tag}{'?' * doubted}" if parent else tag


class Block:
    """A piece of text between two block borders."""

    def __init__(self, node: Node) -> None:
        self.node, self.pieces, self.linked = node, [], 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())

    @property
    def free(self) -> int:
        """Characters outside links."""
        return max(len(self.text) - self.linked, 0)


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it; tolerates missing end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Node("", None)
        self.blocks: list[Block] = []
        self.broken = True

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.broken |= tag not in INLINE
            if tag == "br":
                self.handle_data(" ")
            return
        self.end_implied(tag)
        names = {word for name, value in attrs if name in ("class", "id", "role") for word in re.split(r"[^a-z]+", (value or "").lower())}
        header = tag == "header" and not any(n.tag in ("article", "main") for n in self.at.path)
        doubted = tag in FRAME or header or tag not in INLINE and not MARKS.isdisjoint(names)
        self.at = Node(tag, self.at, self.at.skipped or tag in SKIPPED, doubted, not REPLIES.isdisjoint(names))
        self.broken |= tag not in INLINE

    def end_implied(self, tag: str) -> None:
        node = self.at
        while node.parent is not None:
            if tag in CLOSED_BY.get(node.tag, ()) or node.tag == "head" and tag not in HEAD:
                self.at = node.parent
                return
            if node.tag in BARRIERS:
                return
            node = node.parent

    def handle_endtag(self, tag: str) -> None:
        self.broken |= tag not in INLINE
        node = self.at
        while node.parent is not None and node.tag != tag:
            if node.tag in BARRIERS and tag not in BARRIERS:
                return
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if self.at.skipped:
            return
        if self.broken or not self.blocks:
            holder = self.at
            while holder.parent is not None and holder.tag in INLINE:
                holder = holder.parent
            self.blocks.append(Block(holder))
            self.broken = False
        self.blocks[-1].pieces.append(data)
        if self.at.linked:
            self.blocks[-1].linked += len(data.strip())


def path_weights(blocks: list[Block]) -> dict[str, float]:
    """The weight of every tag path: characters outside links and punctuation marks per piece of text, fused and smoothed."""
    sums: dict[str, list[int]] = {}
    for block in blocks:
        total = sums.setdefault(block.node.name, [0, 0, 0])
        total[0] += max(block.free, 1)
        total[1] += len(PUNCTUATION.findall(block.text))
        total[2] += 1
    ratios = {name: log(length / n * (1 + marks / n)) / 2 for name, (length, marks, n) in sums.items()}
    # Of logarithms, so that a menu beside a long paragraph stays light.
    row = [ratios[block.node.name] for block in blocks]
    smooth: dict[str, float] = dict.fromkeys(sums, 0.0)
    for block, before, own, after in zip(blocks, [row[0], *row], row, [*row[1:], row[-1]]):
        smooth[block.node.name] += (before + 2 * own + after) / 4
    return {name: exp(total / sums[name][2]) for name, total in smooth.items()}


def side_matter(blocks: list[Block]) -> list[bool]:
    """Which blocks lie in an element that its tag or name speaks against.

    What holds most of the text is no side matter, whatever its name, unless it is a footer or
    the like, or reader comments with an article outside them.
    """
    total = sum(len(b.text) for b in blocks)
    for block in blocks:
        for node in block.node.path:
            node.length += len(block.text)
    outside = sum(len(b.text) for b in blocks if BESIDE.isdisjoint(n.tag for n in b.node.path if n.doubted))
    plain = sum(len(b.text) for b in blocks if not any(n.doubted for n in b.node.path))

    def aside(node: Node) -> bool:
        return node.doubted and (2 * node.length <= total or node.tag in BESIDE and outside > 0
                                 or node.replies and plain >= LEAST_ARTICLE * total)

    return [any(map(aside, b.node.path)) for b in blocks]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has none.

    A block belongs to the article if its path weighs enough, wherever it is on the page. So do
    short blocks between these, and parts such as list items and table cells in an element that
    holds some of them, unless they are mostly links or side matter. A heading belongs to what
    follows it.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    blocks = [b for b in reader.blocks if b.text]
    if not blocks:
        return ""
    ratios, beside = path_weights(blocks), side_matter(blocks)
    weights = [ratios[b.node.name] * (DOUBTED if doubted else 1) for b, doubted in zip(blocks, beside)]
    usual = [(weight, len(b.text)) for weight, b, doubted in zip(weights, blocks, beside) if not doubted or all(beside)]
    least = LEAST_WEIGHT * sum(weight * n for weight, n in usual) / sum(n for _, n in usual)
    heading = [not HEADINGS.isdisjoint(node.tag for node in b.node.path) for b in blocks]
    kept = [weight >= least and not head and (not doubted or all(beside))
            for weight, head, doubted in zip(weights, heading, beside)]
    places = [k for k, keep in enumerate(kept) if keep]
    holders = {blocks[k].node.parent for k in places}
    for k, block in enumerate(blocks):
        if not kept[k] and not heading[k] and not beside[k] and 2 * block.free > len(block.text) and places:
            part = any(node.tag in PARTS for node in block.node.path)
            kept[k] = not holders.isdisjoint(block.node.path) and (part or places[0] < k < places[-1])
    follows = False
    for k in reversed(range(len(blocks))):
        if heading[k]:
            kept[k] = follows and not beside[k]
        follows = kept[k]
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def add_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``, its code points, or replace columns of these names.

    Every row comes out once. Null and empty pages have an empty text.
    """
    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py()) for s in sources], pa.string())

    return pages.withColumn("text", extract(html)).withColumn("n_chars", F.length("text").cast("long"))
