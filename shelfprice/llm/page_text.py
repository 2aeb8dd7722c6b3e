"""Main text of web pages, found by comparing the pages of a host (wrapper induction).

Pages of one host come from one template. Each page's tree is aligned with the tree of a
reference page of its host by simple tree matching, which shows for every node of the template
how many pages have the same text there and how much of its text is links. Where a page marks
its article, all of that stays but for what its markup sets apart. Elsewhere the comparison
decides: menus and constant texts around the story go, and what varies fills a slot and stays.

Pages are compared as outlines, which hold a few numbers for each node. HTML is only read where
it lies, unless the outlines of all hosts are too large to send to every task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import islice
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.tables import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object canvas".split())
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
BLOCKS = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary "
                   "table tbody td tfoot th thead tr ul".split())
#: Elements that end an open one of the same kind, up to the nearest container.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}, "head": BLOCKS}
CONTAINERS = frozenset("article aside body div footer header main nav section table ul ol dl td th".split())
#: Words in class, id or role that mark what surrounds an article.
AROUND = frozenset("ad ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus masthead "
                   "menu nav navbar navigation newsletter popup promo promoted sidebar sponsor sponsored subscribe "
                   "toolbar".split())
#: Words that do so on containers, but may name a part of the story (class="related-work") on PROSE.
PERHAPS = frozenset("banner footer form notice related search share sharing social widget".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figure figcaption span a b i em strong".split())
_SPACE = re.compile(r"\s+")
#: A template needs so many distinct pages, and a text that this share of them has; a menu has so many links.
MIN_PAGES, SHARE, MENU_LINKS = 5, 0.9, 3


class Node:
    """An element (tag) or a text (tag is None), numbered in page order; `kind` tells what it can be aligned with."""

    __slots__ = ("tag", "words", "kind", "children", "text", "number", "size")

    def __init__(self, tag: str | None, words: frozenset = frozenset(), text: str = "", kind: int = 0):
        self.tag, self.words, self.text, self.kind = tag, words, text, kind
        self.children: list[Node] = []
        self.number = self.size = 0


class _Builder(HTMLParser):
    """Builds a tree from any markup; elements left open end with their container."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if tag in ENDS.get(self.open[at].tag, ()):
                del self.open[at:]
                break
            if self.open[at].tag in CONTAINERS:
                break
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if any(k == "hidden" for k, _ in attrs):
            named += " popup"
        words = frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
        node = Node(tag, words, kind=zlib.crc32(" ".join([tag, *sorted(words)]).encode()))
        if self.open[-1].tag not in HIDDEN:
            self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break
            if tag not in BLOCKS and self.open[at].tag in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in HIDDEN:
            self.open[-1].children.append(Node(None, text=data))


def _numbered(root: Node) -> Node:
    stack, order = [root], []
    while stack:
        node = stack.pop()
        node.number = len(order)
        order.append(node)
        stack.extend(reversed(node.children))
    for node in reversed(order):
        node.size = 1 + sum(c.size for c in node.children)
    return root


def parse(html: str) -> Node:
    """The tree of a page, whole or broken off, without what browsers never show."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return _numbered(builder.root)


def outline(root: Node) -> bytes:
    """Four numbers for each node in page order: kind, depth, hash of its text, and that text's length.

    Lengths of texts in links are negative.
    """
    rows, stack = [], [(root, 0, 1)]
    while stack:
        node, depth, sign = stack.pop()
        text = node.text.strip()
        rows.append((node.kind, depth, zlib.crc32(text.encode("utf-8", "replace")) if text else 0,
                     sign * len(text) & 0xFFFFFFFF))
        sign = -1 if node.tag == "a" else sign
        stack.extend((c, depth + 1, sign) for c in reversed(node.children))
    return np.array(rows, np.uint32).T.tobytes()


class Outline:
    """A page's outline as a tree, with the hashes and signed lengths of its texts by node number."""

    def __init__(self, packed: bytes):
        kinds, depths, self.hashes, chars = np.frombuffer(packed, np.uint32).reshape(4, -1)
        self.chars = chars.view(np.int32).astype(np.int64)
        above: list[Node] = []
        for kind, depth in zip(kinds.tolist(), depths.tolist()):
            node = Node(None, kind=kind)
            del above[depth:]
            if above:
                above[-1].children.append(node)
            above.append(node)
        self.root = _numbered(above[0])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each node and all nodes below it."""
        ends, stack = np.zeros(len(values), np.int64), [self.root]
        while stack:
            node = stack.pop()
            ends[node.number] = node.number + node.size
            stack.extend(node.children)
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[ends] - sums[:-1]


def _in_order(left: list[Node], right: list[Node]) -> Iterator[tuple[Node, Node]]:
    """The order-preserving match of nodes of the same kind that pairs the largest subtrees.

    Sums are found row by row, a row for each node on the left. Only every so many rows are kept;
    the way back computes those between again, so that long lists take little memory.
    """
    shared = {n.kind for n in left} & {n.kind for n in right}
    left, right = [n for n in left if n.kind in shared], [n for n in right if n.kind in shared]
    kinds, sizes = np.array([n.kind for n in right], np.int64), np.array([n.size for n in right], np.int32)

    def rows(above: np.ndarray, nodes: list[Node]) -> Iterator[np.ndarray]:
        for node in nodes:
            paired = np.where(kinds == node.kind, above[:-1] + np.minimum(sizes, node.size), 0)
            above = np.append(np.int32(0), np.maximum.accumulate(np.maximum(above[1:], paired)))
            yield above

    step = isqrt(len(left)) + 1
    kept = [np.zeros(len(right) + 1, np.int32)]
    kept += islice(rows(kept[0], left), step - 1, None, step)
    j = len(right)
    for first in reversed(range(0, len(left), step)):
        best = [kept[first // step], *rows(kept[first // step], left[first:first + step])]
        i = len(best) - 1
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield left[first + i], right[j]


def align(page: Node, model: Node) -> Iterator[tuple[Node, Node]]:
    """Matching nodes of two trees: an order-preserving match of children under matching parents.

    Children match if they are of the same kind; among all matches of those between equal first
    and last children, the one that pairs the largest subtrees wins. Each level is settled before
    the next, so no subtree is aligned twice.
    """
    stack = [(page, model)]
    while stack:
        a, b = stack.pop()
        yield a, b
        left, right = a.children, b.children
        start, last = 0, min(len(left), len(right))
        while start < last and left[start].kind == right[start].kind:
            stack.append((left[start], right[start]))
            start += 1
        end = 0
        while end < last - start and left[-1 - end].kind == right[-1 - end].kind:
            end += 1
            stack.append((left[-end], right[-end]))
        left, right = left[start:len(left) - end], right[start:len(right) - end]
        if left and right:
            stack.extend(_in_order(left, right))


def _apart(node: Node) -> bool:
    """Whether markup sets an element apart from the article."""
    return (node.tag in HIDDEN or node.tag in ASIDE or bool(node.words & AROUND)
            or node.tag not in PROSE and bool(node.words & PERHAPS))


def _articles(root: Node) -> list[Node]:
    """The elements that a page marks as its article, in page order."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag is None or _apart(node):
            continue
        if node.tag in ("article", "main") or node.tag not in PROSE and node.words & {"main", "article"}:
            found.append(node)
        else:
            stack.extend(reversed(node.children))
    return found


def main_text(root: Node, template: set[int] = frozenset()) -> str:
    """Blocks of content, white space made single, joined by empty lines; `template` nodes are left out."""
    articles = _articles(root)
    blocks: dict[int, list[str]] = {}
    block, inside = 0, [(a, False) for a in reversed(articles or [root])]
    while inside:
        node, leaving = inside.pop()
        if leaving:
            block += 1
        elif node.number in template:
            continue
        elif node.tag is None:
            blocks.setdefault(block, []).append(node.text)
        elif not _apart(node) and (articles or node.tag != "header"):
            if node.tag in BLOCKS:
                block += 1
                inside.append((node, True))
            elif node.tag == "br":
                blocks.setdefault(block, []).append(" ")
            inside.extend((c, False) for c in reversed(node.children))
    joined = (_SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n\n".join(b for b in joined if b)


class Wrapper:
    """What a host's pages have in common: an outline, its constant texts and menus, and where its story runs."""

    def __init__(self, model: bytes, constant: Iterable[int], menus: Iterable[int]):
        self.model, self.constant, self.menus = Outline(model), frozenset(constant), frozenset(menus)
        fixed = {place >> 32 for place in self.constant}
        weights = np.array([0 if n in fixed else max(0, int(c)) for n, c in enumerate(self.model.chars)], np.int64)
        below = self.model.below(weights)
        story, deeper = self.model.root, self.model.root
        while deeper is not None:
            story = deeper
            deeper = next((c for c in story.children if c.children and 2 * below[c.number] > below[0]), None)
        varying = np.flatnonzero(weights[story.number:story.number + story.size]) + story.number
        self.first, self.last = (varying[0], varying[-1]) if len(varying) else (0, -1)

    def template(self, root: Node) -> set[int]:
        """Numbers of a page's nodes that belong to the template.

        These are its menus, and texts equal to the constant ones, that stand outside the story or
        in an element of it whose name suggests as much. A page that marks its article has its
        story there.
        """
        marked, found, named = bool(_articles(root)), set(), set()
        for a, b in align(root, self.model.root):
            if a.number in named or a.words & PERHAPS:
                named.add(a.number)
                named.update(c.number for c in a.children)
            if a.number in named or not marked and not self.first <= b.number <= self.last:
                text = a.text.strip()
                if b.number in self.menus or text and (
                        b.number << 32 | zlib.crc32(text.encode("utf-8", "replace"))) in self.constant:
                    found.add(a.number)
        return found


@lru_cache(maxsize=64)
def _outline(packed: bytes) -> Outline:
    return Outline(packed)


@lru_cache(maxsize=64)
def _wrapper(model: bytes, constant: bytes, menus: bytes) -> Wrapper:
    return Wrapper(model, np.frombuffer(constant, np.int64).tolist(), np.frombuffer(menus, np.int64).tolist())


def _outlines(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"host": batch["host"], "page": batch["page"],
                            "outline": [outline(parse(html)) for html in batch["html"]]})


def _tallies(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each node of a host's model: pages by text (a hash), or of all (text is null) with their links and lengths."""
    for batch in batches:
        tally: dict[tuple, list[int]] = {}
        for host, packed, model, pages in zip(batch["host"], batch["outline"], batch["model"], batch["pages"]):
            page = Outline(packed)
            in_links = page.chars < 0
            links, linked, chars = (page.below(x) for x in (in_links, -page.chars * in_links, abs(page.chars)))
            for a, b in align(page.root, _outline(model).root):
                at = a.number
                if page.chars[at]:
                    tally.setdefault((host, pages, b.number, int(page.hashes[at])), [0, 0, 0, 0])[0] += 1
                elif links[at] and a.children:
                    sums = tally.setdefault((host, pages, b.number, None), [0, 0, 0, 0])
                    for i, value in enumerate((1, links[at], linked[at], chars[at])):
                        sums[i] += int(value)
        yield pd.DataFrame({
            **{name: pd.Series([k[i] for k in tally], dtype=kind)
               for i, (name, kind) in enumerate((("host", object), ("pages", "int64"), ("node", "int64"),
                                                 ("text", "Int64")))},
            **{name: pd.Series([v[i] for v in tally.values()], dtype="int64")
               for i, name in enumerate(("n", "links", "linked", "chars"))}})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One row for each host of MIN_PAGES distinct pages: its model's outline, constant texts and menus.

    `pages` has host and html. A text is constant if SHARE of the distinct pages have it at the
    same node. A menu is an element with MENU_LINKS links a page that hold most of its text.
    """
    outlines = stored(pages.select("host", "html", F.xxhash64("html").alias("page"))
                      .mapInPandas(_outlines, "host string, page long, outline binary")
                      .dropDuplicates(["host", "page"]), "page_outlines")
    models = stored(outlines.groupBy("host").agg(F.min_by("outline", "page").alias("model"), F.count("*").alias("pages"))
                    .where(F.col("pages") >= MIN_PAGES), "page_models")
    constant = F.col("text").isNotNull() & (F.col("n") >= SHARE * F.col("pages"))
    menu = F.col("text").isNull() & (F.col("links") >= MENU_LINKS * F.col("n")) & (2 * F.col("linked") > F.col("chars"))
    found = (outlines.join(models, "host").select("host", "outline", "model", "pages")
             .mapInPandas(_tallies, "host string, pages long, node long, text long, n long, links long, linked long, "
                                    "chars long")
             .groupBy("host", "pages", "node", "text")
             .agg(*(F.sum(c).alias(c) for c in ("n", "links", "linked", "chars"))).where(constant | menu)
             .groupBy("host").agg(
                 F.collect_list(F.when(constant, F.shiftleft("node", 32).bitwiseOR(F.col("text")))).alias("constant"),
                 F.collect_list(F.when(menu, F.col("node"))).alias("menus")))
    return stored(models.drop("pages").join(found, "host"), "page_wrappers")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    A null or empty page, or one without content, gives an empty text. Hosts of fewer than
    MIN_PAGES distinct pages show no template, so markup alone decides there. Repeated copies of
    a page count once. Pages with a null or odd url count as one host.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def texts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for html, model, constant, menus in zip(*(batch[c] for c in ("html", "model", "constant", "menus"))):
                root = parse(html)
                same = set() if model is None else _wrapper(
                    model, *(np.asarray(x, np.int64).tobytes() for x in (constant, menus))).template(root)
                found.append(main_text(root, same))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found})

    return (pages.join(host_wrappers(pages), "host", "left").select("page_id", "url", "html", "model", "constant", "menus")
            .mapInPandas(texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
