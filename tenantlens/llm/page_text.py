"""The main text of web pages by wrapper induction.

Pages of a host come from the same templates.  One page of each host is its
reference; every other page's tree of block elements is aligned with the
reference by simple tree matching.  A reference node whose text is the same in
nearly all pages of the host belongs to the template, the others are slots for
content.  Pages with equal texts count once, as copies do not tell the two
apart.  Elements that HTML or their class names call a menu, header, footer,
sidebar, notice, advert, form or comment section are never content; an
<article> or <main> element always is, and where there is one, nothing outside
it is.  Inside it a class name must say nothing else: "comment-list" is no
content there, but "article-header" and "share-price" are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenantlens.llm.tables import lookup, read_table, saved
from tenantlens.llm.url_filter import url_host

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|textarea|select|head)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Elements that start a block of their own, and those among them that never hold content.
_BLOCKS = frozenset("""
    address article aside blockquote body br dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
_BOILERPLATE = frozenset("aside button dialog fieldset footer form header menu nav".split())
_MAIN = frozenset(["article", "main"])
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark an element as no content.
_MARKS = frozenset("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notification
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar
""".split())
#: Words that may stand beside those in the name of an element inside the main one.
_PARTS = frozenset("""
    area bar block body box button buttons container content group inner item items link links list outer section slot
    thread unit widget wrap wrapper
""".split())
#: Text nested deeper than this stays with the ancestor at this depth.
_DEPTH = 100

#: A node is template when at least this many different pages of the host have it, this share of them with the same text.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.8


class Block:
    """A block element: its tag and class, its texts and blocks in page order, and whether it is boilerplate."""

    __slots__ = ("label", "tag", "parts", "dropped", "by_name")

    def __init__(self, tag: str, attributes: str, inside: bool = False):
        names = " ".join(m.strip("\"'").lower() for m in _NAMES.findall(attributes)) if attributes else ""
        self.tag, self.label, self.parts = tag, f"{tag} {names}", []
        said = [set(re.split("[^a-z]+", name)) - {""} for name in (names.split() if inside else [names])]
        self.by_name = tag not in ("html", "body", *_MAIN) and any(
            not _MARKS.isdisjoint(words) and (not inside or words <= _MARKS | _PARTS) for words in said)
        self.dropped = tag in _BOILERPLATE or self.by_name

    def blocks(self) -> list[Block]:
        """The child blocks that take part in the alignment: no main element, and no boilerplate."""
        return [p for p in self.parts if isinstance(p, Block) and not p.dropped and p.tag not in _MAIN]

    def own_text(self) -> str:
        return " ".join("".join(p for p in self.parts if isinstance(p, str)).split())


def parse(page: str) -> Block:
    """The tree of block elements; tags left open end with their parent."""
    root = Block("html", "")
    stack, at, seen_main = [("html", root)], 0, False
    open_tags = Counter(["html"])

    def close(place):
        open_tags.subtract(tag for tag, _ in stack[place:])
        del stack[place:]

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            stack[-1][1].parts.append(html.unescape(page[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if tag != "html" and open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag in _EMPTY:
            if tag in _BLOCKS:
                stack[-1][1].parts.append(" ")
        elif tag in _BLOCKS or m[4] and _NAMES.search(m[4]) or tag in _BOILERPLATE:
            if tag in ("p", "li", "td", "tr", "dd", "dt", "option"):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == tag:
                        close(i)
                        break
                    if stack[i][0] in _BLOCKS:
                        break
            block = Block(tag, m[4], inside=any(open_tags[name] for name in _MAIN))
            if tag in _BLOCKS or block.dropped:
                if tag in _MAIN and not seen_main:
                    seen_main = True
                    for _, outer in stack:
                        outer.dropped = outer.dropped and not outer.by_name
                if len(stack) >= _DEPTH and not block.dropped and tag not in _MAIN:
                    stack[-1][1].parts.append(" ")
                    block = stack[-1][1]
                else:
                    stack[-1][1].parts.append(block)
            else:
                block = stack[-1][1]
            stack.append((tag, block))
            open_tags[tag] += 1
        else:
            stack.append((tag, stack[-1][1]))
            open_tags[tag] += 1
    stack[-1][1].parts.append(html.unescape(page[at:]))
    return root


class _Trees:
    """Numbers of the trees below blocks, which equal trees share, and simple tree matching on them."""

    def __init__(self):
        self.numbers, self.trees = {}, []
        self.matched = lru_cache(maxsize=100_000)(self._matched)

    def number(self, block: Block) -> int:
        below = tuple(self.number(child) for child in block.blocks())
        found = self.numbers.setdefault((block.label, below), len(self.trees))
        if found == len(self.trees):
            self.trees.append((block.label, below, 1 + sum(self.trees[child][2] for child in below)))
        return found

    def _matched(self, a: int, b: int) -> int:
        """The most nodes that two trees share with order and ancestry kept."""
        (label, left, nodes), (other, right, _) = self.trees[a], self.trees[b]
        if label != other or a == b:
            return nodes if a == b else 0
        return 1 + max(int(row[-1]) for row in self._best(left, right))

    def _best(self, left: Sequence[int], right: Sequence[int], best: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """For none of the trees on the left, the first, the first two and so on: the most nodes
        that they share with the first 0, 1, 2... trees on the right.  ``best`` may give the first row."""
        best = np.zeros(len(right) + 1, np.int64) if best is None else best
        yield best
        kinds, places = np.unique(np.array(right, np.int64), return_inverse=True)
        for x in left:
            gain = np.array([self.matched(x, y) for y in kinds.tolist()], np.int64)
            if gain.any():
                best = np.maximum.accumulate(np.concatenate([best[:1], np.maximum(best[1:], best[:-1] + gain[places])]))
            yield best

    def pairs(self, left: Sequence[int], right: Sequence[int]) -> Iterator[tuple[int, int]]:
        """The places of the trees that are matched, from the last to the first.

        Only some rows are kept, and those between them are made again, so long lists need little memory."""
        step = isqrt(len(left)) + 1
        kept = [row for i, row in enumerate(self._best(left, right)) if i % step == 0]
        i, j, start = len(left), len(right), len(left)
        while i and j:
            if i <= start:
                start = (i - 1) // step * step
                rows = list(self._best(left[start:i], right, kept[start // step]))
            row, above = rows[i - start], rows[i - start - 1]
            if row[j] == above[j]:
                i -= 1
            elif row[j] == row[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield i, j


def align(a: Block, b: Block) -> list[tuple[Block, Block]]:
    """The matched nodes of two trees.  Equal labels at either end of two lists
    of children are paired first; simple tree matching pairs what is between."""
    pairs, queue, trees = [], [(a, b)], _Trees()
    while queue:
        a, b = queue.pop()
        pairs.append((a, b))
        left, right = a.blocks(), b.blocks()
        head = 0
        while head < min(len(left), len(right)) and left[head].label == right[head].label:
            queue.append((left[head], right[head]))
            head += 1
        left, right = left[head:], right[head:]
        while left and right and left[-1].label == right[-1].label:
            queue.append((left.pop(), right.pop()))
        # A block whose label the other list lacks has no partner.
        shared = {x.label for x in left} & {y.label for y in right}
        left, right = ([x for x in side if x.label in shared] for side in (left, right))
        if shared:
            places = trees.pairs([trees.number(x) for x in left], [trees.number(y) for y in right])
            queue += [(left[i], right[j]) for i, j in places]
    return pairs


def _numbered(root: Block) -> dict[int, int]:
    order, queue = {}, [root]
    while queue:
        block = queue.pop()
        order[id(block)] = len(order)
        queue += block.blocks()
    return order


def _roots(root: Block) -> list[Block]:
    """The outermost main elements, or the whole page if it has none."""
    found, queue = [], [root]
    while queue:
        block = queue.pop()
        if block.tag in _MAIN and not block.dropped:
            found.append(block)
        else:
            queue += [p for p in reversed(block.parts) if isinstance(p, Block) and not p.dropped]
    return found or [root]


def main_text(root: Block, template: set[int] = frozenset()) -> str:
    """The texts of a page in order without boilerplate and the blocks (by id) of the template."""
    pieces, queue = [], list(reversed(_roots(root)))
    while queue:
        part = queue.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.dropped:
            pieces.append(" ")
            own = id(part) not in template
            queue.append(" ")
            queue += [p for p in reversed(part.parts) if own or isinstance(p, Block)]
    return " ".join("".join(pieces).split())


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page the text of every reference node that it has, with a hash of the whole page's text."""
    parse_reference = lru_cache(maxsize=64)(parse)
    for batch in batches:
        hosts, numbers, texts, pages = [], [], [], []
        for host, page, reference in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "reference"))):
            other = parse_reference(reference)
            order = _numbered(other)
            root = parse(page)
            whole = blake2b(main_text(root).encode("utf-8", "replace"), digest_size=16).digest()
            for a, b in align(other, root):
                if text := b.own_text():
                    hosts.append(host), numbers.append(order[id(a)]), texts.append(text), pages.append(whole)
        columns = [pa.array(hosts, pa.string()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string()), pa.array(pages, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "node", "text", "page"])


@F.arrow_udf(StringType())
def _extracted(html: pa.Array, reference: pa.Array, template: pa.Array) -> pa.Array:
    parse_reference, texts = lru_cache(maxsize=64)(parse), []
    for page, other, nodes in zip(html.to_pylist(), reference.to_pylist(), template.to_pylist()):
        root, same = parse(page or ""), set()
        if nodes:
            other, known = parse_reference(other), {t["node"]: t["text"] for t in nodes}
            order = _numbered(other)
            same = {id(b) for a, b in align(other, root) if known.get(order[id(a)], "") == b.own_text() != ""}
        texts.append(main_text(root, same))
    return pa.array(texts, pa.string())


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, reference, template) of (host, html) pages: the reference page
    and the number and text of its template nodes.  All different pages of a host count."""
    pages = pages.where("html is not null")
    chosen = pages.groupBy("host").agg(F.min(F.xxhash64("html")).alias("h"))
    references = pages.join(lookup(chosen.withColumnRenamed("host", "of")), (F.col("host") == F.col("of")) & (F.xxhash64("html") == F.col("h")))
    references = saved(references.groupBy("host").agg(F.min("html").alias("reference")))
    found = pages.join(references, "host").mapInArrow(_nodes, "host string, node long, text string, page binary")
    counts = found.distinct().groupBy("host", "node", "text").agg(F.count(F.lit(1)).alias("n"))
    nodes = counts.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "text")).alias("most"))
    constant = nodes.where((F.col("pages") >= TEMPLATE_PAGES) & (F.col("most.n") >= TEMPLATE_SHARE * F.col("pages")))
    template = constant.groupBy("host").agg(F.collect_list(F.struct("node", F.col("most.text").alias("text"))).alias("template"))
    return saved(references.join(template, "host"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Pages (url, html and any others) with `text` in place of `html`.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  A null page gives
    an empty text.  Pages with a null url, or a url without a host, count as one host.
    """
    templates = lookup(host_templates(pages.select(url_host(F.col("url")).alias("host"), "html")))
    templates = templates.select(F.col("host").alias("__host"), F.struct("reference", "template").alias("__known"))
    joined = pages.join(templates, url_host(F.col("url")) == F.col("__host"), "left")
    text = _extracted("html", "__known.reference", "__known.template")
    return joined.withColumn("text", text).drop("html", "__host", "__known")


def page_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
