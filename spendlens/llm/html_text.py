"""Main text of web pages by a tree-structured graphical model.

The blocks of a page form a tree.  Every block is either content or not; its
tag, names, links and length speak for one or the other, and a potential on
every edge says how likely parent and child agree.  Sum-product messages, first
from the leaves up and then from the root down, give each block's marginal.
Both kinds of potential are counted on labelled pages: those that mark their
article, so that all blocks of the page are known to lie in or out of it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?/][^a-zA-Z>][^>]*+>|<!(?:[^>]*+)>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]*")
#: Elements whose content is never shown as text of the page.
_HIDDEN = frozenset("script style title textarea template iframe noembed noframes noscript".split())
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "html head body article main section nav header footer aside form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption blockquote pre figure figcaption address fieldset details summary dialog button select label hr".split()
)
#: Start tags that end an open element of the given names.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
_OUTSIDE_TAGS = frozenset("head nav header footer aside form button select label dialog".split())
#: Words in class, id or role that name something other than the article.
_OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header login masthead "
    "menu modal nav navbar navigation newsletter notice popup promo promotion recommended related reply replies respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_INSIDE_WORDS = frozenset("article content entry main post story".split())
#: Beside these, a word tells how a block is laid out and not what it is, as in ``with-sidebar``.
_STATE_WORDS = frozenset("closed disabled enabled has is no open with without".split())


@dataclass
class Block:
    """A block element: the index of its parent, what it is, and its text so far."""

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    unseen: bool = False
    chars: int = 0
    linked: int = 0
    outside: bool = False
    inside: str = ""


@dataclass
class Page:
    """Blocks in page order (parents first) and pieces of text with their block."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "html")])
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str | None) -> Page:
    """Read a page into its tree of blocks.  Damaged markup is read as browsers mostly do."""
    page, source = Page(), source or ""
    open_tags: list[tuple[str, int]] = [("html", 0)]
    links, parts, at = 0, [], 0

    def close_text() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            page.texts.append((open_tags[-1][1], text))
        parts.clear()

    def add(text: str) -> None:
        parts.append(text)
        block = page.blocks[open_tags[-1][1]]
        block.chars += len(text)
        block.linked += len(text) if links else 0

    while found := _TAG.search(source, at):
        if found.start() > at:
            add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            links = max(0, links - (tag == "a"))
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            crossed = tag not in _BLOCKS and any(t in _BLOCKS for t, _ in open_tags[depth + 1 :])
            if depth and not crossed:
                if tag in _BLOCKS:
                    close_text()
                del open_tags[depth:]
        elif tag in _HIDDEN:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag == "br":
            parts.append(" ")
        elif tag not in _VOID and tag not in ("html", "body") or tag == "hr":
            if tag in _BLOCKS:
                close_text()
                for name in ("p", *_ENDS.get(tag, ())):
                    last = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] in (name, "ul", "ol", "dl", "table", "div")), 0)
                    if last and open_tags[last][0] == name:
                        del open_tags[last:]
                if tag == "hr":
                    continue
                parent = open_tags[-1][1]
                page.blocks.append(Block(parent, tag, *(_described(found[3]) if found[3] else ())))
                open_tags.append((tag, len(page.blocks) - 1))
            elif not found[3].endswith("/"):
                links += tag == "a"
                open_tags.append((tag, open_tags[-1][1]))
    add(source[at:])
    close_text()
    _place(page.blocks)
    return page


def _described(attributes: str) -> tuple[frozenset[str], bool]:
    """The words that name a block, and whether it is hidden."""
    names = set()
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            words = {w.lower() for w in _WORD.findall(name)}
            if words.isdisjoint(_STATE_WORDS):
                names |= words
    return frozenset(names), bool(_UNSEEN.search(attributes))


def _place(blocks: list[Block]) -> None:
    """Tell which blocks lie in surroundings, and which in what the page marks as its article.

    A block named like surroundings is none if it holds an article or, unless its
    tag says so too, a first-level heading: then it wraps the page.  The article
    is marked by an element of that name, else by the main element, else by a
    name, whichever comes first and holds a third of the page's plain text.
    """
    holds = [0] * len(blocks)  # 1: a first-level heading, 2: an article
    plain = [b.chars - b.linked for b in blocks]
    named = [b.tag not in ("article", "main") and b.tag in _OUTSIDE_TAGS or not _OUTSIDE_WORDS.isdisjoint(b.names) for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        block = blocks[i]
        own = 2 if block.tag in ("article", "main") and not named[i] else int(block.tag == "h1")
        holds[block.parent] = max(holds[block.parent], holds[i], own)
        plain[block.parent] += plain[i]
    for i, block in enumerate(blocks):
        wraps = holds[i] == 2 or holds[i] == 1 and (block.tag == "form" or block.tag not in _OUTSIDE_TAGS)
        block.outside = block.unseen or named[i] and not wraps or i > 0 and blocks[block.parent].outside
    for marks in (lambda b: b.tag == "article", lambda b: b.tag == "main", lambda b: not _INSIDE_WORDS.isdisjoint(b.names)):
        within = [False] * len(blocks)
        held = 0
        for i, block in enumerate(blocks):
            above = i > 0 and within[block.parent]
            within[i] = above or marks(block) and not block.outside
            held += plain[i] if within[i] and not above else 0
        if held and 3 * held >= plain[0]:
            for block, inside in zip(blocks, within, strict=True):
                block.inside = "within" if inside else "beside"
            return


def _signs(block: Block) -> tuple:
    share = block.linked / block.chars if block.chars else 0
    return (
        ("tag", block.tag),
        ("outside", block.outside),
        ("inside", block.inside),
        ("links", 0 if share == 0 else 1 if share < 0.5 else 2),
        ("length", min(3, len(str(block.chars)) if block.chars else 0)),
    )


#: Part of all blocks that is added to each count: the higher, the less a sign can say alone.
_SMOOTHING = {"tag": 0.02, "outside": 1e-5, "inside": 0.002, "links": 0.05, "length": 0.1}
#: Counts that hold before any page is seen: named surroundings are not content, nor is what lies beside a marked article.
_PRIOR = Counter({("sign", "outside", "True", 0): 40, ("sign", "outside", "False", 0): 20, ("sign", "outside", "False", 1): 40, ("sign", "inside", "beside", 0): 40, ("sign", "inside", "within", 1): 40, ("edge", "", "0", 0): 20, ("edge", "", "1", 1): 20, ("edge", "", "0", 1): 5, ("edge", "", "1", 0): 1})


def count_labels(page: Page) -> Counter:
    """Signs and edges of a labelled page; none if the page does not mark its article."""
    counts: Counter = Counter()
    marked = [b.tag in ("article", "main") for b in page.blocks]
    if not any(marked):
        return counts
    labels: list[int] = []
    for number, block in enumerate(page.blocks):
        within = marked[number] or (block.parent >= 0 and labels[block.parent] == 1)
        labels.append(int(within))
        counts.update(("sign", name, str(value), labels[-1]) for name, value in _signs(block))
        if block.parent >= 0:
            counts["edge", "", str(labels[block.parent]), labels[-1]] += 1
    return counts


class ContentModel:
    """Potentials of blocks and edges, from counts on labelled pages."""

    def __init__(self, counts: Counter):
        counts = counts + _PRIOR
        self.counts = counts
        self.totals = {(name, label): sum(n for (kind, k, _, y), n in counts.items() if (kind, k, y) == ("sign", name, label)) for name in _SMOOTHING for label in (0, 1)}
        self.known: dict[tuple, float] = {}
        edge = lambda parent, child: counts["edge", "", str(parent), child] + 0.5
        self.edges = [[edge(p, c) / (edge(p, 0) + edge(p, 1)) for c in (0, 1)] for p in (0, 1)]

    def evidence(self, block: Block) -> float:
        """How many times likelier the block's signs are in content than elsewhere."""
        signs = _signs(block)
        if signs not in self.known:
            odds = 0.0
            for name, value in signs:
                part = []
                for label in (0, 1):
                    total, extra = self.totals[name, label], _SMOOTHING[name]
                    part.append((self.counts["sign", name, str(value), label] / max(total, 1) + extra) / (1 + extra))
                odds += math.log(part[1] / part[0])
            self.known[signs] = math.exp(max(-30.0, min(30.0, odds)))
        return self.known[signs]

    def marginals(self, page: Page) -> list[float]:
        """The probability that each block is content, by sum-product over the tree."""
        blocks, edges = page.blocks, self.edges
        own = [[1.0, self.evidence(b)] for b in blocks]
        up = [(1.0, 1.0)] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):
            zero, one = own[i]
            message = (edges[0][0] * zero + edges[0][1] * one, edges[1][0] * zero + edges[1][1] * one)
            scale = message[0] + message[1]
            up[i] = message = (message[0] / scale, message[1] / scale)
            parent = own[blocks[i].parent]
            zero, one = parent[0] * message[0], parent[1] * message[1]
            parent[0], parent[1] = zero / (zero + one), one / (zero + one)
        belief = [0.0] * len(blocks)
        belief[0] = own[0][1] / (own[0][0] + own[0][1])
        for i in range(1, len(blocks)):
            above = belief[blocks[i].parent]
            zero, one = (1 - above) / max(up[i][0], 1e-300), above / max(up[i][1], 1e-300)
            down = (zero * edges[0][0] + one * edges[1][0], zero * edges[0][1] + one * edges[1][1])
            zero, one = own[i][0] * down[0], own[i][1] * down[1]
            belief[i] = one / (zero + one)
        return belief

    def text(self, source: str | None) -> str:
        page = parse(source)
        belief = self.marginals(page)
        return "\n".join(text for block, text in page.texts if belief[block] >= 0.5)


def train(pages: DataFrame, html_col: str = "html", most_pages: int = 2000) -> ContentModel:
    """Count signs and edges on about ``most_pages`` pages, picked by a hash of the page.

    Pages that mark no article are left out; without any others only the
    built-in counts hold.
    """
    total = pages.count()
    draw = F.pmod(F.xxhash64(html_col), F.lit(1 << 20)) / (1 << 20)
    sample = pages.where(draw < min(1.0, most_pages / max(total, 1))).select(F.col(html_col).alias("html"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for source in batch["html"]:
                counts.update(count_labels(parse(source)))
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["kind", "name", "value", "label", "n"])

    # One row for each of a fixed set of tags, names and sizes.
    rows = sample.mapInPandas(run, "kind string, name string, value string, label int, n long")
    summed = rows.groupBy("kind", "name", "value", "label").agg(F.sum("n").alias("n")).collect()
    return ContentModel(Counter({(r["kind"], r["name"], r["value"], r["label"]): r["n"] for r in summed}))


def extract(pages: DataFrame, model: ContentModel, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of every whole page: its content blocks in page order, one per line.

    Character references are decoded and white space within a block becomes one
    space.  A null or empty page, or one without content, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.text(source.as_py()) for source in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    picked = pages.select(*kept, html_col)
    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return picked.mapInArrow(run, schema)
