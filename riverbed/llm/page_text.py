"""Main text of web pages by minimum-cut labelling.

A page's visible text is cut into blocks. Each block has two costs, for being
called article or boilerplate: what a classifier says of its length, links,
element and neighbours, and what the elements around it say. Blocks next to
each other, and like blocks of one parent element, cost something if their
labels differ. The cheapest labelling of all blocks is a minimum cut of the
graph with the first costs as capacities from the source and to the sink, and
the others as edges; a maximum flow finds it.

Pages that mark their article with an element of its own teach the classifier
what articles look like, for pages that do not.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.columns import free_name, text_slices
from riverbed.session import job
from riverbed.sources.tables import read_table

# Elements whose content is no text of the page.
UNSEEN = "script|style|noscript|template|title|textarea|select|svg|math|iframe|object|canvas|audio|video"
# Elements that run on inside a line; all others but custom elements begin and end a block.
INLINE = frozenset("a abbr acronym area b base bdi bdo big cite code data del dfn em embed font i img input ins kbd label link map mark meta "
                   "param picture q ruby rb rp rt s samp small source span strike strong sub sup time track tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav footer aside button menu dialog".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
# Words of class and id names.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu menubar "
    "breadcrumb breadcrumbs sidebar side rail footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay "
    "comment comments reply replies respond disqus share sharing social related recommended newsletter subscribe signup login search "
    "pagination pager widget toolbar copyright legal disclaimer".split())
ARTICLE_NAMES = frozenset("article content post entry story main body text".split())
# With these words a name tells what stands beside or below the element, as in has-sidebar or comments-open.
STATE_WORDS = frozenset("has no with without open closed enabled disabled".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))|<(/?)((?>[a-z][^\s/>]*))((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*))>|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
# A whole attribute, so that no word of a value is taken for a name.
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
WORD = re.compile(r"[a-z]+", re.I)

# DOUBTFUL: in a form or an element named like boilerplate; DOUBTFUL_ARTICLE: in an article element there.
# HIDDEN: not shown to readers, and no text of the page.
ARTICLE, NEUTRAL, DOUBTFUL_ARTICLE, DOUBTFUL, BOILERPLATE, HIDDEN = 2, 1, 0, -1, -2, -3
# What tags and roles say outweighs all of a block's edges together, which are at most four.
CERTAIN = 8.0
# What a doubtful element costs its blocks, and what it gives back if it holds all of the page's text.
DOUBT, WHOLE_PAGE = 5.0, 7.0
# Neighbours cost less if the elements around them say different things of them, or if one is a bar of links or signs.
NEXT, NEXT_APART, NEXT_SIBLING = 1.0, 0.2, 1.0

# What the classifier knows of a block: always 1; length outside links; share of text in links; heading; paragraph; signs of
# copyright lines and link bars; length outside links of the blocks before and after it.
# A positive sum of these weights speaks for an article. They hold where no page teaches others.
PLAIN_WEIGHTS = (-1.2, 1.5, -2.0, 1.2, 1.4, -1.5, 0.3)
BAR_SIGNS = re.compile("[©®|·•»›]")
# Pages that the classifier learns from, and blocks of each kind from one of them.
LEARN_PAGES, LEARN_BLOCKS = 2000, 32
# How many blocks the plain weights count for while learning.
PLAIN_BLOCKS = 2000.0
# The classifier alone never outweighs what tags and roles say.
MOST_SURE = 3.0


@dataclass
class Block:
    text: str
    zone: int  # what the elements around it say
    doubted: int  # number of the innermost element that made its zone doubtful
    parent: int  # number of the element around the one that holds it, which its neighbours share
    linked: int  # characters inside links
    tag: str  # the element that holds it

    @property
    def prose(self) -> float:
        """Length outside links, from 0 to 2.5."""
        return min(2.5, (len(self.text) - min(self.linked, len(self.text))) / 80)


@lru_cache(4096)
def runs_on(tag: str) -> bool:
    """Whether an element stands inside a line. Custom elements do, as in browsers, if their name does not tell a part of the page."""
    return tag in INLINE or ("-" in tag and not named_like([tag]))


def named_like(names: list[str]) -> int:
    """Whether class and id names are an article's (1), boilerplate's (-1), or neither or both (0)."""
    told = set()
    for name in names:
        words = set(WORD.findall(name))
        if words & BOILERPLATE_NAMES:
            told.add(0 if words & STATE_WORDS else -1)
        elif words & ARTICLE_NAMES:
            told.add(1)
    return sum(told)


def zone_of(tag: str, attributes: str, outer: int) -> tuple[int, bool]:
    """What an element says about its content, given what the elements around it say, and whether it raises a doubt itself."""
    if outer == HIDDEN:
        return outer, False
    names = [tag] if "-" in tag else []
    role = ""
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value, name = "".join(values).strip().lower(), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return HIDDEN, False
        if name in ("class", "id"):
            names += value.split()
        elif name == "role":
            role = value
    if outer == BOILERPLATE or role in BOILERPLATE_ROLES:
        return BOILERPLATE, False
    if role in ("main", "article"):
        tag = role
    if tag == "main":
        return ARTICLE, False
    if tag in BOILERPLATE_TAGS or (tag == "header" and outer not in (ARTICLE, DOUBTFUL_ARTICLE)):
        return BOILERPLATE, False
    like = named_like(names) if names and tag not in ("html", "body") else 0
    if tag == "form" or like < 0:  # some sites put the whole page into a form
        return (DOUBTFUL_ARTICLE if tag == "article" else DOUBTFUL), True
    if tag == "article":
        return (DOUBTFUL_ARTICLE if outer in (DOUBTFUL, DOUBTFUL_ARTICLE) else ARTICLE), False
    return (ARTICLE if outer == NEUTRAL and like > 0 else outer), False


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order, with white space inside them as single spaces."""
    found: list[Block] = []
    open_ = [("", NEUTRAL, 0, 0)]  # element, zone, number, number of the element that raised the last doubt
    text: list[str] = []
    linked, links, elements, at = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if text:
            whole = " ".join("".join(text).split())
            if whole:
                holders = (e for e in reversed(open_) if not runs_on(e[0]))
                holder = next(holders)
                found.append(Block(whole, holder[1], holder[3], next(holders, holder)[2], linked, holder[0]))
            text.clear()
        linked = 0

    def say(piece: str) -> None:
        nonlocal linked
        if open_[-1][1] == HIDDEN:
            return
        piece = html.unescape(piece) if "&" in piece else piece
        text.append(piece)
        linked += len(piece) if links else 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            say(page[at: token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        elif not runs_on(tag):
            end_block()
        if tag in EMPTY:
            continue
        if token[2]:
            if any(e[0] == tag for e in open_):
                while open_.pop()[0] != tag:
                    pass
            if tag == "a":
                links = 0
            continue
        if tag == "p" or tag == open_[-1][0] == "li":
            # A paragraph ends the one before it, with what is open in that.
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                elif not runs_on(open_[k][0]):
                    break
                else:
                    continue
                break
        zone, doubted = zone_of(tag, token[4], open_[-1][1])
        elements += 1
        open_.append((tag, zone, elements, elements if doubted else open_[-1][3]))
        links = 1 if tag == "a" else links
    if at < len(page):
        say(page[at:])
    end_block()
    return found


def weights(blocks: list[Block]) -> dict[int, float]:
    """For every doubtful element, how much it looks like a wrapper of the whole page, from 0 to 1.

    That is its share of the page's text outside links. What surely is the
    article counts four times, so a long list of comments below one stays
    doubtful. An element with an article element inside is not measured against
    those without; one without has to hold some text.
    """
    held: Counter[int] = Counter()
    others, articles = 0, set()
    for block in blocks:
        size = len(block.text) - min(block.linked, len(block.text))
        if block.zone in (DOUBTFUL, DOUBTFUL_ARTICLE):
            held[block.doubted] += size
            if block.zone == DOUBTFUL_ARTICLE:
                articles.add(block.doubted)
        elif block.zone != BOILERPLATE:
            others += size * (4 if block.zone == ARTICLE else 1)
    with_article = max(1, others + sum(held[k] for k in articles))
    total = max(1, others + held.total())
    return {k: size / with_article if k in articles else size / total * min(1, size / 250) for k, size in held.items()}


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """What the classifier knows of each block, in the order of ``PLAIN_WEIGHTS``."""
    prose = [0.0, *(b.prose for b in blocks), 0.0]
    return [(1.0, prose[k + 1], min(1.0, b.linked / len(b.text)), float(b.tag in ("h1", "h2", "h3")), float(b.tag in ("p", "blockquote", "pre")),
             float(BAR_SIGNS.search(b.text) is not None), prose[k] + prose[k + 2]) for k, b in enumerate(blocks)]


def costs(block: Block, known: Sequence[float], learned: Sequence[float], weight: float = 0.0) -> tuple[float, float]:
    """Cost of calling the block boilerplate, and of calling it article; ``weight`` is that of its doubtful element."""
    if block.zone == ARTICLE:
        return CERTAIN, 0.0
    if block.zone == BOILERPLATE:
        return 0.0, CERTAIN
    sure = max(-MOST_SURE, min(MOST_SURE, sum(map(float.__mul__, known, learned))))
    boilerplate, article = math.log1p(math.exp(sure)), math.log1p(math.exp(-sure))  # minus the logarithms of the chances
    if block.zone == NEUTRAL:
        return boilerplate, article
    return boilerplate + WHOLE_PAGE * weight + (block.zone == DOUBTFUL_ARTICLE), article + DOUBT


def fit_weights(known: np.ndarray, article: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression that stay near the plain ones as far as few blocks speak against these."""
    plain = np.array(PLAIN_WEIGHTS)
    found = plain.copy()
    if not len(known):
        return PLAIN_WEIGHTS
    # Every block counts once more as if it stood in a plain element, as whole articles do on some sites.
    known, article = np.vstack([known, known * [1, 1, 1, 0, 0, 1, 1]]), np.append(article, article)
    # Both kinds count the same, however many links a page has.
    counts = np.bincount(article.astype(int), minlength=2)
    share = np.where(article, 0.5 / max(1, counts[1]), 0.5 / max(1, counts[0])) * len(known)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(known @ found, -30, 30)))
        slope = known.T @ (share * (chance - article)) + PLAIN_BLOCKS * (found - plain)
        bend = (known * (share * chance * (1 - chance))[:, None]).T @ known + PLAIN_BLOCKS * np.eye(len(plain))
        step = np.linalg.solve(bend, slope)
        found -= step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(found.tolist())


def minimum_cut(capacities: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For every node, whether it stays with the source: the side of a cheapest cut, found by shortest augmenting paths.

    ``capacities`` are from the source and to the sink; ``edges`` go both ways.
    """
    excess = [a - b for a, b in capacities]  # what passes straight through a node needs no search
    near: list[dict[int, float]] = [{} for _ in capacities]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    # Nodes that some left-over excess reaches, but from where no way leads to the sink any more.
    with_source = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 1e-9 and not with_source[start]:
            before, waiting, end = {start: -1}, deque([start]), -1
            while waiting and end < 0:
                k = waiting.popleft()
                for j, room in near[k].items():
                    if room > 1e-9 and j not in before and not with_source[j]:
                        before[j] = k
                        if excess[j] < -1e-9:
                            end = j
                            break
                        waiting.append(j)
            if end < 0:
                for k in before:
                    with_source[k] = True
                break
            path = [end]
            while before[path[-1]] >= 0:
                path.append(before[path[-1]])
            steps = list(pairwise(reversed(path)))
            flow = min(excess[start], -excess[end], *(near[a][b] for a, b in steps))
            excess[start] -= flow
            excess[end] += flow
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
    return with_source


def main_text(page: str, learned: Sequence[float] = PLAIN_WEIGHTS) -> str:
    """The article of a page: its blocks in order, joined by spaces."""
    blocks = blocks_of(page)
    told = features(blocks)
    like = [(b.zone, b.doubted, known[2] > 0.5 or known[5] > 0) for b, known in zip(blocks, told, strict=True)]
    edges = [(k, k + 1, NEXT if a == b else NEXT_APART) for k, (a, b) in enumerate(pairwise(like))]
    last: dict[tuple[int, int, int], int] = {}
    for k, block in enumerate(blocks):
        alike = block.parent, block.zone, block.doubted  # a box of links between two paragraphs is no sibling of theirs
        if alike in last:
            edges.append((last[alike], k, NEXT_SIBLING))
        last[alike] = k
    wrappers = weights(blocks)
    kept = minimum_cut([costs(b, known, learned, wrappers.get(b.doubted, 0.0)) for b, known in zip(blocks, told, strict=True)], edges)
    return " ".join(b.text for b, article in zip(blocks, kept, strict=True) if article)


def learn_weights(df: DataFrame, key: str, page: str, most_pages: int = LEARN_PAGES) -> tuple[float, ...]:
    """The classifier's weights from about ``most_pages`` pages, chosen by the hash of ``key``.

    Only pages that mark their article count, with up to ``LEARN_BLOCKS``
    blocks of the article and as many others, evenly spread over the page.
    Without any such page these are the plain weights.
    """
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{page}`").alias("page"))
    part = min(1.0, most_pages / max(1, rows.count()))
    chosen = rows.where((F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(part * (1 << 30))) & F.col("page").isNotNull()).select("page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "page"):
            found = []
            for content in batch.column(0).to_pylist():
                blocks = blocks_of(content)
                told = list(zip((b.zone == ARTICLE for b in blocks), features(blocks), strict=True))
                if any(article for article, _ in told):
                    for kind in (True, False):
                        own = [known for article, known in told if article == kind]
                        found += [(kind, known) for known in own[:: -(-len(own) // LEARN_BLOCKS) or 1]]
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.bool_()), pa.array([k for _, k in found], pa.list_(pa.float64()))],
                                             names=["article", "known"])

    told = chosen.mapInArrow(run, "article boolean, known array<double>").toArrow()
    known = told.column("known").combine_chunks().flatten().to_numpy().reshape(-1, len(PLAIN_WEIGHTS))
    return fit_weights(known, told.column("article").to_numpy())


def extract_text(df: DataFrame, page: str, text: str = "text", learned: Sequence[float] = PLAIN_WEIGHTS) -> DataFrame:
    """Add each page's main text; NULL and pages without an article get the empty text.

    ``learned`` are the classifier's weights (``learn_weights``). A column that
    is already called ``text`` is replaced.
    """
    kept = [c for c in df.columns if c not in (text, page)]
    work = free_name(df.columns, "page")
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(f"`{page}`"), F.lit("")).alias(work))
    schema = source.drop(work).withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, work):
            found = [main_text(p, learned) for p in batch.column(work).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)


@job
def page_texts_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    found = extract_text(pages, "html", learned=learn_weights(pages, "page_id", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
