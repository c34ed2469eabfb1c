"""The main text of web pages, as the maximum-scoring stretch of words and tags.

A page is read as one sequence.  Words score by the elements they stand in, positive in
content and negative in menus, adverts and the like; every tag costs a little.  Elements
around the main text are wrappers, whatever their names say, and don't count against it.
Words in elements whose names say nothing score by their block: its kind, its length and
how much of it is links.  Where most text stands in an element named as content, words
outside it count against a stretch.  A linear scan finds the contiguous stretch with the
largest sum, and everything outside it goes; inside it only boilerplate such as adverts
does.  All weights are log-odds learned from pages whose main text is marked.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.labelled_pages import PAGES

#: Elements whose content is never text of the page, and comments, doctypes and the like.
_SKIPPED = r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|head|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
_TOKEN = re.compile(_SKIPPED + r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-z][^>]*(?:>|\Z)|([^<]+|<)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line: their tags do not part words.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements whose missing end tag the next block closes.
_CLOSED_BY_BLOCK = frozenset(["p", *_INLINE])
#: Names that say nothing about the text inside.
_NEUTRAL = frozenset(("html", "body", "div", "a", "ul", "li", "h"))
#: Elements that never wrap the main text.
_NEVER_AROUND = frozenset(("nav", "aside", "header", "footer"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PASSAGES = frozenset("p li td th dd dt blockquote pre figcaption".split())
#: Content names mark the main text if they hold at least this share of the words without boilerplate names.
_MARKED = 0.25
#: A wrapper is looked into if it has so many times the content words that stand outside it.
_WRAPPED = 20


@dataclass(frozen=True)
class ContentWeights:
    """Log-odds of being main text for words by the names around them, and the cost of each tag."""

    names: dict[str, float]
    tags: dict[str, float]
    blocks: dict[str, float]  #: log-odds by kind, length and links of a block


@dataclass(eq=False, slots=True)
class _Element:
    """An open element with its own names and those of all elements around it too."""

    tag: str
    own: frozenset
    names: frozenset
    parent: _Element | None


def _tokens(page: str) -> Iterator[tuple[str, _Element, str]]:
    """(tag, innermost open element, text); text has an empty tag and a tag no text."""
    root = _Element("", frozenset(), frozenset(), None)
    stack = [root]
    for match in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = match.groups()
        if text:
            yield "", stack[-1], text
        elif tag:
            tag = tag.lower()
            if closing:
                if any(e.tag == tag for e in stack):
                    while stack.pop().tag != tag:
                        pass
            elif tag not in _VOID and not attributes.endswith("/"):
                if tag not in _INLINE:
                    while stack[-1].tag in _CLOSED_BY_BLOCK:
                        stack.pop()
                own = {tag}
                if "=" in attributes and tag not in ("html", "body"):
                    own |= {p.lower() for groups in _NAMES.findall(attributes) for p in _PART.findall("".join(groups))}
                    if "data-main" in attributes:
                        own.add("data-main")
                if tag == "header" and "article" in stack[-1].names:  # holds the headline
                    own.discard("header")
                stack.append(_Element(tag, frozenset(own), stack[-1].names | own, stack[-1]))
            yield tag, stack[-1], ""


def _block_of(element: _Element) -> tuple[_Element, bool]:
    """The block that a word stands in, and whether it is part of a link."""
    linked = False
    while element.tag in _INLINE and element.parent:
        linked |= element.tag == "a"
        element = element.parent
    return element, linked


def _block_features(tokens: list[tuple[str, _Element, str]]) -> dict[_Element, tuple[tuple[str, ...], int]]:
    """What can be said of each block without names, and its number of words."""
    words, links = Counter(), Counter()
    for tag, element, text in tokens:
        if not tag:
            block, linked = _block_of(element)
            n = len(text.split())
            words[block] += n
            links[block] += n * linked
    kind = lambda tag: "heading" if tag in _HEADINGS else "passage" if tag in _PASSAGES else "other"
    length = lambda n: "short" if n < 8 else "long"
    return {b: ((kind(b.tag), length(n), "links" if 2 * links[b] > n else "text"), n) for b, n in words.items() if n}


def learn_weights(pages: Iterable[str]) -> ContentWeights:
    """Learn weights from pages whose main text stands in elements with ``data-main``."""
    main, other = Counter(), Counter()
    tag_main, tag_other = Counter(), Counter()
    block_main, block_other = Counter(), Counter()
    for page in pages:
        tokens = list(_tokens(page))
        for block, (features, _) in _block_features(tokens).items():
            inside = "data-main" in block.names and "comment" not in block.names
            (block_main if inside else block_other).update((*features, "all"))
        for tag, element, text in tokens:
            names = element.names
            inside = "data-main" in names and "comment" not in names
            if tag:
                (tag_main if inside else tag_other)[tag] += 1
            else:
                (main if inside else other).update({n: len(text.split()) for n in names - {"data-main"}})
    odds = lambda a, b: math.log((a + 0.5) / (b + 0.5))
    weights = {n: max(-3.0, min(3.0, odds(main[n], other[n]))) for n in main.keys() | other.keys()}
    # A tag costs little, so that a long advert or list of links inside an article doesn't split it.
    costs = {t: -0.02 + (0.0 if t in _INLINE else min(0.0, odds(tag_main[t], tag_other[t]) / 20)) for t in tag_main.keys() | tag_other.keys()}
    blocks = {f: odds(block_main[f], block_other[f]) - odds(block_main["all"], block_other["all"]) for f in block_main.keys() | block_other.keys()}
    return ContentWeights(weights, costs, blocks)


@dataclass(eq=False, slots=True)
class _Surroundings:
    """What the names around a word say, the nearest first."""

    boilerplate: _Element | None  #: innermost element with a boilerplate name
    depth: int  #: number of such elements
    content: bool  #: whether a content name is as near as that or nearer
    closed: bool  #: whether an element that never wraps the main text is around


def _surroundings(tokens: list[tuple[str, _Element, str]], weights: ContentWeights) -> dict[_Element, _Surroundings]:
    """The surroundings of words directly in each element of a page."""
    found: dict[_Element | None, _Surroundings] = {None: _Surroundings(None, 0, False, False)}
    for _, element, _ in tokens:
        if element in found:
            continue
        outer = found.get(element.parent) or found[None]
        known = {n: weights.names[n] for n in element.own - _NEUTRAL if n in weights.names}
        landmark = element.tag in ("article", "main") or "main" in element.own
        closed = outer.closed or element.tag in _NEVER_AROUND and element.tag in element.own
        if min(known.values(), default=0.0) < -1.0:
            found[element] = _Surroundings(element, outer.depth + 1, landmark, closed)
        else:
            named = landmark or any(w > 1.0 for n, w in known.items() if n != element.tag)
            found[element] = _Surroundings(outer.boilerplate, outer.depth, outer.content or named, closed)
    return found


def _wrappers(tokens: list[tuple[str, _Element, str]], around: dict[_Element, _Surroundings]) -> set[_Element | None]:
    """The elements around the main text that have boilerplate names, and None.

    The main text is where content names are nearest to many words, inside as few elements
    with boilerplate names as possible: comments have content names too, but further in.
    """
    words: Counter = Counter()
    depths = {None: 0}
    for tag, element, text in tokens:
        at = around[element]
        if not tag and at.content and not at.closed:
            words[at.boilerplate] += len(text.split())
            depths[at.boilerplate] = at.depth
    enough = max(words.values(), default=0) / _WRAPPED
    inner = min((e for e, n in words.items() if n >= enough), key=lambda e: (depths[e], -words[e]), default=None)
    wrappers = {None}
    while inner:
        wrappers.add(inner)
        inner = around[inner.parent].boilerplate if inner.parent in around else None
    return wrappers


def _word_weight(names: frozenset, boilerplate: bool, weights: ContentWeights) -> float:
    """Boilerplate inside the wrappers decides; otherwise the strongest sign of content does."""
    known = [weights.names[n] for n in names - _NEUTRAL if n in weights.names]
    return min(known) / 50 if boilerplate else max(0.1, min(1.0, max(known, default=0.0)))


def main_text(page: str | None, weights: ContentWeights) -> str:
    """Text of the best stretch, in page order, with all white space as single spaces."""
    total = start_total = 0.0
    best, best_span, start = 0.0, (0, 0), 0
    pieces: list[tuple[str, bool]] = []
    cache: dict[tuple[frozenset, bool], float] = {}
    tokens = list(_tokens(page or ""))
    around = _surroundings(tokens, weights)
    wrappers = _wrappers(tokens, around)
    blocks = _block_features(tokens)
    # Words without boilerplate names: those with content names, and all.
    named = plain = 0
    for tag, element, text in tokens:
        if not tag and around[element].boilerplate in wrappers:
            n = len(text.split())
            plain += n
            named += n * (around[element].content and not around[element].closed)
    marked = named > 0 and named >= _MARKED * plain
    for tag, element, text in tokens:
        if tag:
            total += weights.tags.get(tag, -0.02)
            pieces.append(("" if tag in _INLINE else " ", True))
        else:
            boilerplate = around[element].boilerplate not in wrappers
            key = element.names, boilerplate
            if boilerplate or around[element].content:
                weight = cache.get(key)
                if weight is None:
                    weight = cache[key] = _word_weight(*key, weights)
            elif marked:
                weight = -1.0
            else:
                features, _ = blocks.get(_block_of(element)[0], ((), 0))
                weight = max(-1.0, min(1.0, sum(weights.blocks.get(f, 0.0) for f in features)))
            total += weight * len(text.split())
            pieces.append((text, not boilerplate))
        if total - start_total > best:
            best, best_span = total - start_total, (start, len(pieces))
        if total < start_total:
            start_total, start = total, len(pieces)
    kept = "".join(text if good else " " for text, good in pieces[slice(*best_span)])
    return " ".join(html.unescape(kept).split())


def main_text_column(page: Column, weights: ContentWeights | None = None) -> Column:
    """Main text of each whole page; empty if the page is missing or has none."""
    learned = weights or learn_weights(PAGES)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py(), learned) for x in batch], pa.string())

    return extract(page)
