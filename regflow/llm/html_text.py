"""Main text of web pages by maximum-scoring subsequence.

A page is read as one sequence of words and tags.  Words score positive and
tags negative, by weights learned from pages whose markup names the article;
the contiguous run with the largest sum is the content region, found in one
linear scan.  Where the page marks that region as an article (or, failing that,
as its main part), the mark says where it begins and ends.  Elements that never
belong to an article (menus, forms, adverts, notices, reader comments, scripts)
are left out, unless they hold the article itself.  Where only an ambiguous
name speaks against an element, its words and tags decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.staging import bounded_sample

# Elements whose content is never shown as article text.
SKIPPED = frozenset(
    "audio button canvas datalist head iframe input label object script select style svg template textarea title "
    "video".split())
# Elements beside an article, which some pages also lay around it.
BESIDE = frozenset("aside dialog footer form menu nav noscript".split())
# Elements whose content is plain characters up to their own end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split())
# Elements that end where the next of their kind starts.
ITEMS = frozenset("dd dt li option td th tr".split())
# Start tags that close an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split())
# Elements that a document's head may hold; any other start tag ends it.
IN_HEAD = frozenset("base head link meta noscript script style template title".split())


def _names(words: str) -> re.Pattern[str]:
    """Matches a whole class, id or role that is one of the words, alone or with words for its place and shape."""
    return re.compile(
        r"(?:(?:site|page|main|primary|secondary|top|bottom|left|right|global|mobile|post|entry|article|user)[_-])*"
        rf"(?:{words})"
        r"(?:[_-](?:area|bar|banner|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|menu|message|"
        r"notice|outer|panel|popup|posts?|section|slot|title|unit|widget|wrap|wrapper|\d+))*", re.IGNORECASE)


# Names of page furniture anywhere, of furniture outside an article only, and of parts that may be either.
FURNITURE = _names(
    r"ads?|advert\w*|adsbygoogle|sponsor(?:s|ed)?|promos?|promotions?|cookies?|consent|gdpr|popup|modal|overlay|comments?|"
    r"commentlist|disqus(?:_thread)?|respond|repl(?:y|ies)|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|"
    r"(?:site|page)-header|newsletter|subscribe|signup|login|toolbar|pagination|pager|complementary|contentinfo|sr-only|"
    r"visually-hidden")
FRAME = _names("header|masthead|banner|side|topbar|top-bar|branding")
AMBIGUOUS = _names("alert|banner|hidden|notices?|recommended|related|search|share|sharing|social|widget")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<attributes2>[^>]*)(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|[\s"'/])(?:hidden(?=$|[\s=/])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""",
                     re.IGNORECASE)


@dataclass
class Event:
    """One step of a page: a tag, or the text between two tags."""

    tag: str = ""
    text: str = ""
    skipped: bool = False
    marked: int = 0  # number of the article element it stands in, or of the main part where no article is marked
    breaks: bool = False
    linked: bool = False
    doubtful: int = 0  # number of the outermost element around it that has an ambiguous name


@dataclass
class Part:
    """An element that is left out, may be, or names the article: its events, and the nearest furniture around it."""

    kind: str
    start: int
    around: Part | None
    stop: int = 0


@dataclass
class Weights:
    """Score of a word, of a linked word in an element with an ambiguous name, and of tags by name."""

    word: float = 1.0
    linked_word: float = -1.0
    tag: dict[str, float] = field(default_factory=dict)
    other_tag: float = -0.5


def _kind(name: str, attributes: str, inside_article: bool) -> str:
    """What an element is: never shown, furniture, a form, doubtful, an article, a main part, or (empty) plain content."""
    if name in SKIPPED:
        return "never"
    if name == "form":
        return "form"
    if name in BESIDE or (name == "header" and not inside_article):
        return "furniture"
    if name in ("main", "article"):
        return name
    if not attributes or name in ("html", "body"):
        return ""
    if _HIDDEN.search(attributes):
        return "furniture"
    names = [n for m in _ATTRIBUTE.finditer(attributes) for n in "".join(m.groups("")[1:]).split()]
    if any(FURNITURE.fullmatch(n) or (not inside_article and FRAME.fullmatch(n)) for n in names):
        return "furniture"
    return "doubtful" if any(map(AMBIGUOUS.fullmatch, names)) else ""


def _outermost(parts: list[Part], kinds: tuple[str, ...]) -> Iterator[Part]:
    """The parts of these kinds that lie in no other such part, in page order."""
    stop = 0
    for part in parts:
        if part.kind in kinds and part.stop > stop:
            yield part
            stop = part.stop


def _release_wrappers(page: list[Event], parts: list[Part]) -> None:
    """Turn furniture that is laid around the page's article into plain content.

    A form around an article, and anything around the main part, is a wrapper.
    So is all that stands around the longest article, unless what stands free
    is longer: then that article is a comment or a teaser.  Where nothing is
    marked, a form with most of the page's words is a wrapper.
    """
    forms = [p for p in parts if p.kind == "form"]
    marks = [p for p in parts if p.kind in ("main", "article")]
    if not forms and not any(m.around for m in marks):
        return
    # Parts come outermost first, so what holds for the part around one is known before.
    unseen: dict[int, bool] = {}
    for part in parts:
        unseen[id(part)] = part.kind == "never" or (part.around is not None and unseen[id(part.around)])
    marks = [m for m in marks if not unseen[id(m)]]
    for in_main in (True, False):
        released: set[int] = set()
        for mark in marks:
            part = mark.around if (mark.kind == "main") == in_main else None
            while part and id(part) not in released:
                released.add(id(part))
                if in_main or part.kind == "form":
                    part.kind = ""
                part = part.around
    words = np.concatenate([[0], np.cumsum([0 if e.tag else len(e.text.split()) for e in page])])

    def length(part: Part) -> int:
        return int(words[part.stop] - words[part.start])

    def shown(*hidden: str) -> int:
        return int(words[-1]) - sum(map(length, _outermost(parts, hidden)))

    if not marks:
        everything = shown("never")
        for form in forms:
            if 2 * length(form) > everything:
                form.kind = ""
        return
    hidden: dict[int, bool] = {}
    for part in parts:
        inside = part.around is not None and hidden[id(part.around)]
        hidden[id(part)] = inside or part.kind not in ("", "main", "article")
    free = [m for m in marks if not hidden[id(m)]]
    longest = max(marks, key=length)
    if hidden[id(longest)] and length(longest) > (max(map(length, free)) if free else shown("never", "form", "furniture")):
        part = longest.around
        while part:
            part.kind, part = "", part.around


class OpenTags:
    """The elements that are open at one place of a page, with the places of every name, so that each step is short."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, Part | None]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.wrappers: list[Part] = []

    def open(self, name: str, part: Part | None) -> None:
        self.places[name].append(len(self.tags))
        if name not in INLINE:
            self.blocks.append(len(self.tags))
        if part and part.kind not in ("main", "article"):
            self.wrappers.append(part)
        self.tags.append((name, part))

    def close(self, place: int, at: int) -> None:
        """Close the element at ``place`` and all inside it; they end before event ``at``."""
        while len(self.tags) > place:
            name, part = self.tags.pop()
            self.places[name].pop()
            if name not in INLINE:
                self.blocks.pop()
            if part:
                part.stop = at
                if part.kind not in ("main", "article"):
                    self.wrappers.pop()

    def ended_by(self, name: str) -> int | None:
        """Place of the element that an end tag closes; a stray inline one never closes the blocks around it."""
        if not self.places[name]:
            return None
        place = self.places[name][-1]
        return None if name in INLINE and self.blocks and self.blocks[-1] > place else place

    def ended_by_start(self, name: str) -> int | None:
        """Place of the element that a start tag closes: the head, an open paragraph, or the item before."""
        if name not in IN_HEAD and self.places["head"]:
            return self.places["head"][0]
        block = len(self.blocks) - 1
        if name in ENDS_PARAGRAPH:
            return self.blocks[block] if block >= 0 and self.tags[self.blocks[block]][0] == "p" else None
        if name in ITEMS:
            while block >= 0 and self.tags[self.blocks[block]][0] == "p":
                block -= 1
            return self.blocks[block] if block >= 0 and self.tags[self.blocks[block]][0] == name else None
        return None


def events(page: str) -> list[Event]:
    """The page's tags and texts in order, each marked with whether it stands in a skipped element or an article."""
    out: list[Event] = []
    parts: list[Part] = []
    tags = OpenTags()
    at = 0

    def add(tag: str, text: str = "", breaks: bool = False) -> None:
        out.append(Event(tag, text, breaks=breaks, linked=bool(tags.places["a"])))

    def text(until: int) -> None:
        if until > at:
            add("", page[at:until])

    while match := _TOKEN.search(page, at):
        text(match.start())
        at = match.end()
        name = (match["name"] or match["name2"] or "").lower()
        if not name:
            continue
        if match["end"] or match["end2"]:
            add("/" + name, "", name not in INLINE)
            if (place := tags.ended_by(name)) is not None:
                tags.close(place, len(out))
            continue
        while (place := tags.ended_by_start(name)) is not None:
            tags.close(place, len(out))
        if name not in VOID:
            kind = _kind(name, match["attributes"] or match["attributes2"] or "", bool(tags.places["article"]))
            part = None
            if kind:
                part = Part(kind, len(out), tags.wrappers[-1] if tags.wrappers else None)
                parts.append(part)
            tags.open(name, part)
        add(name, "", name not in INLINE)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.IGNORECASE).search(page, at)
            stop = end.start() if end else len(page)
            text(stop)
            at = stop
    text(len(page))
    tags.close(0, len(out))
    _release_wrappers(out, parts)
    for part in _outermost(parts, ("never", "furniture", "form")):
        for e in out[part.start:part.stop]:
            e.skipped = True
    for number, part in enumerate(_outermost(parts, ("doubtful",)), 1):
        for e in out[part.start:part.stop]:
            e.doubtful = number
    shown = ([p for p in _outermost(parts, (kind,)) if not out[p.start].skipped] for kind in ("article", "main"))
    for number, part in enumerate(next(filter(None, shown), []), 1):
        for e in out[part.start:part.stop]:
            e.marked = number
    return out


def skip_doubtful(page: list[Event], weights: Weights) -> None:
    """Skip the elements with ambiguous names whose tags and linked words outweigh their other words."""
    sums: Counter[int] = Counter()
    for e in page:
        if e.doubtful and not e.skipped:
            sums[e.doubtful] += weights.tag.get(e.tag.strip("/"), weights.other_tag) if e.tag else \
                len(e.text.split()) * (weights.linked_word if e.linked else weights.word)
    for e in page:
        e.skipped |= e.doubtful > 0 and sums[e.doubtful] <= 0


def scores(page: list[Event], weights: Weights) -> np.ndarray:
    """Score of every event: its words' or its tag's weight; skipped parts count neither way."""
    return np.array([0.0 if e.skipped else weights.tag.get(e.tag.strip("/"), weights.other_tag) if e.tag else
                     len(e.text.split()) * weights.word for e in page])


def best_run(values: np.ndarray) -> tuple[int, int]:
    """Bounds of the contiguous run with the largest sum, the longest of equal ones; (0, 0) if none is positive."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    lowest = np.minimum.accumulate(total)
    gain = total - lowest
    if gain.max() <= 0:
        return 0, 0
    stop = int(len(gain) - 1 - np.argmax(gain[::-1]))
    return int(np.argmax(total[:stop + 1] == lowest[stop])), stop


def content(page: list[Event], weights: Weights) -> list[Event]:
    """The page's content region: the best-scoring run, completed to the elements that mark it as an article.

    Where at least a third of the run's words stand in marked elements, these
    are taken whole and nothing beside them: lists and tables at an article's
    ends cost more than their words score.
    """
    start, stop = best_run(scores(page, weights))
    run = page[start:stop]
    words: Counter[int] = Counter()
    for e in run:
        if not e.tag and not e.skipped:
            words[e.marked] += len(e.text.split())
    marks = {m for m, n in words.items() if m and n}
    if not marks or 3 * (words.total() - words[0]) < words.total():
        return run
    return [e for e in page if e.marked in marks or e.breaks]


def main_text(page: str | None, weights: Weights) -> str:
    """The article's text: references decoded, white space in a block folded, blocks joined by one space."""
    steps = events(page or "")
    if not steps:
        return ""
    skip_doubtful(steps, weights)
    pieces: list[str] = []
    for e in content(steps, weights):
        if e.tag:
            pieces.append(" " if e.breaks else "")
        elif not e.skipped:
            pieces.append(html.unescape(e.text))
    return " ".join("".join(pieces).split())


def learn(pages: list[str]) -> Weights:
    """Weights from pages that mark their article themselves.

    A tag costs the more the larger its share outside articles: link and list
    tags, which fill menus, cost most, paragraphs next to nothing.  Tags that
    these pages lack cost half a word.
    """
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for page in pages:
        steps = events(page)
        if any(e.marked for e in steps):
            for e in steps:
                if e.tag:
                    (inside if e.marked and not e.skipped else outside)[e.tag.strip("/")] += 1
    return Weights(tag={n: -0.01 - outside[n] / (inside[n] + outside[n]) for n in inside | outside})


def fit(pages: DataFrame, id_col: str, html_col: str, max_pages: int = 500, max_characters: int = 100_000) -> Weights:
    """Learn weights from at most ``max_pages`` pages of up to ``max_characters`` that hold an ``article`` element."""
    usable = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("page")) \
        .where(F.col("page").contains("<article") & F.col("id").isNotNull() & (F.length("page") <= max_characters))
    chosen = bounded_sample(usable.select("id"), "id", max_pages).distinct()
    return learn(sorted(row.page for row in usable.join(F.broadcast(chosen), "id").collect()))


def extract_text(weights: Weights, page: Column) -> Column:
    """:func:`main_text` of each whole page; an empty string for a null or empty one."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(page)
