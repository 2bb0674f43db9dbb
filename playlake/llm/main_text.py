"""Main text of web pages: parser events, text-to-tag ratios, Gaussian smoothing and clustering.

The parser's events are cut into lines at block elements.  Each line has a ratio of
characters to tags; smoothed along the page, high ratios cluster where the article
is.  The cluster with most text names the content region: the article or main
element around it, or else the lines from its first to its last.  Lines within menus,
adverts, forms, comments and the like don't count, unless such an element turns out to hold the page's content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is never content.
NEVER = frozenset("head title script style noscript template button select option textarea iframe object svg canvas".split())
#: Elements that are not content unless they enclose it.
ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Names in class, id and role attributes that mark an element as not content unless it encloses it.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead footer sidebar complementary "
    "cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login search share sharing social related recommended comment comments discussion disqus reply replies "
    "respond pagination pager toolbar widget skip contentinfo form hidden".split()
)
#: Words that a name may have besides: "site-footer" and "comment-list" are marks, "has-sidebar" and "related-work" are none.
PLACE_WORDS = frozenset(
    "site left right top bottom main primary secondary list item area section box block container wrapper wrap inner outer bar links buttons posts articles slot unit".split()
)
#: Names of readers' answers, which can be longer than the text they answer.
ANSWER_WORDS = frozenset("comment comments discussion disqus reply replies respond".split())
#: Words that mark an element whatever else its name holds, as in "reader-comments" or "ad-300x250".
SURE_WORDS = frozenset("ad ads adsense advert adverts advertisement advertising sponsored comments disqus replies".split())
#: Words of names that tell an element's state instead: "has-comments", "ad-free".
STATE_WORDS = frozenset("has no not with without show hide open closed enabled disabled free on off".split())
WORD = re.compile(r"[a-z]+")

#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
#: Start tags that end an open element: the elements that they end, and those beyond which they end none.
IMPLIED_ENDS = {tag: (frozenset({"p"}), frozenset("table caption td th button object template".split())) for tag in ENDS_PARAGRAPH} | {
    "li": (frozenset({"li"}), frozenset("ul ol menu".split())),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (frozenset({"td", "th"}), frozenset({"table"})),
    "th": (frozenset({"td", "th"}), frozenset({"table"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "tbody": (frozenset("thead tbody tfoot".split()), frozenset({"table"})),
    "tfoot": (frozenset("thead tbody tfoot".split()), frozenset({"table"})),
    "option": (frozenset({"option"}), frozenset({"select"})),
}


def marks(value: str) -> set[str]:
    """The words by which names in an attribute mark an element as not content."""
    found = set()
    for name in (set(WORD.findall(name)) for name in value.lower().split()):
        if name <= ASIDE_WORDS | PLACE_WORDS:
            found |= name & ASIDE_WORDS
        elif name.isdisjoint(STATE_WORDS):
            found |= name & SURE_WORDS
    return found


@dataclass
class Aside:
    """An element that looks like no content: whether it holds a main element, and whether it holds readers' answers."""

    holds_main: bool = False
    answers: bool = False


@dataclass
class Line:
    """Text of a line, number of tags before it, and elements around it (0 for none): the outermost article or main, the innermost block and aside."""

    text: str
    tags: int
    region: int
    block: int
    aside: int


@dataclass
class Element:
    """An open element: whether its text never counts, and what was around it."""

    tag: str
    never: bool
    region: int
    block: int
    aside: int


class PageLines(HTMLParser):
    """Collects the lines of a page and the elements that look like no content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Element] = []
        self.named: Counter[str] = Counter()
        self.skipped = 0
        self.region = self.block = self.aside = 0
        #: The block around each block, and the aside around each aside, in the order of their start tags.
        self.outer_block: dict[int, int] = {}
        self.outer_aside: dict[int, int] = {}
        self.asides: dict[int, Aside] = {}
        self.number = 0
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.region, self.block, self.aside))
            self.tags = 0
        self.parts.clear()

    def is_never(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        shown = tag in ("html", "body", "article", "main") and not self.region
        return tag in NEVER or not shown and any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    def as_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> Aside | None:
        """What the element is if it looks like no content."""
        if tag in ASIDE or tag == "header" and not self.region:
            return Aside()
        named = {"class", "id", "role"}
        if tag in ("html", "body", "article", "main") and not self.region:
            named = {"role"}
        elif tag in HEADINGS or tag == "p":
            named = {"class", "role"}
        found = set().union(*(marks(value) for name, value in attrs if name in named and value))
        if self.region or tag in HEADINGS:
            found.discard("header")
        return Aside(answers=not found.isdisjoint(ANSWER_WORDS)) if found else None

    def end_implied(self, tag: str) -> None:
        """Close what HTML closes without an end tag when ``tag`` starts, such as the paragraph before a paragraph."""
        ended, bounds = IMPLIED_ENDS.get(tag, ((), ()))
        if not any(self.named[x] for x in ended):
            return
        for element in reversed(self.open):
            if element.tag in ended:
                self.handle_endtag(element.tag)
                return
            if element.tag in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self.end_implied(tag)
        self.tags += not self.skipped
        if tag in VOID:
            return
        never = not self.skipped and self.is_never(tag, attrs)
        aside = None if self.skipped or never else self.as_aside(tag, attrs)
        if aside and tag in INLINE:
            self.end_line()
        self.open.append(Element(tag, never, self.region, self.block, self.aside))
        self.named[tag] += 1
        self.skipped += never
        self.number += 1
        if aside:
            self.asides[self.number] = aside
            self.outer_aside[self.number] = self.aside
            self.aside = self.number
        if tag == "main" and not self.skipped:
            around = self.aside
            while around and not self.asides[around].holds_main:
                self.asides[around].holds_main = True
                around = self.outer_aside[around]
        if tag in ("article", "main"):
            self.region = self.region or self.number
        if tag not in INLINE and tag != "p" and tag not in HEADINGS:
            self.outer_block[self.number] = self.block
            self.block = self.number

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        while self.named[tag]:
            last = self.open.pop()
            self.named[last.tag] -= 1
            self.skipped -= last.never
            if last.aside != self.aside:
                self.end_line()
            self.region, self.block, self.aside = last.region, last.block, last.aside
            if last.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)

    def content_lines(self) -> list[Line]:
        """The lines outside of menus, adverts and the like.

        An element that encloses the main element is none of these, nor is one with the page's only articles or, on
        a page without any, with most of its text.
        """
        closed = {number for number, aside in self.asides.items() if not aside.holds_main}
        articles = any(x.region for x in self.lines)
        total = sum(len(x.text) for x in self.lines)
        while True:
            outermost = {0: 0}  # closed aside around each aside
            for number, around in self.outer_aside.items():
                outermost[number] = outermost[around] or (number if number in closed else 0)
            kept = [x for x in self.lines if not outermost[x.aside]]
            if len(kept) == len(self.lines) or any(x.region for x in kept):
                return kept
            held: Counter[int] = Counter()
            for line in self.lines:
                outer = outermost[line.aside]
                # an element within an article doesn't enclose it
                if outer and (not articles or line.region and outer < line.region):
                    held[outer] += len(line.text)
            large = [n for n, chars in held.most_common() if articles or 2 * chars > total and not self.asides[n].answers]
            if not large:
                return kept
            closed.remove(large[0])

    def within(self, blocks: set[int]) -> set[int]:
        """The smallest block around all of ``blocks``, and the blocks in it."""
        first, last = min(blocks), max(blocks)
        around = {0, first}
        while first:
            first = self.outer_block[first]
            around.add(first)
        while last not in around:
            last = self.outer_block[last]
        inside = {last}
        for number, outer in self.outer_block.items():
            if outer in inside:
                inside.add(number)
        return inside


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian mean of each value and its neighbours; at the ends, of those there are."""
    reach = max(1, round(3 * sigma))
    weight = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * sigma**2))
    middle = slice(reach, reach + len(values))
    return np.convolve(values, weight)[middle] / np.convolve(np.ones(len(values)), weight)[middle]


def main_text(html: str | None, sigma: float = 1.0, share: float = 0.5) -> str:
    """The main text of one page; empty for a null page or one without content.

    A line is dense if its smoothed ratio is at least ``share`` of the page's mean.  The text goes from the first to the last of
    the outermost articles or mains with dense lines; on a page that has its text elsewhere, from the first to the
    last dense line of the block around the largest cluster.
    """
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.content_lines()
    if not lines:
        return ""
    size = np.array([len(x.text) for x in lines])
    ratio = smooth(size / np.maximum([x.tags for x in lines], 1), sigma)
    dense = ratio >= share * ratio.mean()
    region = np.array([x.region for x in lines])
    if 2 * size[dense & (region > 0)].sum() >= size[dense & (region == 0)].sum():
        wanted = np.isin(region, region[dense & (region > 0)])
    else:
        cluster = np.cumsum(np.concatenate(([0], dense[1:] != dense[:-1])))
        inside = np.flatnonzero(cluster == np.bincount(cluster, size * dense).argmax())
        own = {lines[i].block for i in inside}
        around = parser.within(own)
        wanted = np.array([x.block in around for x in lines]) & dense
        wanted |= np.array([x.block in own for x in lines])
    found = np.flatnonzero(wanted)
    return " ".join(x.text for x in lines[found[0] : found[-1] + 1])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The given rows with ``html`` replaced by text, the page's main text, and n_chars, its code points.

    Other columns stay, except for any that are named text or n_chars.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], [*kept, "text", "n_chars"])

    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html))
    schema = rows.drop(html).schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(extract, schema)
