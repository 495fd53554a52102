"""The main text of web pages.

The standard library's parser streams a page's tags and text, which are gathered into lines, one per
block element. Parts that never hold the article (menus, footers, forms and the like) are left out by
their tags. Parts whose class or id speaks of such things are left out too, unless they turn out to be
wrapped around the article. The ratio of text to tags per line, smoothed with a Gaussian, is then
split into a low and a high cluster; the high lines show which container of the page is the article,
and its lines are the main text, short ones included.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Gaussian weights of a line and its neighbours up to two lines away (standard deviation 1 line).
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2) / np.exp(-0.5 * np.arange(-2, 3) ** 2).sum()

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr img br".split()
)
CONTAINERS = frozenset("article main section div body td".split())
SKIPPED_TAGS = frozenset(
    "head nav footer aside form script style noscript template button select textarea iframe svg object canvas dialog menu".split()
)
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
# Words in a class or id that mark a part as something other than the article, or as its wrapper.
SKIPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent"
    " gdpr notice sidebar widget menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus share sharing"
    " social related recommended newsletter subscribe subscription popup modal overlay footer masthead pagination".split()
)
# Words that such names are combined with, as in "share-buttons".
LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box button buttons container content form group icons inline item items left links list"
    " panel posts right section signup slot stories top unit wrap wrapper".split()
)
# The author's own words, whatever they are named: generated heading ids repeat what the heading says.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# A tag that begins ends open ones of these kinds, up to the nearest of those.
ENDED_BY = {
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr", "table"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
}
ENDED_BY = {tag: tuple(frozenset(x.split()) for x in kinds) for tag, kinds in ENDED_BY.items()}
# Readers may write more than the author, so most of the text is no sign that these hold the article.
COMMENT_NAMES = frozenset("comment comments disqus".split())
# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Line:
    __slots__ = ("path", "parts", "tags", "heading", "marks")

    def __init__(self, path: tuple[int, ...], heading: bool, marks: tuple[int, ...]):
        self.path, self.parts, self.tags, self.heading, self.marks = path, [], 1, heading, marks


class _Page(HTMLParser):
    """Collects the lines of a page outside skipped parts, each with its enclosing containers."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.skipped_from = None
        self.path: tuple[int, ...] = ()
        self.tag_of = {}
        self.lines: list[_Line] = []
        self.line = None
        # Marked parts around the current place, where each begins in ``open``, and the words that marked it.
        self.marks: tuple[int, ...] = ()
        self.marked_from: list[int] = []
        self.mark_names: list[set[str]] = []
        # Tag and marks of the elements that hold whole articles.
        self.articles: list[tuple[str, tuple[int, ...]]] = []

    def _skips(self, tag: str, attrs: list) -> bool:
        if tag in SKIPPED_TAGS or (tag == "header" and "article" not in self.open and "main" not in self.open):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        values = {k: v or "" for k, v in attrs}
        return "hidden" in values or values.get("role", "").lower() in SKIPPED_ROLES

    def _names(self, tag: str, attrs: list) -> set[str]:
        """Words in an element's names that speak of something other than the article.

        Inside an article they count only if a name says nothing else, and never for its prose.
        """
        names = [{w.lower() for w in _NAME_WORDS.findall(n)} for k, v in attrs if k in ("class", "id") for n in (v or "").split()]
        if names and ("article" in self.open[:-1] or "main" in self.open[:-1]):
            names = [n for n in names if tag not in PROSE and n <= SKIPPED_NAMES | LAYOUT_NAMES]
        return set().union(*names) & SKIPPED_NAMES

    def _mark(self, tag: str, attrs: list) -> None:
        """Note an element that holds an article, or a part that is named like something else."""
        names = self._names(tag, attrs)
        if tag == "main" or (tag == "article" and not names):
            self.articles.append((tag, self.marks))
        elif names and tag not in ("html", "body", "article"):
            self.marks, self.line = (*self.marks, len(self.mark_names)), None
            self.marked_from.append(len(self.open) - 1)
            self.mark_names.append(names)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if self.skipped_from is None and tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in ("p", "li") and tag in self.open and self.open[-1] not in CONTAINERS:
            # A new paragraph or item ends an open one.
            nearest = max(i for i, t in enumerate(self.open) if t == tag)
            if not any(t in CONTAINERS or t in ("ul", "ol") for t in self.open[nearest:]):
                self._close_from(nearest)
        if tag in ENDED_BY:
            ended, within = ENDED_BY[tag]
            for i in reversed(range(len(self.open))):
                if self.open[i] in ended:
                    self._close_from(i)
                    break
                if self.open[i] in within:
                    break
        self.open.append(tag)
        if self.skipped_from is None and self._skips(tag, attrs):
            self.skipped_from, self.line = len(self.open) - 1, None
        if self.skipped_from is not None:
            return
        self._mark(tag, attrs)
        if tag in CONTAINERS:
            self.tag_of[len(self.tag_of)] = tag
            self.path = (*self.path, len(self.tag_of) - 1)
        if tag not in INLINE:
            self.line = None
        elif self.line:
            self.line.tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self.open:
            self._close_from(max(i for i, t in enumerate(self.open) if t == tag))

    def _close_from(self, at: int) -> None:
        gone = self.open[at:]
        del self.open[at:]
        if self.skipped_from is not None:
            if at > self.skipped_from:
                return
            gone, self.skipped_from = gone[: self.skipped_from - at], None
        while self.marked_from and self.marked_from[-1] >= at:
            self.marked_from.pop()
            self.marks, self.line = self.marks[:-1], None
        closed = sum(t in CONTAINERS for t in gone)
        self.path = self.path[: len(self.path) - closed]
        if any(t not in INLINE for t in gone):
            self.line = None

    def handle_data(self, data: str) -> None:
        if self.skipped_from is not None:
            return
        if self.line is None:
            heading = any(t in ("h1", "h2") for t in self.open[-3:])
            self.line = _Line(self.path, heading, self.marks)
            self.lines.append(self.line)
        self.line.parts.append(data)


def _high_cluster(values: np.ndarray) -> np.ndarray:
    """Members of the upper of two clusters on a line, by repeated means."""
    low, high = values.min(), values.max()
    for _ in range(20):
        upper = values >= (low + high) / 2
        if upper.all():
            break
        moved = values[~upper].mean(), values[upper].mean()
        if moved == (low, high):
            break
        low, high = moved
    return upper


def _high_lines(lines: list[tuple[_Line, str]]) -> set[_Line]:
    """Lines with much text for their tags."""
    ratio = np.array([len(t) / x.tags for x, t in lines])
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), SMOOTHING, mode="valid")
    return {x for (x, _), c in zip(lines, _high_cluster(smooth)) if c}


def _without_marked(page: _Page, lines: list[tuple[_Line, str]]) -> list[tuple[_Line, str]]:
    """Lines outside marked parts, and inside those that are wrapped around the article."""
    wrappers: set[int] = set()
    for tag in ("main", "article"):
        around = [marks for t, marks in page.articles if t == tag]
        # Of several articles, those in the fewest marked parts count; others are teasers in a side part.
        fewest = min(map(len, around), default=0)
        wrappers.update(m for marks in around if len(marks) == fewest for m in marks)
    kept = lambda x: wrappers.issuperset(x.marks)
    if all(kept(x) for x, _ in lines):
        return lines
    high = _high_lines(lines)
    # Less text than in any one of the high lines is no article.
    least = min(len(t) for x, t in lines if x in high)
    outside = [(x, len(t)) for x, t in lines if kept(x)]
    inside = lambda x: any(page.tag_of[c] in ("article", "main") for c in x.path)
    in_article = sum(n for x, n in outside if inside(x))
    if in_article < least:
        # Where an article element has text, however short, parts beside it are not the article.
        for mark in {m for x in high if inside(x) or not in_article for m in x.marks}:
            most = 2 * sum(mark in x.marks for x in high) > len(high)
            if most and (sum(n for _, n in outside) < least or not page.mark_names[mark] & COMMENT_NAMES):
                wrappers.add(mark)
    return [(x, t) for x, t in lines if kept(x)]


def main_text(html: str) -> str:
    """Main text of one page: white space in a line becomes one blank, and so do line ends."""
    page = _Page()
    page.feed(_CUT_TAG.sub("", html))
    page.close()
    lines = [(x, t) for x in page.lines if (t := " ".join("".join(x.parts).split()))]
    lines = _without_marked(page, lines)
    if not lines:
        return ""
    chosen = _high_lines(lines)

    # The smallest container around all chosen lines, unless going deeper parts them from a heading.
    around: tuple[int, ...] = ()
    for container in min((x.path for x in chosen), key=len):
        deeper = (*around, container)
        inside = lambda x: x.path[: len(deeper)] == deeper
        if not all(map(inside, chosen)) or any(x.heading and x.path[: len(around)] == around and not inside(x) for x, _ in lines):
            break
        around = deeper
    whole = [i for i, c in enumerate(around) if page.tag_of[c] in ("article", "main")]
    if whole:
        around = around[: whole[-1] + 1]
    return " ".join(t for x, t in lines if x.path[: len(around)] == around)


def extract_text(html: Column | str) -> Column:
    """Main text of each page of an html column; null, empty and text-free pages give an empty text.

    A page is parsed as a whole, however long it is.
    """

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return F.arrow_udf(run, "string")(html)
