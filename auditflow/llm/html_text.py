"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of the page becomes a line.  Elements
that never hold the article (menus, notices, forms and the like, known by
their tag, role, class or id) leave a run of empty lines instead.  Text
lengths are then summed over a sliding window of lines: where the sum surges
from nothing the text begins, where it dives to nothing it ends, and the
lines between are kept.

Class names and ids count as a whole: ``comment-list`` is a list of comments,
while ``no-comments`` or ``has-sidebar`` only describe an article.  An element is
not dropped for its name if it is an article itself, or if it holds most of the
page's text and hardly any is left without it.

If the page marks its article (``article``, ``main`` or a role of that
name), only lines inside count, and any text makes a surge, so that short
headings and last lines stay.  On other pages a stretch must reach a fair
length once, and text inside links does not count towards it; if none does,
the longest stretch is kept.  Short stretches around it stay if they lie in the
same element, or if they read like text (headings, paragraphs, whole sentences)
and lie in the part of the page that surrounds it: the largest element around it
without a menu, page header or footer.

White space inside a block, line breaks included, becomes one space, and
character references are decoded.  A link without its end tag is no link.  Null
and empty pages have no text; repeated rows are extracted each for itself; an
empty table gives an empty result.  Only the named columns are read.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.pieces import utf8_values
from auditflow.llm.workers import map_batches

WINDOW = 3
LEAST_PEAK = 140  # characters of running text in a window, without links

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|object)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>|<[a-z][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre search section summary table tbody tfoot thead tr ul".split())
# Elements without closing tags, or whose closing tag is often left out.
_OPEN_ENDED = frozenset("p li dt dd hr tr tbody tfoot thead caption".split())
# Elements that hold a part of a text; what they lie in holds the text.
_PARTS = _OPEN_ENDED | frozenset(
    "blockquote center details dl figcaption figure h1 h2 h3 h4 h5 h6 ol pre summary table "
    "ul".split())
_SPACES = frozenset("br td th option".split())
_NEVER = frozenset("aside button dialog footer form menu nav search".split())
_ARTICLE = frozenset(("article", "main"))
_NEVER_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split())
# Words that name elements beside an article, in class names and ids.
_NEVER_NAMES = frozenset(
    "ad ads adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments commentlist consent cookie cookies disqus footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice notices notification overlay pager pagination popup "
    "promo promoted recommended related replies share sharing sidebar signup skip social "
    "sponsor sponsored subscribe teaser toolbar widget".split())
# Words that may stand beside those without changing what the element is.
_NEUTRAL_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form "
    "global group icons inner item items left link links list main outer page panel post posts "
    "primary right secondary section site text thread top wrap wrapper".split())
_ARTICLE_NAMES = frozenset("article content entry post text".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose text is prose even if it is short.
_PROSE = frozenset("blockquote dd figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
_SENTENCE = re.compile(r"[.!?:\u2026][\"')\]\u00bb\u201d\u2019]*$")
_SMALL_PRINT = re.compile(r"\u00a9|\(c\)|copyright|rights reserved", re.I)
_PAGE_PARTS = frozenset("nav navigation menu menubar navbar footer header contentinfo masthead".split())


def _names(attributes: dict[str, str]) -> list[set[str]]:
    """The words of every class name and of the id, without modifiers after ``--``."""
    return [{part.lower() for part in _NAME_PARTS.findall(name.partition("--")[0])}
            for key in ("class", "id") for name in attributes.get(key, "").split()]


class _Kind(NamedTuple):
    """What an element is for the text in it."""

    away: bool  # beside the article, by tag or role
    named: bool  # beside the article, by class or id
    article: bool
    page_part: bool  # a menu, page header or footer


def _kind(tag: str, attributes: dict[str, str], in_article: bool) -> _Kind:
    role = attributes.get("role", "").lower()
    if tag in _NEVER or role in _NEVER_ROLES or tag == "header" and not in_article:
        return _Kind(True, False, False, not in_article and not _PAGE_PARTS.isdisjoint((tag, role)))
    if tag in _ARTICLE or role in _ARTICLE:
        return _Kind(False, False, True, False)
    if tag in ("html", "body") or not attributes:
        return _Kind(False, False, False, False)
    never = [words for words in _names(attributes)
             if words - _NEUTRAL_NAMES and words <= _NEVER_NAMES | _NEUTRAL_NAMES
             or not in_article and "header" in words and words - {"header"} <= _NEUTRAL_NAMES
             and words.isdisjoint(_ARTICLE_NAMES)]
    parts = not in_article and any(not _PAGE_PARTS.isdisjoint(words) for words in never)
    return _Kind(False, bool(never), False, parts)


class Line(NamedTuple):
    """One block of text on a page."""

    text: str = ""
    plain: int = 0  # characters, or none if most of them are links
    inside: bool = False  # an article
    parent: int = 0  # the element that holds it
    beside: int = 0  # the element around it whose name puts it beside the article
    prose: bool = False


class _Open(NamedTuple):
    tag: str
    kind: _Kind
    parent: int  # of the text inside


class _Page:
    """A page as lines of text."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self.outer: dict[int, int] = {0: 0}  # element around each element that holds text
        self.with_page_parts = {0}
        self._parts: list[str] = []
        self._linked = 0
        self._link = False
        self._stack: list[_Open] = []
        self._opened: Counter = Counter()
        self._beside = 0
        self._block = ""
        self._read(page)

    def _read(self, page: str) -> None:
        # No tag ends after the last ">", so nothing beyond it is searched for tags.
        tokens = list(_TOKEN.finditer(page, 0, page.rfind(">") + 1))
        links = [not token[2] for token in tokens if (token[3] or "").lower() == "a"]
        away = articles = end = link = 0
        for token in tokens:
            if not away and token.start() > end:
                self._add(page[end:token.start()])
            end = token.end()
            tag = (token[3] or "").lower()
            if tag == "a":
                link += 1
                self._link = links[link - 1] and link < len(links) and not links[link]
            elif tag in _SPACES:
                self._parts.append(" ")
            if tag not in _BLOCKS and tag not in _NEVER:
                continue
            if tag in _BLOCKS:
                self._end_line(articles > 0)
                while self._stack and self._stack[-1].tag in _OPEN_ENDED:  # its end is implied
                    away -= self._close().away
                self._block = "" if token[2] else tag
            if token[2]:
                left = self._opened[tag] - 1
                while self._opened[tag] > left >= 0:  # elements inside end with it
                    closed = self._close()
                    away -= closed.away
                    articles -= closed.article
                continue
            attributes = {m[1].lower(): m[2] or m[3] or m[4] or ""
                          for m in _ATTRIBUTE.finditer(token[4])} if token[4] else {}
            kind = _kind(tag, attributes, articles > 0)
            if tag in _OPEN_ENDED and not (kind.away or kind.named):
                continue
            if kind.away and not away:
                self.lines.extend([Line()] * WINDOW)
            away += kind.away
            articles += kind.article
            self._open(tag, kind, token.end())
        if not away:
            self._add(page[end:])
        self._end_line(articles > 0)

    def _open(self, tag: str, kind: _Kind, number: int) -> None:
        outer = self._parent()
        if kind.page_part:
            around = outer
            while around not in self.with_page_parts:
                self.with_page_parts.add(around)
                around = self.outer[around]
        holds_text = tag not in _PARTS or kind.named
        if holds_text:
            self.outer[number] = outer
            if tag in ("html", "body"):
                self.with_page_parts.add(number)
        if kind.named and not self._beside:
            self._beside = number
        self._stack.append(_Open(tag, kind, number if holds_text else outer))
        self._opened[tag] += 1

    def _close(self) -> _Kind:
        """Leave the innermost element."""
        closed = self._stack.pop()
        self._opened[closed.tag] -= 1
        if closed.kind.named and self._beside == closed.parent:
            self._beside = 0
        return closed.kind

    def _parent(self) -> int:
        return self._stack[-1].parent if self._stack else 0

    def _add(self, text: str) -> None:
        self._parts.append(text)
        if self._link:
            self._linked += len(text.strip())

    def _end_line(self, in_article: bool) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split()) if self._parts else ""
        if text:
            plain = len(text) - self._linked
            prose = self._block in _PROSE or _SENTENCE.search(text[-9:]) is not None
            self.lines.append(Line(
                text, plain if 2 * plain > len(text) else 0, in_article, self._parent(), self._beside,
                prose and not (len(text) < LEAST_PEAK and _SMALL_PRINT.search(text))))
        self._parts, self._linked = [], 0

    def without_named(self) -> list[Line]:
        """The lines, with gaps for the elements whose names put them beside the article."""
        held: Counter = Counter()
        for line in self.lines:
            held[line.beside] += line.plain
        most = max(held, key=held.get, default=0)
        main = most if held[0] < LEAST_PEAK and 2 * held[most] > held.total() else 0
        out: list[Line] = []
        gap = 0
        for line in self.lines:
            if line.beside in (0, main):
                out.append(line)
            elif line.beside != gap:
                out.extend([Line()] * WINDOW)
            gap = line.beside
        return out

    def surroundings(self, element: int) -> int:
        """The largest element around one that holds no menu, page header or footer."""
        while self.outer[element] not in self.with_page_parts:
            element = self.outer[element]
        return element

    def lies_in(self, element: int, around: set[int]) -> bool:
        while element and element not in around:
            element = self.outer[element]
        return element in around


def stretches(lengths: list[int]) -> list[tuple[int, int, int]]:
    """Runs of lines between a surge and a dive: (start, end, largest window sum)."""
    found, start, peak = [], None, 0
    padded = lengths + [0] * WINDOW
    total = sum(padded[:WINDOW])
    for line in range(len(lengths) + 1):
        if start is None and total and padded[line]:
            start, peak = line, 0
        if start is not None:
            peak = max(peak, total)
            if not total or line == len(lengths):
                found.append((start, line, peak))
                start = None
        if line < len(lengths):
            total += (padded[line + WINDOW] if line + WINDOW < len(padded) else 0) - padded[line]
    return found


def main_text(page: str) -> str:
    """The page's main text, one block a line; empty if it has none."""
    read = _Page(page)
    lines = read.without_named()
    if any(line.inside for line in lines):
        return "\n".join(line.text for line in lines if line.inside and line.text)
    found = stretches([line.plain for line in lines])
    kept = [own for own in found if own[2] >= LEAST_PEAK] or sorted(
        found, key=lambda own: -own[2])[:1]
    parents = {_main_parent(lines[start:end]) for start, end, _ in kept}
    around = {read.surroundings(parent) for parent in parents} - {0}
    short = [(line, line + 1, 0) for own in found if own not in kept for line in range(*own[:2])
             if lines[line].parent in parents
             or lines[line].prose and read.lies_in(lines[line].parent, around)]
    return "\n".join(line.text for start, end, _ in sorted(kept + short)
                     for line in lines[start:end] if line.text)


def _main_parent(lines: list[Line]) -> int:
    """The element that holds most of the running text of some lines."""
    lengths: Counter = Counter()
    for line in lines:
        lengths[line.parent] += line.plain
    return lengths.most_common(1)[0][0]


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                 carried: Sequence[str] = ()) -> DataFrame:
    """Id column, the ``carried`` columns and ``text`` of every page."""
    rows = pages.select(F.col(html_col).alias("html"), id_col, *carried)

    def run(batches):
        for batch in batches:
            texts = [main_text(page.decode()) for page in utf8_values(batch.column(0))]
            yield pa.record_batch([*batch.columns[1:], pa.array(texts, pa.string())],
                                  [*batch.schema.names[1:], "text"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[1:])
    return map_batches(rows, run, f"{kept}, text string")
