"""Extract the main text of web pages from the distribution of text over their lines.

Markup is stripped and every block element becomes a line. Lines of page
furniture (menus, forms, adverts, comments and the like) count as empty. If
most of the other text stands in marked articles, these are the result. On other
pages the text lengths are summed over a sliding window of lines; where the sum surges from
nothing, running text begins, and where it dives back to nothing, it ends. The
stretches with the highest sums show which element holds the article, and all
text of that element is kept, short lines between furniture included.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
#: Elements that end the line before them and start a new one.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no article text, wherever they stand.
_FURNITURE = frozenset("nav footer aside button dialog menu head".split())
#: Words in a class, id or role that mark such an element.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Names that start so tell what an element has or is about, not what it is.
_TRAITS = ("category-", "has-", "no-", "tag-", "with-")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_ARTICLES = frozenset(("article", "main"))
_CELLS = frozenset("td th caption table".split())
_ROWS = frozenset("td th tr tbody thead tfoot caption table".split())
_LISTS = _CELLS | {"ul", "ol", "menu", "dl"}
#: Start tags that end an open element of their kind: which ones, and what shields them.
_IMPLIED_ENDS = {
    "li": (frozenset(("li",)), _LISTS),
    "dt": (frozenset(("dt", "dd")), _LISTS),
    "dd": (frozenset(("dt", "dd")), _LISTS),
    "td": (frozenset(("td", "th")), frozenset(("table",))),
    "th": (frozenset(("td", "th")), frozenset(("table",))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
}
_PARAGRAPH = frozenset(("p",))
#: Elements that hold a whole text; others, such as paragraphs and lists, are parts of one.
_CONTAINERS = frozenset("article body center div fieldset form html main section td".split())
#: Elements nested more deeply stand beside each other, as in browsers.
_DEEPEST = 512
_WINDOW = 3
#: A stretch of text is a main one if its peak reaches this part of the highest.
#: So does an article inside an element named like furniture, by its length.
_PEAK = 0.2


class _Element:
    """An element of a page.

    ``text`` counts the characters in it, ``size`` those that are not furniture, and
    ``longest`` those of its longest article.
    """

    __slots__ = ("tag", "parent", "names", "suspect", "furniture", "in_article", "depth", "text", "size", "longest")

    def __init__(self, tag: str, parent: _Element | None, attributes: str = "") -> None:
        self.tag, self.parent = tag, parent
        self.names = _furniture_names(attributes) if attributes and tag not in ("html", "body") else []
        within = parent is not None and parent.in_article
        self.suspect = bool(self.names) or tag == "form" or (tag == "header" and not within)
        self.furniture = tag in _FURNITURE or (parent is not None and parent.furniture)
        self.in_article = within or tag in _ARTICLES
        self.depth = parent.depth + 1 if parent is not None else 0
        self.text = self.size = self.longest = 0


def _furniture_names(attributes: str) -> list[str]:
    """The names in a class, id or role that hold a word for furniture."""
    names = " ".join(map("".join, _NAMES.findall(attributes))).lower().split()
    return [
        n for n in names if not n.startswith(_TRAITS) and not _FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", n))
    ]


def _innermost(element: _Element | None, tags: frozenset[str], shields: frozenset[str]) -> _Element | None:
    """The innermost open element with one of ``tags``, unless one of ``shields`` lies before it."""
    while element is not None and element.tag not in tags:
        if element.tag in shields:
            return None
        element = element.parent
    return element


def _parsed(html: str) -> tuple[list[_Element], list[tuple[str, _Element]]]:
    """The page's elements, outer ones first, and its lines with the element each stands in.

    Paragraphs, list items and table cells without an end tag end where HTML ends them.
    Inline elements are left out unless they may be furniture.
    """
    top = _Element("", None)
    elements = [top]
    lines: list[tuple[str, _Element]] = []
    parts: list[str] = []

    def end_line() -> None:
        line = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append((line, top))

    at = 0
    for m in _MARKUP.finditer(html):
        parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        block = tag in _BLOCKS
        if block:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            if tag in ("html", "body"):
                continue
            shields = frozenset(("table",)) if tag in _ROWS else _LISTS if tag == "li" else _CELLS
            ended = _innermost(top, frozenset((tag,)), shields if block or tag == "head" else _BLOCKS)
            if ended is not None:
                if ended.suspect or ended.furniture or ended is not top:
                    end_line()
                top = ended.parent
            continue
        if top.tag == "head" and tag not in _VOID:
            end_line()
            top = top.parent
        if tag in _IMPLIED_ENDS and (ended := _innermost(top, *_IMPLIED_ENDS[tag])) is not None:
            top = ended.parent
        if block and (ended := _innermost(top, _PARAGRAPH, _CELLS)) is not None:
            top = ended.parent
        if tag in _VOID or m[4].endswith("/"):
            continue
        if top.depth == _DEEPEST:
            top = top.parent
        element = _Element(tag, top, m[4])
        inline = top.parent is not None and top.tag not in _BLOCKS
        if block or inline or element.suspect or element.furniture:
            if element.suspect or element.furniture:
                end_line()
            top = element
            elements.append(element)
    parts.append(html[at:])
    end_line()
    return elements, lines


def _mark_furniture(elements: list[_Element], lines: list[tuple[str, _Element]]) -> None:
    """Decide which elements are furniture.

    A form or an element named like furniture is none if it wraps the page's text: an
    article of some length, or most of all text where no such article is marked. Names that such a wrapper bears are then
    no sign of furniture in other elements either.
    """
    for line, element in lines:
        if not element.furniture:
            element.text += len(line)
            element.size += len(line)
    for e in reversed(elements[1:]):
        e.parent.text += e.text
    longest = max((e.text for e in elements if e.tag in _ARTICLES and not e.suspect), default=0)
    wrappers: set[str] = set()
    dropped = []
    for e in reversed(elements[1:]):
        if e.suspect and not e.furniture:
            most = 2 * e.size > elements[0].text and longest < _PEAK * e.size
            if most or e.longest > _PEAK * longest:
                wrappers.update(e.names)
            else:
                dropped.append(e)
                continue
        if e.tag in _ARTICLES:
            e.longest = max(e.longest, e.size)
        e.parent.size += e.size
        e.parent.longest = max(e.parent.longest, e.longest)
    for e in dropped:
        e.furniture = not e.names or not all(_extends(n, wrappers) for n in e.names)
    for e in elements[1:]:
        e.furniture = e.furniture or e.parent.furniture


def _extends(name: str, wrappers: set[str]) -> bool:
    """Whether a name is a wrapper's, or one with more words that do not stand for furniture."""
    return name in wrappers or any(
        name.startswith(w + "-") and _FURNITURE_NAMES.isdisjoint(name[len(w) :].split("-")) for w in wrappers
    )


def _main_stretches(lines: list[str]) -> list[tuple[int, int]]:
    """Where the text surges and dives, for the stretches whose peak is near the highest."""
    sums = [sum(map(len, lines[i : i + _WINDOW])) for i in range(len(lines))]
    stretches: list[tuple[int, int, int]] = []  # surge, dive, peak
    surge = None
    for i, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            stretches.append((surge, i, max(sums[surge:i])))
            surge = None
    least = _PEAK * max((peak for _, _, peak in stretches), default=0)
    return [(surge, dive) for surge, dive, peak in stretches if peak >= least]


def _path(element: _Element | None) -> list[_Element]:
    """The element and all around it, from the page inwards."""
    path = []
    while element is not None:
        path.append(element)
        element = element.parent
    return path[::-1]


def _container(lines: list[tuple[str, _Element]]) -> _Element:
    """The element that holds the main stretches of text and the page's headline."""
    found: list[tuple[str, _Element | None]] = []
    for line, e in lines:
        found.extend([("", None)] * _WINDOW if e.furniture else [(line, e)])
    inside = {e for surge, dive in _main_stretches([line for line, _ in found]) for _, e in found[surge:dive] if e}
    inside.update([e for _, e in lines if e.tag == "h1" and not e.furniture][:1])
    paths = [_path(e) for e in inside]
    shared = [level[0] for level in zip(*paths) if all(e is level[0] for e in level)]
    while len(shared) > 1 and shared[-1].tag not in _CONTAINERS:
        shared.pop()
    return shared[-1]


def main_text(html: str | None) -> str:
    """The article of a page: its lines in order, joined by line feeds; empty if there is none."""
    if not html:
        return ""
    elements, lines = _parsed(html)
    _mark_furniture(elements, lines)
    kept = [(line, e) for line, e in lines if not e.furniture]
    marked = [(line, e) for line, e in kept if e.in_article]
    if marked and 2 * sum(len(line) for line, _ in marked) >= sum(len(line) for line, _ in kept):
        kept = marked
    elif kept:
        container = _container(lines)
        kept = [(line, e) for line, e in kept if container in _path(e)]
    return "\n".join(line for line, _ in kept)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns, ``text`` and ``n_chars`` for every row of ``pages``.

    A null or empty page, and one without running text, gives an empty text.
    Character references are decoded, white space within a line becomes one
    space. Each row is handled by itself, so repeated rows stay repeated.
    """
    rows = pages.select(F.col(html_col).alias("html"), *keep)

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*keep, "text", "n_chars"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(extracted, f"{kept}, text string, n_chars long")
