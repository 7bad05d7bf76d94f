"""The visible text lines of one web page, and which of them its markup settles."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements whose text is never part of an article.
NOISE_TAGS = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object select style "
    "script svg template textarea title".split()
)
#: Words in a class, id or role that mark an element as no part of an article.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices popup promo recommended related replies search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
#: Elements that start and end a line of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body br caption dd details div dl dt fieldset figcaption figure h1 "
    "h2 h3 h4 h5 h6 hr li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

# What is not closed runs to the end of the page, and nothing is read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)\b[^>]*+(?:>|\Z).*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:=\s*+\"[^\"]*+(?:\"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    #: A paragraph or heading inside the marked article: part of it for sure.
    settled: bool


class _Tag(NamedTuple):
    start: int
    end: int
    name: str
    closes: bool
    attributes: str


def _is_noise(tag: _Tag, in_article: bool) -> bool:
    if tag.name in ("html", "body", "main"):
        return False
    if tag.name in NOISE_TAGS:
        return not (in_article and tag.name == "header")  # an article's own header has its title
    words = re.split(r"[^a-z]+", " ".join(map("".join, _MARKS.findall(tag.attributes))).lower())
    return not NOISE_WORDS.isdisjoint(set(words) - ({"header"} if in_article else set()))


def _ends(tags: list[_Tag]) -> dict[int, int]:
    """For each opening tag, the number of the tag that closes it, if there is one."""
    opened: dict[str, list[int]] = {}
    ends = {}
    for i, tag in enumerate(tags):
        if tag.closes:
            if opened.get(tag.name):
                ends[opened[tag.name].pop()] = i
        elif tag.name not in _VOID_TAGS:
            opened.setdefault(tag.name, []).append(i)
    return ends


def _articles(tags: list[_Tag], ends: dict[int, int]) -> list[tuple[int, int]]:
    """First and last tag of each outermost ``article``, or else ``main``, that is no noise."""
    for name in ("article", "main"):
        found, i = [], 0
        while i < len(tags):
            if i in ends and (tags[i].name == name or _is_noise(tags[i], False)):
                if not _is_noise(tags[i], False):
                    found.append((i, ends[i]))
                i = ends[i]
            i += 1
        if found:
            return found
        # All of them lie inside elements that look like noise: trust the longest.
        spans = [(i, j) for i, j in ends.items() if tags[i].name == name and not _is_noise(tags[i], False)]
        if spans:
            return [max(spans, key=lambda span: (tags[span[1]].start - tags[span[0]].end, -span[0]))]
    return []


def page_lines(page: str | None) -> list[Line]:
    """Lines of a page outside menus, adverts and the like, in page order.

    If the page marks articles (outermost ``article`` elements or else
    ``main``), only their lines count. White space within a line becomes one
    space. A tag, quote or comment that is not closed runs to the end.
    """
    page = page or ""
    tags, pieces, at = [], [], 0  # pieces[i] is the text before tag i
    for found in _MARKUP.finditer(page):
        pieces.append(page[at : found.start()])
        name = (found[3] or "").lower()
        tags.append(_Tag(*found.span(), name, found[2] == "/", found[4] or ""))
        at = found.end()
    pieces.append(page[at:])
    ends = _ends(tags)
    articles = _articles(tags, ends)
    lines: list[Line] = []
    words: list[str] = []
    settled = False

    def finish_line() -> None:
        if text := " ".join(html.unescape("".join(words)).split()):
            lines.append(Line(text, bool(articles) and settled))
        words.clear()

    for first, last in articles or [(-1, len(tags))]:
        settled = False
        i = first + 1
        words.append(pieces[i])
        while i < last:
            tag = tags[i]
            if not tag.closes and i in ends and _is_noise(tag, bool(articles)):
                finish_line()
                i = ends[i]
            elif tag.name in BLOCK_TAGS:
                finish_line()
                if tag.name in _TEXT_TAGS:
                    settled = not tag.closes
            i += 1
            words.append(pieces[i])
        finish_line()
    return lines


def shared_lines(page: list[int], other: list[int]) -> list[int]:
    """Places in ``page`` of a longest common subsequence of both pages' lines."""
    start = 0
    while start < min(len(page), len(other)) and page[start] == other[start]:
        start += 1
    common = set(page[start:]) & set(other[start:])
    places = [i for i in range(start, len(page)) if page[i] in common]
    masks: dict[int, int] = {}
    for bit, i in enumerate(places):
        masks[page[i]] = masks.get(page[i], 0) | 1 << bit
    full = (1 << len(places)) - 1
    # One bit per place: it turns to 0 where the subsequence grows by one.
    rows = [full]
    for line in other[start:]:
        if line in common:
            grown = rows[-1] & masks[line]
            rows.append(((rows[-1] + grown) | (rows[-1] - grown)) & full)
    found, row, bit = [], len(rows) - 1, len(places) - 1
    while row > 0 and bit >= 0:
        if rows[row] >> bit & 1:
            bit -= 1
        elif rows[row - 1] >> bit & 1:
            found.append(places[bit])
            row, bit = row - 1, bit - 1
        else:
            row -= 1
    return [*range(start), *reversed(found)]
