"""Strip the HTML markup from a page, producing one line per block of text.

Only non-visible content is removed here. Each line keeps structural hints from the markup: the
containers that open and close before it, its links, and any enclosing boilerplate elements.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

OUTSIDE, MAIN, ARTICLE = range(3)
# Weights for text inside an element that is named like boilerplate, or that may be a wrapper.
NAMED_WEIGHT, WRAPPER_WEIGHT = 0.02, 0.5

# HTML tags grouped by role.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body div footer form header main nav section table".split()
)
_BLOCK_TAGS = {*_CONTAINER_TAGS, *HEADING_TAGS} | set(
    "address blockquote br caption dd details dialog dl dt figcaption figure hr li menu ol p pre "
    "summary td th tr ul".split()
)
_AUTO_CLOSING_TAGS = set("dd dt li td th".split())
_NON_TEXT_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_ZONES_BY_TAG = {"main": MAIN, "article": ARTICLE}

# Keywords in class, id and role attributes. Ambiguous ones indicate boilerplate only on their own
# or combined with layout or content keywords.
_COMMENT_WORDS = set("comment comments disqus replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter pagination popup "
    "promo sidebar sponsor sponsored subscribe".split()
)
_AMBIGUOUS_WORDS = set("banner notice related share social".split())
_LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container icons left links list media posts right "
    "section site stories top widget wrap wrapper".split()
)
_CONTENT_WORDS = set("article content entry layout page post story".split())
_MODIFIER_PATTERN = re.compile(r"(?:has|no|with|category|tag)[-_]")


@dataclass(eq=False)
class BoilerplateHint:
    """Marks a likely boilerplate element. ``outer`` is the nearest enclosing hint, if any."""

    weight: float
    outer: BoilerplateHint | None


@dataclass
class Element:
    """An HTML element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    hidden: bool = False
    zone: int = OUTSIDE
    hint: BoilerplateHint | None = None
    link: Element | None = None
    first_line: int = 0
    n_lines: int = 0
    has_end_tag: bool = False


class Line(NamedTuple):
    """A text block. ``edges`` lists the container boundaries before it as (is_start, element)."""

    text: str
    place: Element
    edges: list[tuple[bool, Element]]
    links: list[tuple[Element, int]]


@lru_cache(maxsize=4096)
def _name_weight(names: str, zone: int) -> float:
    tokens = (
        name for name in names.lower().split() if not _MODIFIER_PATTERN.match(name)
    )
    word_sets = [set(re.findall("[a-z]+", name)) for name in tokens]
    if not any(
        words & _BOILERPLATE_WORDS
        or (
            words & _AMBIGUOUS_WORDS
            and words <= _AMBIGUOUS_WORDS | _LAYOUT_WORDS | _CONTENT_WORDS
        )
        or ("header" in words and zone == OUTSIDE)
        for words in word_sets
    ):
        return 1
    has_content = any(
        words & _CONTENT_WORDS and not words & _COMMENT_WORDS for words in word_sets
    )
    return WRAPPER_WEIGHT if has_content else NAMED_WEIGHT


def _element_weight(tag: str, attributes: dict[str, str | None], zone: int) -> float:
    if tag in ("html", "body", "main"):
        return 1
    if tag in _BOILERPLATE_TAGS or (tag == "header" and zone == OUTSIDE):
        return 0
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return min(_name_weight(names, zone), WRAPPER_WEIGHT if tag == "form" else 1)


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    return tag in _NON_TEXT_TAGS or "hidden" in attributes or "display:none" in style


class PageParser(HTMLParser):
    """Parses a page into ``lines`` and records the innermost ``zone`` found outside boilerplate."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.zone = OUTSIDE
        self._stack = [Element()]
        self._open = Counter[str]()
        self._parts, self._edges, self._links = [], [], []
        # Browsers treat an unknown marked section as a comment, but HTMLParser may fail on it.
        # The trailing newline flushes the remaining text while leaving a truncated tag unparsed.
        self.feed(html.replace("<![", "<! [") + "\n")
        self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._stack[-1], self._edges, self._links))
            self._edges = []
        self._parts, self._links = [], []

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        # <main> never inherits state from elements left unclosed before it.
        parent = Element() if tag == "main" else self._stack[-1]
        weight = _element_weight(tag, attributes, parent.zone)
        hint = parent.hint
        if weight < 1:
            hint = BoilerplateHint(weight * (hint.weight if hint else 1), hint)
        # Boilerplate that starts mid-line cannot contain the main content.
        is_inline_boilerplate = (
            weight < 1 and tag not in _BLOCK_TAGS and any(map(str.strip, self._parts))
        )
        element = Element(
            tag,
            block=tag if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else parent.block,
            hidden=parent.hidden
            or is_inline_boilerplate
            or _is_hidden(tag, attributes),
            zone=max(parent.zone, _ZONES_BY_TAG.get(tag, OUTSIDE)),
            hint=hint,
            first_line=len(self.lines),
        )
        element.link = element if tag == "a" and "href" in attributes else parent.link
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and tag != "br" and self._stack[-1].block == "p":
            self.handle_endtag("p")
        if tag in _AUTO_CLOSING_TAGS and self._stack[-1].block == tag:
            self.handle_endtag(tag)
        if tag in _BLOCK_TAGS and not self._stack[-1].hidden:
            self._end_line()
        if tag in _VOID_TAGS:
            return
        element = self._element(tag, dict(attrs))
        self._stack.append(element)
        self._open[tag] += 1
        if tag in _CONTAINER_TAGS and not element.hidden:
            self._edges.append((True, element))
            self.zone = self.zone if element.hint else max(self.zone, element.zone)

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            element = self._stack[-1]
            ends_boilerplate = element.hint is not self._stack[-2].hint
            if (element.tag in _BLOCK_TAGS or ends_boilerplate) and not element.hidden:
                self._end_line()
            self._stack.pop()
            self._open[element.tag] -= 1
            element.n_lines = len(self.lines) - element.first_line
            if element.tag in _CONTAINER_TAGS and not element.hidden:
                self._edges.append((False, element))
            if element.tag == tag:
                element.has_end_tag = True
                return
        if tag in _BLOCK_TAGS and not self._stack[-1].hidden:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            self._parts.append(data)
            if element.link:
                self._links.append((element.link, len(data.strip())))
