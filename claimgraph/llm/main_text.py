"""Main text extraction from web pages using the line-block distribution (Chen 2010).

Each text block becomes a line, and the layout between blocks becomes blank lines. Text lengths are
summed over a sliding window of lines. The main text is the region around the peak of these sums,
bounded on each side by a sustained drop to zero.

Tags and class names are used only to weight lines. Elements enclosing the peak are treated as
content wrappers regardless of their names; other elements that look like boilerplate are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from claimgraph.llm.page_lines import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    NAMED_WEIGHT,
    OUTSIDE,
    BoilerplateHint,
    Line,
    PageParser,
)
from claimgraph.llm.workers import apply_python_udf

# Weight applied to text in each zone when the page also marks up a more specific zone.
_ZONE_WEIGHTS = {OUTSIDE: 0.1, MAIN: 0.3}
_MIN_MENU_LINKS = 3


def compute_block_sums(lengths: Sequence[float], block_lines: int) -> list[float]:
    return [sum(lengths[i : i + block_lines]) for i in range(len(lengths))]


def find_content_range(
    lengths: Sequence[float], block_lines: int, surge_chars: int
) -> tuple[int, int]:
    """Return the half-open range of content lines around the block with the highest sum.

    A surge starts at a block whose sum reaches ``surge_chars`` (or the page maximum, if lower) and
    lasts until the sums drop to zero. The range extends across a gap to another surge unless the
    gap is at least two blocks long.
    """
    block_sums = compute_block_sums(lengths, block_lines)
    if not any(block_sums):
        return 0, 0
    peak = block_sums.index(max(block_sums))
    threshold = min(surge_chars, block_sums[peak])

    def find_boundary(indices: range) -> int:
        boundary, gap, in_surge = peak, 0, True
        for i in indices:
            gap = 0 if block_sums[i] else gap + 1
            if gap > block_lines:
                break
            in_surge = block_sums[i] >= threshold or (in_surge and not gap)
            boundary = i if in_surge else boundary
        return boundary

    first = find_boundary(range(peak, -1, -1))
    last = find_boundary(range(peak, len(block_sums)))
    return next(i for i in range(first, len(lengths)) if lengths[i]), last + 1


def _is_link_line(line: Line) -> bool:
    """Check whether at least half of a line is link text, ignoring unclosed multi-line links."""
    link_lengths = (
        chars
        for link, chars in line.links
        if link.has_end_tag or link.tag == line.place.tag
    )
    return 2 * sum(link_lengths) >= len(line.text)


def _flag_menu_lines(lines: list[Line]) -> list[bool]:
    """Flag each line that is part of a menu, meaning a run of several consecutive links."""
    flags = []
    for (is_link, _), group in groupby(
        lines, lambda line: (_is_link_line(line), line.place.block)
    ):
        group = list(group)
        n_links = len({id(link) for line in group for link, _ in line.links})
        is_menu = is_link and n_links >= _MIN_MENU_LINKS
        flags += [is_menu and line.place.block != "h1" for line in group]
    return flags


def _find_wrapper_hints(
    lines: list[Line], lengths: list[float], block_lines: int, surge_chars: int
) -> set:
    """Return the hints enclosing the peak of the hint-weighted line lengths, plus ``None``."""
    hints = [line.place.hint for line in lines]
    weighted_lengths = [
        length * (hint.weight if hint else 1) for length, hint in zip(lengths, hints)
    ]
    block_sums = compute_block_sums(weighted_lengths, block_lines)
    wrappers = {None}
    if max(block_sums, default=0) >= NAMED_WEIGHT * surge_chars:
        peak = block_sums.index(max(block_sums))
        hint = hints[
            max(
                range(len(lines))[peak : peak + block_lines],
                key=weighted_lengths.__getitem__,
            )
        ]
        while hint:
            wrappers.add(hint)
            hint = hint.outer
    return wrappers


def _count_blank_lines(
    line: Line, is_included: Callable[[BoilerplateHint | None], bool]
) -> int:
    """Count the blank lines that container elements outside articles add before ``line``.

    Containers that open or close together add one blank line, or two if they hold several lines.
    Only very deep nesting adds more, so individually wrapped paragraphs do not split the text.
    """
    edges = (
        edge
        for edge in line.edges
        if edge[1].zone < ARTICLE and is_included(edge[1].hint)
    )
    n_blank = 0
    for _, group in groupby(edges, itemgetter(0)):
        containers = [element for _, element in group]
        is_multiline = any(
            element.n_lines > 1 and element.tag not in ("section", "table")
            for element in containers
        )
        n_blank += 1 + is_multiline + len(containers) // 5
    return n_blank


def compute_line_distribution(
    html: str, block_lines: int, surge_chars: int
) -> list[tuple[str, float]]:
    """Return the text and weighted length of each line of a page, including blank lines."""
    page = PageParser(html)
    menu_flags = _flag_menu_lines(page.lines)
    zone_weights = {
        zone: weight for zone, weight in _ZONE_WEIGHTS.items() if zone < page.zone
    }
    lengths = [
        0 if is_menu else len(line.text) * zone_weights.get(line.place.zone, 1)
        for line, is_menu in zip(page.lines, menu_flags)
    ]
    is_included = _find_wrapper_hints(
        page.lines, lengths, block_lines, surge_chars
    ).__contains__

    distribution, previous, gap = [], None, 0
    for line, length in zip(page.lines, lengths):
        context = line.place
        gap += _count_blank_lines(line, is_included)
        if not (length and is_included(context.hint)):
            gap += context.zone == OUTSIDE and is_included(context.hint)
            continue
        if (
            previous
            and previous.block in HEADING_TAGS
            and bool(previous.zone) == bool(context.zone)
        ):
            gap = 0 if gap < 2 * block_lines else gap
        elif previous and previous.zone != context.zone:
            gap = 2 * block_lines
        distribution += [("", 0)] * gap + [(line.text, length)]
        previous, gap = context, 0
    return distribution


def main_text(block_lines: int, surge_chars: int, html: str | None) -> str:
    lines = compute_line_distribution(html or "", block_lines, surge_chars)
    start, end = find_content_range(
        [length for _, length in lines], block_lines, surge_chars
    )
    return "\n".join(text for text, _ in lines[start:end] if text)


def extract_main_text(
    pages: DataFrame, block_lines: int = 3, surge_chars: int = 160
) -> DataFrame:
    """Extract the main content of ``html`` into a ``text`` column, one page block per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Long pages are not truncated, and malformed markup is parsed on a best-effort basis. If equal
    peaks are separated by a sustained gap, the first is used. Null, empty and boilerplate-only
    pages produce empty text. All rows, including duplicates, and all columns are preserved, except
    that an existing ``text`` column is overwritten. Empty input produces empty output.
    """
    extract = partial(main_text, block_lines, surge_chars)
    return pages.withColumn(
        "text", apply_python_udf(extract, "string", make_valid_utf8("html"))
    )
