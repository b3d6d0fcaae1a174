"""Extract a page's main text using tag ratios (Weninger et al., 2010). Requires no shuffle.

Each line gets a text-to-tag ratio. The ratios are weighted by markup hints (see `html_hints`), smoothed with a Gaussian
kernel and split into two clusters. Lines in the upper cluster are classified as content.

This runs in two passes. The first finds the core, the container with the most dense text. Boilerplate hints on the core
and its ancestors are then ignored, and text outside the enclosing article is downweighted. The second pass makes the
final selection with those weights. After that, markup is only used to add short lines in and around selected regions.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_texts
from tallyworks.llm.expressions import expand_struct
from tallyworks.llm.html_hints import (
    DOUBTFUL_WEIGHT,
    BOILERPLATE_WEIGHT,
    NEUTRAL_WEIGHT,
    UNLIKELY_WEIGHT,
)
from tallyworks.llm.html_lines import HEADINGS, LANDMARKS, Element, Line, read_lines

# A line with this many characters per tag is clearly prose. The cap stops one huge block from skewing the threshold.
PROSE_RATIO = 100.0

_LINK_LINE_SHARE = 0.7
_ROOTS = ("html", "body")
_WRAPPERS = (
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
)
_COPYRIGHT_LINE = re.compile(r"©|(copyright|\(c\)) *(©|\(c\)|\d{4})", re.I)
_BYLINE = re.compile(r".{0,47}[^.?!]")
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(comments?|replies)( \(\d+\))?:?|leave a (comment|reply)"
)


class _Article(NamedTuple):
    """An article `element` that contains the `core` container and, if present, the line at index `headline`."""

    element: Element
    core: Element
    headline: int | None


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a `text` column by applying `main_text` to each `html` value in full, even if very long or malformed.

    Null, empty and content-free pages produce an empty string. All rows, including duplicates, and all columns are
    preserved, except that an existing `text` column is replaced. Empty input produces empty output.
    """
    return expand_struct(
        pages,
        F.struct(
            map_texts("html", "string", lambda html: main_text(html, sigma)).alias(
                "text"
            )
        ),
    )


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed.

    `sigma` is the smoothing width in lines. If containers tie on dense text, the first is chosen as the core.
    """
    lines, elements = read_lines(html)
    if not lines:
        return ""
    ratios = tag_ratios(lines)
    weights = _compute_line_weights(
        lines, elements, _find_candidate_wrappers(lines, elements)
    )
    is_dense = find_dense_lines(ratios * weights, sigma)
    if not (weights[is_dense] > BOILERPLATE_WEIGHT).any():
        return ""
    article = _find_article(
        lines,
        _find_core_container(
            lines, ratios * weights, is_dense & (weights > BOILERPLATE_WEIGHT)
        ),
    )

    weights = _compute_line_weights(
        lines, elements, dict.fromkeys(_iter_ancestors(article.core), NEUTRAL_WEIGHT)
    )
    _downweight_outside_article(weights, lines, article, is_dense)
    is_content = find_dense_lines(ratios * weights, sigma)
    is_content |= _content_region_mask(lines, article, is_content) & (
        weights > BOILERPLATE_WEIGHT
    )
    return "\n".join(lines[i].text for i in np.flatnonzero(is_content))


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return each line's non-link characters per tag, capped at `PROSE_RATIO`."""
    return np.minimum(
        [(len(line.text) - line.link_chars) / max(1, line.tags) for line in lines],
        PROSE_RATIO,
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel truncated at three `sigma`, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary. The lower centroid is fixed at 0 so that a whole page can be content."""
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def find_dense_lines(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return a mask of upper-cluster lines, excluding those that only reach the threshold after smoothing."""
    smoothed = smooth(ratios, sigma)
    return np.minimum(ratios, smoothed) >= cluster_threshold(smoothed)


def _compute_line_weights(
    lines: list[Line], elements: list[Element], min_weights: dict[Element, float]
) -> np.ndarray:
    """Return the lowest weight that applies to each line. `min_weights` sets a floor on specific elements' hints."""
    is_link = np.array(
        [
            False,
            *(line.link_chars >= _LINK_LINE_SHARE * len(line.text) for line in lines),
            False,
        ]
    )
    in_link_list = is_link[1:-1] & (
        is_link[:-2] | is_link[2:] | [line.links > 1 for line in lines]
    )
    weights = np.where(in_link_list, BOILERPLATE_WEIGHT, NEUTRAL_WEIGHT)
    for element in elements:
        if element.hint < NEUTRAL_WEIGHT and element.tag not in _ROOTS:
            element_weights = weights[element.first : element.end]
            np.minimum(
                element_weights,
                max(element.hint, min_weights.get(element, 0)),
                out=element_weights,
            )
    return weights


def _find_candidate_wrappers(
    lines: list[Line], elements: list[Element]
) -> dict[Element, float]:
    """Return weight floors for elements that may wrap the article despite their hints: forms and its likely ancestors."""
    headings = [line.block for line in lines if line.block.tag in HEADINGS]
    likely_starts = [element for element in elements if element.tag in ("h1", "main")]
    min_weights = {
        element: UNLIKELY_WEIGHT for element in elements if element.tag == "form"
    }
    for weight, start_elements in (
        (UNLIKELY_WEIGHT, headings[:1]),
        (DOUBTFUL_WEIGHT, likely_starts),
    ):
        seen = set()
        for element in start_elements:
            while element and element not in seen:
                seen.add(element)
                element = element.parent
        min_weights |= {element: weight for element in seen if element.tag in _WRAPPERS}
    return min_weights


def _find_core_container(
    lines: list[Line], ratios: np.ndarray, is_dense: np.ndarray
) -> Element:
    """Return the container with the most dense text. An `article` container scores double."""
    scores: Counter[Element] = Counter()
    for i in np.flatnonzero(is_dense):
        scores[lines[i].container] += ratios[i] * (
            2 if lines[i].container.tag == "article" else 1
        )
    return max(scores, key=scores.get)


def _find_article(lines: list[Line], core: Element) -> _Article:
    """Expand the core to cover its outermost `article` and its headline. Fall back to `main` if not in an `article`."""
    region = _find_outermost(core, "article")
    headline = _find_headline(lines, region)
    if headline is not None:
        region = _find_outermost(_find_common_ancestor(region, headline), "article")
    return _Article(
        region if region.tag == "article" else _find_outermost(region, "main"),
        core,
        headline,
    )


def _find_headline(lines: list[Line], region: Element) -> int | None:
    """Find the region's first `h1`, else the last `h1` before it, else a lower-level heading at or above its start."""
    headings = {
        i: line.block.tag
        for i, line in enumerate(lines[: region.end])
        if line.block.tag in HEADINGS
    }
    at_start = [i for i in (region.first, region.first - 1) if i in headings]
    h1_inside = [i for i, tag in headings.items() if tag == "h1" and i >= region.first]
    h1_before = [i for i, tag in headings.items() if tag == "h1" and i < region.first]
    ancestor = _find_larger_ancestor(region)
    above = sorted(
        (i for i in headings if i < region.first and lines[i].container is ancestor),
        key=headings.get,
    )
    has_title = region.tag == "article" and region.first in at_start
    candidates = h1_inside[:1] + (
        at_start
        if has_title
        else h1_before[-1:] + sorted(above[:1] + at_start, key=headings.get)
    )
    return next(
        (
            i
            for i in candidates
            if _is_headline_candidate(lines, i, _find_common_ancestor(region, i))
        ),
        None,
    )


def _is_headline_candidate(lines: list[Line], heading: int, article: Element) -> bool:
    """Check that a heading is outside boilerplate, allowing the article's own header (a site header has many links)."""
    for element in _iter_ancestors(lines[heading].block):
        if element is article:
            return True
        if element.hint <= BOILERPLATE_WEIGHT:
            belongs_to_article = (
                article.tag not in _ROOTS
                and sum(line.links for line in lines[element.first : element.end]) < 2
            )
            if not (
                element.is_header and (belongs_to_article or article.tag in LANDMARKS)
            ):
                return False
    return True


def _downweight_outside_article(
    weights: np.ndarray, lines: list[Line], article: _Article, is_dense: np.ndarray
) -> None:
    """Reduce `weights` outside the article in place, more strongly if it has a headline and multiple paragraphs."""
    first = article.element.first
    end = article.element.end
    n_paragraphs = sum(
        lines[first + i].block.tag not in HEADINGS
        for i in np.flatnonzero(is_dense[first:end])
    )
    factors = np.full(
        len(lines),
        (
            UNLIKELY_WEIGHT
            if article.headline is not None and n_paragraphs > 1
            else DOUBTFUL_WEIGHT
        ),
    )
    factors[first:end] = NEUTRAL_WEIGHT
    body_end = end if article.element.tag == "article" else article.core.end
    trailing_containers = {
        line.container for line in lines[body_end:] if line.container.first >= body_end
    }
    for container in trailing_containers:
        if _is_article_continuation(container, article.element):
            factors[container.first : container.end] = NEUTRAL_WEIGHT
    for container in _find_comment_sections(lines, trailing_containers, article):
        factors[container.first : container.end] = BOILERPLATE_WEIGHT
    weights *= factors
    headings = [
        i
        for i in range(article.core.first, body_end)
        if lines[i].block.tag in HEADINGS and not lines[i].links
    ]
    weights[
        [i for i in headings if _is_headline_candidate(lines, i, article.element)]
    ] = NEUTRAL_WEIGHT
    if article.headline is not None:
        weights[article.headline] = NEUTRAL_WEIGHT


def _find_comment_sections(
    lines: list[Line], trailing_containers: set[Element], article: _Article
) -> Iterator[Element]:
    """Yield trailing containers that start with a heading like "Comments", and repeated ones that start with a byline."""
    byline_groups = defaultdict(list)
    for container in trailing_containers:
        first_line = lines[container.first]
        if first_line.block.tag in HEADINGS:
            if _COMMENTS_HEADING.fullmatch(first_line.text):
                yield container
        elif container.end - container.first > 1 and _BYLINE.fullmatch(first_line.text):
            byline_groups[_find_larger_ancestor(container), container.tag].append(
                container
            )
    for (ancestor, _), members in byline_groups.items():
        if len(members) > 1 and (
            ancestor.first >= article.core.end or article.element.tag == "article"
        ):
            yield from members


def _is_article_continuation(element: Element, article: Element) -> bool:
    """Return whether an element is a sibling of the article with the same tag and classes, such as the next section."""
    is_matching_sibling = (element.parent, element.tag, element.classes) == (
        article.parent,
        article.tag,
        article.classes,
    )
    return (
        is_matching_sibling
        and article.tag != "article"
        and bool(article.classes or article.tag == "section")
    )


def _content_region_mask(
    lines: list[Line], article: _Article, content: np.ndarray
) -> np.ndarray:
    """Return a line mask of the article and containers with content. A whole page is limited to its content range."""
    mask = np.zeros(len(lines), bool)
    for element in {
        article.element,
        article.core,
        *(lines[i].container for i in np.flatnonzero(content)),
    }:
        is_whole_page = (
            element.end - element.first == len(lines) and element.tag not in LANDMARKS
        )
        if element.tag not in _ROOTS and (element is article.core or not is_whole_page):
            mask[element.first : element.end] = True
        elif element is article.element:
            mask[_find_content_range(lines, article, np.flatnonzero(content))] = True
    return mask


def _find_content_range(
    lines: list[Line], article: _Article, content: np.ndarray
) -> slice:
    """Return the range from the headline to the last content line, extended over adjacent lines with the same layout."""

    def get_layout_key(line: Line) -> object:
        container = line.container
        is_wrapper = container.end - container.first == 1
        return (
            (_find_larger_ancestor(container), container.tag, line.block.tag)
            if is_wrapper
            else container
        )

    def should_include(i: int) -> bool:
        if not 0 <= i < len(lines) or _COPYRIGHT_LINE.match(lines[i].text):
            return False
        container = lines[i].container
        return (
            get_layout_key(lines[i]) in layouts
            or container.first > first
            and lines[container.first].block.tag in HEADINGS
        )

    layouts = {get_layout_key(lines[i]) for i in content}
    first, last = min(content, default=article.core.first), max(
        content, default=article.core.first
    )
    while article.headline is None and should_include(first - 1):
        first -= 1
    while should_include(last + 1):
        last += 1
    return slice(first if article.headline is None else article.headline, last + 1)


def _find_common_ancestor(element: Element, line_index: int) -> Element:
    """Return the innermost element that contains both `element` and the given line."""
    return next(
        ancestor
        for ancestor in _iter_ancestors(element)
        if ancestor.first <= line_index < ancestor.end
    )


def _find_larger_ancestor(element: Element) -> Element | None:
    """Return the nearest ancestor that spans more lines than `element`, if any."""
    return next(
        (
            ancestor
            for ancestor in _iter_ancestors(element)
            if ancestor.end - ancestor.first > element.end - element.first
        ),
        None,
    )


def _find_outermost(element: Element, tag: str) -> Element:
    """Return the outermost ancestor with the given `tag`, or the element itself if there is none."""
    return [
        element,
        *(ancestor for ancestor in _iter_ancestors(element) if ancestor.tag == tag),
    ][-1]


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
