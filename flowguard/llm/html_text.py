"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and the lines are clustered into sparse and dense.
The containers that hold the dense lines are the content regions. Regions are extracted in full to preserve headings
and short paragraphs, except for boilerplate identified by markup or link density.
"""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowguard.llm.documents import sanitize_text
from flowguard.llm.html_lines import Element, Line, parse_lines
from flowguard.llm.tasks import with_computed_columns

_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_LINK_LIST_TAGS = frozenset("div dl ol section table td ul".split())
_ROOT_TAGS = ("html", "body")

_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.7
_SLOGAN_CHARS = 200
# Minimum ratio of an additional region's dense text to the best region's text, and of a marked article to the page.
_SUBSTANTIAL_SHARE = 0.3


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the content lines of each page's ``html``, in page order and joined by newlines.

    Character references are decoded, and whitespace within a line is collapsed to one space. ``sigma`` is the
    smoothing width in lines. Null, empty and boilerplate-only pages produce an empty string. Each row is processed
    independently and in full, in a single pass without a shuffle. Other columns are preserved.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, pa.Array]:
        return {
            "text": pa.array(
                [extract_page_text(html, sigma) for html in htmls.to_pylist()],
                pa.string(),
            )
        }

    return with_computed_columns(
        pages, sanitize_text("html"), extract_batch, "text string"
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    elements, lines = parse_lines(html)
    is_eligible = _eligible_lines(elements, lines)
    non_link_chars = (
        np.array([len(line.text) - line.link_chars for line in lines]) * is_eligible
    )
    if not non_link_chars.any():
        return ""
    ratios = smooth(
        non_link_chars / np.array([max(line.tags, 1) for line in lines]), sigma
    )
    is_dense = ratios >= compute_density_threshold(ratios[non_link_chars > 0])

    region_by_element = _assign_regions(elements, lines)
    regions = [region_by_element[line.element] for line in lines]
    selected_keys = _select_content_regions(lines, regions, non_link_chars, is_dense)
    content_elements = _find_matching_subtrees(
        elements,
        lambda element: element.tag not in _ROOT_TAGS
        and _region_group_key(element) in selected_keys,
    )
    return "\n".join(
        line.text
        for line, region, eligible in zip(lines, regions, is_eligible)
        if eligible
        and (
            line.element in content_elements
            or _region_group_key(region) in selected_keys
        )
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian moving average, zero-padded at both ends."""
    radius = int(3 * sigma)
    kernel = np.exp(-((np.arange(-radius, radius + 1) / sigma) ** 2) / 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def compute_density_threshold(ratios: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at 0 (pure markup)."""
    threshold = ratios.max() / 2
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _eligible_lines(elements: list[Element], lines: list[Line]) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to the article if the page marks a plausible one."""
    chars, link_chars, link_counts, title_counts, paragraph_chars = (
        _sum_by_element(elements, lines, metric)
        for metric in (
            lambda line: len(line.text),
            lambda line: line.link_chars,
            lambda line: line.links,
            lambda line: line.element.tag == "h1",
            lambda line: len(line.text) * (line.element.tag == "p"),
        )
    )
    in_article = _find_matching_subtrees(
        elements, lambda element: element.tag == "article"
    )
    in_main = _find_matching_subtrees(elements, lambda element: element.tag == "main")
    main_chars = _sum_by_element(
        elements, lines, lambda line: len(line.text) * (line.element in in_main)
    )
    comment_articles = _find_comment_articles(elements, lines, in_article)
    page_forms = {
        element
        for element in _find_ancestors(elements, ("article", "nav"))
        if element.tag == "form"
    } - in_article

    def is_boilerplate(element: Element) -> bool:
        if element in comment_articles and not title_counts[element]:
            return True
        if (
            element.tag in _LINK_LIST_TAGS
            and link_counts[element] >= _MENU_LINKS
            and not title_counts[element]
        ):
            if link_chars[element] >= _MENU_LINK_SHARE * chars[element]:
                return True
        # A form or a "sidebar-left" class may wrap the whole page, and an article's own header contains its title.
        wraps_main = main_chars[element] and element.parent not in in_main
        wraps_article = title_counts[element] and (
            element in in_article or 2 * paragraph_chars[element] > chars[elements[0]]
        )
        return element.is_furniture and not (
            wraps_main or wraps_article or element in page_forms
        )

    boilerplate = _find_matching_subtrees(elements, is_boilerplate)
    line_lengths = np.array(
        [len(line.text) * (line.element not in boilerplate) for line in lines], int
    )
    is_title = np.array([line.element.tag == "h1" for line in lines], bool)
    for marked_elements in (in_article, in_main):
        marked_lengths = line_lengths * np.array(
            [line.element in marked_elements for line in lines], bool
        )
        if (
            marked_lengths[is_title].any()
            or marked_lengths.sum() >= _SUBSTANTIAL_SHARE * line_lengths.sum()
        ):
            return marked_lengths > 0
    return line_lengths > 0


def _find_comment_articles(
    elements: list[Element], lines: list[Line], in_article: set[Element]
) -> set[Element]:
    """Find articles nested in an article with its own body text, the HTML convention for user comments."""
    nested_articles = {
        element
        for element in in_article
        if element.tag == "article" and element.parent in in_article
    }
    if not nested_articles:
        return nested_articles
    outer_elements = in_article - _find_matching_subtrees(
        elements, nested_articles.__contains__
    )
    return (
        nested_articles
        if sum(len(line.text) for line in lines if line.element in outer_elements)
        > _SLOGAN_CHARS
        else set()
    )


def _assign_regions(
    elements: list[Element], lines: list[Line]
) -> dict[Element, Element]:
    """Map each element to its outermost article, or else its nearest container, skipping single-paragraph wrappers."""
    line_counts = _sum_by_element(elements, lines, lambda line: 1)
    regions = {elements[0]: elements[0]}
    for element in elements[1:]:
        parent_region = regions[element.parent]
        is_standalone = (
            line_counts[element] > 1
            or parent_region.tag in _ROOT_TAGS
            or element.tag == "article"
        )
        is_region = (
            element.tag in _CONTAINER_TAGS
            and is_standalone
            and parent_region.tag != "article"
        )
        regions[element] = element if is_region else parent_region
    return regions


def _select_content_regions(
    lines: list[Line],
    regions: list[Element],
    non_link_chars: np.ndarray,
    is_dense: np.ndarray,
) -> set:
    """Return the group keys of the region with the most dense text and of adjacent regions with enough dense text.

    Dense regions elsewhere on the page are treated as unrelated. User comments can be denser than the article,
    so a region with the page title and more than ``_SLOGAN_CHARS`` non-link characters takes priority.
    """
    total_chars, dense_chars = Counter(), Counter()
    for region, chars, dense in zip(
        regions, non_link_chars.tolist(), is_dense.tolist()
    ):
        total_chars[region] += chars
        dense_chars[region] += chars * dense
    title_regions = {
        region for line, region in zip(lines, regions) if line.element.tag == "h1"
    }
    best = max(
        dense_chars,
        key=lambda region: (
            region in title_regions and total_chars[region] > _SLOGAN_CHARS,
            dense_chars[region],
        ),
    )
    adjacent = (
        region
        for region in dense_chars
        if best.parent in (region, region.parent) or region.parent is best
    )
    return {
        _region_group_key(best),
        *(
            _region_group_key(region)
            for region in adjacent
            if dense_chars[region] >= _SUBSTANTIAL_SHARE * total_chars[best]
        ),
    }


def _region_group_key(region: Element) -> object:
    """Return a key that groups sibling sections or containers of the same class, so they are selected together."""
    is_groupable = region.tag == "section" or region.classes and region.tag != "article"
    return (region.parent, region.tag, region.classes) if is_groupable else region


def _sum_by_element(
    elements: list[Element], lines: list[Line], metric: Callable[[Line], int]
) -> Counter:
    """Sum ``metric`` over all lines in each element's subtree."""
    totals = Counter()
    for line in lines:
        totals[line.element] += metric(line)
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _find_ancestors(elements: list[Element], tags: tuple[str, ...]) -> set[Element]:
    """Return the elements that have a descendant with one of the given tags."""
    ancestors = set()
    for element in reversed(elements[1:]):
        if element in ancestors or element.tag in tags:
            ancestors.add(element.parent)
    return ancestors


def _find_matching_subtrees(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``predicate``, along with all their descendants."""
    matched = set()
    for element in elements:
        if element.parent in matched or predicate(element):
            matched.add(element)
    return matched
