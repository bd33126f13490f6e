"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed over its neighbours with a Gaussian kernel, and k-means (k=2)
finds the threshold between content and boilerplate. Elements containing lines from the content cluster
are content regions. The article is the first large region plus any regions that have the same markup or
continue alongside it, including its headings and short paragraphs. If the lead region is an article or main
element, extraction is limited to it, unless more of the content cluster continues outside it than lies inside.

Link text and text marked up as boilerplate do not contribute to the ratios.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.html_lines import HEADING_TAGS, Element, Line, parse_visible_lines

_KERNEL_RADIUS = 3
_KERNEL = np.exp(-0.5 * np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) ** 2)

# Minimum size of an article candidate relative to the largest region; lower if it contains the title.
_LARGE_REGION_RATIO = 0.4
_TITLED_REGION_RATIO = 0.1

_MAX_LINK_DENSITY = 0.7
_MAX_BYLINES = 3
_MAX_SIGNATURE_CHARS = 60
_ROOT_TAGS = ("body", "")
_MAIN_CONTENT_TAGS = ("article", "main")


def _smooth_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.convolve(
        np.pad(ratios, _KERNEL_RADIUS, mode="edge"),
        _KERNEL / _KERNEL.sum(),
        mode="valid",
    )


def _find_content_threshold(ratios: np.ndarray) -> float:
    """Return the upper cluster's lowest ratio. Clustering uses square roots so one huge line cannot dominate."""
    sorted_ratios = np.sort(np.append(ratios, 0.0))
    prefix_sums = np.cumsum(np.sqrt(sorted_ratios))
    n_lower = np.arange(1, len(sorted_ratios))
    mean_diffs = (prefix_sums[-1] - prefix_sums[:-1]) / (
        len(sorted_ratios) - n_lower
    ) - prefix_sums[:-1] / n_lower
    return sorted_ratios[
        1 + np.argmax(n_lower * (len(sorted_ratios) - n_lower) * mean_diffs**2)
    ]


def _non_boilerplate_mask(lines: list[Line], sizes: np.ndarray) -> np.ndarray:
    """Flag non-boilerplate lines, exempting elements with a title and more text than all unmarked content."""
    element_sizes = Counter()
    for line, size in zip(lines, sizes):
        element_sizes[line.furniture] += 0 if line.block in HEADING_TAGS else size
    exempt = {
        line.furniture
        for line in lines
        if line.block == "h1" and element_sizes[line.furniture] > element_sizes[None]
    }
    return np.array(
        [line.furniture is None or line.furniture in exempt for line in lines], bool
    )


def _find_lead_region(
    lines: list[Line], sizes: np.ndarray, regions: Counter[Element]
) -> Element:
    """Return the title's region or the first large one after it, as notices precede a title and comments come last."""
    max_size = max(regions.values())
    title_indices = [i for i in np.flatnonzero(sizes) if lines[i].block == "h1"]
    paragraph_sizes = Counter()
    for line, size in zip(lines, sizes):
        paragraph_sizes[line.container] += size * (line.block == "p")
    for container in (lines[i].container for i in title_indices):
        if paragraph_sizes[container] > (
            0
            if container.tag in _MAIN_CONTENT_TAGS
            else _TITLED_REGION_RATIO * max_size
        ):
            return container
    large_regions = [
        region
        for region, size in regions.items()
        if size >= _LARGE_REGION_RATIO * max_size
    ]
    return next(
        (
            region
            for region in large_regions
            if region.end > min(title_indices, default=0)
        ),
        large_regions[0],
    )


def _find_enclosing_container(lead: Element, sizes: np.ndarray) -> Element:
    """Return the article's search scope: the enclosing main element, or else the nearest ancestor with other text."""
    scope = lead
    prefix_counts = np.append(0, np.cumsum(sizes > 0))
    while (
        scope.outer
        and prefix_counts[scope.end] - prefix_counts[scope.first]
        == prefix_counts[lead.end] - prefix_counts[lead.first]
    ):
        scope = scope.outer
    return (lead.outer and lead.outer.main) or scope


def _find_comment_elements(
    lines: list[Line], lead: Element, regions: list[Element], threshold: float
) -> set[Element]:
    """Find unmarked comments: trailing containers that start with a short signature and repeat or hold one paragraph."""

    def has_signature(element: Element) -> bool:
        return lines[element.first].block == "div" and len(
            lines[element.first].text
        ) < min(threshold, _MAX_SIGNATURE_CHARS)

    article_end = max(
        region.end for region in (lead, *regions) if region.path == lead.path
    )
    containers = {
        element for region in regions for element in (region, region.outer) if element
    }
    candidates = [
        element
        for element in containers
        if element.first >= article_end and has_signature(element)
    ]
    path_counts = Counter(element.path for element in candidates)
    return {
        element
        for element in candidates
        if path_counts[element.path] > 1 or element.end - element.first == 2
    }


def _is_side_note(lead: Element, other: Element) -> bool:
    """Check whether a region is a single top-level paragraph with no class or id, directly after the lead region."""
    return (
        (other.first, other.end) == (lead.end, lead.end + 1)
        and not other.named
        and other.outer.tag in _ROOT_TAGS
    )


def _find_article_parts(
    lines: list[Line],
    sizes: np.ndarray,
    lead: Element,
    regions: Counter[Element],
    threshold: float,
) -> tuple[list[Element], set[Element]]:
    """Return the elements that make up the article, and the comments that may appear between them."""
    lead = lead.article or lead
    has_semantic_tag = lead.tag in _MAIN_CONTENT_TAGS
    if (
        not has_semantic_tag
        and lead.end - lead.first == 1
        and lead.outer
        and lead.outer.tag not in _ROOT_TAGS
    ):
        # A single-line region is a paragraph, so use its enclosing container as the article.
        lead = lead.outer
    scope = _find_enclosing_container(lead, sizes)
    text_indices = [i for i in range(scope.first, scope.end) if sizes[i]]
    title_index = max(
        (i for i in text_indices if i < lead.end and lines[i].block == "h1"),
        default=None,
    )
    start = lead.first if title_index is None else min(title_index, lead.first)
    candidates = [
        region
        for region in regions
        if start <= region.first and region.end <= scope.end
    ]
    comments = _find_comment_elements(lines, lead, candidates, threshold)
    other_parts = {
        region for region in candidates if comments.isdisjoint((region, region.outer))
    }
    other_parts |= {
        part.outer
        for part in other_parts
        if part.end - part.first == 1 and part.outer and part.outer.first > start
    }
    is_column = lead.tag == "td" or (
        lead.tag == "div" and lines[lead.first].block == "h1"
    )
    min_start = lead.first if is_column else 0
    other_parts |= {
        region
        for region in regions
        if region.path == lead.path and region.first >= min_start
    }

    # A summary under the title, or a final part with the same class or id, may be too short for the content cluster.
    paths = {part.path for part in (lead, *other_parts) if part.named}
    for container in {
        lines[i].container for i in text_indices if i >= start and lines[i].block == "p"
    }:
        if container.path in paths or (
            title_index is not None
            and container is lines[title_index].container
            and container.tag not in _ROOT_TAGS
        ):
            other_parts.add(container)
    other_parts.discard(lead)
    if has_semantic_tag:
        nested = {
            region
            for region in (*regions, *other_parts)
            if lead.first <= region.first and region.end <= lead.end
        }
        # Content in another article element belongs to a different article.
        other_parts = {part for part in other_parts - nested if not part.article}
        if sum(regions[part] for part in other_parts) <= sum(
            regions[region] for region in nested
        ):
            return [lead], set()
    if (
        (is_column or has_semantic_tag)
        and len(other_parts) == 1
        and _is_side_note(lead, *other_parts)
    ):
        return [lead], set()
    return [lead, *other_parts], comments


def _article_line_indices(parts: list[Element], comments: set[Element]) -> list[int]:
    """Return the line indices from the first part through the last, excluding comments."""
    comment_indices = {
        i for comment in comments for i in range(comment.first, comment.end)
    }
    return [
        i
        for i in range(
            min(part.first for part in parts), max(part.end for part in parts)
        )
        if i not in comment_indices
    ]


def _find_preceding_headings(
    lines: list[Line], content_mask: np.ndarray, article_indices: list[int]
) -> list[Line]:
    """Return the headings just before the article, allowing for bylines in between."""
    if any(lines[i].block == "h1" for i in article_indices):
        return []
    preceding = (
        i
        for i in range(
            max(article_indices[0] - _MAX_BYLINES - 1, 0), article_indices[0]
        )
        if content_mask[i]
    )
    return [
        lines[i]
        for i in preceding
        if lines[i].block in (HEADING_TAGS if i == article_indices[0] - 1 else {"h1"})
    ]


def _is_article_line(line: Line, paths: set[int], threshold: float) -> bool:
    """Check whether a line within the article is content rather than a link list or a short callout."""
    is_embedded = line.container.path not in paths
    if line.block in HEADING_TAGS or (line.block == "p" and not is_embedded):
        return True
    is_callout = is_embedded and line.block == "div" and len(line.text) < threshold
    return line.link_share <= _MAX_LINK_DENSITY and not is_callout


def extract_main_text(html: str | None) -> str:
    """Return the article text, one block per line."""
    lines = parse_visible_lines(html or "")
    sizes = np.array([len(line.text) * (1 - line.link_share) for line in lines])
    content_mask = _non_boilerplate_mask(lines, sizes)
    sizes *= content_mask
    if not sizes.any():
        return ""
    ratios = _smooth_ratios(sizes / [line.tags for line in lines]) * (sizes > 0)
    threshold, regions = _find_content_threshold(ratios), Counter()
    for i in np.flatnonzero(ratios >= threshold):
        regions[lines[i].container] += sizes[i]
    # Smoothing also raises the ratios of lines next to content, so a region's own text must reach the threshold.
    regions = (
        Counter({region: size for region, size in regions.items() if size >= threshold})
        or regions
    )
    lead = _find_lead_region(lines, sizes, regions)
    parts, comments = _find_article_parts(lines, sizes, lead, regions, threshold)
    article_indices = _article_line_indices(parts, comments)
    paths = {part.path for part in (lead, *parts)}
    body = [
        lines[i]
        for i in article_indices
        if content_mask[i] and _is_article_line(lines[i], paths, threshold)
    ]
    return "\n".join(
        line.text
        for line in [
            *_find_preceding_headings(lines, content_mask, article_indices),
            *body,
        ]
    )


def main_text(html: Column) -> Column:
    """Return each page's main text. Null pages and pages without main text yield an empty string, never null."""

    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract_text_udf(F.make_valid_utf8(html.cast("string")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``. Malformed HTML is parsed on a best-effort basis."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
