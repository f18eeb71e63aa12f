"""Extract the main text of web pages in a single pass, without a shuffle.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010). An event-driven parser
splits each page into lines, one per text block, which avoids building a DOM and handles minified
markup. Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and 2-means clustering
finds the threshold above which a line is dense. The element with the most dense text becomes the
content region, including its short headings and paragraphs and any adjacent dense elements.

Link text and text marked up as boilerplate (menus, ads, etc.) do not count towards the ratios.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from rentmill.llm.cluster import ship_library

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure "
        "footer header hgroup hr li menu nav ol p pre summary table th tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is never rendered as page content.
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Tags, roles and class/id tokens that indicate page layout. These may still wrap the article.
LAYOUT_LABELS = frozenset(
    "banner breadcrumb breadcrumbs contentinfo footer form header masthead menu nav navbar "
    "navigation pager pagination search sidebar toolbar topbar widget".split()
)
# Tags, roles and class/id tokens that indicate clutter, which is never part of the article.
CLUTTER_LABELS = frozenset(
    "ad ads advert advertisement adverts alert aside comment comments complementary consent cookie "
    "cookies dialog modal newsletter notice popup promo related replies reply share sharing social "
    "sponsor sponsored subscribe".split()
)
MAIN_CONTENT_LABELS = frozenset(["article", "main"])
# Score multiplier for main content elements. Also applied to the region following the headline.
MAIN_CONTENT_WEIGHT = 4

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-social do not describe the element's own role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract the main content of each ``html`` page as ``text``, with its length as ``n_chars``.

    Character references are decoded, blocks are joined in document order, and whitespace is
    collapsed. ``sigma`` is the standard deviation of the smoothing kernel, in lines.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed
    leniently. Duplicate rows are preserved. Other columns pass through, except that an existing
    ``text`` or ``n_chars`` is overwritten.
    """
    ship_library(pages.sparkSession)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        kernel = gaussian_kernel(sigma)
        return pa.array(
            [extract_page_text(html.as_py() or "", kernel) for html in html_batch],
            pa.string(),
        )

    extracted = pages.withColumn("text", arrow_udf(extract_batch, "string")("html"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def gaussian_kernel(sigma: float) -> np.ndarray:
    """Return a normalised Gaussian kernel, truncated at three ``sigma`` on each side."""
    radius = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return weights / weights.sum()


def extract_page_text(html: str, kernel: np.ndarray) -> str:
    """Extract the main text of a single page."""
    lines = _LineParser().cut(html)
    _mark_labelled_boilerplate(lines)
    dense_indices = _find_dense_lines(lines, kernel)
    if not dense_indices:
        return ""
    content_indices = (
        i
        for i in _find_content_region(lines, dense_indices)
        if not _is_boilerplate(lines, i)
    )
    return " ".join(lines[i].text for i in content_indices)


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with its inherited state and line range, filled in during parsing."""

    tag: str
    first_line: int = 0
    end_line: int = 0
    # Hash of the tags and classes on the path from the root to this element.
    lineage: int = 0
    is_region: bool = True
    outer_region: "_Element | None" = None
    # The nearest ancestor-or-self with a layout label and with a clutter label, respectively.
    frame: "_Element | None" = None
    clutter: "_Element | None" = None
    # The nearest ancestor-or-self that is a <main> element or has role="main".
    main: "_Element | None" = None
    in_article: bool = False
    in_link: bool = False
    invisible: bool = False

    @property
    def region(self) -> "_Element":
        """The outermost enclosing article, falling back to the nearest container."""
        return self if self.is_region else self.outer_region


@dataclass(slots=True)
class _Line:
    text: str
    # Number of characters outside links.
    prose: int
    tags: int
    links: int
    block: _Element
    is_labelled: bool = False


class _LineParser(HTMLParser):
    """Event-driven parser that splits a single page into lines, one per text block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [_Element("body")]
        self._blocks = self._open.copy()
        self._depths: Counter[str] = Counter()
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._prose = self._tags = self._links = 0

    def cut(self, html: str) -> list[_Line]:
        # Treat marked sections as comments, as browsers do; HTMLParser rejects unknown ones.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        self.close()
        self._end_line()
        for element in self._open:
            element.end_line = len(self._lines)
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].invisible:
            self._end_line()
            if tag != "br" and self._blocks[-1].tag == "p":
                self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            element = self._element(tag, dict(attrs))
            self._links += tag == "a"
            self._depths[tag] += 1
            self._open.append(element)
            if tag in BLOCK_TAGS and not element.invisible:
                self._blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._depths[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element, block = self._open[-1], self._blocks[-1]
        if not element.invisible and element.clutter is block.clutter:
            self._pieces.append(data)
            if not element.in_link:
                self._prose += len(data.strip())

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        labels = (
            {tag}
            if tag in ("html", "body") or not attrs
            else {tag, *_extract_labels(attrs)}
        )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        is_content = (
            tag in MAIN_CONTENT_LABELS or attrs.get("role") in MAIN_CONTENT_LABELS
        )
        is_headline = parent.in_article and tag == "h1"
        element = _Element(
            tag,
            first_line=len(self._lines),
            lineage=hash((parent.lineage, tag, attrs.get("class"))),
            is_region=tag in CONTAINER_TAGS and not parent.in_article,
            outer_region=parent.region,
            in_article=parent.in_article or tag == "article",
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            invisible=parent.invisible or is_hidden or tag in INVISIBLE_TAGS,
        )
        # In HTML, a nested article represents a comment or related content.
        is_clutter = (parent.in_article and tag == "article") or not labels.isdisjoint(
            CLUTTER_LABELS
        )
        element.clutter = element if is_clutter else parent.clutter
        element.main = element if "main" in (tag, attrs.get("role")) else parent.main
        if not (is_content or is_headline):
            element.frame = (
                parent.frame if labels.isdisjoint(LAYOUT_LABELS) else element
            )
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            element = self._open.pop()
            if element is self._blocks[-1]:
                self._end_line()
                self._blocks.pop()
            element.end_line = len(self._lines)
            self._depths[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush buffered text as a line. Tags between two lines count towards the second."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._lines.append(
                _Line(text, self._prose, self._tags, self._links, self._blocks[-1])
            )
            self._tags = 0
        self._pieces, self._prose, self._links = [], 0, 0


def _extract_labels(attrs: dict[str, str | None]) -> list[str]:
    names = " ".join(
        attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
    ).split()
    semantic_names = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    return [
        word.lower() for name in semantic_names for word in _NAME_WORDS.findall(name)
    ]


def _mark_labelled_boilerplate(lines: list[_Line]) -> None:
    """Flag lines marked up as boilerplate and zero their prose and link counts, in place.

    A layout container with a headline and most of the page's prose is a wrapper and is exempt.
    """
    exempt_clutter = {None, _find_mislabelled_article(lines)}
    prose_by_layout: Counter[_Element | None] = Counter()
    for line in lines:
        prose_by_layout[line.block.frame] += (
            line.prose if line.block.clutter in exempt_clutter else 0
        )
    headline_layouts = {
        line.block.frame for line in lines if line.block.tag == "h1"
    } - {None}
    wrappers = {
        el
        for el in headline_layouts
        if el.tag in CONTAINER_TAGS
        and 2 * prose_by_layout[el] > prose_by_layout.total()
    }
    for line in lines:
        block = line.block
        if block.clutter not in exempt_clutter or (
            block.frame and block.frame not in wrappers
        ):
            line.is_labelled, line.prose, line.links = True, 0, 0


def _find_mislabelled_article(lines: list[_Line]) -> _Element | None:
    """Find an article container misclassified as clutter by a name such as ``comments-open``.

    It must contain the first headline or article text, and more prose than all unlabelled lines
    combined. Return None if any headline or article text is unlabelled.
    """
    prose_by_clutter: Counter[_Element | None] = Counter()
    candidates = []
    for line in lines:
        if not line.block.frame:
            prose_by_clutter[line.block.clutter] += line.prose
            if line.block.tag == "h1" or line.block.in_article:
                candidates.append(line.block.clutter)
    if not candidates or None in candidates or candidates[0].tag not in CONTAINER_TAGS:
        return None
    return (
        candidates[0]
        if prose_by_clutter[candidates[0]] > prose_by_clutter[None]
        else None
    )


def _find_dense_lines(lines: list[_Line], kernel: np.ndarray) -> list[int]:
    """Return the indices of prose lines in the upper of two clusters of smoothed tag ratios.

    Ratios are log-scaled so that one very long paragraph does not form its own cluster. A line
    whose unsmoothed ratio meets the threshold is dense even if its neighbours are short.
    """
    ratios = np.log1p([line.prose / max(line.tags, 1) for line in lines])
    if not ratios.any():
        return []
    radius = len(kernel) // 2
    smoothed = np.convolve(ratios, kernel)[radius : radius + len(lines)]
    threshold = min(_two_means_threshold(smoothed), smoothed[ratios > 0].max())
    return np.flatnonzero(
        (np.maximum(smoothed, ratios) >= threshold) & (ratios > 0)
    ).tolist()


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper 2-means cluster. In 1-D, every split can be evaluated."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    prefix_sums = sorted_values.cumsum()
    lower_counts = np.arange(1, len(sorted_values))
    split_scores = (
        prefix_sums[:-1] ** 2 / lower_counts
        + (prefix_sums[-1] - prefix_sums[:-1]) ** 2 / lower_counts[::-1]
    )
    return sorted_values[split_scores.argmax() + 1]


def _find_content_region(lines: list[_Line], dense_indices: list[int]) -> range:
    """Return the line range covering the best region and any similar or adjacent dense regions."""
    regions = [lines[i].block.region for i in dense_indices]
    best = _find_best_region(lines, dense_indices)

    def extend_boundary(
        index: int, step: int, predicate: Callable[[_Element], bool]
    ) -> int:
        while 0 <= index + step < len(lines) and lines[index + step].prose:
            if not predicate(lines[index + step].block) or (
                step < 0 and lines[index].block.tag == "h1"
            ):
                break
            index += step
        return index

    def is_continuation(block: _Element) -> bool:
        """Return whether an adjacent block continues an article that has no dedicated container."""
        if best.tag == "body":
            return block.region is best and block.tag in HEADING_TAGS | {"p"}
        is_paragraph = (
            lines[best.first_line].block is best
            and best.end_line == best.first_line + 1
        )
        return (
            is_paragraph
            and block.lineage == best.lineage
            and best.outer_region.tag != "body"
        )

    if best.tag == "body":
        core_indices = [
            i
            for i, region in zip(dense_indices, regions, strict=True)
            if region is best
        ]
    else:
        similar_regions = (
            region for region in regions if region.lineage == best.lineage
        )
        core_indices = [
            i
            for region in similar_regions
            for i in (region.first_line, region.end_line - 1)
        ]
        core_indices += _iter_adjacent_lines(
            lines, dense_indices, best, min(core_indices), max(core_indices)
        )
    first = extend_boundary(
        min(core_indices),
        -1,
        lambda block: is_continuation(block) or block.tag in HEADING_TAGS,
    )
    return range(first, extend_boundary(max(core_indices), 1, is_continuation) + 1)


def _iter_adjacent_lines(
    lines: list[_Line],
    dense_indices: list[int],
    region: _Element,
    first: int,
    last: int,
) -> Iterator[int]:
    """Yield the boundary line indices of dense elements before ``first`` and after ``last``.

    The search is limited to the main element or parent of ``region``. In each direction it stops
    at an unlabelled menu, an article element or a headline.
    """
    if region.in_article or not (
        scope := region.main or _find_shared_parent(lines, region)
    ):
        return
    dense_set = set(dense_indices)
    has_headline = any(_is_headline(line) for line in lines[first : last + 1])
    preceding = () if has_headline else range(first - 1, scope.first_line - 1, -1)
    for indices in (preceding, range(last + 1, scope.end_line)):
        for i in (i for i in indices if not lines[i].is_labelled):
            block = lines[i].block
            is_headline = _is_headline(lines[i])
            if (
                block.in_article
                or _is_boilerplate(lines, i)
                or (is_headline and i > last)
            ):
                break
            if is_headline:
                yield i
                break
            if i in dense_set:
                start = block.region.first_line
                end = block.region.end_line - 1
                yield from (start, end) if end < first or start > last else (i,)


def _find_shared_parent(lines: list[_Line], region: _Element) -> _Element | None:
    """Return the nearest ancestor container with more prose than ``region``, or None.

    The body qualifies only if its headline is outside all other containers and so applies to all.
    """
    search_ranges = (
        range(region.first_line - 1, -1, -1),
        range(region.end_line, len(lines)),
    )
    nearest_prose_indices = [
        next((i for i in indices if lines[i].prose), -1) for indices in search_ranges
    ]
    parent = region.outer_region
    while parent.tag != "body":
        if any(parent.first_line <= i < parent.end_line for i in nearest_prose_indices):
            return parent
        parent = parent.outer_region
    headline_regions = {line.block.region for line in lines if _is_headline(line)}
    return parent if headline_regions == {parent} else None


def _is_headline(line: _Line) -> bool:
    return line.block.tag == "h1" and not line.is_labelled


def _find_best_region(lines: list[_Line], dense_indices: list[int]) -> _Element:
    """Return the region with the best dense-text score, widened to parents with dense paragraphs."""
    scores: Counter[_Element] = Counter()
    for i in dense_indices:
        region = lines[i].block.region
        scores[region] += lines[i].prose * (
            MAIN_CONTENT_WEIGHT if region.tag in MAIN_CONTENT_LABELS else 1
        )
    blocks = [line.block for line in lines if line.prose]
    if lead_block := next(
        (next_block for block, next_block in pairwise(blocks) if block.tag == "h1"),
        None,
    ):
        scores[lead_block.region] *= MAIN_CONTENT_WEIGHT
    best = max(scores, key=scores.get)
    paragraph_regions = {
        lines[i].block.region for i in dense_indices if lines[i].block.tag == "p"
    }
    while best.outer_region in paragraph_regions and not best.in_article:
        if best.outer_region.tag == "body":
            break
        best = best.outer_region
    return best


def _is_boilerplate(lines: list[_Line], i: int) -> bool:
    """Return whether a line is labelled boilerplate or in a menu (3+ links, little other text)."""

    def is_link_heavy(line: _Line) -> bool:
        return line.links > 0 and 4 * line.prose < len(line.text)

    if not is_link_heavy(lines[i]) or lines[i].block.tag in HEADING_TAGS:
        return lines[i].is_labelled
    windows = lines[i : i + 3], reversed(lines[max(i - 2, 0) : i])
    return (
        sum(
            line.links
            for window in windows
            for line in takewhile(is_link_heavy, window)
        )
        >= 3
    )
