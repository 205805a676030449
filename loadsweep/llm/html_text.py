"""Extract the main text of web pages using their line-block distribution.

Stripping the markup leaves one line of text per block, with blank lines at layout boundaries. Text lengths are summed
over a sliding window of lines. A dense region starts where that sum rises above zero and ends where it returns to
zero. The article spans from the first significant region to the last.

Classes, ids and the `article` and `main` tags never remove text on their own. They split the page into zones and
assign each a weight. The zone with the highest-scoring region is the main zone, and its ancestor elements are kept
even if their attributes suggest boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from loadsweep.llm.tasks import map_texts

_BATCH_BYTES = 4 * 1024 * 1024

# Matches comments, non-prose elements, tags and declarations. Unterminated markup extends to the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s>]){_ATTRIBUTES}(?<!/)>
                .*?(?:</(?P=raw)\s*>|\Z)
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_NUMERIC_REFERENCE = re.compile(r"&#([0-9]{9,})")
# Matches markup found only in a form that wraps the whole page (e.g. ASP.NET view state), or else the next form tag.
_FORM_SCAN_PATTERN = re.compile(
    r"""(?P<page><(?:article|main|nav)[\s>]|name=["']?__VIEWSTATE)|</?form\b""",
    re.IGNORECASE,
)

# Tags grouped by their role in the page layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section".split()
)
_LINE_BREAK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table td th tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)

# Words in a class, id or role that suggest boilerplate. A header inside an article holds the title and is kept.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Words that suggest the main content, or a wrapper around it.
_CONTENT_WORDS = frozenset(
    "article body content entry main page post site story wrap".split()
)
# Ids of these elements are often generated from a title, such as `related-work`. They indicate boilerplate only if
# all their other words are generic container words.
_TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_CONTAINER_WORDS = frozenset(
    "area articles bar block bottom box container content left links list main media page posts reader right section "
    "site slot stories thread top user widget wrapper".split()
)
# Modifiers such as `has-sidebar` or `comments-open`, which describe the surrounding page rather than the element.
_PAGE_MODIFIER_PATTERN = re.compile(
    r"^(?:has|with|no|tag|category|layout)[-_]|[-_](?:open|closed|enabled|layout)$"
)

# Confidence that a tag contains the article, and the weight that each confidence level adds to its zone.
_TAG_CONFIDENCE = {"main": 1, "article": 2}
_WEIGHT_PER_CONFIDENCE_LEVEL = 0.25
# Multipliers for an element marked as boilerplate, one marked as both boilerplate and content, and the page title.
_FURNITURE_WEIGHT = 0.1
_MIXED_WEIGHT = 0.4
_TITLE_WEIGHT = 2.0
_MAX_LINK_DENSITY = 0.7


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for line-block text extraction.

    A region is a candidate if its text length over `window` lines reaches `surge_chars`, or is the maximum on a page
    of short lines. A candidate is significant if it has at least `min_share` of the text of the largest candidate.
    """

    window: int = 2
    surge_chars: int = 120
    min_share: float = 0.3


@dataclass(eq=False, slots=True)
class _BoilerplateCandidate:
    """An element that may be boilerplate, with its text weight and the nearest enclosing candidate."""

    weight: float = 1.0
    outer: _BoilerplateCandidate | None = None


@dataclass(eq=False, slots=True)
class _Container:
    """A layout container, with its parent, its line count and whether it holds page-level elements such as menus."""

    outer: _Container | None = None
    lines: int = 0
    spans_the_page: bool = False


class _Element(NamedTuple):
    """An open element, with its innermost boilerplate candidate (`doubt`), container (`box`) and block tag."""

    tag: str
    doubt: _BoilerplateCandidate
    box: _Container
    block: str = ""
    furniture: bool = False
    link: bool = False
    certainty: int = 0


class _Line(NamedTuple):
    """A line of text, possibly blank, and the element that contains it."""

    element: _Element
    text: str = ""
    length: int = 0


def _decode_entities(text: str) -> str:
    """Decode character references. Long numeric ones are truncated first, as Python rejects huge integer strings."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_NUMERIC_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    )


def _element_weight(tag: str, attributes: str, confidence: int) -> float:
    """Return an element's text weight: 0 if hidden or a boilerplate tag, reduced if attributes suggest boilerplate."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return 0
        if name in ("class", "id", "role"):
            tokens = [
                token
                for token in value.strip("\"'").split()
                if not _PAGE_MODIFIER_PATTERN.search(token)
            ]
            attribute_words = set(re.findall("[a-z]+", " ".join(tokens)))
            if not (
                name == "id"
                and tag in _TITLED_TAGS
                and attribute_words - _BOILERPLATE_WORDS - _CONTAINER_WORDS
            ):
                words |= attribute_words
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not confidence):
        return 0
    # By HTML convention, a nested article is a reader comment.
    is_reply = tag == "article" and confidence == _TAG_CONFIDENCE[tag]
    if (
        is_reply
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or ("header" in words and not confidence)
    ):
        return _FURNITURE_WEIGHT if words.isdisjoint(_CONTENT_WORDS) else _MIXED_WEIGHT
    return 1


def _is_page_wrapper_form(page: str, form_start: int) -> bool:
    """Return whether the form opened at `form_start` wraps the whole page rather than just input fields."""
    match = _FORM_SCAN_PATTERN.search(page, form_start)
    return bool(match and match["page"])


class _HtmlLineParser:
    """Parses a page into lines. Unclosed tags are tolerated, and unmatched closing tags are ignored."""

    def __init__(self, gap: int) -> None:
        self._gap = gap
        self._lines: list[_Line] = []
        self._open = [
            _Element("", _BoilerplateCandidate(), _Container(spans_the_page=True))
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._least_doubted: _Element | None = None

    def strip(self, page: str) -> list[_Line]:
        """Strip the markup and return the page's lines."""
        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._close(tag)
            elif tag and not (tag == "form" and _is_page_wrapper_form(page, position)):
                self._start(tag, markup["attributes"])
        self._add_text(page[position:])
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        return self._lines

    def _add_text(self, text: str) -> None:
        """Append text to the line. A line takes its highest text weight, so inline boilerplate removes no words."""
        element = self._open[-1]
        best_element = self._least_doubted
        if text and not element.furniture:
            self._pieces.append(_decode_entities(text))
            if element.link:
                self._link_chars += len(self._pieces[-1].strip()) + 1
            if not text.isspace() and (
                best_element is None or element.doubt.weight > best_element.doubt.weight
            ):
                self._least_doubted = element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._least_doubted
            is_menu = (
                not element.certainty
                and self._link_chars > _MAX_LINK_DENSITY * len(text)
            )
            self._lines.append(_Line(element, text, 0 if is_menu else len(text)))
            element.box.lines += 1
            element.box.spans_the_page |= is_menu and element.block != "p"
        self._pieces, self._link_chars, self._least_doubted = [], 0, None

    def _cross(self, element: _Element, parent: _Element) -> None:
        """Handle an element boundary. Removed elements add no blank lines, so an ad does not split an article."""
        if element.tag not in _LINE_BREAK_TAGS or (
            element.furniture and parent.furniture
        ):
            return
        self._end_line()
        if element.furniture:
            return
        is_low_weight = element.doubt.weight <= _FURNITURE_WEIGHT
        if element.certainty != parent.certainty or element.doubt is not parent.doubt:
            self._lines += [_Line(element)] * self._gap
        elif (element.tag in _CONTAINER_TAGS and not element.certainty) or (
            element.tag == "li" and is_low_weight
        ):
            self._lines.append(_Line(element))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        elif tag in _LINE_BREAK_TAGS and tag != "br":
            self._close("p")
        parent = self._open[-1]
        is_page_level = tag in ("html", "body", "main")
        is_syntax_highlight = tag == "span" and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        weight = (
            1
            if is_page_level or is_syntax_highlight
            else _element_weight(tag, attributes, parent.certainty)
        )
        parent.box.spans_the_page |= tag in ("nav", "header", "footer")
        element = _Element(
            tag,
            (
                _BoilerplateCandidate(parent.doubt.weight * weight, parent.doubt)
                if 0 < weight < 1
                else parent.doubt
            ),
            (
                _Container(parent.box, spans_the_page=is_page_level)
                if tag in _CONTAINER_TAGS
                else parent.box
            ),
            tag if tag in _LINE_BREAK_TAGS else parent.block,
            not is_page_level and (parent.furniture or not weight),
            parent.link or (tag == "a" and "href" in attributes.lower()),
            max(parent.certainty, _TAG_CONFIDENCE.get(tag, 0)),
        )
        self._cross(element, parent)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            self._cross(self._open[-1], self._open[-2])
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _CONTAINER_TAGS:
                closed.box.outer.lines += closed.box.lines
                closed.box.outer.spans_the_page |= closed.box.spans_the_page
            if closed.tag == tag:
                break


def find_dense_regions(
    lengths: Sequence[int], window: int
) -> Iterator[tuple[range, int]]:
    """Return the line range and peak sum of each run of non-zero sliding-window sums."""
    padded = [0] * window + list(lengths) + [0] * window
    sums = [sum(padded[start : start + window]) for start in range(len(padded))]
    zeros = (start for start, total in enumerate(sums) if not total)
    return (
        (range(left, right - window), max(sums[left:right]))
        for left, right in pairwise(zeros)
        if right > left + 1
    )


def _find_main_zone(
    lines: Sequence[_Line], config: LineBlockConfig
) -> tuple[_BoilerplateCandidate | None, int]:
    """Return the boilerplate candidate and confidence level of the highest-scoring region.

    Regions that reach `surge_chars` or are marked up as an article take priority.
    """
    zones: dict[tuple[_BoilerplateCandidate, int], list[_Line]] = defaultdict(list)
    for line in lines:
        zones[line.element.doubt, line.element.certainty].append(line)
    best_rank, main_zone = (False, 0.0), (None, 0)
    for (candidate, confidence), zone_lines in zones.items():
        is_likely_content = candidate.weight > _FURNITURE_WEIGHT
        for region, peak in find_dense_regions(
            [line.length for line in zone_lines], config.window
        ):
            title_boost = (
                _TITLE_WEIGHT
                if any(zone_lines[i].element.block == "h1" for i in region)
                else 1
            )
            score = (
                sum(zone_lines[i].length for i in region)
                * candidate.weight
                * (1 + _WEIGHT_PER_CONFIDENCE_LEVEL * confidence)
            )
            rank = (
                peak >= config.surge_chars or (is_likely_content and confidence > 0),
                score * title_boost,
            )
            if rank > best_rank and (rank[0] or is_likely_content):
                best_rank = rank
                main_zone = (candidate, confidence)
    return main_zone


def _find_enclosing_container(line: _Line) -> _Container:
    """Return the innermost enclosing container that holds more than just this line."""
    container = line.element.box
    while container.lines == 1 and container.outer:
        container = container.outer
    return container


def _find_adjacent_content_lines(
    lines: Sequence[_Line], boundary: _Line, scan_range: range
) -> Iterator[int]:
    """Yield the indices of lines past the article's `boundary` that belong to it despite having their own containers.

    These are a preceding title, trailing paragraphs, and any lines in an article container that is not page-level.
    """
    boundary_container = _find_enclosing_container(boundary)
    for index in (index for index in scan_range if lines[index].text):
        line = lines[index]
        container = _find_enclosing_container(line)
        block = line.element.block
        is_adjacent = container in (boundary_container, boundary_container.outer)
        has_content_tag = (
            is_adjacent and block == "p"
            if scan_range.step > 0
            else block == "h1" != boundary.element.block
        )
        if not (
            line.length
            and (has_content_tag or (is_adjacent and not container.spans_the_page))
        ):
            return
        yield index
        if block == "h1":
            return


def extract_page_text(page: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the text of the page's main zone, from its first significant region through its last."""
    lines = _HtmlLineParser(config.window).strip(page)
    candidate, confidence = _find_main_zone(lines, config)
    accepted = set()
    while candidate:
        accepted.add(candidate)
        candidate = candidate.outer
    # Items in a suspected boilerplate list were scored separately, like comments. Once accepted, drop their separators.
    lines = [
        line
        for line in lines
        if line.element.doubt in accepted and (line.text or line.element.tag != "li")
    ]
    lines = [
        line if line.element.certainty == confidence else _Line(line.element)
        for line in lines
    ]
    lengths = [line.length for line in lines]
    peaks = dict(find_dense_regions(lengths, config.window))
    if not peaks:
        return ""
    min_peak = min(config.surge_chars, max(peaks.values()))
    region_lengths = {
        region: sum(lengths[i] for i in region)
        for region, peak in peaks.items()
        if peak >= min_peak
    }
    min_length = config.min_share * max(region_lengths.values())
    significant_regions = [
        region for region, length in region_lengths.items() if length >= min_length
    ]
    first = significant_regions[0][0]
    last = significant_regions[-1][-1]
    # Non-empty lines outside every region are link lists.
    content_indices = [
        index for region in peaks for index in region if first <= index <= last
    ]
    if not confidence:
        content_indices += _find_adjacent_content_lines(
            lines, lines[first], range(first - 1, -1, -1)
        )
        content_indices += _find_adjacent_content_lines(
            lines, lines[last], range(last + 1, len(lines))
        )
    return "\n".join(
        filter(None, (lines[index].text for index in sorted(content_indices)))
    )


def extract_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add a column with each page's article text: one line per block, entities decoded and whitespace collapsed.

    Scripts, styles, menus, headers, footers, sidebars, notices, ads, forms and reader comments are removed. Null HTML
    and pages without an article produce an empty string. Pages are parsed in full, in linear time and without a
    shuffle. Tied regions are all kept. Duplicate rows are preserved, empty input produces empty output, and an
    existing `output_col` is overwritten.
    """

    def extract(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, config) for page in texts.to_pylist()], pa.string()
        )

    return pages.withColumn(
        output_col,
        map_texts(pages.sparkSession, extract, html_col, "string", _BATCH_BYTES),
    )
