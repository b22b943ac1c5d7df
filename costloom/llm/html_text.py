"""Main-content extraction from web pages, based on the text density of line blocks.

Implements Xin Chen, "General Web Page Text Extraction Based on a Line Block Distribution
Function" (2010). Stripping the markup turns a page into a list of lines, mostly blank in place of
layout elements. Text lengths are summed over a sliding window of lines; the main content starts
where that sum rises sharply and ends where it drops to zero.

Lines are split on block elements rather than source line breaks, so minified pages work too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from costloom.llm.frames import Columns, sanitize_text, with_computed_columns

WINDOW_LINES = 3

# A window is dense if it reaches both this many characters and this fraction of the page's maximum.
SURGE_CHARS = 80
SURGE_SHARE = 0.3

# Lines with a higher link density are treated as navigation and get zero weight.
MAX_LINK_SHARE = 0.7

# HTML elements, grouped by how they affect line extraction.
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p "
    "pre section summary table td th tr ul".split()
)
LAYOUT_TAGS = set(
    "article aside body center dialog div footer form header main menu nav".split()
)
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
# Elements whose end tag may be omitted before a sibling of the same type.
IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "p", "td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe an element's topic or context rather than its purpose.
IGNORED_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# An unterminated token consumes the rest of the page, so no position is scanned twice.
_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
    | <[!?][^>]*+>?
    | (?P<text>.[^<]*+)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# No code point is this long, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    text: str
    weight: int


BLANK = Line("", 0)


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Add each page's main ``text`` and its ``n_chars``, replacing columns with those names.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and textless pages produce an empty string. There is no limit on page
    length or nesting depth, and malformed markup is tolerated. Rows are processed independently,
    without a shuffle, so duplicate rows and nulls in other columns pass through. Empty input
    produces empty output.
    """

    def extract(sources: pa.Array) -> Columns:
        return [[main_text(source, window_lines) for source in sources.to_pylist()]]

    extracted = with_computed_columns(
        pages, extract, [sanitize_text(html_col)], "text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(source: str, window_lines: int = WINDOW_LINES) -> str:
    """Extract the main text from a single HTML page."""
    lines = list(strip_markup(source, window_lines))
    blocks = find_dense_blocks([line.weight for line in lines], window_lines)
    return "\n".join(
        line.text for block in blocks for line in lines[block] if line.text
    )


def find_dense_blocks(weights: list[int], window_lines: int) -> Iterator[slice]:
    """Yield the line range of each run of non-zero window sums that reaches the density threshold."""
    prefix_sums = list(accumulate([0] * window_lines + weights + [0] * window_lines))
    window_sums = [
        after - before
        for before, after in zip(prefix_sums, prefix_sums[window_lines:], strict=False)
    ]
    max_sum = max(window_sums)
    threshold = min(max_sum, max(SURGE_CHARS, SURGE_SHARE * max_sum))
    start = 0
    for has_text, run in groupby(window_sums, key=bool):
        windows = list(run)
        if has_text and max(windows) >= threshold:
            # Windows are indexed by their last line, so the sum reaches zero one window late.
            yield slice(start, start + len(windows) - window_lines + 1)
        start += len(windows)


def strip_markup(source: str, window_lines: int) -> Iterator[Line]:
    """Yield one line per text block, with blank lines in place of layout and boilerplate.

    A single transition between text blocks emits too few blank lines to zero the window sum,
    however many tags it spans. The boundary of a content element emits enough to do so. An article
    containing the page's only ``h1`` is never treated as boilerplate.
    """
    tokens = _TOKEN_PATTERN.findall(source)
    n_headlines = sum(
        tag in ("h1", "H1") and not is_end_tag for _, is_end_tag, tag, _, _ in tokens
    )
    elements = _OpenElementStack()
    parts = []
    link_chars = 0
    n_blank_lines = 0
    for _, is_end_tag, tag, attributes, text in tokens:
        if text and not elements.in_furniture:
            parts.append(html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)))
            link_chars += len(parts[-1].strip()) if elements.counts["a"] else 0
        if not tag:
            continue
        tag, was_included = tag.lower(), not elements.in_furniture
        if is_end_tag:
            elements.close(tag)
        elif _encloses_text(tag, attributes):
            elements.open(tag, attributes)
            if tag == "h1" and n_headlines == 1 and elements.in_content:
                elements.show_article()
        if (tag in TEXT_BLOCK_TAGS or tag in LAYOUT_TAGS) and (
            was_included or not elements.in_furniture
        ):
            if (line := _build_line(parts, link_chars)).text:
                yield from [BLANK] * n_blank_lines
                yield line
                n_blank_lines = 0
            parts, link_chars = [], 0
            if tag in CONTENT_TAGS:
                n_blank_lines = window_lines
            elif tag in LAYOUT_TAGS and not elements.in_content:
                n_blank_lines = min(n_blank_lines + 1, window_lines)
    yield from [BLANK] * n_blank_lines
    yield _build_line(parts, link_chars)


def _encloses_text(tag: str, attributes: str) -> bool:
    """Return whether a start tag affects the text after it. Anchors without ``href`` are ignored."""
    is_self_closing = (
        tag in VOID_TAGS or attributes == "/" or attributes.endswith(('"/', "'/", " /"))
    )
    return not is_self_closing and (tag != "a" or "href" in attributes.lower())


def _build_line(parts: list[str], link_chars: int) -> Line:
    text = " ".join("".join(parts).split())
    return Line(text, 0 if link_chars > MAX_LINK_SHARE * len(text) else len(text))


class _OpenElementStack:
    """Stack of currently open elements. An end tag also closes any unclosed descendants."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, bool]] = []
        self.counts: Counter[str] = Counter()
        self.in_furniture = False

    @property
    def in_content(self) -> bool:
        return bool(self.counts["article"])

    def open(self, tag: str, attributes: str) -> None:
        innermost = self._stack[-1][0] if self._stack else None
        if tag in TEXT_BLOCK_TAGS or tag in LAYOUT_TAGS:
            self.close(
                tag if tag == innermost and tag in IMPLICITLY_CLOSED_TAGS else "p"
            )
        self._stack.append((tag, self.in_furniture))
        self.counts[tag] += 1
        if tag == "main":
            # Some sites wrap the whole page in a form, or in an element named after its sidebar.
            self.in_furniture = False
        elif tag not in ("html", "body"):
            is_article_header = tag == "header" and self.in_content
            is_boilerplate = tag in BOILERPLATE_TAGS and not is_article_header
            self.in_furniture |= is_boilerplate or _has_boilerplate_attributes(
                attributes
            )

    def show_article(self) -> None:
        """Treat the rest of the innermost article as content, ignoring its attributes and ancestors."""
        depth = max(i for i, (tag, _) in enumerate(self._stack, 1) if tag == "article")
        self._stack[depth:] = [(tag, False) for tag, _ in self._stack[depth:]]
        self.in_furniture = False

    def close(self, tag: str) -> None:
        closed_tag = None
        while self.counts[tag] and closed_tag != tag:
            closed_tag, self.in_furniture = self._stack.pop()
            self.counts[closed_tag] -= 1


@lru_cache(maxsize=256)
def _has_boilerplate_attributes(attributes: str) -> bool:
    values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(IGNORED_CLASS_PREFIXES)
    )
    return "header" in names or not BOILERPLATE_KEYWORDS.isdisjoint(
        re.split("[ _-]", filtered_names)
    )
