"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into a sequence of lines in which paragraphs are adjacent, while layout
and links leave blank lines. Text density over a sliding window rises sharply (a *surge*) where the article
begins and drops to zero where it ends; the lines in between are kept. Names like "sidebar" only lower the
weight of an element's lines, so an element that still contains the density peak is treated as an article wrapper.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.llm.frames import text_or_empty, with_python_columns

# HTML elements, grouped by their effect on text flow.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LINE_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Open elements that a start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_BOILERPLATE_OUTSIDE_ARTICLES = BOILERPLATE_WORDS | {"header"}
# Line weights for an element with a name that starts with a boilerplate word, or only contains one ("has-sidebar").
NAMED_WEIGHT, MENTIONED_WEIGHT = 0.1, 0.5
# Weight multiplier for lines inside <article> or <main>.
ARTICLE_WEIGHT = 2
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_COMMENTS_TITLE = re.compile(
    r"((\d+|no|one) )?(comments?|replies)( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class _Doubt:
    """A region of suspected boilerplate. ``weight`` combines its own penalty with those of enclosing regions."""

    weight: float = 1.0
    outer: "_Doubt | None" = None
    cleared: bool = False

    def within(self, weight: float) -> "_Doubt":
        return self if weight == 1 else _Doubt(self.weight * weight, self)

    def clear(self) -> None:
        """Mark this region and its ancestors as containing the article, and reset their weights."""
        region = self
        while not region.cleared:
            region.cleared, region.weight, region = True, 1.0, region.outer


@dataclass
class _Element:
    """An HTML element and the state it inherits from its ancestors."""

    doubt: _Doubt
    outer: "_Element | None" = None
    tag: str = ""
    # Number of non-empty lines before this element.
    texts_before: int = 0
    unread: bool = False
    in_link: bool = False
    in_prose: bool = False
    in_heading: bool = False
    # One-based id of the nearest enclosing <article> or <main>.
    article: int = 0
    subject: int = 0


class Line(NamedTuple):
    text: str = ""
    # The line's contribution to text density; zero if it is mostly links.
    length: int = 0
    is_heading: bool = False
    article: int = 0
    # Id of the enclosing <main>, or of the <article> if this line is its headline.
    subject: int = 0
    doubt: _Doubt | None = None

    @property
    def weight(self) -> float:
        return self.length and self.length * self.doubt.weight * (
            ARTICLE_WEIGHT if self.article else 1
        )


def _weight_by_name(tag: str, attributes: dict[str, str], in_article: bool) -> float:
    if tag in ("html", "body"):
        return 1
    keywords = BOILERPLATE_WORDS if in_article else _BOILERPLATE_OUTSIDE_ARTICLES
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    name_tokens = [
        [tag],
        *([word.lower() for word in _NAME_WORD.findall(name)] for name in names),
    ]
    if any(not keywords.isdisjoint(tokens[:1]) for tokens in name_tokens):
        return NAMED_WEIGHT
    return (
        MENTIONED_WEIGHT
        if tag == "form"
        or any(not keywords.isdisjoint(tokens) for tokens in name_tokens)
        else 1
    )


class _LineParser(HTMLParser):
    """Parses a page into ``lines``, emitting a blank line at each layout boundary."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element(_Doubt(cleared=True))]
        self.open_tags = Counter()
        self.articles = count(1)
        self.texts = 0
        self.has_paragraphs = False
        self.lines: list[Line] = []
        self.runs: list[tuple[str, _Element]] = []

    def _break_line(self, tag: str) -> None:
        if not self.open[-1].unread and (tag in LINE_TAGS or tag in LAYOUT_TAGS):
            self.end_line()
            self.lines += [Line()] * (tag in LAYOUT_TAGS)

    def end_line(self) -> None:
        if not self.runs:
            return
        text = " ".join("".join(text for text, _ in self.runs).split())
        link_chars = sum(
            len(text.strip())
            for text, element in self.runs
            if element.in_link and not element.in_prose
        )
        # Score the line by its highest-weighted element, so inline boilerplate names cannot drop words mid-sentence.
        element = max(
            (element for text, element in self.runs if text.strip()),
            key=lambda node: node.doubt.weight,
        )
        if self.has_paragraphs and not link_chars and _COMMENTS_TITLE.fullmatch(text):
            self._doubt_from(element)
        length = len(text) if 2 * link_chars < len(text) else 0
        self.lines.append(
            Line(
                text,
                length,
                element.in_heading,
                element.article,
                element.subject,
                element.doubt,
            )
        )
        self.has_paragraphs |= element.tag == "p"
        self.runs, self.texts = [], self.texts + 1

    def _doubt_from(self, title: _Element) -> None:
        """Mark the elements that start with ``title`` as suspected boilerplate.

        If the title is a heading that does not start a layout element, its following siblings are marked too.
        """
        section_elements, element = [], title
        while element.texts_before == self.texts:
            section_elements.append(element)
            element = element.outer
        if title.in_heading and not any(
            node.tag in LAYOUT_TAGS for node in section_elements
        ):
            section_elements.append(element)
        region = title.doubt.within(NAMED_WEIGHT)
        for node in section_elements:
            node.doubt = region

    def _close_innermost(self) -> str:
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINE_TAGS or tag in LAYOUT_TAGS:
            while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_innermost()
        self._break_line(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return

        parent = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_main = tag == "main" or attributes.get("role") == "main"
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style", ""))
        )
        article_id = (
            next(self.articles) if is_main or tag == "article" else parent.article
        )
        element = _Element(
            parent.doubt.within(_weight_by_name(tag, attributes, article_id > 0)),
            parent,
            tag,
            self.texts,
            unread=parent.unread
            or is_hidden
            or tag in SKIPPED_TAGS
            or tag in BOILERPLATE_TAGS,
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            in_prose=parent.in_prose or parent.article > 0 and tag in PROSE_TAGS,
            in_heading=parent.in_heading or tag in HEADING_TAGS,
            article=article_id,
            subject=parent.subject or (article_id if is_main or tag == "h1" else 0),
        )
        self.open.append(element)
        self.open_tags[tag] += 1
        if is_main or tag == "h1" and element.article:
            element.doubt.clear()

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        self._break_line(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread and (self.runs or data.strip()):
            self.runs.append((data, self.open[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)


def strip_markup(html: str) -> list[Line]:
    """Parse a page into one line per text block, with a blank line at each layout boundary."""
    parser = _LineParser()
    # Python rejects integers with thousands of digits, and such references are not valid code points anyway.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "�", html))
    parser.close()
    parser.end_line()
    return parser.lines


def _window_sums(lengths: Sequence[float], window: int) -> list[float]:
    """Return the rolling sum over the ``window`` lines ending at each line."""
    prefix_sums = list(accumulate(lengths))
    return [
        total - lagged_total
        for total, lagged_total in zip(prefix_sums, [0] * window + prefix_sums)
    ]


def _remove_boilerplate(
    lines: Sequence[Line], window: int, surge_chars: int
) -> list[Line]:
    """Blank out the lines of suspected boilerplate elements, except those enclosing the density peak."""
    weights = [line.weight for line in lines]
    if any(weights):
        sums = _window_sums(weights, window)
        peak_end = sums.index(max(sums))
        peak_line = lines[
            max(
                range(max(peak_end + 1 - window, 0), peak_end + 1),
                key=weights.__getitem__,
            )
        ]
        # An isolated short line does not count as content, even if the page has no other text.
        if (
            peak_line.length >= surge_chars
            or sum(line.doubt is peak_line.doubt for line in lines) > 1
        ):
            peak_line.doubt.clear()
    return [line if line.doubt and line.doubt.cleared else Line() for line in lines]


def _find_dense_regions(lengths: Sequence[int], window: int) -> list[tuple[range, int]]:
    """Return the line range and peak density of each region where the rolling text length stays above zero."""
    sums = _window_sums(lengths, window)
    regions = []
    for has_text, indices in groupby(range(len(sums)), key=lambda i: sums[i] > 0):
        if has_text:
            text_indices = [i for i in indices if lengths[i]]
            regions.append(
                (
                    range(text_indices[0], text_indices[-1] + 1),
                    max(sums[i] for i in text_indices),
                )
            )
    return regions


def _select_content_lines(
    lines: Sequence[Line], lengths: Sequence[int], window: int, threshold: float
) -> set[int]:
    """Return line indices of regions reaching ``threshold``, plus their leading headings and small gaps between them."""
    dense_indices = {
        i
        for region, peak in _find_dense_regions(lengths, window)
        if peak >= threshold
        for i in region
    }
    selected = set()
    for region, _ in _find_dense_regions(lengths, window + 1):
        if dense_in_region := [i for i in region if i in dense_indices]:
            headings = (
                i
                for i in range(region.start, dense_in_region[0] + 1)
                if lines[i].is_heading
            )
            selected.update(
                range(
                    max(headings, default=dense_in_region[0]), dense_in_region[-1] + 1
                )
            )
    return selected


def _snap_to_article_bounds(
    lines: Sequence[Line],
    lengths: Sequence[int],
    selected: set[int],
    window: int,
    threshold: float,
) -> set[int]:
    """Align the ``selected`` line indices with the bounds of the <article> and <main> elements they overlap."""

    def find_dense_lines(article_ids: set[int], min_peak: float) -> set[int]:
        masked_lengths = [
            length * (line.article in article_ids)
            for line, length in zip(lines, lengths)
        ]
        regions = (
            region
            for region, peak in _find_dense_regions(masked_lengths, window)
            if peak >= min_peak
        )
        return {
            i for region in regions for i in region if lines[i].article in article_ids
        }

    chars_by_article = Counter()
    for i in selected:
        chars_by_article[lines[i].article] += lengths[i]
    non_article_chars = chars_by_article.pop(0, 0)
    content = find_dense_lines(
        {
            article_id
            for article_id, chars in chars_by_article.items()
            if chars >= threshold
        },
        0,
    )
    primary_lines = (
        line for line in lines if line.subject and line.article in chars_by_article
    )
    primary_ids = {
        article_id
        for line in primary_lines
        for article_id in (line.article, line.subject)
    }
    content |= {i for i in selected if lines[i].article in primary_ids}
    if non_article_chars > chars_by_article.total():
        return content | {i for i in selected if not lines[i].article}
    if non_article_chars > sum(
        chars_by_article[article_id] for article_id in primary_ids
    ):
        return content | find_dense_lines({0}, threshold)
    return content | find_dense_lines(primary_ids, 0)


def extract_main_text(
    html: str, window: int = 2, surge_share: float = 0.3, surge_chars: int = 200
) -> str:
    """Return the text blocks of a page's main content, joined by blank lines.

    Text density is computed over all lines of every page. A region counts as content if its peak reaches
    ``surge_chars``, or ``surge_share`` of the page's highest peak, so short articles are still detected. Lines
    that are mostly links have zero weight, unless they are paragraphs or headings inside <article> or <main>.

    Forms, elements with boilerplate names, and sections with a title like "3 Comments" are down-weighted, and
    are dropped unless they still contain the page's highest peak. Words are never removed from a retained line.

    <article> and <main> only refine the selection. One whose selected text reaches the threshold is kept in
    full, while short teasers next to the story are dropped. A dense region outside them is dropped only if at
    least as much text was selected in <main> or in an <article> with a headline, which are then kept in full.
    """
    lines = _remove_boilerplate(strip_markup(html), window, surge_chars)
    lengths = [line.length for line in lines]
    threshold = min(
        surge_chars, surge_share * max(_window_sums(lengths, window), default=0)
    )
    selected = _select_content_lines(lines, lengths, window, threshold)
    blocks = (
        lines[i].text
        for i in sorted(
            _snap_to_article_bounds(lines, lengths, selected, window + 1, threshold)
        )
    )
    return "\n\n".join(filter(None, blocks))


def extract_text(
    pages: DataFrame,
    html_column: str = "html",
    window: int = 2,
    surge_share: float = 0.3,
    surge_chars: int = 200,
) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars`` in code points; see ``extract_main_text``.

    Character references are decoded, and whitespace within a block collapses to one space. Null, empty
    and boilerplate-only pages produce an empty string. Malformed markup is tolerated, and there is no limit
    on page length or nesting depth. Duplicate rows are preserved, other columns pass through unless they
    share a name with an output column, and empty input gives empty output. No shuffle is required.
    """

    def extract(slices: Iterator[pa.Array]) -> Iterator[list]:
        for batch in slices:
            yield [
                [
                    extract_main_text(html, window, surge_share, surge_chars)
                    for html in batch.to_pylist()
                ]
            ]

    extracted = with_python_columns(
        pages, text_or_empty(html_column), extract, "text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
