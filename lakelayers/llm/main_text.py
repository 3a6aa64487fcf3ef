"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its nearest ancestors with decreasing
weights. A container's score is discounted by its link density. The top-scoring container is kept, along with siblings
that score well or look like prose. Boilerplate (elements marked as navigation, adverts, comments and so on) is excluded
from both scoring and output. Each page is processed within the scan, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lakelayers.llm.markup import END, START, parse_attributes, tokenize_html
from lakelayers.llm.tasks import map_texts

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header hr main menu nav section table tbody td "
    "tfoot th thead tr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# For elements with optional end tags: start tag -> (open tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class or id keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright "
    "disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup recommended related replies reply respond responses share sharing side "
    "sidebar signup social subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BODY_WORDS = frozenset("body content text".split())
# Headings that introduce a comment section or a list of related articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? )?comments?(?: \(\d+\))?:?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|(?:more|related) (?:articles|posts|stories)",
    re.IGNORECASE,
)

# Names such as has-sidebar or tag-social describe an element's context or topic rather than its role.
_IGNORED_NAME_PATTERN = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple('.!?…。"”»')

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARACTERS_PER_POINT = 100
MIN_PARAGRAPH_LENGTH = 25
DECLARED_CONTENT_FACTOR = 2
DECLARED_CONTENT_POINTS = 3
# A sibling must reach SIBLING_SHARE of the best score, and the lower of SIBLING_POINTS and half the best score.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 2
MIN_MENU_LINKS = 3
MAX_LINK_DENSITY = 0.5
# Minimum share of page text and number of prose paragraphs for a form or div of any name to count as a page wrapper.
FRAME_SHARE, FRAME_PARAGRAPHS = 0.9, 3


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    classes: str | None = None
    anchor: str | None = None
    has_end_tag: bool = False
    is_header: bool = False
    invisible: bool = False
    clutter: bool = False
    declared_content: bool = False
    holds_blocks: bool = False
    holds_main: bool = False
    holds_article: bool = False
    holds_headline: bool = False
    holds_sentence: bool = False
    characters: int = 0
    linked: int = 0
    own_links: int = 0
    points: float = 0.0

    @property
    def kind(self) -> tuple[str, str | None]:
        return self.tag, self.classes

    @property
    def link_density(self) -> float:
        return self.linked / self.characters if self.characters else 0.0

    @property
    def score(self) -> float:
        points = self.points
        if self.declared_content:
            points = (
                points + DECLARED_CONTENT_POINTS * self.holds_sentence
            ) * DECLARED_CONTENT_FACTOR
        return points * (1 - self.link_density)

    @property
    def is_declared_article(self) -> bool:
        return self.tag == "article" or (self.declared_content and self.holds_headline)

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


class _Paragraph(NamedTuple):
    """Text between two block boundaries, with its innermost enclosing block and its link text length."""

    text: str
    element: _Element
    linked: int

    @property
    def is_sentence(self) -> bool:
        return self.text.endswith(
            _SENTENCE_ENDS
        ) and self.linked < MAX_LINK_DENSITY * len(self.text)

    @property
    def prose(self) -> int:
        return 0 if self.element.tag in _HEADING_TAGS else len(self.text) - self.linked


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, including the headline, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed to one space. A single ``<br>`` becomes
    a space, while two in a row end the block. Null or empty pages, and pages without an article, produce an empty
    string. There is no limit on page length or nesting depth. Malformed markup does not raise: unterminated tags and
    comments are dropped.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page) for page in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts(html, extract_batch, pa.string()))


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    tree = _PageTree(html)
    paragraphs = _remove_boilerplate(tree.elements, tree.paragraphs)
    _propagate_scores(tree.elements, paragraphs)
    best = max(reversed(tree.elements), key=lambda element: element.score)
    if best.score <= 0:
        return ""
    best = _expand_to_article(best)

    selected = {best, *_siblings_to_keep(best, tree.elements)}
    for element in tree.elements:
        if element.parent in selected and not _is_link_list(element):
            selected.add(element)
    start = next(
        (
            index
            for index, paragraph in enumerate(paragraphs)
            if paragraph.element in selected
        ),
        0,
    )
    if (
        start
        and paragraphs[start - 1].element.tag == "h1"
        and not any(element.tag == "h1" for element in selected)
    ):
        selected.add(paragraphs[start - 1].element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in selected
    )


def _remove_boilerplate(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Refine the markup-based boilerplate flags using element content, then drop paragraphs inside boilerplate."""
    _classify_by_headings(elements, paragraphs)
    _unmark_content_wrappers(elements, paragraphs)
    _propagate_boilerplate_flags(elements)
    _mark_secondary_articles(
        elements,
        [paragraph for paragraph in paragraphs if not paragraph.element.clutter],
    )
    return [paragraph for paragraph in paragraphs if not paragraph.element.clutter]


def _propagate_boilerplate_flags(elements: list[_Element]) -> None:
    for element in elements[1:]:
        element.clutter |= element.parent.clutter


def _classify_by_headings(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> None:
    """Set or clear each container's boilerplate flag based on its leading heading.

    A container headed "3 Comments" is boilerplate. A section whose id just repeats a heading such as "Side effects" is
    not, even though the id contains a boilerplate keyword.
    """
    leading_headings = {
        child
        for parent, child in pairwise(elements)
        if child.parent is parent and child.tag in _HEADING_TAGS
    }
    for text, heading, _ in paragraphs:
        if heading in leading_headings and not heading.parent.holds_headline:
            container = heading.parent
            words = _tokenize_name(text)
            if _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                container.clutter |= (
                    container.tag in ("div", "section")
                    and not container.declared_content
                )
            elif (
                container.anchor
                and words == _tokenize_name(container.anchor)
                and words - _BOILERPLATE_WORDS
            ):
                container.clutter = False


def _unmark_content_wrappers(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> None:
    """Clear the boilerplate flag on elements that wrap the article, such as forms, widgets and unclosed headers."""
    root = elements[0]
    text_lengths = _sum_by_element(
        elements, paragraphs, lambda paragraph: len(paragraph.text)
    )
    prose_lengths = _sum_by_element(
        elements, paragraphs, lambda paragraph: paragraph.prose
    )
    sentence_counts = _sum_by_element(
        elements,
        paragraphs,
        lambda paragraph: paragraph.is_sentence,
        lambda child: child.clutter,
    )
    for element in elements:
        if element.clutter:
            has_main_or_headline = element.tag != "header" and (
                element.holds_main or element.holds_headline
            )
            is_content = element.tag != "header" and element.declared_content
            has_most_prose = (has_main_or_headline or is_content) and 2 * prose_lengths[
                element
            ] > prose_lengths[root]
            has_article = element.holds_article and (
                has_main_or_headline or not element.has_end_tag
            )
            is_page_wrapper = (
                element.tag in ("div", "form")
                and text_lengths[element] >= FRAME_SHARE * text_lengths[root]
            )
            is_candidate = has_article or (
                is_page_wrapper
                and sentence_counts[element] >= FRAME_PARAGRAPHS
                and not sentence_counts[root]
            )
            element.clutter = not (
                has_most_prose
                or (is_candidate and sentence_counts[element] > sentence_counts[root])
            )


def _mark_secondary_articles(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> None:
    """Flag untitled articles as boilerplate (comments or teasers) if another has the headline and its own prose."""
    articles = [
        element
        for element in elements
        if element.tag == "article" and not element.clutter
    ]
    if len(articles) > 1:
        prose_lengths = _sum_by_element(
            elements,
            paragraphs,
            lambda paragraph: paragraph.prose,
            lambda child: child.tag == "article",
        )
        if any(
            article.holds_headline and prose_lengths[article] >= CHARACTERS_PER_POINT
            for article in articles
        ):
            for article in articles:
                article.clutter = not (
                    article.holds_headline
                    or _tokenize_name(article.classes or "") & _BODY_WORDS
                )
            _propagate_boilerplate_flags(elements)


def _sum_by_element(
    elements: list[_Element],
    paragraphs: list[_Paragraph],
    metric: Callable[[_Paragraph], int],
    stops_propagation: Callable[[_Element], bool] | None = None,
) -> dict[_Element, int]:
    """Sum ``metric`` over the paragraphs in each element's subtree.

    Elements matching ``stops_propagation`` do not contribute to their ancestors' sums.
    """
    sums = dict.fromkeys(elements, 0)
    for paragraph in paragraphs:
        sums[paragraph.element] += metric(paragraph)
    for element in reversed(elements[1:]):
        if not (stops_propagation and stops_propagation(element)):
            sums[element.parent] += sums[element]
    return sums


def _tokenize_name(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def _propagate_scores(elements: list[_Element], paragraphs: list[_Paragraph]) -> None:
    containers = {}
    for element in elements:
        containers[element] = (
            containers[element.parent] if element.tag in _TEXT_BLOCK_TAGS else element
        )
    for paragraph in paragraphs:
        text, element, link_length = paragraph
        element.characters += len(text)
        element.linked += link_length
        element.holds_sentence |= paragraph.is_sentence
        points = (
            min(1, len(text) / MIN_PARAGRAPH_LENGTH) + len(text) / CHARACTERS_PER_POINT
        )
        points += sum(map(text.count, _COMMAS))
        for weight, ancestor in zip(
            ANCESTOR_SCORE_WEIGHTS, containers[element].lineage()
        ):
            ancestor.points += weight * points
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.linked += element.linked
        element.parent.holds_sentence |= element.holds_sentence


def _expand_to_article(best: _Element) -> _Element:
    """Expand the top-scoring container to its enclosing article, then through any wrappers with no other text."""
    articles = [element for element in best.lineage() if element.is_declared_article]
    titled_articles = [
        element
        for element in articles
        if element.tag == "article" and element.holds_headline
    ]
    if articles:
        best = (
            titled_articles[0]
            if titled_articles and not articles[0].holds_headline
            else articles[0]
        )
    while best.parent and best.parent.characters == best.characters:
        best = best.parent
    return best


def _siblings_to_keep(best: _Element, elements: list[_Element]) -> Iterator[_Element]:
    """Yield the siblings of ``best`` that belong to the main text.

    If ``best`` is already a complete article, only siblings marked as content qualify. Cousins with the same tag and
    classes count as siblings, to handle layouts that put each part of the text in its own row.
    """
    min_score = max(SIBLING_SHARE * best.score, min(SIBLING_POINTS, best.score / 2))
    is_complete = (
        best.is_declared_article
        or best.tag == "main"
        or (best.tag == "td" and best.holds_headline)
    )
    for element in elements[1:]:
        if (
            not best.parent
            or not element.characters
            or element.link_density >= MAX_LINK_DENSITY
        ):
            continue
        if element.parent is not best.parent:
            is_cousin = (
                element.parent.parent is best.parent.parent
                and element.parent.kind == best.parent.kind
            )
            if (
                is_cousin
                and not is_complete
                and best.classes
                and element.kind == best.kind
                and element.score >= min_score
            ):
                yield element
        elif is_complete:
            if element.declared_content and element.points >= best.points / 2:
                yield element
        else:
            is_matching_leaf = element.kind == best.kind and not (
                element.holds_blocks or best.holds_blocks
            )
            is_long = element.characters >= CHARACTERS_PER_POINT
            is_prose = (element.tag in _TEXT_BLOCK_TAGS or is_matching_leaf) and (
                element.holds_sentence or is_long
            )
            is_title = element.tag in _HEADING_TAGS and not (
                element.tag == "h1" and best.holds_headline
            )
            if (
                is_prose
                or is_title
                or (best.classes and element.kind == best.kind)
                or element.score >= min_score
            ):
                yield element


def _is_link_list(element: _Element) -> bool:
    is_group = (
        element.tag in ("div", "ol", "section", "table", "ul")
        or element.own_links >= MIN_MENU_LINKS
    )
    return (
        is_group
        and element.link_density > MAX_LINK_DENSITY
        and not element.holds_sentence
    )


class _PageTree:
    """A parsed page: block ``elements`` (parents before children) and visible ``paragraphs`` in document order."""

    def __init__(self, html: str):
        root = _Element("html")
        self.elements, self.paragraphs = [root], []
        # Stack of open tags: (tag name, innermost block, whether text is visible).
        self._open = [("", root, True)]
        self._depths = defaultdict(list)
        self._pieces = []
        self._linked = 0
        self._in_sentence = False
        self._after_break = False
        for kind, value, attributes in tokenize_html(html):
            if kind == START:
                self._start_tag(value, attributes)
            elif kind == END:
                self._end_tag(value)
            else:
                self._add_text(value)
        self._end_paragraph()
        for element in reversed(self.elements[1:]):
            element.parent.holds_blocks = True
            element.parent.holds_main |= element.holds_main
            element.parent.holds_article |= element.holds_article
            element.parent.holds_headline |= element.holds_headline

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            self._close(
                ("p", *_HEADING_TAGS) if tag == "p" or tag in _HEADING_TAGS else ("p",),
                _INVISIBLE_TAGS,
            )
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            if self._after_break:
                self._end_paragraph()
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag not in ("html", "head"):
            self._open_element(tag, parse_attributes(attributes))

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            if depths := self._depths.get(tag):
                self._open[depths[-1]][1].has_end_tag = True
        if tag != "body":
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,), ())

    def _add_text(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            if stripped := data.rstrip():
                self._in_sentence, self._after_break = (
                    not stripped.endswith(_SENTENCE_ENDS),
                    False,
                )
            if self._depths["a"]:
                self._linked += len(" ".join(data.split()))

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        _, block, is_visible = self._open[-1]
        element = self._describe(tag, attributes, block)
        if tag in _BLOCK_TAGS or ("-" in tag and block.tag not in _TEXT_BLOCK_TAGS):
            self._end_paragraph()
            self.elements.append(element)
            block = element
        elif element.clutter and not (self._depths["pre"] or self._depths["code"]):
            is_visible = False
        if tag != "a" or "href" in attributes:
            block.own_links += tag == "a"
            self._depths[tag].append(len(self._open))
            self._open.append((tag, block, is_visible and not element.invisible))

    def _describe(
        self, tag: str, attributes: dict[str, str], parent: _Element
    ) -> _Element:
        role, name_tokens, is_hidden = None, [], False
        if attributes:
            raw_names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "itemprop")
            ).split()
            name_tokens = [
                _tokenize_name(name)
                for name in raw_names
                if not _IGNORED_NAME_PATTERN.match(name)
            ]
            role = attributes.get("role")
            is_hidden = (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_hidden = is_hidden or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        is_main = tag == "main" or role == "main"
        is_exempt = is_main or tag == "body" or tag in _HEADING_TAGS
        in_sentence = (
            name_tokens
            and tag not in _BLOCK_TAGS
            and "-" not in tag
            and self._in_sentence
        )
        has_boilerplate_name = any(
            words & (_ADVERT_WORDS if in_sentence else _BOILERPLATE_WORDS)
            for words in name_tokens
        )
        has_content_name = any(
            words & _CONTENT_WORDS and not words & _BOILERPLATE_WORDS
            for words in name_tokens
        )
        is_boilerplate = not is_exempt and (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or has_boilerplate_name
        )
        # The headline in an article's own header belongs to the article, unlike the rest of that header.
        if (
            tag in _HEADING_TAGS
            and parent.is_header
            and (self._depths["article"] or self._depths["main"])
        ):
            parent = parent.parent
        return _Element(
            tag,
            parent,
            classes=attributes.get("class"),
            anchor=(
                attributes.get("id")
                if tag == "section" and attributes.keys() == {"id"}
                else None
            ),
            is_header=tag == "header"
            or any("header" in words for words in name_tokens),
            invisible=is_hidden or tag in _INVISIBLE_TAGS,
            clutter=is_boilerplate,
            declared_content=tag != "body"
            and (
                is_main or has_content_name or (tag == "article" and not is_boilerplate)
            ),
            holds_main=is_main,
            holds_article=tag == "article" and not is_boilerplate,
            holds_headline=tag == "h1",
        )

    def _close(self, tags, boundary_tags) -> None:
        """Close the innermost open tag in ``tags`` and its descendants, unless a boundary tag is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            if self._open[depth - 1][1] is not self._open[-1][1]:
                self._end_paragraph()
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()

    def _innermost(self, tags) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _end_paragraph(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.paragraphs.append(
                    _Paragraph(text, self._open[-1][1], min(self._linked, len(text)))
                )
            self._pieces, self._linked, self._in_sentence = [], 0, False
