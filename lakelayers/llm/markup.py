"""Single-pass HTML tokenizer.

The standard library's parser rescans the rest of the page for every unterminated tag or comment, so one malformed page
in a crawl can stall its task for hours. Here, unterminated markup extends to the end of the page, as in a browser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

_VALUE_PATTERN = r"""(?:"[^"]*"|'[^']*'|[^\s>]*)"""
# Matches a tag, comment or declaration. No branch can fail once its prefix matches, so the input is never rescanned.
_MARKUP_PATTERN = re.compile(
    rf"<(?:(?P<ends>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>=/]+|=\s*{_VALUE_PATTERN}|/(?!>))*)(?P<close>/?>?)"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(rf"([^\s=/]+)(?:\s*=\s*({_VALUE_PATTERN}))?", re.ASCII)
# The content of these elements is raw text up to the matching end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Numeric references this long are not valid code points, and can exceed Python's integer conversion limit.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, value, attributes)`` tokens in document order.

    Tag names are lowercased and character references in text are decoded. A self-closing tag yields both a start and
    an end token. Comments, declarations and truncated tags are skipped.
    """
    html = _OVERLONG_REFERENCE_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield TEXT, unescape(html[position : match.start()]), ""
        position = match.end()
        end_slash, tag, attributes, terminator = match.groups()
        if not terminator:
            continue
        tag = tag.lower()
        if not end_slash:
            yield START, tag, attributes
        if end_slash or terminator == "/>":
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_tag.start() if end_tag else len(html)
            yield TEXT, html[match.end() : position], ""
    if position < len(html):
        yield TEXT, unescape(html[position:]), ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to values. Duplicates keep the first value; missing values are empty strings."""
    return {
        name.lower(): unescape(value.strip("\"'"))
        for name, value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }
