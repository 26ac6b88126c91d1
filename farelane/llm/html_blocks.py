"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags.

Malformed HTML is handled much as it is in a browser, and parsing time is linear in the page size.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their effect on the text: block-level, void (no content), raw text (not markup) and not displayed.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open block elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"  # a comment
    r"|[!?][^>]*+>?"  # a declaration
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",  # a tag with its attributes
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_MAX_CACHED_ATTRIBUTES_LENGTH = 200


class Element(NamedTuple):
    """A block-level element. ``parent`` indexes into ``Page.elements``; ``names`` holds its class, id and role."""

    tag: str
    names: str
    parent: int


class Block(NamedTuple):
    text: str
    element: int
    link_share: float


@dataclass
class Page:
    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element("html", "", 0)])
    blocks: list[Block] = field(default_factory=list)


class _OpenTag(NamedTuple):
    """Parser stack entry: an open tag, its nearest block element's index and stack depth, and its link/hidden state."""

    tag: str
    element: int
    block_depth: int
    linked: bool
    hidden: bool


def parse_page(html: str) -> Page:
    """Parse HTML, decoding entities and collapsing whitespace. One ``<br>`` becomes a space, and two end a block."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position, (closing, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag not in RAW_TAGS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            start = position
            position = _RAW_END_PATTERNS[tag].search(html, position).start()
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(html[start:position]).split()
                )
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self._stack = [_OpenTag("", 0, 0, False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_length = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if self._stack[-1].hidden:
            return
        self._pieces.append(text := _decode_entities(text))
        if text and not text.isspace():
            self._after_break = False
            self._linked_length += len(text.strip()) if self._stack[-1].linked else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = {"p", *IMPLIED_END_TAGS.get(tag, ())}
            while (
                nearest_block := self._stack[self._stack[-1].block_depth]
            ).tag in tags_to_close:
                self._close_from(nearest_block.block_depth)
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return
        names, hidden, is_link = _read_attributes(attributes)
        _, element, block_depth, in_link, parent_hidden = self._stack[-1]
        if tag in BLOCK_TAGS:
            self.page.elements.append(Element(tag, names, element))
            element = len(self.page.elements) - 1
            block_depth = len(self._stack)
        hidden = (
            parent_hidden
            or tag in NON_TEXT_TAGS
            or (hidden and tag not in ("html", "body"))
        )
        self._stack.append(
            _OpenTag(
                tag, element, block_depth, is_link if tag == "a" else in_link, hidden
            )
        )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if not self._open[tag]:
            return
        if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS:
            stop_depth = 0
        else:
            # An inline end tag never closes a block. Cap the search depth so that many such tags stay cheap to parse.
            stop_depth = max(self._stack[-1].block_depth, len(self._stack) - 32)
        for depth in range(len(self._stack) - 1, stop_depth, -1):
            if self._stack[depth].tag == tag:
                return self._close_from(depth)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(
                Block(
                    text,
                    self._stack[-1].element,
                    min(self._linked_length / len(text), 1),
                )
            )
        self._pieces, self._linked_length, self._after_break = [], 0, False

    def _line_break(self) -> None:
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text)) if "&" in text else text


def _read_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return ``(names, hidden, is_link)`` for an element, caching the result for short attribute strings."""
    return (
        _parse_attributes_cached
        if len(attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
        else _parse_attributes
    )(attributes)


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    return (
        names,
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
        "href" in values,
    )


_parse_attributes_cached = lru_cache(1 << 14)(_parse_attributes)
