"""Parse possibly malformed HTML into a flattened tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Node kinds.
TEXT, TITLE, HEADING, PARAGRAPH, ITEM, LIST, CONTAINER = range(7)


def _map_tags_to(value: int, names: str) -> dict[str, int]:
    return dict.fromkeys(names.split(), value)


# Node kind of each block-level tag.
_KIND_BY_TAG = {
    **_map_tags_to(TITLE, "h1"),
    **_map_tags_to(HEADING, "h2 h3 h4 h5 h6"),
    **_map_tags_to(PARAGRAPH, "p pre address figcaption caption summary legend"),
    **_map_tags_to(ITEM, "li dt dd td th tr"),
    **_map_tags_to(LIST, "ul ol dl menu table thead tbody tfoot"),
    **_map_tags_to(
        CONTAINER,
        "div section article main header footer nav aside form fieldset figure blockquote",
    ),
    **_map_tags_to(CONTAINER, "details dialog center hgroup search"),
}
# Attributes that identify an element, and tags of interactive form controls.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_FORM_CONTROL_TAGS = frozenset("input button select textarea".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content isn't parsed as markup, and other elements whose content isn't page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I)
    for tag in "script style title textarea noscript iframe".split()
}
_NON_RENDERED_TAGS = frozenset(
    "template svg select button object canvas audio video".split()
)
# The open elements that each start tag implicitly closes when they are the innermost block.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG = r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
_COMMENT = r"!--(?:-?>|.*?(?:-->|\Z))"
_DECLARATION = r"[!?/][^>]*+>?"
_MARKUP = re.compile(f"<(?:{_TAG}|{_COMMENT}|{_DECLARATION})", re.S)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Forest(NamedTuple):
    """The nodes of several pages in document order. The subtree of node ``i`` is the index range ``[i, end[i])``.

    ``names`` holds each node's tag followed by its naming attributes, e.g. ``("div", "class=post", "id=main")``. A
    text node inherits the names of the named inline element that fully contains it, if any.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    controls: np.ndarray
    link_chars: np.ndarray
    page: np.ndarray
    texts: list[str]
    names: list[tuple[str, ...]]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes selected by ``mask`` and all their descendants."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def roots(self) -> np.ndarray:
        """Return the index of each node's page root."""
        return np.flatnonzero(self.depth == 0)[self.page]


_END_FIELD, _CONTROLS_FIELD = map(Forest._fields.index, ("end", "controls"))


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse each page into a tree. Drop scripts, styles, comments and hidden elements, and only count form controls."""
    nodes: list[list[int]] = []
    texts: list[str] = []
    names: list[tuple[str, ...]] = []
    for page_index, page in enumerate(pages):
        _PageParser(nodes, texts, names, page_index).read(page)
    return Forest(*np.array(nodes, np.int64).reshape(-1, 7).T, texts, names)


class _Element(NamedTuple):
    """An open element. ``block`` is the innermost block's tag, and ``inline_names`` are the names its text inherits."""

    tag: str
    has_node: bool
    hidden: bool
    block: str
    inline_names: tuple[str, ...]


class _PageParser:
    """Parses one page in linear time and appends its nodes. Parsing is iterative, so nesting depth is unlimited."""

    def __init__(
        self,
        nodes: list[list[int]],
        texts: list[str],
        names: list[tuple[str, ...]],
        page: int,
    ):
        self.nodes = nodes
        self.texts = texts
        self.names = names
        self.page = page
        self.open = [_Element("", True, False, "", ())]
        self.open_tags: Counter = Counter()
        self.blocks: list[int] = []
        self.pending: list[str] = []
        self.pending_names: tuple[str, ...] = ()
        self.link_chars, self.in_link = 0, False

    def read(self, html: str) -> None:
        self.blocks.append(self._add_node(CONTAINER))
        position = int(html.startswith("\ufeff"))
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            tag = tag and tag.lower()
            if closing_slash:
                self._end(tag)
                continue
            if tag in _FORM_CONTROL_TAGS and "hidden" not in attributes:
                self.nodes[self.blocks[-1]][_CONTROLS_FIELD] += 1
            if (
                tag in _RAW_TEXT_END_PATTERNS
                and not attributes.endswith("/")
                and not self.open_tags["svg"]
            ):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        while self.open:
            self._pop()

    def _add_node(
        self,
        kind: int,
        names: tuple[str, ...] = (),
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        index = len(self.nodes)
        parent = self.blocks[-1] if self.blocks else index
        self.nodes.append(
            [parent, index + 1, len(self.blocks), kind, 0, link_chars, self.page]
        )
        self.texts.append(text)
        self.names.append(names)
        return index

    def _add_text(self, text: str) -> None:
        innermost, stripped = self.open[-1], text.strip()
        if innermost.hidden or not (self.pending or stripped):
            return
        if stripped and self.pending_names != innermost.inline_names:
            self.pending_names = () if self.pending else innermost.inline_names
        # Truncate numeric character references: int() rejects thousands of digits, and eight already exceed Unicode.
        self.pending.append(
            unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
        )
        if self.in_link:
            self.link_chars += len(self.pending[-1].strip())

    def _flush(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self._add_node(
                    TEXT, self.pending_names, text, min(self.link_chars, len(text))
                )
            self.pending, self.link_chars = [], 0

    def _end_block(self) -> None:
        self._flush()
        self.nodes[self.blocks.pop()][_END_FIELD] = len(self.nodes)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self.open[-1].hidden:
                self._flush()
            return
        is_block = tag in _KIND_BY_TAG
        if is_block:
            self._end_implied(tag)
        elif attributes.endswith("/") and tag != "a":
            return
        names, has_hiding_attribute = (
            _parse_attributes(attributes) if attributes else ((), False)
        )
        parent = self.open[-1]
        is_hidden = parent.hidden or has_hiding_attribute or tag in _NON_RENDERED_TAGS
        if not is_block:
            inline_names = parent.inline_names or (names and (tag, *names))
            self.open.append(
                _Element(tag, False, is_hidden, parent.block, inline_names)
            )
        else:
            self.open.append(_Element(tag, not is_hidden, is_hidden, tag, ()))
            if not is_hidden:
                self._flush()
                self.blocks.append(
                    self._add_node(
                        _KIND_BY_TAG[tag], (tag, *(names or parent.inline_names[1:]))
                    )
                )
        self.open_tags[tag] += 1
        self.in_link |= tag == "a" and "href" in attributes.lower()

    def _end_implied(self, tag: str) -> None:
        """Apply implied end tags: a new block closes an open paragraph, and a new item or cell the previous one."""
        if self.open_tags["p"]:
            self._end("p")
        while self.open[-1].block in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._end(self.open[-1].block)

    def _end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag in ("p", "br") and not self.open[-1].hidden:
                self._flush()
            return
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        self.in_link &= element.tag != "a"
        if element.has_node:
            self._end_block()
        return element.tag


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's naming attributes as ``name=value`` strings, and whether any attribute hides it."""
    names, is_hidden = [], False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in _NAMING_ATTRIBUTES:
            names += [f"{name}={token}" for token in value.split()]
        is_hidden |= (
            name == "hidden" or name == "style" and bool(_HIDING_STYLE.search(value))
        )
    return tuple(names), is_hidden
