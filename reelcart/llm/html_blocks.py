"""Parse an HTML page into a flat list of visible text blocks, in document order."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text segmentation and visibility.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup hr legend li ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_AUTO_CLOSING_TAGS = frozenset("a dd dt li p td th".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """The text between two block-level tags. ``container`` is the index of its container."""

    text: str
    words: int
    link_density: float
    tag: str
    container: int

    @property
    def heading(self) -> int:
        """The heading level (1-6), or 0 if the block is not a heading."""
        return _HEADING_LEVELS.get(self.tag, 0)


class Container(NamedTuple):
    """An element that groups blocks. Index 0 is the page root, and parents precede children."""

    parent: int = 0
    tag: str = ""
    role: str = ""
    names: str = ""


class _Element(NamedTuple):
    """An open element on the parser stack, with the state that its text inherits."""

    tag: str = ""
    container: int = 0
    invisible: bool = False
    link: bool = False
    block_tag: str = ""


def split_blocks(html: str) -> tuple[list[Block], list[Container]]:
    """Return the non-empty text blocks and all containers. Tolerates unclosed or unmatched tags."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks, parser.containers


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.containers = [Container()]
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _AUTO_CLOSING_TAGS and self._stack[-1].tag == tag:
            self._close(tag)
        if tag in _BLOCK_TAGS and not self._stack[-1].invisible:
            self._close("p")
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._inherit(tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in _BLOCK_TAGS and not self._stack[-1].invisible:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].invisible:
            self._pieces.append((data, self._stack[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. Some Python versions raise instead."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        pieces, self._pieces = self._pieces, []
        if pieces and (words := "".join(text for text, _ in pieces).split()):
            n_link_words = sum(
                len(text.split()) for text, element in pieces if element.link
            )
            _, element = max(pieces, key=lambda piece: len(piece[0].strip()))
            block_fields = (
                len(words),
                min(n_link_words / len(words), 1),
                element.block_tag,
            )
            self.blocks.append(Block(" ".join(words), *block_fields, element.container))

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._stack.pop().tag] -= 1

    def _inherit(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        container_idx = parent.container
        if tag in _CONTAINER_TAGS:
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            self.containers.append(
                Container(container_idx, tag, attributes.get("role", ""), class_and_id)
            )
            container_idx = len(self.containers) - 1
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        return _Element(
            tag,
            container_idx,
            invisible=parent.invisible or is_hidden or tag in _INVISIBLE_TAGS,
            link=parent.link or (tag == "a" and "href" in attributes),
            block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
        )
