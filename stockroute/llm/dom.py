"""Parse HTML into a simplified DOM tree of the block elements that contain visible text.

Pages can be nested arbitrarily deep, so this module and the modules that process these trees avoid recursion.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from stockroute.llm.furniture import (
    DECLARED,
    BOILERPLATE_TAGS,
    UNMARKED,
    classify_element,
)

TEXT_TAG = "#text"

# HTML tags grouped by how they are rendered and closed.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset("a b br code em i span strong".split())
UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Matches a lowercase start tag with at most one attribute, whose value is quoted and has no character references.
PLAIN_START_TAG = re.compile(r'<([a-z][a-z0-9]*)(?: ([a-z]+)="([^"&]*)")?>')


@dataclass(eq=False)
class Node:
    """A block element with either ``children`` or ``text``. ``link_chars`` counts the text characters inside links.

    ``name`` is its first class, falling back to its id, with digits removed. ``mark`` is how strongly its markup
    indicates boilerplate.
    """

    tag: str
    children: list[Node]
    name: str = ""
    mark: int = UNMARKED
    text: str = ""
    link_chars: int = 0

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence]) -> Node:
        """Build a tree from rows of node fields in document order, with a child count in place of ``children``."""
        stack: list[Node] = []
        for tag, child_count, *rest in reversed(rows):
            stack.append(cls(tag, [stack.pop() for _ in range(child_count)], *rest))
        return stack[0]

    @property
    def prose(self) -> int:
        return len(self.text) - self.link_chars

    def leaves(self) -> list[Node]:
        """Return the nodes that have text, in document order."""
        return [node for node in self.nodes() if node.text]

    def nodes(self) -> list[Node]:
        """Return this node and all its descendants, in document order."""
        visited, stack = [], [self]
        while stack:
            visited.append(node := stack.pop())
            if node.children:
                stack += node.children[::-1]
        return visited


class Page(NamedTuple):
    title: str
    root: Node

    @classmethod
    def parse(cls, html: str) -> Page:
        """Parse any string as HTML. Unclosed elements are closed with their parent, and unmatched end tags are ignored."""
        builder = _TreeBuilder()
        builder.feed(html)
        return builder.page()

    def to_bytes(self) -> bytes:
        rows = [
            (
                node.tag,
                len(node.children),
                node.name,
                node.mark,
                node.text,
                node.link_chars,
            )
            for node in self.root.nodes()
        ]
        return zlib.compress(
            json.dumps(
                [self.title, rows], ensure_ascii=False, separators=(",", ":")
            ).encode()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Page:
        title, rows = json.loads(zlib.decompress(data))
        return cls(title, Node.from_rows(rows))


class _OpenBlock(NamedTuple):
    """A block node and its index (``place``) in the stack of open elements."""

    node: Node
    place: int


class _OpenElement(NamedTuple):
    """An open element, with its nearest enclosing block and the state that its text inherits."""

    tag: str
    block: _OpenBlock
    hidden: bool
    in_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open = [
            _OpenElement(
                "", _OpenBlock(Node("body", []), 0), hidden=False, in_link=False
            )
        ]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._title = ""
        self._parts: list[str] = []
        self._link_chars = 0

    def page(self) -> Page:
        self.close()
        self._close_from(1)
        self._end_text()
        return Page(self._title, self._open[0].block.node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in UNTRACKED_TAGS:
            return
        while (
            tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block.node.tag, ())
            and self._open[-1].tag not in NON_CONTENT_TAGS
        ):
            self.handle_endtag(self._open[-1].block.node.tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs} if attrs else {}
        block = parent.block
        if tag in BLOCK_TAGS:
            self._end_text()
            block = _OpenBlock(_create_node(tag, attributes), len(self._open))
        hidden = (
            parent.hidden
            or tag in NON_CONTENT_TAGS
            or (bool(attrs) and _is_hidden(attributes))
        )
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                block,
                hidden,
                parent.in_link or (tag == "a" and "href" in attributes),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        depths = self._places[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in NON_CONTENT_TAGS
            or depths[-1] > self._open[-1].block.place
        ):
            self._close_from(depths[-1])
        elif tag in BLOCK_TAGS:
            self._end_text()

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.tag == "title":
            self._title = self._title or data
        if not current.hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if current.in_link else 0

    def parse_starttag(self, start: int) -> int:
        """Use a fast path for simple tags, the common case. Other tags, including raw text ones, use the lenient base parser."""
        match = PLAIN_START_TAG.match(self.rawdata, start)
        if not match or not (match[1] in BLOCK_TAGS or match[1] in INLINE_TAGS):
            return super().parse_starttag(start)
        self.handle_starttag(match[1], [match.group(2, 3)] if match[2] else [])
        return match.end()

    def updatepos(self, start: int, end: int) -> int:
        """Skip the base class's line number tracking, which is not needed here."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def _end_text(self) -> None:
        if not self._parts or self._open[-1].hidden:
            return
        if text := " ".join("".join(self._parts).split()):
            leaf = Node(
                TEXT_TAG, [], text=text, link_chars=min(self._link_chars, len(text))
            )
            self._open[-1].block.node.children.append(leaf)
        self._parts, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_text()
                _close_block(self._open[-1].block.node, self._open[-2].block.node)
            self._places[self._open.pop().tag].pop()


def _close_block(node: Node, parent: Node) -> None:
    if len(node.children) == 1 and node.children[0].tag == TEXT_TAG:
        text_node = node.children.pop()
        node.text, node.link_chars = text_node.text, text_node.link_chars
    if node.text or node.children:
        parent.children.append(node)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )


def _create_node(tag: str, attributes: dict[str, str]) -> Node:
    if not attributes:
        return Node(tag, [], mark=DECLARED if tag in BOILERPLATE_TAGS else UNMARKED)
    names = " ".join(
        attributes.get(attribute, "") for attribute in ("class", "id", "role")
    )
    return Node(
        tag,
        [],
        re.sub(r"\d+", "", next(iter(names.split()), "")),
        classify_element(tag, attributes),
    )
