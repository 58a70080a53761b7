"""Extract the per-page features that are aggregated to detect a site's template.

A text is identified by a hash of its content and its DOM path of tags and names. Tree matching only pairs nodes with
the same path, so the hash does not depend on where, or with which other pages, the page is aligned.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from typing import NamedTuple

from stockroute.llm.dom import HEADING_TAGS, Node
from stockroute.llm.wrappers import LAYOUT_TAGS, group_sibling_nodes

# A slot or text is constant if it is identical on this share of a layout's pages. Menus are detected by link density.
CONSTANT_SHARE = 0.9
MENU_LINK_SHARE = 0.7
# With fewer pages than these, a whole slot, or one text in an otherwise varying slot, could be identical by chance.
MIN_PAGES_FOR_CONSTANT_SLOT = 3
MIN_PAGES_FOR_CONSTANT_TEXT = 5
# An element between a headline and its body with fewer prose characters than this is treated as a byline or date.
BYLINE_CHARS = 80
# Longer paths are replaced by their hash, so that a deeply nested page costs no more than a wide one.
MAX_UNHASHED_PATH_CHARS = 200


class Block(NamedTuple):
    """A leaf node, with the hashes of its ``text`` and of its whole ``run`` of similar siblings.

    ``place`` is the node's index, and ``holder`` is the index of the container element that its prose counts towards.
    """

    tag: str
    text: int
    run: int
    chars: int
    link_chars: int
    place: int
    holder: int

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars

    @property
    def may_be_menu(self) -> bool:
        return self.tag != "p" and self.tag not in HEADING_TAGS

    def is_template(self, constants: Container[int], in_menu: bool) -> bool:
        return self.text in constants or (
            self.tag != "h1" and (self.run in constants or in_menu)
        )


class ContentHash(NamedTuple):
    """The hash of a text or run, and its position (``spot``) in the page's outline."""

    hash: int
    is_run: bool
    spot: int


def digest(value: object) -> int:
    """Return a 64-bit hash that is stable across processes."""
    data = value if isinstance(value, bytes) else repr(value).encode()
    return int.from_bytes(
        hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True
    )


def extract_blocks(root: Node, index_by_node: Mapping[Node, int]) -> list[Block]:
    """Return a block for each text leaf under ``root``, in document order."""
    nodes, blocks = root.nodes(), {}
    paths = {root: ""}
    for parent in nodes:
        for run in group_sibling_nodes(parent):
            path = f"{paths[parent]} {run[0].tag}.{run[0].name}"
            path = path if len(path) <= MAX_UNHASHED_PATH_CHARS else str(digest(path))
            text_hashes = {
                node: digest(f"{path}\n{node.text}".encode())
                for node in run
                if node.text
            }
            run_hash = text_hashes and digest(list(text_hashes.values()))
            paths.update(dict.fromkeys(run, path))
            for node, text_hash in text_hashes.items():
                container = index_by_node[node if node.tag in LAYOUT_TAGS else parent]
                blocks[node] = Block(
                    node.tag,
                    text_hash,
                    run_hash,
                    len(node.text),
                    node.link_chars,
                    index_by_node[node],
                    container,
                )
    return [blocks[node] for node in nodes if node in blocks]


def compute_layout_hash(root: Node) -> int:
    """Hash the structure of a page's layout elements, ignoring those inside running text, such as quotes."""
    layout_nodes = [root]
    layout_children = {}
    hashes = {}
    for node in layout_nodes:
        text_count = sum(
            child.tag == "p" or child.tag in HEADING_TAGS for child in node.children
        )
        layout_children[node] = (
            []
            if node.tag == "article" or text_count > 1
            else list(filter(_is_layout_element, node.children))
        )
        layout_nodes += layout_children[node]
    for node in reversed(layout_nodes):
        hashes[node] = digest(
            (
                node.tag,
                node.name,
                sorted({hashes[child] for child in layout_children[node]}),
            )
        )
    return hashes[root]


def _is_layout_element(node: Node) -> bool:
    return node.tag in LAYOUT_TAGS or node.tag in ("table", "tr")


def is_near_duplicate(blocks: Sequence[Block], new_hashes: Container[int]) -> bool:
    """Return whether most of a page's body appears on earlier pages, given the hashes of the texts first seen on it.

    The body is the first element, from the headline onwards, whose prose is at least as long as the new prose in any
    single element. Headings are ignored, since versions of an article often differ only in their headings.
    """
    headline = min(
        blocks,
        key=lambda block: (block.tag != "h1", block.tag not in HEADING_TAGS),
        default=None,
    )
    container_blocks = defaultdict(list)
    prose_chars = Counter()
    new_prose_chars = Counter()
    for block in blocks:
        if (
            block.tag not in HEADING_TAGS
            and block.link_chars <= MENU_LINK_SHARE * block.chars
        ):
            container_blocks[block.holder].append(block)
            prose_chars[block.holder] += block.prose
            new_prose_chars[block.holder] += block.prose * (block.text in new_hashes)
    if not container_blocks:
        return not any(block.text in new_hashes for block in blocks)
    max_new_chars = max(new_prose_chars.values())

    def is_body_candidate(container: int) -> bool:
        is_byline = prose_chars[container] < BYLINE_CHARS and (
            container != headline.holder or len(container_blocks[container]) == 1
        )
        return (
            container_blocks[container][-1].place >= headline.place
            and prose_chars[container] >= max_new_chars
            and not is_byline
        )

    body = next(
        filter(is_body_candidate, container_blocks),
        max(prose_chars, key=prose_chars.get),
    )
    prose_overlap = 1 - new_prose_chars[body] / prose_chars[body]
    block_overlap = sum(
        block.text not in new_hashes for block in container_blocks[body]
    ) / len(container_blocks[body])
    return prose_overlap >= CONSTANT_SHARE or min(prose_overlap, block_overlap) > 0.5


def collect_content_hashes(
    blocks: Sequence[Block], outline_positions: Sequence[int]
) -> list[ContentHash]:
    """Return the distinct text and run hashes of a page."""
    texts = {
        block.text: ContentHash(block.text, False, outline_positions[block.place])
        for block in blocks
    }
    runs = {
        block.run: ContentHash(block.run, True, outline_positions[block.place])
        for block in blocks
    }
    return [*texts.values(), *runs.values()]


def max_prose_by_slot(blocks: Iterable[Block], slots: Sequence) -> dict:
    """Return the prose length of each slot's largest element. Summing would let many comments outweigh an article."""
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.holder] += block.prose
    return {
        slots[container]: chars
        for container, chars in reversed(prose_chars.most_common())
    }
