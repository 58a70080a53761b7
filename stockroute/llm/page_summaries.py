"""Page summaries stored between parsing and applying site-level rules, and the per-page functions that use them."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from stockroute.llm.article import extract_article_leaves, drop_declared_boilerplate
from stockroute.llm.dom import Node, Page
from stockroute.llm.templates import (
    Block,
    ContentHash,
    extract_blocks,
    digest,
    max_prose_by_slot,
    compute_layout_hash,
    collect_content_hashes,
)
from stockroute.llm.wrappers import build_outline


class PageSummary(NamedTuple):
    """A page's stored summary. ``links`` has (outline position, characters, link characters) per candidate menu."""

    page: int
    layout: int
    structure: str
    tree: bytes
    blocks: bytes
    marks: list[ContentHash]
    links: list[tuple[int, int, int]]


class ExtractionRules(NamedTuple):
    """The template slot of each outline position, plus the host's constant hashes, menu slots and prose per slot."""

    slots: list[int]
    constants: set[int]
    menus: set[int]
    prose: Counter

    @classmethod
    def from_json(cls, rules_json: str) -> ExtractionRules:
        fields = defaultdict(list, json.loads(rules_json))
        prose = Counter(dict(fields["prose"]))
        return cls(
            fields["slots"], set(fields["constants"]), set(fields["menus"]), prose
        )


def summarise_page(page: Page) -> PageSummary:
    root, tree = page.root, page.to_bytes()
    index_by_node = {node: index for index, node in enumerate(root.nodes())}
    outline, outline_positions = build_outline(root)
    drop_declared_boilerplate(root)
    blocks = extract_blocks(root, index_by_node)
    serialised_blocks = zlib.compress(
        json.dumps([blocks, outline_positions], separators=(",", ":")).encode()
    )
    links = [
        (outline_positions[block.place], block.chars, block.link_chars)
        for block in blocks
        if block.may_be_menu
    ]
    return PageSummary(
        digest(tree),
        compute_layout_hash(root),
        json.dumps(outline),
        tree,
        serialised_blocks,
        collect_content_hashes(blocks, outline_positions),
        links,
    )


def deserialise_blocks(serialised_blocks: bytes) -> tuple[list[Block], list[int]]:
    """Return a page's blocks, excluding declared boilerplate, and the outline position of each node."""
    blocks, outline_positions = json.loads(zlib.decompress(serialised_blocks))
    return [Block(*block) for block in blocks], outline_positions


def anchored_tree(structure: str, anchors: Iterable[Sequence[int]]) -> bytes:
    """Serialise an outline as a tree whose only text is the constant hash at each anchor, to guide tree alignment."""
    nodes = Node.from_rows(json.loads(structure)).nodes()
    for position, constant_hash in sorted(anchors):
        nodes[position].text = str(constant_hash)
    return Page("", nodes[0]).to_bytes()


def _extract_content_blocks(
    serialised_blocks: bytes, rules: ExtractionRules
) -> tuple[list[Block], list[int]]:
    """Return a page's non-template blocks and the template slot of each node."""
    blocks, outline_positions = deserialise_blocks(serialised_blocks)
    slots = [rules.slots[position] for position in outline_positions]
    content_blocks = [
        block
        for block in blocks
        if not block.is_template(rules.constants, slots[block.place] in rules.menus)
    ]
    return content_blocks, slots


def count_prose_by_slot(
    serialised_blocks: bytes, first_seen_hashes: set[int], rules: ExtractionRules
) -> dict[int, int]:
    """Measure a page's prose per slot. Each text counts on one page only, so repeated notices don't outweigh articles."""
    blocks, slots = _extract_content_blocks(serialised_blocks, rules)
    return max_prose_by_slot(
        [block for block in blocks if block.text in first_seen_hashes], slots
    )


def extract_article_text(
    tree: bytes, serialised_blocks: bytes, rules: ExtractionRules
) -> str:
    nodes = Page.from_bytes(tree).root.nodes()
    blocks, slots = _extract_content_blocks(serialised_blocks, rules)
    site_prose = {node: rules.prose[slot] for node, slot in zip(nodes, slots)}
    return " ".join(
        leaf.text
        for leaf in extract_article_leaves(
            nodes[0], {nodes[block.place] for block in blocks}, site_prose
        )
    )
