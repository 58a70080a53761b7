"""Induce a wrapper from pages by simple tree matching: a template tree in which every page node maps to a slot.

See Yang, "Identifying syntactic differences between two programs" (1991), and Zhai and Liu, "Web data extraction based
on partial tree alignment" (2005).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from stockroute.llm.dom import Node
from stockroute.llm.furniture import UNMARKED

# Generic layout containers, whose tag says nothing about their content.
LAYOUT_TAGS = frozenset("article body center div form main section td".split())

# Maximum number of siblings whose alignment scores are held in memory at once. The rest are recomputed on demand.
SIBLINGS_PER_BATCH = 128


class Slot:
    """A wrapper node. Holds the ``shape`` of the first node assigned to it and the leading text of each assigned node."""

    def __init__(self, shape: int):
        self.shape = shape
        self.children: list[Slot] = []
        self.openings: set[str] = set()


class _RunSignature(NamedTuple):
    """The features that determine the match score between a run of similar siblings and a slot."""

    shape: int
    opening: str


class Wrapper:
    """Maps every node under ``roots`` to a slot in ``slot_of``. A run of similar siblings, such as paragraphs, shares one."""

    def __init__(self, roots: Iterable[Node]):
        self.slot_of: dict[Node, Slot] = {}
        self.shape_of: dict[Node, int] = {}
        self._shapes: list[tuple[tuple[str, str], tuple[int, ...]]] = []
        self._shape_numbers: dict[tuple, int] = {}
        self._matched: dict[tuple[int, int], int] = {}
        self._opening_of: dict[Node, str] = {}
        self.top = Slot(shape=-1)
        for root in roots:
            self._number_shapes(root)
            stack = [(self.top, root)]
            while stack:
                stack += reversed(self._merge(*stack.pop()))

    def label_of(self, slot: Slot) -> tuple[str, str]:
        return ("body", "") if slot is self.top else self._label(slot.shape)

    def _label(self, shape: int) -> tuple[str, str]:
        return self._shapes[shape][0]

    def _number_shapes(self, root: Node) -> None:
        """Assign shape ids. Subtrees that differ only in text and sibling run lengths share an id."""
        for node in reversed(root.nodes()):
            shape = (node.tag, node.name), tuple(
                self.shape_of[run[0]] for run in group_sibling_nodes(node)
            )
            self.shape_of[node] = self._shape_numbers.setdefault(
                shape, len(self._shapes)
            )
            if self.shape_of[node] == len(self._shapes):
                self._shapes.append(shape)
            self._opening_of[node] = (
                self._opening_of[node.children[0]] if node.children else node.text
            )

    def _tree_match(self, first: int, second: int) -> int:
        """Count the node pairs in a simple tree matching of two shapes, preserving labels, parents and order."""
        if self._label(first) != self._label(second):
            return 0
        stack, memo = [(first, second)], self._matched
        while stack:
            if (pair := stack.pop()) in memo:
                continue
            left, right = (self._shapes[shape][1] for shape in pair)
            candidates = [
                sub
                for sub in product(set(left), set(right))
                if len(set(map(self._label, sub))) == 1
            ]
            if unscored := [sub for sub in candidates if sub not in memo]:
                stack += [pair, *unscored]
            else:
                alignment = align_sequences(
                    left, right, lambda *sub: memo[sub], self._label
                )
                memo[pair] = 1 + sum(memo.get(sub, 0) for sub in alignment)
        return memo[first, second]

    def _fit(self, slot: Slot, run: _RunSignature) -> int:
        """Return the tree match score, doubled if the slot already contains the run's leading text."""
        score = self._tree_match(slot.shape, run.shape)
        return 2 * score if run.opening in slot.openings else score

    def _merge(self, slot: Slot, node: Node) -> list[tuple[Slot, Node]]:
        """Assign ``node`` to ``slot`` and return a (slot, child) pair for each of its children."""
        self.slot_of[node] = slot
        if leading_text := self._opening_of[node]:
            slot.openings.add(leading_text)
        if not node.children:
            return []
        runs = group_sibling_nodes(node)
        signatures = [
            _RunSignature(self.shape_of[run[0]], self._opening_of[run[0]])
            for run in runs
        ]
        alignment = align_sequences(
            slot.children, signatures, self._fit, lambda item: self._label(item.shape)
        )
        slot.children = [
            child or Slot(signature.shape) for child, signature in alignment
        ]
        run_slots = [
            child
            for child, (_, signature) in zip(slot.children, alignment)
            if signature
        ]
        return [
            (child, member) for child, run in zip(run_slots, runs) for member in run
        ]


def merge_trees(roots: Sequence[Node]) -> tuple[Node, list[list[int]]]:
    """Return the wrapper of ``roots`` as a tree and, for each root, the index in that tree of each of its nodes."""
    wrapper, slot_ids, rows = Wrapper(roots), {}, []
    stack = [wrapper.top]
    while stack:
        slot = stack.pop()
        slot_ids[slot], (tag, name) = len(slot_ids), wrapper.label_of(slot)
        rows.append(
            (
                tag,
                len(slot.children),
                name,
                UNMARKED,
                "" if slot.children else min(slot.openings, default=""),
            )
        )
        stack += reversed(slot.children)
    return Node.from_rows(rows), [
        [slot_ids[wrapper.slot_of[node]] for node in root.nodes()] for root in roots
    ]


def build_outline(root: Node) -> tuple[list[tuple[str, int, str]], list[int]]:
    """Return a tree's tags and names as rows, deduplicated within sibling runs, and the row index of every node."""
    nodes = root.nodes()
    signature_ids = {}
    signature_of = {}
    size_of = {}
    offset_of = {}
    for node in reversed(nodes):
        child_ids, size = [], 1
        for run in group_sibling_nodes(node):
            first_offsets: dict[tuple, int] = {}
            for member in run:
                offset_of[member] = first_offsets.setdefault(signature_of[member], size)
                if offset_of[member] == size:
                    child_ids.append(signature_of[member][0])
                    size += size_of[member]
        row = node.tag, len(child_ids), node.name
        signature_of[node], size_of[node] = (
            signature_ids.setdefault((row, *child_ids), len(signature_ids)),
            row,
        ), size

    row_index_of = {root: 0}
    for node in nodes:
        for child in node.children:
            row_index_of[child] = row_index_of[node] + offset_of[child]
    rows = {row_index_of[node]: signature_of[node][1] for node in nodes}
    return list(rows.values()), [row_index_of[node] for node in nodes]


def assign_shape_ids(root: Node) -> dict[Node, int]:
    """Map every node of a page to an id shared by all nodes of the same shape."""
    wrapper = Wrapper([])
    wrapper._number_shapes(root)
    return wrapper.shape_of


def align_sequences(
    left: Sequence, right: Sequence, score: Callable, label: Callable
) -> list[tuple]:
    """Return the highest-scoring order-preserving alignment of two sequences. Unmatched items are paired with None.

    Only items with the same ``label`` can match, and duplicate items in ``right`` are scored once.
    """
    columns_by_label = defaultdict(lambda: defaultdict(list))
    for column, right_item in enumerate(right):
        columns_by_label[label(right_item)][right_item].append(column)
    zeros = np.zeros(len(right) + 1, np.int64)

    def compute_row(
        item: object, next_row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each column, whether matching ``item`` there is optimal, and the best suffix score."""
        if label(item) not in columns_by_label:
            return zeros, next_row
        scores = zeros.copy()
        for right_item, columns in columns_by_label[label(item)].items():
            scores[columns] = score(item, right_item)
        match_totals = scores + np.append(next_row[1:], 0)
        best = np.maximum.accumulate(np.maximum(match_totals, next_row)[::-1])[::-1]
        return (scores > 0) & (match_totals == best), best

    def iter_rows(items: Sequence, next_row: np.ndarray) -> Iterator[tuple]:
        if len(items) > SIBLINGS_PER_BATCH:
            mid, mid_row = len(items) // 2, next_row
            for item in reversed(items[mid:]):
                mid_row = compute_row(item, mid_row)[1]
            yield from iter_rows(items[:mid], mid_row)
            yield from iter_rows(items[mid:], next_row)
            return
        dp_table = []
        for item in reversed(items):
            is_match, best = compute_row(item, next_row)
            dp_table.append((item, is_match, best, next_row))
            next_row = best
        yield from reversed(dp_table)

    pairs, column = [], 0
    for item, is_match, best, next_row in iter_rows(left, zeros):
        while not is_match[column] and best[column] != next_row[column]:
            pairs.append((None, right[column]))
            column += 1
        pairs.append((item, right[column] if is_match[column] else None))
        column += bool(is_match[column])
    return [*pairs, *[(None, right_item) for right_item in right[column:]]]


def group_sibling_nodes(node: Node) -> list[list[Node]]:
    """Group consecutive children by tag and name. Unnamed layout elements can hold anything, so they are not grouped."""
    runs: list[list[Node]] = []
    for child in node.children:
        matches_previous = runs and (runs[-1][0].tag, runs[-1][0].name) == (
            child.tag,
            child.name,
        )
        if matches_previous and (child.name or child.tag not in LAYOUT_TAGS):
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs
