"""Fingerprint a text as a Merkle tree, whose root tests equality and whose differing branches locate edits.

The root has ``sections``, a section has ``paragraphs`` and a paragraph has ``sentences``. Every node has a ``hash``,
made from those of its children, and the number of code points under it in ``chars``. A paragraph is a line with the
line breaks after it. A section opens at a Markdown heading, and at one paragraph in four as picked by its hash, so an
insertion leaves the sections after it as they were.

Only built-in functions are used. The null text has the tree of the empty text, which has no sections.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from stockroute.llm.expressions import (
    indices,
    let,
    find_matches,
    prefix_scan,
    text_or_empty,
    total,
)

# Each pattern's matches cover the whole text, so different texts never have the same leaves.
PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"
SENTENCE_PATTERN = r"[^.!?。]++[.!?。]*+\s*+|[.!?。]++\s*+"
HEADING_PATTERN = r"^#{1,6} "

HASH_DIGITS = 32


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each row's ``tree`` and its root hash as ``fingerprint``. Rows are independent, so repeated ones stay."""
    return docs.withColumn("tree", merkle_tree(text_or_empty(text))).withColumn(
        "fingerprint", col("tree.hash")
    )


def compare_versions(
    docs: DataFrame, versions: Mapping[str, str], text: str = "text"
) -> DataFrame:
    """``fingerprint_documents``, plus a struct for each of ``versions``, which maps its name to another text column.

    The struct has that version's ``fingerprint``, its ``likeness`` to ``text``, and the ``edits``: the paragraphs of
    ``text`` that it lacks.
    """
    trees = {
        name: merkle_tree(text_or_empty(column)) for name, column in versions.items()
    }
    comparisons = {
        name: struct(
            col(name)["hash"].alias("fingerprint"),
            tree_similarity(col("tree"), col(name)).alias("likeness"),
            find_edited_paragraphs(col("tree"), col(name)).alias("edits"),
        )
        for name in versions
    }
    return fingerprint_documents(docs, text).withColumns(trees).withColumns(comparisons)


def merkle_tree(text: Column) -> Column:
    def from_lines(lines: Column) -> Column:
        return let(
            transform(lines, _build_paragraph_node),
            lambda paragraphs: _build_branch_node(
                "sections", _build_section_nodes(lines, paragraphs)
            ),
        )

    return let(find_matches(coalesce(text, lit("")), PARAGRAPH_PATTERN), from_lines)


def tree_similarity(tree: Column, other: Column) -> Column:
    """1 for equal roots, or else the Jaccard similarity of the trees' sets of leaves, weighted by their lengths."""

    def leaves(of: Column, side: int) -> Column:
        sentences = flatten(flatten(of["sections"]["paragraphs"])["sentences"])
        return transform(sentences, lambda leaf: leaf.withField("side", lit(side)))

    def overlap(merged: Column) -> Column:
        def is_shared(leaf: Column, place: Column) -> Column:
            earlier = get(merged, place - 1)
            return (earlier["hash"] == leaf["hash"]) & (earlier["side"] != leaf["side"])

        distinct = F.filter(
            merged,
            lambda leaf, place: ~get(merged, place - 1)["hash"].eqNullSafe(
                leaf["hash"]
            ),
        )
        return total(F.filter(merged, is_shared)["chars"]) / total(distinct["chars"])

    both = sort_array(concat(leaves(tree, 0), leaves(other, 1)))
    return when(tree["hash"] == other["hash"], 1.0).otherwise(let(both, overlap))


def find_edited_paragraphs(tree: Column, other: Column) -> Column:
    """The ``start`` and exclusive ``end``, in code points, of each paragraph of ``tree`` that ``other`` lacks.

    Equal roots end the search at once, and only sections that ``other`` lacks are opened.
    """

    def descend(sections: Column) -> Column:
        changed = _find_unmatched_nodes(
            _locate_nodes(sections, lit(0)), other["sections"]
        )
        opened = transform(
            changed,
            lambda at: _locate_nodes(sections[at["place"]]["paragraphs"], at["start"]),
        )
        edited = _find_unmatched_nodes(
            flatten(opened), flatten(other["sections"]["paragraphs"])
        )
        return transform(
            edited,
            lambda node: struct(node["start"].alias("start"), node["end"].alias("end")),
        )

    return when(
        tree["hash"] != other["hash"], sort_array(let(tree["sections"], descend))
    ).otherwise(array())


def _digest(level: str, content: Column) -> Column:
    """The level is hashed too, so that no text can pass for a list of hashes."""
    return substring(
        sha2(concat(lit(f"{level}:"), content), 256), 1, HASH_DIGITS
    ).alias("hash")


def _build_branch_node(field: str, children: Column) -> Column:
    def node(bound: Column) -> Column:
        digest = _digest(field, array_join(bound["hash"], ""))
        return struct(digest, total(bound["chars"]).alias("chars"), bound.alias(field))

    return let(children, node)


def _build_paragraph_node(line: Column) -> Column:
    def leaf(sentence: Column) -> Column:
        return struct(_digest("text", sentence), length(sentence).alias("chars"))

    return _build_branch_node(
        "sentences", transform(find_matches(line, SENTENCE_PATTERN), leaf)
    )


def _build_section_nodes(lines: Column, paragraphs: Column) -> Column:
    def opens_section(place: Column) -> Column:
        return (
            (place == 0)
            | (paragraphs[place]["hash"] < "4")
            | substring(lines[place], 1, 7).rlike(HEADING_PATTERN)
        )

    def cut_at(openings: Column) -> Column:
        def section(first: Column, number: Column) -> Column:
            last = coalesce(get(openings, number + 1), size(paragraphs)) - 1
            return _build_branch_node(
                "paragraphs",
                transform(sequence(first, last), lambda place: paragraphs[place]),
            )

        return transform(openings, section)

    return let(F.filter(indices(size(paragraphs)), opens_section), cut_at)


def _locate_nodes(nodes: Column, start: Column) -> Column:
    """The ``hash``, ``place``, ``start`` and ``end`` of sibling nodes, the first of which begins at ``start``."""

    def locate(end: Column, place: Column) -> Column:
        return struct(
            nodes[place]["hash"].alias("hash"),
            place.alias("place"),
            (start + end - nodes[place]["chars"]).alias("start"),
            (start + end).alias("end"),
        )

    return transform(
        prefix_scan(nodes["chars"], lambda earlier, chars: earlier + chars), locate
    )


def _find_unmatched_nodes(nodes: Column, others: Column) -> Column:
    """The ``nodes`` whose hash none of ``others`` has, found by sorting both together with ``others`` first."""
    own = transform(
        nodes, lambda node: struct(node["hash"].alias("hash"), node.alias("node"))
    )
    foreign = transform(
        others, lambda node: struct(node["hash"].alias("hash"), lit(None).alias("node"))
    )

    def unmatched(merged: Column) -> Column:
        foreign_hashes = transform(
            merged,
            lambda entry: when(entry["node"].isNull(), entry["hash"]).otherwise(""),
        )
        return let(
            prefix_scan(foreign_hashes, greatest),
            lambda latest: F.filter(
                merged, lambda entry, place: latest[place] != entry["hash"]
            )["node"],
        )

    return let(sort_array(concat(own, foreign)), unmatched)
