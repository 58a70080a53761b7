import hashlib
import re

import pytest

from stockroute.llm.merkle import compare_versions, fingerprint_documents
from tests.llm.corpus import EDGE_CASE_ROWS, prose, records
from tests.support import get_query_plan


def split_paragraphs(text):
    return re.findall(r"[^\n]+\n*|\n+", text or "")


def split_sentences(paragraph):
    return re.findall(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*", paragraph, re.ASCII)


def reference_merkle_root(text):
    def hash_node(level, parts):
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()[:32]

    sections = []
    for paragraph in split_paragraphs(text):
        paragraph_hash = hash_node(
            "sentences",
            [hash_node("text", sentence) for sentence in split_sentences(paragraph)],
        )
        if (
            not sections
            or paragraph_hash[0] in "0123"
            or re.match("#{1,6} ", paragraph)
        ):
            sections.append([])
        sections[-1].append(paragraph_hash)
    return hash_node(
        "sections", [hash_node("paragraphs", section) for section in sections]
    )


def test_merkle_roots_of_edge_case_rows_match_reference(odd_docs):
    fingerprinted_df = fingerprint_documents(odd_docs)
    assert "Python" not in get_query_plan(
        fingerprinted_df
    ) and "Exchange" not in get_query_plan(fingerprinted_df)
    rows = records(fingerprinted_df.select("text", "fingerprint", "tree.chars"))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row["fingerprint"], row["chars"]) == (
            reference_merkle_root(row["text"]),
            len(row["text"] or ""),
        )
    assert fingerprint_documents(odd_docs.limit(0)).collect() == []


def test_compare_versions_locates_edits_and_computes_similarity(spark):
    paragraphs = split_paragraphs(prose(1, 1200) + "\n# A heading\nThe end.")
    text = "".join(paragraphs)
    versions = [
        text,
        "".join(
            [
                *paragraphs[:3],
                "Other words. " + paragraphs[3],
                *paragraphs[4:20],
                *paragraphs[21:],
            ]
        ),
        "".join(["A new opening.\n", *paragraphs]),
        text + " ",
        prose(2),
        None,
    ]
    pairs = [
        *[(text, version) for version in versions],
        (None, ""),
        ("", text),
        ("a.\n" * 20_000, "b.\n" * 20_000),
    ]
    rows = records(
        compare_versions(
            spark.createDataFrame(pairs, "text string, other string"),
            {"change": "other"},
        )
    )
    assert [len(row["change"]["edits"]) for row in rows] == [
        0,
        2,
        0,
        1,
        32,
        32,
        0,
        0,
        20_000,
    ]
    for row in rows:
        left, right = (
            {
                sentence
                for paragraph in split_paragraphs(row[column])
                for sentence in split_sentences(paragraph)
            }
            for column in ("text", "other")
        )
        weighted_jaccard = (
            sum(map(len, left & right)) / sum(map(len, left | right))
            if left | right
            else 1
        )
        assert row["change"]["likeness"] == pytest.approx(weighted_jaccard)
        assert row["change"]["fingerprint"] == reference_merkle_root(row["other"])
        other_paragraphs = set(split_paragraphs(row["other"]))
        edited_paragraphs = [
            row["text"][edit["start"] : edit["end"]] for edit in row["change"]["edits"]
        ]
        assert edited_paragraphs == [
            paragraph
            for paragraph in split_paragraphs(row["text"])
            if paragraph not in other_paragraphs
        ]
