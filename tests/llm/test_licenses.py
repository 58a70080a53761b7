import random
import re
from collections import Counter

import pytest

from stockroute.llm import licenses
from stockroute.llm.license_texts import (
    COMMON_PHRASES,
    MIT_GRANT,
    NOTICE_TEMPLATES,
    Template,
    phrase_template,
    create_templates_df,
)
from stockroute.llm.licenses import scan_licenses
from stockroute.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    write_corpus,
)
from tests.support import get_query_plan


def split_words(text):
    return re.findall(
        "[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def min_edit_distance(template, words):
    """Return the minimum edit distance between ``template`` and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for i, template_word in enumerate(template, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def collect_license_spans(spark, texts, templates=None):
    templates_df = templates and create_templates_df(spark, templates)
    rows = records(scan_licenses(documents(spark, enumerate(texts)), templates_df))
    return [row["licenses"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_common_phrase_detection_matches_naive_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "Under the\nMIT license",
        "Apache License, Version 2",
        "mİt",
        *" -.é0_\n",
    ]
    random_texts = [
        rng.choice(["", " "]).join(rng.choices(fragments, k=rng.randint(1, 14)))
        for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "cc by nc " * 20_000,
        prose(2, 50_000) + " under the MIT license",
    ]
    rows = records(license_labels(spark, write_corpus(tmp_path, enumerate(texts))))
    assert len(rows) == len(texts) and sum(row["n_base"] > 1 for row in rows) > 20
    for row in rows:
        words = split_words(texts[row["doc_id"]])
        matches = [
            (start, template.label)
            for template in COMMON_PHRASES
            for phrase_words in [template.text.split()]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        assert list(row.values())[1:] == [
            *(
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
            ),
            *(labels, labels, float(bool(matches))),
        ]


def test_edited_notice_score_matches_full_alignment(spark):
    # Deliberately corrupt each notice with up to 30 edits, avoiding its first and last words.
    rng = random.Random(2)
    grant_words = split_words(MIT_GRANT)
    texts = []
    for i in range(150):
        edited = list(grant_words)
        for _ in range(i % 30):
            pos = rng.randrange(5, len(edited) - 6)
            edited[pos : pos + rng.randint(0, 1)] = ["smudge"] * rng.randint(0, 2)
        texts.append(" ".join([prose(i, i % 7 * 9), *edited, prose(i, i % 3 * 9)]))
    distances = [min_edit_distance(grant_words, split_words(text)) for text in texts]
    expected = [
        (
            [pytest.approx(1 - distance / len(grant_words))]
            if 5 * distance <= len(grant_words)
            else []
        )
        for distance in distances
    ]
    assert [
        [span["score"] for span in spans]
        for spans in collect_license_spans(spark, texts)
    ] == expected
    assert 20 < sum(map(bool, expected)) < 140


def test_edit_distance_at_notice_boundaries_matches_full_alignment(spark):
    # Deliberately corrupt the first and last six words of each notice, so they get few or no alignment votes.
    rng = random.Random(5)
    grant_words = split_words(MIT_GRANT)
    texts = []
    for i in range(200):
        edited = list(grant_words)
        for _ in range(1 + i % 8):
            pos = rng.choice([rng.randrange(6), len(edited) - 1 - rng.randrange(6)])
            edited[pos : pos + rng.randint(0, 1)] = ["smudge"] * rng.randint(0, 2)
        texts.append(" ".join([prose(i, i % 7 * 2), *edited, prose(i, i % 3 * 9)]))
    for text, (span,) in zip(texts, collect_license_spans(spark, texts)):
        words = split_words(text)
        distance = round((1 - span["score"]) * len(grant_words))
        assert (
            distance
            == min_edit_distance(grant_words, words)
            == min_edit_distance(grant_words, words[span["start"] : span["end"]])
        )
        assert 0 <= span["start"] < span["end"] <= len(words)


def test_distinguishes_similar_notices(spark):
    texts = [
        f"{prose(1, 7)}\n# {notice.text.upper()}\n{prose(2, 60)}"
        for notice in NOTICE_TEMPLATES
    ]
    for notice, spans in zip(
        NOTICE_TEMPLATES, collect_license_spans(spark, texts, NOTICE_TEMPLATES)
    ):
        end = 7 + len(split_words(notice.text))
        assert spans == [
            dict(start=7, template=notice.name, end=end, label=notice.label, score=1.0)
        ]


def test_separates_consecutive_notices_and_ignores_reordered_words(spark):
    grant_words = split_words(MIT_GRANT)
    reordered_words = [
        word
        for start in range(len(grant_words) // 6 * 6, -1, -6)
        for word in grant_words[start : start + 6]
    ]
    repeated, reordered, truncated = collect_license_spans(
        spark,
        [
            f"{MIT_GRANT} " * 5000,
            " ".join(reordered_words),
            " ".join(grant_words[4:-3]),
        ],
    )
    assert [span["start"] for span in repeated] == list(
        range(0, 5000 * len(grant_words), len(grant_words))
    ) and reordered == []
    assert [(span["start"], span["end"]) for span in truncated] == [
        (0, len(grant_words) - 7)
    ]


def test_tied_templates_are_both_reported(spark):
    tied_templates = [
        Template(name, name, f"one two three four five six seven eight nine {name}")
        for name in "ab"
    ]
    (spans,) = collect_license_spans(
        spark, ["one two three four five six seven eight nine ten"], tied_templates
    )
    assert [(span["label"], span["score"]) for span in spans] == [
        ("a", 0.9),
        ("b", 0.9),
    ]


def test_preserves_edge_case_rows_without_python_udfs_or_template_broadcast(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", 0)
    input_rows = [*EDGE_CASE_ROWS, *[(None, "CC BY-SA", None, None)] * 50]
    docs_df = documents(spark, input_rows, clashing=True)
    scanned_df = scan_licenses(docs_df)
    assert scanned_df.columns == docs_df.columns and "Python" not in get_query_plan(
        scanned_df
    )
    actual = [
        (row["doc_id"], row["n_words"], len(row["licenses"]))
        for row in records(scanned_df)
    ]
    assert Counter(actual) == Counter(
        (doc_id, len(split_words(text)), text == "CC BY-SA")
        for doc_id, text, *_ in input_rows
    )


@pytest.mark.parametrize(
    "templates",
    [[phrase_template("too short", "x")], [phrase_template("one name twice", "x")] * 2],
)
def test_rejects_too_short_or_duplicate_templates(spark, templates):
    with pytest.raises(ValueError, match="Every template needs"):
        collect_license_spans(spark, ["text"], templates)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert license_labels(spark, empty_corpus).collect() == []
