"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from stockroute.llm import sanitising
from stockroute.llm.queries import personal_data_spans
from stockroute.llm.sanitising import SanitisationPolicy, sanitise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    write_corpus,
)
from tests.support import get_query_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_detected_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "a@b.example",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "192.0.2.1",
        "256",
        "007",
        *"@.-+_ 1é𝒜x\n",
    ]
    fuzzed_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "a@b.co_c@d.org",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "é 10.0.0.1, " * 20_000,
    ]
    rows = records(personal_data_spans(spark, write_corpus(tmp_path, enumerate(texts))))
    assert len(rows) == len(texts) and all(
        sum(row[f"n_{kind}"] for row in rows) > 20 for kind in REFERENCE_PATTERNS
    )
    for row in rows:
        expected = reference_spans(texts[row["doc_id"]] or "")
        assert row["spans"].startswith(",".join(expected))
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_PATTERNS) == len(expected)


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark, no_broadcasts):
    # The email address is in 3 of 100 documents. Zed always co-occurs with it, leaving 0 bits of uncertainty. Quillby and
    # oboist co-occur with it in 3 of 4 documents, leaving log2(4/3) = 0.42 bits. Chess does in 3 of 6, leaving 1 bit.
    cases = {
        "Zed, oboist in Quillby, plays chess: z@x.example": ", musician in [NAME], plays chess: [EMAIL]",
        "Écrivez à Z@x.example (zed) oboist Quillby chess": "Écrivez à [EMAIL] () musician [NAME] chess",
        "chess Quillby Oboist ZED Zed z@x.example": "chess [NAME] musician   [EMAIL]",
        "An oboist from Quillby likes chess": "An oboist from Quillby likes chess",
        "chess": "chess",
        "Chess!": "Chess!",
        "call +1 192.168.100.200 now": "call [PHONE] now",
    }
    duplicates = ["Poor Yorick is y@x.example"] * 5
    texts = [
        *cases,
        *duplicates,
        *[
            prose(seed, 5)
            for seed in range(100 - len(cases) - len(duplicates) - len(EDGE_CASE_ROWS))
        ],
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)], clashing=True)
    taxonomy = spark.createDataFrame(
        [("Oboist", "musician")], "term string, broader string"
    )
    result = sanitise(docs, SanitisationPolicy(taxonomy=taxonomy))
    assert result.columns == docs.columns and "Python" not in get_query_plan(result)

    rows = records(result)
    assert Counter(row["text"] for row in rows) == Counter(
        [*texts, *[row[1] for row in EDGE_CASE_ROWS]]
    )
    expected = {**cases, duplicates[0]: "Poor [NAME] is [EMAIL]"}
    assert [row["sanitised"] for row in rows] == [
        expected.get(row["text"], row["text"]) for row in rows
    ]
    assert all(bool(row["spans"]) == (row["text"] != row["sanitised"]) for row in rows)
    (spans,) = [row["spans"] for row in rows if row["text"] == texts[0]]
    assert [tuple(span.values()) for span in spans] == [
        *[
            ("email", 37, 48),
            ("generalised", 5, 11),
            ("generalised", 15, 22),
            ("removed", 0, 3),
        ]
    ]


@pytest.mark.parametrize("size", [1_000, 100_000])
def test_generalises_names_cooccurring_with_rare_entity_and_keeps_rare_words(
    spark, size
):
    # Ophelia occurs in one text, with the email address. Smoothing leaves log2(1.5/1) = 0.58 bits at any corpus size.
    cases = {
        "Write to Ophelia, the zitherist: ophelia@x.example": "Write to [NAME], the zitherist: [EMAIL]",
        "Ask Dr. Voltimand at v@x.example. Unfortunately we": "Ask [NAME]. [NAME] at [EMAIL]. Unfortunately we",
        "Quinces from Osric at 192.0.2.7, such quinces": "Quinces from [NAME] at [IP], such quinces",
        "ask Osric at 192.0.2.7": "ask [NAME] at [IP]",
        "Write to Horatio": "Write to Horatio",
        "our Rosemary is r@x.example": "our Rosemary is [EMAIL]",
        "some rosemary": "some rosemary",
    }
    filler_df = spark.range(size - len(cases)).selectExpr(
        "concat('we have word', id) AS text"
    )
    sanitised_df = sanitise(
        documents(spark, enumerate(cases)).select("text").union(filler_df)
    )
    changed_rows = records(
        sanitised_df.where("text != sanitised").select("text", "sanitised")
    )
    assert dict(map(dict.values, changed_rows)) == {
        text: redacted for text, redacted in cases.items() if text != redacted
    }


def reference_added_spans(texts, policy=SanitisationPolicy()):
    """Score every term-entity pair by brute force. Assumes ASCII texts whose only entities are email addresses."""
    email_pattern = REFERENCE_PATTERNS["email"][0]
    entities = {
        text: {match[0].lower() for match in re.finditer(email_pattern, text)}
        for text in texts
    }
    terms = {text: set(re.findall(r"[a-z0-9]+", text.lower())) for text in texts}
    mid_sentence_caps = {
        text: set(map(str.lower, re.findall(r"(?<=\w)[ ,@]+([A-Z]\w*)", text)))
        for text in texts
    }
    corpus = [
        *[text for text in texts if not entities[text]],
        *{text for text in texts if entities[text]},
    ]

    @cache
    def classify_term(term, entity):
        texts_with_term = [text for text in corpus if term in terms[text]]
        cooccurrences = sum(entity in entities[text] for text in texts_with_term)
        has_support = cooccurrences >= policy.min_support
        is_name = 2 * sum(term in mid_sentence_caps[text] for text in texts) >= sum(
            term in terms[text] for text in texts
        )
        uncertainty = math.log2(
            (len(texts_with_term) + (0 if has_support else 0.5)) / cooccurrences
        )
        information = math.log2(
            len(corpus) / sum(entity in entities[text] for text in corpus)
        )
        if (
            uncertainty > policy.generalise_up_to
            or information - uncertainty < policy.min_gain
            or not (has_support or is_name)
        ):
            return ""
        return (
            "removed"
            if has_support and uncertainty <= policy.remove_up_to
            else "generalised"
        )

    def find_spans(text):
        masked_text = re.sub(email_pattern, lambda match: " " * len(match[0]), text)
        for match in re.finditer(r"\w+", masked_text):
            if kind := max(
                (classify_term(match[0].lower(), entity) for entity in entities[text]),
                default="",
            ):
                yield kind, *match.span()

    return {text: sorted(find_spans(text)) for text in texts}


def test_added_spans_match_brute_force_scoring(spark, no_broadcasts):
    rng, texts = random.Random(7), []
    for i in range(400):
        people = rng.sample(range(150), rng.choice([0, 1, 1, 1, 2, 2 if i % 9 else 25]))
        words = [
            f"{prefix}{person}"
            for person in people
            for prefix in ("Name", "name", "job")
            if rng.random() < 0.5
        ]
        words += [f"p{person}@x.example" for person in people if rng.random() < 0.85]
        words += ["footer@x.example", "Footer"] * (i % 3 == 0) + rng.choices(
            ["the", "of.", "And", "it,"], k=4
        )
        texts += [" ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 1, 4])
    rows = records(sanitise(documents(spark, enumerate(texts))))
    expected = reference_added_spans(texts)
    assert (
        min(Counter(span[0] for spans in expected.values() for span in spans).values())
        > 30
    )
    for row in rows:
        assert [
            tuple(span.values()) for span in row["spans"] if span["kind"] != "email"
        ] == expected[row["text"]]


def test_large_email_directory_avoids_quadratic_pair_explosion(spark, monkeypatch):
    entries = [f"ask Name{i} at p{i}@x.example" for i in range(4000)]
    original_fn = sanitising._shared_texts
    pair_dfs = []
    monkeypatch.setattr(
        sanitising,
        "_shared_texts",
        lambda *args: pair_dfs.append(original_fn(*args)) or pair_dfs[0],
    )
    rows = records(
        sanitise(documents(spark, enumerate([*entries, ", ".join(entries)]))).select(
            "sanitised"
        )
    )
    redacted = "ask [NUMBER] at [EMAIL]"
    assert Counter(row["sanitised"] for row in rows) == {
        redacted: 4000,
        ", ".join([redacted] * 4000): 1,
    }
    assert pair_dfs[0].count() <= 6 * 4000


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert personal_data_spans(spark, empty_corpus).collect() == []
