import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from stockroute.llm import divergence
from stockroute.llm.definitions import SOURCE_DIVERGENCES_SQL
from stockroute.llm.divergence import (
    DivergenceConfig,
    count_terms,
    compute_source_divergences,
)
from stockroute.llm.queries import divergence_audit
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, make_df, sample_extract_path, values


def reference_audit(rows, config):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_counts = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            "[a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_counts[lang or ""].update(set(terms))

    def compute_distribution(counts, vocabulary):
        total = sum(counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + config.scale * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_count in doc_counts[lang].items()
            if doc_count >= config.min_docs
        ]
        baseline = compute_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        distributions = {
            source: compute_distribution(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, distribution in distributions.items():
            distances = {
                other: sum(
                    abs(distribution[term] - distributions[other][term])
                    for term in vocabulary
                )
                for other in distributions.keys() - {source}
            }
            excess = {
                term: distribution[term] - baseline[term]
                for term in vocabulary
                if counts_by_source[source][term]
            }
            terms = {term: value for term, value in excess.items() if value > 0}
            for part, scores, limit in (
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, start=1)
                )


def make_mixed_rows():
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "É",
        "é",
        "𝒜",
        "￮",
        "語",
        "x1y",
        "it's",
        "_",
        "\0",
        *map("w{}".format, "bcdefghijklmn"),
    ]
    rows = [
        (
            doc_id,
            " ".join(rng.choices(words, k=rng.randint(0, 12))),
            lang,
            rng.choice([None, "", *"aaaaabcdé𝒜"]),
        )
        for doc_id, lang in enumerate(rng.choices(["en", "en", "de", None, ""], k=300))
    ]
    # Edge cases: a source with no terms, an empty vocabulary, a single-source language, and two identical sources.
    rows += [
        (1, "12 34", "en", "digits"),
        (2, "p", "xx", "a"),
        (3, None, "xx", "b"),
        *[(4, "q r", "yy", "a")] * 5,
    ]
    return [
        *EDGE_CASE_ROWS,
        *rows,
        *[(5, "￮ 𝒜 wb wc wd", "de", source) for source in ("￮", "𝒜𝒜")],
    ]


@pytest.mark.parametrize("sizes", [{}, {"terms_per_shard": 4, "sources_per_block": 3}])
def test_divergences_match_reference_regardless_of_sharding(
    spark, no_broadcasts, monkeypatch, sizes
):
    if sizes:
        monkeypatch.setattr(divergence, "TEXT_BYTES_AT_ONCE", 200)
        monkeypatch.setattr(divergence, "COUNTS_HELD", 100)
    rows = make_mixed_rows()
    config = DivergenceConfig(min_docs=3, top_terms=3, **sizes)
    actual = values(
        compute_source_divergences(
            count_terms(documents(spark, rows, clashing=True)), config
        )
    )
    assert actual == sorted(reference_audit(rows, config))
    assert ("xx", "a", "pair", "b", 0, 1) in actual


def test_large_counts_do_not_lose_precision(spark):
    large_count = 10**13 + 1
    term_counts = [
        ("a", "x", large_count),
        ("a", "y", 2 * large_count),
        ("b", "x", large_count),
        ("a", "", 0),
        ("b", "", 0),
    ]
    schema = "lang string, source string, term string, count long, docs long"
    pairs = compute_source_divergences(
        make_df(spark, schema, [("en", *row, 30) for row in term_counts])
    ).where("part = 'pair'")
    assert (
        values(pairs, "value") == [(999_999_999 - 333_333_333) + (666_666_666 - 0)] * 2
    )


def test_report_matches_reference_sql(spark):
    corpus_path = sample_extract_path("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_path}/documents.parquet").create_view("documents")
    expected = connection.sql(SOURCE_DIVERGENCES_SQL).to_arrow_table()
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(divergence_audit(spark, corpus_path).toArrow(), expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert divergence_audit(spark, empty_corpus).collect() == []
