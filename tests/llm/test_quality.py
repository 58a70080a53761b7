import random
from collections import Counter

import duckdb
import pytest

from stockroute.llm.definitions import QUALITY_VERDICTS_SQL
from stockroute.llm.quality import QualityRule, apply_rules, filter_by_quality
from stockroute.llm.queries import quality_verdicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, records, write_corpus
from tests.support import assert_same_rows, get_query_plan, sample_extract_path, values


def test_counts_match_hand_computed_values(spark):
    text = "The cat sat on #1\nthe cat sat on *it*...\n \nThe cat sat on #1\n- né"
    (row,) = records(
        apply_rules(
            documents(spark, [(1, text)]),
            [QualityRule("n_lines", 1, 4), QualityRule("n_symbols", highest=3)],
        )
    )
    assert row["quality"] == {
        **{
            "n_words": 17,
            "word_chars": 47,
            "n_symbols": 4,
            "n_stop_words": 6,
            "n_repeat_words": 13,
        },
        **{"n_lines": 4, "n_dup_lines": 1, "n_bullet_lines": 1, "n_ellipsis_lines": 1},
        **{"failed_rules": ["n_symbols"], "kept": False},
    }


def test_base_counts_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(rng.choices("ab#é  \t\n\xa0", k=rng.randint(0, 400)))
            for _ in range(300)
        ],
    ]
    for row in records(
        quality_verdicts(spark, write_corpus(tmp_path, enumerate(texts)))
    ):
        text = (texts[row["doc_id"]] or "").encode()
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        assert list(row.values())[1:7] == [
            *(
                len(words),
                len(b"".join(words).decode()),
                sum(map(text.count, b"#*$%&|<>")),
            ),
            *(
                len(lines) - len(set(lines)),
                n_repeat_words,
                len(words) < 50 or 2 * n_repeat_words > len(words),
            ),
        ]


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic texts, each deliberately corrupted to fail one rule.
    valid_text = prose(1)
    invalid_texts = {
        "n_words": prose(1, 49),
        "mean_word_length": valid_text + " " + "z" * 2000,
        "symbols_per_word": valid_text.replace(".", "###"),
        "stop_word_share": " ".join(
            word for word in valid_text.split() if len(word) > 4
        ),
        "repeated_word_share": valid_text + " " + valid_text,
        "words_per_line": valid_text.replace(" ", "\n"),
        "duplicate_line_share": valid_text + "\nAgain." * 6,
        "bullet_line_share": "- " + valid_text.replace("\n", "\n- "),
        "ellipsis_line_share": valid_text.replace("\n", "…\n"),
    }
    rows = records(
        apply_rules(
            documents(spark, enumerate([valid_text, *invalid_texts.values()]))
        ).orderBy("doc_id")
    )
    assert [row["quality"]["failed_rules"] for row in rows] == [
        [],
        *[[rule_name] for rule_name in invalid_texts],
    ]


def test_rules_compile_to_single_projection(odd_docs):
    plan = get_query_plan(apply_rules(odd_docs))
    assert plan.count(") Project") == 1 and not any(
        node in plan for node in ("Exchange", "Python", "Generate")
    )


def test_filters_edge_case_rows_independently(odd_docs):
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert values(filtered_df, "doc_id") == [-(2**63), 8, 20, 21, 21, 22, 22, None]


@pytest.mark.parametrize(
    "texts", [None, EDGE_CASE_TEXTS, []], ids=["sample", "odd", "empty"]
)
def test_quality_verdicts_match_reference_sql(spark, tmp_path, texts):
    corpus_path = (
        sample_extract_path("sf0.01")
        if texts is None
        else write_corpus(tmp_path, enumerate(texts), clashing=True)
    )
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_path}/documents.parquet").create_view("documents")
    assert_same_rows(
        quality_verdicts(spark, corpus_path).toArrow(),
        conn.sql(QUALITY_VERDICTS_SQL).to_arrow_table(),
    )


def test_quality_verdicts_match_sample_labels(spark):
    corpus_path = sample_extract_path("sf0.01")
    labelled_df = quality_verdicts(spark, corpus_path).join(
        spark.read.parquet(f"{corpus_path}/labels.parquet"), "doc_id"
    )
    rows = [row for row in records(labelled_df) if not row["base_failed"]]
    assert (
        sum(row["kept"] == bool(row["quality"]) for row in rows) >= 0.99 * len(rows) > 0
    )
