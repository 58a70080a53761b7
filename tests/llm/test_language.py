import math
import random
import string
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from stockroute.llm.language import (
    count_ngrams,
    identify_languages,
    train_language_model,
)
from stockroute.llm.queries import language_predictions
from tests.llm.corpus import EDGE_CASE_ROWS, documents, records, write_corpus
from tests.support import sample_extract_path


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def sample():
    return pq.read_table(
        f"{sample_extract_path('sf0.01')}/documents.parquet"
    ).to_pylist()


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path, sample):
    rows = [
        (
            row["doc_id"],
            row["text"],
            "hidden" if is_held_out(row["doc_id"]) else row["lang"],
        )
        for row in sample
    ]
    predictions = {
        row["doc_id"]: row
        for row in records(language_predictions(spark, write_corpus(tmp_path, rows)))
    }
    assert all(
        row["held_out"] == is_held_out(doc_id) and 0 <= row["score"] <= 1
        for doc_id, row in predictions.items()
    )
    correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in sample
        if is_held_out(row["doc_id"])
    ]
    assert sum(correct) >= 0.98 * len(correct) > 100


def test_estimates_language_proportions_of_multilingual_text(spark, sample):
    train_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in sample
        if not is_held_out(row["doc_id"])
    ]
    model = train_language_model(count_ngrams(documents(spark, train_rows)))

    # Some documents quote another language, so build the test texts from words that occur under only one label.
    langs_by_word = defaultdict(set)
    for row in sample:
        for word in row["text"].split():
            langs_by_word[word].add(row["lang"])

    def make_test_text(lang, length):
        words = [
            word
            for row in sample
            if is_held_out(row["doc_id"])
            for word in row["text"].split()
        ]
        return " ".join(
            word for word in words if word.isalpha() and langs_by_word[word] == {lang}
        )[:length]

    main_lang, score, mixture = model.infer(
        f"{make_test_text('de', 6000)} {make_test_text('fr', 3000)} {make_test_text('es', 1000)}",
        penalty=2,
    )
    assert dict(mixture) == pytest.approx({"de": 0.6, "fr": 0.3, "es": 0.1}, abs=0.03)
    assert (main_lang, score) == ("de", pytest.approx(0.6, abs=0.03))
    mostly_english = f"{make_test_text('en', 3000)} {make_test_text('de', 200)}"
    assert [lang for lang, _ in model.infer(mostly_english, penalty=2)[2]] == [
        "en",
        "de",
    ]
    assert model.infer(mostly_english, penalty=100)[2] == [("en", 1.0)]


def test_300_language_model_fits_size_limit_and_matches_exact_counts(spark):
    # Each synthetic language has a vocabulary of 30 random words.
    rng = random.Random(1)
    vocabularies = [
        ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(30)]
        for _ in range(300)
    ]
    train_texts = {
        f"l{i:03d}": " ".join(rng.choices(vocab, k=150))
        for i, vocab in enumerate(vocabularies)
    }
    test_texts = [" ".join(rng.choices(vocab, k=15)) for vocab in vocabularies[::6]]

    def count_text_ngrams(text):
        return Counter(
            f" {text} "[i : i + size]
            for size in (2, 3, 4)
            for i in range(len(text) + 3 - size)
        )

    def predict_from_exact_counts(text):
        def log_likelihood(lang):
            return sum(
                count * math.log(counts_by_lang[lang][ngram] + 0.001)
                for ngram, count in text_counts.items()
            )

        text_counts = count_text_ngrams(text)
        return max(counts_by_lang, key=log_likelihood)

    counts_by_lang = {
        lang: count_text_ngrams(text) for lang, text in train_texts.items()
    }
    train_df = documents(spark, [(0, text, lang) for lang, text in train_texts.items()])
    model = train_language_model(count_ngrams(train_df), max_bytes=5 * 2**20)
    assert len(model.languages) == 300 and model.table.nbytes <= 5 * 2**20
    rows = records(
        identify_languages(
            documents(spark, [*EDGE_CASE_ROWS, *enumerate(test_texts)]), model
        )
    )
    assert [row["language"]["main"] for row in rows[len(EDGE_CASE_ROWS) :]] == list(
        map(predict_from_exact_counts, test_texts)
    )


def test_texts_without_letters_are_undetermined(odd_docs):
    rows = records(
        identify_languages(odd_docs, train_language_model(count_ngrams(odd_docs)))
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letters = any(character.isalpha() for character in row["text"] or "")
        assert (row["language"]["main"], row["language"]["score"]) == (
            ("en", 1) if has_letters else ("und", 0)
        )


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(
    spark, tmp_path, empty_corpus
):
    tied_model = train_language_model(
        count_ngrams(documents(spark, [(1, "same", "yy"), (2, "same", "xx")]))
    )
    assert tied_model.infer("same", penalty=2)[:2] == ("xx", 0.5)
    assert (
        language_predictions(spark, write_corpus(tmp_path, [(1, "words", None)]))
        .first()
        .lang_pred
        == "und"
    )
    assert language_predictions(spark, empty_corpus).collect() == []


def test_pickled_model_runs_without_package_installed(spark, tmp_path):
    pickled_model = cloudpickle.dumps(
        train_language_model(count_ngrams(documents(spark, [(1, "some words")])))
    )
    worker_script = "import pickle, sys; sys.modules['stockroute'] = None; pickle.load(sys.stdin.buffer).infer('words', 2)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_model,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
