"""Identify the languages of a document and estimate their proportions.

A text is modelled as a sequence of short chunks, each in one language and scored by its byte n-gram likelihoods.
Expectation-maximisation estimates the proportions, and a language is added to the mixture only if it raises the
likelihood by more than a penalty. See Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents" (2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from stockroute.llm.expressions import text_or_empty
from stockroute.llm.workers import broadcast_model
from stockroute.storage import materialize

UNDETERMINED = "und"

# N-grams of two, three and four bytes are hashed into a fixed-size table, so each language takes at most 1 MiB.
NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
TABLE_BITS = 18
MAX_MODEL_BYTES = 64 * 2**20
MAX_BUFFERED_LANGUAGES = 32

# Each byte occurs in 2 + 3 + 4 overlapping n-grams. Scores are divided by this so they don't count as independent.
NGRAMS_PER_BYTE = 9
CHUNK_BYTES = 32
CHUNKS_PER_BATCH = 256
SCORES_PER_BATCH = 2**15

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` and a log-likelihood ``table`` with a row per hash bucket and a column per language."""

    languages: tuple[str, ...]
    table: np.ndarray

    def infer(
        self, text: str, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the main language, its confidence score, and the (language, share) pairs by descending share."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        ngram_batches = _hash_ngrams(
            text, min(CHUNKS_PER_BATCH, SCORES_PER_BATCH // len(self.languages) + 1)
        )
        scores = np.concatenate(
            [self._stretch_scores(ngrams) for ngrams in ngram_batches]
        )
        shares = _select_language_mixture(scores, penalty)
        selected = sorted(
            np.flatnonzero(shares), key=lambda language: -shares[language]
        )
        totals = scores.sum(axis=0)
        odds_against = np.exp(
            np.minimum(totals[shares == 0] - totals[selected[0]], 50)
        ).sum()
        mixture = [
            (self.languages[language], float(shares[language])) for language in selected
        ]
        return (
            mixture[0][0],
            min(1.0, mixture[0][1] / (1 + float(odds_against))),
            mixture,
        )

    def _stretch_scores(self, ngrams: np.ndarray) -> np.ndarray:
        byte_scores = self.table.take(
            ngrams >> (TABLE_BITS + 1 - len(self.table).bit_length()), axis=0
        ).sum(axis=0)
        return np.add.reduceat(
            byte_scores, np.arange(0, len(byte_scores), CHUNK_BYTES)
        ).astype(np.float64)


def count_ngrams(
    docs: DataFrame, *, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Count each hashed ``ngram`` per ``lang`` over all rows. Save this table to persist a model.

    Rows with no label or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = docs.select(
        col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams_in_partition, "lang string, ngram int, count long"
    )
    return partial_counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))


def train_language_model(
    counts: DataFrame, smoothing: float = 0.01, max_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Train a model on ``count_ngrams`` output. ``smoothing`` is the probability mass spread evenly over all n-grams.

    No language is dropped. Instead the number of hash buckets is halved until the table fits in ``max_bytes``, which
    bounds the data that is collected and broadcast. With the default limit, this only happens above 64 languages.
    """
    counts = materialize(counts)
    max_buckets = max_bytes // (4 * max(counts.select("lang").distinct().count(), 1))
    bits = min(TABLE_BITS, max(max_buckets, 1).bit_length() - 1)

    def compute_log_likelihoods(group: pa.Table) -> pa.Table:
        bucket_counts = np.bincount(
            group["ngram"].to_numpy() >> (TABLE_BITS - bits),
            group["count"].to_numpy(),
            2**bits,
        )
        scores = (
            np.log(
                smoothing / 2**bits
                + (1 - smoothing) * bucket_counts / bucket_counts.sum()
            )
            / NGRAMS_PER_BYTE
        )
        return pa.table(
            {"lang": group["lang"][:1], "scores": [scores.astype(np.float32).tobytes()]}
        )

    language_scores = (
        counts.groupBy("lang")
        .applyInArrow(compute_log_likelihoods, "lang string, scores binary")
        .toArrow()
        .sort_by("lang")
    )
    table = np.empty((2**bits, language_scores.num_rows), np.float32)
    for index, scores in enumerate(language_scores["scores"]):
        table[:, index] = np.frombuffer(scores.as_buffer(), np.float32)
    return LanguageModel(tuple(language_scores["lang"].to_pylist()), table)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 2.0, text: str = "text"
) -> DataFrame:
    """Add a ``language`` struct with the ``main`` language, a ``score`` from 0 to 1, and the detected ``mixture``.

    The score is the main language's share multiplied by its probability against the unselected languages. Each
    additional language must raise the log-likelihood by ``penalty`` times the logarithm of the text length.

    Only the text column is used. If it is null or has no letters, or if the model is empty, the language is ``und``
    with a score of 0. Ties go to the language that sorts first. Long texts are not truncated.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    share_type = pa.struct([("lang", pa.string()), ("share", pa.float64())])
    result_type = pa.struct(
        [
            ("main", pa.string()),
            ("score", pa.float64()),
            ("mixture", pa.list_(share_type)),
        ]
    )

    @arrow_udf(
        "struct<main: string, score: double, mixture: array<struct<lang: string, share: double>>>"
    )
    def infer(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                model_broadcast.value.infer(content.as_py(), penalty)
                for content in texts
            ],
            result_type,
        )

    return docs.withColumn("language", infer(text_or_empty(text)))


def _hash_ngrams(
    text: str, chunks_per_batch: int = CHUNKS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Yield batches of hash buckets for the n-grams at each byte of the lower-cased words, a row per n-gram length."""
    words = b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
    if not words:
        return
    windows = np.ndarray(len(words) + 1, "<u4", buffer=b" " + words + b"   ", strides=1)
    for start in range(0, len(windows), chunks_per_batch * CHUNK_BYTES):
        ngrams = (
            windows[start : start + chunks_per_batch * CHUNK_BYTES].copy() & NGRAM_MASKS
        )
        yield (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


def _count_ngrams_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def flush_counts(language: str) -> pa.RecordBatch:
        bucket_counts = counts.pop(language)
        buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "ngram": buckets,
                "count": bucket_counts[buckets],
            }
        )

    for batch in batches:
        for language, text in sorted(
            zip(batch["lang"].to_pylist(), batch["text"]), key=lambda pair: pair[0]
        ):
            if language not in counts:
                if len(counts) == MAX_BUFFERED_LANGUAGES:
                    yield flush_counts(next(iter(counts)))
                counts[language] = np.zeros(2**TABLE_BITS, np.int64)
            for ngrams in _hash_ngrams(text.as_py()):
                np.add.at(counts[language], ngrams.ravel(), 1)
    yield from map(flush_counts, list(counts))


def _select_language_mixture(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Return each language's share from its per-chunk log-likelihoods, or 0 if its gain does not exceed the penalty.

    Greedy forward selection starts from the best single language, then tries the others by their share in a full fit.
    """
    relative_scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -500)
    likelihoods = np.exp(relative_scores)
    min_gain = penalty * math.log(len(scores) * CHUNK_BYTES)

    monolingual_scores = relative_scores.sum(axis=0)
    selected = [int(monolingual_scores.argmax())]
    proportions = [1.0]
    best_score = monolingual_scores.max()
    # Scores are relative to each chunk's maximum, so no mixture has a log-likelihood above 0.
    if best_score + min_gain < 0:
        for language in np.argsort(-_fit_proportions(likelihoods)[0], kind="stable"):
            if language in selected:
                continue
            candidate_proportions, candidate_score = _fit_proportions(
                likelihoods[:, [*selected, language]]
            )
            if candidate_score <= best_score + min_gain:
                break
            selected = [*selected, language]
            proportions = candidate_proportions
            best_score = candidate_score
    shares = np.zeros(scores.shape[1])
    shares[selected] = proportions
    return shares


def _fit_proportions(
    likelihoods: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Fit the columns' mixture proportions by expectation-maximisation, and return them with their log-likelihood."""
    n_chunks, n_languages = likelihoods.shape
    proportions = np.full(n_languages, 1 / n_languages)
    delta = 1.0
    while delta > tolerance:
        expected = (
            proportions * ((1 / (likelihoods @ proportions)) @ likelihoods) / n_chunks
        )
        proportions, delta = expected, np.abs(expected - proportions).max()
    return proportions, float(np.log(likelihoods @ proportions).sum())
