"""Predefined jobs over a corpus directory containing the Parquet tables ``documents``, ``pages`` and ``embeddings``.

Each job applies one operator with its production settings to a whole table and returns the full result as a report.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from stockroute.llm.clustering import KMeansConfig, cluster_vectors
from stockroute.llm.detectors import PII_DETECTORS
from stockroute.llm.divergence import count_terms, compute_source_divergences
from stockroute.llm.expressions import text_or_empty, word_count
from stockroute.llm.extraction import extract_articles
from stockroute.llm.language import (
    count_ngrams,
    identify_languages,
    train_language_model,
)
from stockroute.llm.license_texts import COMMON_PHRASES
from stockroute.llm.licenses import scan_licenses
from stockroute.llm.mixing import MixtureConfig, assign_cyclic_weights, plan_mixture
from stockroute.llm.packing import pack_documents
from stockroute.llm.quality import apply_rules
from stockroute.llm.sanitising import sanitise
from stockroute.llm.sharding import interleave_shards
from stockroute.llm.simhash import find_near_duplicate_groups
from stockroute.llm.token_store import write_token_store
from stockroute.llm.tokenizing import Encoder
from stockroute.operators.frames import estimate_input_bytes
from stockroute.storage import resolve_output_root, materialize

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_CONFIG = MixtureConfig(volume=1.5, max_epochs=2)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
NUM_FOLDS = 5
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
KMEANS_CONFIG = KMeansConfig(clusters=40, dimensions=64, rounds=5, scale=256, seed=2)

# Parquet writers produce row groups of up to this size, and a row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(
    spark: SparkSession, corpus: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it across all cores if it may be a single row group, as text processing is slow."""
    df = spark.read.parquet(f"{corpus}/{table_name}.parquet")
    if estimate_input_bytes(df) <= ROW_GROUP_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def packed_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the placement of each document, or each piece of a very long one, in sequences of 512 to 8,192 words."""
    docs = read_corpus_table(spark, corpus)
    return pack_documents(
        docs.select("doc_id", word_count(text_or_empty("text")).alias("n_tokens"))
    )


def stratified_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's position in 24 shards with equal row counts, plus its stored size and text checksum."""
    text_bytes = text_or_empty("text").cast("binary")
    doc_metadata = spark.read.parquet(f"{corpus}/documents.parquet").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = interleave_shards(materialize(doc_metadata), NUM_SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and its prose rule results."""
    evaluated = apply_rules(read_corpus_table(spark, corpus)).select(
        "doc_id", "quality.*"
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII counts by kind, and all spans to redact formatted as ``kind:start:end``."""
    pii_kinds = [detector.kind for detector in PII_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return sanitise(read_corpus_table(spark, corpus).select("doc_id", "text")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ],
        sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the words sampled from each document for a mixture 1.5 times the corpus size, capped at two epochs."""
    docs = read_corpus_table(spark, corpus)
    sizes = docs.select(
        "doc_id", "source", word_count(text_or_empty("text")).alias("size")
    )
    return (
        plan_mixture(sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIXTURE_CONFIG)
        .usage()
        .drop("copy")
    )


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, corpus)
    groups = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus. The rest is marked ``held_out``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    held_out = coalesce(fold == 0, lit(True))
    docs = read_corpus_table(spark, corpus).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(count_ngrams(docs.where(~col("held_out"))))
    language_shares = transform(
        "language.mixture",
        lambda entry: format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        col("language.main").alias("lang_pred"),
        "language.score",
        array_join(language_shares, ",").alias("mixture"),
    )


def page_articles(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_corpus_table(spark, corpus, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def stored_token_ids(
    spark: SparkSession,
    corpus: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, read every document back by key, and report its offset and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    encoder = Encoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE,
        END_ID,
        by_word=True,
    )
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    store = write_token_store(
        docs, f"{resolve_output_root(spark, output)}/token_store", encoder
    )
    fetched = store.fetch(store.documents(spark), col("copy"), as_bytes=True)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's positions of the three most common license phrases, all its labels, and its top score."""
    common_templates = [template.name for template in COMMON_PHRASES]
    base_spans = F.filter(
        "licenses", lambda span: span["template"].isin(common_templates)
    )

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return scan_licenses(
        read_corpus_table(spark, corpus).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def divergence_audit(spark: SparkSession, corpus: str) -> DataFrame:
    """Return, per language, each source's divergence from every other source and its 50 most characteristic terms."""
    return compute_source_divergences(count_terms(read_corpus_table(spark, corpus)))


def embedding_clusters(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's k-means cluster (k=40) and distance, with the inertias and a digest of the centroid."""
    clustering = cluster_vectors(
        spark.read.parquet(f"{corpus}/embeddings.parquet"), KMEANS_CONFIG
    )
    centroid_digest = sha2(
        array_join(col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    clusters = clustering.clusters().select(
        "cluster", "cluster_inertia", "inertia", centroid_digest
    )
    members = clustering.members.join(broadcast(clusters), "cluster")
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])
