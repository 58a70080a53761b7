"""Pipeline from raw documents to packed training sequences: filter, deduplicate, sanitise, mix and pack.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last preserve the input
columns, and all accept an empty DataFrame. Every stage processes texts of any length without truncation, accepts nulls
in any column, and tolerates extra columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stockroute.llm.mixing import assign_cyclic_weights, mix_texts
from stockroute.llm.packing import pack_mixed_texts
from stockroute.llm.quality import filter_by_quality
from stockroute.llm.queries import (
    MAX_BIT_DISTANCE,
    MIXTURE_CONFIG,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from stockroute.llm.sanitising import sanitise_texts
from stockroute.llm.simhash import drop_near_duplicates
from stockroute.storage import resolve_output_root, scratch, store


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group and one copy of identical rows.

    Texts with no words, including nulls, form a single group.
    """
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that reveal it, then recompute ``n_chars``. No rows are dropped, and nulls stay null."""
    return sanitise_texts(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, preserving their ids, to match the target source weights.

    A null source is treated as a separate source. Texts with no words are dropped.
    """
    return mix_texts(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIXTURE_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each text chunk a position in a sequence. Repeated documents are packed; texts with no words are skipped.

    Ascending ``sequence_id`` order follows the mixing schedule. No sequence contains the same chunk twice.
    """
    return pack_mixed_texts(docs, MIXTURE_CONFIG)


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_sanitisation", hide_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result under ``output``."""
    output_root = resolve_output_root(spark, output)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch():
            docs = store(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
