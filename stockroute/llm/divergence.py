"""Compute term distribution divergence between the sources of each language, and each source's distinctive terms.

Arrow compute functions pre-aggregate each partition into partial term counts, so no text is shuffled and no term
becomes a Python object. Spark merges the counts and splits them into columnar shards of bounded size, a few thousand
terms by a few hundred sources. Each shard contributes a partial sum to the divergences. All values are integers, so
the result does not depend on aggregation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from stockroute.llm.expressions import indices, integer_divide, text_or_empty
from stockroute.llm.spreading import skew_safe_lookup
from stockroute.storage import materialize

# A term is a run of ASCII letters and non-ASCII characters.
TERM_DELIMITER_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Placeholder term emitted for every (lang, source) group, so groups without terms still appear in the counts.
SENTINEL_TERM = ""

PAIR, TERM = "pair", "term"
TERM_COUNT_KEYS = ["lang", "source", "term"]

# Bytes of text that a task tokenises at a time, and the number of buffered count rows that triggers a flush.
TEXT_BYTES_AT_ONCE = 2 * 2**20
COUNTS_HELD = 500_000


@dataclass(frozen=True)
class DivergenceConfig:
    """Divergence parameters. A language's vocabulary consists of the terms in at least ``min_docs`` of its documents.

    Within a source or a language, a vocabulary term's share (its smoothed, scaled relative frequency) is
    ``1 + floor(scale * (count + smoothing) / (total count + smoothing * vocabulary size))``. Up to ``top_terms`` terms
    are reported per source. ``terms_per_shard`` and ``sources_per_block`` control shard size and do not affect results.
    """

    min_docs: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    terms_per_shard: int = 8192
    sources_per_block: int = 128

    def __post_init__(self):
        if (
            min(
                self.smoothing, self.scale, self.terms_per_shard, self.sources_per_block
            )
            < 1
            or self.top_terms < 0
        ):
            raise ValueError(f"Not a possible audit: {self}")

    def share(self, count: Column, total: Column) -> Column:
        scaled_count = (count + self.smoothing).cast("decimal(19,0)") * self.scale
        return 1 + integer_divide(
            scaled_count, nullifzero(total + self.smoothing * col("vocabulary"))
        )


def count_terms(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Return partial term frequencies (``count``) and document frequencies (``docs``) by ``lang``, ``source`` and ``term``.

    Rows with the same key can be summed, even across corpora. Only ASCII letters are lowercased.
    """
    texts_df = docs.select(*map(text_or_empty, (lang, source, text))).toDF(
        "lang", "source", "text"
    )
    return texts_df.mapInArrow(
        _count_terms_in_partition,
        "lang string, source string, term string, count long, docs long",
    )


def compute_source_divergences(
    counts_df: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Rank the other sources and the distinctive terms for each ``lang`` and ``source``, given ``count_terms`` output.

    Where ``part`` is "pair", ``item`` is another source in the same language and ``value`` is the L1 distance between
    the two sources' shares over the vocabulary, i.e. twice their total variation distance in units of ``scale``.
    Where ``part`` is "term", the items are the source's terms whose share most exceeds their language-wide share, and
    ``value`` is the excess. ``rank`` starts at 1 and orders by descending value, with ties broken by item byte order.

    A null text, language or source is treated as an empty string. A source without terms is still compared, using a
    uniform distribution. If the vocabulary is empty, every pair has the value 0. Duplicate rows are each counted, texts
    are never truncated, and empty input yields no rows.
    """
    merged_df = materialize(_merge_term_counts(counts_df, config.min_docs))
    group_stats_df = materialize(_compute_group_stats(merged_df, config))
    group_key = struct("lang", "source").alias("group")
    terms_df = merged_df.where(col("term") != SENTINEL_TERM).withColumn(
        "group", group_key
    )
    shares_df = skew_safe_lookup(
        terms_df,
        group_stats_df.select(group_key, *group_stats_df.columns[2:]),
        "group",
        "term",
    ).select(
        "lang",
        pmod(xxhash64("term"), col("shards")).alias("shard"),
        _explode_block_pairs(),
        "source",
        "term",
        config.share(col("count"), col("total")).alias("share"),
        config.share(col("lang_count"), col("lang_total")).alias("lang_share"),
    )
    shard_sources_df = group_stats_df.withColumn(
        "shard", explode(indices(col("shards")))
    ).select(
        "lang",
        "shard",
        _explode_block_pairs(),
        "source",
        "block",
        config.share(lit(0), col("total")).alias("unseen_share"),
        when(col("shard") == 0, col("vocabulary")).otherwise(0).alias("assumed_unseen"),
    )

    def compute_shard_results(
        key: tuple, term_shares: pa.Table, sources: pa.Table
    ) -> pa.Table:
        lang, _, low_block, high_block = key
        tables = [
            _compute_pair_distances(term_shares, sources, low_block == high_block)
        ]
        if low_block == high_block:
            tables.append(_select_top_terms(term_shares, config.top_terms))
        results = pa.concat_tables(tables)
        return results.add_column(0, "lang", pa.repeat(lang.as_py(), len(results)))

    shard_keys = ["lang", "shard", "low_block", "high_block"]
    results_df = materialize(
        shares_df.groupBy(*shard_keys)
        .cogroup(shard_sources_df.groupBy(*shard_keys))
        .applyInArrow(
            compute_shard_results,
            "lang string, source string, part string, item string, value long",
        )
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        desc("value"), "item"
    )
    ranked_df = results_df.withColumn("rank", row_number().over(rank_window))
    top_terms_df = ranked_df.where(
        (col("part") == TERM) & (col("rank") <= config.top_terms)
    )
    return ranked_df.where(col("part") == PAIR).union(top_terms_df)


def _merge_term_counts(counts_df: DataFrame, min_docs: int) -> DataFrame:
    """Sum partial counts into a per-source ``count`` and a ``lang_count``, keeping vocabulary terms and sentinel rows."""
    term_window = Window.partitionBy("lang", "term")
    return (
        counts_df.repartition("lang", "term")
        .groupBy(*TERM_COUNT_KEYS)
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumns(
            {
                "lang_count": F.sum("count").over(term_window),
                "docs": F.sum("docs").over(term_window),
            }
        )
        .where((col("docs") >= min_docs) | (col("term") == SENTINEL_TERM))
        .drop("docs")
    )


def _compute_group_stats(merged_df: DataFrame, config: DivergenceConfig) -> DataFrame:
    """Return a row per language and source with their totals, the source's ``block``, and the block and shard counts."""
    is_term = col("term") != SENTINEL_TERM
    lang_window = Window.partitionBy("lang")
    vocab_sizes_df = merged_df.groupBy("lang").agg(
        (count_distinct("term") - 1).alias("vocabulary")
    )
    return (
        merged_df.groupBy("lang", "source")
        .agg(F.sum(when(is_term, col("count")).otherwise(0)).alias("total"))
        .join(vocab_sizes_df, "lang")
        .withColumn("lang_total", F.sum("total").over(lang_window))
        .withColumn(
            "blocks",
            integer_divide(F.count("*").over(lang_window) - 1, config.sources_per_block)
            + 1,
        )
        .withColumn(
            "block",
            pmod(row_number().over(lang_window.orderBy("source")), col("blocks")),
        )
        .withColumn(
            "shards", integer_divide(col("vocabulary"), config.terms_per_shard) + 1
        )
    )


def _explode_block_pairs() -> Column:
    """Explode each row into one row per block pair that includes its ``block``."""

    def make_block_pair(other_block: Column) -> Column:
        return struct(
            least("block", other_block).alias("low_block"),
            greatest("block", other_block).alias("high_block"),
        )

    return inline(transform(indices(col("blocks")), make_block_pair))


def _count_terms_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []

    def flush_buffer() -> list[pa.RecordBatch]:
        sums = _aggregate_table(
            pa.concat_tables(buffer),
            TERM_COUNT_KEYS,
            count=("count", "sum"),
            docs=("docs", "sum"),
        )
        buffer.clear()
        pa.default_memory_pool().release_unused()
        return sums.to_batches(max_chunksize=2**16)

    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // TEXT_BYTES_AT_ONCE
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            buffer.extend(_count_terms_in_batch(batch.slice(start, end - start)))
            if sum(map(len, buffer)) >= COUNTS_HELD:
                yield from flush_buffer()
    if buffer:
        yield from flush_buffer()


def _count_terms_in_batch(docs: pa.RecordBatch) -> list[pa.Table]:
    """Count the terms in a batch. Groups and terms are dictionary-encoded for aggregation and decoded at the end."""
    # All delimiters are ASCII, so the bytes can be split without decoding them.
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(docs["text"]).cast(pa.binary()), TERM_DELIMITER_PATTERN
    )
    terms = pc.dictionary_encode(pc.list_flatten(tokens))
    occurrences = pa.table(
        {"doc": pc.list_parent_indices(tokens), "term": terms.indices}
    )
    per_doc = _aggregate_table(occurrences, ["doc", "term"], count=([], "count_all"))

    lang_ids, source_ids = (
        pc.dictionary_encode(docs[name]).indices.to_numpy()
        for name in ("lang", "source")
    )
    _, first_rows, group_ids = np.unique(
        lang_ids.astype(np.int64) * len(docs) + source_ids,
        return_index=True,
        return_inverse=True,
    )
    per_doc = per_doc.append_column(
        "example", pc.take(first_rows[group_ids], per_doc["doc"])
    )
    per_group = _aggregate_table(
        per_doc, ["example", "term"], count=("count", "sum"), docs=([], "count_all")
    )

    def build_counts_table(row_indices, term, count, doc_count) -> pa.Table:
        group_columns = [
            pc.take(docs[name], row_indices).cast(pa.string())
            for name in ("lang", "source")
        ]
        return pa.table(
            [*group_columns, term, count, doc_count],
            [*TERM_COUNT_KEYS, "count", "docs"],
        )

    decoded_terms = pc.take(terms.dictionary.view(pa.string()), per_group["term"])
    term_counts = build_counts_table(
        per_group["example"], decoded_terms, per_group["count"], per_group["docs"]
    )
    zeros = np.zeros(len(first_rows), np.int64)
    sentinel_rows = build_counts_table(
        first_rows, pa.repeat(SENTINEL_TERM, len(first_rows)), zeros, zeros
    )
    return [
        term_counts.filter(pc.not_equal(decoded_terms, SENTINEL_TERM)),
        sentinel_rows,
    ]


def _aggregate_table(
    table: pa.Table, keys: list[str], **aggregations: tuple
) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(
        list(aggregations.values())
    )
    return pa.table(
        [*grouped.select(keys).columns, *grouped.drop_columns(keys).columns],
        [*keys, *aggregations],
    )


def _compute_pair_distances(
    term_shares: pa.Table, sources: pa.Table, is_same_block: bool
) -> pa.Table:
    """Compute a shard's partial distances for the source pairs within one block, or across its two blocks.

    Terms that occur in none of these sources are absent from the input. To account for them, the first shard assumes
    the whole vocabulary is unseen, and every shard corrects that baseline for the terms it contains.
    """
    names = sources["source"].combine_chunks()
    blocks = sources["block"].to_numpy()
    terms = pc.dictionary_encode(term_shares["term"].combine_chunks())
    unseen_shares = sources["unseen_share"].fill_null(0).to_numpy()
    shares = np.repeat(unseen_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(term_shares["source"], names).to_numpy(), terms.indices.to_numpy()
    ] = term_shares["share"].to_numpy()

    left, right = np.nonzero(np.triu((blocks[:, None] != blocks) | is_same_block, 1))
    distances = np.array(
        [np.abs(shares[i] - shares[j]).sum() for i, j in zip(left, right)], np.int64
    )
    distances += np.abs(unseen_shares[left] - unseen_shares[right]) * (
        sources["assumed_unseen"][0].as_py() - len(terms.dictionary)
    )
    return _build_result_table(
        names.take(np.r_[left, right]),
        PAIR,
        names.take(np.r_[right, left]),
        np.r_[distances, distances],
    )


def _select_top_terms(term_shares: pa.Table, limit: int) -> pa.Table:
    """Return each source's top terms within a shard. Their union across shards contains its global top terms."""
    excess = term_shares.select(["source", "term"]).append_column(
        "value", pc.subtract(term_shares["share"], term_shares["lang_share"])
    )
    sort_keys = [
        ("source", "ascending"),
        ("value", "descending"),
        ("term", "ascending"),
    ]
    ranked = excess.filter(pc.greater(excess["value"], 0)).sort_by(sort_keys)
    source_ids = pc.dictionary_encode(
        ranked["source"].combine_chunks()
    ).indices.to_numpy()
    top_terms = ranked.filter(
        np.arange(len(source_ids)) - np.searchsorted(source_ids, source_ids) < limit
    )
    return _build_result_table(
        top_terms["source"], TERM, top_terms["term"], top_terms["value"]
    )


def _build_result_table(sources, part: str, items, values) -> pa.Table:
    columns = [
        sources.cast(pa.string()),
        pa.repeat(part, len(sources)),
        items.cast(pa.string()),
        values,
    ]
    return pa.table(columns, ["source", "part", "item", "value"])
