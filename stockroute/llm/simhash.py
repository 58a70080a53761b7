"""Group near-duplicate documents by SimHash fingerprint, using multi-index hashing for the search.

Fingerprints within a small Hamming distance are closer still in at least one of their segments. Each segment's small
Hamming ball is therefore looked up in a segment index, and each candidate's full distance is verified. No pair is
missed. See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
)

from stockroute.llm.expressions import text_or_empty
from stockroute.llm.identity import row_identity, join_source_rows
from stockroute.llm.spreading import skew_safe_lookup, pin_with_row_ids
from stockroute.operators.components import connected_components
from stockroute.operators.frames import union_by_name
from stockroute.storage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. A null text or one without words has
    fingerprint 0 and is matched like any other. Duplicate rows are all returned. A null key is the component ID only
    if the group has no other key. Exact duplicates share a fingerprint, so they form a single node in the search.
    Texts are hashed in full regardless of length, in bounded batches of shingles.
    """
    fingerprint = simhash(text_or_empty(text), shingle_words)
    rows = pin_with_row_ids(
        docs.select(col(key).alias("key"), fingerprint.alias("fingerprint"))
    )
    nodes = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )

    labels = connected_components(find_hamming_pairs(nodes, max_distance)).toDF(
        "fingerprint", "label"
    )
    duplicates = nodes.join(labels, "fingerprint", "left").where(
        col("label").isNotNull() | (col("copies") > 1)
    )
    duplicates = materialize(
        duplicates.withColumn("label", coalesce("label", "fingerprint"))
    )
    representatives = duplicates.groupBy("label").agg(F.min("first").alias("leader"))
    groups = skew_safe_lookup(
        duplicates, representatives, "label", "fingerprint"
    ).select("fingerprint", "leader")
    return skew_safe_lookup(rows, groups, "fingerprint", "serial").select(
        col("key").alias(key),
        "fingerprint",
        coalesce("leader", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the smallest key, nulls first."""
    texts = docs.select(row_identity(key), col(text).alias("text"))
    groups = find_near_duplicate_groups(texts, key="identity", **options)
    representatives = (
        groups.where(col("identity") == col("component_id"))
        .select("identity")
        .distinct()
    )
    return join_source_rows(representatives, docs, key).select("row.*")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    ASCII letters are lower-cased and words are joined by a single space. A text with too few words is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(content.as_py() or b"", shingle_words)
                for content in texts
            ],
            pa.int64(),
        )

    return fingerprint_udf(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


class Segment(NamedTuple):
    """A range of fingerprint bits and the Hamming radius to probe within it."""

    bits: range
    radius: int

    @property
    def other_bits(self) -> list[int]:
        return [bit for bit in range(FINGERPRINT_BITS) if bit not in self.bits]


def plan_segments(max_distance: int) -> list[Segment]:
    """Split the fingerprint into the fewest segments (at least two) that need a search radius of at most 1.

    Two fingerprints that exceed the radius in every segment differ in more than ``max_distance`` bits.
    """
    count = max(2, max_distance // 2 + 1)
    radius, remainder = divmod(max_distance, count)
    segments = [
        Segment(
            range(
                FINGERPRINT_BITS * index // count,
                FINGERPRINT_BITS * (index + 1) // count,
            ),
            radius - (index > remainder),
        )
        for index in range(count)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int | None = None
) -> DataFrame:
    """Return all pairs ``a``, ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits, each at least once.

    Buckets with more than ``bucket_limit`` fingerprints are excluded from the bucket join. A probe that hits one instead
    enumerates the fingerprints it could match there and looks those up. The limit defaults to the size of the largest
    such enumeration, which therefore bounds the work per probe.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    segments = plan_segments(max_distance)
    if bucket_limit is None:
        bucket_limit = sum(
            math.comb(len(segments[0].other_bits), flips)
            for flips in range(max_distance + 1)
        )

    masks = _long_array_literal(
        [sum(1 << bit for bit in segment.bits) for segment in segments]
    )
    index = fingerprints.select(
        col("fingerprint").alias("b"), posexplode(masks).alias("segment", "mask")
    )
    index = index.select(
        "b", "segment", col("b").bitwiseAND(col("mask")).alias("value")
    )
    # When two segment values differ by one bit, only the one with that bit set needs to probe for the other.
    flip_masks = array(
        *[
            _long_array_literal(_bit_flip_masks(segment.bits, segment.radius))
            for segment in segments
        ]
    )
    probes = (
        index.select(
            col("b").alias("a"),
            "segment",
            "value",
            explode(flip_masks[col("segment")]).alias("flip"),
        )
        .where(col("value").bitwiseAND(col("flip")) == col("flip"))
        .withColumn("value", col("value").bitwiseXOR(col("flip")))
    )

    bucket_cols = ["segment", "value"]
    hot_buckets = materialize(
        index.groupBy(*bucket_cols)
        .count()
        .where(col("count") > bucket_limit)
        .drop("count")
    )
    is_near = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    is_canonical_order = (col("flip") != 0) | (col("a") < col("b"))
    pair_dfs = [
        probes.join(
            index.join(hot_buckets, bucket_cols, "left_anti"), bucket_cols
        ).where(is_near & is_canonical_order)
    ]
    if not hot_buckets.isEmpty():
        candidates = _enumerate_neighbours(
            probes.join(hot_buckets, bucket_cols, "left_semi"), segments, max_distance
        )
        pair_dfs.append(
            candidates.where(is_canonical_order).join(
                fingerprints.select(col("fingerprint").alias("b")), "b"
            )
        )
    return union_by_name(df.select("a", "b") for df in pair_dfs)


def _enumerate_neighbours(
    probes: DataFrame, segments: Sequence[Segment], max_distance: int
) -> DataFrame:
    """Add as ``b`` every possible fingerprint with the probe's segment value that is within ``max_distance`` of ``a``."""
    flip_masks = array(
        *[
            _long_array_literal(_bit_flip_masks(segment.other_bits, max_distance))
            for segment in segments
        ]
    )
    return (
        probes.repartition("a")
        .withColumn("rest", explode(flip_masks[col("segment")]))
        .where(bit_count("flip") + bit_count("rest") <= max_distance)
        .withColumn("b", col("a").bitwiseXOR(col("flip")).bitwiseXOR(col("rest")))
    )


def _bit_flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return a bitmask for every subset of ``bits`` with at most ``radius`` elements."""
    return [
        sum(1 << bit for bit in subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _long_array_literal(masks: Sequence[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return expr("array({})".format(", ".join(f"{mask}L" for mask in signed)))
