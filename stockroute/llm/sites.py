"""Aggregate and align the pages of each host without sending all of a host's pages to a single task."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from stockroute.llm.dom import Page
from stockroute.llm.spreading import skew_safe_lookup
from stockroute.llm.templates import (
    CONSTANT_SHARE,
    MIN_PAGES_FOR_CONSTANT_SLOT,
    MIN_PAGES_FOR_CONSTANT_TEXT,
)
from stockroute.llm.wrappers import merge_trees
from stockroute.storage import materialize

BYTES_PER_COHORT = 16 * 2**20


def find_first_seen_texts(pages: DataFrame) -> DataFrame:
    """Return as ``new``, per ``host`` and ``page``, the text hashes in ``marks`` that appear on no earlier page."""
    texts = pages.select("host", "page", inline("marks")).where(~col("is_run"))
    first_seen = texts.groupBy("host", "hash").agg(F.min("page").alias("page"))
    return first_seen.groupBy("host", "page").agg(collect_list("hash").alias("new"))


def find_host_constants(unique_pages: DataFrame) -> DataFrame:
    """Return the ``host`` and ``hash`` of each constant text and run, given the pages that are not near-duplicates.

    A constant appears on nearly all pages of the site or of some of its layouts. A single-page layout is not evidence.
    """
    layout_sizes = unique_pages.groupBy("host", "layout").agg(
        count("*").alias("layout_pages")
    )
    host_sizes = unique_pages.groupBy("host").agg(count("*").alias("host_pages"))
    sizes = skew_safe_lookup(layout_sizes, host_sizes, "host", "layout").drop("host")
    content_hashes = unique_pages.select("host", "layout", inline("marks"))
    counts = skew_safe_lookup(
        content_hashes.groupBy("host", "layout", "hash", "is_run").count(),
        sizes,
        "layout",
        "hash",
    )

    is_layout_wide = col("count") >= greatest(
        lit(2), CONSTANT_SHARE * col("layout_pages")
    )
    totals = counts.groupBy("host", "host_pages", "hash", "is_run").agg(
        F.sum("count").alias("pages"),
        F.sum(when(is_layout_wide, col("count"))).alias("in_layouts"),
    )
    is_site_wide = col("pages") >= CONSTANT_SHARE * col("host_pages")
    support = when(is_site_wide, col("pages")).otherwise(col("in_layouts"))
    min_slot_support = when(col("host_pages") == 2, 2).otherwise(
        MIN_PAGES_FOR_CONSTANT_SLOT
    )
    min_support = when(col("is_run"), min_slot_support).otherwise(
        MIN_PAGES_FOR_CONSTANT_TEXT
    )
    return totals.where(support >= min_support).select("host", "hash")


def assign_host_slots(trees: DataFrame, trees_per_cohort: int) -> DataFrame:
    """Return, per ``outline``, the ``slots`` that the nodes of its ``tree`` map to in the single wrapper of its ``host``.

    A host with many trees is hash-partitioned into cohorts. Their wrappers are also trees, and are merged recursively.
    """
    required_cohorts = ceil(
        greatest(
            count("*") / trees_per_cohort, F.sum(length("tree")) / BYTES_PER_COHORT
        )
    )
    cohort_count = least(required_cohorts, ceil(count("*") / 2)).alias("cohorts")
    large_hosts = trees.groupBy("host").agg(cohort_count).where(col("cohorts") > 1)
    bucketed = skew_safe_lookup(trees, large_hosts, "host", "outline")
    bucketed = bucketed.withColumn(
        "cohort", pmod(xxhash64("outline", "cohorts"), "cohorts")
    )
    schema = "host string, outline long, cohort long, wrapper long, slots array<int>, tree binary"
    aligned = materialize(
        bucketed.groupBy("host", "cohort").applyInArrow(_align_cohort, schema)
    )

    complete = aligned.where(col("cohort").isNull()).select("outline", "slots")
    partial = aligned.where(col("cohort").isNotNull())
    if partial.isEmpty():
        return complete
    merged = assign_host_slots(
        partial.dropna(subset="tree").select("host", "outline", "tree"),
        trees_per_cohort,
    )
    joined = skew_safe_lookup(
        partial.drop("tree"), merged.toDF("wrapper", "merged"), "wrapper", "outline"
    )
    return complete.union(
        joined.select("outline", transform("slots", lambda slot: col("merged")[slot]))
    )


def _align_cohort(cohort: pa.Table) -> pa.Table:
    """Merge a cohort's trees. The first outline is the ``wrapper`` ID, and only its row holds the merged ``tree``."""
    cohort = cohort.sort_by([("tree", "ascending"), ("outline", "ascending")])
    wrapper, slots = merge_trees(
        [Page.from_bytes(tree.as_py()).root for tree in cohort["tree"]]
    )
    return (
        cohort.select(["host", "outline", "cohort"])
        .append_column("wrapper", pa.repeat(cohort["outline"][0], len(cohort)))
        .append_column("slots", pa.array(slots, pa.list_(pa.int32())))
        .append_column(
            "tree",
            pa.array(
                [Page("", wrapper).to_bytes()] + [None] * (len(cohort) - 1), pa.binary()
            ),
        )
    )
