"""Exact frequent item pair mining for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockroute.functions.amounts import coalesce_zero
from stockroute.operators.groups import join_aggregates, find_oversized_groups
from stockroute.storage import materialize

LARGE_BASKET_THRESHOLD = 128


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must contain distinct ``(basket, item)`` rows and is read several times. In the result,
    ``together`` is the pair's co-occurrence count, and ``baskets_a`` and ``baskets_b`` are each item's basket count.

    Enumerating every pair in a large basket takes quadratic time, so this uses prefix filtering from set-similarity
    joins (Bayardo, Ma and Srikant, 2007). For each item, up to ``min_support - 1`` of its largest baskets above
    ``large_basket_threshold`` are deferred. A frequent pair still co-occurs in the smallest basket it shares, and only
    these candidate pairs are verified against the deferred baskets.
    """
    sized_df = join_aggregates(
        basket_items,
        find_oversized_groups(basket_items, ["basket"], large_basket_threshold),
        ["basket"],
        "left",
    )
    sized_df = sized_df.withColumn(
        "rank", struct(coalesce_zero("group_size").alias("size"), "basket")
    )
    frequent_items = materialize(
        _find_frequent_items(basket_items, sized_df, min_support)
    )

    candidates = _count_cooccurrences(
        sized_df.join(frequent_items, "item"), large_basket_threshold
    ).where(col("met") + col("unchecked") >= min_support)
    for side in "ab":
        candidates = candidates.join(
            frequent_items.toDF(*[f"{name}_{side}" for name in frequent_items.columns]),
            f"item_{side}",
        )

    # The item whose deferred baskets start at the lower rank has deferred every shared basket not yet counted.
    a_defers_first = array_min("set_aside_a") <= array_min("set_aside_b")
    deferred_baskets = when(a_defers_first, col("set_aside_a.basket")).when(
        ~a_defers_first, col("set_aside_b.basket")
    )
    return (
        candidates.withColumn(
            "item", when(a_defers_first, col("item_b")).otherwise(col("item_a"))
        )
        .withColumn("basket", explode_outer(deferred_baskets))
        .join(basket_items.withColumn("shared", lit(True)), ["basket", "item"], "left")
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg((F.max("met") + count("shared")).alias("together"))
        .where(col("together") >= min_support)
    )


def _find_frequent_items(
    basket_items: DataFrame, sized_df: DataFrame, min_support: int
) -> DataFrame:
    """Return items that meet ``min_support``, with their count (``baskets``) and deferred baskets (``set_aside``)."""
    # Spark also applies a small row_number limit before the shuffle, so a hot item's baskets do not all go to one task.
    row_number = F.row_number().over(Window.partitionBy("item").orderBy(desc("rank")))
    deferred_df = (
        sized_df.where(col("group_size").isNotNull())
        .withColumn("place", row_number)
        .where(col("place") < min_support)
        .groupBy("item")
        .agg(collect_list("rank").alias("set_aside"))
    )
    frequent_items = find_oversized_groups(
        basket_items, ["item"], min_support - 1
    ).withColumnRenamed("group_size", "baskets")
    return frequent_items.join(deferred_df, "item", "left")


def _count_cooccurrences(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count each pair's baskets that neither item deferred. Large baskets are joined in blocks across many tasks."""
    prefix_df = basket_items.where(
        col("set_aside").isNull() | (col("rank") < array_min("set_aside"))
    )
    num_blocks = floor(col("rank.size") / block_size) + 1
    num_deferred = coalesce_zero(array_size("set_aside"))
    left_df = prefix_df.select(
        "basket", explode(sequence(lit(0), num_blocks - 1)), "item", num_deferred
    )
    right_df = prefix_df.select(
        "basket", pmod(xxhash64("item"), num_blocks), "item", num_deferred
    )
    # Force a sort-merge join: a broadcast join would leave all of a basket's blocks in the task that read it.
    return (
        left_df.toDF("basket", "block", "item_a", "spare_a")
        .join(
            right_df.toDF("basket", "block", "item_b", "spare_b").hint("merge"),
            ["basket", "block"],
        )
        .where(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(
            count("*").alias("met"),
            F.max(least("spare_a", "spare_b")).alias("unchecked"),
        )
    )
