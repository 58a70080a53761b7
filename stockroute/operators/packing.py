"""Bin packing per group with a uniform capacity, using best-fit decreasing on a histogram of item sizes.

Sizes that share their leading bits form a *size class*. The number of classes per group is bounded regardless of the
item count, so one task can plan a group from its class counts alone. Items are then joined to their bins by rank.
"""

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    pandas_udf,
    row_number,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from stockroute.operators.frames import spread
from stockroute.operators.groups import join_aggregates, find_oversized_groups
from stockroute.operators.sequences import Sequences, add_row_number
from stockroute.sources.schemas import ID, record
from stockroute.storage import materialize, replace_materialized

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZE_CLASS_BITS = 12
POSITIONS_PER_BLOCK = 10_000

# A run assigns ``items`` items, descending from rank ``top``, to consecutive bins from ``first_bin``, ``per_bin`` each.
RUN_FIELDS = ("top", "items", "first_bin", "per_bin")


def pack_bins(
    items: DataFrame,
    key: Sequence[str],
    capacity: int | Column,
    size_class_bits: int = SIZE_CLASS_BITS,
) -> DataFrame:
    """Add a ``bin_no``, starting at 1 in each group, to rows with an ``item`` id and a non-negative integer ``size``.

    ``capacity`` is a number or an expression over the ``key`` columns. An item that exceeds it gets its own bin. In the
    result, no two bins of a group can be merged without exceeding the capacity.

    Each item's size is rounded up to the largest in its size class, which by default adds less than 0.05%. Bins whose
    actual loads allow a merge are then repacked, with each bin treated as an item.
    """
    capacity = lit(capacity)
    packed = materialize(_fit(items, key, capacity, size_class_bits))
    while True:
        bins = packed.groupBy(*key, col("bin_no").alias("item")).agg(
            F.sum("size").alias("size")
        )
        if not _has_mergeable_bins(bins, key, capacity):
            return packed
        bin_mapping = _renumber_bins(
            bins,
            _fit(
                _find_mergeable_bins(bins, key, capacity),
                key,
                capacity,
                size_class_bits,
            ),
            key,
        )
        repacked = join_aggregates(packed, bin_mapping, [*key, "bin_no"]).withColumn(
            "bin_no", col("new_no").cast("int")
        )
        packed = replace_materialized(packed, repacked.drop("new_no"))


def _fit(
    items: DataFrame, key: Sequence[str], capacity: Column, size_class_bits: int
) -> DataFrame:
    """Assign each item a ``bin_no`` by best-fit decreasing, using the largest size in its size class."""
    by_size = Sequences.of(items, key, ["size", "item"])
    dropped_bits = f"greatest(length(bin(size)) - {size_class_bits}, 0)"
    truncated_size = expr(
        f"shiftleft(shiftright(size, {dropped_bits}), {dropped_bits})"
    )
    # No size class straddles half the capacity, so repacking mergeable bins always merges at least some of them.
    size_class = [
        truncated_size,
        col("size") > capacity,
        col("size") > capacity - col("size"),
    ]
    class_counts = by_size.rows.groupBy(*key, *size_class).agg(
        F.max("size").alias("size"), F.count("*").alias("items")
    )
    runs = (
        class_counts.groupBy(*key)
        .agg(
            sort_array(collect_list(struct("size", "items")), asc=False).alias("grades")
        )
        .withColumn("runs", _best_fit_batch("grades.size", "grades.items", capacity))
        .select(*key, inline(arrays_zip(*[f"runs.{name}" for name in RUN_FIELDS])))
    )
    ranked = by_size.running_sums(place=lit(1)).rows
    return join_aggregates(ranked, _places(runs, key), [*key, "place"]).select(
        *items.columns, "bin_no"
    )


def _places(runs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Map each size rank (``place``) to its ``bin_no``. Long runs are exploded in blocks across multiple tasks."""
    last_offset = col("items") - 1
    blocks = runs.withColumn(
        "block", explode(sequence(lit(0), last_offset, lit(POSITIONS_PER_BLOCK)))
    )
    offsets = sequence(
        "block", least(col("block") + POSITIONS_PER_BLOCK - 1, last_offset)
    )
    return (
        spread(blocks, *key, "top", "block")
        .withColumn("step", explode(offsets))
        .withColumns(
            {
                "place": col("top") - col("step"),
                "bin_no": expr("int(first_bin + step DIV per_bin)"),
            }
        )
        .select(*key, "place", "bin_no")
    )


def _has_mergeable_bins(bins: DataFrame, key: Sequence[str], capacity: Column) -> bool:
    """Return whether any group's two lightest bins fit into one. Each task shuffles only its two lightest per group."""
    load_rank = row_number().over(Window.partitionBy(*key).orderBy("size"))
    lightest = bins.withColumn("place", load_rank).where(col("place") <= 2)
    pairs = lightest.groupBy(*key).agg(
        F.sum("size").alias("load"), F.count("*").alias("bins")
    )
    return pairs.where((col("bins") == 2) & (col("load") <= capacity)).count() > 0


def _find_mergeable_bins(
    bins: DataFrame, key: Sequence[str], capacity: Column
) -> DataFrame:
    """Return the bins that can be merged with another bin in the same group."""
    min_loads = bins.groupBy(*key).agg(F.min("size").alias("lightest"))
    candidates = (
        join_aggregates(bins, min_loads, key)
        .where(col("size") <= capacity - col("lightest"))
        .drop("lightest")
    )
    return join_aggregates(
        candidates, find_oversized_groups(candidates, key, 1), key, "left_semi"
    )


def _renumber_bins(bins: DataFrame, merged: DataFrame, key: Sequence[str]) -> DataFrame:
    """Map each ``bin_no`` to a consecutive ``new_no``, given the repacked bins' assignments in ``merged``."""
    targets = join_aggregates(bins, merged.drop("size"), [*key, "item"], "left")
    targets = materialize(
        targets.select(
            *key,
            coalesce(-col("bin_no"), "item").alias("target"),
            col("item").alias("bin_no"),
        )
    )
    new_numbers = add_row_number(
        targets.select(*key, "target").distinct(), key, ["target"], "new_no"
    )
    return join_aggregates(targets, new_numbers, [*key, "target"]).drop("target")


@pandas_udf(record(**dict.fromkeys(RUN_FIELDS, ArrayType(ID))))
def _best_fit_batch(
    sizes: pd.Series, counts: pd.Series, capacities: pd.Series
) -> pd.DataFrame:
    plans = map(_best_fit_decreasing, sizes, counts, capacities)
    return pd.DataFrame(
        [list(map(list, zip(*runs))) for runs in plans], columns=RUN_FIELDS
    )


def _best_fit_decreasing(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> Iterator[tuple[int, int, int, int]]:
    """Assign items, largest first, to the fullest bin they fit into or to a new bin, and yield the resulting runs.

    Adjacent bins with equal free space form one range ``(free_space, first_bin, num_bins)``. A size class adds at most two.
    """
    bin_ranges = []
    bins_opened = 0
    top_rank = int(counts.sum())
    for size, remaining in zip(sizes.tolist(), counts.tolist()):
        while remaining:
            best_idx = bisect_left(bin_ranges, (size,))
            free_space, first_bin, num_bins = (
                bin_ranges.pop(best_idx)
                if best_idx < len(bin_ranges)
                else (capacity, bins_opened + 1, None)
            )
            per_bin = max(free_space // size, 1) if size else remaining
            if num_bins is None:
                num_bins = (remaining + per_bin - 1) // per_bin
                bins_opened += num_bins
            assigned = min(remaining, per_bin * num_bins)
            yield top_rank, assigned, first_bin, per_bin
            top_rank = top_rank - assigned
            remaining = remaining - assigned

            full_bins, remainder = divmod(assigned, per_bin)
            partial_bins = min(remainder, 1)
            for items_added, count in (
                (per_bin, full_bins),
                (remainder, partial_bins),
                (0, num_bins - full_bins - partial_bins),
            ):
                if count:
                    insort(
                        bin_ranges, (free_space - items_added * size, first_bin, count)
                    )
                first_bin += count
