"""Join a subset of header rows, such as one day's orders, to a much larger detail table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    shiftright,
)

from stockroute.operators.bloom import MAX_USEFUL_KEYS, BloomFilter
from stockroute.operators.frames import union_by_name
from stockroute.storage import materialize

# At eight bytes each, this many ids are still cheap to broadcast.
MAX_BROADCAST_IDS = 2_000_000

# Sparse ids are bucketed into about GRID_CELLS buckets, and at most MAX_SPANS id ranges are pushed down to a scan.
GRID_CELLS = 8192
MAX_SPANS = 64

# Prepared extracts copy the order date onto each order line; in other extracts the column is null. A null would prevent
# its row group from being skipped, so rows without a date use a sentinel value.
ORDER_DAY_COL = "order_day"
NULL_DATE_SENTINEL = date(1900, 1, 1)


@dataclass(frozen=True)
class IdFilter:
    """A set of integer ids with precomputed statistics, reusable for filtering several tables.

    ``values`` is a single-column DataFrame of at most ``count`` ids, all within the inclusive ranges in ``spans``.
    For order ids, ``order_days`` holds the order dates. ``distinct`` is an approximate distinct count used to size the
    Bloom filter.
    """

    values: DataFrame
    count: int
    spans: Sequence[tuple[int, int]]
    order_days: Sequence[date] | None = None
    distinct: int | None = None

    @classmethod
    def of(cls, headers: DataFrame, key: str) -> IdFilter:
        return cls.of_each(headers, [key])[0]

    @classmethod
    def of_each(
        cls, headers: DataFrame, *column_groups: Sequence[str]
    ) -> list[IdFilter]:
        """Build a filter on the union of ids in each column group, computing statistics in one pass over ``headers``."""
        has_order_date = "date_order" in headers.columns
        stats_template = "struct(count({0}), approx_count_distinct({0}, 0.15), min({0}), max({0})) AS {0}"
        stats_exprs = [
            stats_template.format(name) for group in column_groups for name in group
        ]
        order_days_expr = (
            f"collect_set(coalesce(date_order, DATE '{NULL_DATE_SENTINEL}'))"
            if has_order_date
            else "NULL"
        )
        stats = headers.selectExpr(
            *stats_exprs, f"{order_days_expr} AS order_days"
        ).first()

        def build_filter(group: Sequence[str]) -> IdFilter:
            counts, bounds = [stats[name][0] for name in group], [
                bound for name in group for bound in stats[name][2:]
            ]
            bounds = [bound for bound in bounds if bound is not None]
            values = headers.select(
                group[0] if len(group) == 1 else explode(array_distinct(array(*group)))
            )
            id_filter = cls.measured(
                values,
                sum(counts),
                min(bounds, default=None),
                max(bounds, default=None),
            )
            id_filter = replace(
                id_filter, distinct=sum(stats[name][1] for name in group)
            )
            return (
                replace(id_filter, order_days=stats["order_days"])
                if list(group) == ["order_id"]
                else id_filter
            )

        return [build_filter(group) for group in column_groups]

    @classmethod
    def measured(
        cls, values: DataFrame, count: int, lowest: int | None, highest: int | None
    ) -> IdFilter:
        return cls(values, count, [(lowest, highest)] if count else [])

    @classmethod
    def pinned(cls, values: DataFrame) -> IdFilter:
        """Materialize ids that are expensive to recompute, collecting their statistics in the same pass."""
        observation = Observation()
        metrics = [F.count("id").alias("count"), F.min("id").alias("lowest")]
        materialized_df = materialize(
            values.toDF("id").observe(
                observation, *metrics, F.max("id").alias("highest")
            )
        )
        return cls.measured(materialized_df, **observation.get)

    def located(self) -> IdFilter:
        """Rescan the ids and return a filter whose ranges exclude the largest gaps between them.

        The extra pass is worthwhile when a few old ids are mixed with many new ones, as in a nightly change set.
        """
        if not self.count:
            return self
        bucket_bits = (
            (self.spans[-1][1] - self.spans[0][0]) // GRID_CELLS
        ).bit_length()
        buckets_df = (
            self.values.toDF("id")
            .dropna()
            .groupBy(shiftright("id", bucket_bits))
            .agg(F.min("id"), F.max("id"))
        )
        bucket_ranges = sorted(tuple(row[1:]) for row in buckets_df.collect())
        gaps = [(lower[1], upper[0]) for lower, upper in pairwise(bucket_ranges)]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
        bounds = [
            bucket_ranges[0][0],
            *[
                bound
                for gap in sorted(largest_gaps)
                if gap[1] - gap[0] > 1
                for bound in gap
            ],
            bucket_ranges[-1][1],
        ]
        return replace(self, spans=list(zip(bounds[::2], bounds[1::2])))

    def narrow(self, details: DataFrame, key: str) -> DataFrame:
        """Prefilter a table before a shuffle, keeping a superset of the rows whose ``key`` is one of the ids.

        Predicates on the id ranges, and on the order dates for order lines, let the scan skip files and row groups.
        Most remaining non-matches are dropped by a broadcast semi join for small id sets, or else by a Bloom filter.
        """
        range_predicate = " OR ".join(
            f"({key} >= {low}L AND {key} <= {high}L)" for low, high in self.spans
        )
        pruned_df = details.where(range_predicate or "false")
        if self.order_days is not None and ORDER_DAY_COL in details.columns:
            pruned_df = pruned_df.where(
                col(ORDER_DAY_COL).isNull() | col(ORDER_DAY_COL).isin(self.order_days)
            )
        if self.count <= MAX_BROADCAST_IDS:
            return pruned_df.join(
                broadcast(self.values.toDF(key).dropna()), key, "left_semi"
            )
        return (
            self._filter.possible(pruned_df, key)
            if self.count <= MAX_USEFUL_KEYS
            else pruned_df
        )

    def matching(self, details: DataFrame, key: str) -> DataFrame:
        """Return exactly the rows whose ``key`` is one of the ids."""
        candidates_df = self.narrow(details, key)
        return (
            candidates_df
            if self.count <= MAX_BROADCAST_IDS
            else candidates_df.join(self.values.toDF(key), key, "left_semi")
        )

    def divide(self, details: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split a table, without a shuffle, into possible matches on ``key`` and definite non-matches."""
        if not self.count:
            return details.limit(0), details
        if self.count <= MAX_BROADCAST_IDS:
            ids_df = broadcast(self.values.toDF(key).dropna())
            return details.join(ids_df, key, "left_semi"), details.join(
                ids_df, key, "left_anti"
            )
        if self.count <= MAX_USEFUL_KEYS:
            return self._filter.possible(details, key), self._filter.ruled_out(
                details, key
            )
        return details.where(isnotnull(key)), details.where(isnull(key))

    def split(self, details: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split a table into exact matches on ``key`` and all other rows.

        Bloom filter false positives are identified from the key column alone, and remain few enough to broadcast well
        after the id set itself has become too large.
        """
        candidates_df, unmatched_df = self.divide(details, key)
        if self.count <= MAX_BROADCAST_IDS:
            return candidates_df, unmatched_df
        false_positives = materialize(
            candidates_df.select(key)
            .distinct()
            .join(self.values.toDF(key), key, "left_anti")
        )
        return candidates_df.join(false_positives, key, "left_anti"), union_by_name(
            [unmatched_df, candidates_df.join(false_positives, key, "left_semi")]
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        # Every task shuffles its own partial filter, so oversizing is costly. The 25% margin covers an underestimate.
        expected_keys = (
            min(self.count, self.distinct * 5 // 4) if self.distinct else self.count
        )
        return BloomFilter.of(self.values.toDF("id"), "id", expected_keys)


def prefilter_details(details: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Prefilter ``details`` before a shuffle, keeping a superset of the rows whose integer ``key`` is in ``headers``."""
    return IdFilter.of(headers, key).narrow(details, key)


def prefilter_and_join_details(
    headers: DataFrame, details: DataFrame, key: str, keep_empty: bool = False
) -> DataFrame:
    """Apply ``prefilter_details``, then join the result to the headers with ``join_headers_to_details``."""
    return join_headers_to_details(
        headers, prefilter_details(details, headers, key), key, keep_empty
    )


def join_headers_to_details(
    headers: DataFrame, details: DataFrame, key: str, keep_empty: bool
) -> DataFrame:
    """Join headers to details on ``key``. With ``keep_empty``, each unmatched header appears once, with null details.

    This unions an inner join with the unmatched headers instead of using a left join, because Spark cannot split a
    skewed key on the right side of a left join, and cannot broadcast the left side however small it is.
    """
    matched_df = headers.join(details, key)
    return (
        union_by_name(
            [matched_df, headers.join(details.select(key).distinct(), key, "left_anti")]
        )
        if keep_empty
        else matched_df
    )


def filter_headers_with_details(
    headers: DataFrame, details: DataFrame, key: str
) -> DataFrame:
    """Return the headers that have at least one detail row."""
    return headers.join(details.select(key).distinct(), key, "left_semi")
