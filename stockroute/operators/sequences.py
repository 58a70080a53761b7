"""Skew-resistant running totals, lag/lead and as-of joins over sequences of any length.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions by key *and* position
instead, which splits a long sequence into consecutive partition-sized slices. The window function runs on each slice
independently, and the result is then adjusted by the value carried over from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from stockroute.functions.amounts import coalesce_zero
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import join_aggregates
from stockroute.storage import materialize

SLICE_COL = "slice_no"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped into one sequence per ``key``, sorted ascending by the ``order`` columns, which must have no ties."""

    sliced: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Sequences:
        # Range boundaries are sampled and may change on recomputation, so materialize the slices before reusing them.
        sliced = materialize(
            df.repartitionByRange(*key, *order).withColumn(
                SLICE_COL, spark_partition_id()
            )
        )
        return cls(sliced, tuple(key), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COL)

    def where(self, condition: Column) -> Sequences:
        return replace(self, sliced=self.sliced.where(condition))

    def running_sums(self, **amounts: Column) -> Sequences:
        """Add the cumulative sum of each amount, including the current row. Summing a literal 1 gives row numbers."""
        return self._extend(
            amounts,
            per_slice=F.sum,
            carry=lambda value, window: F.sum(value).over(
                _cumulative_window(window, -1)
            ),
            finish=lambda value, window, carried: coalesce_zero(
                F.sum(value).over(_cumulative_window(window, 0))
            )
            + coalesce_zero(carried),
        )

    def running_maxima(self, **values: Column) -> Sequences:
        """Add the cumulative maximum of each value, including the current row and ignoring nulls."""
        return self._extend(
            values,
            per_slice=F.max,
            carry=lambda value, window: F.max(value).over(
                _cumulative_window(window, -1)
            ),
            finish=lambda value, window, carried: greatest(
                F.max(value).over(_cumulative_window(window, 0)), carried
            ),
        )

    def previous(self, **values: Column) -> Sequences:
        """Add each value from the previous row (lag). Values must not be null."""
        return self._neighbour(values, max_by, lag)

    def following(self, **values: Column) -> Sequences:
        """Add each value from the next row (lead). Values must not be null."""
        return self._neighbour(values, min_by, lead)

    def _neighbour(
        self, values: dict[str, Column], boundary_agg: Callable, shift: Callable
    ) -> Sequences:
        return self._extend(
            values,
            per_slice=lambda value: boundary_agg(value, struct(*self.order)),
            carry=lambda value, window: shift(value).over(window),
            finish=lambda value, window, carried: coalesce(
                shift(value).over(window), carried
            ),
        )

    def _extend(
        self,
        values: dict[str, Column],
        per_slice: Callable,
        carry: Callable,
        finish: Callable,
    ) -> Sequences:
        """Aggregate each slice, propagate the aggregates across a key's slices, and compute the result per slice."""
        slice_key = [*self.key, SLICE_COL]
        carry_cols = {name: f"carried_{name}" for name in values}
        key_window = Window.partitionBy(*self.key)
        carries = (
            self.sliced.groupBy(*slice_key)
            .agg(
                *[
                    per_slice(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {
                    name: carry(col(name), key_window.orderBy(SLICE_COL))
                    for name in carry_cols.values()
                }
            )
            .withColumn("slices", count("*").over(key_window))
            .where(col("slices") > 1)
            .drop("slices")
        )
        # Only a partition's first and last key can span partitions, so the broadcast has at most two rows per partition.
        joined = join_aggregates(self.sliced, broadcast(carries), slice_key, "left")
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        results = {
            name: finish(value, slice_window, col(carry_cols[name]))
            for name, value in values.items()
        }
        return replace(
            self, sliced=joined.withColumns(results).drop(*carry_cols.values())
        )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def add_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, ascending by ``order``."""
    return Sequences.of(df, key, order).running_sums(**{output_col: lit(1)}).rows


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Join each event to the latest change for its key at or before the event time, as the struct ``in_force``.

    Both inputs must have non-null ``key`` and ``time_col`` columns. ``tie_breakers`` are columns of either input that
    distinguish its rows with the same key and time; among tied changes, the greatest is used. To avoid pairing every
    event with every change, the inputs are unioned into one timeline and the latest change is forward-filled.
    """
    order_cols = [time_col, *[name for name in tie_breakers if name in changes.columns]]
    payload_cols = [name for name in changes.columns if name not in (key, *order_cols)]
    timeline = union_by_name(
        [
            events.withColumn("is_event", lit(True)),
            changes.select(
                key,
                *order_cols,
                struct(*order_cols, *payload_cols).alias("change"),
                lit(False).alias("is_event"),
            ),
        ]
    )
    filled = Sequences.of(
        timeline, [key], [time_col, "is_event", *tie_breakers]
    ).running_maxima(in_force=col("change"))
    return filled.rows.where("is_event").select(*events.columns, "in_force")
