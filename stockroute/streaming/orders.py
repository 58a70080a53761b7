"""Streaming jobs for orders and order lines."""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import DecimalType

from stockroute.functions.amounts import coalesce_zero, cast_decimals_to_double
from stockroute.operators.frames import conform_to_schema
from stockroute.plans.sales.order_lines import (
    CONFIRMED_ORDER_LINES,
    confirmed_order_lines,
)
from stockroute.sources.erp import Erp
from stockroute.sources.schemas import COUNT, ID, TIME, record
from stockroute.streaming.runner import StreamJob, follows_edits
from stockroute.streaming.state import aggregate_state_by_key

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BURST_SCHEMA = record(
    customer_id=ID,
    first_at=TIME,
    last_at=TIME,
    order_count=COUNT,
    amount_total=DecimalType(28, 2),
)


@follows_edits
def stream_confirmed_order_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming confirmed order lines to the snapshot table and return the snapshot.

    Each batch reads the current orders, products and partners. Lines whose order is confirmed later are picked up by
    the daily load, which may write to the same table concurrently. Existing rows are never updated.
    """
    job = StreamJob(spark, source, "stream_confirmed_order_lines", output, every)
    snapshot = CONFIRMED_ORDER_LINES.table(spark, job.root)

    def process_batch(lines: DataFrame, _: int) -> None:
        snapshot.append(
            confirmed_order_lines(
                Erp.open(spark, source).replacing(sale_order_line=lines).around_lines()
            )
        )

    columns = ["id", "order_id", "product_id", "product_uom_qty", "price_unit"]
    job.run(job.feed("sale_order_line", *columns, append_only=True), process_batch)
    return snapshot.read()


def merge_bursts(gap_microseconds: int, bursts: pd.DataFrame) -> pd.DataFrame:
    """Merge each customer's bursts that overlap or are less than ``gap_microseconds`` apart."""
    bursts = bursts.sort_values(["customer_id", "first_at"], ignore_index=True)
    customer_ids = bursts["customer_id"].to_numpy()
    start_times = bursts["first_at"].to_numpy()
    window_ends = (
        bursts.groupby("customer_id")["last_at"].cummax().to_numpy() + gap_microseconds
    )
    start_indices = np.flatnonzero(
        np.append(
            True,
            (customer_ids[1:] != customer_ids[:-1])
            | (start_times[1:] >= window_ends[:-1]),
        )
    )
    reducers = {"last_at": np.maximum, "order_count": np.add, "amount_total": np.add}
    aggregates = {
        name: reducer.reduceat(bursts[name].to_numpy(), start_indices)
        for name, reducer in reducers.items()
    }
    return pd.DataFrame(
        {
            "customer_id": customer_ids[start_indices],
            "first_at": start_times[start_indices],
            **aggregates,
        }
    )


@follows_edits
def stream_order_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    gap_minutes: int = 60,
) -> DataFrame:
    """Sessionise orders by customer and return bursts of multiple orders, each less than ``gap_minutes`` after the last.

    Single orders are stored too, because a late-arriving order can extend one into a burst or merge two bursts.
    """
    job = StreamJob(spark, source, "stream_order_bursts", output, every)
    bursts_table = job.keyed_table("bursts", BURST_SCHEMA, ["customer_id", "first_at"])
    created_at = col("create_date")
    burst_cols = {
        "first_at": created_at,
        "last_at": created_at,
        "order_count": lit(1),
        "amount_total": coalesce_zero("amount_total"),
    }
    is_ready = isnotnull("customer_id") & created_at.isNotNull()
    orders = job.feed(
        "sale_order", "customer_id", "create_date", "amount_total", ready=is_ready
    ).withColumns(burst_cols)
    merge_fn = partial(merge_bursts, gap_minutes * 60_000_000)
    job.run(
        aggregate_state_by_key(
            conform_to_schema(orders, BURST_SCHEMA), bursts_table.key, merge_fn
        ),
        bursts_table.upsert,
    )
    return cast_decimals_to_double(bursts_table.read().where(col("order_count") > 1))
