"""FIFO allocation of outflows to inflows, for queues of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, struct, when

from stockroute.operators.frames import union_by_name
from stockroute.operators.sequences import Sequences


def allocate_fifo(
    movements: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    is_inflow_col: str,
    qty_col: str,
) -> DataFrame:
    """Return the quantity allocated per key to each ``outflow`` from each ``inflow``, both structs of the other columns.

    Quantities must be positive, and ``order`` must have no ties. Unmatched outflow quantity has a null ``inflow``.

    Inflows and outflows are each mapped to consecutive intervals of cumulative quantity. Every interval start begins a
    segment that belongs to one inflow and one outflow, so there is at most one match per movement and no range join.
    """
    payload = struct(
        *[
            name
            for name in movements.columns
            if name not in (*key, is_inflow_col, qty_col)
        ]
    ).alias("move")
    queues = Sequences.of(movements, [*key, is_inflow_col], order)
    intervals = queues.running_sums(end=col(qty_col)).rows.select(
        *key,
        (~col(is_inflow_col)).alias("leaving"),
        (col("end") - col(qty_col)).alias("start"),
        "end",
        payload,
    )
    # Append a sentinel inflow with a null ``move`` and ``end`` after each key's last inflow.
    sentinels = (
        queues.rows.where(is_inflow_col)
        .groupBy(*key)
        .agg(F.sum(qty_col).alias("start"), lit(False).alias("leaving"))
    )

    interval = struct("start", "end", "move")
    is_outflow = col("leaving")
    return (
        Sequences.of(union_by_name([intervals, sentinels]), key, ["start", "leaving"])
        .running_maxima(
            giver=when(~is_outflow, interval), taker=when(is_outflow, interval)
        )
        .rows.withColumn(qty_col, least("giver.end", "taker.end") - col("start"))
        .where(isnotnull("taker") & (col(qty_col) > 0))
        .select(
            *key,
            col("taker.move").alias("outflow"),
            col("giver.move").alias("inflow"),
            qty_col,
        )
    )
