"""Nightly bulk confirmation of sales orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from stockroute.codes import UNCONFIRMED_STATES
from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import coalesce_zero, cast_decimals_to_double
from stockroute.functions.workdays import (
    SATURDAY,
    SUNDAY,
    DateLike,
    Period,
    start_of_day,
    parse_date,
)
from stockroute.operators.details import prefilter_and_join_details
from stockroute.operators.frames import empty, union_by_name
from stockroute.sinks.snapshots import SnapshotTable
from stockroute.sinks.versions import replace_table
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import COUNT, DATE, DOUBLE, ID, TEXT, TIME, record
from stockroute.storage import resolve_output_root, materialize

CONFIRMATION_SCHEMA = record(
    order_id=ID,
    order_name=TEXT,
    agent_id=ID,
    previous_state=TEXT,
    state=TEXT,
    confirmation_date=TIME,
    line_count=COUNT,
    amount_total=DOUBLE,
    hold_reason=TEXT,
    date_report=DATE,
)


def get_day_to_confirm(run_date: date) -> date | None:
    """Return the order date to confirm, or ``None`` to skip the run.

    There are no Sunday deliveries, so Saturday's run is skipped and its orders are confirmed on Sunday night.
    """
    if run_date.weekday() == SATURDAY:
        return None
    return run_date - timedelta(days=1) if run_date.weekday() == SUNDAY else run_date


def decide_confirmations(erp: Erp, day: date) -> DataFrame:
    """Validate the unconfirmed orders of ``day``: valid ones become sales, others keep their state with a ``hold_reason``.

    An order is held only if missing or invalid data would prevent picking, delivery or invoicing.
    """
    orders = erp.orders.where(
        col("state").isin(*UNCONFIRMED_STATES) & (col("date_order") == day)
    )
    is_complete_line = (
        col("product_id").isNotNull() & (col("qty") > 0) & (col("price_unit") >= 0)
    )
    line_counts = (
        prefilter_and_join_details(orders, erp.lines, "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count_if(is_complete_line).alias("complete_lines"),
        )
    )
    hold_reason = (
        when(col("lines").isNull(), "no lines")
        .when(col("agent_id").isNull(), "no agent")
        .when(
            col("complete_lines") < col("lines"),
            "line without product, quantity or price",
        )
        .when(
            col("date_delivery").isNull() | (col("date_delivery") < day),
            "no usable delivery date",
        )
    )
    return orders.join(line_counts, "order_id", "left").select(
        "order_id",
        "order_name",
        "agent_id",
        col("state").alias("previous_state"),
        when(hold_reason.isNull(), "sale").otherwise(col("state")).alias("state"),
        when(hold_reason.isNull(), start_of_day(day)).alias("confirmation_date"),
        coalesce_zero("lines").alias("line_count"),
        "amount_total",
        hold_reason.alias("hold_reason"),
        col("date_order").alias("date_report"),
    )


def confirm_orders(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Confirm the day's draft and sent orders in bulk, and return the confirmed and held orders.

    Confirmations are appended to ``order_confirmations`` for the ERP to apply; like all bulk confirmations, they are
    timestamped at midnight. Each order is confirmed at most once. Held orders are written to ``held_orders/<day>``,
    and a rerun confirms any that have since been corrected.
    """
    day = get_day_to_confirm(parse_date(as_of))
    if day is None:
        return empty(spark, CONFIRMATION_SCHEMA)
    output_root = resolve_output_root(spark, output)
    period = Period.of_day(day)
    decisions = materialize(
        cast_decimals_to_double(decide_confirmations(Erp.open(spark, source), day))
    )
    table = SnapshotTable(
        spark, f"{output_root}/order_confirmations", CONFIRMATION_SCHEMA, ["order_id"]
    )
    table.append(decisions.where(col("hold_reason").isNull()), period)
    confirmed_orders = table.read(period)
    held_orders = decisions.where(col("hold_reason").isNotNull()).join(
        confirmed_orders, "order_id", "left_anti"
    )
    return union_by_name(
        [
            confirmed_orders,
            replace_table(held_orders, f"{output_root}/held_orders/{day}"),
        ]
    )
