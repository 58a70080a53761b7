"""Daily reports of placed and received purchase orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stockroute.codes import INACTIVE_STATES
from stockroute.defaults import REPORT_DATE
from stockroute.functions.workdays import (
    DateLike,
    Period,
    start_of_day,
    parse_date,
    is_on_or_after,
)
from stockroute.operators.details import prefilter_and_join_details
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

CONFIRMED_PURCHASES_REPORT = Report(
    "confirmed_purchase_orders", "Confirmed Purchase Orders"
)
RECEIVED_PURCHASES_REPORT = Report(
    "received_purchase_orders", "Received Purchase Orders"
)

HEADER_COLS = (
    "warehouse_name",
    "supplier_name",
    "order_name",
    "date_order",
    "date_planned",
)


def get_active_purchase_lines(erp: Erp) -> DataFrame:
    return erp.purchase_lines.where(~col("order_state").isin(*INACTIVE_STATES))


def _enrich_purchase_lines(
    erp: Erp, lines: DataFrame, *columns: Column | str
) -> DataFrame:
    enriched = lines.join(erp.partners("supplier"), "supplier_id", "left").join(
        erp.products, "product_id", "left"
    )
    return enriched.select(*HEADER_COLS, *columns)


def purchases_placed(erp: Erp, day: date) -> DataFrame:
    """Return active purchase lines ordered strictly after the start of ``day``, in their original units of measure."""
    erp = erp.within("purchase_order_line", "date_order", day)
    lines = get_active_purchase_lines(erp).where(
        is_on_or_after("date_order", day) & (col("date_order") != start_of_day(day))
    )
    return _enrich_purchase_lines(
        erp,
        lines,
        "product_code",
        "product_name",
        col("product_qty").alias("qty_ordered"),
    )


def purchases_received(erp: Erp, day: date, whole_day: bool = False) -> DataFrame:
    """Return one row per completed receipt of an active purchase line ordered on ``day``.

    Only orders with a date-only (midnight) timestamp are included unless ``whole_day`` is set.
    """
    date_filter = Period.of_day(day).has_time("date_order")
    if not whole_day:
        date_filter &= col("date_order") == start_of_day(day)
    lines = get_active_purchase_lines(
        erp.within("purchase_order_line", "date_order", day, day)
    ).where(date_filter)
    moves = erp.among(
        "stock_move", "purchase_line_id", lines.select("purchase_line_id")
    ).done_moves
    receipts = moves.select(
        "purchase_line_id", col("product_qty").alias("qty_received")
    )
    return _enrich_purchase_lines(
        erp,
        prefilter_and_join_details(lines, receipts, "purchase_line_id"),
        "tmpl_code",
        col("product_name").alias("tmpl_name"),
        col("product_qty").alias("qty_ordered"),
        "qty_received",
    )


def confirmed_purchase_orders(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the warehouse report of purchase lines placed since midnight."""
    day = parse_date(as_of)
    return CONFIRMED_PURCHASES_REPORT.publish(
        purchases_placed(Erp.open(spark, source), day), output, day
    )


def received_purchase_orders(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    whole_day: bool = False,
) -> DataFrame:
    """Publish ordered and received quantities for each completed receipt of the day's purchases."""
    day = parse_date(as_of)
    return RECEIVED_PURCHASES_REPORT.publish(
        purchases_received(Erp.open(spark, source), day, whole_day), output, day
    )
