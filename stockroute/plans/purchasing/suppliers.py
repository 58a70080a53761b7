"""Reconcile supplier deliveries and bills with purchase orders, and measure supplier performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, least, median, when

from stockroute.codes import SUPPLIER_BILL
from stockroute.functions.amounts import (
    base_quantity,
    coalesce_zero,
    round_amount,
    cast_decimals_to_double,
)
from stockroute.functions.workdays import timestamp_to_date
from stockroute.plans.purchasing.purchase_orders import get_active_purchase_lines
from stockroute.sources.erp import Erp, Source


def get_purchase_line_receipts(erp: Erp) -> DataFrame:
    """Return active purchase lines with ``ordered`` and ``received`` in base units and the first ``arrival`` date."""
    receipts = erp.done_moves.groupBy("purchase_line_id").agg(
        F.sum(base_quantity()).alias("received"),
        F.min("write_date").cast("date").alias("arrival"),
    )
    return (
        get_active_purchase_lines(erp)
        .withColumn("ordered", base_quantity())
        .join(receipts, "purchase_line_id", "left")
    )


def purchase_three_way_match(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each active purchase line with its receipts and bills, so that only received goods are paid for.

    A mismatch between bill and receipt takes precedence over one between receipt and order.
    """
    erp = Erp.open(spark, source)
    bills = (
        erp.posted_invoice_lines.where(col("invoice_type") == SUPPLIER_BILL)
        .groupBy("purchase_line_id")
        .agg(F.sum(base_quantity("quantity")).alias("billed"))
    )
    ordered = col("ordered")
    received = col("received")
    billed = col("billed")
    status = (
        when(billed > received, "overbilled")
        .when(billed < received, "underbilled")
        .when(received == ordered, "matched")
        .when(received == 0, "open")
        .when(received < ordered, "short")
        .otherwise("over")
    )
    rounded_qty_cols = [
        round_amount(name).alias(name) for name in ("ordered", "received", "billed")
    ]
    return cast_decimals_to_double(
        get_purchase_line_receipts(erp)
        .join(bills, "purchase_line_id", "left")
        .select("purchase_line_id", "order_id", "product_id", *rounded_qty_cols)
        .withColumn("status", status)
    )


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's fill rate, on-time deliveries and median lead time.

    The fill rate caps each line at its ordered quantity, so over-delivery cannot offset a shortfall on another line.
    """
    erp = Erp.open(spark, source)
    filled_qty = F.sum(least(coalesce_zero("received"), "ordered"))
    supplier_metrics = (
        get_purchase_line_receipts(erp)
        .where(col("ordered") > 0)
        .groupBy("supplier_id")
        .agg(
            count("*").alias("line_count"),
            count("arrival").alias("arrived_lines"),
            count_if(col("arrival") <= timestamp_to_date("date_planned")).alias(
                "on_time_lines"
            ),
            (filled_qty.cast("double") / F.sum("ordered").cast("double")).alias(
                "fill_rate"
            ),
            # An exact median keeps one counter per distinct value, which is cheap as lead days have low cardinality.
            median(datediff("arrival", timestamp_to_date("date_order"))).alias(
                "median_lead_days"
            ),
        )
    )
    return (
        erp.partners("supplier")
        .drop("supplier_phone")
        .join(supplier_metrics, "supplier_id")
    )
