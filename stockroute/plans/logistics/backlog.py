"""Invoicing backlog: deliveries that have not been processed by invoicing yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, lit, when

from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.operators.details import prefilter_details
from stockroute.sources.erp import Erp, Source

BACKLOG_THRESHOLD = 400
BACKLOG_ALERT_TEMPLATE = "%d delivered order lines are waiting to be invoiced. Please check the invoicing run."


def match_deliveries_to_orders(erp: Erp, deliveries: DataFrame) -> DataFrame:
    """Inner join delivery reports to their order lines and orders, adding ``line_name`` and ``order_name``."""
    lines = erp.lines.select("line_id", "order_id", "line_name")
    orders = erp.orders.select("order_id", "order_name")
    return deliveries.join(lines, "line_id").join(orders, "order_id")


def match_delivery_batch_to_orders(erp: Erp, deliveries: DataFrame) -> DataFrame:
    """Run ``match_deliveries_to_orders`` on a batch, prefiltering lines and orders by id to avoid full scans."""
    lines = prefilter_details(
        erp.table("sale_order_line"), deliveries.selectExpr("line_id AS id"), "id"
    )
    orders = prefilter_details(
        erp.table("sale_order"), lines.selectExpr("order_id AS id"), "id"
    )
    return match_deliveries_to_orders(
        erp.replacing(sale_order=orders, sale_order_line=lines), deliveries
    )


def get_invoicing_backlog(erp: Erp) -> DataFrame:
    """Return unprocessed delivery reports that match an order. Resent reports are not deduplicated."""
    return match_deliveries_to_orders(
        erp, erp.deliveries.where(~col("processed"))
    ).select(
        "order_name",
        "line_name",
        "qty",
        "balance",
        "receipt_ref",
        "date_sync",
        "date_delivery",
    )


def unprocessed_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """List the delivered lines that invoicing has not processed yet."""
    return cast_decimals_to_double(get_invoicing_backlog(Erp.open(spark, source)))


def backlog_alert(
    spark: SparkSession, source: Source, threshold: int = BACKLOG_THRESHOLD
) -> DataFrame:
    """Return one row indicating whether the invoicing backlog exceeds ``threshold``, with an alert message if so."""
    backlog_count = count("*")
    return get_invoicing_backlog(Erp.open(spark, source)).agg(
        backlog_count.alias("backlog"),
        lit(threshold).cast("long").alias("threshold"),
        (backlog_count > threshold).alias("alert"),
        when(
            backlog_count > threshold,
            format_string(BACKLOG_ALERT_TEMPLATE, backlog_count),
        ).alias("message"),
    )
