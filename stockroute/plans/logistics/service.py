"""Order fulfilment and on-time delivery metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, when

from stockroute.codes import CREDIT_NOTE, CUSTOMER_INVOICE, POSTED_STATES
from stockroute.functions.amounts import coalesce_zero, cast_decimals_to_double
from stockroute.functions.workdays import week_start
from stockroute.sources.erp import Erp, Source


def get_customer_billing(erp: Erp) -> DataFrame:
    """Return posted customer invoice and credit note lines, with ``quantity`` negated for credit notes.

    A line that bills several order lines is allocated across them.
    """
    quantity = col("quantity")
    invoice_type = col("invoice_type")
    posted_lines = erp.invoice_line_shares.where(
        col("invoice_state").isin(*POSTED_STATES)
    )
    lines = posted_lines.where(invoice_type.isin(CUSTOMER_INVOICE, CREDIT_NOTE))
    return lines.withColumn(
        "quantity", when(invoice_type == CREDIT_NOTE, -quantity).otherwise(quantity)
    )


def order_line_fulfilment(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile every confirmed order line with its delivered and invoiced quantities.

    Delivery reports resent by a device are deduplicated.
    """
    erp = Erp.open(spark, source)
    deliveries = (
        erp.deliveries.distinct()
        .groupBy("line_id")
        .agg(F.sum("qty").alias("delivered"))
    )
    invoices = (
        get_customer_billing(erp)
        .groupBy("line_id")
        .agg(F.sum("quantity").alias("invoiced"))
    )
    ordered = coalesce_zero("qty")
    delivered = coalesce_zero("delivered")
    invoiced = coalesce_zero("invoiced")
    status = (
        when(delivered == ordered, "full")
        .when(delivered == 0, "none")
        .when(delivered < ordered, "short")
    )
    return cast_decimals_to_double(
        erp.sold_lines.join(deliveries, "line_id", "left")
        .join(invoices, "line_id", "left")
        .select(
            "line_id",
            "order_id",
            "product_id",
            ordered.alias("ordered"),
            delivered.alias("delivered"),
            invoiced.alias("invoiced"),
            (delivered - invoiced).alias("uninvoiced"),
            status.otherwise("over").alias("status"),
        )
    )


def route_service_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per route and week, the orders that were due, delivered, on time, rescheduled and returned.

    An order is on time if its last delivery was on or before the planned date.
    """
    erp = Erp.open(spark, source)
    latest_deliveries = (
        erp.deliveries.groupBy("line_id")
        .agg(F.max("date_delivery").alias("arrived"))
        .join(erp.lines, "line_id")
        .groupBy("order_id")
        .agg(F.max("arrived").alias("arrived"))
    )
    return_counts = erp.return_lines.groupBy("order_id").agg(
        count("*").alias("return_lines")
    )
    return (
        erp.confirmed_orders.where(col("date_delivery").isNotNull())
        .join(latest_deliveries, "order_id", "left")
        .join(return_counts, "order_id", "left")
        .join(erp.agent_routes, "agent_id", "left")
        .groupBy("route_id", week_start("date_delivery").alias("week_start"))
        .agg(
            count("*").alias("order_count"),
            count("arrived").alias("delivered"),
            count_if(col("arrived") <= col("date_delivery")).alias("on_time"),
            count(array_max("redelivery_dates")).alias("rescheduled"),
            count("return_lines").alias("returned"),
        )
    )
