"""Trace shipments back to receipts to identify the agents and customers affected by a supplier recall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockroute.codes import STORE_LOCATION_IDS
from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.functions.workdays import timestamp_to_date
from stockroute.operators.queues import allocate_fifo
from stockroute.plans.inventory.ledger import build_stock_ledger
from stockroute.sinks.versions import read_table, replace_table
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root

RECALL_TRACE_NAME = "receipt_recall_trace"


def trace_receipts_to_shipments(
    erp: Erp, locations: Sequence[int] = STORE_LOCATION_IDS
) -> DataFrame:
    """Return one row per FIFO-matched outflow and inflow pair, joined to the related purchase and sales orders.

    Each outflow consumes its product's earliest remaining inflows, even those booked after it. Any unmatched quantity
    gets a row with a null ``in_move_id``. Purchase line and order columns are null when the join finds no match.
    """
    moves = build_stock_ledger(erp, None, locations).where(col("qty") > 0)
    is_inbound = col("inward")
    document_id = when(is_inbound, col("purchase_line_id")).otherwise(col("sale_id"))
    moves = moves.select(
        "product_id",
        "write_date",
        "move_id",
        is_inbound,
        "qty",
        document_id.alias("document"),
    )
    purchases = erp.purchase_lines.selectExpr(
        "purchase_line_id", "order_id AS purchase_order_id", "supplier_id"
    )
    orders = erp.orders.selectExpr(
        "order_id AS sale_order_id", "agent_id", "customer_id"
    )
    return (
        allocate_fifo(moves, ["product_id"], ["write_date", "move_id"], "inward", "qty")
        .join(purchases, col("inflow.document") == col("purchase_line_id"), "left")
        .join(orders, col("outflow.document") == col("sale_order_id"), "left")
        .select(
            col("outflow.move_id").alias("out_move_id"),
            col("inflow.move_id").alias("in_move_id"),
            "product_id",
            "qty",
            timestamp_to_date("outflow.write_date").alias("shipped_on"),
            *purchases.columns[1:],
            *orders.columns,
        )
    )


def receipt_recall_trace(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Match receipts to shipments in FIFO order and overwrite the recall trace table with the result."""
    trace = cast_decimals_to_double(
        trace_receipts_to_shipments(Erp.open(spark, source), locations)
    )
    return replace_table(
        trace, f"{resolve_output_root(spark, output)}/{RECALL_TRACE_NAME}"
    )


def recall_contacts(
    spark: SparkSession, source: Source, purchase_order_id: int, output: str
) -> DataFrame:
    """Write the affected contacts and shipped quantities for a recalled purchase order, using the stored trace."""
    erp = Erp.open(spark, source)
    affected_contacts = (
        read_table(spark, f"{output}/{RECALL_TRACE_NAME}")
        .where(col("purchase_order_id") == purchase_order_id)
        .groupBy("product_id", "agent_id", "customer_id")
        .agg(
            F.sum(col("qty").cast("decimal(28,3)")).alias("qty"),
            F.max("shipped_on").alias("last_shipped"),
        )
        .join(erp.partners("customer"), "customer_id", "left")
        .join(erp.partners("agent"), "agent_id", "left")
    )
    return replace_table(
        cast_decimals_to_double(affected_contacts),
        f"{output}/recall_contacts/{purchase_order_id}",
    )
