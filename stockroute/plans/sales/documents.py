"""Trace orders to their invoice lines and receipts through many-to-many link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stockroute.codes import CUSTOMER_INVOICE, POSTED_STATES
from stockroute.concurrency import map_concurrently
from stockroute.functions.amounts import total, cast_decimals_to_double
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import join_aggregates
from stockroute.sinks.versions import Versions
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import INVOICE_LINKS, PICKING_LINKS
from stockroute.storage import resolve_output_root, store


def allocate_item_quantities(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count each order's distinct items and sum their ``quantity``, both in full and split evenly across linked orders."""
    order_items = (
        items.join(orders, "order_id", "left_semi")
        .select("order_id", "item", "quantity")
        .distinct()
    )
    orders_per_item = order_items.groupBy("item").agg(count("*").alias("holders"))
    return (
        union_by_name([join_aggregates(order_items, orders_per_item, ["item"]), orders])
        .groupBy("order_id")
        .agg(
            count("item").alias("item_count"),
            count_if(col("holders") > 1).alias("shared_count"),
            total("quantity").alias("qty_linked"),
            total(col("quantity") / col("holders").cast("int")).alias("qty_share"),
        )
    )


def trace_order_documents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Trace each sales order to all its posted invoice lines and each purchase order to all its completed stock moves.

    When a document is linked to several orders, their shares sum to its quantity, so nothing is dropped or
    double-counted. The link tables are written to ``order_document_links``. The source tables only need to contain
    the columns used here.
    """
    erp = Erp.open(spark, source)
    with Versions(
        spark, f"{resolve_output_root(spark, output)}/order_document_links"
    ).write() as version:
        invoice_links, picking_links = map_concurrently(
            spark,
            lambda name: store(erp.links(name), f"{version.path}/{name}"),
            (INVOICE_LINKS, PICKING_LINKS),
        )

    invoiced_items = (
        erp.table(
            "account_invoice_line", "id", "invoice_type", "invoice_state", "quantity"
        )
        .where(
            (col("invoice_type") == CUSTOMER_INVOICE)
            & col("invoice_state").isin(*POSTED_STATES)
        )
        .selectExpr("id AS item", "quantity")
        .join(invoice_links.withColumnRenamed("invoice_line_id", "item"), "item")
        .join(
            erp.table("sale_order_line", "id", "order_id").withColumnRenamed(
                "id", "order_line_id"
            ),
            "order_line_id",
        )
    )
    received_items = (
        erp.table("stock_move", "id", "picking_id", "state", "product_qty")
        .where(col("state") == "done")
        .selectExpr(
            "id AS item", "picking_id AS stock_picking_id", "product_qty AS quantity"
        )
        .join(
            picking_links.withColumnRenamed("purchase_order_id", "order_id"),
            "stock_picking_id",
        )
    )
    allocations = {
        "sale": allocate_item_quantities(
            erp.table("sale_order", "id").toDF("order_id"), invoiced_items
        ),
        "purchase": allocate_item_quantities(
            erp.table("purchase_order_line", "order_id").dropna().distinct(),
            received_items,
        ),
    }
    return cast_decimals_to_double(
        union_by_name(
            df.select(lit(kind).alias("kind"), "*") for kind, df in allocations.items()
        )
    )
