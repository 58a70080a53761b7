"""Reconciliation of purchased quantities against store receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockroute.codes import MAIN_STORE_LOCATION_ID
from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import base_quantity, round_amount
from stockroute.functions.moves import is_inbound_move
from stockroute.functions.workdays import DateLike, Period, timestamp_to_date
from stockroute.operators.details import prefilter_and_join_details
from stockroute.operators.groups import join_aggregates
from stockroute.plans.purchasing.requisitions import get_approved_purchase_lines
from stockroute.plans.snapshot import Snapshot
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import DATE, DOUBLE, ID, PICKING_LINKS, TEXT, record


def aggregate_planned_receipts(erp: Erp, period: Period, location: int) -> DataFrame:
    """Sum the quantity received at ``location`` by product and the purchase order's planned date."""
    due_orders = (
        erp.within("purchase_order_line", "date_planned", period.start, period.last)
        .purchase_lines.where(period.has_time("date_planned"))
        .select(
            col("order_id").alias("purchase_id"),
            timestamp_to_date("date_planned").alias("date_report"),
        )
        .distinct()
    )
    moves = erp.linked_to(
        PICKING_LINKS, due_orders.select("purchase_id")
    ).moves_by_purchase
    inbound_moves = moves.where(
        is_inbound_move(location) & col("product_id").isNotNull()
    )
    return (
        prefilter_and_join_details(due_orders, inbound_moves, "purchase_id")
        .groupBy("product_id", "date_report")
        .agg(F.sum(base_quantity()).alias("received"))
    )


def purchase_vs_inbound(
    erp: Erp, period: Period, location: int = MAIN_STORE_LOCATION_ID
) -> DataFrame:
    """Compare purchased and received quantities per day, supplier, purchase order and product.

    Receipts are joined on product and date only, so a product's daily total repeats on each of its orders.
    """
    purchased = (
        get_approved_purchase_lines(erp, period)
        .where(col("uom_name").isNotNull())
        .groupBy("supplier_id", "order_id", "order_name", "product_id", "date_report")
        .agg(F.sum(base_quantity()).alias("purchased"))
    )
    qty_diff = F.round(col("received") - col("purchased"), 2)
    status = (
        when(qty_diff.isNull(), "not received")
        .when(qty_diff < 0, "less received")
        .when(qty_diff > 0, "more received")
    )
    return (
        join_aggregates(
            purchased,
            aggregate_planned_receipts(erp, period, location),
            ["product_id", "date_report"],
            "left",
        )
        .join(erp.partners("supplier"), "supplier_id")
        .join(
            erp.products.withColumn("known_id", col("product_id")), "product_id", "left"
        )
        .select(
            "supplier_id",
            "supplier_name",
            col("order_id").alias("po_id"),
            col("order_name").alias("po_name"),
            col("known_id").alias("product_id"),
            "product_code",
            "product_name",
            round_amount("purchased").alias("qty_purchased"),
            round_amount("received").alias("qty_received"),
            "date_report",
            status.otherwise("received").alias("state"),
        )
    )


PURCHASE_VS_INBOUND = Snapshot(
    name="purchase_vs_inbound",
    schema=record(
        supplier_id=ID,
        supplier_name=TEXT,
        po_id=ID,
        po_name=TEXT,
        product_id=ID,
        product_code=TEXT,
        product_name=TEXT,
        qty_purchased=DOUBLE,
        qty_received=DOUBLE,
        state=TEXT,
        date_report=DATE,
    ),
    key=("supplier_id", "product_id", "date_report"),
    candidates=purchase_vs_inbound,
)

RECEIPTS_REPORT = Report("purchase_vs_inbound_report", "Purchases against Receipts")


def load_purchase_vs_inbound(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    recheck: bool = True,
) -> DataFrame:
    """Append the day's purchased and received quantities per supplier and product to the snapshot table."""
    return PURCHASE_VS_INBOUND.load_day(spark, source, as_of, output, recheck)


def purchase_vs_inbound_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    location: int = MAIN_STORE_LOCATION_ID,
) -> DataFrame:
    """Publish the day's receipt status for each purchase order and product."""
    period = Period.of_day(as_of)
    comparison = purchase_vs_inbound(Erp.open(spark, source), period, location)
    report_df = comparison.drop("supplier_id", "po_id", "product_id").withColumnRenamed(
        "po_name", "order_name"
    )
    return RECEIPTS_REPORT.publish(report_df, output, period.start)
