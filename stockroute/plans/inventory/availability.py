"""Compare stock on hand plus same-day receipts with demand for the next delivery day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockroute.codes import (
    CROSS_DOCK_LOCATION_ID,
    DISPATCH_STATES,
    MAIN_STORE_LOCATION_ID,
)
from stockroute.defaults import PEAK_SATURDAY, REPORT_DATE, SEASON_END, SEASON_START
from stockroute.functions.amounts import (
    base_quantity,
    mean,
    coalesce_zero,
    round_amount,
)
from stockroute.functions.moves import is_inbound_move
from stockroute.functions.workdays import (
    DateLike,
    Period,
    timestamp_to_date,
    next_working_day,
)
from stockroute.operators.details import prefilter_and_join_details
from stockroute.plans.purchasing.requisitions import get_requisition_lines
from stockroute.plans.snapshot import Snapshot
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import DATE, DOUBLE, ID, TEXT, record


def available_vs_outbound(
    erp: Erp, period: Period, location: int = MAIN_STORE_LOCATION_ID
) -> DataFrame:
    """Return available and outbound quantities per day for each known product requisitioned that day.

    Stock is the average ``qty_available`` recorded on the requisition lines. Saturday and Sunday are both compared
    with Monday's demand.
    """
    stock = (
        get_requisition_lines(erp, period)
        .groupBy("product_id", "date_report")
        .agg(mean("qty_available").alias("stock"))
        .withColumn("date_delivery", next_working_day(col("date_report")))
    )
    inbound = (
        erp.within("stock_move", "scheduled_date", period.start, period.last)
        .done_moves.where(is_inbound_move(location) & period.has_time("scheduled_date"))
        .groupBy("product_id", timestamp_to_date("scheduled_date").alias("date_report"))
        .agg(F.sum(base_quantity()).alias("inbound"))
    )
    due_orders = erp.orders_due(
        next_working_day(period.start), next_working_day(period.last)
    )
    outbound = (
        prefilter_and_join_details(
            due_orders.where(col("state").isin(*DISPATCH_STATES)), erp.lines, "order_id"
        )
        .groupBy("product_id", "date_delivery")
        .agg(F.sum("qty").alias("outbound"))
    )
    return (
        stock.join(inbound, ["product_id", "date_report"], "left")
        .join(outbound, ["product_id", "date_delivery"], "left")
        .join(erp.products, "product_id")
        .select(
            "product_id",
            "product_code",
            "product_name",
            round_amount("stock").alias("qoh"),
            round_amount("inbound").alias("qty_inbound"),
            round_amount(coalesce_zero("stock") + coalesce_zero("inbound")).alias(
                "qty_available"
            ),
            round_amount("outbound").alias("qty_outbound"),
            "date_delivery",
            "date_report",
        )
    )


AVAILABLE_VS_OUTBOUND = Snapshot(
    name="available_vs_outbound",
    schema=record(
        product_id=ID,
        product_code=TEXT,
        product_name=TEXT,
        qoh=DOUBLE,
        qty_inbound=DOUBLE,
        qty_available=DOUBLE,
        qty_outbound=DOUBLE,
        date_delivery=DATE,
        date_report=DATE,
    ),
    key=("product_id", "date_report"),
    candidates=available_vs_outbound,
)

AVAILABILITY_REPORT = Report(
    "available_vs_outbound_report",
    "Available against Outbound",
    order=("product_code",),
)


def load_available_vs_outbound(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    recheck: bool = True,
) -> DataFrame:
    """Load one day of stock, receipts and next-day demand per requisitioned product into the snapshot table."""
    return AVAILABLE_VS_OUTBOUND.load_day(spark, source, as_of, output, recheck)


def backfill_available_vs_outbound(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    output: str | None = None,
) -> DataFrame:
    """Backfill the available vs. outbound snapshot table for a date range in a single run."""
    return AVAILABLE_VS_OUTBOUND.backfill(
        spark, source, Period.between(start, end), output
    )


def available_vs_outbound_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = PEAK_SATURDAY,
    output: str | None = None,
    location: int = CROSS_DOCK_LOCATION_ID,
) -> DataFrame:
    """Publish a report comparing stock plus same-day cross-dock receipts with demand for the next delivery day."""
    period = Period.of_day(as_of)
    availability = available_vs_outbound(Erp.open(spark, source), period, location)
    return AVAILABILITY_REPORT.publish(
        availability.drop("product_id"), output, period.start
    )
