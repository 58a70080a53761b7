"""Compare requisitioned quantities with purchased quantities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stockroute.defaults import REPORT_DATE, SEASON_END, SEASON_START
from stockroute.functions.amounts import (
    base_quantity,
    mean,
    coalesce_zero,
    round_amount,
    cast_decimals_to_double,
)
from stockroute.functions.workdays import (
    DateLike,
    Period,
    timestamp_to_date,
    parse_date,
    is_on_or_after,
    week_start,
)
from stockroute.plans.snapshot import Snapshot
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import DATE, DOUBLE, FLAG, ID, TEXT, record


def get_requisition_lines(erp: Erp, period: Period) -> DataFrame:
    """Return the period's requisition lines that have a unit of measure, with the requisition date as ``date_report``."""
    lines = erp.requisition_lines.where(
        period.has_time("requisition_date") & col("uom_name").isNotNull()
    )
    return lines.withColumn("date_report", timestamp_to_date("requisition_date"))


def get_approved_purchase_lines(erp: Erp, period: Period) -> DataFrame:
    """Return the period's approved purchase order lines, with the order creation date as ``date_report``."""
    lines = erp.purchase_lines.where(
        period.has_time("create_date") & (col("order_state") == "approved")
    )
    return lines.withColumn("date_report", timestamp_to_date("create_date"))


def _buying_status() -> Column:
    """Derive the purchase status from the unrounded totals. Purchases are ignored if the quantity to purchase is null."""
    purchased_qty = col("bought")
    required_qty = col("needed")
    qty_diff = F.round(when(purchased_qty > 0, purchased_qty) - required_qty, 2)
    has_no_surplus = (
        F.round(coalesce_zero(purchased_qty) - coalesce_zero(required_qty), 2) <= 0
    )
    return (
        when(qty_diff == 0, "purchased")
        .when(qty_diff < 0, "less purchased")
        .when(qty_diff > 0, "more purchased")
        .when(
            has_no_surplus & (round_amount("stock") >= round_amount("requested")),
            "purchase not required",
        )
        .otherwise("not purchased")
    )


def requisition_vs_purchase(erp: Erp, period: Period) -> DataFrame:
    """Compare requested and purchased quantities per day, categorised product and requested unit of measure.

    Requested quantities keep their original unit. Purchased quantities are in base units and are repeated on each
    row for the same product and day.
    """
    requisition_totals = (
        get_requisition_lines(erp, period)
        .groupBy("product_id", "date_report", "uom_name")
        .agg(
            F.sum("product_qty").alias("requested"),
            F.sum("qty_to_purchase").alias("needed"),
            F.sum("pending_in").alias("pending_in"),
            F.sum("pending_out").alias("pending_out"),
            mean("qty_available").alias("stock"),
        )
    )
    purchase_totals = (
        get_approved_purchase_lines(erp, period)
        .groupBy("product_id", "date_report")
        .agg(F.sum(base_quantity()).alias("bought"))
    )
    return (
        requisition_totals.join(purchase_totals, ["product_id", "date_report"], "left")
        .join(erp.products, "product_id")
        .join(erp.categories, "category_id")
        .select(
            "product_id",
            "product_code",
            "product_name",
            col("category").alias("product_categ_name"),
            "can_stock",
            round_amount("stock").alias("qoh"),
            "uom_name",
            round_amount("requested").alias("qty_ordered"),
            coalesce_zero("pending_out").alias("pending_out_qty"),
            coalesce_zero("pending_in").alias("pending_in_qty"),
            coalesce_zero("needed").alias("qty_2_purchase"),
            round_amount("bought").alias("qty_purchased"),
            "date_report",
            _buying_status().alias("state"),
        )
    )


REQUISITION_VS_PURCHASE = Snapshot(
    name="requisition_vs_purchase",
    schema=record(
        product_id=ID,
        product_code=TEXT,
        product_name=TEXT,
        product_categ_name=TEXT,
        can_stock=FLAG,
        qoh=DOUBLE,
        uom_name=TEXT,
        qty_ordered=DOUBLE,
        pending_out_qty=DOUBLE,
        pending_in_qty=DOUBLE,
        qty_2_purchase=DOUBLE,
        qty_purchased=DOUBLE,
        state=TEXT,
        date_report=DATE,
    ),
    key=("product_id", "date_report"),
    candidates=requisition_vs_purchase,
)

BUYERS_REPORT = Report(
    "requisition_vs_purchase_report",
    "Requisitions against Purchases",
    order=("product_code",),
)
REQUISITION_LINES_REPORT = Report(
    "requisition_lines_report",
    "Purchase Requisition Lines",
    order=("product_id",),
    hidden=("product_id",),
)


def load_requisition_vs_purchase(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    recheck: bool = True,
) -> DataFrame:
    """Append the day's requested and purchased quantities per product to the snapshot table."""
    return REQUISITION_VS_PURCHASE.load_day(spark, source, as_of, output, recheck)


def requisition_vs_purchase_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the buyers' report comparing the day's purchases with requisitions, per product and unit of measure."""
    period = Period.of_day(as_of)
    report_df = requisition_vs_purchase(Erp.open(spark, source), period).drop(
        "product_id"
    )
    column_renames = {
        "product_categ_name": "category",
        "pending_out_qty": "pending_out",
        "pending_in_qty": "pending_in",
        "qty_2_purchase": "qty_to_purchase",
    }
    return BUYERS_REPORT.publish(
        report_df.withColumnsRenamed(column_renames), output, period.start
    )


def new_requisition_lines(erp: Erp, day: date) -> DataFrame:
    """Return lines created on or after ``day`` that match a product, regardless of the requisition date."""
    erp = erp.within("purchase_requisition_line", "create_date", day)
    lines = erp.requisition_lines.where(is_on_or_after("create_date", day)).join(
        erp.products, "product_id"
    )
    return lines.select(
        "product_id",
        "product_name",
        "product_qty",
        "qty_available",
        "pending_out",
        "qty_to_purchase",
        "category",
    )


def requisition_lines_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the requisition lines created on or after ``as_of`` for buyers to process."""
    day = parse_date(as_of)
    return REQUISITION_LINES_REPORT.publish(
        new_requisition_lines(Erp.open(spark, source), day), output, day
    )


def compute_weekly_status_shares(snapshot_df: DataFrame) -> DataFrame:
    """Compute each status's share of the snapshot's product-days, per week and category."""
    weekly_totals = snapshot_df.groupBy(
        week_start("date_report").alias("week_start"), "product_categ_name", "state"
    ).agg(
        count("*").alias("product_days"),
        # Sum the stored doubles as decimals so that the result does not depend on summation order.
        *[
            F.sum(col(name).cast("decimal(28,3)")).alias(name)
            for name in ("qty_2_purchase", "qty_purchased")
        ],
    )
    week_category_window = Window.partitionBy("week_start", "product_categ_name")
    return weekly_totals.withColumn(
        "share", col("product_days") / F.sum("product_days").over(week_category_window)
    )


def purchase_status_trend(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    output: str | None = None,
) -> DataFrame:
    """Backfill the requisition snapshot for a period and return the weekly distribution of purchase statuses."""
    snapshot_df = REQUISITION_VS_PURCHASE.backfill(
        spark, source, Period.between(start, end), output
    )
    return cast_decimals_to_double(compute_weekly_status_shares(snapshot_df))
