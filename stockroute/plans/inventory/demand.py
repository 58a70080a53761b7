"""Pending customer demand and stock allocation to open orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from stockroute.codes import STORE_LOCATION_IDS
from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.functions.workdays import DateLike, parse_date
from stockroute.operators.details import prefilter_and_join_details
from stockroute.operators.frames import union_by_name
from stockroute.operators.sequences import Sequences
from stockroute.plans.inventory.ledger import build_stock_ledger
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

PENDING_DEMAND_REPORT = Report("pending_demand", "Pending Orders")


def get_pending_orders(erp: Erp, day: date) -> DataFrame:
    """Return in-progress orders that are due after ``day``."""
    return erp.orders_due(day + timedelta(days=1)).where(col("state") == "progress")


def pending_by_template(erp: Erp, day: date) -> DataFrame:
    """Sum pending quantity by template code, name and categories. Orders without lines fall into the all-null group."""
    return (
        prefilter_and_join_details(
            get_pending_orders(erp, day), erp.lines, "order_id", keep_empty=True
        )
        .groupBy("product_id")
        .agg(F.sum("qty").alias("qty"))
        .join(erp.catalogue, "product_id", "left")
        .groupBy(
            "tmpl_code",
            col("product_name").alias("tmpl_name"),
            "parent_category",
            "category",
        )
        .agg(F.sum("qty").alias("qty_pending"))
    )


def pending_demand(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish a report for buyers with the quantity of each product due for delivery after ``as_of``."""
    day = parse_date(as_of)
    return PENDING_DEMAND_REPORT.publish(
        pending_by_template(Erp.open(spark, source), day), output, day
    )


def pending_order_allocation(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Allocate stock on hand to pending order lines, earliest delivery first, and compute each line's shortfall."""
    erp = Erp.open(spark, source)
    day = parse_date(as_of)
    lines = (
        prefilter_and_join_details(get_pending_orders(erp, day), erp.lines, "order_id")
        .where(col("product_id").isNotNull() & (col("qty") > 0))
        .select("line_id", "order_id", "product_id", "date_delivery", "qty")
    )
    # Each product's stock row has a null date, so it sorts first. Order lines then subtract from the running sum.
    stock = (
        build_stock_ledger(erp, day, locations)
        .groupBy("product_id")
        .agg(greatest(F.sum("change"), lit(0)).alias("stock"))
    )
    allocation_queue = Sequences.of(
        union_by_name([lines, stock]),
        ["product_id"],
        ["date_delivery", "order_id", "line_id"],
    )
    shortfall = least("qty", greatest(-col("remaining"), lit(0)))
    return cast_decimals_to_double(
        allocation_queue.running_sums(remaining=coalesce("stock", -col("qty")))
        .rows.where(col("line_id").isNotNull())
        .select(
            *lines.columns,
            (col("qty") - shortfall).alias("allocated"),
            shortfall.alias("shortfall"),
        )
    )
