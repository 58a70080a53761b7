"""Delivery returns and product return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import coalesce_zero, cast_decimals_to_double
from stockroute.functions.workdays import DateLike, Period
from stockroute.operators.details import prefilter_and_join_details
from stockroute.plans.snapshot import Snapshot
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import DATE, DOUBLE, ID, TEXT, TIME, record


def delivery_returns(erp: Erp, period: Period) -> DataFrame:
    """Select the return lines in ``period`` that have a reason code and a matching order, agent and product."""
    returns = erp.return_lines.where(
        period.has_time("return_date") & col("reason_code").isNotNull()
    )
    orders = erp.among("sale_order", "id", returns.select("order_id")).orders
    return (
        prefilter_and_join_details(
            returns, orders.select("order_id", "order_name"), "order_id"
        )
        .join(erp.partners("agent"), "agent_id")
        .join(erp.products, "product_id")
        .selectExpr(
            "order_id AS so_id",
            "order_name AS so_name",
            "agent_id",
            "agent_name",
            "return_code AS return_no",
            "product_id",
            "product_code",
            "product_name",
            "product_returned_quantity",
            "product_returned_quantity * unit_sale_price AS product_return_value",
            "reason_code AS claim_origine",
            "create_date AS date_create",
            "date(return_date) AS date_report",
        )
    )


DELIVERY_RETURNS = Snapshot(
    name="delivery_returns",
    schema=record(
        so_id=ID,
        so_name=TEXT,
        agent_id=ID,
        agent_name=TEXT,
        return_no=TEXT,
        product_id=ID,
        product_code=TEXT,
        product_name=TEXT,
        product_returned_quantity=DOUBLE,
        product_return_value=DOUBLE,
        claim_origine=TEXT,
        date_create=TIME,
        date_report=DATE,
    ),
    key=("so_id", "product_id", "date_report"),
    candidates=delivery_returns,
)


def load_delivery_returns(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    recheck: bool = True,
) -> DataFrame:
    """Load the day's returned quantity, value and reason per order and product into the snapshot table."""
    return DELIVERY_RETURNS.load_day(spark, source, as_of, output, recheck)


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sold product's return rate and its top return reason by quantity.

    Duplicate return lines are counted once.
    """
    erp = Erp.open(spark, source)
    sales_totals = (
        erp.sold_lines.where(col("product_id").isNotNull() & (col("qty") > 0))
        .groupBy("product_id")
        .agg(F.sum("qty").alias("qty_sold"))
    )
    quantity = col("product_returned_quantity")
    reason = col("reason_code")
    return_totals = (
        erp.return_lines.drop("order_id")
        .where(quantity > 0)
        .distinct()
        .groupBy("product_id", reason)
        .agg(
            F.sum(quantity).alias("qty"),
            F.sum(quantity * col("unit_sale_price")).alias("value"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("qty").alias("qty_returned"),
            F.sum("value").alias("return_value"),
            min_by(reason, when(reason.isNotNull(), struct(-col("qty"), reason))).alias(
                "main_reason"
            ),
        )
    )
    return cast_decimals_to_double(
        sales_totals.join(return_totals, "product_id", "left")
    ).select(
        "product_id",
        "qty_sold",
        coalesce_zero("qty_returned").alias("qty_returned"),
        coalesce_zero("return_value").alias("return_value"),
        (coalesce_zero("qty_returned") / col("qty_sold")).alias("return_rate"),
        "main_reason",
    )
