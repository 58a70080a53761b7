"""Reports on layaway orders, which customers pay for in instalments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    datediff,
    greatest,
    lit,
    when,
)

from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import coalesce_zero, total, cast_decimals_to_double
from stockroute.functions.workdays import (
    DateLike,
    Period,
    timestamp_to_date,
    parse_date,
)
from stockroute.operators.details import filter_headers_with_details
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

LAYAWAY_REPORT = Report(
    "layaway_orders", "Layaway Orders", order=("agent_name", "order_name")
)


def amount_paid(payments: Column | str) -> Column:
    """Sum the amounts in a payments array, returning 0 if it is null or empty."""
    sum_type = "decimal(28,2)"
    return coalesce_zero(
        aggregate(
            payments,
            lit(0).cast(sum_type),
            lambda acc, payment: (acc + coalesce_zero(payment["amount"])).cast(
                sum_type
            ),
        )
    )


def payments_through(day: date) -> Column:
    """Filter the ``payments`` array to entries with a non-null amount dated on or before ``day``."""
    return F.filter(
        "payments",
        lambda payment: payment["amount"].isNotNull()
        & (payment["payment_date"] <= day),
    )


def confirmed_layaways(erp: Erp, day: date) -> DataFrame:
    """Return layaway orders confirmed on ``day`` that have lines and a matching customer and user partner.

    The user partner is reported as the agent.
    """
    orders = erp.orders_confirmed_in(Period.of_day(day)).where(
        col("islayaway") & (col("state") == "sale")
    )
    erp = erp.around(orders)
    return (
        filter_headers_with_details(orders, erp.lines, "order_id")
        .join(erp.partners("user_partner"), "user_partner_id")
        .join(erp.partners("customer"), "customer_id")
        .join(erp.partners("associate"), "associate_id", "left")
        .select(
            "order_id",
            "order_name",
            col("user_partner_id").alias("agent_id"),
            col("user_partner_name").alias("agent_name"),
            "customer_id",
            "customer_name",
            col("associate_name").alias("salesperson"),
            "date_order",
            timestamp_to_date("confirmation_date").alias("date_confirmed"),
            "date_delivery",
            "amount_total",
            amount_paid("payments").alias("prepayments"),
        )
    )


def layaway_orders(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the day's confirmed layaway orders with their prepaid amounts."""
    day = parse_date(as_of)
    return LAYAWAY_REPORT.publish(
        confirmed_layaways(Erp.open(spark, source), day), output, day
    )


def layaway_balances(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    stale_days: int = 30,
) -> DataFrame:
    """Aggregate open layaway balances per agent, with a subtotal for orders inactive for more than ``stale_days``."""
    day = parse_date(as_of)
    balance = col("amount_total") - col("paid")
    last_activity = greatest("date_order", array_max("payments.payment_date"))
    return cast_decimals_to_double(
        Erp.open(spark, source)
        .confirmed_orders.where(col("islayaway") & (col("date_order") <= day))
        .withColumn("payments", payments_through(day))
        .withColumn("paid", amount_paid("payments"))
        .where(balance > 0)
        .groupBy("agent_id")
        .agg(
            count("*").alias("open_orders"),
            F.sum("paid").alias("paid"),
            F.sum(balance).alias("outstanding"),
            total(when(datediff(lit(day), last_activity) > stale_days, balance)).alias(
                "stale_outstanding"
            ),
            F.min("date_order").alias("oldest_order"),
        )
    )
