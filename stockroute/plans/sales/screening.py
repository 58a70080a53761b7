"""Flag high-value, repeat and duplicate orders for phone verification before dispatch."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, xxhash64

from stockroute.arguments import Names, to_name_list
from stockroute.codes import LOST_STATES
from stockroute.concurrency import map_concurrently
from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.functions.profiles import explode_profiles
from stockroute.functions.workdays import (
    DateLike,
    Period,
    start_of_day,
    parse_date,
    previous_working_day,
)
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import join_aggregates, find_oversized_groups
from stockroute.plans.line_listing import enrich_order_lines
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root, materialize

# Order totals and product list prices above these thresholds are flagged as high value.
HIGH_ORDER_TOTAL_THRESHOLD = 10_000
HIGH_LIST_PRICE_THRESHOLD = 6_000

HIGH_VALUE_REPORT = Report("high_value_orders", "High Value Orders and Products")
REPEAT_ORDERS_REPORT = Report(
    "repeat_order_customers",
    "Multiple Orders Customers",
    order=("customer_id",),
    hidden=("customer_id",),
)


def _build_call_sheet(erp: Erp, orders: DataFrame, keep_empty: bool) -> DataFrame:
    lines = enrich_order_lines(
        erp, orders, erp.products, "customer", "associate", keep_empty=keep_empty
    )
    return explode_profiles(lines).select(
        "date_delivery",
        "order_name",
        "product_code",
        "product_name",
        "list_price",
        "qty",
        "amount_total",
        "agent_name",
        "agent_phone",
        "customer_phone",
        "associate_name",
        "route_name",
    )


def large_order_lines(
    erp: Erp, day: date, state: str = "draft", above: float = HIGH_ORDER_TOTAL_THRESHOLD
) -> DataFrame:
    """Return all lines of the previous working day's orders whose total exceeds ``above``, once per agent profile."""
    orders = erp.orders.where(
        (col("state") == state)
        & (col("date_order") == previous_working_day(day))
        & (col("amount_total") > above)
    )
    return _build_call_sheet(erp, orders, keep_empty=True)


def expensive_product_lines(
    erp: Erp, day: date, state: str = "draft", above: float = HIGH_LIST_PRICE_THRESHOLD
) -> DataFrame:
    """Return the previous day's order lines whose list price exceeds ``above``, once per agent profile.

    This uses the previous calendar day, even if it is a Sunday.
    """
    orders = erp.orders.where(
        (col("state") == state) & (col("date_order") == day - timedelta(days=1))
    )
    return _build_call_sheet(erp, orders, keep_empty=False).where(
        col("list_price") > above
    )


def high_value_orders(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    states: Names = ("draft", "sale"),
    order_limit: float = HIGH_ORDER_TOTAL_THRESHOLD,
    price_limit: float = HIGH_LIST_PRICE_THRESHOLD,
) -> DataFrame:
    """Publish a call sheet per order state, with sections for high-value orders and high-value products."""
    erp = Erp.open(spark, source)
    day = parse_date(as_of)
    output_root = resolve_output_root(spark, output)

    def publish_call_sheet(state: str) -> DataFrame:
        sections = {
            "High Value Orders": large_order_lines(erp, day, state, order_limit),
            "High Value Products": expensive_product_lines(
                erp, day, state, price_limit
            ),
        }
        return union_by_name(
            section_df.select(
                lit(state).alias("state"), lit(title).alias("section"), "*"
            )
            for title, section_df in HIGH_VALUE_REPORT.publish_sections(
                sections, output_root, day, state
            ).items()
        )

    return union_by_name(
        map_concurrently(spark, publish_call_sheet, to_name_list(states))
    )


def repeat_customer_lines(
    erp: Erp, day: date, min_orders: int = 2, whole_day: bool = False
) -> DataFrame:
    """Return the lines of all orders confirmed on ``day`` for customers with at least ``min_orders`` such orders.

    Only nightly confirmations, which are timestamped at midnight, count towards the threshold unless ``whole_day`` is
    set. The reported associate is the one assigned to the agent.
    """
    confirmed_orders = erp.orders_confirmed_in(Period.of_day(day)).where(
        col("customer_id").isNotNull()
    )
    eligible_orders = (
        confirmed_orders
        if whole_day
        else confirmed_orders.where(col("confirmation_date") == start_of_day(day))
    )
    repeat_customers = find_oversized_groups(
        eligible_orders, ["customer_id"], min_orders - 1
    )
    lines = enrich_order_lines(
        erp, confirmed_orders, erp.products, "customer", "mentor"
    )
    return join_aggregates(
        lines, repeat_customers, ["customer_id"], "left_semi"
    ).select(
        "customer_id",
        "customer_name",
        "customer_phone",
        "agent_name",
        "agent_phone",
        col("mentor_name").alias("associate_name"),
        "order_name",
        "tmpl_code",
        col("product_name").alias("tmpl_name"),
        "list_price",
        "qty",
        "amount_total",
        "date_order",
        "date_delivery",
    )


def repeat_order_customers(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    min_orders: int = 2,
    whole_day: bool = False,
) -> DataFrame:
    """Publish the order lines of customers with multiple orders confirmed on the same day."""
    day = parse_date(as_of)
    lines = repeat_customer_lines(Erp.open(spark, source), day, min_orders, whole_day)
    return REPEAT_ORDERS_REPORT.publish(lines, output, day)


def compute_basket_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each order's ``line_count`` and a ``basket`` fingerprint that is independent of line order.

    The fingerprint concatenates three sums of independent 64-bit hashes of product and quantity. Sums support partial
    aggregation, so an order's lines are never collected in one place, and the chance of all three colliding is negligible.
    """
    hash_cols = [isnull("product_id"), "product_id", isnull("qty"), "qty"]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_cols).cast("decimal(20,0)"))
        for seed in range(3)
    ]
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"), concat_ws(" ", *hash_sums).alias("basket")
    )


def duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicate orders: those with the same customer, date, products and quantities as an earlier order."""
    erp = Erp.open(spark, source)
    dedup_keys = ["customer_id", "date_order", "line_count", "basket"]
    orders = materialize(
        erp.orders.where(~col("state").isin(*LOST_STATES))
        .dropna(subset=["customer_id", "date_order"])
        .join(compute_basket_fingerprints(erp.lines), "order_id")
        .select("order_id", "amount_total", *dedup_keys)
    )
    duplicate_groups = (
        orders.groupBy(*dedup_keys)
        .agg(F.min("order_id").alias("original_order_id"), count("*").alias("sent"))
        .where(col("sent") > 1)
    )
    return cast_decimals_to_double(
        join_aggregates(orders, duplicate_groups, dedup_keys)
        .where(col("order_id") != col("original_order_id"))
        .select(
            "order_id",
            "original_order_id",
            "customer_id",
            "date_order",
            "line_count",
            "amount_total",
        )
    )
