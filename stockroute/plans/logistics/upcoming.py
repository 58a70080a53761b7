"""Upcoming delivery reports: weekend routing, new agents and institutions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from stockroute.codes import BOOKED_STATES
from stockroute.defaults import REPORT_DATE
from stockroute.functions.profiles import explode_profiles
from stockroute.functions.workdays import (
    FRIDAY,
    DateLike,
    timestamp_to_date,
    next_working_day,
    parse_date,
)
from stockroute.operators.groups import join_aggregates
from stockroute.plans.line_listing import enrich_order_lines
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

# Partner tags that set the lead time: two working days for institutions, one for the others.
INSTITUTION_TAG = "Institution"
NEXT_DAY_TAGS = ("Vendor", "TBCs")

# Maximum number of orders for an agent to count as new.
NEW_AGENT_ORDER_THRESHOLD = 3

ROUTING_SHEET = Report("routing_sheet", "Routing Sheet", order=("-date_delivery",))
NEW_AGENT_REPORT = Report("new_agent_deliveries", "New Agent Deliveries")
INSTITUTION_REPORT = Report(
    "institution_deliveries",
    "Expected Institution Deliveries",
    order=("date_delivery",),
)


def routing_lines(erp: Erp, day: date, friday_only: bool = True) -> DataFrame:
    """Return one row per booked order line, agent profile and agent tag whose lead time matches the delivery date.

    The sheet is used for weekend planning, so it is only populated on Fridays unless ``friday_only`` is false.
    """
    next_day = next_working_day(day)
    second_day = next_working_day(next_day)
    is_report_day = lit(day.weekday() == FRIDAY or not friday_only)
    orders = erp.orders_due(next_day, second_day).where(
        is_report_day & col("state").isin(*BOOKED_STATES)
    )
    tag = col("tag")
    expected_date = when(tag == INSTITUTION_TAG, second_day).when(
        tag.isin(*NEXT_DAY_TAGS), next_day
    )
    lines = (
        enrich_order_lines(
            erp, orders, erp.products.join(erp.categories, "category_id", "left")
        )
        .withColumn("tag", explode("tags"))
        .where(col("date_delivery") == expected_date)
    )
    return explode_profiles(lines).select(
        "date_delivery",
        "agent_id",
        "agent_name",
        "location_name",
        "qty",
        "product_code",
        "line_name",
        col("weight").alias("unit_weight"),
        "tag",
        "agent_phone",
        "latitude",
        "longitude",
        "order_name",
        "route_name",
        "category",
    )


def routing_sheet(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    friday_only: bool = True,
) -> DataFrame:
    """Publish Friday's sheet of geocoded order lines: Monday's institution deliveries, then Saturday's vendor ones."""
    day = parse_date(as_of)
    return ROUTING_SHEET.publish(
        routing_lines(Erp.open(spark, source), day, friday_only), output, day
    )


def new_agent_lines(
    erp: Erp, day: date, max_orders: int = NEW_AGENT_ORDER_THRESHOLD
) -> DataFrame:
    """Return order lines due the day after ``day`` for agents with at most ``max_orders`` lifetime orders in any state.

    ``associate_name`` is the agent's mentor.
    """
    new_agents = (
        erp.orders.dropna(subset="agent_id")
        .groupBy("agent_id")
        .count()
        .where(col("count") <= max_orders)
    )
    tomorrow = day + timedelta(days=1)
    due_orders = join_aggregates(
        erp.orders_due(tomorrow, tomorrow), new_agents, ["agent_id"], "left_semi"
    )
    lines = enrich_order_lines(erp, due_orders, None, "mentor")
    return explode_profiles(lines).select(
        "date_order",
        "date_delivery",
        "agent_name",
        "agent_phone",
        col("mentor_name").alias("associate_name"),
        "order_name",
        "line_name",
        "qty",
        "price_unit",
        "sale_value",
        "route_name",
    )


def new_agent_deliveries(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    max_orders: int = NEW_AGENT_ORDER_THRESHOLD,
) -> DataFrame:
    """Publish tomorrow's deliveries to new agents, so that their first orders get extra attention."""
    day = parse_date(as_of)
    return NEW_AGENT_REPORT.publish(
        new_agent_lines(Erp.open(spark, source), day, max_orders), output, day
    )


def institution_order_counts(
    erp: Erp, day: date, offsets: Sequence[int] = (1, 2)
) -> DataFrame:
    """Count orders due ``offsets`` days ahead, in any state, by institution, creation date and delivery date.

    By convention an institution is an agent with a hyphen in its name.
    """
    institutions = erp.agents.where(col("is_agent") & col("agent_name").contains("-"))
    delivery_dates = [day + timedelta(days=offset) for offset in offsets]
    return (
        erp.orders_due(
            min(delivery_dates, default=day), max(delivery_dates, default=day)
        )
        .where(col("date_delivery").isin(delivery_dates))
        .groupBy(
            "agent_id",
            timestamp_to_date("create_date").alias("date_created"),
            "date_delivery",
        )
        .agg(count("*").alias("order_count"))
        .join(institutions, "agent_id")
        .select(
            col("agent_name").alias("institution"),
            "order_count",
            "date_created",
            "date_delivery",
        )
    )


def institution_deliveries(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    offsets: Sequence[int] = (1, 2),
) -> DataFrame:
    """Publish the number of orders due to each institution, by default over the next two days."""
    day = parse_date(as_of)
    return INSTITUTION_REPORT.publish(
        institution_order_counts(Erp.open(spark, source), day, offsets), output, day
    )
