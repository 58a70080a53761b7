"""Daily order line snapshot and warehouse reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockroute.arguments import Names, to_name_list
from stockroute.codes import BOOKED_STATES, INACTIVE_STATES
from stockroute.defaults import LAST_MONDAY, REPORT_DATE
from stockroute.functions.profiles import select_lowest_route, explode_profiles
from stockroute.functions.workdays import (
    DateLike,
    Period,
    parse_date,
    previous_working_day,
)
from stockroute.operators.details import prefilter_details
from stockroute.operators.groups import COPIES_COL
from stockroute.plans.line_listing import enrich_order_lines
from stockroute.plans.snapshot import Snapshot
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import DATE, DOUBLE, ID, TEXT, record

# Parent categories of the bulky goods that are dispatched separately.
FARM_AND_CONSTRUCTION_CATEGORIES = (
    "Farm Inputs & Equipment",
    "Construction Materials and Equipment",
)


def confirmed_order_lines(erp: Erp, period: Period | None = None) -> DataFrame:
    """Return one row per booked order line for orders dated in ``period``, or for all dated orders if it is ``None``.

    The reported agent is the partner of the user who entered the order. Lines with an unmatched dimension are dropped.
    The route is the lowest one of the order's agent; ``copies`` counts all of that agent's routes, so that the others
    are counted as duplicates.
    """
    orders = erp.orders.where(col("state").isin(*BOOKED_STATES))
    if period is None:
        orders = orders.where(col("date_order").isNotNull())
        lines = prefilter_details(erp.lines, orders.select("order_id"), "order_id")
    else:
        orders = orders.where(period.has_date("date_order"))
        erp = erp.around(orders)
        lines = erp.lines
    # Enrich orders and lines before joining them, to avoid shuffling order-level name columns with every line.
    enriched_orders = (
        orders.join(
            select_lowest_route(erp.agents.select("agent_id", "profiles"), COPIES_COL),
            "agent_id",
        )
        .join(erp.partners("user_partner"), "user_partner_id")
        .join(erp.partners("customer"), "customer_id")
    )
    enriched_lines = lines.join(erp.products, "product_id")
    return enriched_lines.join(enriched_orders, "order_id").selectExpr(
        "order_id AS so_id",
        "order_name AS so_name",
        "state AS so_state",
        "date_order",
        "date_delivery",
        "product_id",
        "product_code",
        "product_name",
        "qty AS qty_ordered",
        "user_partner_id AS agent_id",
        "user_partner_name AS agent_name",
        "customer_id",
        "customer_name",
        "route_id",
        "route_name",
        "line_id AS sol_id",
        "sale_value AS sol_value",
        "date_order AS date_report",
        COPIES_COL,
    )


CONFIRMED_ORDER_LINES = Snapshot(
    name="confirmed_order_lines",
    schema=record(
        so_id=ID,
        so_name=TEXT,
        so_state=TEXT,
        date_order=DATE,
        date_delivery=DATE,
        product_id=ID,
        product_code=TEXT,
        product_name=TEXT,
        qty_ordered=DOUBLE,
        agent_id=ID,
        agent_name=TEXT,
        customer_id=ID,
        customer_name=TEXT,
        route_id=ID,
        route_name=TEXT,
        sol_id=ID,
        sol_value=DOUBLE,
        date_report=DATE,
    ),
    key=("sol_id",),
    candidates=confirmed_order_lines,
)

WAREHOUSE_REPORT = Report(
    "warehouse_order_lines", "Orders for the Warehouse", order=("agent_name",)
)
CATEGORY_REPORT = Report(
    "farm_construction_order_lines",
    "Farming and Construction Orders",
    order=("agent_name",),
)


def load_confirmed_order_lines(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    recheck: bool = True,
) -> DataFrame:
    """Append the day's confirmed order lines, with value, agent, customer and route, to the snapshot table."""
    return CONFIRMED_ORDER_LINES.load_day(spark, source, as_of, output, recheck)


def reload_confirmed_order_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append late-arriving order lines to the snapshot table and return daily counts of new and existing rows."""
    return CONFIRMED_ORDER_LINES.table(spark, output).append_by_day(
        confirmed_order_lines(Erp.open(spark, source))
    )


def _get_previous_working_day_orders(erp: Erp, day: date) -> DataFrame:
    return erp.orders.where(
        (col("date_order") == previous_working_day(day))
        & ~col("state").isin(*INACTIVE_STATES)
    )


def lines_to_pick(erp: Erp, day: date) -> DataFrame:
    """Return one row per order line and agent profile for active orders placed on the working day before ``day``."""
    return explode_profiles(
        enrich_order_lines(
            erp, _get_previous_working_day_orders(erp, day), erp.products, "customer"
        )
    ).select(
        "order_name",
        "date_order",
        "date_delivery",
        "product_code",
        "product_name",
        "qty",
        "agent_name",
        "customer_name",
        "route_id",
        "sale_value",
    )


def get_category_order_lines(erp: Erp, day: date, parents: Names) -> DataFrame:
    """Like ``lines_to_pick``, but limited to products whose category is a direct child of one of ``parents``."""
    lines = enrich_order_lines(
        erp,
        _get_previous_working_day_orders(erp, day),
        erp.catalogue,
        "customer",
        keep_empty=False,
    )
    return explode_profiles(
        lines.where(col("parent_category").isin(to_name_list(parents)))
    ).select(
        "date_order",
        "date_delivery",
        "agent_name",
        "agent_phone",
        "customer_name",
        "order_name",
        "product_code",
        "product_name",
        "qty",
        "price_unit",
        "sale_value",
        "route_id",
        "route_name",
    )


def warehouse_order_lines(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = LAST_MONDAY,
    output: str | None = None,
) -> DataFrame:
    """Publish the previous working day's order lines for the warehouse."""
    day = parse_date(as_of)
    return WAREHOUSE_REPORT.publish(
        lines_to_pick(Erp.open(spark, source), day), output, day
    )


def farm_construction_order_lines(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    parents: Names = FARM_AND_CONSTRUCTION_CATEGORIES,
) -> DataFrame:
    """Publish the previous working day's order lines for farming and construction goods."""
    day = parse_date(as_of)
    return CATEGORY_REPORT.publish(
        get_category_order_lines(Erp.open(spark, source), day, parents), output, day
    )
