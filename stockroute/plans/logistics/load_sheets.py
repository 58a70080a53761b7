"""Route load sheets, used as the input to route planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    transform,
)

from stockroute.codes import LOST_STATES
from stockroute.defaults import PEAK_SATURDAY, PEAK_SUNDAY
from stockroute.functions.amounts import coalesce_zero, total, cast_decimals_to_double
from stockroute.functions.profiles import explode_profiles
from stockroute.functions.workdays import (
    DateLike,
    timestamp_to_date,
    parse_date,
    roll_forward,
)
from stockroute.plans.line_listing import enrich_order_lines
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

# Product code of the carriage charge, which is billed as a product but is not part of the physical load.
CARRIAGE_CODE = "KX001"

SHEET_COLUMNS = (
    "order_name",
    "date_order",
    "date_confirmed",
    "date_delivery",
    "product_code",
    "product_name",
    "qty",
    "agent_name",
    "customer_name",
    "route_id",
    "sale_value",
    "category",
    "parent_category",
    "weight",
    "route_name",
    "latitude",
    "longitude",
    "region_name",
    "agent_id",
    "location_id",
    "location_name",
)

LOAD_SHEET = Report("route_load_sheet", "Route Load Sheet", order=("agent_name",))
REDELIVERY_SHEET = Report(
    "route_load_with_redeliveries",
    "Route Load Sheet with Redeliveries",
    order=("agent_name",),
)
TRUE_WEIGHT_SHEET = Report(
    "route_load_true_weights",
    "Route Load Sheet with True Weights",
    order=("agent_name",),
)


def _build_sheet_lines(erp: Erp, orders: DataFrame) -> DataFrame:
    """Return one row per order line and agent profile. ``agent_id`` and ``known_product`` are null if unmatched."""
    lines = explode_profiles(enrich_order_lines(erp, orders, erp.catalogue, "customer"))
    return lines.withColumns(
        {
            "agent_id": col("known_agent"),
            "date_confirmed": timestamp_to_date("confirmation_date"),
        }
    )


def _aggregate_sheet_lines(
    lines: DataFrame, weight_by_quantity: bool, *extra_keys: str
) -> DataFrame:
    """Sum the lines per order, product, distinct profile and ``extra_keys``, multiplying each line by ``trips``."""
    amounts = {
        "qty": col("qty"),
        "sale_value": col("sale_value"),
        "weight": col("weight") * col("qty") if weight_by_quantity else col("weight"),
    }
    return (
        lines.groupBy(
            "order_id",
            "known_product",
            *extra_keys,
            *[name for name in SHEET_COLUMNS if name not in amounts],
        )
        .agg(
            *[
                total(amount * col("trips")).alias(name)
                for name, amount in amounts.items()
            ]
        )
        .select(*SHEET_COLUMNS)
    )


def loads_due(erp: Erp, day: date, weight_by_quantity: bool = False) -> DataFrame:
    """Return quantity, value and weight per order, product and agent profile for the sales due on ``day``.

    Sunday rolls forward to Monday. A line's weight is its product's unit weight unless ``weight_by_quantity`` is set.
    """
    orders = erp.orders_due(roll_forward(day), roll_forward(day)).where(
        col("state") == "sale"
    )
    return _aggregate_sheet_lines(
        _build_sheet_lines(erp, orders).withColumn("trips", lit(1)), weight_by_quantity
    )


def get_loads_due_or_rescheduled(
    erp: Erp,
    day: date,
    exclude_code: str = CARRIAGE_CODE,
    weight_by_quantity: bool = False,
    distinct_redeliveries: bool = False,
) -> DataFrame:
    """Like ``loads_due``, but for the goods of all active orders due on ``day`` and of any order rescheduled to it.

    A rescheduled order counts once per logged redelivery, unless ``distinct_redeliveries`` is set. An order that is
    both due and rescheduled is aggregated separately for each case, and identical result rows are deduplicated.
    """
    delivery_day = roll_forward(day)
    is_due = (col("date_delivery") == delivery_day) & ~col("state").isin(
        "draft", *LOST_STATES
    )
    logged_count = coalesce_zero(
        array_size(
            F.filter(
                "redelivery_dates",
                lambda redelivery_date: redelivery_date == delivery_day,
            )
        )
    )
    redelivery_trips = (
        least(logged_count, lit(1)) if distinct_redeliveries else logged_count
    )
    scheduled_trips = (is_due & (col("product_code") != exclude_code)).cast("int")
    orders = erp.within(
        "sale_order", ["date_delivery", "redelivery_dates"], delivery_day, delivery_day
    ).orders
    lines = (
        _build_sheet_lines(
            erp, orders.where(is_due | array_contains("redelivery_dates", delivery_day))
        )
        .select(
            "*",
            posexplode(array(scheduled_trips, redelivery_trips)).alias(
                "reason", "trips"
            ),
        )
        .where(col("trips") > 0)
    )
    return _aggregate_sheet_lines(lines, weight_by_quantity, "reason").distinct()


def route_load_sheet(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = PEAK_SATURDAY,
    output: str | None = None,
    weight_by_quantity: bool = False,
) -> DataFrame:
    """Write the route load sheet of goods and coordinates for the delivery day ``as_of``."""
    day = parse_date(as_of)
    return LOAD_SHEET.publish(
        loads_due(Erp.open(spark, source), day, weight_by_quantity), output, day
    )


def route_load_with_redeliveries(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = PEAK_SUNDAY,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the route load sheet for the delivery day ``as_of``, including rescheduled orders.

    ``options`` are passed to ``get_loads_due_or_rescheduled``.
    """
    day = parse_date(as_of)
    return REDELIVERY_SHEET.publish(
        get_loads_due_or_rescheduled(Erp.open(spark, source), day, **options),
        output,
        day,
    )


def route_load_true_weights(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = PEAK_SUNDAY,
    output: str | None = None,
) -> DataFrame:
    """Write the vehicle loading sheet, with unit weights multiplied by quantity and redeliveries deduplicated."""
    day = parse_date(as_of)
    loads = get_loads_due_or_rescheduled(
        Erp.open(spark, source),
        day,
        weight_by_quantity=True,
        distinct_redeliveries=True,
    )
    return TRUE_WEIGHT_SHEET.publish(loads, output, day)


def travel_days() -> Column:
    """Return an order's distinct planned and rescheduled delivery dates, with Sundays rolled forward to Monday."""
    delivery_dates = array_append(
        coalesce("redelivery_dates", array()), col("date_delivery")
    )
    return array_distinct(transform(array_compact(delivery_dates), roll_forward))


def daily_route_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the load per route and delivery day, using unit weight times quantity and deduplicated redeliveries."""
    erp = Erp.open(spark, source)
    order_totals = (
        erp.lines.join(erp.products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("sale_value").alias("sale_value"),
            F.sum(col("qty") * col("weight")).alias("weight_kg"),
        )
    )
    is_original_date = col("load_date").eqNullSafe(roll_forward(col("date_delivery")))
    return cast_decimals_to_double(
        erp.confirmed_orders.join(order_totals, "order_id", "left")
        .join(erp.agent_routes, "agent_id", "left")
        .withColumn("load_date", explode(travel_days()))
        .groupBy("load_date", "route_id")
        .agg(
            count("*").alias("order_count"),
            count_if(~is_original_date).alias("redelivery_count"),
            count_distinct("agent_id").alias("stop_count"),
            total("sale_value").alias("sale_value"),
            total("weight_kg").alias("weight_kg"),
        )
    )
