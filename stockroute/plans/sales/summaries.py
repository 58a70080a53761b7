"""Sales and customer aggregates by depot, route and week."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    sequence,
    when,
)

from stockroute.defaults import SEASON_END, SEASON_START
from stockroute.functions.amounts import total, cast_decimals_to_double
from stockroute.functions.workdays import DateLike, Period, week_start
from stockroute.operators.frames import union_by_name
from stockroute.plans.sales.screening import HIGH_ORDER_TOTAL_THRESHOLD
from stockroute.sources.erp import Erp, Source

# A HyperLogLog sketch with 2^14 registers typically has a relative error below 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by depot, route and parent category, with subtotals and a grand total.

    ``rollup_level`` is the number of dimensions a row is grouped by, which distinguishes subtotals from null values.
    """
    erp = Erp.open(spark, source)
    dimensions = ["region_name", "route_id", "parent_category"]
    # An order has one route but can span categories, so flag one row per order to avoid double-counting in subtotals.
    is_first_order_row = (
        row_number().over(Window.partitionBy("order_id").orderBy("parent_category"))
        == 1
    )
    order_category_sales = (
        erp.lines.join(erp.catalogue, "product_id", "left")
        .groupBy("order_id", "parent_category")
        .agg(F.sum("sale_value").alias("sale_value"))
        .withColumn("counts_order", is_first_order_row)
        .join(erp.confirmed_orders, "order_id")
        .join(erp.agent_routes, "agent_id", "left")
    )
    # Pre-aggregate by customer to turn the distinct count into a plain count and spread skewed groups across tasks.
    rollup_level = len(dimensions) - sum(grouping(name) for name in dimensions)
    customer_rollup = order_category_sales.groupingSets(
        [["customer_id", *dimensions[:depth]] for depth in range(len(dimensions) + 1)],
        "customer_id",
        *dimensions,
    ).agg(
        rollup_level.alias("rollup_level"),
        when(rollup_level == len(dimensions), count("*"))
        .otherwise(count_if("counts_order"))
        .alias("orders"),
        F.sum("sale_value").alias("sale_value"),
    )
    grand_total_placeholder = spark.range(1).select(lit(0).alias("rollup_level"))
    return cast_decimals_to_double(
        union_by_name([customer_rollup, grand_total_placeholder])
        .groupBy("rollup_level", *dimensions)
        .agg(
            total("orders").alias("order_count"),
            count("customer_id").alias("customer_count"),
            total("sale_value").alias("sale_value"),
        )
    )


def approx_rolling_customers(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    days: int = 30,
) -> DataFrame:
    """Estimate the distinct customer count per depot and day over a trailing window of ``days`` days.

    Orders are scanned once into a HyperLogLog sketch per depot and day; only the sketches are replicated across windows.
    """
    erp = Erp.open(spark, source)
    period = Period.between(start, end)
    scan_period = Period(period.start - timedelta(days=days - 1), period.end)
    return (
        erp.confirmed_orders.where(
            scan_period.has_date("date_order") & col("customer_id").isNotNull()
        )
        .join(erp.agent_routes, "agent_id", "left")
        .groupBy("region_name", "date_order")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "report_date",
            explode(sequence("date_order", date_add("date_order", days - 1))),
        )
        .where(period.has_date("report_date"))
        .groupBy("region_name", "report_date")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, limit: float = HIGH_ORDER_TOTAL_THRESHOLD
) -> DataFrame:
    """Estimate order value percentiles per state and week, to check that the high-value ``limit`` is still appropriate."""
    amount = col("amount_total")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        amount.cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        Erp.open(spark, source)
        .orders.where(col("date_order").isNotNull() & amount.isNotNull())
        .groupBy("state", week_start("date_order").alias("week_start"))
        .agg(
            count("*").alias("order_count"),
            count_if(amount > limit).alias("above_limit"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
