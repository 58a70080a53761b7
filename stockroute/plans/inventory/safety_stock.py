"""Safety stock and reorder points based on historical demand and supplier lead times."""

from __future__ import annotations

from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, greatest, lit, sqrt, var_pop

from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.functions.workdays import (
    DateLike,
    Period,
    timestamp_to_date,
    parse_date,
)
from stockroute.operators.details import prefilter_and_join_details
from stockroute.plans.inventory.replenishment import active_reorder_rule
from stockroute.plans.purchasing.suppliers import get_purchase_line_receipts
from stockroute.sources.erp import Erp, Source


def safety_stock_levels(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    days: int = 56,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute safety stock and a suggested reorder point for each stocked product, alongside its current minimum.

    ``suggested_min`` covers lead time demand with probability ``service_level``, accounting for the variance of both
    daily demand and lead time. Demand is measured over the ``days`` before ``as_of``, including zero-demand days.
    Products with no demand in that window, or no purchase received before ``as_of``, are excluded.
    """
    erp = Erp.open(spark, source)
    day = parse_date(as_of)
    recent_orders = erp.confirmed_orders.where(
        Period(day - timedelta(days=days), day).has_date("date_order")
    )
    units = col("units")
    lead_time = datediff("arrival", timestamp_to_date("date_order"))
    demand_stats = (
        prefilter_and_join_details(recent_orders, erp.lines, "order_id")
        .where(col("qty") > 0)
        .groupBy("product_id", "date_order")
        .agg(F.sum("qty").cast("double").alias("units"))
        .groupBy("product_id")
        .agg(
            (F.sum(units) / days).alias("daily_demand"),
            (F.sum(units * units) / days).alias("mean_square"),
        )
    )
    lead_time_stats = (
        get_purchase_line_receipts(erp)
        .where((col("arrival") < day) & (lead_time >= 0))
        .groupBy("product_id")
        .agg(
            avg(lead_time).alias("lead_days"), var_pop(lead_time).alias("lead_variance")
        )
    )
    avg_demand = col("daily_demand")
    avg_lead_time = col("lead_days")
    variance = avg_lead_time * greatest(
        col("mean_square") - avg_demand * avg_demand, lit(0.0)
    ) + avg_demand * avg_demand * col("lead_variance")
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(variance)
    return cast_decimals_to_double(
        erp.products.where("can_stock")
        .join(demand_stats, "product_id")
        .join(lead_time_stats, "product_id")
        .select(
            "product_id",
            "product_code",
            avg_demand,
            avg_lead_time,
            safety_stock.alias("safety_stock"),
            (avg_demand * avg_lead_time + safety_stock).alias("suggested_min"),
            active_reorder_rule()["product_min_qty"].alias("min_qty"),
        )
    )
