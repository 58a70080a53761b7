"""Business calendar table for dashboards to join on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from stockroute.functions.amounts import coalesce_zero
from stockroute.functions.workdays import (
    BUSINESS_TIMEZONE,
    business_date,
    next_working_day,
    previous_working_day,
    roll_forward,
    weekday_name,
)
from stockroute.sources.erp import Erp, Source


def working_day_calendar(
    spark: SparkSession, source: Source, zone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Return each local date from the first order to the last, with its adjacent working days and order count."""
    date_col = col("business_date")
    orders = Erp.open(spark, source).orders.where(col("create_date").isNotNull())
    order_counts = orders.groupBy(
        business_date("create_date", zone).alias("business_date")
    ).count()
    calendar = order_counts.agg(
        sequence(F.min(date_col), F.max(date_col)).alias("days")
    ).select(explode("days"))
    daily_counts = calendar.toDF("business_date").join(
        order_counts, "business_date", "left"
    )
    return daily_counts.select(
        date_col,
        weekday_name(date_col).alias("weekday_name"),
        previous_working_day(date_col).alias("previous_working_day"),
        next_working_day(date_col).alias("next_working_day"),
        roll_forward(date_col).alias("rolled_day"),
        coalesce_zero("count").alias("order_count"),
    )
