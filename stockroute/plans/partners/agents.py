"""Agent network analytics: cohort retention and nearest-agent lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from stockroute.functions.geo import to_cartesian, is_located
from stockroute.functions.profiles import first_matching_profile
from stockroute.functions.workdays import week_start
from stockroute.operators.nearest import find_nearest_within_radius
from stockroute.sources.erp import Erp, Source

PICKUP_RADIUS_M = 5_000


def get_geolocated_partners(erp: Erp) -> DataFrame:
    """Return partners with valid coordinates, taken from the first profile that has them."""
    return (
        erp.table("res_partner")
        .select(
            col("id").alias("partner_id"),
            "is_agent",
            first_matching_profile(is_located).alias("place"),
        )
        .where(col("place").isNotNull())
        .select(
            "partner_id",
            col("is_agent").eqNullSafe(True).alias("is_agent"),
            "place.latitude",
            "place.longitude",
        )
    )


def nearest_agent(
    spark: SparkSession, source: Source, radius_m: int = PICKUP_RADIUS_M
) -> DataFrame:
    """Find each geolocated customer's nearest agent as a pickup point; null if none is within ``radius_m``."""
    partners = get_geolocated_partners(Erp.open(spark, source)).withColumns(
        to_cartesian()
    )
    customers = partners.where(~col("is_agent")).withColumnRenamed(
        "partner_id", "seeker"
    )
    agents = partners.where("is_agent").withColumnRenamed("partner_id", "target")
    matched = customers.select("seeker").join(
        find_nearest_within_radius(customers, agents, radius_m), "seeker", "left"
    )
    return matched.withColumnsRenamed({"seeker": "partner_id", "target": "agent_id"})


def agent_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly agent retention, with cohorts defined by the week of the first confirmed order."""
    # Both windows run over weekly aggregates, so each partition has at most one row per calendar week.
    first_week = F.min("week").over(Window.partitionBy("agent_id"))
    cohort_size = F.max("active_agents").over(Window.partitionBy("cohort_week"))
    return (
        Erp.open(spark, source)
        .confirmed_orders.where(
            col("agent_id").isNotNull() & col("date_order").isNotNull()
        )
        .groupBy("agent_id", week_start("date_order").alias("week"))
        .agg(count("*").alias("orders"))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_agents"), F.sum("orders").alias("order_count"))
        .select(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
            cohort_size.alias("cohort_size"),
            "active_agents",
            "order_count",
            (col("active_agents") / cohort_size).alias("retention"),
        )
    )
