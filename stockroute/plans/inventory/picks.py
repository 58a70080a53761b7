"""Product pick frequency for customer shipments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from stockroute.codes import CUSTOMER_LOCATION_ID, SITE_LOCATION_IDS
from stockroute.sources.erp import Erp, Source


def approx_fast_movers(
    spark: SparkSession,
    source: Source,
    locations: Sequence[int] = SITE_LOCATION_IDS,
    one_in: int = 5_000,
) -> DataFrame:
    """Find products that account for at least ``1 / one_in`` of a site's picks, so they can be slotted near dispatch.

    An approximation would suffice, but the counts are exact: with map-side partial aggregation, each task shuffles only
    one counter per site and product, so a sketch would save nothing.
    """
    is_customer_pick = col("location_id").isin(*locations) & (
        col("location_dest_id") == CUSTOMER_LOCATION_ID
    )
    pick_counts = (
        Erp.open(spark, source)
        .done_moves.where(
            is_customer_pick
            & col("product_id").isNotNull()
            & col("location_id").isNotNull()
        )
        .groupBy("location_id", "product_id")
        .agg(count("*").alias("picks"))
    )
    # Small enough to broadcast: at most one row per requested location.
    location_totals = broadcast(
        pick_counts.groupBy("location_id").agg(F.sum("picks").alias("total_picks"))
    )
    return pick_counts.join(location_totals, "location_id").where(
        col("picks") * one_in >= col("total_picks")
    )
