"""Streaming job that maintains stock balances from stock moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from stockroute.codes import SITE_LOCATION_IDS
from stockroute.functions.amounts import base_quantity, total, cast_decimals_to_double
from stockroute.streaming.runner import StreamJob, follows_edits


def compute_site_balances(
    moves: DataFrame, location_ids: Sequence[int] = SITE_LOCATION_IDS
) -> DataFrame:
    """Aggregate inbound, outbound and on-hand quantities per product and location.

    A transfer between two of ``location_ids`` counts towards both.
    """
    is_inbound = col("location_id") == col("location_dest_id")
    qty_in = total(when(is_inbound, col("qty")))
    qty_out = total(when(~is_inbound, col("qty")))
    return (
        moves.where(
            (col("state") == "done") & (col("location_id") != col("location_dest_id"))
        )
        .withColumn("qty", F.round(base_quantity(), 3))
        .dropna(subset=["product_id", "qty"])
        .withColumn("location_id", explode(array("location_id", "location_dest_id")))
        .where(col("location_id").isin(*location_ids))
        .groupBy("product_id", "location_id")
        .agg(
            qty_in.alias("qty_in"),
            qty_out.alias("qty_out"),
            (qty_in - qty_out).alias("on_hand"),
            count("*").alias("move_count"),
            F.max("write_date").alias("last_move"),
        )
    )


@follows_edits
def stream_stock_on_hand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain stock on hand per product and site. Each batch upserts only the balances that changed."""
    job = StreamJob(spark, source, "stream_stock_on_hand", output, every)
    columns = [
        "product_id",
        "location_id",
        "location_dest_id",
        "product_qty",
        "uom_factor",
        "state",
        "write_date",
    ]
    balance_updates = compute_site_balances(
        job.feed("stock_move", *columns, ready=col("state") == "done")
    )
    balances_table = job.keyed_table(
        "balances", balance_updates.schema, ["product_id", "location_id"]
    )
    job.run(balance_updates, balances_table.upsert)
    return cast_decimals_to_double(balances_table.read())
