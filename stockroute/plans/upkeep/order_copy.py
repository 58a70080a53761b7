"""Maintain an offline replica of the orders by upserting batches of change records."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from stockroute.functions.amounts import total, cast_decimals_to_double
from stockroute.operators.frames import conform_to_schema, union_by_name
from stockroute.sinks.batch_tables import KeyedTable
from stockroute.sources.schemas import DATE, ID, INTEGER, MONEY, TEXT, TIME, record
from stockroute.storage import resolve_output_root

log = logging.getLogger(__name__)

ORDER_CHANGE_SCHEMA = record(
    order_id=ID,
    version=INTEGER,
    state=TEXT,
    partner_id=ID,
    date_delivery=DATE,
    amount_total=MONEY,
    changed_at=TIME,
)


class MergeCounts(NamedTuple):
    """Outcome counts for a merged batch. Changes superseded in the table or within the batch count as ignored."""

    inserted: int
    updated: int
    ignored: int


class OrderReplica:
    """Stores the highest version of each order. Merges are idempotent, and batches may arrive out of order."""

    def __init__(self, spark: SparkSession, output: str | None):
        self._table = KeyedTable(
            spark,
            f"{resolve_output_root(spark, output)}/order_copy",
            ORDER_CHANGE_SCHEMA,
            ["order_id"],
        )

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._table.read())

    def merge(self, changes: DataFrame) -> MergeCounts:
        """Upsert one batch atomically. Changes with a null order id or version are ignored."""
        changes = conform_to_schema(changes, ORDER_CHANGE_SCHEMA)
        incoming_df = changes.select(
            "order_id", struct(*ORDER_CHANGE_SCHEMA.names[1:]).alias("change")
        )
        stored_versions = self._table.read(touched_by=changes).selectExpr(
            "order_id", "version AS stored_version"
        )
        action = (
            when(col("order_id").isNull() | col("change.version").isNull(), None)
            .when(col("stored_version").isNull(), "insert")
            .when(col("change.version") > col("stored_version"), "update")
        )
        observation = Observation()
        self._table.upsert(
            union_by_name([incoming_df, stored_versions])
            .groupBy("order_id")
            .agg(
                F.max("change").alias("change"),
                count("change").alias("changes"),
                F.max("stored_version").alias("stored_version"),
            )
            .observe(
                observation,
                count_if(action == "insert").alias("inserted"),
                count_if(action == "update").alias("updated"),
                (total("changes") - count(action)).alias("ignored"),
            )
            .where(action.isNotNull())
            .select("order_id", "change.*")
        )
        counts = MergeCounts(**observation.get)
        log.info("Order changes: %d inserted, %d updated, %d ignored", *counts)
        return counts


def merge_order_changes(
    spark: SparkSession, changes: str, output: str | None = None
) -> DataFrame:
    """Merge the Parquet batch of order changes at the path ``changes`` into the replica and return its rows."""
    replica = OrderReplica(spark, output)
    replica.merge(spark.read.schema(ORDER_CHANGE_SCHEMA).parquet(changes))
    return replica.read()
