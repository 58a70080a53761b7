"""Backfill the snapshot tables for past dates and copy them to the reporting database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from stockroute.arguments import Names, to_name_list
from stockroute.concurrency import map_concurrently
from stockroute.defaults import SEASON_END, SEASON_START
from stockroute.functions.amounts import total
from stockroute.functions.workdays import DateLike, Period
from stockroute.operators.frames import union_by_name
from stockroute.plans.inventory.availability import AVAILABLE_VS_OUTBOUND
from stockroute.plans.inventory.stock_history import STOCK_HISTORY
from stockroute.plans.logistics.manifest import DELIVERY_MANIFEST
from stockroute.plans.logistics.returns import DELIVERY_RETURNS
from stockroute.plans.purchasing.receipts import PURCHASE_VS_INBOUND
from stockroute.plans.purchasing.requisitions import REQUISITION_VS_PURCHASE
from stockroute.plans.sales.order_lines import CONFIRMED_ORDER_LINES
from stockroute.sinks.snapshot_parts import REPORT_DATE_COL
from stockroute.sources.database import Database
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root

# Maps each daily job name to its snapshot and the measure column whose daily total is used as a checksum.
SNAPSHOTS = {
    "load_confirmed_order_lines": (CONFIRMED_ORDER_LINES, "qty_ordered"),
    "load_requisition_vs_purchase": (REQUISITION_VS_PURCHASE, "qty_purchased"),
    "load_purchase_vs_inbound": (PURCHASE_VS_INBOUND, "qty_received"),
    "load_available_vs_outbound": (AVAILABLE_VS_OUTBOUND, "qty_outbound"),
    "load_delivery_manifest": (DELIVERY_MANIFEST, "qty_invoice"),
    "load_delivery_returns": (DELIVERY_RETURNS, "product_returned_quantity"),
    "load_stock_history": (STOCK_HISTORY, "avg_4_wk_sale"),
}


def validate_snapshot_names(snapshots: Names) -> list[str]:
    names = to_name_list(snapshots)
    if unknown := [name for name in names if name not in SNAPSHOTS]:
        raise ValueError(
            f"Unknown snapshot {unknown[0]!r}; choose from {', '.join(SNAPSHOTS)}"
        )
    return names


def backfill_snapshots(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    output: str | None = None,
    snapshots: Names = tuple(SNAPSHOTS),
) -> DataFrame:
    """Backfill the snapshots from ``start`` up to ``end`` and return the row count and checksum for each day.

    The result is equivalent to running each daily load, but each snapshot takes a single pass over the current source
    data. If interrupted, rerun the same date range.
    """
    names = validate_snapshot_names(snapshots)
    period = Period.between(start, end)
    erp = Erp.open(spark, source)
    output_root = resolve_output_root(spark, output)
    calendar = spark.range(1).select(explode(period.dates()).alias(REPORT_DATE_COL))

    def backfill_snapshot(name: str) -> DataFrame:
        snapshot, measure_col = SNAPSHOTS[name]
        stored_df = snapshot.backfill(spark, erp, period, output_root).select(
            REPORT_DATE_COL,
            lit(True).alias("stored"),
            col(measure_col).cast("decimal(28,3)").alias("measure"),
        )
        return union_by_name([stored_df, calendar]).withColumn("snapshot", lit(name))

    return (
        union_by_name(map_concurrently(spark, backfill_snapshot, names))
        .groupBy("snapshot", REPORT_DATE_COL)
        .agg(
            count("stored").alias("stored_rows"),
            total("measure").cast("double").alias("measure_total"),
        )
    )


def copy_snapshots_to_database(
    spark: SparkSession,
    start: DateLike,
    end: DateLike,
    output: str,
    snapshots: Names = tuple(SNAPSHOTS),
    database: str = "reporting",
) -> DataFrame:
    """Insert a period's new snapshot rows into database tables of the same names and return the insert counts."""
    names = validate_snapshot_names(snapshots)
    period = Period.between(start, end)
    target_db = Database.from_settings(spark, database)
    insert_counts = []
    for name in names:
        snapshot, _ = SNAPSHOTS[name]
        date_filter = (
            period.has_date(REPORT_DATE_COL)
            if REPORT_DATE_COL in snapshot.key
            else None
        )
        snapshot_df = snapshot.table(spark, output).read(period)
        insert_counts.append(
            (
                name,
                target_db.append_new(
                    snapshot_df, snapshot.name, snapshot.key, date_filter
                ),
            )
        )
    return spark.createDataFrame(insert_counts, "snapshot string, inserted bigint")
