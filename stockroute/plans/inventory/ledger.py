"""Stock balances, stockouts and stock ageing derived from the stock move ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from stockroute.codes import STORE_LOCATION_IDS
from stockroute.defaults import REPORT_DATE, SEASON_END, SEASON_START
from stockroute.functions.amounts import base_quantity, total, cast_decimals_to_double
from stockroute.functions.moves import is_inbound_move, leaves
from stockroute.functions.workdays import (
    DateLike,
    Period,
    is_before,
    timestamp_to_date,
    start_of_day,
    parse_date,
)
from stockroute.operators.frames import union_by_name
from stockroute.operators.sequences import Sequences
from stockroute.sources.erp import Erp, Source


def build_stock_ledger(
    erp: Erp, end_date: date | None, locations: Sequence[int] = STORE_LOCATION_IDS
) -> DataFrame:
    """Return completed moves into or out of ``locations`` up to ``end_date`` inclusive, or for all dates if None.

    ``qty`` is in base units. ``change`` is the signed quantity, negative for outbound moves.
    """
    qty = F.round(base_quantity(), 3)
    is_inbound = is_inbound_move(*locations)
    date_filter = (
        isnotnull("write_date")
        if end_date is None
        else is_before("write_date", end_date + timedelta(days=1))
    )
    return (
        erp.done_moves.where((is_inbound | leaves(*locations)) & date_filter)
        .where(
            col("product_id").isNotNull()
            & col("product_qty").isNotNull()
            & (col("uom_factor") != 0)
        )
        .withColumns({"inward": is_inbound, "qty": qty})
        .select(
            "move_id",
            "product_id",
            "purchase_line_id",
            "sale_id",
            "write_date",
            "inward",
            "qty",
        )
        .withColumn("change", when(col("inward"), col("qty")).otherwise(-col("qty")))
    )


def compute_balance_changes(
    erp: Erp, period: Period, locations: Sequence[int] = STORE_LOCATION_IDS
) -> DataFrame:
    """Return inflow, outflow and the ``closing`` balance, valid through ``last_day``, per product and day with moves.

    Moves before the period are rolled into the first day's opening balance. Each window partition therefore has at
    most one row per day of the period, regardless of how many moves the product has.
    """
    in_period = col("write_date") >= start_of_day(period.start)
    product_window = Window.partitionBy("product_id").orderBy("first_day")
    return (
        build_stock_ledger(erp, period.last, locations)
        .groupBy(
            "product_id",
            greatest(timestamp_to_date("write_date"), lit(period.start)).alias(
                "first_day"
            ),
        )
        .agg(
            total(when(in_period & col("inward"), col("qty"))).alias("inflow"),
            total(when(in_period & ~col("inward"), col("qty"))).alias("outflow"),
            F.sum("change").alias("change"),
        )
        .where(period.has_date("first_day"))
        .withColumns(
            {
                "closing": F.sum("change").over(product_window),
                "last_day": coalesce(
                    date_sub(lead("first_day").over(product_window), 1),
                    lit(period.last),
                ),
            }
        )
    )


def daily_stock_balance(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Return each product's daily inflow, outflow and closing stock since its first move, including days with none."""
    changes = compute_balance_changes(
        Erp.open(spark, source), Period.between(start, end), locations
    )
    daily_balances = changes.withColumn(
        "stock_date", explode(sequence("first_day", "last_day"))
    )
    is_change_day = col("stock_date") == col("first_day")
    flow_cols = [
        when(is_change_day, col(flow)).otherwise(0).alias(flow)
        for flow in ("inflow", "outflow")
    ]
    return cast_decimals_to_double(
        daily_balances.select("product_id", "stock_date", *flow_cols, "closing")
    )


def stockout_spells(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Find each run of consecutive days on which a product's closing stock was zero or negative."""
    period = Period.between(start, end)
    # Gaps and islands: rows in the same stockout share the same running count of in-stock rows.
    stockout_id = count_if(col("closing") > 0).over(
        Window.partitionBy("product_id").orderBy("first_day")
    )
    return cast_decimals_to_double(
        compute_balance_changes(Erp.open(spark, source), period, locations)
        .withColumn("spell", stockout_id)
        .where(col("closing") <= 0)
        .groupBy("product_id", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.min("closing").alias("lowest"),
        )
        .select(
            "product_id",
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).alias("day_count"),
            "lowest",
            (col("last_day") == period.last).alias("ongoing"),
        )
    )


def requisition_stock_check(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Reconcile the stock recorded on each requisition line with the point-in-time ledger balance.

    The daily snapshots use the recorded quantity and replenishment uses the ledger, so a difference explains why they
    disagree. Lines are deduplicated by product, timestamp and recorded quantity.
    """
    erp = Erp.open(spark, source)
    period = Period.between(start, end)
    recorded_stock = (
        erp.requisition_lines.where(period.has_time("create_date"))
        .selectExpr("product_id", "create_date AS seen_at", "qty_available AS qty_seen")
        .dropna()
        .distinct()
    )
    # Moves have a null qty_seen, so they sort before requisition lines with the same timestamp.
    moves = build_stock_ledger(erp, period.last, locations).selectExpr(
        "product_id", "write_date AS seen_at", "move_id", "change"
    )
    timeline = Sequences.of(
        union_by_name([recorded_stock, moves]),
        ["product_id"],
        ["seen_at", "qty_seen", "move_id"],
    )
    return cast_decimals_to_double(
        timeline.running_sums(qty_in_ledger=col("change"))
        .rows.where(col("qty_seen").isNotNull())
        .select(
            *recorded_stock.columns,
            "qty_in_ledger",
            (col("qty_seen") - col("qty_in_ledger")).alias("difference"),
        )
    )


def stock_ageing(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Return the remaining quantity and age of each receipt still in stock, assuming FIFO consumption."""
    day = parse_date(as_of)
    moves = build_stock_ledger(Erp.open(spark, source), day, locations).where(
        col("qty") > 0
    )
    # Each product's total outflow is one row with a null date, so it sorts before the receipts. Receipts are still in
    # stock from the point where the running sum turns positive.
    total_outflow = (
        moves.where(~col("inward"))
        .groupBy("product_id")
        .agg(F.sum("change").alias("change"))
    )
    receipts = moves.where("inward").select(
        "product_id", "write_date", "move_id", "change"
    )
    fifo_queue = Sequences.of(
        union_by_name([receipts, total_outflow]),
        ["product_id"],
        ["write_date", "move_id"],
    )
    return cast_decimals_to_double(
        fifo_queue.running_sums(surplus=col("change"))
        .rows.where(col("surplus") > 0)
        .select(
            "move_id",
            "product_id",
            timestamp_to_date("write_date").alias("received_on"),
            col("change").alias("qty_in"),
            least("change", "surplus").alias("qty_left"),
            datediff(lit(day), timestamp_to_date("write_date")).alias("age_days"),
        )
    )
