"""Daily stock on hand and average outflow per product."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, unix_date, weekday

from stockroute.codes import MAIN_STORE_LOCATION_ID
from stockroute.defaults import REPORT_DATE, SEASON_END, SEASON_START
from stockroute.functions.amounts import base_quantity, round_amount
from stockroute.functions.moves import leaves
from stockroute.functions.workdays import (
    SUNDAY,
    DateLike,
    Period,
    is_before,
    timestamp_to_date,
    is_on_or_after,
)
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import COPIES_COL, deduplicate_by_key
from stockroute.plans.purchasing.requisitions import get_requisition_lines
from stockroute.plans.snapshot import Snapshot
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import DATE, DOUBLE, ID, TEXT, record

# Sales rates use a 30-day lookback window, assumed to contain 26 selling days.
LOOKBACK_DAYS = 30
SELLING_DAYS = 26


def stock_history(
    erp: Erp,
    period: Period,
    location: int = MAIN_STORE_LOCATION_ID,
    days: int = LOOKBACK_DAYS,
    selling_days: int = SELLING_DAYS,
    bounded: bool = False,
    exclude_sundays: bool = False,
) -> DataFrame:
    """Return one row per requisition date and known product with recent outflow from ``location``.

    Requisition lines are deduplicated to the one with the lowest stock, and ``copies`` holds the original row count.
    The outflow window starts ``days`` before the report date and extends past that date unless ``bounded`` is set.
    """
    requisitions = deduplicate_by_key(
        get_requisition_lines(erp, period).select(
            "product_id",
            "date_report",
            col("qty_available").alias("qty_on_hand"),
            F.round(base_quantity(), 1).alias("qty_ordered"),
        ),
        ["product_id", "date_report"],
    )

    moves = erp.done_moves.where(
        leaves(location)
        & col("uom_name").isNotNull()
        & is_on_or_after("write_date", period.start - timedelta(days=days))
    )
    if bounded:
        moves = moves.where(is_before("write_date", period.end))
    if exclude_sundays:
        moves = moves.where(weekday(timestamp_to_date("write_date")) != SUNDAY)
    outflows = moves.groupBy(
        "product_id", timestamp_to_date("write_date").alias("moved_on")
    ).agg(F.sum(base_quantity()).alias("outflow"))

    # Both inputs have one row per product and day, so the number of days bounds the window partition size.
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date(coalesce("date_report", "moved_on")).desc())
        .rangeBetween(Window.currentRow if bounded else Window.unboundedPreceding, days)
    )
    return (
        union_by_name([requisitions, outflows])
        .withColumns(
            {
                "outflow": F.sum("outflow").over(lookback_window),
                "days_moved": count("moved_on").over(lookback_window),
            }
        )
        .where(col("date_report").isNotNull() & (col("days_moved") > 0))
        .join(erp.products, "product_id")
        .select(
            "product_id",
            "product_code",
            "product_name",
            "qty_on_hand",
            "qty_ordered",
            round_amount(col("outflow") / selling_days, 1).alias("avg_4_wk_sale"),
            "date_report",
            COPIES_COL,
        )
    )


STOCK_HISTORY = Snapshot(
    name="stock_history",
    schema=record(
        product_id=ID,
        product_code=TEXT,
        product_name=TEXT,
        qty_on_hand=DOUBLE,
        qty_ordered=DOUBLE,
        avg_4_wk_sale=DOUBLE,
        date_report=DATE,
    ),
    key=("product_id", "date_report"),
    candidates=stock_history,
)

TRAILING_STOCK_HISTORY = replace(
    STOCK_HISTORY,
    name="stock_history_trailing",
    candidates=partial(stock_history, bounded=True, exclude_sundays=True),
)


def load_stock_history(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    recheck: bool = True,
) -> DataFrame:
    """Load each requisitioned product's stock on hand and average daily outflow into the snapshot table."""
    return STOCK_HISTORY.load_day(spark, source, as_of, output, recheck)


def backfill_stock_history_trailing(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    output: str | None = None,
) -> DataFrame:
    """Backfill point-in-time stock history, excluding moves on Sundays and moves after each report date."""
    return TRAILING_STOCK_HISTORY.backfill(
        spark, source, Period.between(start, end), output
    )
