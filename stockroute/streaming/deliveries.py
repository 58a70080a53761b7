"""Streaming jobs for delivery reports from field devices, which can arrive late, out of order and duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, window
from pyspark.sql.types import DecimalType

from stockroute.functions.amounts import total, cast_decimals_to_double
from stockroute.operators.frames import deduplicate_within_batches, union_by_name
from stockroute.plans.logistics.backlog import match_delivery_batch_to_orders
from stockroute.sources.erp import Erp
from stockroute.sources.schemas import COUNT, DOUBLE, FLAG, ID, QUANTITY, TIME, record
from stockroute.storage import cached
from stockroute.streaming.runner import StreamJob, follows_edits

LINE_STATUS_SCHEMA = record(
    line_id=ID,
    report_count=COUNT,
    delivered=DecimalType(26, 3),
    last_sync=TIME,
    balance=QUANTITY,
    processed=FLAG,
)
BACKLOG_WINDOW_SCHEMA = record(
    window_start=TIME,
    window_end=TIME,
    report_count=COUNT,
    unprocessed=COUNT,
    unprocessed_share=DOUBLE,
)


def aggregate_line_statuses(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports and aggregate them per order line, taking ``balance`` and ``processed`` from the latest.

    Ties on ``date_sync`` are broken by delivery progress: lowest balance first, then processed before unprocessed.
    """
    latest_report = F.max(
        struct("date_sync", (-col("balance")).alias("progress"), "processed", "balance")
    )
    return (
        deduplicate_within_batches(reports_df)
        .dropDuplicates()
        .groupBy("line_id")
        .agg(
            count("*").alias("report_count"),
            total("qty").alias("delivered"),
            latest_report["date_sync"].alias("last_sync"),
            latest_report["balance"].alias("balance"),
            latest_report["processed"].alias("processed"),
        )
    )


@follows_edits
def stream_delivery_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the delivery status of each order line. Reports with a null ``line_id`` or ``date_sync`` are quarantined."""
    job = StreamJob(spark, source, "stream_delivery_status", output, every)
    reports_df = job.feed("ofs_delivery")
    quarantine_log = job.batch_log("quarantine", reports_df.schema)
    status_table = job.keyed_table("statuses", LINE_STATUS_SCHEMA, ["line_id"])
    is_valid = col("line_id").isNotNull() & col("date_sync").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            status_table.upsert(
                cached_df.where(col("report_count").isNotNull()), batch_id
            )
            quarantine_log.append(
                cached_df.where(col("report_count").isNull()), batch_id
            )

    job.run(
        union_by_name(
            [
                aggregate_line_statuses(reports_df.where(is_valid)),
                reports_df.where(~is_valid),
            ]
        ),
        process_batch,
    )
    return cast_decimals_to_double(status_table.read())


def count_reports_by_window(reports_df: DataFrame, hours: int) -> DataFrame:
    """Count reports in windows of ``hours`` hours, sliding hourly. Pre-aggregates so only hourly totals are exploded."""
    hourly_df = reports_df.groupBy(
        window("date_sync", "1 hour")["start"].alias("hour")
    ).agg(
        count("*").alias("report_count"),
        count_if(~col("processed")).alias("unprocessed"),
    )
    windowed_df = hourly_df.withColumn(
        "window", window("hour", f"{hours} hours", "1 hour")
    )
    return windowed_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "report_count",
        "unprocessed",
    )


@follows_edits
def stream_backlog_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    hours: int = 6,
) -> DataFrame:
    """Monitor the share of unprocessed deliveries over sliding windows, to detect an invoicing outage within hours."""
    job = StreamJob(spark, source, "stream_backlog_windows", output, every)
    window_table = job.keyed_table("windows", BACKLOG_WINDOW_SCHEMA, ["window_start"])

    # Unlike a stream-static join, joining in each micro-batch picks up lines and orders added since the stream started.
    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        matched_df = match_delivery_batch_to_orders(Erp.open(spark, source), reports_df)
        new_counts_df = count_reports_by_window(matched_df, hours).withColumn(
            "is_new", lit(True)
        )
        updates_df = (
            union_by_name([new_counts_df, window_table.read()])
            .groupBy("window_start", "window_end")
            .agg(
                F.sum("report_count").alias("report_count"),
                F.sum("unprocessed").alias("unprocessed"),
                bool_or("is_new").alias("changed"),
            )
            .where("changed")
        )
        window_table.upsert(
            updates_df.withColumn(
                "unprocessed_share", col("unprocessed") / col("report_count")
            ),
            batch_id,
        )

    job.run(
        job.feed("ofs_delivery", "line_id", "date_sync", "processed"), process_batch
    )
    return window_table.read()
