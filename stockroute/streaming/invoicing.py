"""Match deliveries to their invoice lines, regardless of arrival order.

Spark's stream-stream outer join emits unmatched rows only after the watermark passes, and drops late data. This job
instead writes an unmatched row for a delivery immediately and retracts it if a matching invoice arrives later.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    unix_date,
)

from stockroute.codes import CUSTOMER_INVOICE, POSTED_STATES
from stockroute.functions.workdays import timestamp_to_date, time_bucket
from stockroute.operators.details import prefilter_details
from stockroute.operators.frames import union_by_name
from stockroute.sinks.batch_tables import TOMBSTONE_COL
from stockroute.sources.erp import Erp
from stockroute.sources.schemas import DATE, ID, INVOICE_LINKS, TIME, record
from stockroute.storage import cached
from stockroute.streaming.runner import StreamJob, follows_edits

# Delivery events have a null invoice_line_id.
EVENT_SCHEMA = record(
    line_id=ID, happened_at=TIME, day=DATE, invoice_line_id=ID, invoice_id=ID
)
MATCH_SCHEMA = record(
    line_id=ID, date_sync=TIME, invoice_line_id=ID, invoice_id=ID, invoiced_at=TIME
)
DELIVERY_KEY = ["line_id", "date_sync"]


def build_events(delivery_reports: DataFrame, posted_lines: DataFrame) -> DataFrame:
    invoice_lines = posted_lines.where(col("invoice_type") == CUSTOMER_INVOICE)
    events = union_by_name(
        [
            delivery_reports.selectExpr("line_id", "date_sync AS happened_at"),
            invoice_lines.selectExpr(
                "sale_line_id AS line_id",
                "create_date AS happened_at",
                "id AS invoice_line_id",
                "invoice_id",
            ),
        ]
    )
    return events.dropna(subset="happened_at").withColumn(
        "day", timestamp_to_date("happened_at")
    )


def expand_to_order_lines(erp: Erp, events: DataFrame) -> DataFrame:
    """Return one row per event and related order line. A merged invoice line covers multiple order lines."""
    if erp.has_optional(INVOICE_LINKS):
        invoices = events.dropna(subset="invoice_line_id").drop("line_id")
        links = prefilter_details(
            erp.table(INVOICE_LINKS).toDF("line_id", "invoice_line_id"),
            invoices,
            "invoice_line_id",
        )
        events = union_by_name(
            [
                events.where(isnull("invoice_line_id")),
                invoices.join(links.distinct(), "invoice_line_id"),
            ]
        )
    return events.dropna(subset="line_id")


def deduplicate_deliveries(events: DataFrame) -> DataFrame:
    """Return one row per delivery, flagged as new only if all of its events have ``is_new`` set."""
    delivery_events = events.where(col("invoice_line_id").isNull()).withColumnRenamed(
        "happened_at", "date_sync"
    )
    return delivery_events.groupBy(*DELIVERY_KEY).agg(
        bool_and("is_new").alias("new_delivery")
    )


def find_new_matches(
    deliveries: DataFrame, events: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join deliveries to invoice lines within ``tolerance``, keeping pairs where at least one side is new."""
    invoiced_at = col("invoiced_at")
    max_gap = lit(tolerance)
    invoices = events.where(col("invoice_line_id").isNotNull()).withColumnRenamed(
        "happened_at", "invoiced_at"
    )
    # Add a time bucket to the join key so that a hot order line's events are not compared across its entire history.
    buckets = sequence(
        time_bucket(invoiced_at - max_gap, 2 * tolerance),
        time_bucket(invoiced_at + max_gap, 2 * tolerance),
    )
    return (
        deliveries.withColumn("slot", time_bucket(col("date_sync"), 2 * tolerance))
        .join(invoices.withColumn("slot", explode(buckets)), ["line_id", "slot"])
        .where(col("date_sync").between(invoiced_at - max_gap, invoiced_at + max_gap))
        .where(col("new_delivery") | col("is_new"))
        .select(*MATCH_SCHEMA.names, "new_delivery")
    )


def build_match_changes(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the matches, placeholder rows for new unmatched deliveries, and tombstones for existing ones that matched."""
    placeholder_changes = (
        union_by_name([deliveries.where("new_delivery"), matches])
        .groupBy(*DELIVERY_KEY, "new_delivery")
        .agg((count("invoice_line_id") > 0).alias(TOMBSTONE_COL))
        .where(col("new_delivery") != col(TOMBSTONE_COL))
    )
    return union_by_name(
        [matches.withColumn(TOMBSTONE_COL, lit(False)), placeholder_changes]
    )


def _is_near_any_day(days: Iterable[int], margin_days: int) -> Column:
    """Build a predicate for ``day`` being within ``margin_days`` of any of ``days``.

    Uses an IN list rather than a min/max range, so an outlier date adds only a few days to the scan.
    """
    nearby_days = sorted(
        {
            day + offset
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
    )
    return expr(
        "day IN ({})".format(
            ", ".join(f"date_from_unix_date({day})" for day in nearby_days) or "NULL"
        )
    )


@follows_edits
def stream_delivery_invoice_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    hours: int = 168,
) -> DataFrame:
    """Match each delivery to the posted invoice lines for its order line that were created within ``hours`` of it.

    An unmatched delivery produces a single row with null invoice columns.
    """
    job = StreamJob(spark, source, "stream_delivery_invoice_match", output, every)
    tolerance = timedelta(hours=hours)
    event_log = job.batch_log("events", EVENT_SCHEMA)
    matches_table = job.keyed_table(
        "matches", MATCH_SCHEMA, [*DELIVERY_KEY, "invoice_line_id"]
    )
    margin_days = tolerance.days + 1

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as raw_events:
            new_events = expand_to_order_lines(Erp.open(spark, source), raw_events)
            # Collect dates as epoch days: the distinct set is bounded, and integers cannot overflow at the date limits.
            (days,) = new_events.agg(collect_set(unix_date("day"))).first()
            nearby_events = event_log.read().where(_is_near_any_day(days, margin_days))
            prior_events = prefilter_details(
                nearby_events, new_events, "line_id"
            ).withColumn("is_new", lit(False))
            events = union_by_name(
                [new_events.withColumn("is_new", lit(True)), prior_events]
            )
            with (
                cached(deduplicate_deliveries(events)) as deliveries,
                cached(find_new_matches(deliveries, events, tolerance)) as new_matches,
            ):
                matches_table.upsert(
                    build_match_changes(deliveries, new_matches), batch_id
                )
            # Append the events last so that a replayed batch still treats them as new.
            event_log.append(new_events, batch_id)

    columns = ["id", "invoice_id", "invoice_type", "sale_line_id", "create_date"]
    posted_lines = job.feed(
        "account_invoice_line",
        *columns,
        ready=col("invoice_state").isin(*POSTED_STATES),
    )
    job.run(build_events(job.feed("ofs_delivery"), posted_lines), process_batch)
    return matches_table.read()
