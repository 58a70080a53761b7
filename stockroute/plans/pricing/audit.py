"""Recent price edits and who made them, from the audit log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockroute.codes import LIST_PRICE, PRICELIST_ITEM, PRODUCT_TEMPLATE
from stockroute.defaults import REPORT_DATE
from stockroute.functions.workdays import DateLike, parse_date, is_on_or_after
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

AUDIT_DAYS = 2

PRICE_CHANGES_REPORT = Report(
    "price_changes",
    "Price Changes",
    order=("-changed_at",),
    guard_times=True,
    labels={
        "record_name": "Product Name",
        "old_value": "Old Price",
        "new_value": "New Price",
    },
)
PRICELIST_CHANGES_REPORT = Report(
    "pricelist_changes", "Pricelist Changes", order=("-changed_at",), guard_times=True
)


def get_recent_edits(
    erp: Erp, model: str, day: date, days: int = AUDIT_DAYS
) -> DataFrame:
    """Return one row per field change on ``model`` records since ``days`` days before ``day``. Values are unparsed."""
    return (
        erp.audit_log.where(
            (col("model_name") == model)
            & is_on_or_after("changed_at", day - timedelta(days=days))
        )
        .join(erp.partners("editor"), "editor_id", "left")
        .selectExpr(
            "changed_at",
            "pricelist_name",
            "record_name",
            "inline(changes)",
            "editor_name AS changed_by",
        )
    )


def price_changes(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    days: int = AUDIT_DAYS,
) -> DataFrame:
    """Publish recent list price edits and who made them, newest first."""
    day = parse_date(as_of)
    edits = get_recent_edits(
        Erp.open(spark, source), PRODUCT_TEMPLATE, day, days
    ).where(col("field_name") == LIST_PRICE)
    return PRICE_CHANGES_REPORT.publish(
        edits.drop("pricelist_name", "field_name"), output, day
    )


def pricelist_changes(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    days: int = AUDIT_DAYS,
) -> DataFrame:
    """Publish recent edits to any pricelist item field and who made them, newest first."""
    day = parse_date(as_of)
    return PRICELIST_CHANGES_REPORT.publish(
        get_recent_edits(Erp.open(spark, source), PRICELIST_ITEM, day, days),
        output,
        day,
    )
