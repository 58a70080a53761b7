"""Spreadsheet-safe CSV export of all order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockroute.functions.text import spreadsheet_time
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

ORDER_LINES_EXPORT = Report(
    "spreadsheet_safe_export", "Order Lines", order=("order_name", "line_id")
)


def spreadsheet_safe_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all order lines, preserving text and formatting timestamps so that spreadsheets do not convert them."""
    erp = Erp.open(spark, source)
    orders = erp.orders.withColumn("created_text", spreadsheet_time(col("create_date")))
    lines = erp.lines.join(orders, "order_id", "left").select(
        "line_id", "order_name", "created_text", "line_name", "qty", "price_unit"
    )
    return ORDER_LINES_EXPORT.publish(lines, output)
