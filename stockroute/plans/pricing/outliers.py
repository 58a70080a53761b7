"""Price outlier detection for supplier bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stockroute.codes import SUPPLIER_BILL
from stockroute.functions.amounts import (
    base_quantity,
    base_unit_price,
    cast_decimals_to_double,
)
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import join_aggregates
from stockroute.operators.sequences import Sequences
from stockroute.sources.erp import Erp, Source


def compute_median_costs(bills: DataFrame, min_bills: int) -> DataFrame:
    """Compute the exact lower median ``unit_cost`` as ``usual_cost`` for products with at least ``min_bills`` bills."""
    price_weights = bills.groupBy("product_id", "unit_cost").agg(
        (2 * count("*")).alias("steps")
    )
    # A null-price row sorts first and offsets the running sum by minus half the total, so it crosses zero at the median.
    offsets = price_weights.groupBy("product_id").agg(
        (-F.sum("steps") / 2).cast("long").alias("steps")
    )
    cumulative = Sequences.of(
        union_by_name([price_weights, offsets]), ["product_id"], ["unit_cost"]
    ).running_sums(climbed=col("steps"))
    return (
        cumulative.rows.groupBy("product_id")
        .agg(
            F.min(when(col("climbed") >= 0, col("unit_cost"))).alias("usual_cost"),
            F.min("steps").alias("start"),
        )
        .where(-col("start") >= min_bills)
        .drop("start")
    )


def supplier_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_bills: int = 3
) -> DataFrame:
    """Find posted bill lines priced at least ``factor`` times above or below the product's median unit cost.

    Outliers usually come from a misplaced decimal point or a wrong unit of measure. They cause overpayments and distort
    the margin reports when they are the product's latest bill. ``overcharge`` is negative for a price that is too low.
    """
    erp = Erp.open(spark, source)
    unit_cost = col("unit_cost")
    median_cost = col("usual_cost")
    bills = (
        erp.posted_invoice_lines.where(
            (col("invoice_type") == SUPPLIER_BILL) & col("product_id").isNotNull()
        )
        .withColumn("unit_cost", F.round(base_unit_price(), 2))
        .where(unit_cost > 0)
    )
    return cast_decimals_to_double(
        join_aggregates(bills, compute_median_costs(bills, min_bills), ["product_id"])
        .where(
            (unit_cost >= median_cost * factor) | (unit_cost * factor <= median_cost)
        )
        .join(
            erp.purchase_lines.select("purchase_line_id", "supplier_id"),
            "purchase_line_id",
            "left",
        )
        .withColumn(
            "overcharge",
            (unit_cost - median_cost) * F.round(base_quantity("quantity"), 3),
        )
        .select(
            "invoice_line_id",
            "invoice_number",
            "supplier_id",
            "product_id",
            unit_cost,
            median_cost,
            "overcharge",
        )
    )
