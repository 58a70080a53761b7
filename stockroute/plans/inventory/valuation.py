"""Month-end valuation of stock and outflow at moving average purchase cost.

Each stock move applies an affine transform to the average cost, and consecutive transforms compose into a single one.
This lets a high-volume product's moves be reduced in parallel, in chunks of bounded size, instead of in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    trunc,
    when,
)

from stockroute.codes import STORE_LOCATION_IDS, SUPPLIER_BILL
from stockroute.functions.amounts import coalesce_zero
from stockroute.functions.workdays import timestamp_to_date
from stockroute.operators.groups import join_aggregates
from stockroute.operators.sequences import Sequences
from stockroute.plans.inventory.ledger import build_stock_ledger
from stockroute.sinks.versions import replace_table
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root

STEPS_PER_FOLD = 4096


def compute_purchase_costs(erp: Erp) -> DataFrame:
    """Compute each purchase line's average ``cost`` per base unit from its posted supplier bill lines."""
    quantity = col("quantity")
    price = col("price_unit")
    factor = col("uom_factor")
    is_valid_bill = (
        (col("invoice_type") == SUPPLIER_BILL)
        & (quantity > 0)
        & (price > 0)
        & (factor > 0)
    )
    return (
        erp.posted_invoice_lines.where(
            is_valid_bill & col("purchase_line_id").isNotNull()
        )
        .groupBy("purchase_line_id")
        .agg(
            (
                F.sum(quantity * price).cast("double")
                / F.sum(quantity / factor).cast("double")
            ).alias("cost")
        )
    )


def compute_monthly_valuation(
    erp: Erp,
    locations: Sequence[int] = STORE_LOCATION_IDS,
    steps_per_fold: int = STEPS_PER_FOLD,
) -> DataFrame:
    """Return one valuation row per product and month with stock moves. The average cost starts at the standard price
    and is updated only by billed receipts. Negative stock has zero weight in the average.
    """
    moves = build_stock_ledger(erp, None, locations).where(col("qty") > 0)
    is_receipt = col("inward") & col("purchase_line_id").isNotNull()
    costed_receipts = join_aggregates(
        moves.where(is_receipt),
        compute_purchase_costs(erp),
        ["purchase_line_id"],
        "left",
    )
    moves = costed_receipts.unionByName(
        moves.where(~is_receipt), allowMissingColumns=True
    )
    ordered_moves = Sequences.of(moves, ["product_id"], ["write_date", "move_id"])

    qty = col("qty").cast("double")
    prior_qty = greatest(col("stock") - col("change"), lit(0)).cast("double")
    step = when(
        col("cost").isNull(),
        _affine_step(1.0, 0.0, when(col("inward"), 0.0).otherwise(qty), 0.0),
    ).otherwise(
        _affine_step(
            prior_qty / (prior_qty + qty),
            qty * col("cost") / (prior_qty + qty),
            0.0,
            0.0,
        )
    )
    month_keys = ["product_id", "month_start"]
    steps = ordered_moves.running_sums(
        stock=col("change"), place=lit(1)
    ).rows.withColumns(
        {"month_start": trunc(timestamp_to_date("write_date"), "month"), "step": step}
    )
    for chunk_id in (
        floor(col("place") / steps_per_fold),
        floor(col("place") / steps_per_fold),
        lit(0),
    ):
        composed_step = _compose_steps(
            sort_array(collect_list(struct("place", "step")))["step"]
        )
        chunks = steps.groupBy(*month_keys, chunk_id.cast("long").alias("run"))
        steps = chunks.agg(composed_step, max_by("stock", "place")).toDF(
            *month_keys, "place", "step", "stock"
        )

    prior_months = (
        Window.partitionBy("product_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_cost = col("earlier.scale") * coalesce_zero("standard_price").cast(
        "double"
    ) + col("earlier.shift")
    average_cost = col("step.scale") * opening_cost + col("step.shift")
    closing_qty = col("stock").cast("double")
    return (
        steps.withColumn(
            "earlier", _compose_steps(collect_list("step").over(prior_months))
        )
        .join(erp.products, "product_id", "left")
        .select(
            *month_keys,
            closing_qty.alias("closing_qty"),
            average_cost.alias("average_cost"),
            (closing_qty * average_cost).alias("closing_value"),
            (
                col("step.outflow_scale") * opening_cost + col("step.outflow_shift")
            ).alias("outflow_cost"),
        )
    )


def stock_valuation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Value each product's month-end stock and outflow at moving average cost, and overwrite the valuation table."""
    valuation = compute_monthly_valuation(Erp.open(spark, source), locations)
    return replace_table(
        valuation, f"{resolve_output_root(spark, output)}/stock_valuation"
    )


def _affine_step(*coefficients: Column | float) -> Column:
    """Build a transform struct: new average = ``scale`` * old average + ``shift``, and likewise for outflow cost."""
    field_names = ("scale", "shift", "outflow_scale", "outflow_shift")
    return struct(
        *[
            lit(value).alias(name)
            for name, value in zip(field_names, coefficients, strict=True)
        ]
    )


def _compose_steps(steps: Column) -> Column:
    def compose(acc: Column, step: Column) -> Column:
        return _affine_step(
            step["scale"] * acc["scale"],
            step["scale"] * acc["shift"] + step["shift"],
            acc["outflow_scale"] + step["outflow_scale"] * acc["scale"],
            acc["outflow_shift"]
            + step["outflow_scale"] * acc["shift"]
            + step["outflow_shift"],
        )

    return aggregate(steps, _affine_step(1.0, 0.0, 0.0, 0.0), compose)
