"""Stock cover reports and purchase proposals based on reorder rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    get,
    greatest,
    inline,
    inline_outer,
    isnull,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from stockroute.codes import STORE_LOCATION_IDS
from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import (
    base_quantity,
    coalesce_zero,
    cast_decimals_to_double,
)
from stockroute.functions.moves import is_inbound_move, leaves
from stockroute.functions.workdays import SUNDAY, DateLike, is_before, parse_date
from stockroute.operators.details import prefilter_and_join_details
from stockroute.plans.inventory.demand import get_pending_orders
from stockroute.plans.inventory.ledger import build_stock_ledger
from stockroute.plans.inventory.stock_history import LOOKBACK_DAYS, SELLING_DAYS
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source

# Invoice number prefix for the sales journal.
SALES_JOURNAL = "SAJ"

REPLENISHMENT_REPORT = Report("replenishment_report", "Replenishment")
POOLED_REPLENISHMENT_REPORT = Report(
    "pooled_replenishment_report", "Replenishment, Both Stores Together"
)


def get_store_flows(moves: DataFrame, locations: Sequence[int]) -> DataFrame:
    """Return moves into or out of ``locations``, with base ``qty`` and destination ``store`` (null if outbound)."""
    store = when(is_inbound_move(*locations), col("location_dest_id"))
    return moves.where(is_inbound_move(*locations) | leaves(*locations)).withColumns(
        {"store": store, "qty": base_quantity()}
    )


def is_sale(prefix: str = SALES_JOURNAL) -> Column:
    """Return a predicate matching non-cancelled invoice lines in the sales journal."""
    return (col("invoice_state") != "cancel") & col("invoice_number").startswith(prefix)


def _aggregate_flows(
    flows: DataFrame, locations: Sequence[int], pool_locations: bool
) -> DataFrame:
    """Aggregate each product's ``outflow`` and ``inflows`` array (one element per receiving store) in a single scan."""
    store_groups = (
        [locations] if pool_locations else [[location] for location in locations]
    )
    inflows = [
        when(
            bool_or(is_group_inflow),
            struct(F.sum(when(is_group_inflow, col("qty"))).alias("inflow")),
        )
        for is_group_inflow in (
            col("store").isin(*store_ids) for store_ids in store_groups
        )
    ]
    outflow = F.sum(when(isnull("store"), col("qty"))).alias("outflow")
    return flows.groupBy("product_id").agg(
        outflow, array_compact(array(*inflows)).alias("inflows")
    )


def stock_cover(
    erp: Erp,
    day: date,
    locations: Sequence[int] = STORE_LOCATION_IDS,
    days: int = LOOKBACK_DAYS,
    selling_days: int = SELLING_DAYS,
    prefix: str = SALES_JOURNAL,
    pool_locations: bool = False,
    bounded: bool = False,
    exclude_sundays: bool = False,
) -> DataFrame:
    """Compute stock, sales rate, days of cover and min/max band for each stocked product and active reorder rule.

    A product received at two stores gets one row per store, and each row subtracts the product's total outflow; set
    ``pool_locations`` to get a single correct balance instead. The sales window starts ``days`` before ``day``. Sales,
    moves and purchases after ``day`` are included unless ``bounded`` is set. Products with the same name, code,
    categories, flows, min/max quantities and sales are merged into one row.
    """
    sales_lines = erp.invoice_lines.where(
        is_sale(prefix) & (col("date_invoice") >= day - timedelta(days=days))
    )
    moves = erp.done_moves
    purchase_lines = erp.purchase_lines
    if bounded:
        end = day + timedelta(days=1)
        sales_lines = sales_lines.where(col("date_invoice") < end)
        moves = moves.where(is_before("write_date", end))
        purchase_lines = purchase_lines.where(is_before("date_order", end))
    if exclude_sundays:
        sales_lines = sales_lines.where(weekday("date_invoice") != SUNDAY)
    sales = sales_lines.groupBy("product_id").agg(F.sum("quantity").alias("sales"))
    flows = get_store_flows(moves.where(col("uom_name").isNotNull()), locations)
    return compute_cover_from_flows(
        erp, flows, sales, purchase_lines, locations, selling_days, pool_locations
    )


def compute_cover_from_flows(
    erp: Erp,
    flows: DataFrame,
    sales: DataFrame,
    purchase_lines: DataFrame,
    locations: Sequence[int] = STORE_LOCATION_IDS,
    selling_days: int = SELLING_DAYS,
    pool_locations: bool = False,
) -> DataFrame:
    """Compute ``stock_cover`` from raw or pre-aggregated ``get_store_flows`` rows, product sales and purchase lines."""
    last_purchases = purchase_lines.groupBy("product_id").agg(
        F.max("date_order").alias("last_ordered")
    )
    product_cols = ["tmpl_name", "tmpl_code", "parent_category", "category"]
    qoh = col("qoh")
    min_qty = col("product_min_qty")
    max_qty = col("product_max_qty")
    band = (
        when(qoh >= max_qty, "Over Max")
        .when(qoh < min_qty, "Under Min")
        .when(qoh.between(min_qty, max_qty), "Within Min/Max")
    )
    return (
        erp.catalogue.where("can_stock")
        .withColumnRenamed("product_name", "tmpl_name")
        .select("product_id", *product_cols, inline("orderpoints"))
        .where("active")
        .join(_aggregate_flows(flows, locations, pool_locations), "product_id", "left")
        .join(sales, "product_id", "left")
        .join(last_purchases, "product_id", "left")
        .select("*", inline_outer("inflows"))
        .groupBy(*product_cols, "inflow", "outflow", min_qty, max_qty, "sales")
        .agg(F.max("last_ordered").alias("last_ordered"))
        .withColumn(
            "qoh", F.round(coalesce_zero("inflow") - coalesce_zero("outflow"), 1)
        )
        .select(
            *product_cols,
            qoh,
            min_qty.alias("min_qty"),
            max_qty.alias("max_qty"),
            (col("sales").cast("double") / selling_days).alias("daily_sales"),
            "last_ordered",
            F.round(
                try_divide(qoh.try_cast("decimal(20,1)") * selling_days, "sales"), 2
            ).alias("cover_days"),
            band.alias("band"),
        )
    )


def replenishment_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Publish each stocked product's days of cover and its stock level relative to its reorder rule.

    ``options`` are passed through to ``stock_cover``.
    """
    day = parse_date(as_of)
    return REPLENISHMENT_REPORT.publish(
        stock_cover(Erp.open(spark, source), day, **options), output, day
    )


def pooled_replenishment_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish stock cover as of the report date, with one pooled balance for both stores and sales per working day."""
    erp = Erp.open(spark, source)
    day = parse_date(as_of)
    working_days = sum(
        (day - timedelta(days=offset)).weekday() != SUNDAY
        for offset in range(LOOKBACK_DAYS + 1)
    )
    cover = stock_cover(
        erp,
        day,
        selling_days=working_days,
        pool_locations=True,
        bounded=True,
        exclude_sundays=True,
    )
    return POOLED_REPLENISHMENT_REPORT.publish(cover, output, day)


def active_reorder_rule() -> Column:
    """Return the product's first active reorder rule with non-null minimum and maximum quantities."""
    valid_rules = F.filter(
        "orderpoints",
        lambda rule: rule["active"]
        & rule["product_min_qty"].isNotNull()
        & rule["product_max_qty"].isNotNull(),
    )
    return get(valid_rules, 0)


def reorder_proposals(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    locations: Sequence[int] = STORE_LOCATION_IDS,
) -> DataFrame:
    """Propose ordering up to the maximum for products whose stock, net of pending orders, is below the minimum."""
    erp = Erp.open(spark, source)
    day = parse_date(as_of)
    rule = active_reorder_rule()
    stock = (
        build_stock_ledger(erp, day, locations)
        .groupBy("product_id")
        .agg(F.sum("change").alias("stock"))
    )
    committed_demand = (
        prefilter_and_join_details(
            get_pending_orders(erp, day).where(col("date_order") <= day),
            erp.lines,
            "order_id",
        )
        .groupBy("product_id")
        .agg(F.sum("qty").alias("promised"))
    )
    available_qty = col("qoh") - col("qty_pending")
    return cast_decimals_to_double(
        erp.products.where("can_stock")
        .join(stock, "product_id", "left")
        .join(committed_demand, "product_id", "left")
        .select(
            "product_id",
            "product_code",
            coalesce_zero("stock").alias("qoh"),
            coalesce_zero("promised").alias("qty_pending"),
            rule["product_min_qty"].alias("min_qty"),
            rule["product_max_qty"].alias("max_qty"),
        )
        .where(available_qty < col("min_qty"))
        .withColumn("qty_to_order", greatest(col("max_qty") - available_qty, lit(0)))
    )
