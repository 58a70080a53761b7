"""List price history reconstructed from the audit log, and detection of sales below list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode, struct, when

from stockroute.codes import LIST_PRICE, PRODUCT_TEMPLATE
from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.functions.text import parse_price
from stockroute.operators.groups import join_aggregates, get_latest_per_key
from stockroute.operators.sequences import Sequences, as_of_join
from stockroute.sinks.versions import replace_table
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root

EDIT_SORT_COLS = ("changed_at", "log_id", "position")


def get_list_price_changes(erp: Erp) -> DataFrame:
    """Return timestamped list price changes of product templates. ``list_price`` is null if parsing fails."""
    return (
        erp.audit_log.where(col("model_name") == PRODUCT_TEMPLATE)
        .dropna(subset=["res_id", "changed_at"])
        .select(
            "res_id",
            "changed_at",
            "log_id",
            posexplode("changes").alias("position", "item"),
        )
        .where(col("item.field_name") == LIST_PRICE)
        .select(
            col("res_id").alias("product_tmpl_id"),
            *EDIT_SORT_COLS,
            "item.new_value",
            parse_price("item.new_value").alias("list_price"),
        )
    )


def filter_valid_prices(edits: DataFrame) -> DataFrame:
    return edits.where(col("list_price").isNotNull()).drop("new_value")


def filter_invalid_prices(edits: DataFrame) -> DataFrame:
    return edits.where(col("list_price").isNull()).drop("list_price")


def build_price_periods(edits: DataFrame) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2), keeping the last edit per timestamp and skipping no-op edits."""
    deduplicated = get_latest_per_key(
        edits, ["product_tmpl_id", "changed_at"], struct("log_id", "position")
    )
    return (
        Sequences.of(
            deduplicated.drop("log_id", "position"), ["product_tmpl_id"], ["changed_at"]
        )
        .previous(price_before=col("list_price"))
        .where(~col("list_price").eqNullSafe(col("price_before")))
        .following(valid_to=col("changed_at"))
        .rows.select(
            "product_tmpl_id",
            col("changed_at").alias("valid_from"),
            "valid_to",
            "list_price",
        )
    )


def list_price_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each list price with its validity period, and quarantine edits that cannot be parsed."""
    root = resolve_output_root(spark, output)
    edits = get_list_price_changes(Erp.open(spark, source))
    replace_table(filter_invalid_prices(edits), f"{root}/unreadable_list_prices")
    return cast_decimals_to_double(
        replace_table(
            build_price_periods(filter_valid_prices(edits)),
            f"{root}/list_price_history",
        )
    )


def sales_below_list_price(spark: SparkSession, source: Source) -> DataFrame:
    """Find confirmed order lines sold below the list price in effect when the order was created.

    Templates with no edits use their current list price. Lines created before a template's first edit are excluded
    because the price at that time is unknown.
    """
    erp = Erp.open(spark, source)
    edits = filter_valid_prices(get_list_price_changes(erp)).withColumnRenamed(
        "changed_at", "create_date"
    )
    max_prices = edits.groupBy("product_tmpl_id").agg(
        F.max("list_price").alias("highest_edit")
    )
    products = join_aggregates(erp.products, max_prices, ["product_tmpl_id"], "left")
    output_cols = ["line_id", "order_id", "product_id", "price_unit"]
    # Only lines priced below the product's highest historical list price need the as-of join.
    candidates = (
        erp.sold_lines.where(col("create_date").isNotNull())
        .join(products, "product_id")
        .where(col("price_unit") < coalesce("highest_edit", "list_price"))
        .withColumn(
            "unedited_price", when(col("highest_edit").isNull(), col("list_price"))
        )
        .select(*output_cols, "product_tmpl_id", "create_date", "qty", "unedited_price")
    )
    discount = col("price_in_force") - col("price_unit")
    return cast_decimals_to_double(
        as_of_join(
            candidates,
            edits,
            "product_tmpl_id",
            "create_date",
            ["log_id", "position", "line_id"],
        )
        .withColumn("price_in_force", coalesce("in_force.list_price", "unedited_price"))
        .where(discount > 0)
        .select(
            *output_cols, "price_in_force", (discount * col("qty")).alias("forgone")
        )
    )
