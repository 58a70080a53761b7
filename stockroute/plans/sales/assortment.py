"""Assortment analysis: ABC classification, category rollups and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    when,
)

from stockroute.functions.amounts import total, cast_decimals_to_double
from stockroute.operators.baskets import find_frequent_pairs
from stockroute.operators.hierarchy import resolve_lineages
from stockroute.operators.sequences import Sequences
from stockroute.sources.erp import Erp, Source
from stockroute.storage import materialize


def aggregate_product_sales(erp: Erp) -> DataFrame:
    """Sum the value of confirmed sales per product."""
    sold_lines = erp.sold_lines.where(col("product_id").isNotNull())
    return sold_lines.groupBy("product_id").agg(F.sum("sale_value").alias("sale_value"))


def product_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by sales value and classify them as A, B or C by cumulative share, to prioritise stock control.

    The product that crosses a class threshold is included in that class.
    """
    sale_value = col("sale_value")
    products = (
        aggregate_product_sales(Erp.open(spark, source))
        .where(sale_value > 0)
        .withColumn("descending", -sale_value)
    )
    ranking = Sequences.of(products, [], ["descending", "product_id"])
    total_sales = ranking.rows.agg(F.sum(sale_value)).scalar()
    preceding_sales_x100 = (col("cumulative") - sale_value) * 100
    return cast_decimals_to_double(
        ranking.running_sums(sales_rank=lit(1), cumulative=sale_value).rows.select(
            "product_id",
            sale_value,
            "sales_rank",
            (col("cumulative").cast("double") / total_sales.cast("double")).alias(
                "cumulative_share"
            ),
            when(preceding_sales_x100 < total_sales * a_percent, "A")
            .when(preceding_sales_x100 < total_sales * b_percent, "B")
            .otherwise("C")
            .alias("abc_class"),
        )
    )


def category_tree_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up product counts and sales through a category hierarchy of any depth."""
    erp = Erp.open(spark, source)
    category_totals = (
        erp.products.join(aggregate_product_sales(erp), "product_id", "left")
        .groupBy("category_id")
        .agg(count("*").alias("products"), F.sum("sale_value").alias("value"))
    )
    is_subtree_root = col("steps_up") == 0
    subtree_totals = (
        resolve_lineages(erp.categories, "category_id", "parent_id")
        .join(category_totals, "category_id", "left")
        .select(
            "products",
            "value",
            "lineage",
            posexplode("lineage").alias("steps_up", "category_id"),
        )
        .groupBy("category_id")
        .agg(
            F.max(when(is_subtree_root, array_size("lineage") - 1)).alias("depth"),
            total("products").alias("product_count"),
            total(when(is_subtree_root, col("value"))).alias("own_value"),
            total("value").alias("subtree_value"),
        )
    )
    category_names = erp.categories.select(
        "category_id", col("category").alias("category_name")
    )
    return cast_decimals_to_double(category_names.join(subtree_totals, "category_id"))


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` confirmed orders, for bundling and slotting.

    ``lift`` is the ratio of a pair's observed co-occurrence to that expected if the products were independent.
    """
    lines = Erp.open(spark, source).sold_lines.select("order_id", "product_id").dropna()
    basket_items = materialize(lines.distinct().toDF("basket", "item"))
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    lift = (
        col("together").cast("double")
        * basket_count
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    pairs = find_frequent_pairs(basket_items, min_orders).select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b", lift
    )
    return pairs.toDF(
        "product_a", "product_b", "together", "orders_a", "orders_b", "lift"
    )
