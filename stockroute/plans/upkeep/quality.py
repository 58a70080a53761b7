"""Source rows that the reports would silently drop, double or fail on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, lit

from stockroute.concurrency import map_concurrently
from stockroute.functions.amounts import total
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import join_aggregates, find_oversized_groups
from stockroute.sinks.versions import Versions
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root, store

EXTRA_COPIES_COL = "extra_copies"


def line_without_order(erp: Erp) -> DataFrame:
    return erp.lines.join(erp.orders, "order_id", "left_anti")


def line_without_product(erp: Erp) -> DataFrame:
    return erp.lines.join(erp.products, "product_id", "left_anti")


def order_without_lines(erp: Erp) -> DataFrame:
    return erp.orders.join(
        erp.lines.select("order_id").distinct(), "order_id", "left_anti"
    )


def order_without_route(erp: Erp) -> DataFrame:
    return erp.orders.join(erp.agent_routes, "agent_id", "left_anti")


def several_profiles(erp: Erp) -> DataFrame:
    return erp.table("res_partner").where(array_size("profiles") > 1)


def shared_product_code(erp: Erp) -> DataFrame:
    coded = erp.products.where(col("product_code").isNotNull())
    return join_aggregates(
        coded,
        find_oversized_groups(coded, ["product_code"], 1),
        ["product_code"],
        "left_semi",
    )


def unusable_unit(erp: Erp) -> DataFrame:
    return erp.table("stock_move").where(
        col("uom_factor").isNull() | (col("uom_factor") == 0)
    )


def bad_order_reference(erp: Erp) -> DataFrame:
    return erp.return_lines.join(erp.orders, "order_id", "left_anti")


def repeated_delivery(erp: Erp) -> DataFrame:
    """Each repeated report once, with the number of copies after the first."""
    repeated = find_oversized_groups(erp.deliveries, erp.deliveries.columns, 1)
    return repeated.withColumn(EXTRA_COPIES_COL, col("group_size") - 1).drop(
        "group_size"
    )


Check = Callable[[Erp], DataFrame]

# Each check, and the table whose failing rows it gives.
CHECKS: dict[Check, str] = {
    line_without_order: "sale_order_line",
    line_without_product: "sale_order_line",
    order_without_lines: "sale_order",
    order_without_route: "sale_order",
    several_profiles: "res_partner",
    shared_product_code: "product_product",
    unusable_unit: "stock_move",
    bad_order_reference: "product_return_line",
    repeated_delivery: "ofs_delivery",
}


def source_quality_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check the tables' schemas, store the rows that fail each check, and count them against their table.

    Run it before the daily jobs. The failing rows go to a folder per check under ``source_quality_audit``.
    """
    erp = Erp.open(spark, source)

    def checked_size(table: str) -> tuple[str, int]:
        erp.check_schema(table)
        return table, erp.table(table).count()

    sizes = dict(map_concurrently(spark, checked_size, set(CHECKS.values())))
    with Versions(
        spark, f"{resolve_output_root(spark, output)}/source_quality_audit"
    ).write() as version:

        def run(check: Check) -> DataFrame:
            failing = store(check(erp), f"{version.path}/{check.__name__}")
            return failing.agg(
                lit(check.__name__).alias("check_name"),
                lit(sizes[CHECKS[check]]).cast("long").alias("total_rows"),
                (
                    total(EXTRA_COPIES_COL)
                    if EXTRA_COPIES_COL in failing.columns
                    else count("*")
                ).alias("failed_rows"),
            )

        return union_by_name(map_concurrently(spark, run, CHECKS))
