"""Product margin reports comparing purchase costs with selling prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from stockroute.codes import CUSTOMER_INVOICE, DISPATCH_STATES, SUPPLIER_BILL
from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import (
    base_quantity,
    base_unit_price,
    coalesce_zero,
    round_amount,
    total,
    cast_decimals_to_double,
)
from stockroute.functions.workdays import (
    DateLike,
    timestamp_to_date,
    parse_date,
    previous_working_day,
)
from stockroute.operators.details import prefilter_and_join_details, prefilter_details
from stockroute.operators.sequences import as_of_join
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import Erp, Source
from stockroute.storage import materialize

LOSS_REPORT = Report(
    "loss_making_products", "Potential Loss Makers", order=("product_code",)
)
MARGIN_REPORT = Report("product_margins", "Potential Margins", order=("product_code",))


def _coalesce_or_dash(*columns: Column | str) -> Column:
    return coalesce(*columns, lit("-"))


def _get_saleable_products(erp: Erp) -> DataFrame:
    return erp.products.where(col("active") & col("sale_ok")).join(
        erp.categories, "category_id"
    )


def get_latest_invoice_lines(
    posted_lines: DataFrame, **invoice_types: str
) -> DataFrame:
    """Return each product's latest posted line as one struct column per named invoice type, in a single scan.

    A null ``create_date`` ranks as the latest, and ties are broken by the highest line id.
    """
    line = struct("price_unit", "uom_factor", "date_invoice", "uom_name")
    sort_key = struct(isnull("create_date"), "create_date", "invoice_line_id")
    type_col = col("invoice_type")
    return (
        posted_lines.where(type_col.isin(*invoice_types.values()))
        .groupBy("product_id")
        .agg(
            *[
                max_by(line, when(type_col == invoice_type, sort_key)).alias(name)
                for name, invoice_type in invoice_types.items()
            ]
        )
    )


def find_loss_making_products(erp: Erp) -> DataFrame:
    """Return saleable products whose latest billed cost per base unit exceeds their list price.

    ``sale_price`` and ``cost_price`` both hold the list price; the actual cost is in ``unit_cost``.
    """
    return (
        _get_saleable_products(erp)
        .join(
            get_latest_invoice_lines(erp.posted_invoice_lines, bill=SUPPLIER_BILL),
            "product_id",
            "left",
        )
        .where(coalesce_zero(base_unit_price("bill")) > col("list_price"))
        .select(
            "product_id",
            "product_code",
            _coalesce_or_dash("product_name").alias("product_name"),
            "category",
            col("list_price").alias("sale_price"),
            col("list_price").alias("cost_price"),
            coalesce_zero("bill.price_unit").alias("invoice_price"),
            round_amount(base_unit_price("bill")).alias("unit_cost"),
            _coalesce_or_dash("bill.uom_name").alias("uom_name"),
        )
    )


def loss_making_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the products whose latest purchase cost per unit exceeds their list price."""
    return LOSS_REPORT.publish(
        find_loss_making_products(Erp.open(spark, source)), output
    )


def latest_prices(erp: Erp, day: date) -> DataFrame:
    """Return the latest purchase and sale prices of saleable products ordered on the working day before ``day``.

    Orders are selected by confirmation date. Products are deduplicated by code, keeping the lowest id.
    """
    confirm_date = previous_working_day(day)
    orders = erp.within("sale_order", "date_confirm", confirm_date, confirm_date).orders
    orders = orders.where(
        col("state").isin(*DISPATCH_STATES) & (col("date_confirm") == confirm_date)
    )
    sold_product_ids = (
        prefilter_and_join_details(orders, erp.lines, "order_id")
        .select("product_id")
        .distinct()
    )
    product = struct(
        "product_id",
        "product_code",
        _coalesce_or_dash("product_name", "variant_name").alias("product_name"),
        "category",
        "list_price",
        "standard_price",
    )
    products = materialize(
        _get_saleable_products(erp)
        .join(sold_product_ids, "product_id", "left_semi")
        .groupBy("product_code")
        .agg(min_by(product, "product_id").alias("product"))
        .select("product.*")
    )

    def build_price_columns(prefix: str) -> list[Column]:
        return [
            coalesce_zero(f"{prefix}.price_unit").alias(f"{prefix}_price"),
            round_amount(base_unit_price(prefix)).alias(f"{prefix}_unit_price"),
            col(f"{prefix}.date_invoice").alias(f"{prefix}_date"),
            _coalesce_or_dash(f"{prefix}.uom_name").alias(f"{prefix}_uom"),
        ]

    invoice_lines = prefilter_details(erp.posted_invoice_lines, products, "product_id")
    product_prices = products.join(
        get_latest_invoice_lines(
            invoice_lines, purchase=SUPPLIER_BILL, sale=CUSTOMER_INVOICE
        ),
        "product_id",
        "left",
    )
    return product_prices.select(
        *products.columns,
        *build_price_columns("purchase"),
        *build_price_columns("sale"),
    )


def product_margins(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the latest purchase and sale prices of each product sold on the previous working day."""
    day = parse_date(as_of)
    return MARGIN_REPORT.publish(
        latest_prices(Erp.open(spark, source), day), output, day
    )


def realised_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's monthly margin, costing every invoiced sale at the latest purchase price as of that sale.

    Sales before a product's first bill are counted in ``uncosted_lines`` and excluded from the amounts.
    """
    lines = (
        Erp.open(spark, source)
        .posted_invoice_lines.where(col("uom_factor") > 0)
        .dropna(subset=["product_id", "create_date", "price_unit"])
    )
    key_cols = ["product_id", "create_date", "invoice_line_id"]
    sales = lines.where(
        (col("invoice_type") == CUSTOMER_INVOICE) & col("quantity").isNotNull()
    ).select(
        *key_cols,
        (col("quantity") * col("price_unit")).alias("amount"),
        F.round(base_quantity("quantity"), 3).alias("units"),
    )
    bills = lines.where(col("invoice_type") == SUPPLIER_BILL).select(
        *key_cols, F.round(base_unit_price(), 2).alias("unit_cost")
    )
    has_cost = col("in_force").isNotNull()
    return cast_decimals_to_double(
        as_of_join(sales, bills, "product_id", "create_date", ["invoice_line_id"])
        .groupBy(
            "product_id",
            trunc(timestamp_to_date("create_date"), "month").alias("month_start"),
        )
        .agg(
            count_if(has_cost).alias("costed_lines"),
            count_if(~has_cost).alias("uncosted_lines"),
            total(when(has_cost, col("amount"))).alias("revenue"),
            total(col("units") * col("in_force.unit_cost")).alias("cost"),
        )
        .withColumn("margin", col("revenue") - col("cost"))
    )
