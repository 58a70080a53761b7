"""Delivery manifests: invoiced goods to be dispatched on the next delivery day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockroute.codes import DISPATCH_STATES
from stockroute.defaults import REPORT_DATE
from stockroute.functions.profiles import explode_routes
from stockroute.functions.workdays import (
    DateLike,
    Period,
    timestamp_to_date,
    next_working_day,
    parse_date,
)
from stockroute.operators.details import IdFilter, prefilter_and_join_details
from stockroute.operators.groups import COPIES_COL, deduplicate_by_key
from stockroute.plans.snapshot import Snapshot
from stockroute.sinks.csv_reports import Report
from stockroute.sources.erp import PARTNER_ROLE_COLUMNS, Erp, Source
from stockroute.sources.schemas import DATE, DOUBLE, ID, INVOICE_LINKS, TEXT, record
from stockroute.storage import materialize

ORDER_COLS = (
    "order_id",
    "order_name",
    "state",
    "date_order",
    "confirmation_date",
    "date_delivery",
    *PARTNER_ROLE_COLUMNS,
)
INVOICE_COLS = ("invoice_number", "receipt_ref", "invoice_state")


def _get_next_day_orders(erp: Erp, period: Period) -> DataFrame:
    """Return orders confirmed in ``period`` for delivery on the next working day after confirmation."""
    return erp.orders_confirmed_in(period).where(
        col("state").isin(*DISPATCH_STATES)
        & col("date_delivery").between(
            next_working_day(period.start), next_working_day(period.last)
        )
        & (
            col("date_delivery")
            == next_working_day(timestamp_to_date("confirmation_date"))
        )
    )


def _get_order_invoice_lines(erp: Erp, orders: DataFrame) -> DataFrame:
    lines = materialize(
        erp.lines.join(orders, "order_id", "left_semi").select("order_id", "line_id")
    )
    scoped_erp = erp.linked_to(INVOICE_LINKS, lines.select("line_id"))
    return prefilter_and_join_details(
        lines, scoped_erp.invoice_lines_by_order_line, "line_id"
    )


def _get_order_invoice_ids(erp: Erp, orders: DataFrame, link: str) -> DataFrame:
    if link == "line":
        order_invoices = _get_order_invoice_lines(erp, orders)
    elif link == "header":
        links = erp.invoice_lines_by_order_line.select(
            "line_id", "invoice_line_id"
        ).toDF("order_id", "invoice_id")
        order_invoices = prefilter_and_join_details(orders, links, "order_id")
    else:
        raise ValueError(f"link must be 'line' or 'header', got {link!r}")
    return materialize(order_invoices.select("order_id", "invoice_id").distinct())


def delivery_manifest(erp: Erp, period: Period, link: str = "line") -> DataFrame:
    """Return one row per next-day order, route of the user who entered it, invoice and invoiced product.

    An invoice matches an order if it bills any of the order's lines. All of its lines are then included, even added
    charges. Lines are deduplicated per invoice and product, keeping the smallest quantity, and ``copies`` holds the
    original row count. ``link="header"`` treats the link table's line ids as order and invoice ids, and exists only to
    reproduce snapshots that were stored that way.
    """
    # Materialize the orders, and later their lines: each is reused to profile ids, prefilter the next table and join it.
    orders = materialize(_get_next_day_orders(erp, period).select(*ORDER_COLS))
    erp = erp.around(orders)
    invoices = _get_order_invoice_ids(erp, orders, link)
    scoped_erp = erp.among(
        "account_invoice_line", "invoice_id", invoices.select("invoice_id")
    )
    invoice_lines = IdFilter.of(invoices, "invoice_id").matching(
        scoped_erp.invoice_lines, "invoice_id"
    )
    invoiced_products = deduplicate_by_key(
        invoice_lines.select(
            "invoice_id", *INVOICE_COLS, "date_invoice", "product_id", "quantity"
        ),
        ["invoice_id", "product_id"],
    )
    orders_with_agent = orders.withColumn("agent_id", col("user_partner_id")).join(
        erp.agents, "agent_id"
    )
    return (
        explode_routes(orders_with_agent.join(invoices, "order_id"))
        .join(invoiced_products, "invoice_id")
        .join(erp.products, "product_id")
        .selectExpr(
            "order_id AS so_id",
            "order_name AS so_name",
            "state AS so_state",
            "date_order",
            "date(confirmation_date) AS date_confirm",
            "date_delivery",
            "agent_id",
            "agent_name",
            "route_id",
            "route_name",
            "invoice_id",
            *INVOICE_COLS,
            "date_invoice",
            "product_id",
            "product_code",
            "product_name",
            "quantity AS qty_invoice",
            "date(confirmation_date) AS date_report",
            COPIES_COL,
        )
    )


DELIVERY_MANIFEST = Snapshot(
    name="delivery_manifest",
    schema=record(
        so_id=ID,
        so_name=TEXT,
        so_state=TEXT,
        date_order=DATE,
        date_confirm=DATE,
        date_delivery=DATE,
        agent_id=ID,
        agent_name=TEXT,
        route_id=ID,
        route_name=TEXT,
        invoice_id=ID,
        invoice_number=TEXT,
        receipt_ref=TEXT,
        invoice_state=TEXT,
        date_invoice=DATE,
        product_id=ID,
        product_code=TEXT,
        product_name=TEXT,
        qty_invoice=DOUBLE,
        date_report=DATE,
    ),
    key=("so_id", "product_id", "date_report"),
    candidates=delivery_manifest,
)

DISPATCH_REPORT = Report(
    "delivery_manifest_report",
    "Delivery Manifest",
    order=("order_state", "route_name", "agent_name", "order_name", "product_code"),
)


def load_delivery_manifest(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    recheck: bool = True,
) -> DataFrame:
    """Load the invoiced goods of next-day orders confirmed on ``as_of`` into the snapshot table."""
    return DELIVERY_MANIFEST.load_day(spark, source, as_of, output, recheck)


def dispatch_lines(erp: Erp, day: date) -> DataFrame:
    """Return the invoice lines linked to next-day order lines, with one row per route of the order's agent."""
    orders = _get_next_day_orders(erp, Period.of_day(day))
    erp = erp.around(orders)
    invoice_lines = (
        _get_order_invoice_lines(erp, orders)
        .join(orders, "order_id")
        .join(erp.products, "product_id")
    )
    return explode_routes(invoice_lines.join(erp.agents, "agent_id")).select(
        "order_name",
        col("state").alias("order_state"),
        "date_order",
        "confirmation_date",
        "date_delivery",
        "agent_name",
        "route_name",
        *INVOICE_COLS,
        "product_code",
        "product_name",
        "quantity",
    )


def delivery_manifest_report(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the dispatch report of invoiced lines for the next delivery day, by route and agent."""
    day = parse_date(as_of)
    return DISPATCH_REPORT.publish(
        dispatch_lines(Erp.open(spark, source), day), output, day
    )
