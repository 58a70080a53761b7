"""Access to the ERP tables, with columns renamed to the join keys that the jobs use."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from stockroute.arguments import Names, to_name_list
from stockroute.codes import CONFIRMED_STATES, POSTED_STATES
from stockroute.functions.profiles import first_matching_profile, is_routed
from stockroute.functions.text import referenced_id
from stockroute.functions.workdays import Period, day_index_column
from stockroute.operators.details import ORDER_DAY_COL, IdFilter
from stockroute.operators.frames import estimate_input_bytes
from stockroute.operators.groups import join_aggregates
from stockroute.sinks.versions import Versions
from stockroute.sources.database import Database
from stockroute.sources.footers import (
    MISSING,
    SchemaMismatch,
    raise_on_mismatches,
    find_table_mismatches,
)
from stockroute.sources.layout import BUCKET_KEYS, SLICE_COLUMN, Layout
from stockroute.sources.normalised import ERP_TABLES, OPTIONAL_COLUMNS, NormalisedErp
from stockroute.sources.schemas import (
    DATE,
    INDEXED_TIMESTAMPS,
    INVOICE_LINKS,
    OPTIONAL_TABLES,
    PICKING_LINKS,
    TABLES,
    record,
    require_columns,
)
from stockroute.storage import Location

DECLARED_SCHEMAS = TABLES | OPTIONAL_TABLES

# The fallback table and columns to use when an extract lacks a link table.
LINK_TABLE_FALLBACKS = {
    INVOICE_LINKS: ("account_invoice_line", "sale_line_id", "id"),
    PICKING_LINKS: ("stock_move", "purchase_id", "picking_id"),
}

PARTNER_ROLE_COLUMNS = ("agent_id", "user_partner_id", "customer_id", "associate_id")


class Erp:
    """Lazy access to one ERP dataset.

    ``table`` returns a table with its stored column names. The properties rename ``id`` and ``name`` to ``order_id``,
    ``product_name`` and so on, so that tables can be joined by column name. None of them has a broadcast hint: Spark
    broadcasts a join side if its measured size is small, and shuffles it otherwise.

    Opening a table raises ``SchemaError`` if any of its files lacks a declared column, which a plain read would fill
    with nulls. The ``layout`` is used only for tables where ``is_prepared`` is true, meaning that they are unchanged
    since ``prepare_extract`` wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        find_mismatches: Callable[[str], Sequence[SchemaMismatch]] = lambda name: (),
        has_optional: Callable[[str], bool] = lambda name: False,
        layout: Layout = Layout(),
        is_prepared: Callable[[str], bool] = lambda name: False,
    ):
        self.spark = spark
        self.has_optional = has_optional
        self.is_prepared = is_prepared
        self._read = cache(read_table)
        self._faults = cache(find_mismatches)
        self._layout = layout

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str | os.PathLike) -> Erp:
        """Open an extract with one ``<table>.parquet`` file or folder per table, or a versioned folder's latest one."""
        extract_path = resolve_extract_path(spark, folder)
        layout = Layout.read(spark, extract_path)

        @cache
        def read_table(name: str) -> DataFrame:
            index_fields = record(**dict.fromkeys(_day_index_columns(name), DATE))
            return spark.read.schema(
                StructType([*DECLARED_SCHEMAS[name], *index_fields])
            ).parquet(table_path(extract_path, name))

        @cache
        def is_prepared(name: str) -> bool:
            return (
                name in layout.table_bytes
                and estimate_input_bytes(read_table(name)) == layout.table_bytes[name]
            )

        def find_mismatches(name: str) -> Sequence[SchemaMismatch]:
            # Skip prepared tables: they were written in full from validated data, and exist to avoid opening every file.
            return (
                ()
                if is_prepared(name)
                else find_table_mismatches(
                    read_table(name),
                    table_path(extract_path, name),
                    DECLARED_SCHEMAS[name],
                )
            )

        def has_optional(name: str) -> bool:
            return Location(spark, table_path(extract_path, name)).exists()

        return cls(
            spark, read_table, find_mismatches, has_optional, layout, is_prepared
        )

    @classmethod
    def from_normalised(
        cls, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> Erp:
        """Open the ERP's normalised source tables, which ``read_table`` loads by name."""
        return cls(
            spark,
            NormalisedErp(read_table).table,
            has_optional=lambda name: name in LINK_TABLE_FALLBACKS,
        )

    @classmethod
    def from_jdbc(cls, database: Database) -> Erp:
        """Open the live ERP database. Every job re-reads it, so use an extract for anything beyond ad hoc reports."""
        return cls.from_normalised(
            database.spark,
            lambda name: database.read(
                name, ERP_TABLES[name], OPTIONAL_COLUMNS.get(name, ())
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Erp:
        """Open an ``Erp``, an extract folder, or ``database:<name>`` for a database in the session's settings."""
        if isinstance(source, Erp):
            return source
        scheme, _, name = os.fspath(source).partition(":")
        if scheme == "database" and name:
            return cls.from_jdbc(Database.from_settings(spark, name))
        return cls.from_parquet(spark, source)

    def replacing(self, **tables: DataFrame) -> Erp:
        """Return a copy with the given tables overridden, for example by a streaming micro-batch."""
        return Erp(
            self.spark,
            lambda name: tables[name] if name in tables else self._unchecked(name),
            lambda name: () if name in tables else self._faults(name),
            lambda name: name in tables or self.has_optional(name),
            self._layout,
            lambda name: name not in tables and self.is_prepared(name),
        )

    def around(self, orders_df: DataFrame) -> Erp:
        """Return a copy that may prune order lines and partners unrelated to ``orders_df``."""
        order_filter, partner_filter = IdFilter.of_each(
            orders_df, ["order_id"], PARTNER_ROLE_COLUMNS
        )
        return self.replacing(
            sale_order_line=order_filter.narrow(
                self._stored("sale_order_line"), "order_id"
            ),
            res_partner=partner_filter.narrow(self._stored("res_partner"), "id"),
        )

    def around_lines(self) -> Erp:
        """Return a copy that may prune orders, products and partners unrelated to any order line."""
        order_filter, product_filter = IdFilter.of_each(
            self.lines, ["order_id"], ["product_id"]
        )
        pruned_erp = self.replacing(
            sale_order=order_filter.narrow(self._stored("sale_order"), "id"),
            product_product=product_filter.narrow(
                self._stored("product_product"), "id"
            ),
        )
        (partner_filter,) = IdFilter.of_each(pruned_erp.orders, PARTNER_ROLE_COLUMNS)
        return pruned_erp.replacing(
            res_partner=partner_filter.narrow(self._stored("res_partner"), "id")
        )

    def within(
        self,
        table: str,
        columns: Names,
        start_date: Column | date,
        end_date: Column | date = date.max,
    ) -> Erp:
        """Return a copy that may prune rows of ``table`` with none of ``columns`` in the inclusive date range."""
        if not self.is_prepared(table):
            return self
        pruned_df = self._layout.on_days(
            self._stored(table),
            table,
            to_name_list(columns),
            lit(start_date),
            lit(end_date),
        )
        return self.replacing(**{table: pruned_df})

    def among(self, table: str, column: str, ids_df: DataFrame) -> Erp:
        """Return a copy that may prune rows of ``table`` whose ``column`` value is not in ``ids_df``."""
        if not self.is_prepared(table):
            return self
        return self.replacing(
            **{table: self._layout.with_ids(self._stored(table), table, column, ids_df)}
        )

    def linked_to(self, link_table: str, ids_df: DataFrame) -> Erp:
        """Prune like ``among``, to the invoice lines of the given order lines or the moves of the given purchases."""
        table, foreign_key, document_key = LINK_TABLE_FALLBACKS[link_table]
        if not self.has_optional(link_table):
            return self.among(table, foreign_key, ids_df)
        links_df = (
            self.links(link_table)
            .toDF("served", document_key)
            .join(ids_df.toDF("served"), "served", "left_semi")
        )
        return self.among(table, document_key, links_df.select(document_key))

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return a table's declared columns, or only ``columns``, in which case the others need not exist."""
        df = self._stored(name, *columns)
        existing_columns = set(df.columns)
        return df.select(
            *columns
            or [
                column
                for column in DECLARED_SCHEMAS[name].names
                if column in existing_columns
            ]
        )

    def links(self, name: str) -> DataFrame:
        """Return the distinct key pairs of a many-to-many link table."""
        key_columns = DECLARED_SCHEMAS[name].names
        links_df = (
            self.table(name, *key_columns)
            if self.has_optional(name)
            else self.table(*LINK_TABLE_FALLBACKS[name])
        )
        return links_df.toDF(*key_columns).dropna().distinct()

    def check_schema(self, name: str) -> None:
        """Raise unless every file of the table has every declared column with exactly its declared type."""
        require_columns(name, self._unchecked(name).schema, DECLARED_SCHEMAS[name])
        raise_on_mismatches(name, self._faults(name))

    def _stored(self, name: str, *columns: str) -> DataFrame:
        df = self._unchecked(name)
        missing = [
            mismatch for mismatch in self._faults(name) if mismatch.found == MISSING
        ]
        raise_on_mismatches(
            name,
            [
                mismatch
                for mismatch in missing
                if not columns or mismatch.column.partition(".")[0] in columns
            ],
        )
        return df

    def _unchecked(self, name: str) -> DataFrame:
        if name not in DECLARED_SCHEMAS:
            raise ValueError(
                f"Unknown table {name!r}; choose from {', '.join(DECLARED_SCHEMAS)}"
            )
        return self._read(name)

    def _view(self, table: str, /, **renames: str) -> DataFrame:
        df = self._stored(table)
        for index_column in set(_day_index_columns(table)).difference(df.columns):
            df = df.withColumn(index_column, lit(None).cast(DATE))
        return df.withColumnsRenamed(renames)

    @property
    def orders(self) -> DataFrame:
        return self._view(
            "sale_order",
            id="order_id",
            name="order_name",
            partner_id="agent_id",
            sale_associate_id="associate_id",
        )

    def orders_due(
        self, start_date: Column | date, end_date: Column | date = date.max
    ) -> DataFrame:
        """Return the orders due for delivery between ``start_date`` and ``end_date``, inclusive."""
        orders_df = self.within(
            "sale_order", "date_delivery", start_date, end_date
        ).orders
        return orders_df.where(col("date_delivery").between(start_date, end_date))

    def orders_confirmed_in(self, period: Period) -> DataFrame:
        orders_df = self.within(
            "sale_order", "confirmation_date", period.start, period.last
        ).orders
        return orders_df.where(period.has_time("confirmation_date"))

    @property
    def confirmed_orders(self) -> DataFrame:
        return self.orders.where(col("state").isin(*CONFIRMED_STATES))

    @property
    def lines(self) -> DataFrame:
        lines_df = self._view(
            "sale_order_line", id="line_id", name="line_name", product_uom_qty="qty"
        )
        return lines_df.withColumn("sale_value", col("qty") * col("price_unit"))

    @property
    def sold_lines(self) -> DataFrame:
        """Order lines joined to their confirmed orders. A prepared extract uses a bucketed join to avoid a shuffle."""
        if not all(map(self.is_prepared, BUCKET_KEYS)):
            return self.lines.join(self.confirmed_orders, "order_id")
        bucketed_erp = self.replacing(
            **{table: self._layout.bucketed(self.spark, table) for table in BUCKET_KEYS}
        )
        return bucketed_erp.lines.join(
            bucketed_erp.confirmed_orders, ["order_id", SLICE_COLUMN]
        ).drop(SLICE_COLUMN)

    def partners(self, role: str) -> DataFrame:
        """Return all partners with the columns ``<role>_id``, ``<role>_name`` and ``<role>_phone``."""
        return self._stored("res_partner").selectExpr(
            *[f"{name} AS {role}_{name}" for name in ("id", "name", "phone")]
        )

    @property
    def agents(self) -> DataFrame:
        """All partners with agent column names, regardless of the ``is_agent`` flag.

        ``mentor_id`` is the sales associate assigned to the agent, as opposed to the one named on an order.
        """
        return self._view(
            "res_partner",
            id="agent_id",
            name="agent_name",
            phone="agent_phone",
            sale_associate_id="mentor_id",
        )

    @property
    def agent_routes(self) -> DataFrame:
        """One row per agent with a route, using the route and depot from the agent's first routed profile."""
        agents_df = self.agents.select(
            "agent_id", first_matching_profile(is_routed).alias("profile")
        )
        return agents_df.select(
            "agent_id", "profile.route_id", "profile.region_name"
        ).dropna(subset="route_id")

    @property
    def products(self) -> DataFrame:
        return self._view(
            "product_product",
            id="product_id",
            default_code="product_code",
            name="variant_name",
            tmpl_name="product_name",
            categ_id="category_id",
        )

    @property
    def categories(self) -> DataFrame:
        return self._view("product_category", id="category_id", name="category")

    @property
    def catalogue(self) -> DataFrame:
        """All products with their ``category`` and ``parent_category`` names, null where unknown."""
        parents_df = self._stored("product_category").selectExpr(
            "id AS parent_id", "name AS parent_category"
        )
        return self.products.join(
            self.categories.join(parents_df, "parent_id", "left"), "category_id", "left"
        )

    @property
    def requisition_lines(self) -> DataFrame:
        return self._view("purchase_requisition_line")

    @property
    def purchase_lines(self) -> DataFrame:
        return self._view(
            "purchase_order_line", id="purchase_line_id", partner_id="supplier_id"
        )

    @property
    def done_moves(self) -> DataFrame:
        return self._view("stock_move", id="move_id").where(col("state") == "done")

    @property
    def moves_by_purchase(self) -> DataFrame:
        """One row per done move and ``purchase_id`` linked to its shipment. Summing stock would double-count."""
        if not self.has_optional(PICKING_LINKS):
            return self.done_moves
        links_df = self.links(PICKING_LINKS).toDF("purchase_id", "picking_id")
        return self.done_moves.drop("purchase_id").join(links_df, "picking_id")

    @property
    def invoice_lines(self) -> DataFrame:
        """One row per invoice line. If it bills several order lines, ``line_id`` is the first of them."""
        return self._view(
            "account_invoice_line", id="invoice_line_id", sale_line_id="line_id"
        )

    @property
    def invoice_lines_by_order_line(self) -> DataFrame:
        """One row per invoice line and ``line_id`` that it bills. Summing amounts would double-count."""
        if not self.has_optional(INVOICE_LINKS):
            return self.invoice_lines
        links_df = self.links(INVOICE_LINKS).toDF("line_id", "invoice_line_id")
        return self.invoice_lines.drop("line_id").join(links_df, "invoice_line_id")

    @property
    def invoice_line_shares(self) -> DataFrame:
        """One row per invoice line and ``line_id`` that it bills, with ``quantity`` allocated equally among them.

        An invoice line that bills no order line appears once with its full quantity. The first order line absorbs the
        rounding remainder, so the shares sum exactly to the original quantity.
        """
        if not self.has_optional(INVOICE_LINKS):
            return self.invoice_lines
        links_df = self.links(INVOICE_LINKS).toDF("line_id", "invoice_line_id")
        link_stats_df = links_df.groupBy("invoice_line_id").agg(
            count("*").alias("holders"), F.min("line_id").alias("first")
        )
        line_count = coalesce("holders", lit(1)).cast("int")
        share = F.round(col("quantity") / line_count, 9)
        first_share = col("quantity") - share * (line_count - 1)
        quantity = (
            when(col("line_id") > col("first"), share)
            .otherwise(first_share)
            .cast("decimal(22,9)")
        )
        return (
            self.invoice_lines.drop("line_id")
            .join(
                join_aggregates(links_df, link_stats_df, ["invoice_line_id"]),
                "invoice_line_id",
                "left",
            )
            .withColumn("quantity", quantity)
            .drop("holders", "first")
        )

    @property
    def posted_invoice_lines(self) -> DataFrame:
        return self.invoice_lines.where(col("invoice_state").isin(*POSTED_STATES))

    @property
    def return_lines(self) -> DataFrame:
        """Product return lines, with ``order_id`` parsed from the ``order_ref`` text."""
        lines_df = self._view("product_return_line", partner_id="agent_id")
        return lines_df.withColumn("order_id", referenced_id("order_ref"))

    @property
    def deliveries(self) -> DataFrame:
        return self.table("ofs_delivery")

    @property
    def audit_log(self) -> DataFrame:
        return self._view(
            "auditlog_log",
            id="log_id",
            name="record_name",
            user_partner_id="editor_id",
            write_date="changed_at",
            write_date_day="changed_at_day",
        )


Source = Erp | str | os.PathLike


def _day_index_columns(table: str) -> list[str]:
    if table == "sale_order_line":
        return [ORDER_DAY_COL]
    return [
        day_index_column(timestamp) for timestamp in INDEXED_TIMESTAMPS.get(table, ())
    ]


def resolve_extract_path(spark: SparkSession, folder: str | os.PathLike) -> str:
    """Return the path of the latest version that ``prepare_extract`` wrote to a folder, or else the folder itself."""
    folder = os.fspath(folder)
    if Location(spark, table_path(folder, "sale_order")).exists():
        return folder
    latest_version = next(Versions(spark, folder).finished(), None)
    return latest_version.path if latest_version else folder


def table_path(folder: str | os.PathLike, table: str) -> str:
    return f"{os.fspath(folder).rstrip('/')}/{table}.parquet"
