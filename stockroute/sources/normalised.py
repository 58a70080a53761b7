"""Schemas of the ERP's normalised source tables, and the joins that denormalise them into the twelve extract tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, sort_array, struct, when

from stockroute.codes import PRICELIST_ITEM
from stockroute.functions.workdays import timestamp_to_date
from stockroute.operators.frames import conform_to_schema
from stockroute.sources.schemas import (
    DATE,
    DOUBLE,
    FACTOR,
    FLAG,
    ID,
    INVOICE_LINKS,
    MONEY,
    OPTIONAL_TABLES,
    PICKING_LINKS,
    QUANTITY,
    TABLES,
    TEXT,
    TIME,
    record,
)

ID_NAME_SCHEMA = record(id=ID, name=TEXT)

# The columns read from each ERP table.
ERP_TABLES = {
    "sale_order": record(
        id=ID,
        name=TEXT,
        state=TEXT,
        partner_id=ID,
        user_id=ID,
        customer_id=ID,
        sale_associate_id=ID,
        date_order=DATE,
        date_confirm=DATE,
        date_delivery=DATE,
        create_date=TIME,
        confirmation_date=TIME,
        write_date=TIME,
        amount_total=MONEY,
        islayaway=FLAG,
    ),
    "sale_order_line": TABLES["sale_order_line"],
    INVOICE_LINKS: OPTIONAL_TABLES[INVOICE_LINKS],
    "res_partner": record(
        id=ID, name=TEXT, phone=TEXT, is_agent=FLAG, sale_associate_id=ID
    ),
    "res_users": record(id=ID, partner_id=ID),
    "res_partner_data": record(
        id=ID,
        partner_id=ID,
        route_id=ID,
        location_id=ID,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "res_partner_location": ID_NAME_SCHEMA,
    "res_partner_category": ID_NAME_SCHEMA,
    "res_partner_res_partner_category_rel": record(partner_id=ID, category_id=ID),
    "delivery_route": record(id=ID, name=TEXT, region_id=ID),
    "delivery_region": ID_NAME_SCHEMA,
    "product_product": record(
        id=ID, product_tmpl_id=ID, default_code=TEXT, name=TEXT, active=FLAG
    ),
    "product_template": record(
        id=ID,
        name=TEXT,
        default_code=TEXT,
        categ_id=ID,
        list_price=MONEY,
        standard_price=MONEY,
        weight=QUANTITY,
        can_stock=FLAG,
        sale_ok=FLAG,
    ),
    "product_category": TABLES["product_category"],
    "product_uom": record(id=ID, name=TEXT, factor=FACTOR),
    "product_pricelist": ID_NAME_SCHEMA,
    "product_pricelist_item": record(id=ID, pricelist_id=ID),
    "purchase_requisition": record(id=ID, create_date=TIME),
    "purchase_requisition_line": record(
        requisition_id=ID,
        product_id=ID,
        product_uom_id=ID,
        product_qty=QUANTITY,
        qty_to_purchase=QUANTITY,
        pending_in=QUANTITY,
        pending_out=QUANTITY,
        qty_available=QUANTITY,
        category=TEXT,
        create_date=TIME,
    ),
    "purchase_order": record(
        id=ID,
        name=TEXT,
        state=TEXT,
        partner_id=ID,
        picking_type_id=ID,
        create_date=TIME,
        date_order=TIME,
        date_planned=TIME,
    ),
    "purchase_order_line": record(
        id=ID, order_id=ID, product_id=ID, product_uom=ID, product_qty=QUANTITY
    ),
    PICKING_LINKS: OPTIONAL_TABLES[PICKING_LINKS],
    "stock_move": record(
        id=ID,
        product_id=ID,
        picking_id=ID,
        purchase_line_id=ID,
        product_uom=ID,
        product_qty=QUANTITY,
        location_id=ID,
        location_dest_id=ID,
        state=TEXT,
        write_date=TIME,
    ),
    "stock_picking": record(id=ID, sale_id=ID, scheduled_date=TIME),
    "stock_picking_type": record(id=ID, warehouse_id=ID),
    "stock_warehouse": ID_NAME_SCHEMA,
    "stock_warehouse_orderpoint": record(
        id=ID,
        product_id=ID,
        product_min_qty=QUANTITY,
        product_max_qty=QUANTITY,
        active=FLAG,
    ),
    "account_invoice": record(
        id=ID, number=TEXT, type=TEXT, state=TEXT, receipt_ref=TEXT, date_invoice=DATE
    ),
    "account_invoice_line": record(
        id=ID,
        invoice_id=ID,
        product_id=ID,
        purchase_line_id=ID,
        uom_id=ID,
        uos_id=ID,
        quantity=QUANTITY,
        price_unit=MONEY,
        create_date=TIME,
    ),
    "account_payment": record(id=ID, order_id=ID, amount=MONEY, payment_date=DATE),
    "product_return": record(
        id=ID, code=TEXT, ref=TEXT, partner_id=ID, date=TIME, create_date=TIME
    ),
    "product_return_line": record(
        product_return_id=ID,
        product_id=ID,
        return_reason_id=ID,
        product_returned_quantity=QUANTITY,
        unit_sale_price=MONEY,
    ),
    "return_reason": record(id=ID, reason_code=TEXT),
    "redelivery_log": record(id=ID, picking_id=ID, new_date=DATE),
    "ofs_delivery": TABLES["ofs_delivery"],
    "auditlog_log": record(
        id=ID, name=TEXT, model_id=ID, res_id=ID, user_id=ID, write_date=TIME
    ),
    "auditlog_log_line": record(
        id=ID, log_id=ID, field_id=ID, old_value=TEXT, new_value=TEXT
    ),
    "ir_model": ID_NAME_SCHEMA,
    "ir_model_fields": ID_NAME_SCHEMA,
}

# Each table's foreign keys, mapped to the tables they reference.
FOREIGN_KEYS = {
    "sale_order": dict(
        partner_id="res_partner",
        user_id="res_users",
        customer_id="res_partner",
        sale_associate_id="res_partner",
    ),
    "sale_order_line": dict(order_id="sale_order", product_id="product_product"),
    INVOICE_LINKS: dict(
        order_line_id="sale_order_line", invoice_line_id="account_invoice_line"
    ),
    "res_partner": dict(sale_associate_id="res_partner"),
    "res_users": dict(partner_id="res_partner"),
    "res_partner_data": dict(
        partner_id="res_partner",
        route_id="delivery_route",
        location_id="res_partner_location",
    ),
    "res_partner_res_partner_category_rel": dict(
        partner_id="res_partner", category_id="res_partner_category"
    ),
    "delivery_route": dict(region_id="delivery_region"),
    "product_product": dict(product_tmpl_id="product_template"),
    "product_template": dict(categ_id="product_category"),
    "product_category": dict(parent_id="product_category"),
    "product_pricelist_item": dict(pricelist_id="product_pricelist"),
    "purchase_requisition_line": dict(
        requisition_id="purchase_requisition",
        product_id="product_product",
        product_uom_id="product_uom",
    ),
    "purchase_order": dict(
        partner_id="res_partner", picking_type_id="stock_picking_type"
    ),
    "purchase_order_line": dict(
        order_id="purchase_order",
        product_id="product_product",
        product_uom="product_uom",
    ),
    PICKING_LINKS: dict(
        purchase_order_id="purchase_order", stock_picking_id="stock_picking"
    ),
    "stock_move": dict(
        product_id="product_product",
        picking_id="stock_picking",
        purchase_line_id="purchase_order_line",
        product_uom="product_uom",
    ),
    "stock_picking": dict(sale_id="sale_order"),
    "stock_picking_type": dict(warehouse_id="stock_warehouse"),
    "stock_warehouse_orderpoint": dict(product_id="product_product"),
    "account_invoice_line": dict(
        invoice_id="account_invoice",
        product_id="product_product",
        purchase_line_id="purchase_order_line",
        uom_id="product_uom",
        uos_id="product_uom",
    ),
    "account_payment": dict(order_id="sale_order"),
    "product_return": dict(partner_id="res_partner"),
    "product_return_line": dict(
        product_return_id="product_return",
        product_id="product_product",
        return_reason_id="return_reason",
    ),
    "redelivery_log": dict(picking_id="stock_picking"),
    "ofs_delivery": dict(line_id="sale_order_line"),
    "auditlog_log": dict(model_id="ir_model", user_id="res_users"),
    "auditlog_log_line": dict(log_id="auditlog_log", field_id="ir_model_fields"),
}

# Columns present only in some ERP releases. A missing column is null unless it has a fallback column.
OPTIONAL_COLUMNS = {
    "sale_order": ("date_confirm", "write_date"),
    "account_invoice_line": ("uom_id", "uos_id", "purchase_line_id"),
    "account_payment": ("payment_date",),
}

# Key columns of each link table: (document key, key of the related order or order line).
LINK_TABLE_KEYS = {
    INVOICE_LINKS: ("invoice_line_id", "order_line_id"),
    PICKING_LINKS: ("stock_picking_id", "purchase_order_id"),
}


class NormalisedErp:
    """Builds extract tables from the ``ERP_TABLES`` loaded by ``read_table``. Lookups never drop or duplicate rows.

    Link tables are passed through unchanged. Each invoice line and stock move also carries its lowest linked ID.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    def table(self, name: str) -> DataFrame:
        builders = {
            "sale_order": self._orders,
            "res_partner": self._partners,
            "product_product": self._products,
            "purchase_requisition_line": self._requisition_lines,
            "purchase_order_line": self._purchase_lines,
            "stock_move": self._moves,
            "account_invoice_line": self._invoice_lines,
            "product_return_line": self._return_lines,
            "auditlog_log": self._audit_log,
        }
        df = self._read(name)
        if name in LINK_TABLE_KEYS:
            return df
        return conform_to_schema(
            builders[name](df) if name in builders else df, TABLES[name]
        )

    def _first_links(self, table: str) -> DataFrame:
        document_key, related_key = LINK_TABLE_KEYS[table]
        return (
            self._read(table)
            .groupBy(col(document_key).alias("id"))
            .agg(F.min(related_key).alias("first_id"))
        )

    def _look_up(
        self, df: DataFrame, foreign_key: str, table: str, /, **columns: str
    ) -> DataFrame:
        """Left join ``table`` on ``foreign_key`` and add ``columns``, given as ``alias="source_column"``."""
        lookup_df = (
            self._first_links(table) if table in LINK_TABLE_KEYS else self._read(table)
        )
        return df.join(
            lookup_df.select("id", *columns.values()).toDF(foreign_key, *columns),
            foreign_key,
            "left",
        )

    def _with_unit(self, df: DataFrame, foreign_key: str) -> DataFrame:
        return self._look_up(
            df, foreign_key, "product_uom", uom_name="name", uom_factor="factor"
        )

    def _orders(self, df: DataFrame) -> DataFrame:
        redeliveries_df = self._look_up(
            self._read("redelivery_log"),
            "picking_id",
            "stock_picking",
            order_id="sale_id",
        )
        df = self._look_up(df, "user_id", "res_users", user_partner_id="partner_id")
        df = _with_child_array(
            df,
            "payments",
            self._read("account_payment"),
            "order_id",
            "amount",
            "payment_date",
        )
        df = _with_child_array(
            df, "redelivery_dates", redeliveries_df, "order_id", "new_date"
        )
        return df.withColumn(
            "date_confirm",
            coalesce("date_confirm", timestamp_to_date("confirmation_date")),
        )

    def _partners(self, df: DataFrame) -> DataFrame:
        tags_df = self._read("res_partner_res_partner_category_rel").withColumnRenamed(
            "category_id", "id"
        )
        tags_df = self._look_up(tags_df, "id", "res_partner_category", tag="name")
        profiles_df = self._read("res_partner_data").withColumnsRenamed(
            {"route_id": "route", "location_id": "village"}
        )
        profiles_df = self._look_up(
            profiles_df,
            "route",
            "delivery_route",
            route_id="id",
            route_name="name",
            depot="region_id",
        )
        profiles_df = self._look_up(
            profiles_df, "depot", "delivery_region", region_name="name"
        )
        profiles_df = self._look_up(
            profiles_df,
            "village",
            "res_partner_location",
            location_id="id",
            location_name="name",
        )
        df = _with_child_array(df, "tags", tags_df, "partner_id", "tag")
        return _with_child_array(
            df,
            "profiles",
            profiles_df,
            "partner_id",
            *_array_element_fields("res_partner", "profiles"),
        )

    def _products(self, df: DataFrame) -> DataFrame:
        renames = {
            "id": "product_tmpl_id",
            "name": "tmpl_name",
            "default_code": "tmpl_code",
        }
        df = df.join(
            self._read("product_template").withColumnsRenamed(renames),
            "product_tmpl_id",
            "left",
        )
        orderpoints_df = self._read("stock_warehouse_orderpoint")
        return _with_child_array(
            df,
            "orderpoints",
            orderpoints_df,
            "product_id",
            *_array_element_fields("product_product", "orderpoints"),
        )

    def _requisition_lines(self, df: DataFrame) -> DataFrame:
        df = self._look_up(
            df, "requisition_id", "purchase_requisition", requisition_date="create_date"
        )
        return self._with_unit(df, "product_uom_id")

    def _purchase_lines(self, df: DataFrame) -> DataFrame:
        renames = {"id": "order_id", "name": "order_name", "state": "order_state"}
        orders_df = self._read("purchase_order").withColumnsRenamed(renames)
        orders_df = self._look_up(
            orders_df, "picking_type_id", "stock_picking_type", warehouse="warehouse_id"
        )
        orders_df = self._look_up(
            orders_df, "warehouse", "stock_warehouse", warehouse_name="name"
        )
        return self._with_unit(df.join(orders_df, "order_id", "left"), "product_uom")

    def _moves(self, df: DataFrame) -> DataFrame:
        pickings_df = self._read("stock_picking")
        pickings_df = self._look_up(
            pickings_df, "id", PICKING_LINKS, purchase_id="first_id"
        )
        df = df.join(
            pickings_df.withColumnRenamed("id", "picking_id"), "picking_id", "left"
        )
        return self._with_unit(df, "product_uom")

    def _invoice_lines(self, df: DataFrame) -> DataFrame:
        renames = {
            name: f"invoice_{name}" for name in ("id", "number", "type", "state")
        }
        df = df.join(
            self._read("account_invoice").withColumnsRenamed(renames),
            "invoice_id",
            "left",
        )
        df = self._look_up(df, "id", INVOICE_LINKS, sale_line_id="first_id")
        return self._with_unit(
            df.withColumn("unit", coalesce("uom_id", "uos_id")), "unit"
        )

    def _return_lines(self, df: DataFrame) -> DataFrame:
        renames = {
            "id": "product_return_id",
            "code": "return_code",
            "ref": "order_ref",
            "date": "return_date",
        }
        df = df.join(
            self._read("product_return").withColumnsRenamed(renames),
            "product_return_id",
            "left",
        )
        return self._look_up(
            df, "return_reason_id", "return_reason", reason_code="reason_code"
        )

    def _audit_log(self, df: DataFrame) -> DataFrame:
        changes_df = self._look_up(
            self._read("auditlog_log_line"),
            "field_id",
            "ir_model_fields",
            field_name="name",
        )
        df = self._look_up(df, "model_id", "ir_model", model_name="name")
        df = self._look_up(df, "user_id", "res_users", user_partner_id="partner_id")
        df = df.withColumn(
            "item", when(col("model_name") == PRICELIST_ITEM, col("res_id"))
        )
        df = self._look_up(
            df, "item", "product_pricelist_item", pricelist="pricelist_id"
        )
        df = self._look_up(df, "pricelist", "product_pricelist", pricelist_name="name")
        return _with_child_array(
            df,
            "changes",
            changes_df,
            "log_id",
            *_array_element_fields("auditlog_log", "changes"),
        )


def _array_element_fields(table: str, column: str) -> list[str]:
    return TABLES[table][column].dataType.elementType.names


def _with_child_array(
    parent_df: DataFrame,
    array_col: str,
    child_df: DataFrame,
    foreign_key: str,
    *fields: str,
) -> DataFrame:
    """Add an array of each parent's child rows, ordered by ID: scalars for a single field, structs for several."""
    element = struct(*fields) if len(fields) > 1 else col(fields[0])
    sorted_elements = sort_array(collect_list(struct("id", element.alias("item"))))[
        "item"
    ]
    arrays_df = (
        child_df.where(col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(sorted_elements)
    )
    return parent_df.join(arrays_df.toDF("id", array_col), "id", "left")
