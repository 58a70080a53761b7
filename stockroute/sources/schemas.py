"""Declared schemas of the twelve tables of an ERP extract.

Line tables include their header's columns, small lookups are resolved to names and small child tables are nested as
arrays. Only ``id`` columns are unique and non-null; any other column may be null or hold an orphaned foreign key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
DOUBLE = DoubleType()
QUANTITY = DecimalType(16, 3)
MONEY = DecimalType(16, 2)
FACTOR = DecimalType(18, 12)


class SchemaError(ValueError):
    """Raised when stored data does not match its declared schema."""


def record(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(
    dataset_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{dataset_name}: {'; '.join(mismatches)}")


PROFILE_SCHEMA = record(
    route_id=ID,
    route_name=TEXT,
    region_name=TEXT,
    location_id=ID,
    location_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

TABLES = {
    "sale_order": record(
        id=ID,
        name=TEXT,
        state=TEXT,
        partner_id=ID,
        user_partner_id=ID,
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
        payments=ArrayType(record(amount=MONEY, payment_date=DATE)),
        redelivery_dates=ArrayType(DATE),
    ),
    "sale_order_line": record(
        id=ID,
        order_id=ID,
        product_id=ID,
        name=TEXT,
        product_uom_qty=QUANTITY,
        price_unit=MONEY,
    ),
    "res_partner": record(
        id=ID,
        name=TEXT,
        phone=TEXT,
        is_agent=FLAG,
        sale_associate_id=ID,
        tags=ArrayType(TEXT),
        profiles=ArrayType(PROFILE_SCHEMA),
    ),
    "product_product": record(
        id=ID,
        default_code=TEXT,
        name=TEXT,
        active=FLAG,
        product_tmpl_id=ID,
        tmpl_name=TEXT,
        tmpl_code=TEXT,
        categ_id=ID,
        list_price=MONEY,
        standard_price=MONEY,
        weight=QUANTITY,
        can_stock=FLAG,
        sale_ok=FLAG,
        orderpoints=ArrayType(
            record(product_min_qty=QUANTITY, product_max_qty=QUANTITY, active=FLAG)
        ),
    ),
    "product_category": record(id=ID, name=TEXT, parent_id=ID),
    "purchase_requisition_line": record(
        requisition_id=ID,
        requisition_date=TIME,
        product_id=ID,
        uom_name=TEXT,
        uom_factor=FACTOR,
        product_qty=QUANTITY,
        qty_to_purchase=QUANTITY,
        pending_in=QUANTITY,
        pending_out=QUANTITY,
        qty_available=QUANTITY,
        category=TEXT,
        create_date=TIME,
    ),
    "purchase_order_line": record(
        id=ID,
        order_id=ID,
        order_name=TEXT,
        order_state=TEXT,
        partner_id=ID,
        warehouse_name=TEXT,
        create_date=TIME,
        date_order=TIME,
        date_planned=TIME,
        product_id=ID,
        uom_name=TEXT,
        uom_factor=FACTOR,
        product_qty=QUANTITY,
    ),
    "stock_move": record(
        id=ID,
        product_id=ID,
        picking_id=ID,
        scheduled_date=TIME,
        sale_id=ID,
        purchase_id=ID,
        purchase_line_id=ID,
        uom_name=TEXT,
        uom_factor=FACTOR,
        product_qty=QUANTITY,
        location_id=ID,
        location_dest_id=ID,
        state=TEXT,
        write_date=TIME,
    ),
    "account_invoice_line": record(
        id=ID,
        invoice_id=ID,
        invoice_number=TEXT,
        invoice_type=TEXT,
        invoice_state=TEXT,
        receipt_ref=TEXT,
        date_invoice=DATE,
        product_id=ID,
        sale_line_id=ID,
        purchase_line_id=ID,
        uom_name=TEXT,
        uom_factor=FACTOR,
        quantity=QUANTITY,
        price_unit=MONEY,
        create_date=TIME,
    ),
    "product_return_line": record(
        product_return_id=ID,
        return_code=TEXT,
        order_ref=TEXT,
        partner_id=ID,
        return_date=TIME,
        create_date=TIME,
        product_id=ID,
        reason_code=TEXT,
        product_returned_quantity=QUANTITY,
        unit_sale_price=MONEY,
    ),
    "ofs_delivery": record(
        line_id=ID,
        qty=QUANTITY,
        balance=QUANTITY,
        receipt_ref=TEXT,
        date_sync=TIME,
        date_delivery=DATE,
        processed=FLAG,
    ),
    "auditlog_log": record(
        id=ID,
        name=TEXT,
        model_name=TEXT,
        res_id=ID,
        pricelist_name=TEXT,
        user_partner_id=ID,
        write_date=TIME,
        changes=ArrayType(record(field_name=TEXT, old_value=TEXT, new_value=TEXT)),
    ),
}

INVOICE_LINKS = "sale_order_line_invoice_rel"
PICKING_LINKS = "purchase_order_stock_picking_rel"

# Optional extract tables. If a link table is absent, a row's own ``sale_line_id`` or ``purchase_id`` is its
# only link.
OPTIONAL_TABLES = {
    INVOICE_LINKS: record(order_line_id=ID, invoice_line_id=ID),
    PICKING_LINKS: record(purchase_order_id=ID, stock_picking_id=ID),
    "delivery_region": record(
        id=ID, name=TEXT, latitude=DOUBLE, longitude=DOUBLE, payload_kg=QUANTITY
    ),
    "agent_recruitment": record(
        id=ID, partner_id=ID, date_recruited=DATE, create_date=TIME
    ),
}

# Timestamp columns that have a day index because jobs filter them by date.
INDEXED_TIMESTAMPS = {
    "sale_order": ("confirmation_date",),
    "purchase_requisition_line": ("requisition_date", "create_date"),
    "purchase_order_line": ("create_date", "date_order", "date_planned"),
    "stock_move": ("scheduled_date", "write_date"),
    "product_return_line": ("return_date",),
    "auditlog_log": ("write_date",),
}
