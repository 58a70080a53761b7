"""Generate a small synthetic extract with many nulls, ties, duplicates and dangling foreign keys."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from stockroute.sources.schemas import FACTOR, MONEY, OPTIONAL_TABLES, TABLES

ROW_COUNTS = {
    "sale_order": 900,
    "sale_order_line": 1500,
    "res_partner": 60,
    "product_product": 40,
    "product_category": 12,
    "purchase_requisition_line": 400,
    "purchase_order_line": 400,
    "stock_move": 1500,
    "account_invoice_line": 1500,
    "product_return_line": 300,
    "ofs_delivery": 1200,
    "auditlog_log": 400,
}

DAYS = [
    date(2024, 1, day)
    for day in (14, 16, 17, 18, 18, 19, 19, 19, 19, 20, 20, 20, 21, 22, 22, 28, 29)
]
DAYS += [
    date(2023, 11, 1),
    date(2023, 11, 6),
    date(2023, 12, 19),
    date(2023, 12, 20),
    date(2024, 1, 12),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(minutes=59),
    timedelta(hours=1),
    timedelta(hours=21, milliseconds=250),
]
TIME_OFFSETS += [timedelta(days=1, microseconds=-1)]
TEXTS = [
    "",
    " ",
    "a",
    "A ",
    "a  b",
    "A b",
    "x-y",
    "x–y",
    'say "hi"',
    "a,b",
    "1\n2",
    "1\r\n2",
    "\r",
    "é\\",
    "#",
    "null",
    "😀",
]
STATES = [
    "draft",
    "sent",
    "sale",
    "sale",
    "progress",
    "progress",
    "done",
    "done",
    "cancel",
    "rejected",
    "Done ",
]

COLUMN_CHOICES = {
    "sale_order.state": STATES,
    "stock_move.state": ["done", "done", "done", "draft"],
    "order_state": ["approved", "approved", "approved", "purchase", "draft", "cancel"],
    "invoice_type": ["out_invoice", "out_invoice", "in_invoice", "out_refund"],
    "invoice_state": ["open", "paid", "open", "paid", "draft", "cancel"],
    "invoice_number": ["SAJ/1", "SAJ", "saj/2", "BILL/3"],
    "product_category.name": [
        "Farm Inputs & Equipment",
        "Construction Materials and Equipment",
        "Food",
        "food ",
    ],
    "default_code": ["KX001", "A", "B", "C", "D", "E", "F", "a", ""],
    "uom_name": ["Piece", "Dozen", ""],
    "tags": ["Institution", "Vendor", "TBCs", "vendor"],
    "phone": [
        "0000000000",
        "n/a",
        "123456789",
        *[f"{prefix}000-000-{n:04d}" for prefix in ("", "+999 ") for n in range(60)],
    ],
    "res_partner.name": [
        *TEXTS,
        *[f"{word}-{n}" for word in ("shop", " SHOP") for n in range(60)],
    ],
    "order_ref": [
        template.format(n)
        for n in range(1, 40)
        for template in (
            "sale.order,{}",
            "sale.order, {} ",
            "x,{},7",
            ",0{}",
            "sale.order {}",
            "x,{}.0",
            "x,{}\n",
            "x,{}" + "0" * 20,
        )
    ],
    "model_name": [
        "Product Template",
        "Product Template",
        "Pricelist item",
        "Pricelist Item",
    ],
    "field_name": ["list_price", "list_price", "name"],
    "new_value": [
        "10",
        "10.0",
        " 1,250.00",
        "7000",
        "0.01",
        "False",
        "",
        "-5",
        "1.234",
        "5\n",
        "1" * 13,
        "٣",
        "1e3",
    ],
    "stock_move.location_id": [12, 12, 61, 13, 8, 8],
    "location_dest_id": [12, 12, 61, 13, 9, 9],
    "latitude": [0.0, 0.0, 0.01, 0.02, 0.03, -0.02, 0.05, 90.0, 91.0],
    "longitude": [0.0, 0.01, 0.02, -0.03, 179.99, -179.99, 180.0, 181.0],
    "sale_order_line.order_id": range(920),
    "purchase_order_line.order_id": range(25),
    "purchase_id": range(30),
    "purchase_line_id": range(420),
    "sale_line_id": range(1520),
    "line_id": range(1520),
    "invoice_id": range(400),
    "product_id": range(43),
    "categ_id": range(14),
    "parent_id": range(14),
    "product_tmpl_id": range(25),
    "res_id": range(5, 22),
    "sale_order.partner_id": [*range(150), *[*range(1, 30)] * 15, *[1] * 200],
    "route_id": range(4),
}


def _random_value(rng: random.Random, table: str, column: str, data_type: DataType):
    if rng.random() < 0.08:
        return None
    if isinstance(data_type, ArrayType):
        items = [
            _random_value(rng, table, column, data_type.elementType)
            for _ in range(rng.choice([0, 1, 1, 2, 3]))
        ]
        return items + items[:1] if rng.random() < 0.2 else items
    if isinstance(data_type, StructType):
        return {
            field.name: _random_value(rng, table, field.name, field.dataType)
            for field in data_type
        }
    if choices := COLUMN_CHOICES.get(f"{table}.{column}") or COLUMN_CHOICES.get(column):
        return rng.choice(choices)
    if data_type == FACTOR:
        return rng.choice(
            ["1", "1", "1", "0.5", "0.25", "0.083333333333", "2", "0", "-1"]
        )
    if data_type == MONEY:
        return rng.choice(
            [
                "0",
                "-5",
                "0.01",
                "10",
                "10.05",
                "1250",
                "6000",
                "6000.01",
                "10000",
                "10000.01",
                "25000",
            ]
        )
    if isinstance(data_type, DecimalType):
        return rng.choice(
            ["0", "1", "1", "2", "2", "-1", "0.005", "0.125", "1.004", "12", "26"]
        )
    if isinstance(data_type, TimestampNTZType):
        return datetime.combine(rng.choice(DAYS), time()) + rng.choice(TIME_OFFSETS)
    choices_by_type = {
        DateType(): DAYS,
        BooleanType(): [True, True, False],
        StringType(): TEXTS,
        LongType(): range(64),
    }
    return rng.choice(choices_by_type[data_type])


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for table, schema in TABLES.items():
        fields = [field for field in schema if field.name != "id"]
        rows = [
            {f.name: _random_value(rng, table, f.name, f.dataType) for f in fields}
            for _ in range(ROW_COUNTS[table])
        ]
        tables[table] = rows + rng.sample(rows, len(rows) // 10)
    _add_rare_cases(rng, tables["sale_order"], tables["sale_order_line"])
    return tables | _generate_optional_tables(rng)


def _generate_optional_tables(rng: random.Random) -> dict[str, list[dict]]:
    fields = OPTIONAL_TABLES["agent_recruitment"][1:]
    regions = [
        ("a", 0.01, 30),
        ("A ", -179.9, 300),
        ("a", 5, 1),
        ("", 0, 0.125),
        ("😀", 0.02, 0),
        ("x-y", 0.5, 26),
    ]
    return {
        "agent_recruitment": [
            {f.name: _random_value(rng, "", f.name, f.dataType) for f in fields}
            for _ in range(120)
        ],
        "delivery_region": [
            dict(name=name, latitude=0.02, longitude=lon, payload_kg=kg)
            for name, lon, kg in regions
        ],
    }


def _add_rare_cases(rng: random.Random, orders: list[dict], lines: list[dict]) -> None:
    """Add next-day orders and duplicate order submissions, which random generation produces too rarely."""
    for order in rng.sample(orders, 120):
        order.update(
            confirmation_date=datetime(2024, 1, 19) + rng.choice(TIME_OFFSETS),
            date_delivery=date(2024, 1, 20),
        )
    for original_id in rng.choices(range(1, 200), k=60):
        orders.append(orders[original_id - 1])
        copied_lines = [
            {**line, "order_id": len(orders)}
            for line in lines
            if line["order_id"] == original_id
        ]
        lines += copied_lines[::-1] + (copied_lines[:1] if rng.random() < 0.3 else [])
