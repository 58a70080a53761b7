"""Tests that merged documents resolve through every link and missing columns raise instead of reading as null."""

import pyarrow.parquet as pq
import pytest

from stockroute import Erp
from stockroute.plans.inventory.ledger import build_stock_ledger
from stockroute.plans.logistics.backlog import backlog_alert
from stockroute.plans.logistics.manifest import delivery_manifest, dispatch_lines
from stockroute.plans.logistics.service import order_line_fulfilment
from stockroute.plans.partners.messages import compute_agent_balances
from stockroute.plans.purchasing.receipts import aggregate_planned_receipts
from stockroute.plans.sales.documents import trace_order_documents
from stockroute.sources.normalised import ERP_TABLES
from stockroute.sources.schemas import INVOICE_LINKS, PICKING_LINKS, SchemaError
from tests.rows import FRIDAY, FRIDAY_PERIOD, invoice_line, line, order
from tests.support import to_arrow_table, values, write_extract

NEXT_DAY_ORDER = dict(
    state="done",
    partner_id=1,
    user_id=1,
    confirmation_date="2024-01-19 09:00",
    date_delivery="2024-01-20",
)
RECEIPT_MOVE = dict(
    state="done",
    location_id=8,
    location_dest_id=12,
    write_date="2024-01-19 10:00",
    product_uom=1,
)

# One invoice line links to two sales orders, and one picking to two purchase orders (only the second is due on Friday).
MERGED_LINE_TABLES = {
    "sale_order": [
        NEXT_DAY_ORDER | dict(id=1, name="S1"),
        NEXT_DAY_ORDER | dict(id=2, name="S2"),
    ],
    "sale_order_line": [dict(id=10, order_id=1), dict(id=20, order_id=2)],
    INVOICE_LINKS: [
        dict(order_line_id=line_id, invoice_line_id=1) for line_id in (10, 20)
    ],
    "account_invoice": [dict(id=1, type="out_invoice", state="open")],
    "account_invoice_line": [dict(id=1, invoice_id=1, product_id=1, quantity=6)],
    "product_product": [dict(id=1)],
    "product_uom": [dict(id=1, name="Piece", factor=1)],
    "res_partner": [dict(id=1)],
    "res_users": [dict(id=1, partner_id=1)],
    "res_partner_data": [dict(id=1, partner_id=1, route_id=1)],
    "delivery_route": [dict(id=1)],
    "purchase_order": [
        dict(id=1, date_planned="2024-01-10"),
        dict(id=2, date_planned="2024-01-19"),
    ],
    "purchase_order_line": [dict(id=1, order_id=1), dict(id=2, order_id=2)],
    PICKING_LINKS: [
        dict(purchase_order_id=order_id, stock_picking_id=1) for order_id in (1, 2)
    ],
    "stock_picking": [dict(id=1)],
    "stock_move": [
        RECEIPT_MOVE | dict(id=1, picking_id=1, product_id=1, product_qty=5)
    ],
}


def test_merged_documents_join_through_every_link_without_double_counting(spark):
    def read_table(table):
        return spark.createDataFrame(
            to_arrow_table(ERP_TABLES[table], MERGED_LINE_TABLES.get(table, [])),
            ERP_TABLES[table],
        )

    erp = Erp.from_normalised(spark, read_table)
    assert values(dispatch_lines(erp, FRIDAY), "order_name", "quantity") == [
        ("S1", 6),
        ("S2", 6),
    ]
    assert values(delivery_manifest(erp, FRIDAY_PERIOD), "so_name", "qty_invoice") == [
        ("S1", 6),
        ("S2", 6),
    ]
    assert values(aggregate_planned_receipts(erp, FRIDAY_PERIOD, 12), "received") == [5]
    assert values(build_stock_ledger(erp, FRIDAY), "change") == [5]
    assert values(trace_order_documents(spark, erp)) == [
        *[("purchase", order_id, 1, 1, 5, 2.5) for order_id in (1, 2)],
        *[("sale", order_id, 1, 1, 6, 3) for order_id in (1, 2)],
    ]


def test_merged_invoice_line_is_allocated_across_order_lines(spark, erp_with):
    erp = erp_with(
        sale_order=[order(partner_id=partner_id) for partner_id in (1, 2, 3)],
        sale_order_line=[
            line(order_id=order_id, product_uom_qty=5) for order_id in (1, 2, 3)
        ],
        account_invoice_line=[
            invoice_line(sale_line_id=1, quantity=quantity, price_unit=3)
            for quantity in (10, 1, 8)
        ],
        **{
            INVOICE_LINKS: [
                dict(order_line_id=n, invoice_line_id=inv_line_id)
                for inv_line_id in (1, 1, 2)
                for n in range(1, inv_line_id + 2)
            ]
        },
    )
    assert values(order_line_fulfilment(spark, erp), "invoiced") == pytest.approx(
        [1 / 3, 5 + 1 / 3, 5 + 1 / 3]
    )
    assert values(compute_agent_balances(erp, FRIDAY), "agent_id", "balance") == [
        (1, 16),
        (2, 16),
        (3, 1),
    ]
    assert values(erp.invoice_line_shares.selectExpr("sum(quantity) = 19")) == [(True,)]


def test_missing_column_fails_only_jobs_that_read_it(spark, tmp_path):
    def drop_column(table, column):
        path = tmp_path / f"{table}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)

    invoice_lines = [invoice_line(sale_line_id=1)]
    source = write_extract(
        tmp_path,
        sale_order=[order()],
        sale_order_line=[line()],
        account_invoice_line=invoice_lines,
    )
    assert values(backlog_alert(spark, source), "backlog") == [0]
    drop_column("ofs_delivery", "processed")
    with pytest.raises(SchemaError, match="ofs_delivery lacks processed"):
        backlog_alert(spark, source)

    drop_column("account_invoice_line", "price_unit")
    assert values(trace_order_documents(spark, source)) == [("sale", 1, 1, 0, 1, 1)]
    drop_column("account_invoice_line", "quantity")
    with pytest.raises(SchemaError, match="account_invoice_line lacks quantity"):
        trace_order_documents(spark, source)
