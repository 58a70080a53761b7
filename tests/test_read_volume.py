"""Check that a large table is scanned only once, even when several steps of a job use it."""

import pytest

from stockroute.plans.inventory.figures import LINES, MOVES, ProductMetrics
from stockroute.plans.upkeep.backfill import backfill_snapshots
from stockroute.plans.upkeep.publication import atomic_snapshot_publish
from tests.rows import (
    FRIDAY,
    bill_line,
    invoice_line,
    issue,
    line,
    order,
    partner,
    product,
    receipt,
    requisition_line,
)
from tests.support import measure_rows_read, values

# Padding rows do not affect results but dominate the rows-read metric, so it shows how often their table was scanned.
SINGLE_SCAN_ROWS = 2000


@pytest.mark.parametrize(
    "start, end, before, after",
    [
        ("2024-01-17", "2024-01-20", (2, 2, 4), (3, 3, 5)),
        ("2024-01-19", "2024-01-20", (0, 0, 0), (2, 2, 2)),
        ("2024-01-17", "2024-01-18", (2, 2, 4), (2, 2, 4)),
    ],
)
def test_atomic_publish_loads_share_one_source_scan(
    spark, erp_with, start, end, before, after
):
    requisitions = [
        requisition_line(requisition_date=f"2024-01-{day} 06:00")
        for day in (16, 17, 18, 18, 19, 20)
    ]
    # The first move is just inside the lookback window for the 17th and outside it for the 18th.
    moves = [
        issue(product_qty=52, write_date="2023-12-18 15:00"),
        issue(product_qty=26),
        issue(product_id=None),
    ]
    erp = erp_with(
        purchase_requisition_line=[
            *requisitions,
            requisition_line(product_id=None),
            requisition_line(requisition_date=None),
        ],
        stock_move=moves + [issue(state="draft")] * SINGLE_SCAN_ROWS,
        product_product=[product()],
    )
    options = {"as_of": "2024-01-18", "snapshots": "load_stock_history"}
    results = []
    rows_read = measure_rows_read(
        spark,
        lambda: results.extend(
            values(atomic_snapshot_publish(spark, erp, start, end, **options))
        ),
    )
    assert {row[1]: row[2:] for row in results} == {
        "before": before,
        "stopped": before,
        "after": after,
    }
    assert SINGLE_SCAN_ROWS < rows_read < 1.5 * SINGLE_SCAN_ROWS


def test_incremental_update_scans_changes_once_despite_duplicates_and_null_keys(
    spark, erp_with, tmp_path
):
    metrics = ProductMetrics(spark, tmp_path)
    initial_erp = erp_with(
        stock_move=[receipt(product_qty=10)] * 3,
        account_invoice_line=[bill_line(price_unit=7)],
    )
    metrics.apply(1, {name: initial_erp.table(name) for name in (MOVES, LINES)}, FRIDAY)

    updated_move = receipt(id=1, product_qty=4)
    dirty_moves = [
        updated_move,
        updated_move,
        receipt(id=2, product_id=None, product_qty=10),
        receipt(id=None, product_qty=99),
    ]
    erp = erp_with(stock_move=dirty_moves + [receipt(id=5)] * SINGLE_SCAN_ROWS)
    changes = {
        MOVES: erp.table(MOVES).where("product_qty > 0"),
        LINES: erp.table(LINES).limit(0),
    }
    rows_read = measure_rows_read(spark, lambda: metrics.apply(2, changes, FRIDAY))
    assert values(metrics.read(), "product_id", "qoh", "purchase_unit_price") == [
        (1, 14, 7)
    ]
    assert SINGLE_SCAN_ROWS < rows_read < 1.5 * SINGLE_SCAN_ROWS


def test_manifest_backfill_scans_orders_and_lines_once(spark, erp_with):
    confirmed = order(id=1, state="progress", confirmation_date="2024-01-19 09:00")
    orders = [
        confirmed,
        confirmed,
        confirmed | {"id": None},
        confirmed | {"id": 2, "confirmation_date": None},
    ]
    erp = erp_with(
        sale_order=orders
        + [confirmed | {"id": 3, "state": "draft"}] * SINGLE_SCAN_ROWS,
        sale_order_line=[line(id=1), line(id=1), line(id=None)]
        + [line(order_id=3)] * SINGLE_SCAN_ROWS,
        account_invoice_line=[
            invoice_line(sale_line_id=1, quantity=6),
            invoice_line(invoice_id=2),
        ],
        res_partner=[partner()],
        product_product=[product()],
    )
    options = {
        "start": "2024-01-19",
        "end": "2024-01-21",
        "snapshots": "load_delivery_manifest",
    }
    results = []
    rows_read = measure_rows_read(
        spark, lambda: results.extend(values(backfill_snapshots(spark, erp, **options)))
    )
    assert [row[1:] for row in results] == [("2024-01-19", 1, 6), ("2024-01-20", 0, 0)]
    assert 2 * SINGLE_SCAN_ROWS < rows_read < 2.5 * SINGLE_SCAN_ROWS
