from stockroute.plans.purchasing.purchase_orders import (
    purchases_placed,
    purchases_received,
)
from stockroute.plans.purchasing.receipts import (
    load_purchase_vs_inbound,
    purchase_vs_inbound,
)
from stockroute.plans.purchasing.requisitions import (
    requisition_lines_report,
    requisition_vs_purchase,
)
from stockroute.plans.purchasing.suppliers import (
    purchase_three_way_match,
    supplier_scorecard,
)
from tests.rows import (
    FRIDAY,
    FRIDAY_PERIOD,
    bill_line,
    category,
    partner,
    product,
    purchase,
    receipt,
    requisition_line,
)
from tests.support import read_csv_column, values


def test_purchase_statuses_at_boundary_values(erp_with):
    cases = [
        (dict(qty_to_purchase=10), dict(product_qty=10), "purchased"),
        (dict(qty_to_purchase=10), dict(product_qty=6), "less purchased"),
        (
            dict(qty_to_purchase=10),
            dict(product_qty=6, uom_factor=0.5),
            "more purchased",
        ),
        (dict(qty_to_purchase=10), dict(product_qty=10.004), "purchased"),
        (dict(qty_to_purchase=10), dict(product_qty=10.005), "more purchased"),
        (
            dict(qty_to_purchase=12),
            dict(product_qty=1, uom_factor="0.083333333333"),
            "purchased",
        ),
        (
            dict(product_qty=10, qty_to_purchase=4, qty_available=10),
            dict(),
            "purchase not required",
        ),
        (
            dict(product_qty=10, qty_to_purchase=4, qty_available=9),
            dict(),
            "not purchased",
        ),
        (dict(), dict(product_qty=5), "not purchased"),
    ]
    erp = erp_with(
        product_category=[category()],
        product_product=[product() for _ in cases],
        purchase_requisition_line=[
            requisition_line(product_id=n, **case[0]) for n, case in enumerate(cases, 1)
        ],
        purchase_order_line=[
            purchase(product_id=n, **case[1]) for n, case in enumerate(cases, 1)
        ],
    )
    actual = values(requisition_vs_purchase(erp, FRIDAY_PERIOD), "product_id", "state")
    assert actual == [(n, case[2]) for n, case in enumerate(cases, 1)]


def test_receipts_fan_out_to_each_order_and_snapshot_keeps_first_order(spark, erp_with):
    erp = erp_with(
        res_partner=[partner()],
        product_product=[product()],
        purchase_order_line=[
            purchase(order_id=1, product_qty=5),
            purchase(order_id=2, product_qty=7),
        ],
        stock_move=[
            receipt(purchase_id=2, product_qty=7),
            receipt(purchase_id=2, product_qty=9, location_id=12),
        ],
    )
    assert values(purchase_vs_inbound(erp, FRIDAY_PERIOD), "po_id", "state") == [
        (1, "more received"),
        (2, "received"),
    ]
    assert values(
        load_purchase_vs_inbound(spark, erp, recheck=False), "po_id", "qty_received"
    ) == [(1, 7)]


def test_midnight_is_the_cutoff_between_placed_and_received_purchases(erp_with):
    erp = erp_with(
        purchase_order_line=[
            purchase(date_order="2024-01-19 00:00", product_qty=1),
            purchase(date_order="2024-01-19 10:00", product_qty=2),
            purchase(date_order="2024-01-25 10:00", product_qty=3),
            purchase(date_order="2024-01-19 10:00", product_qty=4, order_state="draft"),
        ],
        stock_move=[receipt(purchase_line_id=line_id) for line_id in (1, 2, 3, 4)],
    )
    assert values(purchases_placed(erp, FRIDAY), "qty_ordered") == [2, 3]
    assert values(purchases_received(erp, FRIDAY), "qty_ordered") == [1]
    assert values(purchases_received(erp, FRIDAY, whole_day=True), "qty_ordered") == [
        1,
        2,
    ]


def test_requisition_report_has_title_and_sorts_by_hidden_product_id(
    spark, erp_with, tmp_path
):
    erp = erp_with(
        product_product=[product(tmpl_name="Zinc"), product(tmpl_name="Axe")],
        purchase_requisition_line=[
            requisition_line(product_id=2),
            requisition_line(product_id=1),
            requisition_line(create_date="2024-01-18 23:59"),
        ],
    )
    assert (
        "product_id"
        not in requisition_lines_report(spark, erp, output=tmp_path).columns
    )
    report_dir = tmp_path / "requisition_lines_report" / "2024-01-19"
    assert read_csv_column(
        report_dir, "Product Name", section="Purchase Requisition Lines"
    ) == ["Zinc", "Axe"]


def test_three_way_match_gives_precedence_to_billing_mismatches(spark, erp_with):
    cases = {
        "overbilled": (8, 10),
        "underbilled": (10, 8),
        "matched": (10, 10),
        "open": (0, 0),
        "short": (8, 8),
        "over": (12, 12),
    }
    line_quantities = list(enumerate(cases.values(), 1))
    erp = erp_with(
        purchase_order_line=[purchase(product_qty=5, uom_factor=0.5) for _ in cases],
        stock_move=[
            receipt(purchase_line_id=n, product_qty=received)
            for n, (received, _) in line_quantities
        ],
        account_invoice_line=[
            bill_line(purchase_line_id=n, quantity=billed)
            for n, (_, billed) in line_quantities
        ],
    )
    assert values(
        purchase_three_way_match(spark, erp), "purchase_line_id", "status"
    ) == list(enumerate(cases, 1))


def test_overdelivery_does_not_increase_supplier_fill_rate(spark, erp_with):
    erp = erp_with(
        res_partner=[partner(name="Mill")],
        purchase_order_line=[
            purchase(product_qty=10, date_order="2024-01-18") for _ in range(3)
        ],
        stock_move=[
            receipt(purchase_line_id=1, product_qty=30),
            receipt(purchase_line_id=2, product_qty=5, write_date="2024-01-20"),
        ],
    )
    assert values(supplier_scorecard(spark, erp)) == [(1, "Mill", 3, 2, 1, 0.5, 1.5)]
