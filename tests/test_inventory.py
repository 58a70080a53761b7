from collections import defaultdict

import pytest

from stockroute import Erp, Period
from stockroute.plans.inventory.availability import available_vs_outbound
from stockroute.plans.inventory.demand import (
    pending_by_template,
    pending_order_allocation,
)
from stockroute.plans.inventory.ledger import (
    daily_stock_balance,
    requisition_stock_check,
    stock_ageing,
    stockout_spells,
)
from stockroute.plans.inventory.recall import recall_contacts, receipt_recall_trace
from stockroute.plans.inventory.replenishment import (
    pooled_replenishment_report,
    stock_cover,
)
from stockroute.plans.inventory.safety_stock import safety_stock_levels
from stockroute.plans.inventory.stock_history import stock_history
from stockroute.plans.inventory.valuation import (
    compute_monthly_valuation,
    stock_valuation,
)
from tests.rows import (
    FRIDAY,
    FRIDAY_PERIOD,
    bill_line,
    invoice_line,
    issue,
    line,
    order,
    partner,
    product,
    purchase,
    receipt,
    requisition_line,
)
from tests.support import connect_duckdb, values


def test_availability_averages_stock_and_converts_receipts(erp_with):
    erp = erp_with(
        product_product=[product()],
        purchase_requisition_line=[
            requisition_line(qty_available=10),
            requisition_line(qty_available=20),
            requisition_line(),
        ],
        stock_move=[
            receipt(product_qty=3, uom_factor=0.25, scheduled_date="2024-01-19 11:00")
        ],
    )
    assert values(
        available_vs_outbound(erp, FRIDAY_PERIOD), "qoh", "qty_inbound", "qty_available"
    ) == [(15, 12, 27)]


def test_saturday_and_sunday_both_report_monday_demand(erp_with):
    erp = erp_with(
        product_product=[product()],
        purchase_requisition_line=[
            requisition_line(requisition_date=f"2024-01-{day}") for day in (19, 20, 21)
        ],
        sale_order=[order(state="progress", date_delivery="2024-01-22")],
        sale_order_line=[line(product_uom_qty=4)],
    )
    df = available_vs_outbound(erp, Period.between("2024-01-19", "2024-01-22"))
    assert values(df, "date_report", "qty_outbound") == [
        ("2024-01-19", 0),
        ("2024-01-20", 4),
        ("2024-01-21", 4),
    ]


@pytest.mark.parametrize(
    "options, rate",
    [
        ({}, 3),
        ({"bounded": True}, 2),
        ({"exclude_sundays": True}, 2),
        ({"bounded": True, "exclude_sundays": True}, 1),
    ],
)
def test_sales_rate_respects_window_options(erp_with, options, rate):
    before_window = "2023-12-19"
    window_start = "2023-12-20"
    sunday = "2024-01-14"
    future_day = "2024-01-20"
    erp = erp_with(
        product_product=[product(orderpoints=[{"active": True}])],
        purchase_requisition_line=[requisition_line()],
        stock_move=[
            issue(product_qty=26, write_date=day)
            for day in (before_window, window_start, sunday, future_day)
        ],
        account_invoice_line=[
            invoice_line(quantity=26, date_invoice=day)
            for day in (before_window, window_start, sunday, future_day)
        ],
    )
    assert values(stock_history(erp, FRIDAY_PERIOD, **options), "avg_4_wk_sale") == [
        rate
    ]
    assert values(stock_cover(erp, FRIDAY, **options), "daily_sales") == [rate]


def test_each_location_subtracts_total_outflow_unless_pooled(erp_with):
    erp = erp_with(
        product_product=[
            product(
                orderpoints=[
                    {"product_min_qty": 20, "product_max_qty": 70, "active": True}
                ]
            )
        ],
        stock_move=[
            receipt(product_qty=100),
            receipt(product_qty=40, location_dest_id=61),
            issue(product_qty=5, location_dest_id=61),
            issue(product_qty=30),
        ],
        account_invoice_line=[invoice_line(quantity=52)],
    )
    columns = ("qoh", "band", "cover_days")
    assert values(stock_cover(erp, FRIDAY), *columns) == [
        (10, "Under Min", 5),
        (70, "Over Max", 35),
    ]
    assert values(stock_cover(erp, FRIDAY, pool_locations=True), *columns) == [
        (110, "Over Max", 55)
    ]


def test_balances_are_forward_filled_and_grouped_into_stockout_periods(spark, erp_with):
    erp = erp_with(
        stock_move=[
            receipt(product_qty=5, write_date="2023-12-01"),
            issue(product_qty=5, write_date="2024-01-02"),
            issue(product_qty=2, write_date="2024-01-03"),
            receipt(product_qty=3, write_date="2024-01-05"),
            issue(product_qty=1, write_date="2024-01-06"),
        ]
    )
    balances = values(
        daily_stock_balance(spark, erp, "2024-01-01", "2024-01-08"),
        "stock_date",
        "closing",
    )
    assert [closing for _, closing in balances] == [5, 0, -2, -2, 1, 0, 0]
    assert values(stockout_spells(spark, erp, "2024-01-01", "2024-01-08")) == [
        (1, "2024-01-02", "2024-01-04", 3, -2, False),
        (1, "2024-01-06", "2024-01-07", 2, 0, True),
    ]


def test_stock_ageing_consumes_receipts_fifo_regardless_of_outflow_date(
    spark, erp_with, many_tasks
):
    receipts = [
        receipt(product_qty=10, write_date=f"2024-01-{day}") for day in (12, 10, 15)
    ]
    erp = erp_with(
        stock_move=[*receipts, issue(product_qty=14, write_date="2024-01-01")]
    )
    assert values(stock_ageing(spark, erp), "move_id", "qty_left", "age_days") == [
        (1, 6, 7),
        (3, 10, 4),
    ]


def test_requisition_check_uses_point_in_time_balance(spark, erp_with, many_tasks):
    erp = erp_with(
        stock_move=[
            receipt(product_qty=7, write_date="2024-01-19 06:00"),
            issue(product_qty=3),
        ],
        purchase_requisition_line=[
            requisition_line(qty_available=9),
            requisition_line(qty_available=9),
        ],
    )
    assert values(
        requisition_stock_check(spark, erp), "qty_in_ledger", "difference"
    ) == [(7, 2)]


def test_allocates_stock_to_earliest_delivery_first(spark, erp_with, many_tasks):
    erp = erp_with(
        stock_move=[receipt(product_qty=7)],
        sale_order=[
            order(state="progress", date_delivery=f"2024-01-{day}")
            for day in (25, 22, 23, 24)
        ],
        sale_order_line=[
            line(order_id=order_id, product_uom_qty=5) for order_id in (1, 2, 3)
        ],
        product_product=[product()],
    )
    allocation_df = pending_order_allocation(spark, erp)
    assert values(allocation_df, "order_id", "allocated", "shortfall") == [
        (1, 0, 5),
        (2, 5, 0),
        (3, 2, 3),
    ]
    assert values(pending_by_template(erp, FRIDAY), "tmpl_name", "qty_pending") == [
        ("Soap", 15),
        (None, None),
    ]


def test_pooled_report_excludes_future_data_and_averages_over_included_days(
    spark, erp_with
):
    erp = erp_with(
        product_product=[
            product(
                orderpoints=[
                    {"product_min_qty": 20, "product_max_qty": 50, "active": True}
                ]
            )
        ],
        stock_move=[
            receipt(product_qty=10),
            receipt(product_qty=99, write_date="2024-01-20"),
        ],
        purchase_order_line=[
            purchase(date_order=day) for day in ("2024-01-05", "2024-01-20")
        ],
        account_invoice_line=[
            invoice_line(quantity=54),
            invoice_line(quantity=99, date_invoice="2024-01-20"),
        ],
    )
    report = values(
        pooled_replenishment_report(spark, erp, FRIDAY),
        "qoh",
        "daily_sales",
        "cover_days",
        "last_ordered",
    )
    assert report == [(10, 2, 5, "2024-01-05 00:00:00")]


def test_safety_stock_accounts_for_demand_and_lead_time_variance(spark, erp_with):
    # Demand of 8, 0, 0 and 0 has mean 2 and variance 12. Lead times of 2 and 4 days have mean 3 and variance 1.
    erp = erp_with(
        product_product=[product()],
        sale_order=[order(date_order="2024-01-16")],
        sale_order_line=[line(product_uom_qty=8)],
        purchase_order_line=[purchase(date_order="2024-01-01", product_qty=1)] * 2,
        stock_move=[
            receipt(
                purchase_line_id=n, product_qty=1, write_date=f"2024-01-0{1 + 2 * n}"
            )
            for n in (1, 2)
        ],
    )
    [actual] = values(
        safety_stock_levels(spark, erp, FRIDAY, days=4),
        "daily_demand",
        "lead_days",
        "suggested_min",
    )
    assert actual == pytest.approx(
        (2, 3, 2 * 3 + 1.644854 * (3 * 12 + 2**2 * 1) ** 0.5)
    )


def test_only_billed_receipts_update_average_cost(spark, erp_with):
    erp = erp_with(
        product_product=[product(standard_price=2)],
        account_invoice_line=[
            bill_line(purchase_line_id=1, price_unit=10, uom_factor=0.5)
        ],
        stock_move=[
            receipt(product_qty=10, write_date="2023-12-01"),
            issue(product_qty=4, write_date="2023-12-02"),
            receipt(product_qty=3, purchase_line_id=1, write_date="2024-01-01"),
            issue(product_qty=10, write_date="2024-01-02"),
            receipt(product_qty=2, purchase_line_id=1, write_date="2024-02-01"),
        ],
    )
    expected = [(6, 2, 12, 8), (-1, 3, -3, 30), (1, 5, 5, 0)]
    assert [row[2:] for row in values(stock_valuation(spark, erp))] == [
        pytest.approx(row) for row in expected
    ]


def test_chunked_valuation_matches_sequential_reference(spark, messy, many_tasks):
    moves = connect_duckdb(messy).sql("""
        WITH costs AS (
            SELECT purchase_line_id, sum(quantity::DOUBLE * price_unit) / sum(quantity / uom_factor) AS cost
            FROM account_invoice_line
            WHERE invoice_type = 'in_invoice' AND invoice_state IN ('open', 'paid')
              AND quantity > 0 AND price_unit > 0 AND uom_factor > 0
            GROUP BY ALL
        )
        SELECT product_id, strftime(write_date, '%Y-%m-01'), location_dest_id IN (12, 61) AS inward,
               round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS qty, cost,
               coalesce(standard_price, 0)::DOUBLE
        FROM stock_move m LEFT JOIN costs USING (purchase_line_id) LEFT JOIN product_product p ON p.id = product_id
        WHERE state = 'done' AND inward <> (location_id IN (12, 61)) AND qty > 0
          AND product_id IS NOT NULL AND write_date IS NOT NULL
        ORDER BY product_id, write_date, m.id
    """)
    stock = defaultdict(float)
    avg_cost = {}
    cogs = defaultdict(float)
    expected = {}
    for product_id, month, is_inbound, qty, cost, standard_price in moves.fetchall():
        qty = float(qty)
        on_hand = max(stock[product_id], 0)
        avg_cost.setdefault(product_id, standard_price)
        if is_inbound and cost is not None:
            avg_cost[product_id] = (on_hand * avg_cost[product_id] + qty * cost) / (
                on_hand + qty
            )
        cogs[product_id, month] += 0 if is_inbound else qty * avg_cost[product_id]
        stock[product_id] += qty if is_inbound else -qty
        expected[product_id, month] = (
            stock[product_id],
            avg_cost[product_id],
            stock[product_id] * avg_cost[product_id],
            cogs[product_id, month],
        )
    actual = {
        row[:2]: row[2:]
        for row in values(
            compute_monthly_valuation(Erp.open(spark, messy), steps_per_fold=2)
        )
    }
    assert len(actual) > 50 and actual == {
        key: pytest.approx(row, abs=1e-6) for key, row in expected.items()
    }


def test_recall_matches_shipments_to_receipts_fifo_and_finds_customers(
    spark, erp_with, tmp_path, many_tasks
):
    erp = erp_with(
        res_partner=[partner(name="Zawi")],
        sale_order=[order()],
        purchase_order_line=[purchase(order_id=70), purchase(order_id=80)],
        stock_move=[
            issue(product_qty=4, sale_id=1, write_date="2024-01-01"),
            receipt(product_qty=4, purchase_line_id=1, write_date="2024-01-02"),
            receipt(
                product_qty=1,
                purchase_line_id=2,
                uom_factor=0.25,
                write_date="2024-01-03",
            ),
            receipt(product_qty=2, purchase_line_id=404, write_date="2024-01-03"),
            issue(product_qty=1.5, sale_id=1),
            issue(product_qty=7, sale_id=1),
            issue(product_qty=-3),
            issue(product_qty=2, product_id=2, sale_id=404),
        ],
    )
    trace_df = receipt_recall_trace(spark, erp, tmp_path)
    assert values(
        trace_df,
        "out_move_id",
        "in_move_id",
        "qty",
        "purchase_order_id",
        "sale_order_id",
    ) == [
        *[(1, 2, 4, 70, 1), (5, 3, 1.5, 80, 1), (6, 3, 2.5, 80, 1), (6, 4, 2, None, 1)],
        *[(6, None, 2.5, None, 1), (8, None, 2, None, None)],
    ]
    assert values(
        recall_contacts(spark, erp, 80, tmp_path), "customer_name", "qty"
    ) == [("Zawi", 4)]
