from collections import defaultdict
from datetime import date

import pytest

from stockroute.plans.sales.assortment import category_tree_sales, product_abc_classes
from stockroute.plans.sales.confirmation import confirm_orders, get_day_to_confirm
from stockroute.plans.sales.layaway import confirmed_layaways
from stockroute.plans.sales.order_lines import confirmed_order_lines, lines_to_pick
from stockroute.plans.sales.screening import (
    duplicate_orders,
    high_value_orders,
    repeat_customer_lines,
)
from stockroute.plans.sales.summaries import (
    approx_order_value_quantiles,
    approx_rolling_customers,
)
from tests.rows import FRIDAY, FRIDAY_PERIOD, category, line, order, partner, product
from tests.support import read_csv_files, connect_duckdb, sample_extract_path, values


def test_agent_without_route_is_excluded_from_snapshot_but_not_picking_list(erp_with):
    erp = erp_with(
        sale_order=[order()],
        sale_order_line=[line()],
        product_product=[product()],
        res_partner=[partner(profiles=[])],
    )
    assert confirmed_order_lines(erp, FRIDAY_PERIOD).isEmpty()
    assert values(lines_to_pick(erp, date(2024, 1, 20)), "sale_value", "route_id") == [
        (10, None)
    ]


def test_prepayments_do_not_fan_out_across_order_lines(erp_with):
    layaway = order(
        islayaway=True,
        confirmation_date="2024-01-19 09:00",
        payments=[{"amount": 100}, {"amount": 50}, {}, None],
    )
    erp = erp_with(
        sale_order=[layaway, layaway],
        sale_order_line=[line()] * 3,
        res_partner=[partner()],
    )
    assert values(confirmed_layaways(erp, FRIDAY), "order_id", "prepayments") == [
        (1, 150)
    ]


def test_monday_report_uses_saturday_for_large_orders_and_sunday_for_expensive_products(
    spark, erp_with, tmp_path
):
    erp = erp_with(
        sale_order=[
            order(
                name="at the limit",
                state="draft",
                date_order="2024-01-20",
                amount_total=10000,
            ),
            order(
                name="saturday",
                state="draft",
                date_order="2024-01-20",
                amount_total=10000.01,
            ),
            order(
                name="sunday",
                state="draft",
                date_order="2024-01-21",
                amount_total=20000,
            ),
        ],
        sale_order_line=[line(order_id=order_id) for order_id in (1, 2, 3)],
        product_product=[product(list_price=6000.01)],
    )
    report_df = high_value_orders(spark, erp, "2024-01-22", tmp_path)
    assert values(report_df, "section", "order_name") == [
        ("High Value Orders", "saturday"),
        ("High Value Products", "sunday"),
    ]
    assert values(
        high_value_orders(spark, erp, "2024-01-22", states="draft")
    ) == values(report_df)
    for section in ("High Value Orders", "High Value Products"):
        [[header]] = read_csv_files(
            tmp_path / "high_value_orders" / "2024-01-22" / "sale", section
        )
        assert header[:2] == ["Delivery Date", "Order Number"]


def test_repeat_customer_check_counts_only_midnight_confirmations_unless_whole_day_is_set(
    erp_with,
):
    times = {
        1: ["09:00", "10:00"],
        2: ["00:00", "00:00", "11:00"],
        None: ["00:00", "00:00"],
    }
    erp = erp_with(
        sale_order=[
            order(customer_id=customer_id, confirmation_date=f"2024-01-19 {time}")
            for customer_id in times
            for time in times[customer_id]
        ]
    )
    assert values(repeat_customer_lines(erp, FRIDAY), "customer_id") == [2, 2, 2]
    assert values(
        repeat_customer_lines(erp, FRIDAY, whole_day=True), "customer_id"
    ) == [1, 1, 2, 2, 2]


def test_duplicate_orders_match_on_products_and_quantities_regardless_of_line_order(
    spark, erp_with
):
    baskets = [
        [(1, 2), (2, 1)],
        [(2, 1), (1, 2)],
        [(1, 1), (2, 2)],
        [(1, 2), (2, 1), (2, 1)],
        [(None, 0.005)],
        [(5, None)],
    ]
    erp = erp_with(
        sale_order=[order() for _ in baskets],
        sale_order_line=[
            line(order_id=order_id, product_id=product_id, product_uom_qty=qty)
            for order_id, basket in enumerate(baskets, 1)
            for product_id, qty in basket
        ],
    )
    assert values(duplicate_orders(spark, erp), "order_id", "original_order_id") == [
        (2, 1)
    ]


def test_abc_class_is_based_on_cumulative_share_of_higher_ranked_products(
    spark, erp_with, many_tasks
):
    erp = erp_with(
        sale_order=[order()],
        sale_order_line=[
            line(product_id=n, price_unit=price)
            for n, price in enumerate((40, 40, 15, 5, -3), 1)
        ],
    )
    classes = values(
        product_abc_classes(spark, erp), "product_id", "sales_rank", "abc_class"
    )
    assert classes == [(1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 4, "C")]


def test_category_tree_with_cycle_counts_each_category_once(spark, erp_with):
    erp = erp_with(
        product_category=[category(parent_id=parent) for parent in (2, 3, 1, 3, 99, 6)],
        product_product=[product(categ_id=4)],
        sale_order=[order()],
        sale_order_line=[line()],
    )
    tree = values(
        category_tree_sales(spark, erp), "category_id", "depth", "subtree_value"
    )
    assert tree == [
        (1, 2, 10),
        (2, 2, 10),
        (3, 2, 10),
        (4, 3, 10),
        (5, 0, 0),
        (6, 0, 0),
    ]


def test_saturday_orders_are_confirmed_by_sunday_run(spark, nothing):
    saturday = date(2024, 1, 20)
    assert [get_day_to_confirm(date(2024, 1, day)) for day in (19, 20, 21)] == [
        FRIDAY,
        None,
        saturday,
    ]
    assert confirm_orders(spark, nothing, saturday).isEmpty()


def test_rerun_confirms_held_order_once_corrected(spark, erp_with, tmp_path):
    orders = [order(state="draft"), order(state="sent"), order(state="cancel")]
    first_run_df = confirm_orders(
        spark, erp_with(sale_order=orders, sale_order_line=[line()]), output=tmp_path
    )
    assert values(first_run_df, "order_id", "state", "hold_reason") == [
        (1, "sale", None),
        (2, "sent", "no lines"),
    ]
    rerun_df = confirm_orders(
        spark,
        erp_with(sale_order=orders, sale_order_line=[line(order_id=2)]),
        output=tmp_path,
    )
    assert values(rerun_df, "order_id", "state", "hold_reason") == [
        (1, "sale", None),
        (2, "sale", None),
    ]


@pytest.fixture(params=["large", "messy"])
def extract(request, messy):
    return sample_extract_path("sf0.1") if request.param == "large" else messy


def test_rolling_customer_estimates_are_close_to_exact_counts(spark, extract):
    exact_counts = connect_duckdb(extract).sql("""
        SELECT [p.region_name FOR p IN profiles IF p.route_id IS NOT NULL][1],
               (date_order + ahead::INTEGER)::VARCHAR AS day, count(*), count(DISTINCT customer_id)
        FROM sale_order LEFT JOIN res_partner a ON a.id = partner_id, range(30) t(ahead)
        WHERE state IN ('sale', 'progress', 'done') AND customer_id IS NOT NULL
          AND day BETWEEN '2023-11-06' AND '2024-01-28'
        GROUP BY ALL ORDER BY ALL
    """)
    for actual, expected in zip(
        values(approx_rolling_customers(spark, extract)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.03, abs=1)


def test_order_value_quantiles_are_within_rank_error_tolerance(spark, extract):
    groups = defaultdict(list)
    amounts_query = """
        SELECT state, date_trunc('week', date_order)::DATE::VARCHAR, amount_total::DOUBLE FROM sale_order ORDER BY 3
    """
    for state, week, amount in connect_duckdb(extract).sql(amounts_query).fetchall():
        if week is not None and amount is not None:
            groups[state, week].append(amount)
    estimates = values(approx_order_value_quantiles(spark, extract))
    assert len(estimates) == len(groups)
    for state, week, count, high_value_count, *quantiles in estimates:
        group = groups[state, week]
        assert (count, high_value_count) == (
            len(group),
            sum(amount > 10000 for amount in group),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, amount in enumerate(group, 1) if amount == estimate]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )
