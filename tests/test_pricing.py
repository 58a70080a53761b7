from stockroute.plans.pricing.audit import price_changes
from stockroute.plans.pricing.margins import find_loss_making_products, realised_margin
from stockroute.plans.pricing.outliers import supplier_price_outliers
from stockroute.plans.pricing.price_history import (
    list_price_history,
    sales_below_list_price,
)
from stockroute.sinks.versions import read_table
from tests.rows import (
    bill_line,
    category,
    invoice_line,
    line,
    order,
    price_edit,
    product,
)
from tests.support import read_csv_column, values


def test_loss_requires_cost_strictly_above_list_price_and_treats_undated_bill_as_latest(
    erp_with,
):
    erp = erp_with(
        product_category=[category()],
        product_product=[product(list_price=30), product(list_price=29.99)],
        account_invoice_line=[
            bill_line(product_id=1, price_unit=120, uom_factor=0.25),
            bill_line(product_id=2, price_unit=120, uom_factor=0.25),
            bill_line(product_id=2, price_unit=1, create_date="2024-01-28"),
        ],
    )
    assert values(find_loss_making_products(erp), "product_id", "unit_cost") == [
        (2, 30)
    ]


def test_price_changes_are_written_newest_first_with_escaped_timestamps(
    spark, erp_with, tmp_path
):
    timestamps = [
        "2024-01-16 23:59:59",
        "2024-01-17 00:00:00",
        "2024-01-25 08:00:00.500000",
    ]
    erp = erp_with(auditlog_log=[price_edit(ts, " 95.0") for ts in timestamps])
    changes_df = price_changes(spark, erp, output=tmp_path)
    assert values(changes_df, "changed_at", "new_value") == [
        (ts, " 95.0") for ts in timestamps[1:]
    ]
    assert read_csv_column(
        tmp_path / "price_changes" / "2024-01-19", "Date Changed"
    ) == [f"'{timestamps[2]}", f"'{timestamps[1]}"]


def test_price_history_intervals_are_contiguous(spark, erp_with, tmp_path, many_tasks):
    erp = erp_with(
        auditlog_log=[
            price_edit("2024-01-05", "30"),
            price_edit("2024-01-01", "99", "10"),
            price_edit("2024-01-02", "10.0"),
            price_edit("2024-01-03", "False"),
            price_edit("2024-01-05", "1,200"),
        ]
    )
    assert values(list_price_history(spark, erp, tmp_path)) == [
        (1, "2024-01-01 00:00:00", "2024-01-05 00:00:00", 10),
        (1, "2024-01-05 00:00:00", None, 1200),
    ]
    assert values(
        read_table(spark, f"{tmp_path}/unreadable_list_prices"), "log_id", "new_value"
    ) == [(4, "False")]


def test_sales_are_compared_with_list_price_as_of_order_time(
    spark, erp_with, many_tasks
):
    erp = erp_with(
        auditlog_log=[price_edit("2024-01-10", "20"), price_edit("2024-01-15", "8")],
        product_product=[
            product(product_tmpl_id=1, list_price=50),
            product(list_price=11),
        ],
        sale_order=[order(create_date=f"2024-01-{day}") for day in ("09", "10", "16")],
        sale_order_line=[
            line(order_id=1),
            line(order_id=2),
            line(order_id=3),
            line(product_id=2, product_uom_qty=3),
        ],
    )
    assert values(
        sales_below_list_price(spark, erp), "line_id", "price_in_force", "forgone"
    ) == [(2, 20, 10), (4, 11, 3)]


def test_realised_margin_uses_latest_bill_as_of_sale_time(spark, erp_with, many_tasks):
    erp = erp_with(
        account_invoice_line=[
            *[
                invoice_line(create_date=f"2024-01-{day}", price_unit=10)
                for day in (10, 11, 13)
            ],
            bill_line(create_date="2024-01-11", price_unit=1),
            bill_line(create_date="2024-01-11", price_unit=8, uom_factor=0.5),
            bill_line(create_date="2024-01-12", price_unit=7),
        ]
    )
    assert values(realised_margin(spark, erp)) == [(1, "2024-01-01", 2, 1, 20, 11, 9)]


def test_misplaced_decimal_point_is_flagged_as_outlier_against_median(
    spark, erp_with, many_tasks
):
    prices = {1: (10, 11, 12, 110), 2: (10, 100)}
    erp = erp_with(
        account_invoice_line=[
            bill_line(product_id=n, price_unit=price)
            for n in prices
            for price in prices[n]
        ]
    )
    assert values(
        supplier_price_outliers(spark, erp), "unit_cost", "usual_cost", "overcharge"
    ) == [(110, 11, 99)]
