from datetime import date

import pytest

from stockroute.plans.logistics.backlog import backlog_alert
from stockroute.plans.logistics.load_sheets import (
    daily_route_loads,
    loads_due,
    get_loads_due_or_rescheduled,
)
from stockroute.plans.logistics.manifest import delivery_manifest, dispatch_lines
from stockroute.plans.logistics.returns import delivery_returns
from stockroute.plans.logistics.upcoming import (
    institution_order_counts,
    new_agent_lines,
    routing_lines,
    routing_sheet,
)
from tests.rows import (
    FRIDAY,
    FRIDAY_PERIOD,
    invoice_line,
    line,
    order,
    partner,
    product,
)
from tests.support import read_csv_column, values

SATURDAY = date(2024, 1, 20)


def test_manifest_includes_whole_invoices_and_dispatch_report_only_billed_lines(
    erp_with,
):
    erp = erp_with(
        sale_order=[order(state="done", confirmation_date="2024-01-19 09:00")],
        sale_order_line=[line(id=10)],
        account_invoice_line=[
            invoice_line(id=20, invoice_id=2, sale_line_id=10),
            invoice_line(id=21, invoice_id=2, product_id=2),
            invoice_line(id=5, invoice_id=5, sale_line_id=1, product_id=3),
        ],
        product_product=[
            product(default_code=code) for code in ("goods", "charge", "unrelated")
        ],
        res_partner=[partner()],
    )
    assert values(dispatch_lines(erp, FRIDAY), "product_code") == ["goods"]
    assert values(delivery_manifest(erp, FRIDAY_PERIOD), "product_code") == [
        "charge",
        "goods",
    ]
    assert values(
        delivery_manifest(erp, FRIDAY_PERIOD, link="header"), "product_code"
    ) == ["unrelated"]


def test_excludes_returns_with_malformed_order_reference(erp_with):
    return_line = {
        "partner_id": 1,
        "product_id": 1,
        "reason_code": "DAMAGED",
        "return_date": "2024-01-19 15:00",
    }
    erp = erp_with(
        product_return_line=[
            {**return_line, "order_ref": ref}
            for ref in ("sale.order,7", "sale.order", "sale.order,x", None)
        ],
        sale_order=[order(id=7)],
        product_product=[product()],
        res_partner=[partner()],
    )
    assert values(delivery_returns(erp, FRIDAY_PERIOD), "so_id") == [7]


@pytest.fixture
def rescheduled(erp_with):
    """Provide a factory for an ERP with one order that is due on Saturday and rescheduled to the given dates.

    The order has lines of 2 and 3 units. Each unit is priced at 10 and weighs 1.5 kg.
    """
    return lambda *redelivery_dates: erp_with(
        sale_order=[order(redelivery_dates=redelivery_dates)],
        sale_order_line=[line(product_uom_qty=2), line(product_uom_qty=3)],
        product_product=[product(weight=1.5)],
        res_partner=[partner()],
    )


def test_load_sheet_uses_unit_weight_per_line_unless_weighted_by_quantity(rescheduled):
    assert values(
        loads_due(rescheduled(), SATURDAY), "qty", "sale_value", "weight"
    ) == [(5, 50, 3)]
    assert values(
        loads_due(rescheduled(), SATURDAY, weight_by_quantity=True), "weight"
    ) == [7.5]


def test_duplicate_redelivery_doubles_load_unless_deduplicated(rescheduled):
    assert values(
        get_loads_due_or_rescheduled(rescheduled(SATURDAY), SATURDAY), "qty"
    ) == [5]
    erp_with_duplicate = rescheduled(SATURDAY, SATURDAY)
    assert values(
        get_loads_due_or_rescheduled(erp_with_duplicate, SATURDAY), "qty"
    ) == [5, 10]
    assert values(
        get_loads_due_or_rescheduled(
            erp_with_duplicate, SATURDAY, distinct_redeliveries=True
        ),
        "qty",
    ) == [5]


def test_sunday_and_monday_redeliveries_count_as_one_load(spark, rescheduled):
    loads_df = daily_route_loads(spark, rescheduled("2024-01-21", "2024-01-22", None))
    assert values(loads_df) == [
        ("2024-01-20", 1, 1, 0, 1, 50, 7.5),
        ("2024-01-22", 1, 1, 1, 1, 50, 7.5),
    ]


def test_routing_sheet_selects_by_tag_and_lists_institutions_first(
    spark, erp_with, tmp_path
):
    erp = erp_with(
        res_partner=[partner(tags=["Vendor", "TBCs", "Institution", "vendor"])],
        sale_order=[order(date_delivery=f"2024-01-{day}") for day in (19, 20, 22)],
    )
    routing_sheet(spark, erp, output=tmp_path)
    assert read_csv_column(tmp_path / "routing_sheet" / "2024-01-19", "Tag") == [
        "Institution",
        "TBCs",
        "Vendor",
    ]
    thursday = date(2024, 1, 18)
    assert routing_lines(erp, thursday).isEmpty()
    assert values(
        routing_lines(erp, thursday, friday_only=False), "date_delivery", "tag"
    ) == [
        ("2024-01-19", "TBCs"),
        ("2024-01-19", "Vendor"),
        ("2024-01-20", "Institution"),
    ]


def test_new_agent_order_count_includes_cancelled_orders(erp_with):
    erp = erp_with(
        res_partner=[partner(name="new"), partner(name="old")],
        sale_order=[
            *[order(partner_id=agent_id) for agent_id in (1, 2) * 3],
            order(partner_id=2, state="cancel"),
        ],
    )
    assert values(new_agent_lines(erp, FRIDAY), "agent_name") == ["new"] * 3


def test_institutions_are_agents_with_ascii_hyphen_in_name(erp_with):
    erp = erp_with(
        res_partner=[
            partner(name="Hill-School"),
            partner(name="Hill–School"),
            partner(name="A-B", is_agent=False),
        ],
        sale_order=[order(partner_id=partner_id) for partner_id in (1, 1, 2, 3)],
    )
    assert values(
        institution_order_counts(erp, FRIDAY), "institution", "order_count"
    ) == [("Hill-School", 2)]


def test_backlog_alert_fires_only_above_threshold(spark, erp_with):
    deliveries = [{"line_id": 1, "processed": False}] * 400 + [
        {"line_id": 1},
        {"line_id": 9, "processed": False},
    ]
    erp = erp_with(
        sale_order=[order()], sale_order_line=[line()], ofs_delivery=deliveries
    )
    assert values(backlog_alert(spark, erp)) == [(400, 400, False, None)]
    alert = backlog_alert(spark, erp, threshold=399).first()
    assert alert.alert and "400" in alert.message
