"""All names and phone numbers here are made up for the tests."""

from stockroute.plans.partners.identity import partner_identity_clusters
from stockroute.plans.partners.messages import (
    agent_balance_messages,
    compute_agent_balances,
    agent_onboarding_messages,
    new_agent_messages,
)
from stockroute.sinks.versions import read_table
from tests.rows import FRIDAY, invoice_line, line, order, partner
from tests.support import values


def test_prepayments_offset_only_their_own_order_and_only_once(erp_with):
    def make_payments(amount, day="2024-01-10"):
        return [{"amount": amount, "payment_date": day}]

    erp = erp_with(
        sale_order=[
            order(payments=make_payments(500)),
            order(payments=make_payments(130)),
            order(payments=make_payments(40, "2024-01-20")),
        ],
        sale_order_line=[line(order_id=order_id) for order_id in (1, 2, 3)],
        account_invoice_line=[
            invoice_line(sale_line_id=1, price_unit=100, date_invoice="2024-01-02"),
            invoice_line(sale_line_id=2, price_unit=100, invoice_state="paid"),
            invoice_line(sale_line_id=2, price_unit=100, date_invoice="2024-01-12"),
            invoice_line(sale_line_id=3, price_unit=40),
            invoice_line(sale_line_id=3, price_unit=15, invoice_type="out_refund"),
            invoice_line(sale_line_id=3, price_unit=999, invoice_state="draft"),
            invoice_line(sale_line_id=3, price_unit=999, date_invoice="2024-01-20"),
        ],
    )
    assert values(compute_agent_balances(erp, FRIDAY)) == [
        (1, 2, 70 + 25, "2024-01-12")
    ]


def test_balance_messages_are_idempotent_and_include_unreachable_agents(
    spark, erp_with, tmp_path
):
    erp = erp_with(
        res_partner=[
            partner(name=" Mama  Eva", phone="+999 000-000-0001"),
            partner(name=None, phone="n/a"),
            partner(),
        ],
        sale_order=[order(partner_id=1), order(partner_id=2)],
        sale_order_line=[line(order_id=1), line(order_id=2)],
        account_invoice_line=[
            invoice_line(sale_line_id=1, price_unit=1250.5),
            invoice_line(sale_line_id=2, price_unit=5),
        ],
    )
    agent_balance_messages(spark, erp, output=tmp_path)
    assert values(
        agent_balance_messages(spark, erp, output=tmp_path),
        "phone",
        "sendable",
        "message",
    ) == [
        (
            "+9990000000001",
            True,
            "Hello Mama Eva, your balance to pay on 2024-01-19 is 1,250.50, for 1 order(s). Thank you.",
        ),
        (
            None,
            False,
            "Hello agent, your balance to pay on 2024-01-19 is 5.00, for 1 order(s). Thank you.",
        ),
    ]


def test_onboarding_welcomes_new_agents_and_follows_up_with_inactive_agents(
    spark, erp_with, tmp_path
):
    order_dates = {
        1: ["2024-01-19", "2024-01-25"],
        2: ["2024-01-12"],
        3: ["2024-01-12", "2024-01-15"],
        4: ["2024-01-18"],
    }
    erp = erp_with(
        res_partner=[
            partner(sale_associate_id=5),
            *[partner()] * 3,
            partner(name="Zawi", phone="0000000005", is_agent=False),
        ],
        sale_order=[
            order(partner_id=1, date_order="2024-01-02", state="cancel"),
            *[
                order(partner_id=agent, date_order=day)
                for agent in order_dates
                for day in order_dates[agent]
            ],
        ],
    )
    assert values(
        agent_onboarding_messages(spark, erp, "2024-01-18", tmp_path), "agent_id"
    ) == [2, 3, 4]
    messages_df = agent_onboarding_messages(spark, erp, FRIDAY, tmp_path)
    welcome, follow_up = values(messages_df, "agent_id", "kind", "message")
    assert (
        welcome[:2] == (1, "welcome")
        and "2024-01-20" in welcome[2]
        and "Zawi on 0000000005" in welcome[2]
    )
    assert follow_up[:2] == (2, "follow_up") and "call" not in follow_up[2]


def test_onboarding_welcomes_late_arriving_agents_once_and_skips_existing_agents(
    spark, erp_with, tmp_path
):
    def run_onboarding(day, *orders):
        forms = [
            {
                "partner_id": 2,
                "date_recruited": "2024-01-10",
                "create_date": "2024-01-19 08:00",
            },
            *[
                {"partner_id": 3, "date_recruited": recruited_on}
                for recruited_on in ("2021-05-01", "2024-01-18")
            ],
        ]
        erp = erp_with(
            res_partner=[partner()] * 3,
            sale_order=list(orders),
            agent_recruitment=forms,
        )
        return values(
            agent_onboarding_messages(spark, erp, day, tmp_path), "agent_id", "kind"
        )

    backdated_order = order(date_order="2024-01-16")
    assert run_onboarding("2024-01-18") == []
    assert run_onboarding("2024-01-19", backdated_order) == [
        (1, "welcome"),
        (2, "welcome"),
    ]
    assert run_onboarding("2024-01-20", backdated_order) == [(2, "follow_up")]


def test_new_agent_is_welcomed_only_for_the_first_recruitment_form(
    spark, erp_with, tmp_path
):
    forms = [
        (1, "10", "18"),
        (1, "19", "19"),
        (2, "19", "17"),
        (3, "18", "18"),
        (4, "18", "18"),
    ]
    erp = erp_with(
        res_partner=[
            partner(name="Zawi"),
            partner(name=None),
            partner(),
            partner(is_agent=False),
        ],
        sale_order=[order(partner_id=3, date_order="2024-01-17")] * 4
        + [order(date_order="2024-01-18")] * 4,
        agent_recruitment=[
            dict(
                partner_id=agent,
                date_recruited=f"2024-01-{recruited_day}",
                create_date=f"2024-01-{created_day} 23:59",
            )
            for agent, recruited_day, created_day in forms
        ],
    )
    (welcome,) = values(
        new_agent_messages(spark, erp, "2024-01-18", "2024-01-19", tmp_path)
    )
    assert welcome[:5] == (1, "Zawi", None, "2024-01-18", 0) and "Zawi" in welcome[5]
    all_messages_df = new_agent_messages(spark, erp, output=tmp_path)
    assert values(all_messages_df, "agent_id", "send_date") == [
        (1, "2024-01-18"),
        (2, "2024-01-19"),
    ]


def test_charge_without_order_line_is_attributed_to_the_invoice_agent(
    spark, erp_with, tmp_path
):
    charges = [
        (1, 1, 100),
        (1, None, 7),
        (2, 1, 10),
        (2, 2, 20),
        (2, None, 3),
        (3, None, 4),
    ]
    erp = erp_with(
        res_partner=[partner()] * 2,
        sale_order=[order(partner_id=1), order(partner_id=2)],
        sale_order_line=[line(order_id=1), line(order_id=2)],
        account_invoice_line=[
            invoice_line(invoice_id=n, sale_line_id=line_id, price_unit=price)
            for n, line_id, price in charges
        ],
    )
    assert values(
        agent_balance_messages(spark, erp, FRIDAY, tmp_path), "agent_id", "balance"
    ) == [(1, 117), (2, 20)]
    assert values(read_table(spark, f"{tmp_path}/unattributed_charges"), "amount") == [
        3,
        4,
    ]


def test_identity_clusters_match_transitively_and_ignore_placeholder_values(
    spark, erp_with
):
    people = [
        ("Ada", "0000000001"),
        ("Bo", "+999 0000000001"),
        (" BO", "0000000002"),
        ("Cy", "000-000-0002"),
    ]
    placeholders = [("", "0000000000"), ("", "0000000000"), (None, None)]
    erp = erp_with(
        res_partner=[
            partner(name=name, phone=phone) for name, phone in people + placeholders
        ]
    )
    assert values(partner_identity_clusters(spark, erp)) == [
        *[(n, 1, 4) for n in (1, 2, 3, 4)],
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]
