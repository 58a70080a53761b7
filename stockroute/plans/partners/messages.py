"""Text messages to agents. Messages are queued in outbox tables and sent by a downstream consumer."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    format_number,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)

from stockroute.codes import LOST_STATES
from stockroute.concurrency import run_concurrently
from stockroute.defaults import REPORT_DATE, SEASON_END, SEASON_START
from stockroute.functions.amounts import total
from stockroute.functions.text import phone_key
from stockroute.functions.workdays import (
    DateLike,
    Period,
    timestamp_to_date,
    parse_date,
)
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import join_aggregates
from stockroute.plans.logistics.service import get_customer_billing
from stockroute.plans.logistics.upcoming import NEW_AGENT_ORDER_THRESHOLD
from stockroute.plans.sales.layaway import amount_paid, payments_through
from stockroute.sinks.snapshots import SnapshotTable
from stockroute.sinks.versions import replace_table
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import COUNT, DATE, DOUBLE, FLAG, ID, TEXT, record
from stockroute.storage import resolve_output_root, materialize

log = logging.getLogger(__name__)

BALANCE_TEMPLATE = (
    "Hello %s, your balance to pay on %s is %s, for %d order(s). Thank you."
)
RECRUIT_TEMPLATE = "Welcome, %s! We look forward to your %s order."
WELCOME_TEMPLATE = "Welcome, %s! We %s your first order%s.%s"
FOLLOW_UP_TEMPLATE = "Hello %s, it is %d days since you joined us. We would be glad to bring you your next order.%s"

FOLLOW_UP_DAYS = 7
CATCH_UP_DAYS = 30

MESSAGE_FIELDS = {
    "agent_id": ID,
    "agent_name": TEXT,
    "phone": TEXT,
    "sendable": FLAG,
    "message": TEXT,
    "date_report": DATE,
}
BALANCE_OUTBOX_SCHEMA = record(
    **MESSAGE_FIELDS, open_orders=COUNT, balance=DOUBLE, oldest_invoice=DATE
)
ONBOARDING_OUTBOX_SCHEMA = record(
    **MESSAGE_FIELDS, kind=TEXT, joined=DATE, first_order=DATE, order_count=COUNT
)
RECRUIT_OUTBOX_SCHEMA = record(
    agent_id=ID,
    agent_name=TEXT,
    agent_phone=TEXT,
    date_report=DATE,
    order_count=COUNT,
    message=TEXT,
)


def _normalize_phone(phone_col: str) -> Column:
    """Strip punctuation from a phone number; return null for placeholders and numbers that are too short."""
    return when(
        phone_key(phone_col).isNotNull(),
        regexp_replace(trim(phone_col), r"(?!^\+)[^0-9]", ""),
    )


def _display_name(name_col: str, default: str) -> Column:
    return coalesce(
        nullif(trim(regexp_replace(name_col, r"\s+", " ")), lit("")), lit(default)
    )


def _optional_clause(*parts: Column | str) -> Column:
    """Concatenate literals and columns, returning an empty string if any part is null."""
    return coalesce(concat(*map(lit, parts)), lit(""))


def _join_agent_contacts(erp: Erp, df: DataFrame) -> DataFrame:
    """Inner join to registered agents. Those without a valid phone are kept and flagged so staff can visit them."""
    phone = _normalize_phone("agent_phone")
    agents = erp.agents.where("is_agent").withColumns(
        {"phone": phone, "sendable": phone.isNotNull()}
    )
    return df.join(agents, "agent_id")


def attribute_billing_to_orders(erp: Erp, day: date) -> DataFrame:
    """Return customer billing lines through ``day``, each with its attributed ``order_id`` or null.

    A charge with no matching order is attributed to the first order on its invoice, provided all orders on that
    invoice belong to the same agent.
    """
    billing = get_customer_billing(erp).where(col("date_invoice") <= day)
    billing = billing.select(
        "invoice_line_id",
        "invoice_id",
        "line_id",
        "invoice_state",
        "date_invoice",
        _line_amount(),
    )
    order_lines = erp.lines.join(erp.orders, "order_id").select(
        "line_id", "order_id", "agent_id"
    )
    lines = materialize(billing.join(order_lines, "line_id", "left"))
    matched = lines.dropna(subset="order_id")
    unmatched = lines.where(isnull("order_id")).drop("order_id")
    invoices = (
        matched.dropna(subset="invoice_id")
        .groupBy("invoice_id")
        .agg(
            F.min(when(isnotnull("agent_id"), col("order_id"))),
            F.min("agent_id") == F.max("agent_id"),
        )
        .toDF("invoice_id", "order_id", "one_agent")
        .where("one_agent")
    )
    return union_by_name(
        [matched, join_aggregates(unmatched, invoices, ["invoice_id"], "left")]
    ).drop("agent_id", "one_agent")


def _line_amount() -> Column:
    return (col("quantity") * col("price_unit")).alias("amount")


def compute_agent_balances(
    erp: Erp, day: date, billing: DataFrame | None = None
) -> DataFrame:
    """Compute each agent's balance at the end of ``day``: open invoices less open credit notes and unused prepayments.

    Prepayments are applied to an order's paid invoices first; the remainder only offsets that same order's open amount.
    Pass the result of ``attribute_billing_to_orders`` as ``billing`` to avoid recomputing it.
    """
    amount = col("amount")
    is_open = col("invoice_state") == "open"
    order_totals = (
        (attribute_billing_to_orders(erp, day) if billing is None else billing)
        .groupBy("order_id")
        .agg(
            total(when(is_open, amount)).alias("open"),
            total(when(~is_open, amount)).alias("settled"),
            F.min(when(is_open, col("date_invoice"))).alias("open_since"),
        )
    )
    unused_prepayment = amount_paid(payments_through(day)) - greatest("settled", lit(0))
    amount_due = col("open") - greatest(least(unused_prepayment, "open"), lit(0))
    return (
        erp.orders.join(order_totals, "order_id")
        .withColumn("due", amount_due)
        .groupBy("agent_id")
        .agg(
            count_if(col("due") > 0).alias("open_orders"),
            F.round(F.sum("due"), 2).alias("balance"),
            F.min(when(col("due") > 0, col("open_since"))).alias("oldest_invoice"),
        )
    )


def agent_balance_messages(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Queue a nightly reminder for each agent with an outstanding balance. Reruns do not queue duplicates.

    Open charges that cannot be attributed to a single agent are written to the ``unattributed_charges`` table.
    """
    erp = Erp.open(spark, source)
    day = parse_date(as_of)
    root = resolve_output_root(spark, output)
    billing = attribute_billing_to_orders(erp, day)
    unattributed = billing.where(
        isnull("order_id") & (col("invoice_state") == "open")
    ).drop("order_id")
    message = format_string(
        BALANCE_TEMPLATE,
        _display_name("agent_name", "agent"),
        lit(str(day)),
        format_number("balance", 2),
        "open_orders",
    )
    recipients = _join_agent_contacts(
        erp, compute_agent_balances(erp, day, billing).where(col("balance") > 0)
    )
    outbox = SnapshotTable(
        spark,
        f"{root}/agent_balance_messages",
        BALANCE_OUTBOX_SCHEMA,
        ["agent_id", "date_report"],
    )
    queued, _ = run_concurrently(
        spark,
        lambda: _enqueue_messages(outbox, recipients, message, day),
        lambda: replace_table(unattributed, f"{root}/unattributed_charges"),
    )
    return queued


def get_due_recruits(
    erp: Erp, period: Period, max_orders: int = NEW_AGENT_ORDER_THRESHOLD
) -> DataFrame:
    """Return agents whose first sign-up form became due in ``period``, with their ``order_count`` before that date.

    A form is due on the later of its recruitment and creation dates. Agents with more than ``max_orders`` orders by
    then are excluded as established agents who were registered late.
    """
    forms = erp.table("agent_recruitment").dropna(
        subset=["date_recruited", "create_date"]
    )
    recruits = (
        forms.groupBy(col("partner_id").alias("agent_id"))
        .agg(
            F.min(greatest("date_recruited", timestamp_to_date("create_date"))).alias(
                "date_report"
            )
        )
        .where(period.has_date("date_report"))
    )
    daily_counts = (
        erp.orders.where(col("date_order") < period.last)
        .groupBy("agent_id", "date_order")
        .count()
    )
    return (
        recruits.join(daily_counts, "agent_id", "left")
        .groupBy(*recruits.columns)
        .agg(
            total(when(col("date_order") < col("date_report"), col("count"))).alias(
                "order_count"
            )
        )
        .where(col("order_count") <= max_orders)
        .join(
            erp.agents.where("is_agent").select(
                "agent_id", "agent_name", "agent_phone"
            ),
            "agent_id",
        )
    )


def new_agent_messages(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    output: str | None = None,
    max_orders: int = NEW_AGENT_ORDER_THRESHOLD,
) -> DataFrame:
    """Queue and return welcome messages for newly recruited agents for the dates from ``start`` up to ``end``.

    Requires the ``agent_recruitment`` source table. Each agent gets at most one message across reruns and backfills.
    """
    period = Period.between(start, end)
    path = f"{resolve_output_root(spark, output)}/new_agent_messages"
    outbox = SnapshotTable(spark, path, RECRUIT_OUTBOX_SCHEMA, ["agent_id"])
    order_label = when(col("order_count") == 0, "first").otherwise("next")
    message = format_string(
        RECRUIT_TEMPLATE, coalesce("agent_name", lit("agent")), order_label
    )
    recruits = get_due_recruits(Erp.open(spark, source), period, max_orders)
    counts = outbox.append(recruits.withColumn("message", message), period)
    log.info("%d messages to new agents prepared, %d were queued already", *counts)
    return outbox.read(period).withColumnRenamed("date_report", "send_date")


def get_due_onboarding_steps(
    erp: Erp, day: date, since: date, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return one row per agent and message ``kind`` due by ``day``, for agents who joined on or after ``since``.

    ``joined`` is the earliest date of a sign-up form (if the extract includes them) or of an order that was not lost.
    Joining triggers a ``welcome``. Agents with no later order are due a ``follow_up`` after ``follow_up_days``.
    """
    orders = erp.orders.where(~col("state").isin(*LOST_STATES)).select(
        "agent_id", "date_order", "date_delivery"
    )
    events = [orders.withColumn("day", col("date_order"))]
    if erp.has_optional("agent_recruitment"):
        forms = erp.table("agent_recruitment").where(
            isnull("create_date") | (timestamp_to_date("create_date") <= day)
        )
        events.append(
            forms.selectExpr("partner_id AS agent_id", "date_recruited AS day")
        )
    is_inactive = isnull("last_order") | (col("last_order") == col("joined"))
    needs_follow_up = is_inactive & (datediff(lit(day), "joined") >= follow_up_days)
    return (
        union_by_name(events)
        .where(col("day") <= day)
        .groupBy("agent_id")
        .agg(
            F.min("day").alias("joined"),
            F.min("date_order").alias("first_order"),
            F.max("date_order").alias("last_order"),
            F.min(when(col("date_delivery") >= day, col("date_delivery"))).alias(
                "next_delivery"
            ),
            count("date_order").alias("order_count"),
        )
        .where(col("joined") >= since)
        .withColumn(
            "kind",
            explode(
                array_compact(array(lit("welcome"), when(needs_follow_up, "follow_up")))
            ),
        )
    )


def agent_onboarding_messages(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
    follow_up_days: int = FOLLOW_UP_DAYS,
    since: DateLike | None = None,
) -> DataFrame:
    """Queue the welcome and follow-up messages due to new agents, deduplicated by agent and message kind.

    Agents who joined on or after ``since`` count as new. The default 30-day lookback covers late-arriving records and
    missed runs. A follow-up is only queued if the welcome was queued on an earlier date.
    """
    erp = Erp.open(spark, source)
    day = parse_date(as_of)
    since = day - timedelta(days=CATCH_UP_DAYS) if since is None else parse_date(since)
    path = f"{resolve_output_root(spark, output)}/agent_onboarding_messages"
    outbox = SnapshotTable(spark, path, ONBOARDING_OUTBOX_SCHEMA, ["agent_id", "kind"])
    is_welcome = col("kind") == "welcome"
    welcomed = (
        outbox.read(Period(since, day))
        .where(is_welcome)
        .select("agent_id", lit(True).alias("welcomed"))
    )
    steps = get_due_onboarding_steps(erp, day, since, follow_up_days).join(
        welcomed, "agent_id", "left"
    )
    recipients = _join_agent_contacts(
        erp, steps.where(is_welcome | col("welcomed"))
    ).join(erp.partners("mentor"), "mentor_id", "left")

    name = _display_name("agent_name", "agent")
    verb_phrase = when(isnull("first_order"), "look forward to").otherwise("have")
    delivery = _optional_clause(
        " and plan to deliver on ", col("next_delivery").cast("string")
    )
    contact = _optional_clause(
        " For help, call ",
        _display_name("mentor_name", "us"),
        " on ",
        _normalize_phone("mentor_phone"),
        ".",
    )
    message = when(
        is_welcome,
        format_string(WELCOME_TEMPLATE, name, verb_phrase, delivery, contact),
    ).otherwise(
        format_string(FOLLOW_UP_TEMPLATE, name, datediff(lit(day), "joined"), contact)
    )
    return _enqueue_messages(outbox, recipients, message, day)


def _enqueue_messages(
    outbox: SnapshotTable, recipients: DataFrame, message: Column, day: date
) -> DataFrame:
    period = Period.of_day(day)
    outbox.append(
        recipients.withColumns({"message": message, "date_report": lit(day)}), period
    )
    return outbox.read(period)
