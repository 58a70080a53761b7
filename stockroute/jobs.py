"""Job registry and helpers for running one or more jobs for a given date."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stockroute.arguments import Names, to_name_list
from stockroute.concurrency import map_concurrently
from stockroute.defaults import PEAK_THURSDAY
from stockroute.functions.workdays import (
    BUSINESS_TIMEZONE,
    DateLike,
    Period,
    parse_date,
)
from stockroute.models import categories, forecast, recommendations, risks, zones
from stockroute.operators.frames import union_by_name
from stockroute.plans.inventory import (
    availability,
    demand,
    figures,
    ledger,
    picks,
    recall,
    replenishment,
    safety_stock,
    stock_history,
    valuation,
)
from stockroute.plans.logistics import (
    backlog,
    fleet,
    load_sheets,
    manifest,
    returns,
    service,
    upcoming,
)
from stockroute.plans.partners import agents, identity, messages
from stockroute.plans.pricing import audit, margins, outliers, price_history
from stockroute.plans.purchasing import (
    purchase_orders,
    receipts,
    requisitions,
    suppliers,
)
from stockroute.plans.sales import (
    assortment,
    confirmation,
    documents,
    export,
    layaway,
    order_lines,
    screening,
    summaries,
)
from stockroute.plans.upkeep import (
    backfill,
    business_days,
    compaction,
    delivery_files,
    extract,
    landing,
    order_copy,
    publication,
    quality,
    sync,
)
from stockroute.sinks.versions import replace_table
from stockroute.sources.erp import Source
from stockroute.storage import resolve_output_root
from stockroute.streaming import deliveries, invoicing, orders, prices, stock

DAILY_RUN = (
    order_lines.load_confirmed_order_lines,
    requisitions.load_requisition_vs_purchase,
    receipts.load_purchase_vs_inbound,
    availability.load_available_vs_outbound,
    manifest.load_delivery_manifest,
    returns.load_delivery_returns,
    stock_history.load_stock_history,
    layaway.layaway_orders,
    load_sheets.route_load_sheet,
    load_sheets.route_load_with_redeliveries,
    margins.loss_making_products,
    margins.product_margins,
)

JOB_GROUPS: dict[str, Sequence[Callable[..., DataFrame]]] = {
    "The daily run": DAILY_RUN,
    "Further reports": (
        requisitions.requisition_vs_purchase_report,
        requisitions.requisition_lines_report,
        receipts.purchase_vs_inbound_report,
        purchase_orders.confirmed_purchase_orders,
        purchase_orders.received_purchase_orders,
        availability.available_vs_outbound_report,
        replenishment.replenishment_report,
        replenishment.pooled_replenishment_report,
        figures.reports_from_figures,
        demand.pending_demand,
        order_lines.warehouse_order_lines,
        order_lines.farm_construction_order_lines,
        screening.high_value_orders,
        screening.repeat_order_customers,
        export.spreadsheet_safe_export,
        audit.price_changes,
        audit.pricelist_changes,
        manifest.delivery_manifest_report,
        load_sheets.route_load_true_weights,
        upcoming.routing_sheet,
        upcoming.new_agent_deliveries,
        upcoming.institution_deliveries,
    ),
    "Confirmations, alerts and messages": (
        confirmation.confirm_orders,
        backlog.unprocessed_deliveries,
        backlog.backlog_alert,
        messages.agent_balance_messages,
        messages.new_agent_messages,
        messages.agent_onboarding_messages,
    ),
    "Upkeep": (
        backfill.backfill_snapshots,
        availability.backfill_available_vs_outbound,
        stock_history.backfill_stock_history_trailing,
        order_lines.reload_confirmed_order_lines,
        backfill.copy_snapshots_to_database,
        publication.atomic_snapshot_publish,
        publication.overlapping_snapshot_loads,
        compaction.compact_snapshots,
        compaction.snapshot_compaction,
        figures.update_stock_and_prices,
        landing.publish_landed_tables,
        sync.sync_orders,
        sync.sync_stock_and_prices,
        extract.extract_erp,
        extract.prepare_extract,
        extract.extract_and_summarise_orders,
        delivery_files.ingest_delivery_files,
        order_copy.merge_order_changes,
        quality.source_quality_audit,
        business_days.working_day_calendar,
    ),
    "Analysis": (
        requisitions.purchase_status_trend,
        suppliers.purchase_three_way_match,
        suppliers.supplier_scorecard,
        ledger.daily_stock_balance,
        ledger.stockout_spells,
        ledger.stock_ageing,
        valuation.stock_valuation,
        recall.receipt_recall_trace,
        recall.recall_contacts,
        ledger.requisition_stock_check,
        demand.pending_order_allocation,
        replenishment.reorder_proposals,
        safety_stock.safety_stock_levels,
        picks.approx_fast_movers,
        price_history.list_price_history,
        price_history.sales_below_list_price,
        margins.realised_margin,
        outliers.supplier_price_outliers,
        summaries.sales_rollup,
        summaries.approx_rolling_customers,
        summaries.approx_order_value_quantiles,
        assortment.product_abc_classes,
        assortment.category_tree_sales,
        assortment.products_bought_together,
        layaway.layaway_balances,
        screening.duplicate_orders,
        documents.trace_order_documents,
        service.order_line_fulfilment,
        service.route_service_levels,
        returns.product_return_rates,
        agents.agent_cohort_retention,
        identity.partner_identity_clusters,
    ),
    "Route planning": (
        load_sheets.daily_route_loads,
        agents.nearest_agent,
        fleet.route_stop_sequence,
        fleet.vehicle_packing,
        fleet.vehicle_route_plan,
        fleet.vehicle_tours_with_redeliveries,
    ),
    "Streams": (
        orders.stream_confirmed_order_lines,
        orders.stream_order_bursts,
        stock.stream_stock_on_hand,
        deliveries.stream_delivery_status,
        deliveries.stream_backlog_windows,
        invoicing.stream_delivery_invoice_match,
        prices.stream_current_prices,
    ),
    "Models": (
        forecast.demand_forecast,
        risks.cancellation_risk,
        risks.return_risk,
        zones.delivery_zones,
        recommendations.agent_product_recommendations,
        categories.category_suggestion,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
DAILY_JOBS = tuple(job.__name__ for job in DAILY_RUN)

# Load sheets run for a delivery date, given here as an offset in days from today in the depots' time zone.
DELIVERY_DAYS_AHEAD = {"route_load_sheet": 1, "route_load_with_redeliveries": 0}


def get_default_run_date(name: str, now: datetime | None = None) -> date:
    """Return a job's default run date: today, or the delivery date for a load sheet."""
    now = now or datetime.now().astimezone()
    if name in DELIVERY_DAYS_AHEAD:
        return now.astimezone(ZoneInfo(BUSINESS_TIMEZONE)).date() + timedelta(
            days=DELIVERY_DAYS_AHEAD[name]
        )
    return now.date()


def build_job_arguments(
    name: str, source: Source | None, as_of: DateLike | None, output: str, **options
) -> dict:
    """Validate a job request without reading any data, and return the job's keyword arguments."""
    if name not in JOBS:
        raise ValueError(f"Unknown job {name!r}")
    signature = inspect.signature(JOBS[name])
    run_date = get_default_run_date(name) if as_of is None else parse_date(as_of)
    common_kwargs = {
        "source": source,
        "as_of": run_date,
        "output": output,
        "recheck": False,
    }
    job_kwargs = {
        key: common_kwargs[key]
        for key in signature.parameters
        if common_kwargs.get(key) is not None
    } | options
    if "start" in signature.parameters:
        if not {"start", "end"} <= options.keys():
            raise ValueError(f"{name} needs a start and an end")
        Period.between(options["start"], options["end"])
    try:
        signature.bind(None, **job_kwargs)
    except TypeError as error:
        raise ValueError(f"{name}: {error}") from None
    return job_kwargs


def run_jobs_by_name(
    spark: SparkSession,
    source: Source | None,
    names: Names = DAILY_JOBS,
    as_of: DateLike | None = PEAK_THURSDAY,
    output: str | None = None,
    show: int = 0,
    **options,
) -> DataFrame:
    """Run the named jobs concurrently and return the row count of each job's output table or file.

    With ``as_of=None`` each job derives its date from the system clock. All names and dates are validated before any
    job runs. If a job does not write its own output, its result is saved as the Parquet table ``<output>/<name>``. The
    first ``show`` rows of each result are printed.
    """
    output_root = resolve_output_root(spark, output)
    kwargs_by_job = {
        name: build_job_arguments(name, source, as_of, output_root, **options)
        for name in to_name_list(names)
    }

    def run_job(name: str) -> DataFrame:
        result_df = JOBS[name](spark, **kwargs_by_job[name])
        output_df = (
            result_df
            if "output" in kwargs_by_job[name]
            else replace_table(result_df, f"{output_root}/{name}")
        )
        if show:
            output_df.show(show, truncate=False)
        return output_df.agg(lit(name).alias("job"), count("*").alias("output_rows"))

    return union_by_name(map_concurrently(spark, run_job, kwargs_by_job))
