"""Incrementally maintain each product's stock, recent sales and latest prices from nightly CDC batches.

The replenishment and margin reports otherwise scan the full ledger and all invoice lines on every run. Each batch looks
up the previous contributions of its changed ids, retracts them, and adds their new contributions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, StructType

from stockroute.codes import (
    CUSTOMER_INVOICE,
    POSTED_STATES,
    STORE_LOCATION_IDS,
    SUPPLIER_BILL,
)
from stockroute.concurrency import run_concurrently, map_concurrently
from stockroute.defaults import REPORT_DATE
from stockroute.functions.amounts import (
    base_unit_price,
    round_amount,
    total,
    cast_decimals_to_double,
)
from stockroute.functions.workdays import (
    DateLike,
    Period,
    timestamp_to_date,
    parse_date,
)
from stockroute.operators.changes import (
    AGGREGATE_COLS,
    WEIGHT_COL,
    consolidated,
    compute_deltas,
    build_delta_schema,
    tallied,
    nullable_sum,
    aggregate_deltas,
)
from stockroute.operators.details import IdFilter
from stockroute.operators.frames import conform_to_schema, empty, union_by_name
from stockroute.operators.groups import get_latest_per_key
from stockroute.plans.inventory.replenishment import (
    REPLENISHMENT_REPORT,
    compute_cover_from_flows,
    is_sale,
    get_store_flows,
)
from stockroute.plans.inventory.stock_history import LOOKBACK_DAYS
from stockroute.plans.pricing.margins import (
    LOSS_REPORT,
    MARGIN_REPORT,
    latest_prices,
    find_loss_making_products,
)
from stockroute.sinks.batch_tables import COMPACTION_THRESHOLD
from stockroute.sinks.csv_reports import Report
from stockroute.sinks.table_sets import TableSpec, TableSet
from stockroute.sources.erp import Erp, Source, table_path
from stockroute.sources.footers import raise_on_mismatches, find_table_mismatches
from stockroute.sources.schemas import (
    COUNT,
    DATE,
    FACTOR,
    FLAG,
    ID,
    MONEY,
    QUANTITY,
    TABLES,
    TEXT,
    TIME,
    record,
)
from stockroute.storage import Location, resolve_output_root, materialize, scratch

log = logging.getLogger(__name__)

MOVES = "stock_move"
LINES = "account_invoice_line"

# A CDC table has the source table's columns plus these two optional metadata columns.
DELETED, CHANGE_NO = "deleted", "change_no"
CDC_METADATA_SCHEMA = record(**{DELETED: FLAG, CHANGE_NO: COUNT})

# When a latest price is retracted, search this many recent days for a replacement before scanning older lines.
RECENT_DAYS = 7

BASE_QUANTITY_TYPE = DecimalType(38, 13)
AGGREGATE_FIELDS = dict(zip(AGGREGATE_COLS, (COUNT, COUNT, BASE_QUANTITY_TYPE)))
PRICE_FIELDS = dict(
    create_date=TIME,
    id=ID,
    price_unit=MONEY,
    uom_factor=FACTOR,
    date_invoice=DATE,
    uom_name=TEXT,
)
PRICE_KEY_FIELDS = dict(product_id=ID, invoice_type=TEXT)
MOVE_FIELDS = dict(
    id=ID, product_id=ID, store=ID, qty=BASE_QUANTITY_TYPE, dated=FLAG, unit=FLAG
)

# Source columns that determine a changed row's contribution to its product's metrics.
TRACKED_COLUMNS = {
    MOVES: (
        "id",
        "state",
        "location_id",
        "location_dest_id",
        "product_qty",
        "uom_factor",
        "uom_name",
        "write_date",
    ),
    LINES: (
        *PRICE_FIELDS,
        "invoice_type",
        "invoice_state",
        "invoice_number",
        "quantity",
    ),
}

STATE_TABLES = {
    # Each source row's contribution. ``store`` is the destination of an inbound move, and null for an outbound move.
    MOVES: TableSpec(build_delta_schema(**MOVE_FIELDS), ("id",), consolidated),
    LINES: TableSpec(
        build_delta_schema(
            **PRICE_KEY_FIELDS, **PRICE_FIELDS, is_sale=FLAG, quantity=QUANTITY
        ),
        ("id",),
        consolidated,
    ),
    # Posted lines by product and sales by day, used when a price is retracted or a day leaves the lookback window.
    "prices": TableSpec(
        build_delta_schema(**PRICE_KEY_FIELDS, day=DATE, **PRICE_FIELDS),
        ("product_id", "day", "id"),
        consolidated,
    ),
    "daily_sales": TableSpec(
        record(date_invoice=DATE, product_id=ID, **AGGREGATE_FIELDS),
        ("date_invoice", "product_id"),
        tallied,
    ),
    # The resulting product metrics.
    "totals": TableSpec(
        record(product_id=ID, measure=TEXT, store=ID, **AGGREGATE_FIELDS), fold=tallied
    ),
    "latest": TableSpec(
        build_delta_schema(**PRICE_KEY_FIELDS, **PRICE_FIELDS), fold=consolidated
    ),
}


class ProductMetrics:
    """Product metrics stored under ``<output>/product_figures``. Reads always reflect the last committed batch."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        fold_every: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = f"{resolve_output_root(spark, output)}/product_figures"
        self._fold_every = fold_every

    def stored(self) -> TableSet:
        return TableSet(self.spark, self.path, STATE_TABLES, self._fold_every)

    def apply(
        self, batch_no: int, changes: Mapping[str, DataFrame], as_of: date
    ) -> bool:
        """Apply a CDC batch of stock moves, invoice lines or both, and move the sales lookback window to ``as_of``.

        Each change is either the full current row, or an id with ``deleted`` set to true. Changes are deduplicated by
        id, keeping the highest ``change_no``. The first batch is normally a full load. Batch numbers must be
        consecutive. Replaying an already applied batch is a no-op and returns False.
        """
        tables = self.stored()
        sales_from = as_of - timedelta(days=LOOKBACK_DAYS)
        last_batch = tables.notes.get("batch_no", batch_no - 1)
        if batch_no <= last_batch:
            log.info("%s: batch %d was applied before", self.path, batch_no)
            return False
        if batch_no > last_batch + 1:
            raise ValueError(
                f"Batch {last_batch + 1} has to be applied before batch {batch_no}"
            )
        if unknown_tables := changes.keys() - {MOVES, LINES}:
            raise ValueError(
                f"Only {MOVES} and {LINES} are followed, not {', '.join(unknown_tables)}"
            )

        with scratch():
            move_deltas, line_deltas = map_concurrently(
                self.spark,
                lambda name: _record_deltas(tables, name, changes.get(name)),
                (MOVES, LINES),
            )
            run_concurrently(
                self.spark,
                lambda: _update_totals(tables, move_deltas, line_deltas, sales_from),
                lambda: _update_prices(tables, line_deltas, as_of),
            )
        tables.commit(batch_no=batch_no, as_of=str(as_of), sales_from=str(sales_from))
        return True

    def read(self) -> DataFrame:
        """Return stock, sales and latest purchase and sale prices per product with a ledger move or invoice line."""
        tables, measure = self.stored(), col("measure")
        totals = tallied(tables.read("totals").where(measure != "flow"))
        latest = consolidated(tables.read("latest")).withColumn(
            "unit_price", base_unit_price()
        )

        def get_latest_value(invoice_type: str, column: str) -> Column:
            return F.max(when(col("invoice_type") == invoice_type, col(column)))

        return cast_decimals_to_double(
            union_by_name([totals, latest])
            .groupBy("product_id")
            .agg(
                total(when(measure == "stock", col("amount"))).alias("qoh"),
                total(when(measure == "sales", col("amount"))).alias("sales_qty"),
                get_latest_value(SUPPLIER_BILL, "id").alias("last_bill_line"),
                round_amount(get_latest_value(SUPPLIER_BILL, "unit_price")).alias(
                    "purchase_unit_price"
                ),
                get_latest_value(CUSTOMER_INVOICE, "id").alias("last_sale_line"),
                round_amount(get_latest_value(CUSTOMER_INVOICE, "unit_price")).alias(
                    "sale_unit_price"
                ),
            )
        )


def _get_move_contributions(moves: DataFrame) -> DataFrame:
    flows = get_store_flows(moves.where(col("state") == "done"), STORE_LOCATION_IDS)
    return flows.withColumns(
        {"dated": isnotnull("write_date"), "unit": isnotnull("uom_name")}
    )


def _get_line_contributions(lines: DataFrame) -> DataFrame:
    """Flag sales lines, and set ``invoice_type`` to null on lines that cannot set a price."""
    sets_price = col("invoice_state").isin(*POSTED_STATES) & col("invoice_type").isin(
        SUPPLIER_BILL, CUSTOMER_INVOICE
    )
    return lines.withColumns(
        {"invoice_type": when(sets_price, col("invoice_type")), "is_sale": is_sale()}
    )


def _record_deltas(tables: TableSet, name: str, changes: DataFrame | None) -> DataFrame:
    """Append and return the signed deltas between the changed rows' previous and new contributions."""
    schema = STATE_TABLES[name].schema
    get_contributions = {
        MOVES: _get_move_contributions,
        LINES: _get_line_contributions,
    }[name]
    if changes is None:
        return empty(tables.spark, schema)
    cdc_rows = (
        union_by_name([changes, empty(tables.spark, CDC_METADATA_SCHEMA)])
        .dropna(subset="id")
        .fillna({DELETED: False})
    )
    cdc_rows = conform_to_schema(cdc_rows, TABLES[name], *CDC_METADATA_SCHEMA.names)
    latest_changes = get_latest_per_key(
        cdc_rows, ["id"], struct(CHANGE_NO, DELETED, xxhash64(*TABLES[name].names))
    )
    before = tables.read(name)
    if tables.notes:
        # Materialize the changes: the id lookup takes several passes, each of which would otherwise recompute them.
        latest_changes, id_filter = _pin_with_id_filter(
            latest_changes.select("product_id", *TRACKED_COLUMNS[name], DELETED)
        )
        before = id_filter.located().matching(before, "id")
    after = get_contributions(
        latest_changes.where(~col(DELETED) & isnotnull("product_id"))
    ).select(*schema.names[:-1])
    return tables.append(name, compute_deltas(before, after))


def _pin_with_id_filter(rows: DataFrame) -> tuple[DataFrame, IdFilter]:
    """Materialize ``rows`` and build an ``IdFilter`` from id statistics collected in the same pass."""
    observation = Observation()
    id_stats = [count("id").alias("count"), F.min("id").alias("lowest")]
    materialized = materialize(
        rows.observe(observation, *id_stats, F.max("id").alias("highest"))
    )
    return materialized, IdFilter.measured(materialized.select("id"), **observation.get)


def _update_totals(
    tables: TableSet, moves: DataFrame, lines: DataFrame, sales_from: date
) -> None:
    """Append the batch's deltas to the additive totals, retracting sales for days that leave the lookback window."""
    qty = F.round("qty", 3)
    day = col("date_invoice")
    previous_sales_from = parse_date(tables.notes.get("sales_from", sales_from))
    window_adjustment = tables.read("daily_sales").where(
        Period(*sorted((previous_sales_from, sales_from))).has_date("date_invoice")
    )
    if previous_sales_from < sales_from:
        window_adjustment = window_adjustment.withColumns(
            {name: -col(name) for name in AGGREGATE_COLS}
        )
    sales_deltas = tables.append(
        "daily_sales",
        aggregate_deltas(lines.where("is_sale"), [day, "product_id"], col("quantity")),
    )

    ledger = moves.where(col("dated") & qty.isNotNull())
    signed_qty = when(isnull("store"), -qty).otherwise(qty)
    measures = {
        "stock": aggregate_deltas(ledger, ["product_id"], signed_qty),
        "flow": aggregate_deltas(
            moves.where("unit"), ["product_id", "store"], col("qty")
        ),
        "invoiced": aggregate_deltas(lines, ["product_id"], col("quantity")),
        "sales": tallied(
            union_by_name(
                [window_adjustment, sales_deltas.where(day >= sales_from)]
            ).drop("date_invoice")
        ),
    }
    amount = col("amount").cast(BASE_QUANTITY_TYPE)
    measure_deltas = [
        rows.withColumns({"measure": lit(name), "amount": amount})
        for name, rows in measures.items()
    ]
    tables.append("totals", union_by_name(measure_deltas))


def _price() -> Column:
    """Build a price struct that sorts by ``create_date``, then ``id``. A null ``create_date`` sorts as the latest."""
    return struct(isnull("create_date").alias("undated"), *PRICE_FIELDS)


def _update_prices(tables: TableSet, lines: DataFrame, as_of: date) -> None:
    """Update latest prices that were superseded or retracted. Only a retraction requires reading the price history."""
    price_deltas = lines.where(isnotnull("invoice_type"))
    tables.append(
        "prices",
        price_deltas.withColumn(
            "day", coalesce(timestamp_to_date("create_date"), lit(date.max))
        ),
    )
    current_prices = consolidated(tables.read("latest")).select(
        *PRICE_KEY_FIELDS, _price().alias("old")
    )
    added_price, retracted_price = (
        when(condition, _price())
        for condition in (col(WEIGHT_COL) > 0, col(WEIGHT_COL) < 0)
    )
    is_retracted = col("old").eqNullSafe(col("went")) & isnotnull("old")
    is_superseded = coalesce(col("came") >= col("old"), lit(False))
    changed_prices = materialize(
        union_by_name(
            [
                price_deltas.select(
                    *PRICE_KEY_FIELDS,
                    added_price.alias("came"),
                    retracted_price.alias("went"),
                ),
                current_prices,
            ]
        )
        .groupBy(*PRICE_KEY_FIELDS)
        .agg(*[F.max(name).alias(name) for name in ("old", "came", "went")])
        .select(
            *PRICE_KEY_FIELDS,
            "old",
            when(is_superseded | ~is_retracted, greatest("old", "came")).alias("new"),
        )
        .where(~col("old").eqNullSafe(col("new")))
    )
    is_recent = col("day") >= as_of - timedelta(days=RECENT_DAYS)
    for date_filter in (is_recent, ~is_recent):
        unresolved_ids = IdFilter.of(changed_prices.where(isnull("new")), "product_id")
        if not unresolved_ids.count:
            break
        history = consolidated(
            unresolved_ids.located().narrow(
                tables.read("prices").where(date_filter), "product_id"
            )
        )
        fallback_prices = history.groupBy(*PRICE_KEY_FIELDS).agg(
            F.max(_price()).alias("found")
        )
        filled_prices = changed_prices.join(
            fallback_prices, list(PRICE_KEY_FIELDS), "left"
        ).withColumn("new", coalesce("new", "found"))
        changed_prices = materialize(filled_prices.drop("found"))
    latest_deltas = changed_prices.selectExpr(
        *PRICE_KEY_FIELDS, f"stack(2, old, -1, new, 1) AS (price, {WEIGHT_COL})"
    ).dropna(subset="price")
    tables.append(
        "latest", latest_deltas.select(*PRICE_KEY_FIELDS, "price.*", WEIGHT_COL)
    )


def read_changes(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the stock move and invoice line CDC tables in ``folder``, validating the schema of every file."""
    changes = {}
    for name in (MOVES, LINES):
        if Location(spark, table_path(folder, name)).exists():
            schema = StructType([*TABLES[name], *CDC_METADATA_SCHEMA])
            changes[name] = spark.read.schema(schema).parquet(table_path(folder, name))
            raise_on_mismatches(
                name,
                find_table_mismatches(
                    changes[name], table_path(folder, name), TABLES[name]
                ),
            )
    if not changes:
        raise FileNotFoundError(
            f"{folder} holds changes to neither {MOVES} nor {LINES}"
        )
    return changes


def update_stock_and_prices(
    spark: SparkSession,
    changes: str,
    batch_no: int,
    as_of: DateLike = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Update each product's stored stock, sales and latest prices from the nightly CDC batch in folder ``changes``."""
    metrics = ProductMetrics(spark, output)
    day = parse_date(as_of)
    metrics.apply(batch_no, read_changes(spark, changes), day)
    return metrics.read()


def compute_cover_from_state(tables: TableSet, erp: Erp) -> DataFrame:
    """Compute the ``stock_cover`` result for the last batch's date from the ``ProductMetrics.stored`` tables."""
    totals = tallied(tables.read("totals"))
    flows = totals.where(col("measure") == "flow").select(
        "product_id", "store", nullable_sum().alias("qty")
    )
    sales = totals.where(col("measure") == "sales").withColumn(
        "sales", nullable_sum().cast("decimal(26,3)")
    )
    return compute_cover_from_flows(
        erp, flows, sales.select("product_id", "sales"), erp.purchase_lines
    )


def with_stored_prices(tables: TableSet, erp: Erp) -> Erp:
    """Return ``erp`` with its invoice lines replaced by the latest posted ones, which is all the price reports need."""
    latest = consolidated(tables.read("latest")).withColumn(
        "invoice_state", lit(POSTED_STATES[0])
    )
    return erp.replacing(account_invoice_line=latest)


def reports_from_figures(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write the replenishment, loss and margin reports from stored metrics, without scanning moves or invoice lines.

    The reports match a full recompute for the last batch's date. Returns the row count of each report.
    """
    tables = ProductMetrics(spark, output).stored()
    if not tables.notes:
        raise FileNotFoundError(f"No batch has been applied to {tables.path} yet")
    erp = with_stored_prices(tables, Erp.open(spark, source))
    day = parse_date(tables.notes["as_of"])

    def publish_and_count(
        report: Report, rows: DataFrame, *date_args: date
    ) -> DataFrame:
        return report.publish(rows, output, *date_args).selectExpr(
            f"'{report.name}' AS report", "count(*) AS row_count"
        )

    counts = run_concurrently(
        spark,
        lambda: publish_and_count(
            REPLENISHMENT_REPORT, compute_cover_from_state(tables, erp), day
        ),
        lambda: publish_and_count(LOSS_REPORT, find_loss_making_products(erp)),
        lambda: publish_and_count(MARGIN_REPORT, latest_prices(erp, day), day),
    )
    return union_by_name(counts)
