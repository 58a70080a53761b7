"""Tests that metrics updated incrementally from CDC batches match a full recompute."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import explode, expr, lit, sequence

from stockroute import Erp
from stockroute.concurrency import run_concurrently
from stockroute.plans.inventory import figures as figures_module
from stockroute.plans.inventory.figures import (
    CDC_METADATA_SCHEMA,
    LINES,
    MOVES,
    ProductMetrics,
    reports_from_figures,
    update_stock_and_prices,
)
from stockroute.plans.inventory.replenishment import replenishment_report
from stockroute.plans.pricing.margins import loss_making_products, product_margins
from stockroute.sinks.commits import ConcurrentWriteError
from stockroute.sinks.csv_reports import read_report
from stockroute.sources.schemas import TABLES, record
from tests.messy import generate_messy_tables
from tests.rows import FRIDAY, bill_line, invoice_line, issue, receipt
from tests.support import get_scan_metrics, to_arrow_table, values, write_extract


def make_change_batch(spark, moves=None, lines=None):
    def make_changes_df(table, rows):
        schema = record(
            **{
                field.name: field.dataType
                for field in [*TABLES[table], *CDC_METADATA_SCHEMA]
            }
        )
        return spark.createDataFrame(to_arrow_table(schema, rows), schema)

    return {
        table: make_changes_df(table, rows)
        for table, rows in ((MOVES, moves), (LINES, lines))
        if rows is not None
    }


def make_tombstones(*ids):
    return [{"id": row_id, "deleted": True} for row_id in ids]


def test_retracts_cancelled_reassigned_and_deleted_moves(spark, tmp_path):
    metrics = ProductMetrics(spark, tmp_path)

    def apply_and_get_stock(batch_no, *moves):
        metrics.apply(batch_no, make_change_batch(spark, list(moves)), FRIDAY)
        return values(metrics.read(), "product_id", "qoh")

    initial_moves = [
        receipt(id=1, product_qty=10),
        receipt(id=2, product_qty=10),
        issue(id=3, product_qty=20),
    ]
    assert apply_and_get_stock(7, *initial_moves, initial_moves[0]) == [(1, 0)]
    updates = [
        receipt(id=1, product_qty=99, change_no=1),
        receipt(id=1, product_qty=4, product_id=2, change_no=2),
    ]
    assert apply_and_get_stock(
        8, issue(id=3, product_qty=20, state="cancel"), *updates
    ) == [(1, 10), (2, 4)]
    assert apply_and_get_stock(7, *initial_moves) == [(1, 10), (2, 4)]
    with pytest.raises(ValueError, match="Batch 9 has to be applied before"):
        apply_and_get_stock(10, *initial_moves)
    assert apply_and_get_stock(9, *make_tombstones(2, 404)) == [(2, 4)]


def test_retracted_price_falls_back_to_previous_price_regardless_of_age(
    spark, tmp_path
):
    metrics = ProductMetrics(spark, tmp_path)

    def apply_and_get_price(batch_no, *lines):
        metrics.apply(batch_no, make_change_batch(spark, lines=list(lines)), FRIDAY)
        return values(metrics.read(), "last_bill_line", "purchase_unit_price")

    create_dates = ["2021-01-01", "2024-01-18", "2024-01-18", None]
    bills = [
        bill_line(id=line_id, create_date=day, price_unit=line_id)
        for line_id, day in enumerate(create_dates, start=1)
    ]
    assert apply_and_get_price(1, *bills) == [(4, 4)]
    assert apply_and_get_price(2, bills[3] | {"invoice_state": "cancel"}) == [(3, 3)]
    assert apply_and_get_price(3, bills[2] | {"price_unit": 0.5}) == [(3, 0.5)]
    assert apply_and_get_price(
        4, *make_tombstones(2, 3), bill_line(id=5, create_date="2020-01-01")
    ) == [(1, 1)]
    assert apply_and_get_price(5, *make_tombstones(1, 5)) == [(None, 0)]


def test_failed_or_conflicting_batch_leaves_metrics_unchanged(
    spark, tmp_path, monkeypatch
):
    metrics = ProductMetrics(spark, tmp_path)
    update_prices = figures_module._update_prices
    batches = [
        make_change_batch(
            spark, [receipt(id=row_id, product_qty=5)], [invoice_line(id=row_id)]
        )
        for row_id in (1, 2)
    ]
    metrics.apply(1, batches[0], FRIDAY)
    rows_before = values(metrics.read())
    stale_writer = metrics.stored()

    def update_then_fail(*args):
        update_prices(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patched.setattr(figures_module, "_update_prices", update_then_fail)
        metrics.apply(2, batches[1], FRIDAY)
    assert values(metrics.read()) == rows_before == [(1, 5, 1, None, 0, 1, 0)]
    assert metrics.apply(2, batches[1], FRIDAY)
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit()
    assert values(metrics.read()) == [(1, 10, 2, None, 0, 2, 0)]


def test_reports_match_full_recompute_after_random_change_batches(spark, tmp_path):
    rng = random.Random(5)
    tables = generate_messy_tables(seed=5)
    replacement_tables = generate_messy_tables(seed=6)
    current_rows = {
        name: {key: row | {"id": key} for key, row in enumerate(tables[name], start=1)}
        for name in (MOVES, LINES)
    }
    update_stock_and_prices(
        spark, write_extract(tmp_path / "start", **tables), 0, "2023-12-01", tmp_path
    )

    metrics = ProductMetrics(spark, tmp_path, fold_every=2)
    for batch_no, day in enumerate(
        [FRIDAY + timedelta(days=29), FRIDAY + timedelta(days=1), FRIDAY], start=1
    ):
        changes = []
        for name, table in current_rows.items():
            changed_ids = rng.sample(range(1, 2000), 700)
            upserts = {
                key: rng.choice(replacement_tables[name]) | {"id": key}
                for key in changed_ids[:450]
            }
            current_rows[name] = {
                key: row for key, row in table.items() if key not in changed_ids
            } | upserts
            changes.append([*upserts.values(), *make_tombstones(*changed_ids[450:])])
        metrics.apply(batch_no, make_change_batch(spark, *changes), day)

    current_extract = write_extract(
        tmp_path / "now",
        **tables | {name: list(table.values()) for name, table in current_rows.items()},
    )
    extract_without_history = write_extract(
        tmp_path / "bare", **tables | {MOVES: [], LINES: []}
    )
    _, recomputed_df, *expected_reports = run_concurrently(
        spark,
        lambda: reports_from_figures(spark, extract_without_history, tmp_path),
        lambda: update_stock_and_prices(spark, current_extract, 0, FRIDAY),
        *[
            lambda job=job: job(spark, current_extract)
            for job in (replenishment_report, loss_making_products, product_margins)
        ],
    )
    assert values(metrics.read()) == values(recomputed_df)
    report_dirs = [
        f"replenishment_report/{FRIDAY}",
        "loss_making_products",
        f"product_margins/{FRIDAY}",
    ]
    for report_dir, expected_df in zip(report_dirs, expected_reports):
        (report_df,) = read_report(spark, f"{tmp_path}/{report_dir}").values()
        assert values(report_df) == values(expected_df) != []


def test_rows_scanned_per_batch_do_not_scale_with_history_size(
    spark, tmp_path, with_settings, monkeypatch
):
    original_write = DataFrameWriter.parquet
    scan_row_counts = []

    def measure_then_write(writer, path):
        writer._df.collect()
        scan_row_counts.extend(get_scan_metrics(writer._df, "numOutputRows"))
        original_write(writer, path)

    def count_scanned_rows(history_size: int) -> int:
        erp = Erp.open(
            spark,
            write_extract(
                tmp_path, stock_move=[receipt(product_qty=1)], **{LINES: [bill_line()]}
            ),
        )
        create_date = expr(
            f"TIMESTAMP_NTZ '{FRIDAY}' - make_dt_interval(0, int({history_size} - id))"
        )
        ids = {"id": explode(sequence(lit(1), lit(history_size)))}
        tables = {
            name: erp.table(name)
            .withColumns(ids)
            .withColumn("create_date", create_date)
            for name in (MOVES, LINES)
        }
        metrics = ProductMetrics(spark, None)
        with with_settings({"parquet.page.row.count.limit": "200"}):
            metrics.apply(1, tables, FRIDAY)
        # Delete one old row and the newest row, which retracts the latest price.
        scan_row_counts.clear()
        with monkeypatch.context() as patched:
            patched.setattr(DataFrameWriter, "parquet", measure_then_write)
            metrics.apply(
                2,
                make_change_batch(
                    spark,
                    make_tombstones(3, history_size),
                    make_tombstones(3, history_size),
                ),
                FRIDAY,
            )
        assert values(metrics.read(), "qoh", "last_bill_line") == [
            (history_size - 2, history_size - 1)
        ]
        return sum(scan_row_counts)

    assert 0 < count_scanned_rows(50_000) <= 1.2 * count_scanned_rows(5_000)
