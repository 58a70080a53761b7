"""Tests that streaming jobs produce the same output regardless of arrival order or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from queue import Queue

import pyarrow.parquet as pq
import pytest

from stockroute.concurrency import map_concurrently
from stockroute.definitions import load_sql_definitions
from stockroute.jobs import JOB_GROUPS
from stockroute.sinks.batch_tables import BatchLog
from stockroute.sources.schemas import INVOICE_LINKS, TABLES, TEXT, record
from stockroute.storage import Location, materialize
from stockroute.streaming.deliveries import stream_delivery_status
from stockroute.streaming.feeds import CATCH_UP_BATCHES
from stockroute.streaming.invoicing import stream_delivery_invoice_match
from stockroute.streaming.orders import (
    stream_confirmed_order_lines,
    stream_order_bursts,
)
from stockroute.streaming.prices import stream_current_prices
from stockroute.streaming.runner import StreamJob
from stockroute.streaming.stock import stream_stock_on_hand
from tests.messy import generate_messy_tables
from tests.rows import invoice_line, order, price_edit, receipt
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    to_arrow_table,
    values,
    write_extract,
    write_table,
)


def append_source_files(source, **tables):
    """Add a Parquet file to each given table's directory and return the source path."""
    for table, rows in tables.items():
        table_dir = source / f"{table}.parquet"
        write_table(table_dir / "_uploading", table, rows)
        (table_dir / "_uploading").rename(
            table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet"
        )
    return str(source)


def test_single_file_table_is_split_into_micro_batches(spark, messy, tmp_path):
    job = StreamJob(spark, messy, "count_moves", tmp_path, every=None)
    batch_sizes = []
    job.run(
        job.feed("stock_move"), lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [550] * CATCH_UP_BATCHES


def test_running_stream_picks_up_new_files_until_stopped(spark, tmp_path):
    job = StreamJob(
        spark,
        append_source_files(tmp_path, stock_move=[{}]),
        "count_moves",
        tmp_path,
        every="1 second",
    )
    batch_sizes = Queue()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.run,
            job.feed("stock_move"),
            lambda batch_df, _: batch_sizes.put(batch_df.count()),
        )
        try:
            assert batch_sizes.get(timeout=120) == 1
            append_source_files(tmp_path, stock_move=[{"id": 2}, {"id": 3}])
            assert batch_sizes.get(timeout=120) == 2
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_file_with_missing_column_fails_stream_before_write(spark, tmp_path):
    job = StreamJob(
        spark,
        append_source_files(tmp_path, stock_move=[{}]),
        "count_moves",
        tmp_path,
        every=None,
    )
    batch_ids = []
    moves = job.feed("stock_move")
    pq.write_table(
        to_arrow_table(TABLES["stock_move"], [{}]).drop_columns("state"),
        tmp_path / "stock_move.parquet/late",
    )
    with pytest.raises(Exception, match="stock_move lacks state in .*late"):
        job.run(moves, lambda _, batch_id: batch_ids.append(batch_id))
    assert batch_ids == []


def test_stream_reads_partition_columns(spark, tmp_path):
    moves = to_arrow_table(TABLES["stock_move"], [receipt(id=1, product_qty=4)])
    pq.write_to_dataset(moves, tmp_path / "stock_move.parquet", ["state"])
    assert values(stream_stock_on_hand(spark, str(tmp_path)), "on_hand") == [4]


def test_late_order_merges_two_bursts(spark, tmp_path):
    def process_orders(*times):
        orders = [
            order(
                id=int(order_time.replace(":", "")),
                create_date=f"2024-01-19 {order_time}",
                amount_total=1,
            )
            for order_time in times
        ]
        bursts_df = stream_order_bursts(
            spark, append_source_files(tmp_path, sale_order=orders), tmp_path / "output"
        )
        return [
            (first_at[11:16], last_at[11:16], count)
            for _, first_at, last_at, count, _ in values(bursts_df)
        ]

    assert process_orders("08:00", "08:59", "10:00", "10:30", "11:30") == [
        ("08:00", "08:59", 2),
        ("10:00", "10:30", 2),
    ]
    assert process_orders("09:30", "07:30") == [("07:30", "10:30", 6)]


def test_unmatched_delivery_is_retracted_when_invoice_arrives(spark, tmp_path):
    def append_and_match(**tables):
        return values(
            stream_delivery_invoice_match(
                spark, append_source_files(tmp_path, **tables), tmp_path / "output"
            ),
            "invoice_line_id",
        )

    delivery = {"line_id": 1, "date_sync": "2024-01-10 12:00"}
    line_outside_window = invoice_line(
        id=1, sale_line_id=1, create_date="2024-01-17 12:00:00.000001"
    )
    assert append_and_match(
        ofs_delivery=[delivery, delivery], account_invoice_line=[line_outside_window]
    ) == [None]
    line_at_window_end = invoice_line(
        id=2, sale_line_id=1, create_date="2024-01-17 12:00"
    )
    assert append_and_match(account_invoice_line=[line_at_window_end]) == [2]
    assert append_and_match(ofs_delivery=[delivery]) == [2]


def test_deliveries_missing_line_id_or_timestamp_are_quarantined(spark, tmp_path):
    source = append_source_files(
        tmp_path,
        ofs_delivery=[
            {"line_id": 1, "date_sync": "2024-01-10"},
            {"line_id": 2},
            {"qty": 3},
        ],
    )
    assert values(stream_delivery_status(spark, source, tmp_path), "line_id") == [1]
    quarantine = BatchLog(
        spark, f"{tmp_path}/stream_delivery_status/quarantine", TABLES["ofs_delivery"]
    )
    assert values(quarantine.read(), "line_id", "qty") == [(2, None), (None, 3)]


def test_late_edit_updates_previous_price(spark, tmp_path):
    edits = [
        price_edit("2024-01-01", "10", id=1),
        price_edit("2024-01-09", "30", "False", id=2),
    ]
    stream_current_prices(
        spark, append_source_files(tmp_path, auditlog_log=edits), tmp_path
    )
    prices_df = stream_current_prices(
        spark,
        append_source_files(
            tmp_path, auditlog_log=[price_edit("2024-01-05", "20", id=3)]
        ),
        tmp_path,
    )
    assert values(prices_df) == [(1, 30, 20, "2024-01-09 00:00:00", 3)]
    quarantine = BatchLog(
        spark, f"{tmp_path}/stream_current_prices/unreadable", record(new_value=TEXT)
    )
    assert values(quarantine.read(), "new_value") == ["False"]


def test_stream_reads_month_old_file_and_cleans_up_scratch_files(spark, tmp_path):
    seen_ids, scratch_files = [], []

    def record_batch(batch_df, _):
        materialized_df = materialize(batch_df)
        seen_ids.extend(values(materialized_df, "id"))
        scratch_files.extend(materialized_df.inputFiles())

    for move_id, age_days in enumerate((0, 30)):
        job = StreamJob(
            spark,
            append_source_files(tmp_path, stock_move=[{"id": move_id}]),
            "list_moves",
            tmp_path,
            every=None,
        )
        os.utime(
            max(tmp_path.glob("stock_move.parquet/*")),
            (time.time() - 86_400 * age_days,) * 2,
        )
        job.run(job.feed("stock_move"), record_batch)
    assert seen_ids == [0, 1] and not any(
        Location(spark, file).exists() for file in scratch_files
    )


def test_streams_match_full_recompute_after_source_updates_and_deletes(spark, tmp_path):
    original = generate_messy_tables(seed=2)
    replacements = generate_messy_tables(seed=3)
    updated = {
        name: [*rows[:100], *replacements[name][100:130], *rows[130:-20]]
        for name, rows in original.items()
    }
    jobs = [
        job for job in JOB_GROUPS["Streams"] if job is not stream_confirmed_order_lines
    ]
    for tables in (original, updated):
        source = write_extract(tmp_path / "source", **tables)
        results = map_concurrently(
            spark, lambda job: job(spark, source, tmp_path).toArrow(), jobs
        )
    for job, result in zip(jobs, results):
        assert_same_rows(
            result,
            connect_duckdb(source)
            .sql(load_sql_definitions()[job.__name__])
            .to_arrow_table(),
        )


def test_merged_invoice_line_matches_deliveries_of_all_linked_order_lines(
    spark, tmp_path
):
    tables = {
        "ofs_delivery": [
            {"line_id": line_id, "date_sync": "2024-01-10"} for line_id in (1, 2, 3)
        ],
        "account_invoice_line": [
            invoice_line(id=7, sale_line_id=1, create_date="2024-01-11")
        ],
        INVOICE_LINKS: [
            {"order_line_id": line_id, "invoice_line_id": 7} for line_id in (1, 2, 2)
        ],
    }
    matches_df = stream_delivery_invoice_match(
        spark, append_source_files(tmp_path, **tables)
    )
    assert values(matches_df, "line_id", "invoice_line_id") == [
        (1, 7),
        (2, 7),
        (3, None),
    ]


def test_streams_handle_max_timestamp(spark, tmp_path):
    max_timestamp = "9999-12-31 23:59:59.999999"
    tables = {
        "ofs_delivery": [{"line_id": 1, "date_sync": max_timestamp}],
        "account_invoice_line": [
            invoice_line(sale_line_id=1, create_date="2024-01-10")
        ],
        "sale_order": [order(create_date=max_timestamp)] * 2,
    }
    source = append_source_files(tmp_path, **tables)
    assert values(
        stream_delivery_invoice_match(spark, source), "line_id", "invoice_line_id"
    ) == [(1, None)]
    assert values(
        stream_order_bursts(spark, source).selectExpr("string(last_at)", "order_count")
    ) == [(max_timestamp, 2)]


@pytest.mark.parametrize(
    "job, table, row",
    [
        (stream_order_bursts, "sale_order", order(create_date="2024-01-19 08:00")),
        (stream_current_prices, "auditlog_log", price_edit("2024-01-01", "10")),
        (
            stream_delivery_status,
            "ofs_delivery",
            {"line_id": 1, "date_sync": "2024-01-10"},
        ),
    ],
)
def test_micro_batch_does_not_read_stored_history(spark, tmp_path, job, table, row):
    job(spark, append_source_files(tmp_path, **{table: [row]}), tmp_path / "output")
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("output/*/*/v*/*.parquet")
    }
    # Deliberately corrupt the stored tables so that any micro-batch that reads them fails.
    for path in original_files:
        path.write_bytes(b"unreadable")
    overrides = {"qty": 1} if table == "ofs_delivery" else {"id": 2}
    result_df = job(
        spark,
        append_source_files(tmp_path, **{table: [row | overrides]}),
        tmp_path / "output",
    )
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and values(
        result_df, *[name for name in result_df.columns if name.endswith("_count")]
    ) == [2]
