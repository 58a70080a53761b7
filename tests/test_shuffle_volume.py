"""Test that loads compare keys only and shuffle full rows as little as possible."""

import random

import pytest

from stockroute import Erp
from stockroute.operators.details import IdFilter
from stockroute.plans.sales.order_lines import reload_confirmed_order_lines
from stockroute.plans.upkeep.backfill import backfill_snapshots
from stockroute.plans.upkeep.landing import PublishedTables, publish_landed_tables
from stockroute.plans.upkeep.publication import overlapping_snapshot_loads
from stockroute.sinks.snapshots import SnapshotTable
from stockroute.sources.schemas import DATE, ID, TEXT, record
from stockroute.streaming.orders import stream_confirmed_order_lines
from tests.rows import FRIDAY, line, order, partner, product
from tests.support import (
    make_df,
    measure_shuffle_bytes,
    values,
    write_extract,
    write_table,
    measure_rows_written,
)

NOTES_SCHEMA = record(key=ID, note=TEXT, date_report=DATE)

# Incompressible random strings dominate the data size, so shuffle bytes show how many times they were shuffled.
TEXTS = {key: random.Random(key).randbytes(2500).hex() for key in range(1, 201)}
PAYLOAD_BYTES = sum(map(len, TEXTS.values()))


@pytest.fixture(autouse=True)
def as_if_large(with_settings, monkeypatch):
    monkeypatch.setattr("stockroute.sinks.snapshots.SMALL_LOAD_ROWS", 0, raising=False)
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("exceeded", [[], ["MAX_BROADCAST_IDS"]])
def test_large_load_deduplicates_and_skips_existing_keys_with_one_row_shuffle(
    spark, tmp_path, monkeypatch, exceeded
):
    for limit in exceeded:
        monkeypatch.setattr(f"stockroute.operators.details.{limit}", 0)
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    counts = []
    table.append(make_df(spark, NOTES_SCHEMA, [(1, "stored", FRIDAY)]))
    incoming_notes = [*TEXTS.items(), (2, ""), (3, None), (None, "b"), (None, "a")]
    incoming_df = make_df(
        spark, NOTES_SCHEMA, [(*note, FRIDAY) for note in incoming_notes]
    )
    assert (
        0.5 * PAYLOAD_BYTES
        < measure_shuffle_bytes(spark, lambda: counts.extend(table.append(incoming_df)))
        < 1.5 * PAYLOAD_BYTES
    )
    assert counts == [200, 4]
    assert values(table.read(), "key", "note") == list(
        (TEXTS | {1: "stored", 2: "", None: "a"}).items()
    )


@pytest.fixture(scope="module")
def sales(tmp_path_factory) -> str:
    """Write an extract with one order whose name, once joined onto its 20 lines, totals PAYLOAD_BYTES."""
    return write_extract(
        tmp_path_factory.mktemp("sales"),
        sale_order=[order(name="".join(TEXTS.values())[: PAYLOAD_BYTES // 20])],
        sale_order_line=[line() for _ in range(20)],
        res_partner=[partner()],
        product_product=[product()],
    )


def test_backfill_does_not_reshuffle_order_names_with_each_line(spark, sales, tmp_path):
    options = {"output": tmp_path, "snapshots": "load_confirmed_order_lines"}
    assert (
        0.5 * PAYLOAD_BYTES
        < measure_shuffle_bytes(
            spark, lambda: backfill_snapshots(spark, sales, **options)
        )
        < 2 * PAYLOAD_BYTES
    )


def test_reload_builds_full_rows_only_for_new_keys(spark, sales, tmp_path):
    erp, counts = Erp.open(spark, sales), []
    previous_erp = erp.replacing(
        sale_order_line=erp.table("sale_order_line").where("id <> 7")
    )
    assert values(reload_confirmed_order_lines(spark, previous_erp, tmp_path)) == [
        ("2024-01-19", 19, 0)
    ]
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: counts.extend(
            values(reload_confirmed_order_lines(spark, erp, tmp_path))
        ),
    )
    assert counts == [("2024-01-19", 1, 19)] and shuffle_bytes < 0.5 * PAYLOAD_BYTES


def test_landed_rows_are_published_or_deferred_without_being_shuffled(spark, tmp_path):
    lines = [{"order_id": order_id, "name": text} for order_id, text in TEXTS.items()]
    write_table(
        tmp_path / "landing" / "sale_order_line.parquet", "sale_order_line", lines
    )
    write_table(tmp_path / "landing" / "sale_order.parquet", "sale_order", [{}] * 150)
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: publish_landed_tables(spark, tmp_path / "landing", tmp_path)
        )
        < 0.2 * PAYLOAD_BYTES
    )
    published = PublishedTables(spark, tmp_path)
    assert values(published.table("sale_order_line"), "id") == list(range(1, 151))
    assert values(published.waiting("sale_order_line"), "missing_id") == list(
        range(151, 201)
    )


@pytest.mark.parametrize(
    "exceeded", [["MAX_BROADCAST_IDS"], ["MAX_BROADCAST_IDS", "MAX_USEFUL_KEYS"]]
)
def test_id_filter_split_is_exact_when_bloom_filter_is_saturated(
    spark, monkeypatch, exceeded
):
    monkeypatch.setattr("stockroute.operators.bloom.MAX_BLOCKS", 1)
    for limit in exceeded:
        monkeypatch.setattr(f"stockroute.operators.details.{limit}", 0)
    df = spark.range(-1, 600).selectExpr("nullif(id, -1) AS key")
    matched_df, unmatched_df = IdFilter.pinned(spark.range(200)).split(df, "key")
    assert values(matched_df, "key") == list(range(200)) and values(
        unmatched_df, "key"
    ) == [*range(200, 600), None]


def test_concurrent_load_reuses_staged_files_when_keys_do_not_conflict(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    staged_loads = [
        table.stage(make_df(spark, NOTES_SCHEMA, [(key, "", FRIDAY) for key in keys]))
        for keys in ([1, 3], [2, 4])
    ]
    assert [table.publish(load).part for load in staged_loads] == [
        load.part for load in staged_loads
    ]
    assert values(table.read(), "key") == [1, 2, 3, 4]


def test_stream_shuffles_each_enriched_line_once(spark, sales, tmp_path):
    assert (
        0.5 * PAYLOAD_BYTES
        < measure_shuffle_bytes(
            spark, lambda: stream_confirmed_order_lines(spark, sales, tmp_path)
        )
        < 2 * PAYLOAD_BYTES
    )


def test_concurrent_writers_shuffle_each_enriched_line_once(spark, sales, tmp_path):
    assert (
        0.5 * PAYLOAD_BYTES
        < measure_shuffle_bytes(
            spark, lambda: overlapping_snapshot_loads(spark, sales, tmp_path)
        )
        < 2 * PAYLOAD_BYTES
    )


def test_stream_writes_each_enriched_line_once_with_lowest_agent_route(spark, tmp_path):
    routes = [
        {"route_id": 2, "route_name": "A"},
        {"route_id": 1},
        {"route_id": 1, "route_name": "B"},
        {},
        None,
    ]
    source = write_extract(
        tmp_path / "source",
        sale_order=[order()],
        sale_order_line=[line() for _ in range(20)],
        res_partner=[partner(profiles=routes)],
        product_product=[product()],
    )
    input_row_count, results = 20, []
    assert (
        measure_rows_written(
            spark,
            lambda: results.append(
                stream_confirmed_order_lines(spark, source, tmp_path)
            ),
        )
        == input_row_count + 20
    )
    assert values(results[0], "sol_id", "route_id", "route_name") == [
        (line_id, 1, "B") for line_id in range(1, 21)
    ]


def test_id_filter_does_not_grow_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr("stockroute.operators.details.MAX_BROADCAST_IDS", 0)
    id_filter = IdFilter.of(spark.range(40_000).selectExpr("id % 100 AS key"), "key")
    matched_ids = []
    assert (
        measure_rows_written(
            spark,
            lambda: matched_ids.extend(
                values(id_filter.narrow(spark.range(200), "id"), "id")
            ),
        )
        < 10
    )
    assert matched_ids == list(range(100))


def test_concurrent_load_drops_conflicting_keys_without_shuffling_rows(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    staged_load = table.stage(
        make_df(
            spark,
            NOTES_SCHEMA,
            [(key, text, f"2024-01-1{key % 3}") for key, text in TEXTS.items()],
        )
    )
    table.append(
        make_df(spark, NOTES_SCHEMA, [(key, "first", FRIDAY) for key in range(1, 101)])
    )
    assert (
        measure_shuffle_bytes(spark, lambda: table.publish(staged_load))
        < 0.1 * PAYLOAD_BYTES
    )
    assert values(table.read(), "key", "note") == list(
        (TEXTS | dict.fromkeys(range(1, 101), "first")).items()
    )


@pytest.mark.parametrize(
    "exceeded", [["MAX_BROADCAST_IDS"], ["MAX_BROADCAST_IDS", "MAX_USEFUL_KEYS"]]
)
def test_concurrent_load_keeps_keys_that_are_bloom_filter_false_positives(
    spark, tmp_path, monkeypatch, exceeded
):
    monkeypatch.setattr("stockroute.operators.bloom.MAX_BLOCKS", 1)
    for limit in exceeded:
        monkeypatch.setattr(f"stockroute.operators.details.{limit}", 0)
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    staged_load = table.stage(
        make_df(
            spark, NOTES_SCHEMA, [(key, "late", FRIDAY) for key in [*range(600), None]]
        )
    )
    table.append(
        make_df(
            spark, NOTES_SCHEMA, [(key, "first", FRIDAY) for key in [*range(200), None]]
        )
    )
    assert table.publish(staged_load).counts == (400, 201)
    assert values(table.read().where("note = 'late'"), "key") == list(range(200, 600))
