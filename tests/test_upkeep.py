from datetime import timedelta

import pytest

from stockroute import Erp, Period
from stockroute.concurrency import map_concurrently
from stockroute.definitions import load_sql_definitions
from stockroute.plans.sales.order_lines import reload_confirmed_order_lines
from stockroute.plans.upkeep.backfill import SNAPSHOTS, backfill_snapshots
from stockroute.plans.upkeep import delivery_files
from stockroute.plans.upkeep.delivery_files import DeliveryIngestor
from stockroute.plans.upkeep.order_copy import (
    ORDER_CHANGE_SCHEMA,
    OrderReplica,
    merge_order_changes,
)
from stockroute.plans.upkeep.publication import atomic_snapshot_publish
from stockroute.plans.upkeep.quality import source_quality_audit
from stockroute.sinks.commits import ConcurrentWriteError
from stockroute.sinks.versions import Versions
from stockroute.sources.schemas import SchemaError
from tests.rows import line, order, partner, product
from tests.support import assert_same_rows, connect_duckdb, make_df, values

CSV_HEADER = "line_id,qty,balance,receipt_ref,date_sync,date_delivery,processed\n"


def test_overlapping_backfills_match_daily_loads_across_weekend(spark, messy, tmp_path):
    weekend = Period.between("2024-01-19", "2024-01-22")
    backfill_snapshots(spark, messy, "2024-01-20", "2024-01-21", tmp_path / "range")
    summary_df = backfill_snapshots(
        spark, messy, weekend.start, weekend.end, tmp_path / "range"
    )
    assert summary_df.count() == len(SNAPSHOTS) * weekend.days

    def assert_matches_daily_loads(name):
        snapshot, _ = SNAPSHOTS[name]
        for offset in range(weekend.days):
            daily_df = snapshot.load_day(
                spark,
                messy,
                weekend.start + timedelta(offset),
                tmp_path / "daily",
                recheck=False,
            )
        assert (
            values(daily_df)
            == values(snapshot.table(spark, tmp_path / "range").read())
            != []
        )

    map_concurrently(spark, assert_matches_daily_loads, SNAPSHOTS)


def test_backfill_validates_arguments_before_writing(spark, messy, tmp_path):
    for invalid_kwargs in (
        {"snapshots": "load_nothing"},
        {"start": "2024-13-01"},
        {"start": "2024-01-22", "end": "2024-01-19"},
    ):
        with pytest.raises(ValueError):
            backfill_snapshots(spark, messy, output=tmp_path, **invalid_kwargs)
    assert backfill_snapshots(
        spark, messy, "2024-01-19", "2024-01-19", tmp_path
    ).isEmpty()
    assert not any(tmp_path.iterdir())


def test_interrupted_load_publishes_nothing_and_rerun_publishes_all_rows(spark, messy):
    daily_summary_sql = load_sql_definitions()["backfill_snapshots"]
    expected = connect_duckdb(messy).sql(f"""
        SELECT snapshot, stage, sum(stored_rows)::BIGINT AS visible_rows,
               count(*) FILTER (stored_rows > 0) AS visible_days, sum(measure_total) AS measure_total
        FROM (SELECT *, unnest(['before', 'stopped', 'after']) AS stage FROM ({daily_summary_sql}))
        WHERE stage = 'after' OR date_report <= DATE '2024-01-18'
        GROUP BY ALL
    """)
    assert_same_rows(
        atomic_snapshot_publish(spark, messy).toArrow(), expected.to_arrow_table()
    )


def test_reload_inserts_only_late_arriving_lines(spark, erp_with, tmp_path):
    def make_erp(num_orders):
        return erp_with(
            sale_order=[order()] * num_orders,
            sale_order_line=[line(order_id=1), line(order_id=2)],
            product_product=[product()],
            res_partner=[partner(profiles=[{"route_id": 1}, {"route_id": 1}])],
        )

    assert values(reload_confirmed_order_lines(spark, make_erp(1), tmp_path)) == [
        ("2024-01-19", 1, 1)
    ]
    assert values(reload_confirmed_order_lines(spark, make_erp(2), tmp_path)) == [
        ("2024-01-19", 1, 3)
    ]


def test_merge_keeps_highest_version_regardless_of_batch_order(spark, tmp_path):
    def make_changes(*rows):
        return make_df(
            spark, ORDER_CHANGE_SCHEMA, [(*row, None, None, None, None) for row in rows]
        )

    first_batch_df = make_changes(
        (1, 1, "draft"),
        (1, 2, "sale"),
        (2, 1, "draft"),
        (None, 1, "draft"),
        (3, None, "draft"),
    )
    assert OrderReplica(spark, tmp_path).merge(first_batch_df) == (2, 0, 3)
    assert OrderReplica(spark, tmp_path).merge(
        make_changes((1, 1, "old"), (2, 2, None), (4, 1, "draft"))
    ) == (1, 1, 1)
    first_batch_df.write.parquet(f"{tmp_path}/replayed")
    merged_df = merge_order_changes(spark, f"{tmp_path}/replayed", tmp_path)
    assert values(merged_df, "order_id", "version", "state") == [
        (1, 2, "sale"),
        (2, 2, None),
        (4, 1, "draft"),
    ]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_invalid_delivery_rows_are_quarantined_and_files_are_ingested_once(
    spark, erp_with, inbox, tmp_path
):
    erp = erp_with(sale_order_line=[line()])
    ingestor = DeliveryIngestor(spark, f"{tmp_path}/intake")
    assert ingestor.ingest(str(inbox), erp) == 0
    # Deliberately invalid rows, mapped to their expected quarantine status.
    invalid_rows = {
        "1,n/a,2,R1,,,true": "unreadable",
        "1,1,2,R2,,2024-02-30,": "unreadable",
        "1,0.0004,2,R,,,": "unreadable",
        "1,1,2,R,2024,,": "unreadable",
        "1,1,2,R,2024-01-10 08:00:00+03:00,,": "unreadable",
        "1,1,2,R,,2024-01-10 junk,": "unreadable",
        "1,1,2": "unreadable",
        "1,1,2,R3,,,true,surplus": "unreadable",
        ",1,2,R4,,,": "no_line",
        '9,1,2," R,5",,,': "unknown_line",
    }
    valid_row = '1,1.5,0,"R\n""6""",2024-01-19 10:00:00.25,2024-01-19,false\n'
    (inbox / "van [1] 100%.csv").write_text(
        CSV_HEADER + valid_row + "\n".join(invalid_rows) + "\n"
    )
    assert ingestor.ingest(str(inbox), erp) == 1
    (inbox / "van 2.csv").write_bytes(
        (CSV_HEADER + "1,2,,,,,true\n").replace("\n", "\r\n").encode()
    )
    assert [ingestor.ingest(str(inbox), erp) for _ in range(2)] == [1, 0]

    assert values(ingestor.accepted()) == [
        (1, 1.5, 0, 'R\n"6"', "2024-01-19 10:00:00.250000", "2024-01-19", False),
        (1, 2, None, None, None, None, True),
    ]
    assert values(ingestor.quarantined(), "raw_text", "status", "balance") == sorted(
        (*row, 2) for row in invalid_rows.items()
    )


def test_reused_file_name_is_reingested_only_if_content_changed(
    spark, erp_with, inbox, tmp_path
):
    erp = erp_with(sale_order_line=[line()])
    ingestor = DeliveryIngestor(spark, f"{tmp_path}/intake")
    for qty, expected_file_count in ((1, 1), (2, 1), (2, 0)):
        (inbox / "van.csv").write_text(f"{CSV_HEADER}1,{qty},,,,,\n")
        assert ingestor.ingest(str(inbox), erp) == expected_file_count
    assert values(ingestor.accepted(), "qty") == [1, 2]


def test_appended_file_adds_only_new_rows_without_loading_whole_file_into_memory(
    spark, erp_with, inbox, tmp_path, with_settings
):
    erp = erp_with(sale_order_line=[line()])
    ingestor = DeliveryIngestor(spark, f"{tmp_path}/intake")
    rows = ["1,1,,,,,\n", "9,1,,,,,\n", "1,1,,,,,\n", "1,,1,,,,\n", "1,1,,,,,\n"]
    with with_settings({"spark.sql.sources.binaryFile.maxLength": "10"}):
        for num_rows in (2, 5):
            (inbox / "van.csv").write_text(CSV_HEADER + "".join(rows[:num_rows]))
            assert ingestor.ingest(str(inbox), erp) == 1
    assert values(ingestor.accepted(), "qty") == [1, 1, 1, None] and values(
        ingestor.quarantined(), "line_id"
    ) == [9]


def test_concurrent_ingestors_do_not_ingest_file_twice(
    spark, erp_with, inbox, tmp_path, monkeypatch
):
    erp = erp_with(sale_order_line=[line()])
    ingestor = DeliveryIngestor(spark, f"{tmp_path}/intake")
    (inbox / "van.csv").write_text(f"{CSV_HEADER}1,4,,,,,\n")

    def validate_after_concurrent_ingest(raw_df, erp):
        monkeypatch.undo()
        DeliveryIngestor(spark, ingestor.path).ingest(str(inbox), erp)
        return delivery_files.screen_deliveries(raw_df, erp)

    monkeypatch.setattr(
        delivery_files, "screen_deliveries", validate_after_concurrent_ingest
    )
    with pytest.raises(ConcurrentWriteError):
        ingestor.ingest(str(inbox), erp)
    assert ingestor.ingest(str(inbox), erp) == 0 and values(
        ingestor.accepted(), "qty"
    ) == [4]


def test_ingestor_migrates_existing_versioned_output(spark, erp_with, inbox, tmp_path):
    erp = erp_with(sale_order_line=[line()], ofs_delivery=[dict(line_id=1, qty=3)])
    ingestor = DeliveryIngestor(spark, f"{tmp_path}/intake")
    for _ in range(2):
        with Versions(spark, ingestor.path).write() as run:
            erp.deliveries.write.parquet(f"{run.path}/outcome=accepted")
    (inbox / "van.csv").write_text(f"{CSV_HEADER}1,4,,,,,\n")
    assert ingestor.ingest(str(inbox), erp) == 1 and values(
        ingestor.accepted(), "qty"
    ) == [3, 3, 4]


@pytest.mark.parametrize(
    "header",
    [CSV_HEADER.replace("balance,", ""), CSV_HEADER.replace("balance", "weight")],
)
def test_delivery_file_with_missing_column_is_rejected_before_write(
    spark, nothing, inbox, tmp_path, header
):
    (inbox / "good.csv").write_text(CSV_HEADER + "1,1,1,R,,,true\n")
    (inbox / "bad.csv").write_text(header + "1,1,R,,,true\n")
    ingestor = DeliveryIngestor(spark, f"{tmp_path}/intake")
    with pytest.raises(SchemaError, match="bad.csv"):
        ingestor.ingest(str(inbox), Erp.open(spark, nothing))
    assert ingestor.quarantined().isEmpty()


def test_audit_writes_failing_rows(spark, erp_with, tmp_path):
    erp = erp_with(
        sale_order=[order()],
        sale_order_line=[line(), line(order_id=7)],
        ofs_delivery=[{}] * 3,
    )
    counts = {
        check_name: check_counts
        for check_name, *check_counts in values(
            source_quality_audit(spark, erp, tmp_path)
        )
    }
    assert (
        counts["line_without_order"],
        counts["repeated_delivery"],
        counts["unusable_unit"],
    ) == ([2, 1], [3, 2], [0, 0])
    [failed_rows_dir] = tmp_path.glob("source_quality_audit/v*/line_without_order")
    assert values(spark.read.parquet(str(failed_rows_dir)), "line_id", "order_id") == [
        (2, 7)
    ]


def test_audit_raises_on_schema_mismatch(spark, nothing):
    erp = Erp.open(spark, nothing)
    with pytest.raises(
        SchemaError, match="stock_move: uom_factor should be decimal.* but is missing"
    ):
        source_quality_audit(
            spark, erp.replacing(stock_move=erp.table("stock_move").drop("uom_factor"))
        )
