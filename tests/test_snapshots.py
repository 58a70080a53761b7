"""Tests for concurrent writes to snapshot tables and for snapshot compaction."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, input_file_name, lit

from stockroute import Period, storage
from stockroute.concurrency import map_concurrently
from stockroute.plans.sales.order_lines import CONFIRMED_ORDER_LINES
from stockroute.plans.upkeep.compaction import compact_snapshots, snapshot_compaction
from stockroute.sinks.commits import CommitLog
from stockroute.sinks.snapshot_parts import (
    Part,
    merge_part_stats,
    find_tiers_to_compact,
    find_fragmented_groups,
    row_count,
)
from stockroute.sinks.snapshots import (
    COMPACTION_THRESHOLD,
    ROWS_PER_FILE,
    SnapshotTable,
)
from stockroute.sinks.versions import replace_table
from stockroute.sources.schemas import DATE, ID, TEXT, record
from tests.rows import FRIDAY
from tests.support import make_df, values

NOTES_SCHEMA = record(key=ID, note=TEXT, date_report=DATE)


@pytest.fixture
def writer(spark, tmp_path):
    """Return a factory that reopens the same snapshot table, simulating a separate process on each call."""
    return lambda key=("key",), **options: SnapshotTable(
        spark, f"{tmp_path}/snapshot", NOTES_SCHEMA, key, **options
    )


def notes(spark, keys, note="", days=(0,)):
    rows = [
        (key, note, FRIDAY + timedelta(days[i % len(days)]))
        for i, key in enumerate(keys)
    ]
    return make_df(spark, NOTES_SCHEMA, rows)


def count_files_by_day(table) -> list[int]:
    files_df = table.read().select("date_report", input_file_name()).distinct()
    return values(files_df.groupBy("date_report").count(), "count")


@pytest.mark.parametrize("scheme", ["", "viewfs://shared"])
def test_exactly_one_concurrent_writer_succeeds_per_commit(spark, tmp_path, scheme):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.linkFallback", "file:///"
    )
    path = f"{scheme}{tmp_path}/a 100% odd name"
    num_writers = 1 if scheme else 8

    def commit_ten_times(writer_id: int) -> None:
        log = CommitLog(spark, path)
        for _ in range(10):
            while not log.try_after(
                base := log.newest(), {"by": [*base.state.get("by", []), writer_id]}
            ):
                pass

    with ThreadPoolExecutor(num_writers) as pool:
        list(pool.map(commit_ten_times, range(num_writers)))
    commit_number, state = CommitLog(spark, path).newest()
    assert commit_number == 10 * num_writers and Counter(state["by"]) == dict.fromkeys(
        range(num_writers), 10
    )
    assert not any(tmp_path.rglob("*.draft"))


@pytest.mark.parametrize("order", list(permutations("ABC"))[::2])
def test_staged_loads_publish_in_any_order_without_lost_or_duplicate_keys(
    spark, writer, order
):
    keys_by_load = {"A": [1, 2, 3, None], "B": [3, 3, 4, None], "C": [9]}
    staged_loads = {
        name: writer().stage(notes(spark, keys_by_load[name], name))
        for name in keys_by_load
    }
    load_by_key = {}
    for name in order:
        new_keys = set(keys_by_load[name]) - load_by_key.keys()
        assert writer().publish(staged_loads[name]).counts == (
            len(new_keys),
            len(keys_by_load[name]) - len(new_keys),
        )
        load_by_key |= dict.fromkeys(new_keys, name)
        assert Counter(values(writer().read(), "key", "note")) == Counter(
            load_by_key.items()
        )


@pytest.mark.parametrize("key", [["key"], ["key", "date_report"]])
def test_concurrent_loads_insert_each_key_exactly_once(spark, writer, key):
    barrier = threading.Barrier(5)

    def run_load(load_id: int) -> int:
        table = writer(key, fold_every=3)
        staged_load = table.stage(
            notes(spark, range(5 * load_id, 5 * load_id + 12), str(load_id)),
            Period.of_day(FRIDAY),
        )
        barrier.wait(timeout=300)
        return table.publish(staged_load).counts.inserted

    inserted_counts = map_concurrently(spark, run_load, range(5))
    assert values(writer(key).read(), "key") == list(range(32))
    stored_counts = Counter(values(writer(key).read(), "note"))
    assert inserted_counts == [stored_counts[str(load_id)] for load_id in range(5)]


def test_publishing_load_or_compaction_is_idempotent(spark, writer):
    loads = [writer().stage(notes(spark, [key])) for key in (1, 2)]
    assert all(writer().publish(load).part == load.part for load in loads * 2)
    compaction = writer().compact()
    assert writer().publish_fold(compaction) == compaction and values(
        writer().read(), "key"
    ) == [1, 2]


def test_republishing_after_compaction_preserves_counts_and_parts_of_open_readers(
    spark, writer
):
    loads = [writer().publish(writer().stage(notes(spark, [key]))) for key in (1, 2)]
    reader_dfs = [writer().read()]
    compaction = writer().compact()
    reader_dfs.append(writer().read())
    writer().append(notes(spark, [3]))
    writer().compact()
    assert [writer().publish(load).counts for load in loads] == [
        (1, 0)
    ] * 2 and writer().publish_fold(compaction) == compaction
    assert [values(df, "key") for df in (*reader_dfs, writer().read())] == [
        [1, 2],
        [1, 2],
        [1, 2, 3],
    ]


def test_load_prunes_parts_outside_its_key_range(spark, writer, tmp_path):
    writer().append(notes(spark, range(100)))
    # Deliberately corrupt the first load's files so that any later load that reads them fails.
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"unreadable")
    assert [
        writer().append(notes(spark, keys)) for keys in ([200, 201], [201, 202])
    ] == [(2, 0), (1, 1)]


def test_append_auto_compacts_small_parts(spark, writer):
    for key in range(10):
        writer(fold_every=3).append(notes(spark, [key], days=[key % 2]))
    assert [part.rows for part in writer().parts()] == [9, 1] and len(
        writer().read().inputFiles()
    ) == 2
    assert writer().append(notes(spark, range(11))) == (1, 10)


@pytest.mark.parametrize(
    "plan",
    [
        lambda parts: find_tiers_to_compact(parts, COMPACTION_THRESHOLD, ROWS_PER_FILE),
        lambda parts: find_fragmented_groups(parts, ROWS_PER_FILE),
    ],
)
def test_compaction_bounds_part_count_and_write_amplification(plan):
    parts, rows_rewritten, max_parts = [], 0, 0
    for load_id in range(1000):
        parts.append(
            Part(
                f"load-{load_id}",
                [str(FRIDAY + timedelta(load_id))],
                50,
                load_id,
                load_id,
                0,
                files=1,
            )
        )
        while groups := plan(parts):
            level = max(part.times_folded for part in groups[0]) + 1
            compacted = merge_part_stats(f"fold-{load_id}-{level}", groups[0])._replace(
                files=1, times_folded=level
            )
            parts, rows_rewritten = [
                compacted,
                *[part for part in parts if part not in groups[0]],
            ], rows_rewritten + compacted.rows
        max_parts = max(max_parts, len(parts))
    assert (
        row_count(parts) == 50_000
        and max_parts < 3 * COMPACTION_THRESHOLD
        and rows_rewritten < 10 * 50_000
    )


def test_compaction_preserves_existing_rows_and_concurrent_load(spark, writer):
    for offset in range(3):
        writer().append(notes(spark, range(offset, 60, 3), days=range(4)))
    writer().append(make_df(spark, NOTES_SCHEMA, [(None, "undated", None)]))
    rows_before = values(writer().read())
    late_load = writer().stage(notes(spark, [59, 60], "late"))
    stale_compaction, compaction = (
        writer(rows_per_file=25).stage_compaction() for _ in range(2)
    )
    assert (
        values(writer().read()) == rows_before
        and max(count_files_by_day(writer())) == 3
    )

    writer().append(notes(spark, [60], "during", days=[9]))
    assert writer().publish_fold(compaction) == compaction and len(compaction.new) == 2
    assert writer().publish(late_load).counts == (0, 2) and writer().publish_fold(
        stale_compaction
    ) == ([], [])
    assert Counter(values(writer().read())) == Counter(
        [*rows_before, (60, "during", "2024-01-28")]
    )
    assert max(count_files_by_day(writer())) <= 2


def test_compaction_rewrites_only_days_with_new_loads(spark, writer):
    table = writer(rows_per_file=20)
    for offset in range(2):
        table.append(notes(spark, range(offset, 60, 2), days=range(3)))
    first_part, *untouched_parts = table.compact().new
    assert len(untouched_parts) == 2 and table.compact() == ([], [])
    table.append(notes(spark, [99]))
    assert row_count(table.compact().old) == first_part.rows + 1
    assert all(part in table.parts() for part in untouched_parts)


def test_expire_respects_retention_and_deletes_only_parts_from_current_run(
    spark, writer, monkeypatch
):
    table = writer()
    table.append(notes(spark, [1]))
    monkeypatch.setattr(storage, "_made_in_run", set())
    table.append(notes(spark, [2]))
    pre_compaction_df = table.read()
    previous_run_dir, current_run_dir = (
        Path(table.path, part.name) for part in table.parts()
    )
    table.compact()
    assert table.expire(timedelta(hours=1)) == [] and values(
        pre_compaction_df, "key"
    ) == [1, 2]
    assert (
        table.expire(timedelta(0)) == [str(previous_run_dir)]
        and not current_run_dir.exists()
    )
    assert values(writer().read(), "key") == [1, 2]


def test_reading_versioned_table_as_snapshot_raises(spark, writer):
    replace_table(notes(spark, [1]), writer().path)
    with pytest.raises(ValueError, match="numbered versions"):
        writer().read()


def test_compacted_snapshot_matches_backfill_with_fewer_files(spark, messy, tmp_path):
    backfill_df = CONFIRMED_ORDER_LINES.backfill(
        spark, messy, Period.between("2023-11-06", "2024-01-29"), None
    )
    daily_totals = values(
        backfill_df.groupBy("date_report").agg(
            count("*"), coalesce(F.sum("sol_value"), lit(0.0))
        )
    )
    expected = [
        (day, num_rows, pytest.approx(value)) for day, num_rows, value in daily_totals
    ]
    report = values(
        snapshot_compaction(spark, messy, output=tmp_path, retention_hours=0)
    )
    loaded, compacted, extended = (
        [row[1:] for row in report if row[0][0] == stage_initial]
        for stage_initial in "lce"
    )
    assert [row[:3] for row in extended] == expected
    assert (
        [row[:3] for row in loaded]
        == [row[:3] for row in compacted]
        == expected[: len(loaded)]
    )
    assert (
        loaded[-1][0] == "2024-01-18"
        and loaded[-1][3] > 2
        and {row[3] for row in compacted} == {1}
    )

    assert len(values(compact_snapshots(spark, tmp_path))) == 7
    assert values(CONFIRMED_ORDER_LINES.table(spark, tmp_path).read()) == values(
        backfill_df
    )
