from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error

from stockroute import Period
from stockroute.sinks.batch_tables import BatchLog, KeyedTable
from stockroute.sinks.csv_reports import Report, read_report
from stockroute.sinks.snapshots import SnapshotTable
from stockroute.sinks.table_sets import TableSpec, TableSet
from stockroute.sources.schemas import DATE, ID, TEXT, record
from stockroute.storage import (
    Location,
    materialize,
    replace_materialized,
    scratch,
    get_shared_dir,
)
from tests.support import read_csv_column, read_csv_files, make_df, values

FRIDAY = date(2024, 1, 19)
SATURDAY = date(2024, 1, 20)
SNAPSHOT_SCHEMA = record(key=ID, note=TEXT, date_report=DATE)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
    "\\",
    '\\"',
    "#",
    "\0",
    "\ufeff",
    "é😀",
]


def with_failing_column(df):
    return df.withColumn("note", raise_error(lit("stopped halfway")).cast("string"))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@example([*EDGE_CASE_STRINGS, "long" * 10_000])
@given(st.lists(st.none() | st.text("\",\n\r\\ a#'") | st.text(), min_size=50))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    output = tmp_path_factory.mktemp("report")
    rows = list(enumerate(texts))
    report = Report("notes", "Notes", order=("n",))
    assert (
        values(report.publish(make_df(spark, "n int, note string", rows), output))
        == rows
    )
    assert read_csv_column(output / "notes", "Note") == [text or "" for text in texts]


@pytest.mark.parametrize(
    "order, expected", [("n", [*range(40), ""]), ("-n", ["", *range(39, -1, -1)])]
)
def test_report_is_sorted_across_files_with_header_in_each(
    spark, tmp_path, many_tasks, order, expected
):
    df = make_df(
        spark, "n int, qty int", [(None, 0), *[(n * 7 % 40, 0) for n in range(40)]]
    )
    Report("sorted", "Sorted", order=(order,)).publish(df, tmp_path)
    files = read_csv_files(tmp_path / "sorted")
    assert len(files) > 1 and all(records[0] == ["N", "Quantity"] for records in files)
    assert read_csv_column(tmp_path / "sorted", "N") == list(map(str, expected))


def test_rerun_overwrites_report_only_on_success(spark, tmp_path):
    report = Report("notes", "Notes")
    df = make_df(spark, "n int, note string", [(1, "first")])
    report.publish(df, tmp_path)
    with pytest.raises(Exception, match="stopped halfway"):
        report.publish(with_failing_column(df), tmp_path)
    assert values(read_report(spark, f"{tmp_path}/notes")["Notes"]) == [(1, "first")]
    assert report.publish(df.limit(0), tmp_path).isEmpty()
    assert read_csv_files(tmp_path / "notes") == [[["N", "Note"]]]


@pytest.fixture
def snapshot(spark, tmp_path):
    return SnapshotTable(
        spark, f"{tmp_path}/snapshot", SNAPSHOT_SCHEMA, ["key", "date_report"]
    )


def test_snapshot_deduplicates_by_key_and_never_updates_rows(spark, snapshot):
    assert snapshot.read().isEmpty() and snapshot.read().schema == SNAPSHOT_SCHEMA
    df = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [(1, "b", FRIDAY), (1, "c", FRIDAY), (None, "x", FRIDAY)],
    )
    assert snapshot.append(df.limit(0)) == (0, 0)
    assert snapshot.append(df, Period.of_day(FRIDAY)) == (2, 1)
    assert snapshot.append(df, Period.of_day(FRIDAY)) == (0, 3)
    late_df = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [(1, "a", FRIDAY), (2, "late", FRIDAY), (1, "a", SATURDAY)],
    )
    assert values(snapshot.append_by_day(late_df)) == [
        ("2024-01-19", 1, 1),
        ("2024-01-20", 1, 0),
    ]
    assert values(snapshot.read(Period.of_day(FRIDAY)), "key", "note") == [
        (1, "b"),
        (2, "late"),
        (None, "x"),
    ]


def test_key_without_date_is_deduplicated_across_all_days(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SNAPSHOT_SCHEMA, ["key"])
    table.append(
        make_df(spark, SNAPSHOT_SCHEMA, [(key, "a", FRIDAY) for key in (1, 9, None)]),
        Period.of_day(FRIDAY),
    )
    next_day_df = make_df(
        spark, SNAPSHOT_SCHEMA, [(key, "b", SATURDAY) for key in (1, 2, None)]
    )
    assert table.append(next_day_df, Period.of_day(SATURDAY)) == (1, 2)


def test_uncommitted_load_is_invisible_and_retry_adds_no_duplicates(spark, snapshot):
    df = make_df(spark, SNAPSHOT_SCHEMA, [(1, "a", FRIDAY), (2, "b", FRIDAY)])
    snapshot.append(df.where("key = 1"))
    uncommitted_load = snapshot.stage(df)
    assert values(snapshot.rows_of([uncommitted_load.part]), "key") == [2]
    assert values(snapshot.read(), "key") == [1]
    assert snapshot.append(df) == (1, 1)
    assert values(snapshot.read(), "key") == [1, 2]


def test_upsert_table_applies_each_batch_once_across_compactions(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), record(key=ID, note=TEXT), ["key"], fold_every=2
        )

    def make_batch(*rows):
        return make_df(spark, "key long, note string, removed boolean", rows)

    open_table().upsert(
        make_batch((1, "a", False), (2, "b", False), (None, "c", False)), 0
    )
    open_table().upsert(make_batch((1, None, False), (2, None, True)), 1)
    open_table().upsert(make_batch((1, "replayed", False)), 1)
    with pytest.raises(Exception, match="stopped halfway"):
        open_table().upsert(with_failing_column(make_batch((1, "", False))), 2)
    assert values(open_table().read()) == [(1, None), (None, "c")]
    open_table().upsert(make_batch((None, "d", False)), 2)
    open_table().upsert(make_batch((3, "e", False)), 3)
    assert values(open_table().read()) == [(1, None), (3, "e"), (None, "d")]
    assert (
        len({path.rsplit("/", 2)[1] for path in open_table().read().inputFiles()}) == 1
    )
    open_table().upsert(make_batch((3, None, True)), 4)
    open_table().upsert(make_batch((2, "back", False)), 5)
    assert values(open_table().read()) == [(1, None), (2, "back"), (None, "d")]


def test_append_only_table_skips_replayed_batch(spark, tmp_path):
    for batch_id in (0, 1, 1):
        BatchLog(spark, str(tmp_path), record(id=ID), fold_every=2).append(
            spark.range(2), batch_id
        )
    assert values(BatchLog(spark, str(tmp_path), record(id=ID)).read(), "id") == [
        0,
        0,
        1,
        1,
    ]


def test_table_set_commits_atomically_and_compacts_only_small_appends(spark, tmp_path):
    def open_tables():
        return TableSet(
            spark,
            str(tmp_path),
            dict.fromkeys("ab", TableSpec(record(id=ID))),
            fold_every=3,
        )

    def append_range(start, end):
        tables = open_tables()
        appended_dfs = [
            tables.append(name, spark.range(start, end, 1, 1)) for name in "ab"
        ]
        assert (
            open_tables().notes.get("rows", 0)
            == open_tables().read("a").count()
            == start
        )
        tables.commit(rows=end)
        return appended_dfs[0].inputFiles()

    initial_files = append_range(0, 10_000)
    for start in range(10_000, 10_004):
        append_range(start, start + 1)
    files = open_tables().read("a").inputFiles()
    assert (
        len(files) == 3
        and initial_files[0] in files
        and values(open_tables().read("b"), "id") == list(range(10_004))
    )


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cleanup_removes_only_replaced_or_scratch_scoped_materializations(
    spark, tmp_path
):
    def is_stored(df):
        return Location(spark, df.inputFiles()[0]).exists()

    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    outer_df = materialize(spark.range(3))
    with scratch():
        first_df = replace_materialized(source_df, source_df)
        second_df = replace_materialized(first_df, first_df)
        assert not is_stored(first_df) and second_df.count() == 3
    assert is_stored(source_df) and is_stored(outer_df) and not is_stored(second_df)


def test_shared_dir_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
