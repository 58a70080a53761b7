"""Check that concurrent writers to the same output never lose committed data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from stockroute.sinks.batch_tables import (
    TOMBSTONE_COL,
    WRITE_BATCH_COL,
    BatchLog,
    KeyedTable,
)
from stockroute.sinks.commits import ConcurrentWriteError
from stockroute.sinks.table_sets import TableSpec, TableSet
from stockroute.sinks.versions import Versions, read_table
from stockroute.sources.schemas import ID, TEXT, record
from tests.support import make_df, values

NOTES_SCHEMA = record(key=ID, note=TEXT)


def notes(spark, note, *keys):
    return make_df(spark, NOTES_SCHEMA, [(key, note) for key in keys])


def test_concurrent_writers_get_unique_versions(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        versions = list(
            pool.map(lambda _: Versions(spark, str(tmp_path)).begin(), range(24))
        )
    assert sorted(version.number for version in versions) == list(range(1, 25))


def test_slow_writer_does_not_overwrite_a_newer_version(spark, tmp_path):
    writers = {
        name: Versions(spark, str(tmp_path)) for name in ("slow", "quick", "stopped")
    }
    versions = {name: writer.begin() for name, writer in writers.items()}
    for name in ("quick", "slow"):
        notes(spark, name, 1).write.parquet(versions[name].path)
        writers[name].finish(versions[name])
        assert values(read_table(spark, str(tmp_path))) == [(1, "quick")]


def test_conflicting_append_fails_and_can_be_retried(spark, tmp_path):
    first, second = (BatchLog(spark, str(tmp_path), NOTES_SCHEMA) for _ in range(2))
    first.append(notes(spark, "first", 1))
    with pytest.raises(ConcurrentWriteError):
        second.append(notes(spark, "second", 2))
    reopened = BatchLog(spark, str(tmp_path), NOTES_SCHEMA)
    assert (
        values(reopened.read(), "key") == [1] and len(list(tmp_path.glob("[!_]*"))) == 1
    )
    reopened.append(notes(spark, "second", 2))
    assert values(BatchLog(spark, str(tmp_path), NOTES_SCHEMA).read(), "key") == [1, 2]


def test_table_set_commit_conflict_rolls_back_only_uncommitted_files(spark, tmp_path):
    first, second = (
        TableSet(spark, str(tmp_path), {"notes": TableSpec(NOTES_SCHEMA)})
        for _ in range(2)
    )
    first.append("notes", notes(spark, "first", 1))
    second.append("notes", notes(spark, "second", 2))
    first.commit()
    for stale_writer in (second, first):
        with pytest.raises(ConcurrentWriteError):
            stale_writer.commit()
    assert values(spark.read.parquet(f"{tmp_path}/notes/*")) == [(1, "first")]


def test_stale_generation_cannot_overwrite_rebuilt_table(spark, tmp_path):
    def open_table(generation=0):
        return KeyedTable(
            spark, str(tmp_path), NOTES_SCHEMA, ["key"], generation=generation
        )

    stale_writer = open_table()
    stale_writer.upsert(notes(spark, "old", 1, 2), 0)
    open_table(generation=1).upsert(notes(spark, "rebuilt", 1), 0)
    with pytest.raises(ConcurrentWriteError):
        stale_writer.upsert(notes(spark, "old", 3), 1)
    assert values(open_table().read()) == [(1, "rebuilt")]


def test_batch_stays_committed_when_its_compaction_conflicts_with_another_writer(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"], fold_every=2)

    class CompactionConflictTable(KeyedTable):
        def _folded(self, parts):
            open_table().upsert(notes(spark, "third", 2, 3))
            return super()._folded(parts)

    open_table().upsert(notes(spark, "first", 0, 1))
    CompactionConflictTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["key"], fold_every=2
    ).upsert(notes(spark, "second", 1, 2))
    assert values(open_table().read()) == [
        (0, "first"),
        (1, "second"),
        (2, "third"),
        (3, "third"),
    ]


def test_upsert_table_resumes_from_legacy_versioned_layout(spark, tmp_path):
    legacy_output = Versions(spark, str(tmp_path))
    for _ in range(3):
        with legacy_output.write() as version:
            metadata_cols = {
                TOMBSTONE_COL: lit(False),
                WRITE_BATCH_COL: lit(version.number),
            }
            notes(spark, "old", 1, 2).withColumns(metadata_cols).write.parquet(
                version.path
            )
            version.notes.update(parts={version.name: 1}, batch_id=7)
    for batch_id, key in ((7, 1), (8, 2)):
        KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"]).upsert(
            notes(spark, "new", key), batch_id
        )
    assert values(KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"]).read()) == [
        (1, "old"),
        (2, "new"),
    ]
