"""Atomic commits across multiple Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockroute.operators.frames import conform_to_schema, empty, estimate_input_bytes
from stockroute.sinks.batch_tables import COMPACTION_THRESHOLD
from stockroute.sinks.commits import CommitLog, ConcurrentWriteError
from stockroute.storage import discard, allocate_unique_dir


class TableSpec(NamedTuple):
    """A table's schema, its sort ``order`` for data skipping, and the ``fold`` that reduces its rows on compaction."""

    schema: StructType
    order: tuple[str, ...] = ()
    fold: Callable[[DataFrame], DataFrame] = lambda df: df


class TableSet:
    """A transaction over several tables. Reads see the state at construction time plus this instance's own writes.

    Changes become visible to others atomically on ``commit``. Create a new instance after a commit or a failure.
    Different tables can be modified from different threads.

    Each append writes a new directory. Once ``fold_every`` recent directories accumulate, they are compacted to keep
    reads fast. A large directory is included only when the newer ones add up to its size, so old data is rarely
    rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, TableSpec],
        fold_every: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self._tables = tables
        self._fold_every = fold_every
        self._log = CommitLog(spark, path)
        self._base = self._log.newest()
        self.notes = self._base.state.get("notes", {})
        # Table name -> {directory name: size in bytes}, oldest directory first.
        self._folders = {
            name: dict(self._base.state.get("folders", {}).get(name, {}))
            for name in tables
        }
        self._unpublished: list[str] = []

    def read(self, table_name: str) -> DataFrame:
        return self._scan(table_name, list(self._folders[table_name]))

    def append(self, table_name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the appended rows, read back from storage."""
        appended_df = self._write(table_name, df)
        folder_sizes = self._folders[table_name]
        if (
            len(folders_to_compact := _select_folders_to_compact(folder_sizes))
            >= self._fold_every
        ):
            self._write(
                table_name,
                self._tables[table_name]
                .fold(self._scan(table_name, folders_to_compact))
                .hint("rebalance"),
            )
            for folder in folders_to_compact:
                del folder_sizes[folder]
        return appended_df

    def clear(self, table_name: str) -> None:
        """Logically truncate a table. Its files are retained for readers of earlier commits."""
        self._folders[table_name] = {}

    def commit(self, **metadata) -> None:
        """Commit all changes, or raise ``ConcurrentWriteError`` if another writer committed since the transaction began."""
        staged_paths, self._unpublished = self._unpublished, []
        try:
            self._log.commit_after(
                self._base, {"folders": self._folders, "notes": metadata}
            )
        except ConcurrentWriteError:
            for path in staged_paths:
                discard(self.spark, path)
            raise

    def _write(self, table_name: str, df: DataFrame) -> DataFrame:
        spec = self._tables[table_name]
        path = allocate_unique_dir(f"{self.path}/{table_name}", "part")
        self._unpublished.append(path)
        df = conform_to_schema(df, spec.schema)
        (df.orderBy(*spec.order) if spec.order else df).write.parquet(path)
        folder = path.rpartition("/")[2]
        written_df = self._scan(table_name, [folder])
        self._folders[table_name][folder] = estimate_input_bytes(written_df)
        return written_df

    def _scan(self, table_name: str, folders: list[str]) -> DataFrame:
        schema = self._tables[table_name].schema
        paths = [f"{self.path}/{table_name}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty(self.spark, schema)
        )


def _select_folders_to_compact(folder_sizes: dict[str, int]) -> list[str]:
    """Return the oldest directory that is no larger than all newer ones combined, followed by those newer ones."""
    folders = list(folder_sizes)
    remaining_bytes = sum(folder_sizes.values())
    for index, folder in enumerate(folders):
        remaining_bytes -= folder_sizes[folder]
        if folder_sizes[folder] <= remaining_bytes:
            return folders[index:]
    return []
