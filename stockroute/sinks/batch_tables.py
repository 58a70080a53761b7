"""Parquet tables that are updated incrementally, one batch at a time.

Each batch writes only its own rows to a new directory, so write cost scales with the batch rather than the table.
Writes are atomic and idempotent: a batch replayed by a restarted stream is not written twice.

A batch is usually derived from the table state its writer last read. If another writer has committed since then,
the write fails with ``ConcurrentWriteError``.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockroute.operators.details import prefilter_details
from stockroute.operators.frames import conform_to_schema, empty
from stockroute.operators.groups import get_latest_per_key
from stockroute.sinks.commits import CommitLog, ConcurrentWriteError
from stockroute.sinks.versions import Versions
from stockroute.sources.schemas import FLAG, INTEGER, record
from stockroute.storage import discard, allocate_unique_dir

TOMBSTONE_COL = "removed"
WRITE_BATCH_COL = "written_in"
COMPACTION_THRESHOLD = 16


class _PartManifest:
    """Tracks the parts (directories) that make up a table. The latest commit records the batch count of each part.

    When the last ``fold_every`` parts have the same batch count, they are compacted into one. This keeps reads fast
    and write amplification low, even for a long-running stream.

    A writer with a higher ``generation`` than the stored one sees an empty table. The reset becomes visible to others
    when its first batch commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fold_every: int = COMPACTION_THRESHOLD,
        generation: int = 0,
    ):
        self.spark = spark
        self.schema = self._stored_schema = schema
        self._fold_every = fold_every
        self._path = path
        self._log = CommitLog(spark, path)
        self._base = self._log.newest()
        stored_state = self._base.state or _build_state_from_versions(
            Versions(spark, path)
        )
        self._written_in = stored_state.get(WRITE_BATCH_COL, 0)
        state = stored_state if stored_state.get("generation", 0) >= generation else {}
        self._parts = state.get("parts", {})
        self._batch_id = state.get("batch_id", -1)
        self._generation = state.get("generation", generation)

    def _add(self, df: DataFrame, batch_id: int | None) -> None:
        if batch_id is not None and batch_id <= self._batch_id:
            # Streaming state is only checkpointed when the batch is evaluated, so a replayed batch must still run.
            df.write.format("noop").mode("append").save()
            return
        self._commit(df, self._batch_id if batch_id is None else batch_id)
        # The batch is already committed, so on a conflict compaction can be left to the other writer.
        with suppress(ConcurrentWriteError):
            while parts_to_compact := self._due_for_folding():
                self._commit(
                    self._folded(parts_to_compact),
                    self._batch_id,
                    replaces=parts_to_compact,
                )

    def _due_for_folding(self) -> list[str]:
        tail = list(self._parts)[-self._fold_every :]
        return (
            tail
            if len(tail) == self._fold_every
            and self._parts[tail[0]] == self._parts[tail[-1]]
            else []
        )

    def _folded(self, parts: Sequence[str]) -> DataFrame:
        return self._scan(parts)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return empty(self.spark, self._stored_schema)
        paths = [f"{self._path}/{name}" for name in parts]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _commit(
        self, df: DataFrame, batch_id: int, replaces: Sequence[str] = ()
    ) -> None:
        parts = dict(self._parts)
        write_seq = self._written_in + 1
        part_dir = allocate_unique_dir(self._path, f"v{write_seq:08d}")
        df.withColumn(WRITE_BATCH_COL, lit(write_seq)).write.parquet(part_dir)
        parts[part_dir.rpartition("/")[2]] = sum(map(parts.pop, replaces)) or 1
        state = {
            "parts": parts,
            "batch_id": batch_id,
            "generation": self._generation,
            WRITE_BATCH_COL: write_seq,
        }
        try:
            self._base = self._log.commit_after(self._base, state)
        except ConcurrentWriteError:
            discard(self.spark, part_dir)
            raise
        self._parts, self._batch_id, self._written_in = parts, batch_id, write_seq


def _build_state_from_versions(versions: Versions) -> dict:
    """A table without commits may still consist of numbered versions, of which the newest lists the others."""
    latest = next(versions.finished(), None)
    return latest.notes | {WRITE_BATCH_COL: latest.number} if latest else {}


class BatchLog(_PartManifest):
    """A table that only supports appending batches of rows."""

    def read(self) -> DataFrame:
        return self._scan(list(self._parts))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._add(conform_to_schema(df, self.schema), batch_id)


class KeyedTable(_PartManifest):
    """A table with one row per key, where the row from the latest batch replaces earlier ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        **options: int,
    ):
        super().__init__(spark, path, schema, **options)
        self.key = list(key)
        self._stored_schema = StructType(
            [*schema, *record(**{TOMBSTONE_COL: FLAG, WRITE_BATCH_COL: INTEGER})]
        )

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Rows whose first key column has no match in ``touched_by`` may be pruned."""
        history_df = self._scan(list(self._parts))
        if touched_by is not None:
            history_df = prefilter_details(history_df, touched_by, self.key[0])
        if len(self._parts) > 1:
            history_df = get_latest_per_key(history_df, self.key, WRITE_BATCH_COL)
        return history_df.where(~col(TOMBSTONE_COL)).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows where ``removed`` is true delete their key."""
        tombstone_col = (
            TOMBSTONE_COL
            if TOMBSTONE_COL in df.columns
            else lit(False).alias(TOMBSTONE_COL)
        )
        self._add(conform_to_schema(df, self.schema, tombstone_col), batch_id)

    def _folded(self, parts: Sequence[str]) -> DataFrame:
        latest_df = get_latest_per_key(self._scan(parts), self.key, WRITE_BATCH_COL)
        # Tombstones must be retained as long as an older part may still contain the key.
        return (
            latest_df.where(~col(TOMBSTONE_COL))
            if len(parts) == len(self._parts)
            else latest_df
        )
