"""Reading a source table as a stream, and running a query over it."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stockroute.operators.frames import empty
from stockroute.session import SHUFFLE_PARTITIONS_KEY, get_fixed_partition_count
from stockroute.sinks.batch_tables import BatchLog, KeyedTable
from stockroute.sinks.commits import CommitLog
from stockroute.sources.erp import Erp, resolve_extract_path, table_path
from stockroute.sources.footers import (
    MISSING,
    raise_on_mismatches,
    find_schema_mismatches,
)
from stockroute.sources.schemas import TABLES
from stockroute.storage import Location, resolve_output_root, scratch
from stockroute.streaming.feeds import CATCH_UP_BATCHES, Feed, SourceEdited

log = logging.getLogger(__name__)

MAX_FILES_PER_BATCH = 2_000
REFRESH_SECONDS = 30

# Spark would pass over any file that is stamped a week before the newest one, as a moved or restored file may be.
FILE_OPTIONS = {"maxFileAge": "3650000d", "recursiveFileLookup": "true"}

_START_LOCK = threading.Lock()


def follows_edits(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a streaming job start its next generation whenever a row that it has taken in is edited or removed."""

    @wraps(job)
    def run(*arguments, **options) -> DataFrame:
        while True:
            try:
                return job(*arguments, **options)
            except SourceEdited as edit:
                log.warning(
                    "%s: %s, so its tables are being rebuilt", job.__name__, edit
                )

    return run


class StreamJob:
    """One streaming job, with its tables and its checkpoint in the folder ``<output>/<name>``.

    A latest value or a burst cannot give a row back. So after an edit in the source, a new ``generation`` of the job
    starts from a checkpoint of its own and takes in all rows again. Its first batch then replaces the job's tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        name: str,
        output: str | None,
        every: str | None,
    ):
        self.spark = spark
        self.source = source
        self.every = every
        self.root = resolve_output_root(spark, output)
        self.folder = f"{self.root}/{name}"
        self._restarts = CommitLog(spark, self.folder)
        self.generation = self._restarts.newest().number
        self._progress = (
            f"{self.folder}/generation-{self.generation}"
            if self.generation
            else self.folder
        )
        self._feeds: list[Feed] = []
        self._checked_files: dict[str, set[str]] = {}

    def keyed_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key, generation=self.generation
        )

    def batch_log(self, name: str, schema: StructType) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/{name}", schema, generation=self.generation
        )

    def feed(
        self,
        table: str,
        *columns: str,
        ready: Column | None = None,
        append_only: bool = False,
    ) -> DataFrame:
        """The ``ready`` rows of a source table as a stream, with just ``columns`` if any are named.

        A folder is followed in place, and files that are added to it are picked up. A table that is replaced instead,
        being one file or part of a versioned extract, is followed through a ``Feed``. So is one that has a column in
        the names of its folders, which a stream over nested folders would read as nulls.
        """

        def wanted(rows: DataFrame) -> DataFrame:
            return rows.where(lit(True) if ready is None else ready).select(
                *columns or "*"
            )

        extract = resolve_extract_path(self.spark, self.source)
        erp = Erp.from_parquet(self.spark, extract)
        stored = Location(self.spark, table_path(extract, table))
        in_place = (
            extract == str(self.source)
            and stored.is_folder()
            and not stored.entry_count("*=*")
        )
        rows = erp.table(table)
        backlog = stored.entry_count() if stored.is_folder() else 0
        share = (
            MAX_FILES_PER_BATCH
            if self.every or self.generation
            else max(backlog // CATCH_UP_BATCHES, 1)
        )
        reader = self.spark.readStream.options(
            **FILE_OPTIONS, maxFilesPerTrigger=min(share, MAX_FILES_PER_BATCH)
        )
        if in_place:
            self._checked_files[table] = set()
            return wanted(reader.schema(rows.schema).parquet(stored.path))
        feed = Feed(
            self.spark,
            self.source,
            table,
            f"{self._progress}/feeds/{table}",
            wanted,
            append_only,
        )
        self._feeds.append(feed)
        self._refresh(feed)
        return reader.schema(wanted(rows).schema).parquet(feed.path)

    def run(
        self, stream: DataFrame, on_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Hand each batch of new or changed rows, and its id, to ``on_batch`` until the stream ends or is stopped.

        After a stop the last batch may be handed over again, with the same id.
        """

        def handle(batch: DataFrame, batch_id: int) -> None:
            self._check_new_files()
            # This moves the batch to the caller's session. The stream's own may run without adaptive execution, and so
            # could not split a hot join key.
            with scratch():
                on_batch(empty(self.spark, batch.schema).union(batch), batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = self._start(
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._progress}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(handle)
        )
        try:
            while not query.awaitTermination(REFRESH_SECONDS):
                for feed in self._feeds:
                    self._refresh(feed)
        finally:
            query.stop()

    def _check_new_files(self) -> None:
        """Stop before a batch is stored if a file that has arrived lacks a column, which would be read as nulls."""
        for table, checked in self._checked_files.items():
            reader = self.spark.read.schema(TABLES[table])
            new = (
                set(
                    reader.parquet(
                        table_path(self.source, table), recursiveFileLookup=True
                    ).inputFiles()
                )
                - checked
            )
            faults = find_schema_mismatches(self.spark, sorted(new), TABLES[table])
            raise_on_mismatches(
                table, [fault for fault in faults if fault.found == MISSING]
            )
            checked |= new

    def _refresh(self, feed: Feed) -> None:
        try:
            feed.refresh()
        except SourceEdited as edit:
            self._restarts.commit_after(self._restarts.newest(), {"reason": str(edit)})
            raise

    def _start(self, query: DataStreamWriter) -> StreamingQuery:
        """A query keeps a state store for each shuffle partition that the session has at the moment it starts."""
        with _START_LOCK:
            configured = self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
            self.spark.conf.set(
                SHUFFLE_PARTITIONS_KEY, get_fixed_partition_count(self.spark)
            )
            try:
                return query.start()
            finally:
                self.spark.conf.set(SHUFFLE_PARTITIONS_KEY, configured)
