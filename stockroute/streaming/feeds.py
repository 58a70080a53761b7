"""Convert full table snapshots into an append-only directory that can be read as a streaming source."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockroute.operators.changes import WEIGHT_COL, compute_deltas
from stockroute.operators.details import IdFilter
from stockroute.operators.frames import row_hash
from stockroute.sinks.versions import Versions
from stockroute.sources.erp import Erp, resolve_extract_path, table_path
from stockroute.storage import Location, materialize, scratch

# A file backlog is processed in about this many micro-batches, so an interruption loses only part of the work.
CATCH_UP_BATCHES = 3


class SourceEdited(Exception):
    """Raised when a row that a stream has already ingested is updated or deleted in the source table."""


@dataclass(frozen=True)
class Feed:
    """Ingests the rows and columns selected by ``wanted`` exactly once, from a single-file table or versioned extract.

    If an ingested row is later updated in those columns or deleted, ``SourceEdited`` is raised. With
    ``append_only``, an updated row is appended as a new row instead, and deletes are ignored.
    """

    spark: SparkSession
    source: str
    table: str
    path: str
    wanted: Callable[[DataFrame], DataFrame]
    append_only: bool = False

    def refresh(self) -> None:
        """Append the table's new rows to the feed. Does nothing if the source file or version is unchanged."""
        extract_path = resolve_extract_path(self.spark, self.source)
        table_location = Location(self.spark, table_path(extract_path, self.table))
        feed_output = Versions(self.spark, self.path)
        fingerprint = [table_location.path, *table_location.stamp()]
        if (
            latest_version := next(feed_output.finished(), None)
        ) and latest_version.notes.get("origin") == fingerprint:
            return
        with scratch(), feed_output.write() as version:
            df = self.wanted(
                Erp.from_parquet(self.spark, extract_path).table(self.table)
            )
            if version.number > 1:
                df = materialize(self._not_fed_yet(df))
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / CATCH_UP_BATCHES)
            ).parquet(version.path)
            version.notes["origin"] = fingerprint

    def _not_fed_yet(self, source_df: DataFrame) -> DataFrame:
        """Return rows not yet ingested. Diffs row hashes first, then compares full rows only for the changed hashes."""
        # Include files from interrupted writes, since the stream will read them too.
        ingested_df = self.spark.read.schema(source_df.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        ingested_df, source_df = (
            df.withColumn("hash", row_hash(df.columns))
            for df in (ingested_df, source_df)
        )
        deltas_df = materialize(
            compute_deltas(
                ingested_df.select("hash", lit(1).alias(WEIGHT_COL)),
                source_df.select("hash"),
            )
        )
        if not self.append_only and (
            modified_count := deltas_df.where(col(WEIGHT_COL) < 0).count()
        ):
            raise SourceEdited(
                f"{modified_count} rows of {self.table} were edited or removed after they had been taken in"
            )
        insert_filter = IdFilter.of(deltas_df.where(col(WEIGHT_COL) > 0), "hash")
        return (
            insert_filter.narrow(source_df, "hash")
            .exceptAll(insert_filter.narrow(ingested_df, "hash"))
            .drop("hash")
        )
