"""Shared load and backfill logic for daily snapshot tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockroute.functions.workdays import DateLike, Period
from stockroute.sinks.snapshots import LoadCounts, SnapshotTable
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root


@dataclass(frozen=True)
class Snapshot:
    """Definition of a snapshot table: its schema, key and the query that produces candidate rows to insert.

    ``candidates`` covers a whole period in one query plan, so a backfill reads the source once regardless of its length.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    candidates: Callable[[Erp, Period], DataFrame]

    def table(self, spark: SparkSession, output: str | None) -> SnapshotTable:
        return SnapshotTable(
            spark,
            f"{resolve_output_root(spark, output)}/{self.name}",
            self.schema,
            self.key,
        )

    def load(self, erp: Erp, period: Period, table: SnapshotTable) -> LoadCounts:
        return (
            table.append(self.candidates(erp, period), period)
            if period.days
            else LoadCounts(0, 0)
        )

    def load_day(
        self,
        spark: SparkSession,
        source: Source,
        as_of: DateLike,
        output: str | None,
        recheck: bool,
    ) -> DataFrame:
        """Load one day and return the full snapshot table.

        With ``recheck``, the day is loaded a second time to pick up rows that reached the source during the first
        load. If the second load inserts nothing, the day is complete.
        """
        period = Period.of_day(as_of)
        table = self.table(spark, output)
        for _ in range(2 if recheck else 1):
            self.load(Erp.open(spark, source), period, table)
        return table.read()

    def backfill(
        self, spark: SparkSession, source: Source, period: Period, output: str | None
    ) -> DataFrame:
        """Load every day of ``period`` and return the rows stored for those days."""
        table = self.table(spark, output)
        self.load(Erp.open(spark, source), period, table)
        return table.read(period)
