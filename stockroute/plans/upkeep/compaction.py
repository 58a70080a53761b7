"""Compact the small files left by incremental loads so that snapshot tables stay cheap to read."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit, pmod

from stockroute.arguments import Names
from stockroute.concurrency import map_concurrently
from stockroute.defaults import PEAK_THURSDAY, SEASON_END, SEASON_START
from stockroute.functions.amounts import total
from stockroute.functions.workdays import DateLike, Period, parse_date
from stockroute.operators.frames import union_by_name
from stockroute.plans.sales.order_lines import CONFIRMED_ORDER_LINES
from stockroute.plans.upkeep.backfill import SNAPSHOTS, validate_snapshot_names
from stockroute.sinks.snapshot_parts import REPORT_DATE_COL, row_count
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root, materialize, scratch

RETENTION_HOURS = 7 * 24


def compact_snapshots(
    spark: SparkSession,
    output: str,
    snapshots: Names = tuple(SNAPSHOTS),
    retention_hours: float = RETENTION_HOURS,
) -> DataFrame:
    """Compact each snapshot's fragmented date partitions into fewer files. Safe with concurrent loads and readers.

    ``expired`` lists the directories that were replaced more than ``retention_hours`` ago and that no new reader needs.
    Directories from earlier runs are not deleted here; cleanup is left to the storage owner.
    """
    names = validate_snapshot_names(snapshots)
    retention = timedelta(hours=retention_hours)

    def compact_snapshot(name: str) -> tuple:
        table = SNAPSHOTS[name][0].table(spark, output)
        compaction = table.compact()
        file_counts = [sum(part.files for part in parts) for parts in compaction]
        return name, row_count(compaction.old), *file_counts, table.expire(retention)

    schema = "snapshot string, rows_rewritten long, files_replaced long, files_written long, expired array<string>"
    return spark.createDataFrame(
        map_concurrently(spark, compact_snapshot, names), schema
    )


def snapshot_compaction(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    as_of: DateLike = PEAK_THURSDAY,
    output: str | None = None,
    loads: int = 6,
    retention_hours: float = RETENTION_HOURS,
) -> DataFrame:
    """Load, compact and extend the confirmed order lines snapshot, and return daily statistics for each stage.

    The dates through ``as_of`` are first written by ``loads`` concurrent writers, sharded by line id (stage
    ``loaded``). The snapshot is then ``compacted``, and ``extended`` by a single load that overlaps on ``as_of``.
    """
    snapshot = CONFIRMED_ORDER_LINES
    as_of_date = parse_date(as_of)
    first_period = Period.between(start, as_of_date + timedelta(days=1))
    second_period = Period.between(as_of_date, end)
    erp = Erp.open(spark, source)
    output_root = resolve_output_root(spark, output)

    def read_visible_rows(stage: str) -> DataFrame:
        visible_df = snapshot.table(spark, output_root).read()
        return visible_df.select(
            lit(stage).alias("stage"),
            REPORT_DATE_COL,
            "sol_value",
            input_file_name().alias("file"),
        )

    with scratch():
        candidates = materialize(
            snapshot.candidates(erp, Period(first_period.start, second_period.end))
        )

        def load_shard(shard_id: int) -> None:
            shard_df = candidates.where(
                first_period.has_date(REPORT_DATE_COL)
                & (pmod("sol_id", lit(loads)) == shard_id)
            )
            snapshot.table(spark, output_root).append(shard_df, first_period)

        map_concurrently(spark, load_shard, range(loads))
        stage_dfs = [read_visible_rows("loaded")]
        table = snapshot.table(spark, output_root)
        table.compact()
        stage_dfs.append(read_visible_rows("compacted"))
        table.append(
            candidates.where(second_period.has_date(REPORT_DATE_COL)), second_period
        )

    report = materialize(
        union_by_name([*stage_dfs, read_visible_rows("extended")])
        .groupBy("stage", REPORT_DATE_COL)
        .agg(
            count("*").alias("stored_rows"),
            total(col("sol_value").cast("decimal(33,5)"))
            .cast("double")
            .alias("sol_value"),
            count_distinct("file").alias("data_files"),
        )
    )
    table.expire(timedelta(hours=retention_hours))
    return report
