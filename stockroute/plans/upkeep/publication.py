"""Simulate failed and overlapping snapshot loads to verify atomic, exactly-once publishing on real storage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, size

from stockroute.arguments import Names
from stockroute.concurrency import map_concurrently
from stockroute.defaults import PEAK_THURSDAY, REPORT_DATE, SEASON_END, SEASON_START
from stockroute.functions.amounts import total
from stockroute.functions.workdays import DateLike, Period, parse_date
from stockroute.operators.frames import union_by_name
from stockroute.plans.sales.order_lines import CONFIRMED_ORDER_LINES
from stockroute.plans.snapshot import Snapshot
from stockroute.plans.upkeep.backfill import SNAPSHOTS, validate_snapshot_names
from stockroute.sinks.snapshot_parts import REPORT_DATE_COL
from stockroute.sources.erp import Erp, Source
from stockroute.storage import resolve_output_root, materialize, scratch

# Start and end dates of two backfills that overlap by two weeks, and of the daily loads that follow them.
OVERLAPPING_LOADS = {
    "A": (SEASON_START, "2024-01-01"),
    "B": ("2023-12-18", REPORT_DATE),
    "C": (REPORT_DATE, SEASON_END),
}


def _with_pinned_candidates(snapshot: Snapshot, erp: Erp, *periods: Period) -> Snapshot:
    """Return a copy of the snapshot with materialized candidates, so loads of ``periods`` share one source scan.

    This is safe because a day's candidate rows do not depend on the period they are computed for.
    """
    full_period = Period(
        min(period.start for period in periods), max(period.end for period in periods)
    )
    candidates = materialize(snapshot.candidates(erp, full_period))
    return replace(
        snapshot,
        candidates=lambda _, period: candidates.where(period.has_date(REPORT_DATE_COL)),
    )


def atomic_snapshot_publish(
    spark: SparkSession,
    source: Source,
    start: DateLike = SEASON_START,
    end: DateLike = SEASON_END,
    as_of: DateLike = PEAK_THURSDAY,
    output: str | None = None,
    snapshots: Names = tuple(SNAPSHOTS),
) -> DataFrame:
    """Run two loads per snapshot, interrupt and retry the second, and report what readers see at each stage.

    The first load runs through ``as_of`` (stage ``before``). The second starts on that date. Its rows are staged but
    not published (``stopped``), and it is then rerun to completion (``after``).
    """
    names = validate_snapshot_names(snapshots)
    as_of_date = parse_date(as_of)
    first_period = Period.between(start, as_of_date + timedelta(days=1))
    second_period = Period.between(as_of_date, end)
    erp = Erp.open(spark, source)
    output_root = resolve_output_root(spark, output)

    def simulate_interrupted_load(name: str) -> DataFrame:
        snapshot, measure_col = SNAPSHOTS[name]

        def summarize_visible_rows(stage: str) -> DataFrame:
            visible_df = snapshot.table(spark, output_root).read()
            return visible_df.agg(
                lit(name).alias("snapshot"),
                lit(stage).alias("stage"),
                count("*").alias("visible_rows"),
                size(collect_set(REPORT_DATE_COL)).cast("long").alias("visible_days"),
                total(col(measure_col).cast("decimal(28,3)"))
                .cast("double")
                .alias("measure_total"),
            )

        with scratch():
            # Confirmed lines are as numerous as their source rows and wider, so materializing costs more than a rescan.
            if snapshot is not CONFIRMED_ORDER_LINES:
                snapshot = _with_pinned_candidates(
                    snapshot, erp, first_period, second_period
                )
            snapshot.load(erp, first_period, snapshot.table(spark, output_root))
            before_df = summarize_visible_rows("before")
            candidates = materialize(snapshot.candidates(erp, second_period))
            snapshot.table(spark, output_root).stage(candidates, second_period)
            stopped_df = summarize_visible_rows("stopped")
            snapshot.table(spark, output_root).append(candidates, second_period)
        return union_by_name([before_df, stopped_df, summarize_visible_rows("after")])

    return union_by_name(map_concurrently(spark, simulate_interrupted_load, names))


def overlapping_snapshot_loads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loads: Mapping[str, Sequence[DateLike]] = OVERLAPPING_LOADS,
) -> DataFrame:
    """Run concurrent loads into the confirmed order lines snapshot and return key counts per load and day.

    The writers share only storage. All stage their rows before any commits, and they commit in the order given.
    Each key that a load ``offered`` is either ``inserted`` or, if another load stored it first, one of the ``duplicates``.
    """
    snapshot = CONFIRMED_ORDER_LINES
    periods = {name: Period.between(*bounds) for name, bounds in loads.items()}
    erp = Erp.open(spark, source)
    output_root = resolve_output_root(spark, output)

    def stage_load(period: Period) -> tuple:
        writer = snapshot.table(spark, output_root)
        draft = writer.draft(snapshot.candidates(erp, period), period)
        offered_keys = materialize(
            draft.rows.select(*snapshot.key, REPORT_DATE_COL)
            .distinct()
            .groupBy(REPORT_DATE_COL)
            .count()
        )
        return writer, writer.stage_draft(draft, period), offered_keys

    load_dfs = []
    for name, (writer, staged, offered_keys) in zip(
        periods, map_concurrently(spark, stage_load, periods.values())
    ):
        stored_df = writer.rows_of([writer.publish(staged).part]).select(
            REPORT_DATE_COL, lit(True).alias("stored")
        )
        load_dfs.append(
            union_by_name([offered_keys, stored_df]).withColumn("load_name", lit(name))
        )

    offered_keys, inserted_keys = total("count"), count("stored")
    load_stats = (
        union_by_name(load_dfs)
        .groupBy("load_name", REPORT_DATE_COL)
        .agg(
            offered_keys.alias("offered"),
            inserted_keys.alias("inserted"),
            (offered_keys - inserted_keys).alias("duplicates"),
        )
    )
    visible_stats = (
        snapshot.table(spark, output_root)
        .read()
        .groupBy(REPORT_DATE_COL)
        .agg(
            count("*").alias("visible_rows"),
            total(col("qty_ordered").cast("decimal(28,3)"))
            .cast("double")
            .alias("qty_ordered"),
        )
    )
    return (
        load_stats.join(visible_stats, REPORT_DATE_COL, "left")
        .fillna(0)
        .select(*load_stats.columns, *visible_stats.columns[1:])
    )
