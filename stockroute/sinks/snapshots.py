"""Append-only snapshot tables in which each key is inserted once and never updated.

Each load writes its new rows, ordered by ``date_report``, to its own Parquet directory (a part). It is published by a
commit that lists every part with its days and id range. This makes loads atomic and lets readers and later loads prune
irrelevant parts.

Any number of loads and compactions can run concurrently. A load that finds newer commits checks its keys against only
the newly added parts, drops the conflicting keys and retries.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, size
from pyspark.sql.types import StructType

from stockroute.concurrency import map_concurrently
from stockroute.functions.amounts import total
from stockroute.functions.workdays import Period
from stockroute.operators.details import IdFilter
from stockroute.operators.frames import (
    conform_to_schema,
    empty,
    row_hash,
    union_by_name,
)
from stockroute.operators.groups import COPIES_COL, join_aggregates, deduplicate_by_key
from stockroute.sinks.commits import Commit, CommitLog
from stockroute.sinks.snapshot_parts import (
    REPORT_DATE_COL,
    Part,
    merge_part_stats,
    find_tiers_to_compact,
    day_label,
    find_fragmented_groups,
    part_stats_exprs,
    row_count,
    coalesce_consecutive_days,
)
from stockroute.sinks.versions import Versions
from stockroute.storage import (
    Location,
    discard,
    is_materialized,
    allocate_unique_dir,
    materialize,
    scratch,
)

log = logging.getLogger(__name__)

COMPACTION_THRESHOLD = 16
ROWS_PER_FILE = 2_000_000

# Up to this many candidates, shuffling full rows is faster than checking their keys first.
SMALL_LOAD_ROWS = 100_000
KEY_HASH_COL = "key_hash"


class LoadCounts(NamedTuple):
    """The number of candidate rows that a load inserted and the number it skipped as duplicate keys."""

    inserted: int
    duplicates: int


class CandidateBatch(NamedTuple):
    """A load's materialized or draft ``rows``, their statistics (``facts``) and the ``candidates`` count they represent."""

    rows: DataFrame
    facts: Part
    candidates: int


class StagedLoad(NamedTuple):
    """The ``part`` written by a load, its candidate row count, and the parts already checked for key conflicts."""

    part: Part
    candidates: int
    checked: frozenset[str]

    @property
    def counts(self) -> LoadCounts:
        return LoadCounts(self.part.rows, self.candidates - self.part.rows)


class Compaction(NamedTuple):
    """The input parts of a compaction and the new parts that contain the same rows."""

    old: list[Part]
    new: list[Part]


class SnapshotTable:
    """A snapshot table whose leading key column is an id.

    Loads insert only missing keys, so they are idempotent and an interrupted load can be rerun to completion. Once
    ``fold_every`` small parts accumulate at the same compaction level, the load that added the last one compacts them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = COMPACTION_THRESHOLD,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.fold_every = fold_every
        self.rows_per_file = rows_per_file
        self._log = CommitLog(spark, path)

    def parts(self) -> list[Part]:
        """Return the parts listed in the latest commit."""
        latest_commit = self._log.newest()
        if not latest_commit.number and any(Versions(self.spark, self.path).finished()):
            raise ValueError(
                f"{self.path} holds numbered versions, not commits; append their rows to a new snapshot"
            )
        return _deserialize_parts(latest_commit)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered to ``period``. A table that was never loaded reads as empty."""
        if period is None:
            return self.rows_of(self.parts())
        return self.rows_of(part for part in self.parts() if part.meets(period)).where(
            period.has_date(REPORT_DATE_COL)
        )

    def rows_of(self, parts: Iterable[Part]) -> DataFrame:
        paths = [self._folder(part) for part in parts if part.rows]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty(self.spark, self.schema)
        )

    def append(
        self, candidates_df: DataFrame, period: Period | None = None
    ) -> LoadCounts:
        """Insert and commit the smallest candidate row for each key that is not already in the table.

        Pass a ``period`` that covers all candidates to avoid scanning the keys of other days.
        """
        return self.publish(self.stage(candidates_df, period)).counts

    def append_by_day(
        self, candidates_df: DataFrame, period: Period | None = None
    ) -> DataFrame:
        """Like ``append``, but return ``inserted`` and ``duplicates`` counts for each ``date_report``.

        On a reload most keys already exist. The key and date columns are enough to count duplicates, so they are
        computed first, and the remaining columns are computed only for keys that may be new.
        """
        duplicate_dfs = []
        if parts := self.parts():
            key_batch = self._offer(
                candidates_df,
                StructType(
                    [self.schema[name] for name in sorted({*self.key, REPORT_DATE_COL})]
                ),
            )
            new_keys_df = join_aggregates(
                key_batch.rows,
                self._stored_keys(parts, key_batch, period),
                self.key,
                "left_anti",
            )
            new_key_filter = IdFilter.pinned(new_keys_df.select(row_hash(self.key)))
            duplicate_dfs.append(
                new_key_filter.divide(self._hashed(key_batch.rows), KEY_HASH_COL)[1]
            )
            candidates_df = new_key_filter.divide(
                self._hashed(_conform_with_copies(candidates_df, self.schema)),
                KEY_HASH_COL,
            )[0]
        batch = self._offer(candidates_df, self.schema)
        with scratch():
            load = self.publish(self._write_unstored(batch, period))
        inserted_count = count("stored")
        return (
            union_by_name(
                [
                    *duplicate_dfs,
                    batch.rows,
                    self.rows_of([load.part]).withColumn("stored", lit(True)),
                ]
            )
            .groupBy(REPORT_DATE_COL)
            .agg(
                inserted_count.alias("inserted"),
                (total(COPIES_COL) - inserted_count).alias("duplicates"),
            )
        )

    def stage(
        self, candidates_df: DataFrame, period: Period | None = None
    ) -> StagedLoad:
        """Write a load without committing it (the first phase of ``append``). It has no effect until published.

        Candidates are written directly to the load's directory, unless they are already materialized or their days
        have been loaded before.
        """
        if not is_materialized(candidates_df) and not (
            period and any(part.meets(period) for part in self.parts())
        ):
            return self.stage_draft(self.draft(candidates_df, period), period)
        with scratch():
            return self._write_unstored(self._offer(candidates_df, self.schema), period)

    def draft(
        self, candidates_df: DataFrame, period: Period | None = None
    ) -> CandidateBatch:
        """Write all candidates to a new uncommitted part without checking for duplicate keys."""
        part, candidate_count = self._write_counted(
            _conform_with_copies(candidates_df, self.schema),
            gather_days=not _is_single_day(period),
        )
        return CandidateBatch(self.rows_of([part]), part, candidate_count)

    def stage_draft(
        self, draft: CandidateBatch, period: Period | None = None
    ) -> StagedLoad:
        """Stage a draft as is if all its keys are new and unique. Otherwise, replace it with a deduplicated part."""
        parts, part = self.parts(), draft.facts
        with scratch():
            existing_keys_df = self._stored_keys(parts, draft, period)
            key_counts_df = (
                union_by_name([draft.rows.select(*self.key), existing_keys_df])
                .groupBy(*self.key)
                .count()
            )
            if part.rows and key_counts_df.where(col("count") > 1).count():
                # For a large draft, only the rows with conflicting keys are shuffled.
                gather_days = part.rows <= SMALL_LOAD_ROWS and not _is_single_day(
                    period
                )
                part = self._write(self._unstored(draft, existing_keys_df), gather_days)
                discard(self.spark, self._folder(draft.facts))
        return StagedLoad(
            part,
            draft.candidates,
            frozenset(checked_part.name for checked_part in parts),
        )

    def publish(self, load: StagedLoad) -> StagedLoad:
        """Commit a staged load (the second phase of ``append``) and return it, minus keys that others committed first.

        Publishing the returned load again, for example after a lost commit acknowledgement, is a no-op.
        """
        while load.part.rows:
            latest_commit = self._log.newest()
            parts = _deserialize_parts(latest_commit)
            compacted_since_check = any(
                part.times_folded and part.name not in load.checked for part in parts
            )
            if load.part in parts or (
                compacted_since_check and self._was_replaced(load.part, latest_commit)
            ):
                break
            load = self._without_taken_keys(load, parts)
            state = {
                "parts": _serialize_parts([*parts, load.part]),
                "last_fold": latest_commit.state.get("last_fold"),
            }
            if load.part.rows and self._log.try_after(latest_commit, state):
                while tiers := find_tiers_to_compact(
                    self.parts(), self.fold_every, self.rows_per_file
                ):
                    self.publish_fold(self._rewrite(tiers))
                break
        log.info("%s: %d rows inserted, %d duplicates", self.path, *load.counts)
        return load

    def compact(self) -> Compaction:
        """Compact each day's rows into one directory with few files, skipping parts that are already compact."""
        return self.publish_fold(self.stage_compaction())

    def stage_compaction(self) -> Compaction:
        """Write compacted parts without making them visible to readers (the first phase of ``compact``)."""
        return self._rewrite(find_fragmented_groups(self.parts(), self.rows_per_file))

    def publish_fold(self, compaction: Compaction) -> Compaction:
        """Commit a compaction, keeping concurrently added parts. Abort if another one replaced any of its inputs."""
        replaced_names = [part.name for part in compaction.old]
        while compaction.old:
            latest_commit = self._log.newest()
            parts = {part.name: part for part in _deserialize_parts(latest_commit)}
            if any(part.name in parts for part in compaction.new):
                break
            if not all(parts.pop(name, None) for name in replaced_names):
                if self._was_replaced(compaction.new[0], latest_commit):
                    break
                for part in compaction.new:
                    discard(self.spark, self._folder(part))
                return Compaction([], [])
            record = {
                "replaced": replaced_names,
                "at": time.time(),
                "previous": latest_commit.state.get("last_fold"),
            }
            state = {
                "parts": _serialize_parts([*compaction.new, *parts.values()]),
                "last_fold": latest_commit.number + 1,
                "fold": record,
            }
            if self._log.try_after(latest_commit, state):
                log.info(
                    "%s: %d folders folded into %d",
                    self.path,
                    len(compaction.old),
                    len(compaction.new),
                )
                break
        return compaction

    def expire(self, retention: timedelta) -> list[str]:
        """Expire parts replaced by compaction at least ``retention`` ago. Retention should exceed the longest read.

        Only directories written by this run are deleted. The other paths are returned for their owner to delete.
        """
        undeleted_paths = []
        for record in self._folds(self._log.newest()):
            if time.time() - record["at"] >= retention.total_seconds():
                expired_paths = [f"{self.path}/{name}" for name in record["replaced"]]
                undeleted_paths += [
                    path for path in expired_paths if not discard(self.spark, path)
                ]
        return [path for path in undeleted_paths if Location(self.spark, path).exists()]

    def _folds(self, commit: Commit) -> Iterator[dict]:
        """Yield the records of all compactions up to ``commit``, newest first."""
        commit_number = commit.state.get("last_fold")
        while commit_number:
            record = self._log.at(commit_number).state["fold"]
            yield record
            commit_number = record["previous"]

    def _was_replaced(self, part: Part, commit: Commit) -> bool:
        return any(part.name in record["replaced"] for record in self._folds(commit))

    def _folder(self, part: Part) -> str:
        return f"{self.path}/{part.name}"

    def _measures(self) -> list[Column]:
        return [
            total(COPIES_COL).alias(COPIES_COL),
            *part_stats_exprs(self.key[0], lit(True)),
        ]

    def _offer(self, candidates_df: DataFrame, schema: StructType) -> CandidateBatch:
        df = _conform_with_copies(candidates_df, schema)
        stats_exprs = self._measures()
        if is_materialized(candidates_df):
            stats = df.agg(*stats_exprs).first().asDict()
        else:
            observation = Observation()
            df = materialize(df.observe(observation, *stats_exprs))
            stats = dict(observation.get)
        candidate_count = stats.pop(COPIES_COL)
        return CandidateBatch(df, Part("", **stats), candidate_count)

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(KEY_HASH_COL, row_hash(self.key))

    def _rivals(self, parts: Iterable[Part], batch_stats: Part) -> list[Part]:
        """Return the parts whose keys may overlap those described by ``batch_stats``."""
        if REPORT_DATE_COL in self.key:
            parts = [
                part
                for part in parts
                if not set(batch_stats.days).isdisjoint(part.days)
            ]
        return [part for part in parts if part.may_share_ids(batch_stats)]

    def _stored_keys(
        self, parts: list[Part], batch: CandidateBatch, period: Period | None
    ) -> DataFrame:
        """Return a superset of the keys in ``parts`` that also appear in ``batch``."""
        stats, id_column = batch.facts, self.key[0]
        overlapping_parts = self._rivals(parts, stats)
        existing_keys_df = self.rows_of(overlapping_parts).select(*self.key)
        if not overlapping_parts:
            return existing_keys_df
        if period and REPORT_DATE_COL in self.key:
            return existing_keys_df.where(day_label().isin(stats.days))
        # The key may exist under any date, so prune the history by id instead.
        id_filter = IdFilter.measured(
            batch.rows.select(id_column),
            stats.rows - stats.null_ids,
            stats.lowest,
            stats.highest,
        )
        return union_by_name(
            [
                id_filter.narrow(existing_keys_df, id_column),
                existing_keys_df.where(isnull(id_column) & lit(stats.null_ids > 0)),
            ]
        )

    def _write_unstored(
        self, batch: CandidateBatch, period: Period | None
    ) -> StagedLoad:
        parts = self.parts()
        new_rows_df = self._unstored(batch, self._stored_keys(parts, batch, period))
        part = self._write(new_rows_df, gather_days=not _is_single_day(period))
        return StagedLoad(
            part, batch.candidates, frozenset(part.name for part in parts)
        )

    def _without_taken_keys(self, load: StagedLoad, parts: list[Part]) -> StagedLoad:
        """Check the load against concurrently committed parts, and rewrite it only if any keys conflict."""
        staged_part = load.part
        if overlapping_parts := self._rivals(
            [part for part in parts if part.name not in load.checked], staged_part
        ):
            staged_df = self.rows_of([staged_part])
            existing_keys_df = self.rows_of(overlapping_parts).select(*self.key)
            with scratch():
                conflicting_keys_df = materialize(
                    join_aggregates(
                        staged_df.select(*self.key),
                        existing_keys_df,
                        self.key,
                        "left_semi",
                    )
                )
                if not conflicting_keys_df.isEmpty():
                    load = load._replace(
                        part=self._write(
                            self._without(staged_df, conflicting_keys_df),
                            gather_days=False,
                        )
                    )
                    discard(self.spark, self._folder(staged_part))
        return load._replace(checked=frozenset(part.name for part in parts))

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Drop rows matching ``keys_df`` using a hash filter to avoid a full shuffle. False positives are resolved by key."""
        matched_df, unmatched_df = IdFilter.of(
            self._hashed(keys_df).select(KEY_HASH_COL), KEY_HASH_COL
        ).divide(self._hashed(df), KEY_HASH_COL)
        false_positives_df = materialize(
            join_aggregates(
                matched_df.select(*self.key), keys_df, self.key, "left_anti"
            )
        )
        return (
            unmatched_df
            if false_positives_df.isEmpty()
            else union_by_name(
                [
                    unmatched_df,
                    join_aggregates(
                        matched_df, false_positives_df, self.key, "left_semi"
                    ),
                ]
            )
        )

    def _unstored(
        self, batch: CandidateBatch, existing_keys_df: DataFrame
    ) -> DataFrame:
        """Return the smallest row in ``batch`` for each key that is not in ``existing_keys_df``.

        For a large batch, key hashes are compared first, and full rows are shuffled only for duplicate hashes.
        """

        def deduplicate_and_exclude(
            df: DataFrame, excluded_keys_df: DataFrame
        ) -> DataFrame:
            return join_aggregates(
                deduplicate_by_key(df, self.key),
                excluded_keys_df.select(*self.key),
                self.key,
                "left_anti",
            )

        if batch.facts.rows <= SMALL_LOAD_ROWS:
            return deduplicate_and_exclude(batch.rows, existing_keys_df)
        hashed_df = self._hashed(batch.rows)
        existing_keys_df = self._hashed(existing_keys_df)
        hash_counts_df = (
            union_by_name([hashed_df, existing_keys_df]).groupBy(KEY_HASH_COL).count()
        )
        duplicate_filter = IdFilter.pinned(
            hash_counts_df.where(col("count") > 1).select(KEY_HASH_COL)
        )
        colliding_df, unique_df = duplicate_filter.divide(hashed_df, KEY_HASH_COL)
        return union_by_name(
            [
                unique_df,
                deduplicate_and_exclude(
                    colliding_df.drop(KEY_HASH_COL),
                    duplicate_filter.divide(existing_keys_df, KEY_HASH_COL)[0],
                ),
            ]
        )

    def _write(self, df: DataFrame, gather_days: bool) -> Part:
        return self._write_counted(df.select(*self.schema.names), gather_days)[0]

    def _write_counted(self, df: DataFrame, gather_days: bool) -> tuple[Part, int]:
        """Write ``df`` to a new part and return it with the number of candidate rows it represents."""
        if gather_days:
            # Rebalancing splits skewed days across partitions, and sorting lets readers skip row groups of other days.
            df = df.hint("rebalance", REPORT_DATE_COL).sortWithinPartitions(
                REPORT_DATE_COL, self.key[0]
            )
        # Observe metrics in the write stage itself, where retried tasks are not double-counted.
        observation = Observation()
        part_dir = allocate_unique_dir(self.path, "load")
        _conform_with_copies(df, self.schema).observe(
            observation, *self._measures()
        ).drop(COPIES_COL).write.parquet(part_dir)
        stats = dict(observation.get)
        candidate_count = stats.pop(COPIES_COL)
        part = Part(
            part_dir.removeprefix(f"{self.path}/"),
            files=Location(self.spark, part_dir).entry_count(),
            **stats,
        )
        if not part.rows:
            discard(self.spark, part_dir)
        return part, candidate_count

    def _rewrite(self, groups: list[list[Part]]) -> Compaction:
        rewritten = map_concurrently(self.spark, self._rewrite_group, groups)
        return Compaction(
            [part for group in groups for part in group],
            [part for group in rewritten for part in group],
        )

    def _rewrite_group(self, old_parts: list[Part]) -> list[Part]:
        """Rewrite ``old_parts`` sorted by date and key, with one partition directory per date range."""
        df = self.rows_of(old_parts)
        daily_stats = (
            df.groupBy(day_label().alias("name"))
            .agg(*part_stats_exprs(self.key[0], lit(True)))
            .collect()
        )
        day_bins = coalesce_consecutive_days(
            sorted(Part(**row.asDict()) for row in daily_stats), self.rows_per_file
        )
        if sum(map(row_count, day_bins)) != row_count(old_parts):
            raise RuntimeError(
                f"The folders of {self.path} do not hold the rows that were published to them"
            )

        partition_names = [f"stretch={index}" for index in range(len(day_bins))]
        output_dir = allocate_unique_dir(self.path, "fold", partition_names)
        bin_starts = lit([day_bin[0].name for day_bin in day_bins[1:]])
        bin_index = size(
            F.filter(
                bin_starts.cast("array<string>"),
                lambda start: start <= col("day_label"),
            )
        )
        sort_cols = list(dict.fromkeys([REPORT_DATE_COL, *self.key]))
        (
            df.repartitionByRange(
                math.ceil(row_count(old_parts) / self.rows_per_file), *sort_cols
            )
            .withColumn("day_label", day_label())
            .select(*self.schema.names, bin_index.alias("stretch"))
            .sortWithinPartitions("stretch", *sort_cols)
            .write.parquet(output_dir, partitionBy="stretch")
        )
        compaction_level = max(part.times_folded for part in old_parts) + 1
        partition_dirs = [
            Location(self.spark, f"{output_dir}/{name}") for name in partition_names
        ]
        return [
            merge_part_stats(
                partition_dir.path.removeprefix(f"{self.path}/"), day_bin
            )._replace(files=partition_dir.entry_count(), times_folded=compaction_level)
            for partition_dir, day_bin in zip(partition_dirs, day_bins)
        ]


def _conform_with_copies(df: DataFrame, schema: StructType) -> DataFrame:
    copies = col(COPIES_COL) if COPIES_COL in df.columns else lit(1)
    return conform_to_schema(df, schema, copies.cast("long").alias(COPIES_COL))


def _is_single_day(period: Period | None) -> bool:
    return period is not None and period.days == 1


def _deserialize_parts(commit: Commit) -> list[Part]:
    return [Part(**part) for part in commit.state.get("parts", [])]


def _serialize_parts(parts: Iterable[Part]) -> list[dict]:
    return [part._asdict() for part in parts]
