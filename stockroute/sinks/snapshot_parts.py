"""Per-part statistics stored in snapshot commits, and the rules for selecting parts to compact."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    sort_array,
    when,
)

from stockroute.functions.workdays import Period

REPORT_DATE_COL = "date_report"


class Part(NamedTuple):
    """A Parquet directory in a snapshot. ``lowest`` and ``highest`` are the min and max of the leading key column."""

    name: str
    days: list[str]
    rows: int
    lowest: int | None
    highest: int | None
    null_ids: int
    files: int = 0
    times_folded: int = 0

    def meets(self, period: Period) -> bool:
        return any(str(period.start) <= day < str(period.end) for day in self.days)

    def may_share_ids(self, other: Part) -> bool:
        if self.null_ids and other.null_ids:
            return True
        return (
            None not in (self.lowest, other.lowest)
            and self.lowest <= other.highest
            and other.lowest <= self.highest
        )


def day_label() -> Column:
    """Return the report date as a string, as stored in ``Part.days``. Null dates become the empty string."""
    return coalesce(col(REPORT_DATE_COL).cast("string"), lit(""))


def part_stats_exprs(id_column: str, condition: Column) -> list[Column]:
    """Return aggregate expressions over the rows matching ``condition``, aliased to the ``Part`` field names."""
    ids = when(condition, col(id_column))
    return [
        sort_array(collect_set(when(condition, day_label()))).alias("days"),
        count_if(condition).alias("rows"),
        F.min(ids).alias("lowest"),
        F.max(ids).alias("highest"),
        count_if(condition & isnull(id_column)).alias("null_ids"),
    ]


def merge_part_stats(name: str, parts: Sequence[Part]) -> Part:
    """Combine the statistics of ``parts`` into a single ``Part``."""
    id_bounds = [
        bound
        for part in parts
        for bound in (part.lowest, part.highest)
        if bound is not None
    ]
    days = sorted({day for part in parts for day in part.days})
    null_ids = sum(part.null_ids for part in parts)
    return Part(
        name,
        days,
        row_count(parts),
        min(id_bounds, default=None),
        max(id_bounds, default=None),
        null_ids,
    )


def row_count(parts: Iterable[Part]) -> int:
    return sum(part.rows for part in parts)


def find_tiers_to_compact(
    parts: Sequence[Part], min_parts: int, rows_per_file: int
) -> list[list[Part]]:
    """Group small parts by compaction level and return the tiers with at least ``min_parts`` parts.

    Tiered compaction keeps both the number of rewrites per row and the number of small parts logarithmic.
    """
    tiers = defaultdict(list)
    for part in parts:
        if part.rows < rows_per_file:
            tiers[part.times_folded].append(part)
    return [tier for tier in tiers.values() if len(tier) >= min_parts]


def find_fragmented_groups(
    parts: Sequence[Part], rows_per_file: int
) -> list[list[Part]]:
    """Return the groups of parts to rewrite so that each day is stored in one directory with few files.

    Parts that share a day are grouped together. Small adjacent groups are also merged, unless the earlier one is more
    than twice as large, so that nightly compaction does not keep rewriting the same days.
    """
    groups: list[list[Part]] = []
    for group in _group_overlapping_parts(parts):
        while (
            groups
            and row_count(group) < rows_per_file
            and row_count(groups[-1]) < rows_per_file
        ):
            if row_count(groups[-1]) > 2 * row_count(group):
                break
            group = groups.pop() + group
        groups.append(group)
    return [
        group
        for group in groups
        if len(group) > 1 or group[0].files > 2 + 2 * group[0].rows // rows_per_file
    ]


def coalesce_consecutive_days(
    daily_stats: Sequence[Part], rows_per_file: int
) -> list[list[Part]]:
    """Pack consecutive days into bins, closing each at ``rows_per_file`` rows. A large day can fill a bin by itself."""
    bins: list[list[Part]] = []
    bin_rows = rows_per_file
    for day in daily_stats:
        if bin_rows >= rows_per_file:
            bins.append([])
            bin_rows = 0
        bins[-1].append(day)
        bin_rows += day.rows
    return bins


def _group_overlapping_parts(parts: Sequence[Part]) -> list[list[Part]]:
    """Group parts into connected components by shared days, ordered by each group's earliest day."""
    groups: list[tuple[set[str], list[Part]]] = []
    for part in parts:
        days, members, disjoint_groups = set(part.days), [part], []
        for other_days, other_members in groups:
            if other_days.isdisjoint(part.days):
                disjoint_groups.append((other_days, other_members))
            else:
                days, members = days | other_days, other_members + members
        groups = [*disjoint_groups, (days, members)]
    return [members for _, members in sorted(groups, key=lambda group: min(group[0]))]
