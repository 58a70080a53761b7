"""Maintain aggregates incrementally from signed deltas, without reading unchanged rows.

A ``weight`` of 1 marks an insert, -1 marks a delete, and an update is one of each. A table is the sum of its deltas, so
it can be stored append-only and any filter can be applied before consolidation. See Budiu et al., "DBSP: automatic
incremental view maintenance for rich query languages" (2023).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, StructType

from stockroute.operators.frames import union_by_name
from stockroute.sources.schemas import COUNT, record

WEIGHT_COL = "weight"
AGGREGATE_COLS = ("rows", "known", "amount")


def build_delta_schema(**columns: DataType) -> StructType:
    return record(**columns, **{WEIGHT_COL: COUNT})


def consolidated(changes: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop rows whose net weight is zero."""
    columns = [name for name in changes.columns if name != WEIGHT_COL]
    return (
        changes.groupBy(*columns)
        .agg(F.sum(WEIGHT_COL).alias(WEIGHT_COL))
        .where(col(WEIGHT_COL) != 0)
    )


def compute_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas from the weighted rows ``before`` to the unweighted rows ``after``, omitting unchanged rows."""
    return consolidated(
        union_by_name(
            [
                before.withColumn(WEIGHT_COL, -col(WEIGHT_COL)),
                after.withColumn(WEIGHT_COL, lit(1)),
            ]
        )
    )


def aggregate_deltas(
    changes: DataFrame, key_cols: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Return each key's net change in row count (``rows``), non-null amount count (``known``) and sum (``amount``).

    The counts distinguish a deleted group, or one whose sum has become null, from one whose amounts sum to 0. All
    weights must be 1 or -1, which holds when rows have unique ids.
    """
    weight = col(WEIGHT_COL)
    # Negate instead of multiplying by the weight, which would round a high-precision decimal.
    signed_amount = when(weight == 1, amount).when(weight == -1, -amount)
    return tallied(
        changes.select(
            *key_cols,
            *_alias_aggregates(weight, when(amount.isNotNull(), weight), signed_amount),
        )
    )


def tallied(tallies: DataFrame) -> DataFrame:
    """Sum the partial aggregates by key and drop keys whose aggregates are all zero."""
    key_cols = [name for name in tallies.columns if name not in AGGREGATE_COLS]
    totals_df = tallies.groupBy(*key_cols).agg(
        *_alias_aggregates(*[coalesce(F.sum(name), lit(0)) for name in AGGREGATE_COLS])
    )
    return totals_df.where(" OR ".join(f"{name} != 0" for name in AGGREGATE_COLS))


def nullable_sum() -> Column:
    """Return the aggregated amount with SQL ``SUM`` semantics: null if no current row has a non-null amount."""
    return when(col("known") > 0, col("amount"))


def _alias_aggregates(*values: Column) -> list[Column]:
    return [value.alias(name) for name, value in zip(AGGREGATE_COLS, values)]
