"""Skew-tolerant per-group operations that avoid window functions.

A window sends all rows of a key to one task. These operators aggregate instead, so map-side partial aggregation
reduces a hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

COPIES_COL = "copies"


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordering by the non-key columns from left to right, ascending with nulls last.

    The ``copies`` output column counts the input rows per key. If the input already has that column, it is summed.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, COPIES_COL)]
    sort_key = expr(
        "struct({})".format(
            ", ".join(f"`{name}` IS NULL, `{name}`" for name in value_cols)
        )
    )
    copies = F.sum(COPIES_COL) if COPIES_COL in df.columns else count("*")
    deduplicated_df = df.groupBy(*key_cols).agg(
        F.min(sort_key).alias("kept"), copies.alias(COPIES_COL)
    )
    return deduplicated_df.select(
        *[
            f"kept.{name}" if name in value_cols else name
            for name in df.columns
            if name != COPIES_COL
        ],
        COPIES_COL,
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return each key's row with the highest ``order_by`` value, which must be non-null and unique within the key."""
    return df.groupBy(*key_cols).agg(
        *[
            max_by(name, order_by).alias(name)
            for name in df.columns
            if name not in key_cols
        ]
    )


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, using null-safe equality.

    Adaptive query execution only splits a skewed key if both sides of the join read directly from a shuffle. A regular
    equi-join would reuse the aggregate's partitioning instead; a null-safe join does not.
    """
    aliases = {name: f"group_{name}" for name in key_cols}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(
        aggregates_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def find_oversized_groups(
    df: DataFrame, key_cols: Sequence[str], max_size: int
) -> DataFrame:
    """Return the keys that have more than ``max_size`` rows, with their ``group_size``."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("group_size"))
        .where(col("group_size") > max_size)
    )
