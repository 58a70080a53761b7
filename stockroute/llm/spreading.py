"""Skew-resistant running totals and lookups that stay distributed when one group holds much of the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from stockroute.operators.bloom import BloomFilter
from stockroute.operators.frames import estimate_input_bytes, union_by_name
from stockroute.operators.groups import join_aggregates, find_oversized_groups
from stockroute.session import SHUFFLE_PARTITIONS_KEY
from stockroute.storage import materialize

# Buckets are hash-partitioned, so partitions are balanced only if each receives several buckets.
BUCKETS_PER_PARTITION = 8

# A key with more rows than this is treated as skewed and is not processed by a single task.
ROWS_PER_KEY = 10_000


def get_bucket_count(spark: SparkSession) -> int:
    return BUCKETS_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def null_safe_key(column: str) -> Column:
    """Wrap a key in a struct with the field ``value``, so that a plain equi-join matches null keys."""
    return struct(col(column).alias("value"))


def pin_with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` with a unique ``serial`` ID for salting identical rows. The ID must not affect results."""
    return materialize(rows.withColumn("serial", monotonically_increasing_id()))


def find_skewed_keys(
    rows: DataFrame, key: str, limit: int | None = None
) -> DataFrame | None:
    """Return the materialised keys with more than ``limit`` rows (default ``ROWS_PER_KEY``), or None if there are none."""
    keys = find_oversized_groups(rows, [key], limit or ROWS_PER_KEY).select(key)
    return None if keys.isEmpty() else materialize(keys)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(unmatched, matched)`` by a null-safe join against ``keys``."""
    return join_aggregates(rows, keys, keys.columns, "left_anti"), join_aggregates(
        rows, keys, keys.columns, "left_semi"
    )


def running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    tiebreakers: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows of the group, and the group's ``total``.

    Rows are ordered by ``position`` and then ``tiebreakers``. Positions must be uniformly distributed between 0 and 1,
    so that equal-width ranges split any group into balanced buckets. Only a group's per-bucket sums go to a single task.
    """
    bucket_cols = [*group_cols, "bucket"]
    bucketed = rows.withColumn("position", position)
    bucketed = bucketed.withColumn(
        "bucket", floor(col("position") * get_bucket_count(rows.sparkSession))
    )
    bucket_window = Window.partitionBy(*group_cols).orderBy("bucket")
    bucket_offsets = (
        bucketed.groupBy(*bucket_cols)
        .agg(F.sum(amount).alias("held"))
        .select(
            *bucket_cols,
            (F.sum("held").over(bucket_window) - col("held")).alias("carried"),
            F.sum("held").over(Window.partitionBy(*group_cols)).alias("total"),
        )
    )
    row_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy("position", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = col("carried") + F.sum(amount).over(row_window) - amount
    return bucketed.join(bucket_offsets, bucket_cols).select(
        *rows.columns, preceding_sum.alias("before"), "total"
    )


def skew_safe_lookup(
    rows: DataFrame, table: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with one row per ``key``, tolerating key skew in ``rows``.

    The table is materialised, and broadcast if its size is within the session's broadcast threshold. Otherwise the rows
    are salted by ``salt_by``, and each table row is replicated only to the salts that occur with its key.
    """
    return _join_materialised(rows, materialize(table), key, salt_by)


def bloom_filtered_lookup(
    rows: DataFrame, table: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Like ``skew_safe_lookup``, for wide rows with a low match rate. Rows rejected by a Bloom filter skip the join."""
    table = materialize(table)
    bloom = BloomFilter.of(table, key, table.count())
    return union_by_name(
        [
            _join_materialised(bloom.possible(rows, key), table, key, salt_by),
            bloom.ruled_out(rows, key),
        ]
    )


def _join_materialised(
    rows: DataFrame, table: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    spark = rows.sparkSession
    if (
        estimate_input_bytes(table)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return rows.join(broadcast(table), key, "left")
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_bucket_count(spark)))
    )
    salted_table = salted_rows.select(key, "salt").distinct().join(table, key)
    return salted_rows.join(salted_table, [key, "salt"], "left").drop("salt")
