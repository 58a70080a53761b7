"""Row identities for late materialization: process a few narrow columns, then join the full rows back once.

Ids may be null or duplicated, so a row is identified by its id together with a digest of all its columns. Skewed ids
and heavily duplicated rows are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from stockroute.llm.spreading import (
    find_skewed_keys,
    skew_safe_lookup,
    pin_with_row_ids,
    split_by_keys,
)
from stockroute.operators.bloom import BloomFilter
from stockroute.operators.frames import spread
from stockroute.operators.sequences import add_row_number
from stockroute.storage import materialize


def row_digest() -> Column:
    return xxhash64(struct("*").cast("string"))


def row_identity(key: str) -> Column:
    """Return a struct of ``id`` and ``digest`` that is equal only for identical rows and sorts by id."""
    return struct(col(key).alias("id"), row_digest().alias("digest")).alias("identity")


def join_source_rows(
    decisions_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Join each decision to its full source row on ``identity``, adding it as the struct column ``row``.

    Decisions with a skewed identity are repartitioned by all their columns to distribute them across tasks.
    """
    decisions_df = materialize(decisions_df)
    # A materialized struct has nullable fields. Cast up front, as an implicit cast in the join would add a shuffle.
    join_key = (
        row_identity(key)
        .cast(decisions_df.schema["identity"].dataType)
        .alias("identity")
    )
    keyed_df = source_df.select(join_key, struct("*").alias("row"))
    skewed_keys = find_skewed_keys(decisions_df, "identity")
    if skewed_keys is None:
        return keyed_df.dropDuplicates(["identity"]).join(decisions_df, "identity")

    regular_rows_df, skewed_rows_df = (
        df.dropDuplicates(["identity"]) for df in split_by_keys(keyed_df, skewed_keys)
    )
    regular_df, skewed_df = split_by_keys(decisions_df, skewed_keys)
    skewed_joined_df = skew_safe_lookup(
        spread(skewed_df, *skewed_df.columns),
        skewed_rows_df,
        "identity",
        struct(*skewed_df.columns),
    )
    return regular_rows_df.join(regular_df, "identity").unionByName(skewed_joined_df)


def join_copy_numbers(
    copy_numbers_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Like ``join_source_rows``, given the ``identity`` and ``copy`` number of every source row.

    Only duplicate rows and Bloom filter false positives are shuffled.
    """
    keyed_df = source_df.select(row_identity(key), struct("*").alias("row"))
    first_copy = lit(0).cast("long")
    duplicates_df = copy_numbers_df.where(col("copy") == 1)
    if not (duplicate_count := duplicates_df.count()):
        return keyed_df.withColumn("copy", first_copy)
    bloom_filter = BloomFilter.of(duplicates_df, "identity", duplicate_count)
    candidate_numbers_df, candidate_rows_df = (
        bloom_filter.possible(df, "identity") for df in (copy_numbers_df, keyed_df)
    )
    joined_df = join_source_rows(
        candidate_numbers_df, candidate_rows_df.select("row.*"), key
    )
    return (
        bloom_filter.ruled_out(keyed_df, "identity")
        .withColumn("copy", first_copy)
        .unionByName(joined_df)
    )


def assign_copy_numbers(df: DataFrame, key: str) -> DataFrame:
    """Add ``copy``, a zero-based row number within each ``key``, ordered by the remaining columns."""
    pinned_df = pin_with_row_ids(df)
    order_cols = [name for name in pinned_df.columns if name != key]
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_cols)).cast("long")
    )
    skewed_keys = find_skewed_keys(pinned_df, key)
    if skewed_keys is None:
        numbered_df = pinned_df.withColumn("copy", row_number)
    else:
        regular_df, skewed_df = split_by_keys(pinned_df, skewed_keys)
        numbered_df = regular_df.withColumn("copy", row_number).unionByName(
            add_row_number(skewed_df, [key], order_cols, "copy")
        )
    return numbered_df.select(*df.columns, (col("copy") - 1).alias("copy"))
