"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, least, lit, sequence, xxhash64
from pyspark.sql.types import StructType

from stockroute.session import get_fixed_partition_count


def conform_to_schema(
    rows: DataFrame, schema: StructType, *extra_cols: Column | str
) -> DataFrame:
    """Select and cast columns by name to match the order and types of ``schema``, then append ``extra_cols``."""
    source_types = {field.name: field.dataType for field in rows.schema}
    target_types = {field.name: field.dataType for field in schema}
    columns = [
        name if source_types.get(name) == dtype else col(name).cast(dtype).alias(name)
        for name, dtype in target_types.items()
    ]
    return rows.select(*columns, *extra_cols)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_hash(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit hash. Spark's built-in skips nulls, so it can miss a value moving between columns."""
    return xxhash64(*[part for name in columns for part in (isnull(name), col(name))])


def replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, exploding in two stages to keep arrays small."""
    count, chunk_size = col(count_col), 2**16
    chunks_df = rows.where(count > 0).withColumn(
        count_col, explode(sequence(count, lit(1), lit(-chunk_size)))
    )
    return chunks_df.withColumn(
        count_col, explode(sequence(lit(1), least(count, lit(chunk_size))))
    ).drop(count_col)


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle. The schema must be flat.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it sends every copy of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` for compute-heavy work that Spark would otherwise run in too few tasks."""
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *key)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs from file listings, without running a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )
