"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving.

Each source's rows are shuffled and ranked, and the rank is divided by the source's size to give a fraction from 0 to 1.
Sorting by that fraction interleaves the sources proportionally, so any contiguous range has the corpus's source mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockroute.llm.expressions import integer_divide, uniform
from stockroute.llm.identity import row_identity, assign_copy_numbers, join_source_rows
from stockroute.llm.spreading import null_safe_key, running_total
from stockroute.storage import materialize


def interleave_shards(
    docs: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index within that shard.

    Shard sizes differ by at most one row, so some shards are empty if there are fewer rows than shards. A null source is
    its own stratum. Rows with a null or duplicate key each get their own slot and are shuffled independently.
    Texts, including null and empty ones, do not affect the ranking and are returned unchanged.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    rows = docs.select(
        col(key).alias("key"), null_safe_key(source).alias("stratum"), row_identity(key)
    )
    rows = materialize(assign_copy_numbers(rows, "key"))
    ranked = running_total(
        rows, ["stratum"], uniform(seed, "key", "copy"), ["key", "copy"], lit(1)
    )
    # Give each source its own random offset. Otherwise all single-row sources would land in the middle shard.
    fraction = (col("before") + uniform(seed, "stratum")) / col("total")
    ranked = ranked.select(
        "identity", "stratum", col("before").alias("rank"), fraction.alias("fraction")
    )
    interleaved = running_total(
        ranked, [], col("fraction"), ["stratum", "rank"], lit(1)
    )

    shard = integer_divide(col("before") * shards, col("total"))
    slot = col("before") - integer_divide(shard * col("total") + shards - 1, shards)
    assignments = interleaved.select(
        "identity", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        join_source_rows(assignments, docs, key)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write each shard from ``interleave_shards`` as one Parquet file, sorted by slot, under ``<path>/shard=<number>``."""
    sharded = interleave_shards(docs, shards, **options).repartitionById(
        shards, "shard"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
