"""Check that full rows are shuffled once, and that a hot key with a third of the rows is spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from stockroute.llm import spreading
from stockroute.llm.expressions import uniform
from stockroute.llm.identity import row_identity, assign_copy_numbers, join_source_rows
from stockroute.llm.mixing import assign_cyclic_weights, mix_texts
from stockroute.llm.packing import pack_texts
from stockroute.llm.sharding import interleave_shards
from stockroute.llm.spreading import skew_safe_lookup, running_total
from stockroute.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import get_query_plan, values


def test_join_source_rows_shuffles_each_side_once(odd_docs, no_broadcasts):
    joined_df = join_source_rows(
        materialize(odd_docs.select(row_identity("doc_id"))), odd_docs, "doc_id"
    )
    assert get_query_plan(joined_df).count(") Exchange") == 2
    assert joined_df.count() == len(EDGE_CASE_ROWS)


def test_hot_key_is_distributed_across_tasks(spark, no_broadcasts, many_tasks):
    skewed_df = spark.range(9000).withColumn(
        "group", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = skew_safe_lookup(
        skewed_df,
        skewed_df.groupBy("group").agg(count("*").alias("total")),
        "group",
        "id",
    )
    for result in (
        joined_df,
        running_total(skewed_df, ["group"], uniform(0, "id"), ["id"], lit(1)),
    ):
        hot_key_df = result.withColumn("task", spark_partition_id()).where(
            col("total") == 3000
        )
        rows_per_task = values(hot_key_df.groupBy("task").count(), "count")
        assert sum(rows_per_task) == 3000 and max(rows_per_task) < 1000


def test_null_id_duplicates_are_numbered_and_joined_across_tasks(
    spark, no_broadcasts, many_tasks, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_KEY", 100)
    docs = spark.range(9000).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"), lit("x").alias("text")
    )
    numbered_df = assign_copy_numbers(docs.select(row_identity("doc_id")), "identity")
    for result in (numbered_df, join_source_rows(numbered_df, docs, "doc_id")):
        rows = result.select(
            "identity.id", "copy", spark_partition_id().alias("task")
        ).collect()
        null_id_rows = [row for row in rows if row["id"] is None]
        assert len(rows) == 9000 and sorted(
            row["copy"] for row in null_id_rows
        ) == list(range(3000))
        assert max(Counter(row["task"] for row in null_id_rows).values()) < 1500


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: interleave_shards(docs, 3),
        pack_texts,
        lambda docs: mix_texts(docs, assign_cyclic_weights(docs, (3, 1))),
    ],
)
def test_splitting_hot_keys_does_not_change_results(spark, operator, monkeypatch):
    rows = [(i if i % 2 else None, prose(i, 9), "en", "web") for i in range(40)]
    docs = materialize(documents(spark, [*rows, *[(5, "said again", "en", None)] * 20]))
    baseline = Counter(operator(docs).collect())
    monkeypatch.setattr(spreading, "ROWS_PER_KEY", 5)
    assert Counter(operator(docs).collect()) == baseline
