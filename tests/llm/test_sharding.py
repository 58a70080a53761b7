import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq

from stockroute.llm.queries import stratified_shards
from stockroute.llm.sharding import interleave_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, spark_hash, records
from tests.support import get_query_plan, values

SOURCE_SIZES = {"hot": 700, "middling": 210, None: 63, "rare": 7}
ROWS = [
    (doc_id, "text", "en", source)
    for doc_id, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def test_written_shards_are_stratified_with_contiguous_slots(
    spark, tmp_path, many_tasks
):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 7)
    shards = [
        pq.ParquetFile(path).read().to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sorted(row["doc_id"] for shard in shards for row in shard) == list(
        range(len(ROWS))
    )
    for shard in shards:
        assert [row["slot"] for row in shard] == list(range(140))
        counts = Counter(row["source"] for row in shard)
        assert all(
            abs(counts[source] - size / 7) <= 1 for source, size in SOURCE_SIZES.items()
        )


def test_shard_assignment_matches_global_sort(spark):
    seed, ranked = struct.pack("<i", 5), []
    for source, size in SOURCE_SIZES.items():
        stratum = sorted(
            (spark_hash(seed, struct.pack("<q", key), bytes(8)), key)
            for key, *_, name in ROWS
            if name == source
        )
        phase = (
            spark_hash(seed, source.encode()) if source else spark_hash(seed)
        ) / 2**64
        ranked += [
            ((rank + phase) / size, key) for rank, (_, key) in enumerate(stratum)
        ]
    expected = [
        (*divmod(position, 140), key)
        for position, (_, key) in enumerate(sorted(ranked))
    ]
    assert (
        values(
            interleave_shards(documents(spark, ROWS), 7, seed=5),
            "shard",
            "slot",
            "doc_id",
        )
        == expected
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    def get_assignments(docs, seed):
        return sorted(
            interleave_shards(docs, 5, seed=seed)
            .select("doc_id", "shard", "slot")
            .collect()
        )

    docs = documents(spark, ROWS)
    assert (
        get_assignments(docs, 1)
        == get_assignments(docs.repartition(3), 1)
        != get_assignments(docs, 2)
    )


def test_edge_case_rows_get_slots_and_preserve_columns(odd_docs):
    sharded_df = interleave_shards(odd_docs, 4)
    assert sharded_df.columns == odd_docs.columns and "Python" not in get_query_plan(
        sharded_df
    )
    rows = records(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    expected = [
        (shard, slot)
        for shard, count in enumerate([5, 4, 4, 4])
        for slot in range(count)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_report_includes_sizes_and_checksums(spark, odd_corpus, empty_corpus):
    actual = (
        stratified_shards(spark, odd_corpus)
        .select("doc_id", "size", "text_crc32", "slot")
        .collect()
    )
    contents = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    assert Counter(map(tuple, actual)) == Counter(
        (key, len(text) + 8, zlib.crc32(text), 0) for key, text in contents
    )
    assert stratified_shards(spark, empty_corpus).collect() == []
