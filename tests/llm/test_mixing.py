import math
import random
import struct
from collections import Counter, defaultdict

import pytest

from stockroute.llm.expressions import text_or_empty, word_count
from stockroute.llm.identity import row_identity
from stockroute.llm.mixing import MixtureConfig, golden_stride, mix_texts, plan_mixture
from stockroute.llm.packing import pack_mixed_texts, compute_sequence_costs
from stockroute.llm.queries import source_mixture
from tests.llm.corpus import EDGE_CASE_ROWS, documents, spark_hash, records
from tests.support import make_df, values


def test_golden_stride_is_coprime_with_slot_count():
    for num_slots in [*range(1, 5000), 30_030, 510_510, 6_469_693_230]:
        assert math.gcd(golden_stride(num_slots), num_slots) == 1
    assert golden_stride(987) == 610


def test_every_schedule_prefix_matches_target_proportions(spark, no_broadcasts):
    rng, rows = random.Random(1), []
    for source, remaining in {
        "big": 12_000,
        "small": 1000,
        None: 7000,
        "unwanted": 4000,
    }.items():
        while remaining:
            rows.append((len(rows), source, min(remaining, rng.randint(1, 200))))
            remaining -= rows[-1][2]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = [("big", 1), ("small", 5), (None, 1), (None, 0.5), ("absent", 9)]
    weights_df = spark.createDataFrame(
        [(name, float(weight)) for name, weight in weights],
        "source string, weight double",
    )
    config = MixtureConfig(volume=1, max_epochs=2, block_size=50)
    pieces = records(
        plan_mixture(docs_df, weights_df, config).pieces().orderBy("slot", "offset")
    )

    # "small" is capped at two epochs, so the remaining 22,000 tokens are split in a 1:1.5 ratio.
    targets = {"big": 8800, "small": 2000, None: 13_200}
    token_counts = Counter()
    read_offsets = defaultdict(int)
    for piece in pieces:
        assert 50 * piece["slot"] + piece["offset"] == token_counts.total()
        assert piece["start"] == read_offsets[piece["doc_id"], piece["epoch"]]
        assert piece["source"] == rows[piece["doc_id"]][1]
        token_counts[piece["source"]] += piece["length"]
        read_offsets[piece["doc_id"], piece["epoch"]] += piece["length"]
        assert all(
            abs(token_counts[name] - token_counts.total() * target / 24_000) <= 3 * 50
            for name, target in targets.items()
        )
    assert token_counts == targets
    assert sum(end != rows[doc_id][2] for (doc_id, _), end in read_offsets.items()) <= 2
    assert pieces == records(
        plan_mixture(docs_df.repartition(3), weights_df, config)
        .pieces()
        .orderBy("slot", "offset")
    )


def test_mixture_matches_token_level_reference(spark):
    rng, seed = random.Random(2), struct.pack("<i", 0)
    rows = [(doc_id, rng.choice("aaabc"), rng.randint(0, 60)) for doc_id in range(150)]
    weights = {"a": 2.0, "b": 1.0, "c": 1.0}
    total_tokens = sum(size for _, _, size in rows)

    blocks = {}
    for source in sorted(weights, key=lambda name: spark_hash(seed, name.encode())):
        epoch_docs = [
            (epoch, doc_id, size)
            for epoch in (0, 1)
            for doc_id, name, size in rows
            if name == source
        ]
        epoch_docs.sort(
            key=lambda doc: (
                doc[0],
                spark_hash(seed, *map(struct.pack, ("<i", "<q", "<q"), (*doc[:2], 0))),
            )
        )
        tokens = [doc_id for _, doc_id, size in epoch_docs for _ in range(size)][
            : int(total_tokens * weights[source] / 4 + 0.5)
        ]
        blocks[source] = [
            tokens[start : start + 20] for start in range(0, len(tokens), 20)
        ]
    block_sources = [source for source in blocks for _ in blocks[source]]
    tokens_taken = Counter()
    first_slot = {}
    for slot in range(len(block_sources)):
        for doc_id in blocks[
            block_sources[slot * golden_stride(len(block_sources)) % len(block_sources)]
        ].pop(0):
            tokens_taken[doc_id] += 1
            first_slot.setdefault(doc_id, slot)

    docs_df = make_df(spark, "doc_id long, source string, size long", rows)
    weights_df = make_df(spark, "source string, weight double", weights.items())
    usage_df = plan_mixture(
        docs_df, weights_df, MixtureConfig(max_epochs=2, block_size=20)
    ).usage()
    doc_ids = range(len(rows))
    assert values(usage_df, "doc_id", "taken", "first_slot") == [
        (doc_id, tokens_taken[doc_id], first_slot.get(doc_id)) for doc_id in doc_ids
    ]


def test_mixed_texts_match_plan_and_every_packed_prefix_keeps_proportions(
    spark, no_broadcasts
):
    rng = random.Random(3)
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    rows = [
        (doc_id, f"w{doc_id} " * rng.randint(1, 20), "en", rng.choice([*"aaab", None]))
        for doc_id in range(1000)
    ]
    docs_df = documents(spark, [*rows, *rows[:3] * 20])
    config = MixtureConfig(volume=1.3, max_epochs=2, block_size=40)
    weights_df = make_df(spark, "source string, weight double", weights.items())
    mixed_df = mix_texts(docs_df, weights_df, config)
    sizes_df = docs_df.select(
        row_identity("doc_id"),
        "source",
        word_count(text_or_empty("text")).alias("size"),
    )
    usage_rows = records(
        plan_mixture(sizes_df, weights_df, config, key="identity").usage()
    )
    expected_ids = [
        row["identity"]["id"]
        for row in usage_rows
        for _ in range(int(row["taken"] / row["size"] + 0.5))
    ]
    assert values(mixed_df, "doc_id") == sorted(expected_ids)

    packed_df = pack_mixed_texts(
        mixed_df, config, costs=compute_sequence_costs([32, 64]), tokens_per_stretch=400
    )
    pieces = records(packed_df.orderBy("sequence_id", "offset"))
    token_counts = Counter()
    assert (
        len({(piece["sequence_id"], piece["doc_id"]) for piece in pieces})
        == len(pieces)
        == len(expected_ids)
    )
    for piece in pieces:
        token_counts[piece["source"]] += piece["n_tokens"]
        assert all(
            abs(token_counts[source] - weight * token_counts.total()) < 200
            for source, weight in weights.items()
        )


def test_reports_all_edge_case_rows_and_redistributes_excess_tokens(spark, odd_corpus):
    source_sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        source_sizes[source] += len((text or "").encode().split())
    # "source0" contains one very long text, so it is the only source that does not reach the epoch cap.
    targets = {size: 2.0 * size for size in source_sizes.values()}
    targets[source_sizes["source0"]] = 1.5 * source_sizes.total() - 2 * (
        source_sizes.total() - source_sizes["source0"]
    )

    rows = records(source_mixture(spark, odd_corpus))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        row["target"] == pytest.approx(targets[row["source_size"]]) for row in rows
    )
    assert all(row["size"] <= row["taken"] <= 2 * row["size"] for row in rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        1.5 * source_sizes.total(), abs=0.5
    )


def test_empty_corpus_returns_empty_mixture(spark, empty_corpus):
    assert source_mixture(spark, empty_corpus).collect() == []
