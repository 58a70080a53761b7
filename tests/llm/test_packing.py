import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from stockroute.llm.packing import (
    assemble_sequences,
    find_cheapest_packing,
    pack_documents,
    pack_texts,
    compute_sequence_costs,
)
from stockroute.llm.queries import packed_sequences
from tests.llm.corpus import EDGE_CASE_ROWS, records
from tests.support import make_df, values

COSTS = {4: 5.0, 8: 9.0, 16: 20.0}


def test_opens_cheapest_bin_per_token_then_downsizes():
    packing = find_cheapest_packing([12, 5, 4, 3, 3], COSTS)
    assert packing.places() == [
        (0, 16, 0),
        (1, 8, 0),
        (0, 16, 12),
        (1, 8, 5),
        (2, 4, 0),
    ]
    assert packing.cost == 34


def test_prefers_costlier_bin_size_when_utilization_is_higher():
    assert find_cheapest_packing([5] * 6, COSTS).capacities == [16, 16]


@given(st.lists(st.integers(1, 16), min_size=1, max_size=40))
def test_each_bin_uses_smallest_sufficient_capacity(sizes):
    sizes.sort(reverse=True)
    packing = find_cheapest_packing(sizes, COSTS)
    loads = Counter()
    for size, bin_id, offset in zip(sizes, packing.bins, packing.offsets):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    assert packing.capacities == [
        min(size for size in COSTS if size >= loads[bin_id])
        for bin_id in range(len(loads))
    ]
    assert packing.cost <= find_cheapest_packing(sizes, {16: COSTS[16]}).cost


def least_cost(sizes, loads=()):
    """Return the optimal packing cost by brute-force search over all assignments of items to bins."""
    if not sizes:
        return sum(
            min(cost for capacity, cost in COSTS.items() if capacity >= load)
            for load in loads
        )
    size, candidates = sizes[0], [(*loads, sizes[0])]
    candidates += [
        (*loads[:i], load + size, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + size <= max(COSTS)
    ]
    return min(least_cost(sizes[1:], candidate) for candidate in candidates)


def test_packing_cost_is_near_optimal(spark):
    rng = random.Random(2)
    groups = [[rng.randint(1, 16) for _ in range(7)] for _ in range(100)]
    rows = [
        (7 * group_id + i, size, group_id)
        for group_id, sizes in enumerate(groups)
        for i, size in enumerate(sizes)
    ]
    placements_df = pack_documents(
        make_df(spark, "doc_id long, n_tokens long, part long", rows),
        stretch="part",
        costs=COSTS,
    )
    cost = sum(
        COSTS[capacity]
        for _, capacity in set(values(placements_df, "sequence_id", "capacity"))
    )
    assert 1 <= cost / sum(map(least_cost, groups)) < 1.03


def test_items_with_same_label_go_to_different_bins():
    assert find_cheapest_packing([4, 4, 4, 4], COSTS).bins == [0, 0, 1, 1]
    assert find_cheapest_packing([4, 4, 4, 4], COSTS, labels=[7, 7, 9, 9]).bins == [
        0,
        1,
        0,
        1,
    ]


def test_sequences_contain_each_token_once_with_little_padding(spark):
    rng, rows, total_tokens = random.Random(1), [], 0
    for doc_id in range(600):
        length = int(rng.lognormvariate(3, 1))
        rows.append(
            (
                doc_id,
                0,
                length,
                list(range(total_tokens + 1, total_tokens + length + 1)),
            )
        )
        total_tokens += length
    docs_df = spark.createDataFrame(
        [*rows, (600, 0, None, None)],
        "doc_id long, copy int, n_tokens long, ids array<int>",
    )
    options = {
        "costs": compute_sequence_costs([32, 64, 128], 4, 1024),
        "pieces_per_group": 200,
    }
    placements_df = pack_documents(docs_df, **options)

    sequences = records(assemble_sequences(placements_df, docs_df))
    assert sorted(token for row in sequences for token in row["ids"] if token) == list(
        range(1, total_tokens + 1)
    )
    assert {len(row["ids"]) for row in sequences} <= {32, 64, 128}
    assert sum(len(row["ids"]) for row in sequences) < 1.01 * total_tokens
    assert sum(len(row["segments"]) for row in sequences) == sum(
        -(-row[2] // 128) for row in rows
    )
    assert sorted(placements_df.collect()) == sorted(
        pack_documents(docs_df.repartition(3), **options).collect()
    )


def test_edge_case_texts_can_be_reassembled_from_pieces(odd_docs):
    pieces = records(pack_texts(odd_docs))
    assert all(
        piece["n_tokens"] == len(piece["text"].encode().split()) for piece in pieces
    )
    reassembled = defaultdict(str)
    for piece in sorted(
        (piece for piece in pieces if not piece["whole"]),
        key=lambda piece: piece["start"],
    ):
        reassembled[piece["doc_id"]] += piece["text"]
    actual = Counter(
        [
            *reassembled.items(),
            *[(piece["doc_id"], piece["text"]) for piece in pieces if piece["whole"]],
        ]
    )
    assert len(reassembled) == 1 and actual == Counter(
        row[:2] for row in EDGE_CASE_ROWS if row[1] and row[1].encode().split()
    )


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert packed_sequences(spark, empty_corpus).collect() == []
