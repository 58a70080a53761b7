"""Compare operators with brute-force results, using low thresholds to exercise the code paths for skewed keys."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col

from stockroute.operators import details
from stockroute.operators.baskets import find_frequent_pairs
from stockroute.operators.components import connected_components
from stockroute.operators.frames import deduplicate_within_batches
from stockroute.operators.groups import deduplicate_by_key
from stockroute.operators.hierarchy import resolve_lineages
from stockroute.operators.sequences import SLICE_COL, Sequences, as_of_join
from tests.support import make_df, get_query_plan, values


def test_deduplicate_by_key_keeps_min_row_with_nulls_last_and_counts_rows(spark):
    df = make_df(
        spark,
        "key int, a int, b string",
        [(1, None, "a"), (1, 2, None), (1, 2, "z"), (None, 5, "x")],
    )
    assert values(deduplicate_by_key(df, ["key"])) == [
        (1, 2, "z", 3),
        (None, 5, "x", 1),
    ]


def test_deduplicate_within_batches_reduces_skew_without_a_shuffle(spark):
    keys_df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    df = keys_df.selectExpr(
        "key", "cast(key / 8 AS decimal(16,3)) AS qty", "'é' AS note", "key > 9 AS flag"
    )
    deduped_df = deduplicate_within_batches(df)
    assert (
        "Exchange" not in get_query_plan(deduped_df)
        and deduped_df.where("key IS NULL").count() == 9
    )
    assert deduped_df.count() == 60_009 and df.subtract(deduped_df).isEmpty()


@pytest.mark.parametrize("max_ids", [10, 2])
def test_details_join_matches_left_join_regardless_of_broadcast_threshold(
    spark, monkeypatch, max_ids
):
    monkeypatch.setattr(details, "MAX_BROADCAST_IDS", max_ids)
    headers = make_df(
        spark, "key long, title string", [(2, "a"), (3, "b"), (5, "c"), (None, "d")]
    )
    lines = make_df(
        spark,
        "key long, qty int",
        [(1, 1), (2, 2), (2, 2), (5, None), (6, 6), (None, 7)],
    )
    joined_df = details.prefilter_and_join_details(
        headers, lines, "key", keep_empty=True
    )
    assert values(joined_df) == values(headers.join(lines, "key", "left"))
    assert values(
        details.filter_headers_with_details(headers, lines, "key"), "title"
    ) == ["a", "c"]
    assert details.prefilter_and_join_details(headers.limit(0), lines, "key").isEmpty()


@pytest.mark.parametrize("max_ids", [1000, 2])
def test_id_filter_splits_ranges_at_largest_gaps_and_matches_exactly(
    spark, monkeypatch, max_ids
):
    monkeypatch.setattr(details, "MAX_BROADCAST_IDS", max_ids)
    monkeypatch.setattr(details, "MAX_SPANS", 3)
    keys = [-(2**63), 1, 2, 50, 2**63 - 9, 2**63 - 1]
    id_filter = details.IdFilter.of(
        make_df(spark, "key long", zip([*keys, None])), "key"
    ).located()
    assert id_filter.spans == [(keys[0], keys[0]), (1, 50), (keys[-2], keys[-1])]
    assert (
        values(
            id_filter.matching(
                make_df(spark, "id long", zip([*keys, 3, 51, None])), "id"
            ),
            "id",
        )
        == keys
    )


def test_header_id_range_is_pushed_down_to_details_scan(erp_with):
    erp = erp_with(
        sale_order=[{"id": 40}, {"id": 70}], sale_order_line=[{"order_id": 40}]
    )
    plan = get_query_plan(
        details.prefilter_and_join_details(erp.orders, erp.lines, "order_id")
    )
    assert "GreaterThanOrEqual(order_id,40), LessThanOrEqual(order_id,70)" in plan


def test_skewed_key_is_split_into_slices_with_correct_window_results(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 0, None, rng.randrange(30)]), step, rng.randrange(-5, 50))
        for step in range(600)
    ]
    sequences = Sequences.of(
        make_df(spark, "key int, step int, amount int", rows), ["key"], ["step"]
    )
    assert sequences.sliced.where("key = 0").select(SLICE_COL).distinct().count() > 3

    amount = col("amount")
    actual = sequences.running_sums(total=amount).running_maxima(top=amount)
    actual = actual.previous(before=amount).following(after=amount)
    expected = []
    for key in {row[0] for row in rows}:
        steps, amounts = zip(*[row[1:] for row in rows if row[0] == key])
        expected += zip(
            steps,
            accumulate(amounts),
            accumulate(amounts, max),
            [None, *amounts],
            [*amounts[1:], None],
        )
    assert values(actual.rows, "step", "total", "top", "before", "after") == sorted(
        expected
    )


def test_as_of_join_finds_the_latest_change_across_slices(spark, many_tasks):
    rng = random.Random(2)
    events = [
        (rng.choice([0, 0, rng.randrange(9)]), rng.randrange(40), event_id)
        for event_id in range(400)
    ]
    changes = [
        (rng.choice([0, rng.randrange(9)]), rng.randrange(0, 40, 13), edit_id)
        for edit_id in range(20)
    ]
    joined_df = as_of_join(
        make_df(spark, "key int, time int, event int", events),
        make_df(spark, "key int, time int, edit int", changes),
        "key",
        "time",
        ["edit", "event"],
    )
    expected = [
        (
            event,
            max(
                [
                    change
                    for change in changes
                    if change[0] == key and change[1] <= time
                ],
                default=[None],
            )[-1],
        )
        for key, time, event in events
    ]
    assert values(joined_df, "event", "in_force.edit") == expected


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(100, n) for n in range(101, 160)],
        (200, 201),
        (201, 200),
        (300, 300),
        (301, None),
    ]
    components = defaultdict(list)
    for node, label in values(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        components[label].append(node)
    assert sorted(components.values()) == [
        list(range(100)),
        list(range(100, 160)),
        [200, 201],
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_lineages_in_a_deep_hierarchy_are_ordered_from_node_to_root(spark):
    nodes = make_df(
        spark, "node long, parent long", [(node, node - 1) for node in range(20)]
    )
    assert values(resolve_lineages(nodes, "node", "parent")) == [
        (node, list(range(node, -1, -1))) for node in range(20)
    ]


@pytest.mark.parametrize("min_baskets, large_basket", [(3, 4), (1, 4), (4, 1)])
def test_frequent_pairs_are_exact_when_large_baskets_are_handled_separately(
    spark, min_baskets, large_basket
):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 25, 25, 12, 9, 9, *[2, 3, 4] * 30]
    ]
    items_df = make_df(
        spark,
        "basket long, item long",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )
    assert values(find_frequent_pairs(items_df, min_baskets, large_basket)) == expected


def test_frequent_pairs_avoids_pair_explosion_for_two_huge_baskets(spark):
    huge_baskets = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_baskets = spark.range(100_000).selectExpr(
        "2 + id DIV 2 AS basket", "id AS item"
    )
    assert values(
        find_frequent_pairs(huge_baskets.union(small_baskets), 3)
        .groupBy("together")
        .count()
    ) == [(3, 50_000)]
