"""Evaluate models on held-out rows and check that those rows' labels do not leak into training."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from stockroute import Erp
from stockroute.concurrency import map_concurrently
from stockroute.models.categories import category_suggestion
from stockroute.models.forecast import demand_forecast, extrapolate_trend
from stockroute.models.recommendations import (
    PRIOR_AGENTS,
    agent_product_recommendations,
)
from stockroute.models.risks import cancellation_risk, return_risk
from stockroute.models.store import ModelStore
from stockroute.models.zones import delivery_zones
from tests.rows import category, order, partner, product
from tests.support import connect_duckdb, sample_extract_path, values


@pytest.fixture
def sample(spark):
    return Erp.open(spark, sample_extract_path("sf0.01"))


def area_under_roc(scores, label_col: str) -> float:
    positives = scores[label_col].sum()
    negatives = (~scores[label_col]).sum()
    return (
        scores.risk.rank()[scores[label_col]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_trend_is_robust_to_an_outlier_week():
    assert extrapolate_trend({6: 10, 5: 20, 4: 30, 3: 40, 2: 50, 1: 500}) == 70
    assert extrapolate_trend({}) == 0


def test_forecast_beats_baseline_without_data_leakage(spark, sample):
    scores = demand_forecast(spark, sample).toPandas()
    assert (scores.forecast - scores.actual).abs().sum() < (
        scores.baseline - scores.actual
    ).abs().sum()
    masked_erp = sample.replacing(
        sale_order=sample.table("sale_order").where("date_order < '2024-01-22'")
    )
    forecasts = values(demand_forecast(spark, masked_erp), "product_id", "forecast")
    assert forecasts == sorted(zip(scores.product_id, scores.forecast))


def test_forecast_covers_every_product_with_demand_history(spark, messy):
    expected = connect_duckdb(messy).sql("""
        SELECT product_id,
               coalesce(sum(product_uom_qty) FILTER (date_order BETWEEN '2023-12-23' AND '2024-01-21'), 0) * 6 / 26,
               coalesce(sum(product_uom_qty) FILTER (date_order BETWEEN '2024-01-22' AND '2024-01-28'), 0)::DOUBLE
        FROM sale_order_line JOIN sale_order o ON o.id = order_id
        WHERE state IN ('sale', 'progress', 'done') AND product_uom_qty > 0 AND product_id IS NOT NULL
        GROUP BY 1 HAVING min(date_order) < '2024-01-22' ORDER BY 1
    """)
    actual = values(demand_forecast(spark, messy))
    for (product_id, forecast, *rest), expected_row in zip(
        actual, expected.fetchall(), strict=True
    ):
        assert (product_id, *rest) == pytest.approx(
            expected_row
        ) and 0 <= forecast < math.inf


def test_cancellation_risk_ranks_lost_orders_higher_without_label_leakage(
    spark, sample, tmp_path
):
    scores = (
        cancellation_risk(spark, sample, output=tmp_path).orderBy("order_id").toPandas()
    )
    reported_auc = ModelStore(spark, tmp_path, "cancellation_risk").quality()[
        "area_under_roc"
    ]
    assert (
        reported_auc == pytest.approx(area_under_roc(scores, "lost"))
        and reported_auc > 0.65
    )

    masked_state = expr(
        "if(date_order >= '2024-01-15' AND state IN ('cancel', 'rejected'), 'done', state)"
    )
    leaky_cols = (
        "date_confirm",
        "confirmation_date",
        "write_date",
        "payments",
        "redelivery_dates",
    )
    masked_erp = sample.replacing(
        sale_order=sample.table("sale_order")
        .withColumn("state", masked_state)
        .drop(*leaky_cols)
    )
    assert values(cancellation_risk(spark, masked_erp), "order_id", "risk") == list(
        zip(scores.order_id, scores.risk)
    )


def test_return_risk_ranks_returned_goods_higher_without_label_leakage(spark, sample):
    scores = return_risk(spark, sample).toPandas()
    assert area_under_roc(scores, "returned") > 0.72

    scored_orders = sample.orders.where("date_order >= '2024-01-01'")
    earlier_returns = sample.return_lines.join(
        scored_orders, "order_id", "left_anti"
    ).drop("order_id")
    masked_erp = sample.replacing(product_return_line=earlier_returns)
    assert values(return_risk(spark, masked_erp), "risk") == sorted(scores.risk)


def test_risks_are_valid_probabilities_with_messy_data_or_no_positive_labels(
    spark, messy, erp_with
):
    no_positives_erp = erp_with(
        sale_order=[order(date_order="2024-01-01"), order(partner_id=None)]
    )
    cases = [
        (cancellation_risk, messy),
        (return_risk, messy),
        (cancellation_risk, no_positives_erp),
    ]
    for risks in map_concurrently(
        spark, lambda case: values(case[0](spark, case[1]), "risk"), cases
    ):
        assert risks and all(0 < risk < 1 for risk in risks)


def test_zones_are_compact_use_nearest_centroid_and_ignore_partitioning(spark, sample):
    rows = values(delivery_zones(spark, sample))
    centroids = {row[3]: row[4:] for row in rows}
    assert (
        sorted(centroids) == list(range(1, 21)) and len({row[3:] for row in rows}) == 20
    )
    assert all(
        math.dist(row[1:3], row[4:])
        == min(math.dist(row[1:3], c) for c in centroids.values())
        for row in rows
    )
    global_centroid = [sum(row[axis] for row in rows) / len(rows) for axis in (1, 2)]
    total_sum_of_squares = sum(
        math.dist(row[1:3], global_centroid) ** 2 for row in rows
    )
    assert (
        sum(math.dist(row[1:3], row[4:]) ** 2 for row in rows)
        < 0.06 * total_sum_of_squares
    )
    repartitioned_erp = sample.replacing(
        res_partner=sample.table("res_partner").repartition(5)
    )
    assert values(delivery_zones(spark, repartitioned_erp)) == rows


def test_agents_with_identical_coordinates_form_one_zone(spark, erp_with):
    erp = erp_with(
        res_partner=[
            partner(
                profiles=[
                    {"latitude": 0, "longitude": 0},
                    {"latitude": 1, "longitude": 2},
                ]
            )
        ]
        * 2
    )
    assert values(delivery_zones(spark, erp)) == [
        (1, 1, 2, 1, 1, 2),
        (2, 1, 2, 1, 1, 2),
    ]


def load_purchases(extract_path):
    rows = connect_duckdb(extract_path).sql("""
        SELECT DISTINCT partner_id, product_id, date_order < '2024-01-15',
               [p.region_name FOR p IN profiles IF p.route_id IS NOT NULL][1]
        FROM sale_order_line JOIN sale_order o ON o.id = order_id LEFT JOIN res_partner a ON a.id = partner_id
        WHERE state IN ('sale', 'progress', 'done') AND partner_id + product_id IS NOT NULL AND date_order IS NOT NULL
    """)
    train = defaultdict(set)
    holdout = defaultdict(set)
    depots = {}
    for agent, item, is_train, depot in rows.fetchall():
        (train if is_train else holdout)[agent].add(item)
        depots[agent] = depot
    return train, holdout, depots


def test_recommendations_match_brute_force_top_k_per_agent(spark, messy):
    train, _, depots = load_purchases(messy)
    buyer_counts = Counter(item for items in train.values() for item in items)
    depot_counts = Counter(
        (depots[agent], item)
        for agent in train
        for item in train[agent]
        if depots[agent] is not None
    )
    expected = []
    for agent, purchased in train.items():
        scores = {
            item: depot_counts[depots[agent], item]
            + buyer_counts[item] * PRIOR_AGENTS / len(train)
            for item in buyer_counts
        }
        top_items = sorted(
            scores.keys() - purchased, key=lambda item: (-scores[item], item)
        )[:10]
        expected += [(agent, rank, item) for rank, item in enumerate(top_items, 1)]
    assert values(
        agent_product_recommendations(spark, messy), "agent_id", "rank_no", "product_id"
    ) == sorted(expected)


def test_recommendations_get_more_hits_than_popularity_baseline(spark, tmp_path):
    train, holdout, _ = load_purchases(sample_extract_path("sf0.1"))
    buyer_counts = Counter(item for items in train.values() for item in items)
    ranked_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        agent: [
            item
            for item in ranked_items[: len(purchased) + 10]
            if item not in purchased
        ][:10]
        for agent, purchased in train.items()
    }
    recommendations = values(
        agent_product_recommendations(
            spark, sample_extract_path("sf0.1"), output=tmp_path
        ),
        "agent_id",
        "product_id",
    )
    hits = sum(item in holdout[agent] for agent, item in recommendations)
    assert hits > sum(
        len(holdout[agent].intersection(items)) for agent, items in baseline.items()
    )
    assert (
        ModelStore(spark, tmp_path, "agent_product_recommendations").quality()["hits"]
        == hits
    )


def test_category_suggestions_are_accurate_on_held_out_products(spark):
    suggestions = (
        category_suggestion(spark, sample_extract_path("sf0.1")).dropna().toPandas()
    )
    assert (suggestions.suggested_categ_id == suggestions.actual_categ_id).mean() > 0.8


def test_category_suggestions_ignore_case_and_fall_back_to_most_frequent_category(
    spark, erp_with
):
    products = [
        ("Vano bar soap", 1, 1),
        ("Redo hoe", 2, 2),
        ("Vano axe", 2, None),
        ("BAR SOAP", 2, 5),
        ("???", 99, 6),
        (None, None, 7),
    ]
    erp = erp_with(
        product_category=[category(), category()],
        product_product=[
            product(tmpl_name=name, categ_id=categ_id, product_tmpl_id=tmpl_id)
            for name, categ_id, tmpl_id in products
        ],
    )
    assert values(category_suggestion(spark, erp)) == [
        (3, 1, 2),
        (4, 1, 2),
        (5, 1, None),
    ]
