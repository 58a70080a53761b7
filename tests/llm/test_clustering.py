import hashlib
import math
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

from stockroute.llm import clustering
from stockroute.llm.clustering import LONG_MAX, KMeansConfig, cluster_vectors
from stockroute.llm.definitions import EMBEDDING_CLUSTERS_SQL
from stockroute.llm.queries import embedding_clusters
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, make_df, sample_extract_path, values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, 2.0],
    [1.0] * 4,
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [-math.inf, 0.0, 0.0],
]


def reference_k_means(rows, config):
    def sampling_key(row):
        key, point = row
        return (
            key is None,
            key is not None
            and hashlib.sha256(f"{config.seed}:{key}".encode()).hexdigest(),
            point,
        )

    def find_nearest(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    points = [
        (
            key,
            [
                max(-LONG_MAX - 1, min(LONG_MAX, math.floor(config.scale * x)))
                for x in vector
            ],
        )
        for key, vector in rows
        if vector
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        point for _, point in sorted(points, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        groups = [
            [point for _, point in points if find_nearest(point)[1] == cluster_id]
            for cluster_id in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    return [(key, *find_nearest(point)[::-1]) for key, point in points], centroids


def null_on_overflow(value):
    return value if value <= LONG_MAX else None


def make_random_vectors(count, choices):
    rng = random.Random(4)
    return [(key, rng.choices(choices, k=3)) for key in range(-5, count - 5)]


CASES = {
    "ordinary": make_random_vectors(300, [step / 97 for step in range(-90, 90)]),
    "ties and empty clusters": make_random_vectors(200, [-1 / 256, 1 / 256]),
    "null and repeated keys": [
        (key % 3 or None, vector)
        for key, vector in make_random_vectors(20, [-0.3, 0.0, 0.2, 0.9])
    ]
    * 2,
    "fewer vectors than clusters": make_random_vectors(4, [0.1, 0.5, -0.7]),
    "beyond 64 bits": make_random_vectors(60, [0.5, -3e6, 1e7, 4e15, -1e30, 1e30]),
    "nothing usable": [],
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_reference_implementation(spark, monkeypatch, case):
    monkeypatch.setattr(clustering, "DISTANCES_AT_ONCE", 200)
    rows = [*CASES[case], *enumerate(INVALID_EMBEDDINGS)]
    config = KMeansConfig(clusters=9, dimensions=3, rounds=3, seed=2)
    input_df = (
        make_df(spark, VECTOR_SCHEMA, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .repartition(3)
    )
    result, (assignments, centroids) = cluster_vectors(
        input_df, config
    ), reference_k_means(rows, config)
    assert Counter(values(result.members)) == Counter(
        (key, cluster, null_on_overflow(distance))
        for key, cluster, distance in assignments
    )

    distances = [
        [distance for _, cluster, distance in assignments if cluster == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    inertia = null_on_overflow(sum(map(sum, distances)))
    assert values(result.clusters()) == [
        (
            cluster_id,
            centroids[cluster_id],
            len(cluster_distances),
            null_on_overflow(sum(cluster_distances)),
            inertia,
        )
        for cluster_id, cluster_distances in enumerate(distances)
    ]


def test_warm_start_resumes_training_and_assigns_new_vectors(spark):
    def run_k_means(rows, rounds, start=None):
        return cluster_vectors(
            make_df(spark, VECTOR_SCHEMA, rows), KMeansConfig(9, 3, rounds), start=start
        )

    rows = CASES["ordinary"]
    assignments, centroids = reference_k_means(rows, KMeansConfig(9, 3, rounds=3))
    intermediate_centroids = run_k_means(rows, 1).centroids
    assert (
        run_k_means(rows, 2, intermediate_centroids).centroids.tolist()
        == centroids
        != intermediate_centroids.tolist()
    )
    assert values(run_k_means(rows[:4], 0, centroids).members) == assignments[:4]
    assert run_k_means([], 2, centroids).centroids.tolist() == centroids


@pytest.mark.parametrize("start", [[], [[1, 2]], [[0.5, 1, 2]], [[1, 2, 3]] * 3])
def test_rejects_invalid_initial_centroids(spark, start):
    with pytest.raises(ValueError, match="Start from 1 to 2 centroids"):
        cluster_vectors(
            make_df(spark, VECTOR_SCHEMA, []), KMeansConfig(2, 3), start=start
        )


def test_report_matches_reference_sql(spark):
    corpus_path = sample_extract_path("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_path}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(EMBEDDING_CLUSTERS_SQL).to_arrow_table()
    assert len(set(expected["cluster"].to_pylist())) == 40
    assert_same_rows(embedding_clusters(spark, corpus_path).toArrow(), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, VECTOR_SCHEMA, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_clusters(spark, str(tmp_path)).collect() == []
