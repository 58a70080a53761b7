"""Cluster embeddings by k-means over whole numbers, with scalar lookup tables in the place of multiplications.

A quantised component takes only a few hundred values. So in every round a task tabulates, for each dimension, the
squared difference between each value that occurs in its block of vectors and each centroid. A vector's distances are
then one gathered table row per dimension, added up. Nothing is ever rounded, so the result is the same on any cluster.

Vectors are never shuffled. A task hands on one sum per centroid and dimension, and only the centroids are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    pmod,
    sha2,
    transform,
)
from pyspark.sql.types import IntegerType, LongType, StructType

from stockroute.storage import materialize

LONG_MAX = 2**63 - 1

# A block has at most this many distances, which bounds its tables too, however many values occur.
DISTANCES_AT_ONCE = 2**18

# The centroids go to every task, so their components are limited in number.
MAX_CENTROID_COMPONENTS = 2**24


@dataclass(frozen=True)
class KMeansConfig:
    """A component ``x`` counts as ``floor(scale * x)``. The ``seed`` picks the vectors that the centroids start as."""

    clusters: int
    dimensions: int
    rounds: int = 10
    scale: int = 256
    seed: int = 0

    def __post_init__(self):
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(f"Not a possible clustering: {self}")
        if self.clusters * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"The centroids may have {MAX_CENTROID_COMPONENTS} components in all"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The ``members`` with their ``cluster`` and squared ``distance``, and the ``centroids``, a row each."""

    members: DataFrame
    centroids: np.ndarray

    def clusters(self) -> DataFrame:
        """Each ``cluster`` with its ``centroid``, ``size`` and ``cluster_inertia``, and the ``inertia`` of them all.

        An inertia is a sum of distances, and null if it does not fit a long.
        """
        distance = coalesce(
            col("distance").cast("decimal(20,0)"),
            lit(LONG_MAX).cast("decimal(20,0)") + 1,
        )
        sizes = [0] * len(self.centroids)
        sums = [0] * len(self.centroids)
        for cluster, size, total in (
            self.members.groupBy("cluster").agg(count("*"), F.sum(distance)).collect()
        ):
            sizes[cluster], sums[cluster] = size, int(total)
        columns = {
            "cluster": pa.array(range(len(sums)), pa.int32()),
            "centroid": pa.array(list(self.centroids), pa.list_(pa.int64())),
            "size": _to_int64_array(sizes),
            "cluster_inertia": _to_int64_array(sums),
            "inertia": _to_int64_array([sum(sums)] * len(sums)),
        }
        return self.members.sparkSession.createDataFrame(pa.table(columns))


def cluster_vectors(
    rows: DataFrame,
    settings: KMeansConfig,
    *,
    start: ArrayLike | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
) -> ClusteringResult:
    """Cluster all vectors that have exactly the given dimensions and only finite components. Others are left out.

    The centroids start as the vectors with the smallest SHA-256 of ``<seed>:<key>``, in that order. Null keys come
    last, and equal keys go by their vectors. With fewer vectors than clusters there is one centroid for each, and an
    empty table has none. A round gives each vector to the nearest centroid, on a tie to the one with the smaller
    number, and moves each centroid to the floor of its vectors' mean; one without vectors stays. After the last round
    the vectors are assigned once more.

    Given the centroids of an earlier clustering as ``start``, the rounds go on from those, and the clusters keep their
    numbers. With no rounds, that just places new vectors in the known clusters.

    Repeated rows each count and are each returned. A scaled component beyond the range of a long counts as the end of
    that range. A distance that does not fit a long is compared exactly all the same, and reported as null.
    """
    if start is not None:
        start = _validate_centroids(start, settings)
    points = materialize(
        _quantise_vectors(
            rows.select(col(key).alias("key"), col(vector).alias("vector")), settings
        )
    )
    centroids = _init_centroids(points, settings) if start is None else start
    for _ in range(settings.rounds):
        centroids, earlier = _update_centroids(points, centroids), centroids
        if np.array_equal(centroids, earlier):
            break
    return ClusteringResult(
        materialize(_assign_clusters(points, centroids)).withColumnRenamed("key", key),
        centroids,
    )


def _quantise_vectors(rows: DataFrame, settings: KMeansConfig) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < float("inf"))

    vector = col("vector").cast("array<double>")
    usable = rows.where(
        (F.size(vector) == settings.dimensions) & forall(vector, is_finite)
    )
    point = transform(vector, lambda component: floor(component * settings.scale))
    return usable.select("key", point.alias("point"))


def _init_centroids(points: DataFrame, settings: KMeansConfig) -> np.ndarray:
    draw = sha2(concat(lit(f"{settings.seed}:"), col("key").cast("string")), 256)
    drawn = (
        points.orderBy(draw.asc_nulls_last(), "point")
        .limit(settings.clusters)
        .toArrow()
    )
    return _to_matrix(drawn["point"].combine_chunks(), settings.dimensions)


def _validate_centroids(given: ArrayLike, settings: KMeansConfig) -> np.ndarray:
    centroids = np.asarray(given)
    fits = (
        centroids.shape[1:] == (settings.dimensions,)
        and 0 < len(centroids) <= settings.clusters
    )
    if not fits or centroids.dtype.kind != "i":
        raise ValueError(
            f"Start from 1 to {settings.clusters} centroids of {settings.dimensions} whole numbers each"
        )
    return centroids.astype(np.int64)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        sizes = np.zeros(len(centroids), np.int64)
        for _, block in _iter_point_blocks(batches, centroids):
            nearest, _ = find_nearest_centroids(block, centroids)
            order = np.argsort(nearest)
            used, starts, counts = np.unique(
                nearest[order], return_index=True, return_counts=True
            )
            sums[used] += np.add.reduceat(block[order], starts).astype(object)
            sizes[used] += counts
        cells = np.flatnonzero(sizes.repeat(dimensions))
        totals = pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": cells, "total": totals, "size": sizes[cells // dimensions]}
        )

    total, size = F.sum("total"), F.sum("size")
    means = (
        points.select("point")
        .mapInArrow(add_up, "cell long, total decimal(38,0), size long")
        .groupBy("cell")
        .agg(call_function("div", total - pmod(total, size), size).alias("mean"))
        .toArrow()
    )
    moved = centroids.copy()
    moved.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return moved


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _iter_point_blocks(batches, centroids):
            nearest, distances = find_nearest_centroids(block, centroids)
            distances = (
                _to_int64_array(distances) if distances.dtype == object else distances
            )
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "cluster": nearest.astype(np.int32),
                    "distance": distances,
                }
            )

    schema = (
        StructType([points.schema["key"]])
        .add("cluster", IntegerType())
        .add("distance", LongType())
    )
    return points.mapInArrow(assign, schema)


def find_nearest_centroids(
    block: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The number of the first nearest centroid of each row of ``block``, and the squared distance from it."""
    distances = np.zeros((len(block), len(centroids)), block.dtype)
    for components, targets in zip(block.T, centroids.astype(block.dtype).T):
        values, codes = np.unique(components, return_inverse=True)
        table = (values[:, None] - targets) ** 2
        distances += table.take(codes, axis=0)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(block)), nearest]


def _iter_point_blocks(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Short runs of rows with their points, as Python's unbounded integers if 64 bits might overflow."""
    clusters, dimensions = centroids.shape
    length = DISTANCES_AT_ONCE // (clusters + 1) + 1
    for batch in batches:
        for start in range(0, len(batch), length):
            rows = batch.slice(start, length)
            block = _to_matrix(rows["point"], dimensions)
            reach = sum(
                max(int(part.max()), -int(part.min())) for part in (block, centroids)
            )
            yield rows, (
                block if dimensions * reach**2 <= LONG_MAX else block.astype(object)
            )


def _to_matrix(points: pa.ListArray, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, dimensions)


def _to_int64_array(numbers) -> pa.Array:
    return pa.array(
        [number if number <= LONG_MAX else None for number in numbers], pa.int64()
    )
