"""Cluster agents into compact delivery zones by running k-means on their coordinates."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    expr,
    struct,
    transform,
    try_divide,
    var_pop,
)
from pyspark.sql.types import ArrayType

from stockroute.models.store import Model, ModelStore
from stockroute.plans.partners.agents import get_geolocated_partners
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import DOUBLE, INTEGER, record
from stockroute.storage import materialize

ZONE_SCHEMA = record(zone_no=INTEGER, centre_latitude=DOUBLE, centre_longitude=DOUBLE)
NUM_ZONES = 20
POINTS_PER_TASK = 100_000
MIN_TASKS = 4
SEED = 1


def _nearest_zone(centroids: list[list[float]]) -> Column:
    """Return the nearest zone as a struct. There are few centroids, so they are inlined in the plan as literals."""
    zones_sql = ", ".join(
        f"({zone_no}, {lat!r}D, {lon!r}D)"
        for zone_no, (lat, lon) in enumerate(centroids, start=1)
    )
    zones_array = expr(f"array({zones_sql})").cast(ArrayType(ZONE_SCHEMA))

    def with_distance(zone: Column) -> Column:
        dlat = col("latitude") - zone["centre_latitude"]
        dlon = col("longitude") - zone["centre_longitude"]
        return struct((dlat * dlat + dlon * dlon).alias("squared"), zone.alias("zone"))

    return array_min(transform(zones_array, with_distance))["zone"]


def fit_zones(points: DataFrame, zones: int) -> Model:
    """Fit up to ``zones`` centroids, sorted south to north, dropping any with no assigned points."""
    num_points = points.count()
    if num_points == 0:
        return Model({"centres": []})
    # Initialisation samples each partition, so partitioning must depend only on the data, not on files or cluster size.
    num_partitions = max(MIN_TASKS, math.ceil(num_points / POINTS_PER_TASK))
    features_df = (
        points.repartition(num_partitions, "agent_id")
        .sortWithinPartitions("agent_id")
        .select(array_to_vector(array("latitude", "longitude")).alias("features"))
    )
    kmeans_model = KMeans(k=zones, seed=SEED, initSteps=3, maxIter=20).fit(
        materialize(features_df)
    )
    # Round to about a metre to remove floating-point differences caused by task completion order.
    centroids = sorted(
        centroid.round(5).tolist() for centroid in kmeans_model.clusterCenters()
    )
    assigned_zones = points.agg(
        collect_set(_nearest_zone(centroids)["zone_no"])
    ).first()[0]
    return Model(
        {"centres": [centroids[zone_no - 1] for zone_no in sorted(assigned_zones)]}
    )


def _compute_unexplained_variance(zoned: DataFrame) -> dict:
    """Return the row count and the within-cluster variance as a fraction of the total variance."""
    within_variance = avg(
        sum(
            F.pow(col(axis) - col(f"centre_{axis}"), 2)
            for axis in ("latitude", "longitude")
        )
    )
    variance_ratio = try_divide(
        within_variance, var_pop("latitude") + var_pop("longitude")
    )
    return (
        zoned.agg(count("*").alias("rows"), variance_ratio.alias("spread_left"))
        .first()
        .asDict()
    )


def delivery_zones(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    zones: int = NUM_ZONES,
) -> DataFrame:
    """Cluster geolocated agents into at most ``zones`` compact zones, as a basis for replanning depots and routes."""
    model_store = ModelStore(spark, output, "delivery_zones")
    agents = get_geolocated_partners(Erp.open(spark, source)).where("is_agent")
    points = materialize(
        agents.select(col("partner_id").alias("agent_id"), "latitude", "longitude")
    )
    model_store.save(fit_zones(points, zones))
    zoned = points.withColumn(
        "zone", _nearest_zone(model_store.load().parameters["centres"])
    )
    return model_store.record(
        zoned.select(*points.columns, "zone.*"), _compute_unexplained_variance
    )
