"""Order each group's stops with the greedy nearest-neighbour heuristic."""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    lit,
    max_by,
    min_by,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from stockroute.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    great_circle_distance,
    round_to_metres,
)
from stockroute.operators.frames import spread, union_by_name
from stockroute.operators.groups import join_aggregates, find_oversized_groups
from stockroute.operators.sequences import add_row_number
from stockroute.sources.schemas import ID, record
from stockroute.storage import materialize, replace_materialized

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STOPS_PER_TASK = 20_000
CELL_WIDTH_M = 5_000
STAGES_PER_COMPACTION = 16


def plan_nearest_neighbour_walks(
    stops: DataFrame, key: Sequence[str], limit: int = STOPS_PER_TASK
) -> DataFrame:
    """Return the ``stop_no`` and ``leg_m`` of each ``stop`` on a walk that starts at its group's lowest stop id.

    ``stops`` must have the ``key`` columns, ``stop`` and Cartesian ``x``, ``y`` and ``z``. Distances are compared in
    whole metres, and ties are broken by the lowest stop id.

    A task holds at most ``limit`` stops of a group. Larger groups are processed in stages: each stage fetches the stops
    nearest to the current position and extends the walk until a stop that was not fetched could be the next one.
    """
    stops = materialize(stops.select(*key, "stop", *AXES))
    oversized = find_oversized_groups(stops, key, limit)
    if oversized.isEmpty():
        return _plan_walks_in_one_pass(stops, key)
    small_groups, large_groups = (
        join_aggregates(stops, oversized, key, how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [
            _plan_walks_in_one_pass(small_groups, key),
            *_plan_walks_in_stages(large_groups, key, limit),
        ]
    )


def _collect_sorted_stops() -> Column:
    return sort_array(collect_list(struct("stop", *AXES))).alias("stops")


def _plan_walks_in_one_pass(stops: DataFrame, key: Sequence[str]) -> DataFrame:
    groups = spread(stops, *key).groupBy(*key).agg(_collect_sorted_stops())
    return _run_walks(
        groups.withColumns(
            {"start": get("stops", 0), "visited": lit(0), "horizon": lit(math.inf)}
        ),
        key,
    )


def _plan_walks_in_stages(
    stops: DataFrame, key: Sequence[str], limit: int
) -> list[DataFrame]:
    """Materialize the stops once, sorted by grid cell, and walk in stages that each read only those within ``reach``."""
    stops = materialize(
        stops.orderBy(*[floor(col(axis) / CELL_WIDTH_M) for axis in AXES], "stop")
    )
    start_points = stops.groupBy(*key).agg(
        min_by(struct(*AXES), "stop").alias("start"), count("*").alias("total")
    )
    positions = materialize(
        start_points.withColumns({"visited": lit(0), "reach": lit(float(CELL_WIDTH_M))})
    )
    num_fetched = count("*")
    max_distance = F.max("distance")
    horizon = when(num_fetched == col("total") - col("visited"), math.inf).when(
        num_fetched == limit, max_distance - 1
    )
    stages = []
    while not positions.isEmpty():
        candidates = _find_nearby_stops(stops, positions, key)
        if stages:
            candidates = join_aggregates(
                candidates, union_by_name(stages), [*key, "stop"], "left_anti"
            )
        nearest = add_row_number(candidates, key, ["distance", "stop"], "place").where(
            col("place") <= limit
        )
        groups = nearest.groupBy(*positions.columns)
        visited = materialize(
            _run_walks(
                groups.agg(
                    _collect_sorted_stops(),
                    horizon.otherwise(col("reach")).alias("horizon"),
                ),
                key,
            )
        )
        stages = (
            [*stages, visited]
            if len(stages) < STAGES_PER_COMPACTION
            else [materialize(union_by_name([*stages, visited]))]
        )
        positions = replace_materialized(
            positions, _advance_positions(positions, nearest, visited, key, limit)
        )
    return stages


def _find_nearby_stops(
    stops: DataFrame, positions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stops near each walk, with their ``distance``. A bounding-box filter lets the scan skip other cells."""
    margin = col("reach") + 1
    start_coords = [col(f"start.{axis}") for axis in AXES]
    bounding_box = positions.agg(
        *[array(F.min(start - margin), F.max(start + margin)) for start in start_coords]
    ).first()
    for axis, (low, high) in zip(AXES, bounding_box):
        stops = stops.where(col(axis).between(low, high))
    distance = round_to_metres(
        great_circle_distance(
            *[col(axis) - start for axis, start in zip(AXES, start_coords)]
        )
    )
    return (
        join_aggregates(stops, positions, key)
        .withColumn("distance", distance)
        .where("distance <= reach")
    )


def _advance_positions(
    positions: DataFrame,
    nearest: DataFrame,
    visited: DataFrame,
    key: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the unfinished walks' positions after a stage, widening the search radius if under ``limit`` stops were found."""
    progress = (
        join_aggregates(nearest, visited, [*key, "stop"], "left")
        .groupBy(*key)
        .agg(
            max_by(struct(*AXES), "stop_no").alias("new_start"),
            F.max("stop_no").alias("new_visited"),
            when(count("*") == limit, 2.0 * F.max("distance") + 1).alias("new_reach"),
        )
    )
    fallbacks = {
        "start": col("start"),
        "visited": col("visited"),
        "reach": 8 * col("reach"),
    }
    updated = join_aggregates(positions, progress, key, "left")
    updated = updated.withColumns(
        {name: coalesce(f"new_{name}", value) for name, value in fallbacks.items()}
    )
    return updated.where("visited < total").select(*positions.columns)


def _run_walks(groups: DataFrame, key: Sequence[str]) -> DataFrame:
    coordinates = concat(*[f"stops.{axis}" for axis in AXES])
    walk = _greedy_walk_batch(
        "stops.stop", coordinates, array(*[f"start.{axis}" for axis in AXES]), "horizon"
    )
    return (
        groups.select(*key, "visited", walk.alias("walk"))
        .select(
            *key,
            "visited",
            posexplode(arrays_zip("walk.stop", "walk.leg_m")).alias("steps", "step"),
        )
        .select(
            *key,
            "step.stop",
            (col("visited") + col("steps") + 1).alias("stop_no"),
            "step.leg_m",
        )
    )


@pandas_udf(record(stop=ArrayType(ID), leg_m=ArrayType(ID)))
def _greedy_walk_batch(
    stops: pd.Series, coordinates: pd.Series, starts: pd.Series, horizons: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(_greedy_walk, stops, coordinates, starts, horizons),
        columns=["stop", "leg_m"],
    )


def _greedy_walk(
    stops: np.ndarray, coordinates: np.ndarray, start: np.ndarray, horizon: float
) -> tuple[list, list]:
    """Greedily visit ``stops`` (sorted ascending) from ``start``. All other stops must be over ``horizon`` metres away."""
    diameter = 2 * EARTH_RADIUS_M

    def to_arc_metres(squared_chord: float) -> float:
        return diameter * math.asin(min(1.0, math.sqrt(squared_chord) / diameter))

    xs, ys, zs = np.array(coordinates).reshape(3, -1)
    position, distance_from_start = start, 0.0
    path, legs = [], []
    for _ in stops:
        squared_chords = (
            (xs - position[0]) ** 2 + (ys - position[1]) ** 2 + (zs - position[2]) ** 2
        )
        min_squared_chord = squared_chords.min()
        leg = math.floor(to_arc_metres(min_squared_chord) + 0.5)
        if distance_from_start > 0 and distance_from_start + leg + 1 > horizon:
            break
        tie_threshold = (
            diameter * math.sin(min(math.pi / 2, (leg + 0.5) / diameter))
        ) ** 2
        next_idx = (squared_chords <= max(min_squared_chord, tie_threshold)).argmax()
        path.append(stops[next_idx])
        legs.append(leg)
        position = (xs[next_idx], ys[next_idx], zs[next_idx])
        distance_from_start = to_arc_metres(math.dist(position, start) ** 2)
        xs[next_idx] = math.inf
    return path, legs
