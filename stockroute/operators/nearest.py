"""An exact nearest-neighbour join by great-circle distance."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stockroute.functions.geo import AXES, great_circle_distance, round_to_metres
from stockroute.operators.frames import union_by_name
from stockroute.storage import materialize

# Cells with more targets than the threshold are split into CELL_SUBDIVISIONS parts per axis, down to the minimum width.
DENSE_CELL_THRESHOLD = 128
CELL_SUBDIVISIONS = 4
MIN_CELL_WIDTH_M = 1e-4

# Allows for floating-point error in distance lower bounds.
DISTANCE_TOLERANCE_M = 1e-6

MAX_ID = 2**63 - 1


def find_nearest_within_radius(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: int,
    dense_cell_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the nearest ``target`` and its ``distance_m`` for each query point that has one within ``radius_m``.

    ``queries`` has the id column ``seeker`` and ``targets`` has the id column ``target``. Both have Cartesian ``x``,
    ``y`` and ``z`` coordinates. Distances are compared in whole metres, and ties are broken by the lowest target id.

    Targets are indexed in a 3D grid. Each query prunes the cells that cannot improve on its best match so far, and
    dense cells are subdivided before their targets are compared. A query is therefore compared with the targets of
    only a few cells, even under heavy skew such as a third of all targets being in one town.
    """
    cell_width = 2.0 * (radius_m + 1)
    points = materialize(
        targets.groupBy(*AXES)
        .agg(F.min("target").alias("target"))
        .select(struct("*").alias("point"))
    )
    neighbour_cells = [
        xxhash64(
            *[
                floor(col(axis) / cell_width - 0.5) + offset
                for axis, offset in zip(AXES, offsets)
            ]
        )
        for offsets in product((0, 1), repeat=len(AXES))
    ]
    initial_bound = _offer(lit(radius_m), lit(MAX_ID))
    query_cells = queries.select(
        "seeker",
        *AXES,
        initial_bound.alias("to_beat"),
        explode(array(*neighbour_cells)).alias("cell"),
    )

    candidate_dfs = []
    while True:
        points = points.withColumn("cell", _grid_cell_id(cell_width))
        cells = _summarise_cells(points, cell_width)
        should_subdivide = (col("size") > dense_cell_threshold) & lit(
            cell_width > MIN_CELL_WIDTH_M
        )
        if cells.where(should_subdivide).isEmpty():
            candidate_dfs.append(query_cells.join(points, "cell"))
            break
        cells = materialize(cells)
        candidate_cells = materialize(
            _prune_candidate_cells(query_cells.join(cells, "cell"))
        )
        unresolved_cells = candidate_cells.where(~col("settled")).drop("point")
        candidate_dfs += [
            candidate_cells.where("settled"),
            unresolved_cells.where(~should_subdivide).join(points, "cell"),
        ]
        dense_cells = unresolved_cells.join(cells.where(should_subdivide), "cell")
        query_cells = dense_cells.select(
            "seeker", *AXES, "to_beat", explode("parts").alias("cell")
        )
        points = materialize(
            points.join(dense_cells.select("cell").distinct(), "cell", "left_semi")
        )
        cell_width /= CELL_SUBDIVISIONS

    candidate = _offer(_distance_to_point(), col("point.target"))
    matches_df = union_by_name(
        df.where(candidate <= col("to_beat")).select("seeker", candidate.alias("offer"))
        for df in candidate_dfs
    )
    return (
        matches_df.groupBy("seeker")
        .agg(F.min("offer").alias("best"))
        .select("seeker", "best.target", "best.distance_m")
    )


def _grid_cell_id(cell_width: float) -> Column:
    """Hash a point's grid cell. Collisions only merge cells, which is safe as all bounds are computed from the points."""
    return xxhash64(*[floor(col(f"point.{axis}") / cell_width) for axis in AXES])


def _distance_to_point() -> Column:
    return great_circle_distance(*[col(axis) - col(f"point.{axis}") for axis in AXES])


def _distance_to_box() -> Column:
    def axis_distance(axis: str) -> Column:
        return greatest(
            col(f"low.{axis}") - col(axis), col(axis) - col(f"high.{axis}"), lit(0.0)
        )

    return great_circle_distance(*map(axis_distance, AXES)) - DISTANCE_TOLERANCE_M


def _offer(distance: Column, target: Column) -> Column:
    return struct(
        round_to_metres(distance).cast("long").alias("distance_m"),
        target.alias("target"),
    )


def _summarise_cells(points: DataFrame, cell_width: float) -> DataFrame:
    """Return each cell's point count, lowest-id target, bounding box and non-empty subcells."""
    return points.groupBy("cell").agg(
        count("*").alias("size"),
        min_by("point", "point.target").alias("point"),
        struct(*[F.min(f"point.{axis}").alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(f"point.{axis}").alias(axis) for axis in AXES]).alias("high"),
        collect_set(_grid_cell_id(cell_width / CELL_SUBDIVISIONS)).alias("parts"),
    )


def _prune_candidate_cells(query_cells: DataFrame) -> DataFrame:
    """Drop cells that cannot hold a query's nearest target. A cell is ``settled`` if its lowest id is its best match."""
    lower_bound = col("at_best")
    upper_bound = col("certain")
    min_target_id = col("point.target")
    return (
        query_cells.withColumn("at_best", _offer(_distance_to_box(), min_target_id))
        .where(lower_bound <= col("to_beat"))
        .withColumn("certain", _offer(_distance_to_point(), min_target_id))
        .withColumn(
            "to_beat",
            least("to_beat", F.min(upper_bound).over(Window.partitionBy("seeker"))),
        )
        .where(lower_bound <= col("to_beat"))
        .select(
            "seeker",
            *AXES,
            "to_beat",
            "cell",
            "size",
            "point",
            (lower_bound == upper_bound).alias("settled"),
        )
    )
