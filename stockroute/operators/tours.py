"""Capacitated vehicle routing: plan short round trips from a depot.

Each drop starts as its own tour. A sweep partitions a depot's tours by bearing into sectors of bounded size (Gillett and
Miller, 1974), and each sector is re-optimized with the savings algorithm (Clarke and Wright, 1964), single-drop
relocation and 2-opt. The sweep is repeated with rotated sector boundaries until the total distance stops improving.

A group with few sectors runs all its sweeps in a single task. A larger group is repartitioned by sector on every
sweep. Both strategies produce the same tours.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_prepend,
    arrays_zip,
    atan2,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from stockroute.functions.geo import AXES, EARTH_RADIUS_M
from stockroute.operators.frames import spread, union_by_name
from stockroute.operators.groups import join_aggregates
from stockroute.operators.sequences import Sequences
from stockroute.session import get_fixed_partition_count
from stockroute.sources.schemas import COUNT, INTEGER, record
from stockroute.storage import materialize

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DROPS_PER_SECTOR = 1_000
SECTORS_PER_TASK = 20
GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))

# A group has converged after this many consecutive sweeps that each save less than this fraction of its distance.
MAX_SWEEPS_WITHOUT_IMPROVEMENT = 4
MIN_IMPROVEMENT = 1e-4

# Distances and pairs are processed in blocks that fit in the CPU cache. Block sizes do not affect the results.
ROWS_PER_BLOCK = 32
PAIRS_PER_BLOCK = 128
DROPS_PER_RING = 50

STOP_SCHEMA = record(
    vehicle_no=INTEGER, stop_no=INTEGER, leg_m=COUNT, tour_m=COUNT, return_m=COUNT
)


def plan_tours(
    drops: DataFrame,
    key: Sequence[str],
    capacity: int | Column,
    sector_size: int = DROPS_PER_SECTOR,
) -> DataFrame:
    """Assign each drop to a tour and return its ``vehicle_no``, ``stop_no``, ``leg_m`` and round-trip ``tour_m``.

    ``return_m`` is the distance back to the depot for a tour's last drop, and 0 for all other drops.

    ``drops`` must have the ``key`` columns, a ``drop_id``, an integer ``size``, Cartesian ``x``, ``y`` and ``z``, and a
    ``depot`` struct with the same axes, constant within a group. ``capacity`` is a number or an expression over the key.
    A drop that exceeds it gets its own tour. A sector holds at most ``sector_size`` drops plus one additional tour.
    """
    drops = materialize(drops.select(*key, "drop_id", "size", *AXES, "depot"))
    drops_per_task = SECTORS_PER_TASK * sector_size
    group_sizes = materialize(drops.groupBy(*key).agg(F.count("*").alias("group_size")))
    drops = join_aggregates(drops, group_sizes, key)
    fits_in_task = col("group_size") <= drops_per_task
    small_group_drops, num_large_groups = group_sizes.agg(
        F.sum(when(fits_in_task, col("group_size"))), count_if(~fits_in_task)
    ).first()
    num_tasks = max(
        get_fixed_partition_count(drops.sparkSession),
        math.ceil((small_group_drops or 0) / drops_per_task),
    )
    plans = [
        _plan_within_tasks(
            drops.where(fits_in_task), key, capacity, sector_size, num_tasks
        )
    ]
    if num_large_groups:
        plans.append(
            _plan_across_tasks(drops.where(~fits_in_task), key, capacity, sector_size)
        )
    return union_by_name(plans)


def _plan_within_tasks(
    drops: DataFrame,
    key: Sequence[str],
    capacity: int | Column,
    sector_size: int,
    num_tasks: int,
) -> DataFrame:
    """Plan each group in a single task, with one shuffle regardless of the number of sweeps.

    Tasks get roughly equal numbers of drops. The largest groups take longest, so they are scheduled first.
    """
    id_cols = [*key, "drop_id"]
    stop_cols = STOP_SCHEMA.names

    def plan_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("drop_id", "size", *AXES)]
        )
        coords, depot_coords = (
            np.array([group[prefix + axis].to_numpy() for axis in AXES])
            for prefix in ("", "depot_")
        )
        tours, legs = _sweep_until_converged(
            depot_coords[:, 0],
            coords,
            group["size"].to_numpy(),
            group["payload"][0].as_py(),
            sector_size,
        )
        ordered_drops = group.select(id_cols).take(np.concatenate(tours))
        return pa.table(
            [*ordered_drops.columns, *_build_stop_columns(legs)],
            names=[*id_cols, *stop_cols],
        )

    depot_cols = [col(f"depot.{axis}").alias(f"depot_{axis}") for axis in AXES]
    flattened = drops.select(
        *id_cols,
        "group_size",
        "size",
        *AXES,
        *depot_cols,
        lit(capacity).alias("payload"),
    )
    groups = flattened.repartitionByRange(num_tasks, desc("group_size"), *key).groupBy(
        "group_size", *key
    )
    return materialize(
        groups.applyInArrow(
            plan_group, StructType([*drops.select(id_cols).schema, *STOP_SCHEMA])
        )
    )


def _sweep_until_converged(
    depot: np.ndarray,
    coords: np.ndarray,
    sizes: np.ndarray,
    capacity: int,
    sector_size: int,
) -> tuple:
    """Run sweeps on one group until it converges, and return its tours and their leg distances."""
    tours = [[drop] for drop in range(len(sizes))]
    stalled_sweeps = 0
    two_opt_cache = {}
    for sweep in count():
        sectors = _split_into_sectors(
            tours, depot, coords, sector_size, sweep * GOLDEN_ANGLE
        )
        tours, legs, total_m, saved_m = [], [], 0, 0
        for sector in sectors:
            drops = np.fromiter(chain(*sector), int)
            stop_counts = np.fromiter(map(len, sector), int)
            coordinates = np.column_stack([depot, coords[:, drops]]).ravel()
            new_tours, new_legs, sector_m, sector_saved_m = _plan_sector(
                coordinates, sizes[drops], stop_counts, capacity, two_opt_cache
            )
            point_to_drop = [None, *drops.tolist()]
            tours += [[point_to_drop[point] for point in tour] for tour in new_tours]
            legs = legs + new_legs
            total_m = total_m + sector_m
            saved_m = saved_m + sector_saved_m
        stalled_sweeps = (
            0 if saved_m > MIN_IMPROVEMENT * total_m else stalled_sweeps + 1
        )
        if len(sectors) == 1 or stalled_sweeps == MAX_SWEEPS_WITHOUT_IMPROVEMENT:
            return tours, legs


def _split_into_sectors(
    tours: list,
    depot: np.ndarray,
    coords: np.ndarray,
    sector_size: int,
    start_bearing: float,
) -> list:
    """Split one group's tours in memory into the same sectors as ``_run_sweep``."""
    drops = np.fromiter(chain(*tours), int)
    stop_counts = np.fromiter(map(len, tours), int)
    tour_ids = np.repeat(np.arange(len(tours)), stop_counts)
    east, north = _direction_from_depot(
        depot, [np.bincount(tour_ids, axis[drops]) for axis in coords]
    )
    sweep_order = np.lexsort(
        (list(map(min, tours)), (np.arctan2(east, north) - start_bearing) % math.tau)
    )
    boundaries = (
        np.flatnonzero(np.diff((stop_counts[sweep_order].cumsum() - 1) // sector_size))
        + 1
    )
    return [
        sorted(tours[tour_id] for tour_id in sector.tolist())
        for sector in np.split(sweep_order, boundaries)
    ]


def _build_stop_columns(legs: list[list[int]]) -> list[np.ndarray]:
    """Build the ``STOP_SCHEMA`` columns from the leg distances of each tour in a group."""
    stop_counts = np.fromiter(map(len, legs), int) - 1
    vehicle_idx = np.repeat(np.arange(len(legs)), stop_counts)
    stop_no = (
        np.arange(len(vehicle_idx))
        - (stop_counts.cumsum() - stop_counts)[vehicle_idx]
        + 1
    )
    leg_m = np.fromiter(
        chain.from_iterable(tour_legs[:-1] for tour_legs in legs), np.int64
    )
    tour_m, return_m = np.array(
        [(sum(tour_legs), tour_legs[-1]) for tour_legs in legs], np.int64
    )[vehicle_idx].T
    return [
        np.int32(vehicle_idx + 1),
        np.int32(stop_no),
        leg_m,
        tour_m,
        return_m * (stop_no == stop_counts[vehicle_idx]),
    ]


def _direction_from_depot(depot: Sequence, position: Sequence) -> tuple:
    """Return a position's east and north offsets from the depot, up to a common factor. Accepts columns or arrays."""
    (up_x, up_y, up_z), (x, y, z) = (axis / EARTH_RADIUS_M for axis in depot), position
    return up_x * y - up_y * x, z * (up_x * up_x + up_y * up_y) - up_z * (
        up_x * x + up_y * y
    )


def _plan_across_tasks(
    drops: DataFrame, key: Sequence[str], capacity: int | Column, sector_size: int
) -> DataFrame:
    """Plan groups of any size by distributing the sectors of each sweep across tasks."""
    single_drop_tour = array(struct("drop_id", "size", *AXES))
    tours = drops.select(
        *key, "depot", lit(0).alias("idle"), single_drop_tour.alias("tour")
    )
    converged = []
    for sweep in count():
        sectors = materialize(
            _run_sweep(tours, key, capacity, sector_size, sweep * GOLDEN_ANGLE)
        )
        stalled_sweeps = when(
            F.sum("saved_m") > MIN_IMPROVEMENT * F.sum("total_m"), 0
        ).otherwise(F.max("idle") + 1)
        # A single-sector group has no boundaries to rotate, so it needs no further sweeps.
        active_groups = sectors.groupBy(*key).agg(
            stalled_sweeps.alias("idle"), F.count("*").alias("sectors")
        )
        active_groups = active_groups.where(
            (col("sectors") > 1) & (col("idle") < MAX_SWEEPS_WITHOUT_IMPROVEMENT)
        )
        if active_groups.isEmpty():
            return _explode_stops(union_by_name([*converged, sectors]), key)
        converged.append(
            materialize(join_aggregates(sectors, active_groups, key, "left_anti"))
        )
        remaining = join_aggregates(sectors.drop("idle"), active_groups, key)
        tours = remaining.select(*key, "depot", "idle", explode("tours").alias("tour"))


def _run_sweep(
    tours: DataFrame,
    key: Sequence[str],
    capacity: int | Column,
    sector_size: int,
    start_bearing: float,
) -> DataFrame:
    """Split each group into sectors of whole tours, from ``start_bearing``, and re-optimize each sector's ``tours``."""
    coord_sums = [
        aggregate(f"tour.{axis}", lit(0.0), lambda acc, value: acc + value)
        for axis in AXES
    ]
    bearing = atan2(
        *_direction_from_depot([col(f"depot.{axis}") for axis in AXES], coord_sums)
    )
    with_bearing = tours.withColumns(
        {
            "bearing": pmod(bearing - start_bearing, math.tau),
            "first": array_min("tour.drop_id"),
        }
    )
    ordered = (
        Sequences.of(with_bearing, key, ["bearing", "first"])
        .running_sums(drops_so_far=size("tour"))
        .rows
    )

    coordinates = concat(
        *[array_prepend(f"drops.{axis}", col(f"depot.{axis}")) for axis in AXES]
    )
    plan = _plan_sectors(
        coordinates,
        "drops.size",
        transform("tours", lambda tour: size(tour)),
        lit(capacity),
    )
    new_tours = transform(
        "plan.tours",
        lambda tour: transform(tour, lambda point: element_at("drops", point)),
    )
    return (
        spread(
            ordered.withColumn("sector", ceil(col("drops_so_far") / sector_size)),
            *key,
            "sector",
        )
        .groupBy(*key, "sector", "depot", "idle")
        .agg(sort_array(collect_list("tour")).alias("tours"))
        .withColumn("drops", flatten("tours"))
        .withColumn("plan", plan)
        .select(
            *key,
            "sector",
            "depot",
            "idle",
            new_tours.alias("tours"),
            "plan.legs",
            "plan.total_m",
            "plan.saved_m",
        )
    )


def _explode_stops(sectors: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode sectors into one row per drop. Vehicles are numbered from per-sector counts, keeping the window small."""
    vehicle_counts = sectors.select(*key, "sector", size("legs").alias("vehicles"))
    vehicle_offset = F.sum("vehicles").over(
        Window.partitionBy(*key).orderBy("sector")
    ) - col("vehicles")
    return (
        join_aggregates(
            sectors,
            vehicle_counts.withColumn("earlier", vehicle_offset),
            [*key, "sector"],
        )
        .select(
            *key,
            "earlier",
            posexplode(arrays_zip("tours", "legs")).alias("number", "trip"),
        )
        .withColumn(
            "tour_m",
            aggregate("trip.legs", lit(0).cast(COUNT), lambda acc, leg: acc + leg),
        )
        .select("*", posexplode("trip.tours.drop_id").alias("place", "drop_id"))
        .selectExpr(
            *key,
            "drop_id",
            "int(earlier + number + 1) AS vehicle_no",
            "place + 1 AS stop_no",
            "trip.legs[place] AS leg_m",
            "tour_m",
            "if(place + 2 = size(trip.legs), trip.legs[place + 1], 0) AS return_m",
        )
    )


@pandas_udf(
    record(
        tours=ArrayType(ArrayType(INTEGER)),
        legs=ArrayType(ArrayType(COUNT)),
        total_m=COUNT,
        saved_m=COUNT,
    )
)
def _plan_sectors(
    coordinates: pd.Series, sizes: pd.Series, stops: pd.Series, capacities: pd.Series
) -> pd.DataFrame:
    plans = map(_plan_sector, coordinates, sizes, stops, capacities)
    return pd.DataFrame(plans, columns=["tours", "legs", "total_m", "saved_m"])


def _plan_sector(
    coordinates: np.ndarray,
    sizes: np.ndarray,
    stops: np.ndarray,
    capacity: int,
    known: dict | None = None,
) -> tuple:
    """Run local search on both a new savings plan and the current tours, and return the shorter result.

    Point 0 is the depot, followed by the drops in tour order. ``stops`` is the number of drops in each tour. The current
    tours are single drops or come from an earlier sweep, so they need 2-opt only if they change. Many new tours recur
    in later sweeps, so ``known`` caches the 2-opt order for each sequence of coordinates.
    """
    # Reindex the drops by size so that the few that fit into a nearly full tour are contiguous.
    original_idx = np.append(0, np.argsort(sizes) + 1)
    points = np.argsort(original_idx)[1:]
    coords = coordinates.reshape(3, -1).take(original_idx, axis=1)
    metres, sizes, capacity = (
        _build_distance_matrix(coords),
        np.append(0, sizes)[original_idx],
        int(capacity),
    )
    known = {} if known is None else known

    def get_leg_distances(plan: list) -> list[int]:
        path = _flatten_tours(plan)
        return metres[path[:-1], path[1:]].tolist()

    def apply_two_opt(tour: list[int]) -> list[int]:
        cache_key = coords.take(tour, axis=1).tobytes()
        if cache_key not in known:
            known[cache_key] = _untangle(tour, metres)
        return [tour[position] for position in known[cache_key]]

    def improve_plan(plan: list) -> tuple[list[list[int]], list[int]]:
        plan = _relocate_drops(plan, metres, sizes, capacity)
        plan = [
            tour if tuple(tour) in already_optimized else apply_two_opt(tour)
            for tour in plan
        ]
        return plan, get_leg_distances(plan)

    current_plan = _pieces(points.tolist(), stops.tolist())
    already_optimized = set(map(tuple, current_plan))
    plans = [
        _merge_tours_by_savings(metres, sizes, capacity, points),
        *([current_plan] if stops.max() > 1 else []),
    ]
    best_plan, legs = min(map(improve_plan, plans), key=lambda result: sum(result[1]))
    tours = _pieces(original_idx[list(chain(*best_plan))].tolist(), map(len, best_plan))
    return (
        tours,
        _pieces(legs, [len(tour) + 1 for tour in best_plan]),
        sum(legs),
        sum(get_leg_distances(current_plan)) - sum(legs),
    )


def _pieces(values: list, lengths: Iterable[int]) -> list[list]:
    return [
        values[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
    ]


def _build_distance_matrix(coords: np.ndarray) -> np.ndarray:
    """Return pairwise great-circle distances in whole metres. Only one triangle is computed, then mirrored."""
    num_points = coords.shape[1]
    diameter = 2 * EARTH_RADIUS_M
    metres = np.empty((num_points, num_points), np.int32)
    buffer = np.empty(3 * ROWS_PER_BLOCK * num_points)
    # The dot product of (a, 1) and (1, -b) is exactly a - b, and is faster than a NumPy broadcast subtraction.
    left = np.stack([coords, np.ones_like(coords)], axis=2)
    right = np.stack([np.ones_like(coords), -coords], axis=1)
    needs_clipping = np.ptp(coords, axis=1).sum() > EARTH_RADIUS_M
    for start in range(0, num_points, ROWS_PER_BLOCK):
        end = min(start + ROWS_PER_BLOCK, num_points)
        deltas = buffer[: 3 * (end - start) * end].reshape(3, -1, end)
        dist, dy_squared, dz_squared = np.square(
            np.matmul(left[:, start:end], right[:, :, :end], out=deltas), out=deltas
        )
        dist += dy_squared
        dist += dz_squared
        np.divide(np.sqrt(dist, out=dist), diameter, out=dist)
        if needs_clipping:
            np.minimum(dist, 1, out=dist)
        np.multiply(np.arcsin(dist, out=dist), diameter, out=dist)
        block = np.add(dist, 0.5, out=dist).astype(np.int32)
        metres[start:end, :end], metres[:end, start:end] = block, block.T
    return metres


def _flatten_tours(tours: Iterable[list[int]]) -> np.ndarray:
    """Concatenate the tours into one path, with the depot before, between and after them."""
    path = [0]
    for tour in tours:
        path += tour
        path.append(0)
    return np.fromiter(path, int, len(path))


def _relocate_drops(
    tours: list[list[int]], metres: np.ndarray, sizes: np.ndarray, capacity: int
) -> list[list[int]]:
    """Relocate drops to other tours with spare capacity until no move reduces the total distance.

    ``insertion_costs`` holds each tour's cheapest insertion cost for every drop that fits. A move invalidates only two
    tours, and if the drops are sorted by size, costs are not computed for drops that do not fit.
    """
    tours, infeasible = [list(tour) for tour in tours], np.iinfo(metres.dtype).max
    insertion_costs = np.empty((len(tours), len(sizes)), metres.dtype)
    removal_gains, tour_of, positions = np.zeros((3, len(sizes)), int)
    stale_tours, tour_paths, is_sorted_by_size = (
        list(range(len(tours))),
        {},
        (sizes[:-1] <= sizes[1:]).all(),
    )
    while stale_tours:
        path = _flatten_tours(tours[tour_id] for tour_id in stale_tours)
        stale_ids = np.array(stale_tours)
        depot_positions = (path == 0).nonzero()[0]
        drops = path[1:-1]
        legs = metres[path[:-1], path[1:]]
        leg_counts = depot_positions[1:] - depot_positions[:-1]
        drop_tour_ids = stale_ids.repeat(leg_counts)[1:]
        removal_gains[drops] = legs[:-1] + legs[1:] - metres[path[:-2], path[2:]]
        tour_of[drops], positions[drops] = drop_tour_ids, np.arange(len(drops))
        spare_capacity = np.where(
            leg_counts > 1,
            capacity - np.add.reduceat(sizes[path], depot_positions[:-1]),
            -1,
        )
        cutoffs = (
            sizes.searchsorted(spare_capacity, "right").tolist()
            if is_sorted_by_size
            else [len(sizes)] * len(stale_tours)
        )
        insertion_costs[stale_ids] = infeasible
        for tour_id, (start, end), cutoff in zip(
            stale_tours, pairwise(depot_positions.tolist()), cutoffs
        ):
            tour_paths[tour_id] = tour_path, leg_lengths = (
                path[start : end + 1],
                legs[start:end],
            )
            distances = metres[tour_path, :cutoff]
            detours = distances[:-1] + distances[1:]
            detours -= leg_lengths[:, None]
            np.minimum.reduce(detours, out=insertion_costs[tour_id, :cutoff])
        if not is_sorted_by_size:
            insertion_costs[stale_ids] = np.where(
                sizes <= spare_capacity[:, None], insertion_costs[stale_ids], infeasible
            )
        insertion_costs[drop_tour_ids, drops] = insertion_costs[:, 0] = infeasible

        net_costs = insertion_costs.min(axis=0) - removal_gains
        improving = (net_costs < 0).nonzero()[0]
        moves = (
            net_costs[improving],
            tour_of[improving],
            positions[improving],
            improving,
            insertion_costs[:, improving].argmin(axis=0),
        )

        # Moves on disjoint tours are independent, so apply the best non-conflicting moves in one pass.
        changed = set()
        for _, source, _, drop, target in sorted(
            zip(*[column.tolist() for column in moves])
        ):
            if source not in changed and target not in changed:
                changed |= {source, target}
                tour_path, leg_lengths = tour_paths[target]
                distances = metres[drop][tour_path]
                tours[source].remove(drop)
                tours[target].insert(
                    (distances[:-1] + distances[1:] - leg_lengths).argmin(), drop
                )
        stale_tours = list(changed)
    return [tour for tour in tours if tour]


def _merge_tours_by_savings(
    metres: np.ndarray,
    sizes: np.ndarray,
    capacity: int,
    points: np.ndarray | None = None,
) -> list[list[int]]:
    """Start with one tour per drop and repeatedly merge the two endpoints with the largest saving, within capacity.

    Ties are broken by the order of ``points``, which defaults to ascending index.
    """
    points = np.arange(1, len(sizes)) if points is None else points
    tour_of = list(range(len(sizes)))
    loads = sizes.tolist()
    endpoint_loads = sizes.astype(np.int64)
    tours = {point: [point] for point in points.tolist()}
    interior_sentinel = capacity + 1
    loads_view = memoryview(endpoint_loads)
    for first, second in chain.from_iterable(
        _iter_mergeable_pairs(metres, points, endpoint_loads, capacity)
    ):
        load = loads[first] + loads[second]
        if load > capacity or (tour_id := tour_of[first]) == tour_of[second]:
            continue
        tour = tours[tour_id]
        tail = tours.pop(tour_of[second])
        if tour[-1] != first:
            tour.reverse()
        tour += tail if tail[0] == second else tail[::-1]
        # Only a tour's endpoints can be merged again, so its id and load are tracked only there.
        start, end = tour[0], tour[-1]
        tour_of[end] = tour_id
        loads[first] = loads[second] = loads_view[first] = loads_view[second] = (
            interior_sentinel
        )
        loads[start] = loads[end] = loads_view[start] = loads_view[end] = load
    return list(tours.values())


def _iter_mergeable_pairs(
    metres: np.ndarray, points: np.ndarray, endpoint_loads: np.ndarray, capacity: int
) -> Iterator[Iterator[tuple[int, int]]]:
    """Yield blocks of pairs with positive savings, best first, filtering each block by the current ``endpoint_loads``.

    Loads only increase, so a pruned pair can never become feasible. A pair's saving is bounded by the round trip to its
    nearer drop, so drops are added in rings from the outside in, and most become interior before many more are added.
    """
    depot_distances = metres[0]
    index_bits = len(metres).bit_length()
    # Add two metres to allow for rounding in the three distances that make up a saving.
    max_savings = 2 * depot_distances[points] + 2
    for min_saving in dict.fromkeys(
        [*np.sort(max_savings)[-DROPS_PER_RING::-DROPS_PER_RING].clip(1).tolist(), 1]
    ):
        endpoints = points[
            (max_savings >= min_saving) & (endpoint_loads[points] <= capacity)
        ]
        loads = endpoint_loads[endpoints]
        outbound_m = depot_distances[endpoints]
        indices = np.arange(len(endpoints), dtype=np.int32)
        # In any feasible pair, one tour is at most half full. Generate each pair once, from its first such endpoint.
        is_light = loads <= capacity // 2
        light_idx = indices[is_light]
        costs = metres.take(endpoints[light_idx], axis=0).take(endpoints, axis=1)
        costs -= outbound_m
        costs -= outbound_m[light_idx, None]
        is_candidate = costs <= -min_saving
        is_candidate &= light_idx[:, None] < np.where(is_light, indices, len(endpoints))
        is_candidate &= loads[light_idx, None] <= capacity - loads
        flat_idx = is_candidate.ravel().nonzero()[0]
        rows = flat_idx // max(len(endpoints), 1)
        left = light_idx.astype(int)[rows]
        right = flat_idx - rows * len(endpoints)
        # Pack the pair's indices into the low bits so that a single integer sort also breaks ties.
        sort_keys = (
            costs.take(flat_idx).astype(np.int64) << index_bits
            | np.minimum(left, right)
        ) << index_bits | np.maximum(left, right)
        sort_keys.sort()
        firsts = endpoints[sort_keys >> index_bits & 2**index_bits - 1]
        seconds = endpoints[sort_keys & 2**index_bits - 1]
        block_size = PAIRS_PER_BLOCK
        while len(firsts):
            yield zip(firsts[:block_size].tolist(), seconds[:block_size].tolist())
            firsts = firsts[block_size:]
            seconds = seconds[block_size:]
            feasible = (
                endpoint_loads[firsts] <= capacity - endpoint_loads[seconds]
            ).nonzero()[0]
            firsts = firsts[feasible]
            seconds = seconds[feasible]
            block_size = block_size + block_size // 4


def _untangle(tour: list[int], metres: np.ndarray) -> list[int]:
    """Run best-improvement 2-opt until no segment reversal shortens the tour, and return the new order of its stops."""
    order = list(range(len(tour)))
    if len(tour) < 3:
        return order
    path = np.array([0, *tour, 0])
    num_legs = len(tour) + 1
    distances = metres.take(path[:, None] * len(metres) + path)
    leg_lengths = distances.diagonal(1)
    gains = np.empty((num_legs, num_legs), metres.dtype)
    start_distances = distances[:-1, :-1]
    end_distances = distances[1:, 1:]
    gains_diagonal = gains.ravel()[:: num_legs + 1]
    while True:
        np.add(leg_lengths[:, None], leg_lengths.copy(), out=gains)
        gains -= start_distances
        gains -= end_distances
        gains_diagonal.fill(0)
        i, j = divmod(int(gains.argmax()), num_legs)
        if gains[i, j] <= 0:
            return order
        order[i:j] = order[i:j][::-1]
        distances[i + 1 : j + 1] = distances[j:i:-1]
        distances[:, i + 1 : j + 1] = distances[:, j:i:-1]
