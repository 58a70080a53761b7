"""Test distances, walks, bin packing and tours against brute-force references and invariants."""

import math
import random
import tracemalloc
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import chain, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name, lit, regexp_extract, struct

from stockroute.functions.geo import AXES, to_cartesian
from stockroute.operators.nearest import find_nearest_within_radius
from stockroute.operators.packing import pack_bins
from stockroute.operators.tours import (
    _build_distance_matrix,
    _merge_tours_by_savings,
    _relocate_drops,
    _sweep_until_converged,
    _untangle,
    plan_tours,
)
from stockroute.operators.walks import plan_nearest_neighbour_walks
from stockroute.plans.logistics.fleet import (
    estimate_depots,
    route_stop_sequence,
    vehicle_packing,
    vehicle_route_plan,
    vehicle_tours_with_redeliveries,
)
from stockroute.plans.logistics.load_sheets import daily_route_loads
from tests.rows import line, order, partner, product
from tests.support import connect_duckdb, make_df, sample_extract_path, values


def haversine_metres(a, b) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    haversine = math.sin((lat_a - lat_b) / 2) ** 2 + lon_term
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1, haversine))) + 0.5)


def make_random_points(rng, count, centre, degrees):
    return [
        tuple(coord + rng.uniform(-degrees, degrees) for coord in centre)
        for _ in range(count)
    ]


def located(spark, columns, rows):
    return make_df(
        spark, f"{columns}, latitude double, longitude double", rows
    ).withColumns(to_cartesian())


def nearest_neighbour_path(locations: dict) -> list[tuple]:
    unvisited, current, path = dict(locations), locations[min(locations)], []
    while unvisited:
        leg, stop = min(
            (haversine_metres(current, location), stop)
            for stop, location in unvisited.items()
        )
        current = unvisited.pop(stop)
        path.append((stop, len(path) + 1, leg))
    return path


def assert_well_packed(vehicles: dict[int, list], capacity) -> None:
    assert sorted(vehicles) == list(range(1, len(vehicles) + 1))
    assert all(len(sizes) == 1 or sum(sizes) <= capacity for sizes in vehicles.values())
    assert len(vehicles) == 1 or sum(sorted(map(sum, vehicles.values()))[:2]) > capacity


@pytest.mark.parametrize("crowded", [4, 10_000])
def test_finds_nearest_target_in_dense_areas_at_pole_and_across_date_line(
    spark, crowded
):
    rng = random.Random(1)

    def make_points():
        pole = [(89.99, lon) for lon in rng.sample(range(-180, 180), 10)]
        date_line = [
            (rng.uniform(0, 0.1), rng.choice([179.99, -179.99])) for _ in range(10)
        ]
        areas = [
            make_random_points(rng, 80, (1, 36), degrees)
            for degrees in (0.4, 0.005, 0.000005)
        ]
        return list(
            enumerate(
                rng.sample(
                    [*sum(areas, []), *pole, *date_line, *[(1.0, 36.0)] * 5], 265
                )
            )
        )

    queries, targets = make_points(), make_points()
    result_df = find_nearest_within_radius(
        located(spark, "seeker long", [(n, *location) for n, location in queries]),
        located(spark, "target long", [(n, *location) for n, location in targets]),
        5_000,
        crowded,
    )
    nearest = [
        (
            query,
            *min((haversine_metres(origin, dest), target) for target, dest in targets),
        )
        for query, origin in queries
    ]
    assert values(result_df, "seeker", "distance_m", "target") == [
        row for row in nearest if row[1] <= 5_000
    ]


def test_group_too_large_for_one_task_keeps_nearest_neighbour_order(spark):
    rng = random.Random(2)
    collinear_points = [(0.5, 30 + rng.random() / 10) for _ in range(22)]
    groups = {
        1: dict(enumerate([*collinear_points, *[(0.5, 30.05)] * 4])),
        2: dict(enumerate(make_random_points(rng, 5, (1, 36), 0.1))),
        3: dict(
            enumerate(
                [
                    *make_random_points(rng, 9, (1, 36), 0.005),
                    *make_random_points(rng, 9, (2, 37), 0.005),
                ]
            )
        ),
    }
    stops_df = located(
        spark,
        "route int, stop long",
        [(n, stop, *location) for n in groups for stop, location in groups[n].items()],
    )
    expected = sorted(
        (route, *step)
        for route, locations in groups.items()
        for step in nearest_neighbour_path(locations)
    )
    assert (
        values(plan_nearest_neighbour_walks(stops_df, ["route"], limit=16)) == expected
    )


@pytest.fixture(params=["sample", "messy"])
def extract(request, messy):
    return sample_extract_path("sf0.01") if request.param == "sample" else messy


def test_route_stops_are_in_nearest_neighbour_order(spark, extract):
    stops = connect_duckdb(extract).sql("""
        SELECT DISTINCT date_delivery::VARCHAR, partner_id,
               [p FOR p IN profiles IF p.route_id IS NOT NULL AND abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
                                       AND (p.latitude <> 0 OR p.longitude <> 0)][1] AS place
        FROM sale_order JOIN res_partner a ON a.id = partner_id
        WHERE state IN ('sale', 'progress', 'done') AND date_delivery IS NOT NULL
    """)
    trips = defaultdict(dict)
    for day, agent_id, profile in stops.fetchall():
        if profile:
            trips[day, profile["route_id"]][agent_id] = (
                profile["latitude"],
                profile["longitude"],
            )
    expected = sorted(
        (*trip, *step)
        for trip, locations in trips.items()
        for step in nearest_neighbour_path(locations)
    )
    assert values(route_stop_sequence(spark, extract)) == expected


@pytest.mark.parametrize("grade_bits", [2, 12])
def test_packing_invariants_hold_for_coarse_and_fine_size_buckets(
    spark, many_tasks, grade_bits
):
    rng = random.Random(3)
    size_pools = [
        [0],
        [1, 2],
        [100, 145, 160],
        [301, 0],
        [151],
        range(320),
        *[rng.sample(range(200), 3) for _ in range(30)],
    ]
    items = [
        (group, item, rng.choice(pool))
        for group, pool in enumerate(size_pools)
        for item in range(rng.choice([4, 40, 60]))
    ]
    packed = values(
        pack_bins(
            make_df(spark, "trip int, item long, size long", items),
            ["trip"],
            300,
            grade_bits,
        )
    )
    assert [row[:3] for row in packed] == items
    groups = defaultdict(lambda: defaultdict(list))
    for group, _, size, bin_no in packed:
        groups[group][bin_no].append(size)
    for vehicles in groups.values():
        assert_well_packed(vehicles, 300)


def test_every_routed_order_is_weighed_and_packed(spark, extract):
    orders = connect_duckdb(extract).sql("""
        SELECT o.id, date_delivery::VARCHAR, [p.route_id FOR p IN profiles IF p.route_id IS NOT NULL][1] AS route,
               (SELECT coalesce(sum(product_uom_qty::DECIMAL(38, 3) * weight), 0)
                FROM sale_order_line JOIN product_product g ON g.id = product_id
                WHERE order_id = o.id AND product_uom_qty > 0 AND weight > 0)
        FROM sale_order o JOIN res_partner a ON a.id = partner_id
        WHERE state IN ('sale', 'progress', 'done') AND date_delivery IS NOT NULL ORDER BY 1
    """)
    routed = [row for row in orders.fetchall() if row[2] is not None]
    trips = defaultdict(lambda: defaultdict(list))
    packed = values(vehicle_packing(spark, extract))
    for (*actual, vehicle), (order_id, day, route, weight) in zip(
        packed, routed, strict=True
    ):
        assert actual == [order_id, day, route, float(weight)]
        trips[day, route][vehicle].append(weight)
    for vehicles in trips.values():
        assert_well_packed(vehicles, 300)


def round_trip_distance(depot, locations) -> int:
    return sum(haversine_metres(a, b) for a, b in pairwise([depot, *locations, depot]))


def brute_force_shortest_plan(depot, drops, capacity) -> int:
    """Return the minimum total distance over all permutations of the drops and all feasible splits into vehicles."""
    best = math.inf
    for sequence in permutations(drops):
        costs = [0]
        for end in range(1, len(sequence) + 1):
            feasible_starts = [
                start
                for start in range(end)
                if sum(size for size, _ in sequence[start:end]) <= capacity
            ]
            costs.append(
                min(
                    costs[start]
                    + round_trip_distance(
                        depot, [loc for _, loc in sequence[start:end]]
                    )
                    for start in feasible_starts
                )
            )
        best = min(best, costs[-1])
    return best


def test_tours_are_feasible_and_near_optimal(spark, many_tasks):
    rng, depot = random.Random(4), (1.0, 36.0)
    days = [
        [
            (rng.randrange(20, 160), loc)
            for loc in make_random_points(rng, count, depot, 0.3)
        ]
        for count in [5] * 12 + [70]
    ]
    rows = [
        (day, drop_id, size, *loc)
        for day, drops in enumerate(days)
        for drop_id, (size, loc) in enumerate(drops)
    ]
    depot_col = struct(
        *[value.alias(axis) for axis, value in to_cartesian(*map(lit, depot)).items()]
    )
    drops_df = located(spark, "day int, drop_id long, size long", rows).withColumn(
        "depot", depot_col
    )
    plan = values(
        plan_tours(drops_df, ["day"], 300, sector_size=20),
        "day",
        "vehicle_no",
        "stop_no",
        "drop_id",
        "tour_m",
    )
    assert sorted((row[0], row[3]) for row in plan) == [row[:2] for row in rows]

    tours, lengths = defaultdict(list), {}
    for day, vehicle, stop_no, drop_id, tour_m in plan:
        tours[day, vehicle].append(days[day][drop_id])
        lengths[day, vehicle] = tour_m
        assert stop_no == len(tours[day, vehicle]) and (
            vehicle == 1 or (day, vehicle - 1) in tours
        )
    for tour_key, stops in tours.items():
        assert sum(size for size, _ in stops) <= 300
        assert lengths[tour_key] == round_trip_distance(
            depot, [loc for _, loc in stops]
        )
    shortest = sum(brute_force_shortest_plan(depot, drops, 300) for drops in days[:12])
    assert (
        shortest
        <= sum(length for (day, _), length in lengths.items() if day < 12)
        <= 1.05 * shortest
    )


def nearest_neighbour_distance(depot, payload, orders: dict) -> int:
    """Return the nearest-neighbour baseline distance, restarting from the depot when the nearest order does not fit."""
    unvisited = {
        order_id: drop for order_id, drop in orders.items() if drop[0] <= payload
    }
    total, current, load = (
        sum(
            2 * haversine_metres(depot, orders[order_id][1])
            for order_id in orders.keys() - unvisited.keys()
        ),
        depot,
        0,
    )
    while unvisited:
        leg, order_id = min(
            (haversine_metres(current, location), order_id)
            for order_id, (_, location) in unvisited.items()
        )
        if load + unvisited[order_id][0] > payload:
            total, current, load = total + haversine_metres(current, depot), depot, 0
        else:
            weight, current = unvisited.pop(order_id)
            total, load = total + leg, load + weight
    return total + haversine_metres(current, depot)


def validate_plan_and_get_distance_ratio(spark, extract: str) -> float:
    """Assert the route plan's invariants and return the ratio of its distance to the nearest-neighbour baseline."""
    orders = connect_duckdb(extract).sql("""
        SELECT o.id, date_delivery::VARCHAR,
               (SELECT coalesce(sum(product_uom_qty::DECIMAL(30, 3) * weight), 0)
                FROM sale_order_line JOIN product_product g ON g.id = product_id
                WHERE order_id = o.id AND product_uom_qty > 0 AND weight > 0),
               d.id, d.payload_kg, [d.latitude, d.longitude], [place.latitude, place.longitude]
        FROM sale_order o
        LEFT JOIN (SELECT id, [p FOR p IN profiles IF p.route_id IS NOT NULL AND abs(p.latitude) <= 90
                               AND abs(p.longitude) <= 180 AND (p.latitude <> 0 OR p.longitude <> 0)][1] AS place
                   FROM res_partner) a ON a.id = partner_id
        LEFT JOIN (FROM delivery_region QUALIFY id = min(id) OVER (PARTITION BY name)) d ON d.name = place.region_name
        WHERE state IN ('sale', 'progress', 'done') AND date_delivery IS NOT NULL ORDER BY 1
    """)
    depot_days = defaultdict(lambda: defaultdict(dict))
    plan = values(vehicle_route_plan(spark, extract))
    for row, (order_id, day, weight, depot_id, payload, depot, location) in zip(
        plan, orders.fetchall(), strict=True
    ):
        assert row[:4] == (order_id, day, float(weight), depot_id) and (
            depot_id or row[4:] == (None,) * 4
        )
        if depot_id:
            assert (
                depot_days[day, depot_id, tuple(depot), payload][row[4]].setdefault(
                    row[5], (row, weight, location)
                )[0]
                is row
            )

    baseline_distance = 0
    for (_, _, depot, payload), vehicles in depot_days.items():
        assert sorted(vehicles) == list(range(1, len(vehicles) + 1))
        for stops in vehicles.values():
            rows, weights, locations = zip(
                *[stops[stop_no] for stop_no in range(1, len(stops) + 1)]
            )
            assert len(rows) == 1 or sum(weights) <= payload
            assert [row[6] for row in rows] == [
                haversine_metres(*leg) for leg in pairwise([depot, *locations])
            ]
            assert [row[7] for row in rows] == [0] * (len(rows) - 1) + [
                haversine_metres(locations[-1], depot)
            ]
        served_orders = {
            row[0]: drop for stops in vehicles.values() for row, *drop in stops.values()
        }
        baseline_distance += nearest_neighbour_distance(depot, payload, served_orders)
    return sum(row[6] + row[7] for row in plan if row[3]) / baseline_distance


def test_route_plan_is_valid_and_no_longer_than_nearest_neighbour_baseline(
    spark, extract
):
    assert validate_plan_and_get_distance_ratio(spark, extract) <= 1


def test_route_plan_covers_every_delivery_attempt(spark, extract):
    plan = vehicle_tours_with_redeliveries(spark, extract, payload_kg=300).toPandas()
    assert len(plan) == sum(values(daily_route_loads(spark, extract), "order_count"))
    assert not plan.duplicated(["load_date", "order_id"]).any()
    loads = plan.groupby(["load_date", "region_name", "vehicle_no"]).weight_kg.agg(
        ["sum", "size"]
    )
    assert (
        len(loads) > 0 and ((loads["sum"].round(6) <= 300) | (loads["size"] == 1)).all()
    )


def test_tours_fall_back_to_nearest_depot_and_keep_orders_without_location(
    spark, erp_with
):
    def make_agent(region_name, lon):
        return partner(
            profiles=[
                {
                    "route_id": 1,
                    "region_name": region_name,
                    "latitude": 1,
                    "longitude": lon,
                }
            ]
        )

    erp = erp_with(
        res_partner=[
            make_agent("Hill", 36.2),
            make_agent("Hill", 36.1),
            make_agent("Elsewhere", 37),
            partner(),
        ],
        sale_order=[order(partner_id=partner_id) for partner_id in (1, 2, 3, 4, 1)],
        sale_order_line=[line(order_id=5, product_uom_qty=301)],
        product_product=[product(weight=1)],
    )
    depot_rows = [("Hill", 1.0, 36.0), ("Lake", 1.0, 36.25), ("Far", -40.0, -120.0)]
    depots_df = make_df(
        spark, "region_name string, latitude double, longitude double", depot_rows
    )
    plan = {
        row.order_id: row
        for row in vehicle_tours_with_redeliveries(
            spark, erp, depots=depots_df
        ).collect()
    }
    assert plan[1].vehicle_no == plan[2].vehicle_no != plan[5].vehicle_no
    assert plan[1].tour_m == pytest.approx(
        2 * haversine_metres((1, 36), (1, 36.2)), abs=5
    )
    assert [plan[order_id].region_name for order_id in (1, 3, 4)] == [
        "Hill",
        "Lake",
        None,
    ]
    assert (plan[3].vehicle_no, plan[4].vehicle_no) == (1, None)


def test_depot_estimate_is_robust_to_outlier_coordinates(spark):
    locations_df = located(
        spark,
        "region_name string",
        [*[("Hill", 1.0, 36.0)] * 2, ("Hill", -80.0, -170.0)],
    )
    [depot], [expected] = values(estimate_depots(locations_df), *AXES), values(
        locations_df.where("latitude = 1").limit(1), *AXES
    )
    assert math.dist(depot, expected) < 100


def test_multi_sector_plan_is_no_worse_than_single_sector_for_2000_drops(spark):
    rng, depot = random.Random(5), (1.0, 36.0)
    rows = [
        (0, drop_id, rng.randrange(1, 20), *loc)
        for drop_id, loc in enumerate(make_random_points(rng, 2000, depot, 0.3))
    ]
    depot_col = struct(
        *[value.alias(axis) for axis, value in to_cartesian(*map(lit, depot)).items()]
    )
    drops_df = located(spark, "day int, drop_id long, size long", rows).withColumn(
        "depot", depot_col
    )
    single_sector, multi_sector = (
        values(
            plan_tours(drops_df, ["day"], 300, **options).where("stop_no = 1"), "tour_m"
        )
        for options in ({"sector_size": 2000}, {})
    )
    assert sum(multi_sector) <= sum(single_sector) and len(multi_sector) <= len(
        single_sector
    )


def reference_best_fit_loads(sizes, capacity) -> list[int]:
    """Return the sorted bin loads from sequential best-fit decreasing packing."""
    residuals = []
    for size in sorted(sizes, reverse=True):
        best_fit_idx = bisect_left(residuals, size)
        insort(
            residuals,
            (residuals.pop(best_fit_idx) if best_fit_idx < len(residuals) else capacity)
            - size,
        )
    return sorted(capacity - residual for residual in residuals)


def compute_packed_loads(spark, sizes, capacity) -> list[int]:
    items_df = make_df(
        spark,
        "trip int, item long, size long",
        [(None, *item) for item in enumerate(sizes)],
    )
    vehicles = defaultdict(list)
    for bin_no, size in values(
        pack_bins(items_df, ["trip"], capacity), "bin_no", "size"
    ):
        vehicles[bin_no].append(size)
    assert sorted(chain(*vehicles.values())) == sorted(sizes)
    assert_well_packed(vehicles, capacity)
    return sorted(map(sum, vehicles.values()))


@pytest.mark.parametrize("count", [7, 50_001])
def test_packing_matches_best_fit_decreasing_for_small_and_large_groups(
    spark, many_tasks, count
):
    rng = random.Random(6)
    sizes = [rng.choice([0, 70, rng.randrange(3000)]) for _ in range(count)]
    assert compute_packed_loads(spark, sizes, 3000) == reference_best_fit_loads(
        sizes, 3000
    )


def test_bucketing_fine_grained_sizes_adds_few_bins(spark):
    rng = random.Random(6)
    sizes = [rng.randrange(300_000) for _ in range(6000)]
    assert (
        len(compute_packed_loads(spark, sizes, 300_000))
        <= len(reference_best_fit_loads(sizes, 300_000)) + 3
    )


def test_merges_bins_separated_only_by_size_bucketing(spark):
    assert compute_packed_loads(
        spark, [100_000, 200_000, 200_001, 300_001], 300_000
    ) == [200_001, 300_000, 300_001]


def test_depot_location_and_payload_are_read_from_extract(spark, erp_with):
    depot_rows = [("Hill", 36.0, 100), ("Lake", 37.0, 250), ("Hill", 50.0, 900)]
    erp = erp_with(
        delivery_region=[
            dict(name=name, latitude=1, longitude=lon, payload_kg=kg)
            for name, lon, kg in depot_rows
        ],
        res_partner=[
            partner(
                profiles=[
                    {
                        "route_id": 1,
                        "region_name": name,
                        "latitude": 1,
                        "longitude": 36.4,
                    }
                ]
            )
            for name in ("Hill", "Lake")
        ],
        sale_order=[order(partner_id=partner_id) for partner_id in (1, 1, 2, 2)],
        sale_order_line=[
            line(order_id=order_id, product_uom_qty=80) for order_id in (1, 2, 3, 4)
        ],
        product_product=[product(weight=1)],
    )
    hill_tour_m, lake_tour_m = (
        2 * haversine_metres((1, 36.4), (1, lon)) for lon in (36, 37)
    )
    plan = values(
        vehicle_tours_with_redeliveries(spark, erp),
        "region_name",
        "vehicle_no",
        "tour_m",
    )
    assert plan == [
        ("Hill", 1, hill_tour_m),
        ("Hill", 2, hill_tour_m),
        ("Lake", 1, lake_tour_m),
        ("Lake", 1, lake_tour_m),
    ]


def make_dense_days(spark):
    """Build drops for days with one, a few and many sectors, including co-located and over-capacity drops."""
    rng, depot = random.Random(10), (1.0, 36.0)
    locations = make_random_points(rng, 50, depot, 0.3)
    drops_per_day = {1: 1, 2: 25, None: 70}
    rows = [
        (day, drop_id, rng.choice([0, 20, 45, 90, 301]), *rng.choice(locations))
        for day, count in drops_per_day.items()
        for drop_id in rng.sample(range(-99, 99), count)
    ]
    depot_col = struct(
        *[value.alias(axis) for axis, value in to_cartesian(*map(lit, depot)).items()]
    )
    return located(spark, "day int, drop_id long, size long", rows).withColumn(
        "depot", depot_col
    )


def test_single_task_and_distributed_sweeps_produce_same_tours(spark, monkeypatch):
    single_task_plan = values(
        plan_tours(make_dense_days(spark), ["day"], 300, sector_size=20)
    )
    monkeypatch.setattr("stockroute.operators.tours.SECTORS_PER_TASK", 2)
    assert (
        len(single_task_plan) == 96
        and values(plan_tours(make_dense_days(spark), ["day"], 300, sector_size=20))
        == single_task_plan
    )


def test_repeated_sweeps_write_no_extra_checkpoints(spark, with_settings, tmp_path):
    def count_checkpoints(sector_size: int) -> int:
        with with_settings(
            {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with with_settings(
                {"spark.checkpoint.dir": str(tmp_path / str(sector_size))}
            ):
                plan_tours(make_dense_days(spark), ["day"], 300, sector_size).collect()
        return len(list((tmp_path / str(sector_size)).rglob("_SUCCESS")))

    assert 0 < count_checkpoints(20) == count_checkpoints(1000)


def make_sector(
    seed: int, num_drops: int, decimals: int = 6
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance matrix and sizes for a depot and its drops. Rounding to few decimals ties many distances."""
    rng = np.random.default_rng(seed)
    lat, lon = np.radians(rng.random((2, num_drops + 1)).round(decimals))
    coords = 6_371_000 * np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return _build_distance_matrix(coords), np.append(
        0, rng.choice([0, 1, 3, 9, 20, 110], num_drops)
    )


def measure_peak_memory(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("drops, places", [(1, 6), (40, 1), (330, 1), (330, 6)])
def test_batched_savings_merge_matches_all_pairs_reference(drops, places):
    distances, sizes = make_sector(7, drops, places)
    points = range(1, drops + 1)
    tour_by_point = {point: [point] for point in points}
    costs = [
        (distances[a, b] - distances[0, a] - distances[0, b], a, b)
        for a in points
        for b in points
        if a < b
    ]
    for cost, a, b in sorted(costs):
        head, tail = tour_by_point[a], tour_by_point[b]
        can_link = (
            head is not tail and a in (head[0], head[-1]) and b in (tail[0], tail[-1])
        )
        if cost < 0 and can_link and sizes[head + tail].sum() <= 100:
            merged = (head if head[-1] == a else head[::-1]) + (
                tail if tail[0] == b else tail[::-1]
            )
            tour_by_point |= dict.fromkeys(merged, merged)
    assert sorted(map(tuple, _merge_tours_by_savings(distances, sizes, 100))) == sorted(
        set(map(tuple, tour_by_point.values()))
    )


def test_savings_merge_does_not_materialise_all_pairs():
    distances, sizes = make_sector(8, 1000)
    assert (
        measure_peak_memory(_merge_tours_by_savings, distances, sizes, 600)
        < 8 * distances.size
    )


@pytest.mark.parametrize("places", [1, 6])
def test_relocation_converges_to_local_optimum(places):
    distances, sizes = make_sector(9, 120, places)
    tours = _relocate_drops([[point] for point in range(1, 121)], distances, sizes, 100)
    assert sorted(chain(*tours)) == list(range(1, 121))
    assert all(len(tour) == 1 or sizes[tour].sum() <= 100 for tour in tours)
    for source, target in permutations(tours, 2):
        for prev_stop, drop, next_stop in zip([0, *source], source, [*source[1:], 0]):
            removal_gain = (
                distances[prev_stop, drop]
                + distances[drop, next_stop]
                - distances[prev_stop, next_stop]
            )
            insertion_cost = min(
                distances[a, drop] + distances[drop, b] - distances[a, b]
                for a, b in pairwise([0, *target, 0])
            )
            assert insertion_cost >= removal_gain or sizes[[*target, drop]].sum() > 100


def test_relocation_does_not_materialise_drop_by_leg_matrix():
    distances, sizes = make_sector(8, 1000)
    assert (
        measure_peak_memory(
            _relocate_drops,
            _merge_tours_by_savings(distances, sizes, 600),
            distances,
            sizes,
            600,
        )
        < 8 * distances.size
    )


@pytest.mark.parametrize("places", [1, 6])
def test_reindexing_drops_by_size_does_not_change_merges_or_relocations(places):
    distances, sizes = make_sector(11, 330, places)
    original_idx = np.argsort(sizes, kind="stable")
    sorted_args = (
        distances[np.ix_(original_idx, original_idx)],
        sizes[original_idx],
        100,
    )
    merged = _merge_tours_by_savings(*sorted_args, np.argsort(original_idx)[1:])
    expected = _merge_tours_by_savings(distances, sizes, 100)
    assert [original_idx[tour].tolist() for tour in merged] == expected
    assert [
        original_idx[tour].tolist() for tour in _relocate_drops(merged, *sorted_args)
    ] == _relocate_drops(expected, distances, sizes, 100)


@pytest.mark.parametrize("drops", [1, 2, 3, 40])
def test_two_opt_leaves_no_improving_segment_reversal(drops):
    distances, _ = make_sector(12, drops)
    tour = [idx + 1 for idx in _untangle(list(range(1, drops + 1)), distances)]
    assert sorted(tour) == list(range(1, drops + 1))
    for (a, b), (c, d) in permutations(pairwise([0, *tour, 0]), 2):
        assert distances[a, b] + distances[c, d] <= distances[a, c] + distances[b, d]


def test_two_opt_runs_once_per_distinct_tour_across_sweeps(monkeypatch):
    rng, calls = np.random.default_rng(13), []

    def untangle_spy(tour, distances):
        calls.append(distances[0, tour].tobytes())
        return _untangle(tour, distances)

    monkeypatch.setattr("stockroute.operators.tours._untangle", untangle_spy)
    lat, lon = np.radians(rng.random((2, 301)))
    coords = 6_371_000 * np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    tours, _ = _sweep_until_converged(
        coords[:, 0], coords[:, 1:], rng.integers(1, 20, 300), 100, 100
    )
    assert sorted(chain(*tours)) == list(range(300))
    assert len(tours) < len(calls) == len(set(calls))


def test_days_are_partitioned_by_drop_count_largest_first(spark):
    rng, depot = random.Random(14), (1.0, 36.0)
    rows = [
        (day, drop_id, 9, *loc)
        for day in range(1, 31)
        for drop_id, loc in enumerate(make_random_points(rng, day, depot, 0.3))
    ]
    depot_col = struct(
        *[value.alias(axis) for axis, value in to_cartesian(*map(lit, depot)).items()]
    )
    drops_df = located(spark, "day int, drop_id long, size long", rows).withColumn(
        "depot", depot_col
    )
    task_col = regexp_extract(input_file_name(), r"part-(\d+)", 1).cast("int")
    assignments = values(
        plan_tours(drops_df, ["day"], 300, sector_size=2).withColumn("task", task_col),
        "day",
        "task",
    )
    task_ids = [task_id for _, task_id in assignments]
    assert len(task_ids) == len(rows) and task_ids == sorted(task_ids, reverse=True)
    assert max(map(task_ids.count, task_ids)) <= 80
