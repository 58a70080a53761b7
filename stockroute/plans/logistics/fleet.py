"""Fleet planning: assign orders to vehicles and sequence their stops."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    median,
    struct,
    when,
    xxhash64,
)

from stockroute.functions.amounts import coalesce_zero, cast_decimals_to_double
from stockroute.functions.geo import AXES, EARTH_RADIUS_M, to_cartesian, is_located
from stockroute.functions.profiles import first_matching_profile, is_stop
from stockroute.operators.frames import union_by_name
from stockroute.operators.groups import join_aggregates, get_latest_per_key
from stockroute.operators.nearest import find_nearest_within_radius
from stockroute.operators.packing import pack_bins
from stockroute.operators.sequences import add_row_number
from stockroute.operators.tours import plan_tours
from stockroute.operators.walks import plan_nearest_neighbour_walks
from stockroute.plans.logistics.load_sheets import travel_days
from stockroute.sources.erp import Erp, Source
from stockroute.storage import materialize

PAYLOAD_KG = 300
DEPOT_STEP_M = 100
MAX_SURFACE_DISTANCE_M = math.ceil(math.pi * EARTH_RADIUS_M)

# Quantity and unit weight have three decimal places each, so weights are exact in milligrams.
MG_PER_KG = 1_000_000
MAX_CAPACITY_MG = 10**9 * MG_PER_KG


def _kg_to_mg(payload_kg: float) -> int:
    if payload_kg <= 0:
        raise ValueError(f"The payload must be positive, got {payload_kg}")
    return round(payload_kg * MG_PER_KG)


def _capped_weight_mg(capacity: int | Column) -> Column:
    """Return the order weight in milligrams, capped at ``capacity + 1``."""
    return least((col("weight_kg") * MG_PER_KG).try_cast("long"), lit(capacity) + 1)


def get_orders_with_weight(erp: Erp) -> DataFrame:
    """Return confirmed orders with their total ``weight_kg``."""
    weights = (
        erp.lines.join(erp.products, "product_id")
        .where((col("qty") > 0) & (col("weight") > 0))
        .groupBy("order_id")
        .agg(F.sum(col("qty") * col("weight")).alias("weight_kg"))
    )
    return erp.confirmed_orders.join(weights, "order_id", "left").withColumn(
        "weight_kg", coalesce_zero("weight_kg")
    )


def get_agent_locations(erp: Erp, off_route_too: bool = False) -> DataFrame:
    """Return each agent's stop location, taken from its first profile with both a route and coordinates.

    If ``off_route_too`` is set, fall back to the first profile with coordinates.
    """
    profile = (
        coalesce(first_matching_profile(is_stop), first_matching_profile(is_located))
        if off_route_too
        else first_matching_profile(is_stop)
    )
    return (
        erp.agents.select("agent_id", profile.alias("place"))
        .where(col("place").isNotNull())
        .withColumns(to_cartesian("place.latitude", "place.longitude"))
        .select("agent_id", "place.route_id", "place.region_name", *AXES)
    )


def route_stop_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Sequence the stops of each route and delivery day using the nearest-neighbour heuristic."""
    erp = Erp.open(spark, source)
    visits = (
        erp.confirmed_orders.select("date_delivery", "agent_id").dropna().distinct()
    )
    stops = visits.join(get_agent_locations(erp), "agent_id").withColumnRenamed(
        "agent_id", "stop"
    )
    return plan_nearest_neighbour_walks(
        stops, ["date_delivery", "route_id"]
    ).withColumnRenamed("stop", "agent_id")


def vehicle_packing(
    spark: SparkSession, source: Source, payload_kg: float = PAYLOAD_KG
) -> DataFrame:
    """Bin-pack whole orders into vehicles per route and delivery day. An overweight order gets its own vehicle."""
    erp = Erp.open(spark, source)
    capacity = _kg_to_mg(payload_kg)
    trip_keys = ["date_delivery", "route_id"]
    orders = (
        get_orders_with_weight(erp)
        .where(col("date_delivery").isNotNull())
        .join(erp.agent_routes, "agent_id")
        .select(
            col("order_id").alias("item"),
            *trip_keys,
            "weight_kg",
            _capped_weight_mg(capacity).alias("size"),
        )
    )
    packed = pack_bins(orders, trip_keys, capacity)
    return cast_decimals_to_double(
        packed.selectExpr(
            "item AS order_id", *trip_keys, "weight_kg", "bin_no AS vehicle_no"
        )
    )


def estimate_depots(agent_locations: DataFrame) -> DataFrame:
    """Estimate each depot as its agents' median location (robust to outliers), projected onto the Earth's surface."""
    # An exact median keeps a counter per distinct value, so quantize the coordinates to bound memory use.
    medians = [
        (median(floor(col(axis) / DEPOT_STEP_M)) + 0.5).alias(axis) for axis in AXES
    ]
    surface_scale = EARTH_RADIUS_M / greatest(hypot(hypot("x", "y"), "z"), lit(1.0))
    centres = (
        agent_locations.dropna(subset="region_name")
        .groupBy("region_name")
        .agg(*medians)
    )
    return centres.withColumns({axis: col(axis) * surface_scale for axis in AXES})


def get_listed_depots(erp: Erp) -> DataFrame:
    """Return the depots in ``delivery_region``, deduplicated by name, keeping the lowest id."""
    depots = get_latest_per_key(
        erp.table("delivery_region"), ["name"], -col("id").cast("decimal(20,0)")
    )
    return depots.withColumnRenamed("name", "region_name").withColumns(to_cartesian())


def resolve_depots(erp: Erp, agent_locations: DataFrame) -> DataFrame:
    return (
        get_listed_depots(erp)
        if erp.has_optional("delivery_region")
        else estimate_depots(agent_locations)
    )


def assign_depots(agent_locations: DataFrame, depots: DataFrame) -> DataFrame:
    """Add each agent's ``depot`` and its ``capacity``, falling back to the nearest depot if its region has no match."""
    depots = materialize(
        depots.select(
            "region_name", "capacity", *AXES, xxhash64("region_name").alias("target")
        )
    )
    unmatched_agents = agent_locations.join(
        depots, "region_name", "left_anti"
    ).withColumnRenamed("agent_id", "seeker")
    nearest_depots = find_nearest_within_radius(
        unmatched_agents, depots, MAX_SURFACE_DISTANCE_M
    ).withColumnRenamed("seeker", "agent_id")
    return (
        agent_locations.join(nearest_depots, "agent_id", "left")
        .select(
            "agent_id",
            *AXES,
            coalesce("target", xxhash64("region_name")).alias("target"),
        )
        .join(
            depots.select(
                "target", "region_name", "capacity", struct(*AXES).alias("depot")
            ),
            "target",
        )
    )


def bundle_orders_into_drops(orders: DataFrame) -> DataFrame:
    """Bin-pack each agent's daily orders into drops that fit a vehicle, each identified by its lowest order id."""
    visit_keys = ["load_date", "agent_id", "capacity"]
    item_bounds = [F.min("item").alias("drop_id"), F.max("item").alias("last_item")]
    totals = orders.groupBy(*visit_keys).agg(*item_bounds, F.sum("size").alias("load"))
    orders = materialize(join_aggregates(orders, totals, visit_keys))
    fits_vehicle = col("load") <= col("capacity")
    packed = pack_bins(
        orders.where(~fits_vehicle).drop("drop_id", "last_item"),
        visit_keys,
        col("capacity"),
    )
    bins = packed.groupBy(*visit_keys, "bin_no").agg(*item_bounds)
    return union_by_name(
        [
            orders.where(fits_vehicle),
            materialize(join_aggregates(packed, bins, [*visit_keys, "bin_no"])),
        ]
    )


def vehicle_route_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan vehicle tours per delivery day and depot, using the savings heuristic to reduce total distance.

    Every confirmed order with a delivery date is a stop. ``leg_m`` is the distance from the previous stop or the depot,
    and ``return_m`` is the distance from a vehicle's last stop back to the depot. Requires the ``delivery_region``
    table. Orders whose agent has no location matching a depot in that table are not planned, and have nulls in
    ``depot_id`` and all subsequent columns.
    """
    erp = Erp.open(spark, source)
    depots = get_listed_depots(erp).select(
        "region_name",
        col("id").alias("depot_id"),
        _payload_mg().alias("capacity"),
        struct(*AXES).alias("depot"),
    )
    orders = (
        get_orders_with_weight(erp)
        .where(col("date_delivery").isNotNull())
        .join(get_agent_locations(erp).join(depots, "region_name"), "agent_id", "left")
        .withColumnRenamed("date_delivery", "load_date")
    )
    planned, unplanned = _assign_orders_to_tours(orders, "depot_id")
    # Orders in the same drop become consecutive stops, so only the first one gets the leg distance.
    stops = add_row_number(
        planned, ["load_date", "depot_id", "vehicle_no"], ["stop_no", "item"], "place"
    ).withColumns(
        {
            "leg_m": when(col("item") == col("drop_id"), col("leg_m")).otherwise(0),
            "return_m": when(
                col("item") == col("last_item"), col("return_m")
            ).otherwise(0),
        }
    )
    return union_by_name([stops, unplanned]).selectExpr(
        "item AS order_id",
        "load_date AS date_delivery",
        "double(weight_kg) AS weight_kg",
        "depot_id",
        "vehicle_no",
        "int(place) AS stop_no",
        "leg_m",
        "return_m",
    )


def _payload_mg() -> Column:
    return greatest(
        least(col("payload_kg") * MG_PER_KG, lit(MAX_CAPACITY_MG)).cast("long"), lit(0)
    )


def _assign_orders_to_tours(
    orders: DataFrame, depot_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(planned, unplanned)``: orders with a ``depot``, joined to their drop's tour position, and the rest."""
    group_keys = ["load_date", depot_col]
    sized_orders = orders.withColumns(
        {"item": col("order_id"), "size": _capped_weight_mg(col("capacity"))}
    )
    sized_orders = materialize(
        sized_orders.select(
            *group_keys,
            "capacity",
            "agent_id",
            "item",
            "weight_kg",
            "size",
            *AXES,
            "depot",
        )
    )
    bundled_orders = bundle_orders_into_drops(
        sized_orders.where(col("depot").isNotNull())
    )
    drops = bundled_orders.groupBy(
        *group_keys, "capacity", "drop_id", *AXES, "depot"
    ).agg(F.sum("size").alias("size"))
    tours = plan_tours(drops, [*group_keys, "capacity"], col("capacity")).drop(
        "capacity"
    )
    return bundled_orders.drop(*AXES, "depot").join(
        tours, [*group_keys, "drop_id"]
    ), sized_orders.where(col("depot").isNull())


def vehicle_tours_with_redeliveries(
    spark: SparkSession,
    source: Source,
    payload_kg: float | None = None,
    depots: DataFrame | None = None,
) -> DataFrame:
    """Plan tours including redeliveries, assigning agents without a known depot to the nearest one.

    Returns one row per confirmed order and load date. ``leg_m`` is the distance from the previous stop or the depot,
    and ``tour_m`` is the vehicle's round-trip distance. Orders whose agent has no coordinates cannot be planned and
    have a null ``vehicle_no``.

    Depots and their vehicle payloads come from the ``delivery_region`` table, or from ``depots``, with one
    ``latitude`` and ``longitude`` per ``region_name``. If neither is available, each depot is estimated as its agents'
    median location. ``payload_kg`` overrides the payload for all depots. If no payload is known, it defaults to 300 kg.
    """
    erp = Erp.open(spark, source)
    agent_locations = get_agent_locations(erp, off_route_too=True)
    depots = (
        resolve_depots(erp, agent_locations)
        if depots is None
        else depots.withColumns(to_cartesian())
    )
    if payload_kg is None and "payload_kg" in depots.columns:
        capacity = _payload_mg()
    else:
        capacity = lit(
            _kg_to_mg(PAYLOAD_KG if payload_kg is None else payload_kg)
        ).cast("long")
    orders = get_orders_with_weight(erp).join(
        assign_depots(agent_locations, depots.withColumn("capacity", capacity)),
        "agent_id",
        "left",
    )
    trips = union_by_name(
        _assign_orders_to_tours(
            orders.withColumn("load_date", explode(travel_days())), "region_name"
        )
    )
    stop_keys = ["load_date", "region_name", "vehicle_no", "stop_no"]
    return cast_decimals_to_double(
        trips.selectExpr(
            *stop_keys, "agent_id", "item AS order_id", "weight_kg", "leg_m", "tour_m"
        )
    )
