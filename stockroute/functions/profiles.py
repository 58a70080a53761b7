"""Helpers for a partner's delivery profiles: an array of structs with route, depot, village and coordinates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    exists,
    get,
    inline,
    inline_outer,
    size,
    struct,
    transform,
)

from stockroute.functions.geo import is_located


def is_routed(profile: Column) -> Column:
    return profile["route_id"].isNotNull()


def is_stop(profile: Column) -> Column:
    """Check whether the profile is a usable delivery stop, with both a route and valid coordinates."""
    return is_routed(profile) & is_located(profile)


def first_matching_profile(predicate: Callable[[Column], Column]) -> Column:
    """Return the first profile in array order that satisfies ``predicate``, or null if none does."""
    return get(F.filter("profiles", predicate), 0)


def select_lowest_route(df: DataFrame, count_col: str) -> DataFrame:
    """Select each row's lowest route by id, then name (nulls last), and count its ``explode_routes`` rows."""

    def build_sort_key(profile: Column) -> Column:
        route_id, route_name = (
            profile[field].alias(field) for field in ("route_id", "route_name")
        )
        return struct(route_id, profile["route_name"].isNull(), route_name)

    routes = F.filter("profiles", is_routed)
    routed_df = df.where(exists("profiles", is_routed)).withColumn(
        "route", array_min(transform(routes, build_sort_key))
    )
    result_df = routed_df.select(
        "*", "route.route_id", "route.route_name", size(routes).alias(count_col)
    )
    return result_df.drop("profiles", "route")


def explode_profiles(df: DataFrame) -> DataFrame:
    """Explode to one row per profile, flattening its fields into columns. Rows without profiles get nulls."""
    return df.select("*", inline_outer("profiles")).drop("profiles")


def explode_routes(df: DataFrame) -> DataFrame:
    """Explode to one row per profile that has a route. Rows without any such profile are dropped."""
    return (
        df.select("*", inline("profiles"))
        .drop("profiles")
        .where(col("route_id").isNotNull())
    )
