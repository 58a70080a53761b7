"""Predicates for stock moves into or out of a set of locations. A move with a null endpoint matches neither."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_inbound_move(*location_ids: int) -> Column:
    return col("location_dest_id").isin(*location_ids) & ~col("location_id").isin(
        *location_ids
    )


def leaves(*location_ids: int) -> Column:
    return col("location_id").isin(*location_ids) & ~col("location_dest_id").isin(
        *location_ids
    )
