"""Broadcast a model so that each Python worker holds one long-lived instance."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` of bounded size. Each worker deserializes it once and reuses it and its caches across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPayload(model))


class _SelfContainedPayload:
    """Serializes a value with cloudpickle. Broadcasts pickle classes by reference, which fails without this package."""

    def __init__(self, value: object):
        self.packed = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.packed,)
