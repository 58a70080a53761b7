"""Versioned storage for fitted models and their scores."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockroute.concurrency import map_concurrently
from stockroute.sinks.versions import Versions
from stockroute.storage import resolve_output_root, store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A fitted model, with small values in ``parameters`` and state that scales with the data in ``tables``."""

    parameters: dict = field(default_factory=dict)
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


class ModelStore:
    """Versioned storage for one job's model and the scores it produces."""

    def __init__(self, spark: SparkSession, output: str | None, name: str):
        self.spark = spark
        self.name = name
        base_path = f"{resolve_output_root(spark, output)}/{name}"
        self._models = Versions(spark, f"{base_path}/model")
        self._scores = Versions(spark, f"{base_path}/scores")

    def save(self, model: Model) -> None:
        with self._models.write() as version:
            map_concurrently(
                self.spark,
                lambda name: store(model.tables[name], f"{version.path}/{name}"),
                model.tables,
            )
            schemas = {
                name: table.schema.jsonValue() for name, table in model.tables.items()
            }
            version.notes.update(parameters=model.parameters, tables=schemas)

    def load(self) -> Model:
        version = self._models.current()
        tables = {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{version.path}/{name}"
            )
            for name, schema in version.notes["tables"].items()
        }
        return Model(version.notes["parameters"], tables)

    def record(
        self, scores: DataFrame, measure: Callable[[DataFrame], dict]
    ) -> DataFrame:
        """Write ``scores`` with the evaluation metrics computed by ``measure``, and return the stored rows."""
        with self._scores.write() as version:
            stored_df = store(scores, version.path)
            version.notes.update(
                model=self._models.current().name, quality=measure(stored_df)
            )
        log.info("%s: %s", self.name, version.notes["quality"])
        return stored_df

    def quality(self) -> dict:
        """Return the evaluation metrics for the latest scores."""
        return self._scores.current().notes["quality"]
