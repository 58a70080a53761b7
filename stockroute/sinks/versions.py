"""Atomically replace an output by writing each version to a new numbered directory.

Overwriting in place leaves no readable data if the job fails midway, and deletes whatever a mistyped path points to.
Instead, a version becomes visible only once its marker file exists. Concurrent writers each reserve a unique version
number, so their files never mix, and the writer that started last takes precedence.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stockroute.storage import Location, store

METADATA_FILE = "_notes.json"
FINISHED_MARKER = "_FINISHED"
CLAIMS_DIR = "_begun"


@dataclass
class Version:
    """A numbered version directory and the metadata recorded by its writer."""

    name: str
    path: str
    notes: dict = field(default_factory=dict)

    @property
    def number(self) -> int:
        return int(self.name[1:])


class Versions:
    """An output stored as numbered versions, where the latest finished version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def _names(self) -> list[str]:
        return [
            name for name in self.folder.names() if re.fullmatch(r"v[0-9]{8}", name)
        ]

    def finished(self) -> Iterator[Version]:
        """Yield the finished versions, newest first."""
        for name in reversed(self._names()):
            version_dir = self.folder / name
            if (version_dir / FINISHED_MARKER).exists():
                yield Version(
                    name,
                    version_dir.path,
                    json.loads((version_dir / METADATA_FILE).read()),
                )

    def current(self) -> Version:
        version = next(self.finished(), None)
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been written to {self.folder.path} yet"
            )
        return version

    def begin(self) -> Version:
        """Reserve a new version, which stays invisible to readers until it is finished."""
        number = max((int(name[1:]) for name in self._names()), default=0) + 1
        while not (self.folder / f"{CLAIMS_DIR}/{number:08d}").claim(""):
            number += 1
        name = f"v{number:08d}"
        return Version(name, f"{self.folder.path}/{name}")

    def finish(self, version: Version) -> None:
        (self.folder / f"{version.name}/{METADATA_FILE}").create(
            json.dumps(version.notes, indent=2)
        )
        (self.folder / f"{version.name}/{FINISHED_MARKER}").create()

    @contextmanager
    def write(self) -> Iterator[Version]:
        """Yield a new version to write to. It becomes current if the block exits without an exception."""
        version = self.begin()
        yield version
        self.finish(version)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the Parquet table at ``path`` and return it, read back from storage."""
    with Versions(df.sparkSession, path).write() as version:
        return store(df, version.path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by ``replace_table``."""
    return spark.read.parquet(Versions(spark, path).current().path)
