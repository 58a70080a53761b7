"""Utilities for directories and small files on the cluster's shared file system."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories this process owns via ``materialize`` and ``allocate_unique_dir``. No others are deleted from shared storage.
_made_in_run: set[str] = set()
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_block", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The working folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and gets a temporary folder until its process ends.
    """
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="stockroute-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_root(spark: SparkSession, output: str | None) -> str:
    """Return a job's output root: ``output`` if given, otherwise a unique path under the shared directory."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_shared_dir(spark)}/stockroute-output/{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so the result survives executor loss.

    A written table gives Spark accurate size statistics for join planning. ``checkpoint()`` would keep the original
    plan's estimate, which in iterative joins grows so large that multiplying it alone takes minutes.
    """
    location = Location(
        rows.sparkSession,
        f"{get_shared_dir(rows.sparkSession)}/stockroute-scratch/{uuid.uuid4().hex}",
    )
    if (scope_locations := _scoped_locations.get()) is not None:
        scope_locations.append(location)
    materialized_df = store(rows, location.path)
    _materialized_locations[materialized_df] = location
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` came directly from ``materialize``, making re-reads cheap and deterministic."""
    return rows in _materialized_locations


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize a loop's next state, and delete the previous one if it came directly from ``materialize``."""
    materialized_df = materialize(next_df)
    if location := _materialized_locations.pop(previous_df, None):
        _delete_owned_dir(location)
    return materialized_df


@contextmanager
def scratch() -> Iterator[None]:
    """Delete everything materialized in the block on exit. DataFrames that depend on it must not be used afterwards."""
    locations: list[Location] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            _delete_owned_dir(location)


def allocate_unique_dir(parent: str, kind: str, subdirs: Iterable[str] = ()) -> str:
    """Return a unique directory path, and register it and its ``subdirs`` so that this run can ``discard`` them."""
    path = f"{parent}/{kind}-{uuid.uuid4().hex}"
    _made_in_run.update([path, *[f"{path}/{name}" for name in subdirs]])
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a directory only if this run registered it via ``allocate_unique_dir``, and return whether it did."""
    if path not in _made_in_run:
        return False
    _delete_owned_dir(Location(spark, path))
    _made_in_run.discard(path)
    return True


def _delete_owned_dir(location: Location) -> None:
    location._files.delete(location._path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def literal_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark's readers match exactly that file."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


class Location:
    """A path on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def stamp(self) -> list[int]:
        """Return the file's size and modification time, for change detection."""
        status = self._files.getFileStatus(self._path)
        return [status.getLen(), status.getModificationTime()]

    def entry_count(self, pattern: str = "[!_.]*") -> int:
        """Count the directory entries matching a glob pattern. The default excludes hidden entries, which Spark skips."""
        return len(self._files.globStatus((self / pattern)._path))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def create(self, text: str = "") -> None:
        """Create a small text file. If the file already exists, raise without overwriting it."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, text: str) -> bool:
        """Atomically create a small file unless it exists. Among concurrent writers, exactly one gets True.

        Requires a file system with either an atomic rename that does not overwrite, such as HDFS, or hard links.
        """
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.create(text)
        try:
            if self._files.getUri().getScheme() != "file":
                return self._files.rename(temp_file._path, self._path) or self._taken()
            # A local rename would overwrite a concurrent writer's file, whereas creating a hard link fails.
            java = self.spark._jvm.java
            link, target = (
                java.io.File(java.net.URI(location.uri)).toPath()
                for location in (self, temp_file)
            )
            java.nio.file.Files.createLink(link, target)
            return True
        except Py4JJavaError as error:
            return self._taken(error)
        finally:
            _delete_owned_dir(temp_file)

    def _taken(self, cause: Exception | None = None) -> bool:
        if not self.exists():
            raise OSError(f"Could not create {self.path}") from cause
        return False

    def read(self) -> str:
        return self.read_from(0).decode()

    def read_from(self, offset: int) -> bytes:
        stream = self._files.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
