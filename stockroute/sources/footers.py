"""Validate every Parquet file of a table against the declared schema, reading only the file footers.

Spark infers a table's schema from one file, and silently returns nulls for a column that another file lacks. Schema
merging does not detect this, because the merged schema includes a column as long as any one file has it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroute.concurrency import map_concurrently
from stockroute.sources.schemas import SchemaError
from stockroute.storage import Location

# Serialize this module's functions with the task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many footers are read directly on the driver, which is faster than launching a Spark job.
FILES_PER_TASK = 256

MISSING, UNREADABLE = "missing", "unreadable"


class SchemaMismatch(NamedTuple):
    """A schema mismatch in a column or a nested field, named by its dotted path.

    ``found`` is the actual type, ``MISSING`` or ``UNREADABLE``. ``files`` is the number of affected files, and ``file``
    is the first of them.
    """

    column: str
    found: str
    file: str
    files: int = 1

    def __str__(self) -> str:
        location = unquote(self.file) + (
            f" and {self.files - 1} more" if self.files > 1 else ""
        )
        if self.found == UNREADABLE:
            return f"has no readable Parquet footer in {location}"
        if self.found == MISSING:
            return f"lacks {self.column} in {location}"
        return f"has {self.column} as {self.found} in {location}"


def find_table_mismatches(
    rows: DataFrame, path: str, declared: StructType
) -> list[SchemaMismatch]:
    """Run ``find_schema_mismatches`` on the input files of ``rows``, skipping ``name=value`` partition columns."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    folders = (
        files[0].rpartition(f"/{path.rpartition('/')[2]}")[2].split("/")[:-1]
        if files
        else []
    )
    partition_columns = {
        folder.partition("=")[0].lower() for folder in folders if "=" in folder
    }
    return find_schema_mismatches(
        spark,
        files,
        StructType(
            [field for field in declared if field.name not in partition_columns]
        ),
    )


def find_schema_mismatches(
    spark: SparkSession, files: Sequence[str], declared: StructType
) -> list[SchemaMismatch]:
    """Return all mismatches between ``declared`` and the files at the given URIs, including files with no rows.

    Extra columns are allowed, and names are matched case-insensitively. Executors read the files with PyArrow. Files on
    a file system that only Spark can open are read on the driver instead.
    """
    expected_types = _flatten_field_types(to_arrow_schema(declared))
    if len(files) <= FILES_PER_TASK:
        mismatches = [
            mismatch
            for file in files
            for mismatch in _find_mismatches_with_arrow(file, expected_types)
        ]
    else:
        mismatches = _find_mismatches_on_executors(spark, files, expected_types)
    if unreadable_files := [
        mismatch.file for mismatch in mismatches if mismatch.found == UNREADABLE
    ]:
        retry_results = map_concurrently(
            spark,
            lambda file: _find_mismatches_with_spark(spark, file, expected_types),
            unreadable_files,
        )
        mismatches = [
            mismatch for mismatch in mismatches if mismatch.found != UNREADABLE
        ] + [mismatch for result in retry_results for mismatch in result]

    grouped: dict[tuple, SchemaMismatch] = {}
    for mismatch in sorted(mismatches):
        existing = grouped.get(mismatch[:2])
        grouped[mismatch[:2]] = (
            existing._replace(files=existing.files + mismatch.files)
            if existing
            else mismatch
        )
    return list(grouped.values())


def raise_on_mismatches(table: str, mismatches: Iterable[SchemaMismatch]) -> None:
    """Raise ``SchemaError`` if there are any mismatches, naming the column and file of each."""
    if messages := [f"{table} {mismatch}" for mismatch in mismatches]:
        raise SchemaError("; ".join(messages))


def _find_mismatches_on_executors(
    spark: SparkSession, files: Sequence[str], wanted: dict[str, str]
) -> list[SchemaMismatch]:
    output_schema = pa.schema(dict.fromkeys(SchemaMismatch._fields[:3], pa.string()))

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mismatches = [
                mismatch
                for file in batch["file"].to_pylist()
                for mismatch in _find_mismatches_with_arrow(file, wanted)
            ]
            yield pa.RecordBatch.from_pylist(
                [mismatch._asdict() for mismatch in mismatches], output_schema
            )

    unreadable_file_key = when(col("found") == UNREADABLE, col("file")).alias("unread")
    summary_df = (
        spark.createDataFrame(pa.table({"file": files}))
        .repartition(math.ceil(len(files) / FILES_PER_TASK))
        .mapInArrow(validate_batches, "column string, found string, file string")
        .groupBy("column", "found", unreadable_file_key)
        .agg(F.min("file"), count("*"))
    )
    return [SchemaMismatch(*row) for row in summary_df.drop("unread").collect()]


def _find_mismatches_with_arrow(
    file: str, wanted: dict[str, str]
) -> list[SchemaMismatch]:
    try:
        filesystem, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        return _faults(file, pq.read_schema(path, filesystem=filesystem), wanted)
    except (OSError, pa.ArrowException):
        return [SchemaMismatch("", UNREADABLE, file)]


def _find_mismatches_with_spark(
    spark: SparkSession, file: str, wanted: dict[str, str]
) -> list[SchemaMismatch]:
    """Validate a file by reading its footer through Spark's file system.

    A Parquet file ends with its footer, the 4-byte footer length, and the same magic bytes that it starts with.
    """
    location = Location(spark, unquote(file))
    magic_bytes = b"PAR1"
    file_size, _ = location.stamp()
    if file_size == 0:
        return []
    footer_length = int.from_bytes(
        location.read_from(max(file_size - 8, 0))[:4], "little"
    )
    try:
        tail = (
            location.read_from(file_size - 8 - footer_length)
            if footer_length + 8 < file_size
            else b""
        )
        return _faults(
            file, pq.read_schema(pa.BufferReader(magic_bytes + tail)), wanted
        )
    except (OSError, pa.ArrowException):
        return [SchemaMismatch("", UNREADABLE, file)]


def _faults(
    file: str, schema: pa.Schema, wanted: dict[str, str]
) -> list[SchemaMismatch]:
    actual_types = _flatten_field_types(schema)
    mismatched_fields = [
        name
        for name, expected_type in wanted.items()
        if actual_types.get(name) != expected_type
    ]
    # Skip nested fields whose parent is already reported as a mismatch.
    outermost_fields = [
        name
        for name in mismatched_fields
        if name.rpartition(".")[0] not in mismatched_fields
    ]
    return [
        SchemaMismatch(name, actual_types.get(name, MISSING), file)
        for name in outermost_fields
    ]


def _flatten_field_types(
    fields: Iterable[pa.Field], prefix: str = ""
) -> dict[str, str]:
    """Map each column and nested field to its type name, ignoring Arrow type distinctions that Spark does not make."""
    field_types = {}
    for field in fields:
        name = prefix + field.name.lower()
        data_type = field.type
        list_prefix = ""
        while hasattr(data_type, "value_type"):
            data_type, list_prefix = data_type.value_type, list_prefix + (
                "" if pa.types.is_dictionary(data_type) else "list of "
            )
        if pa.types.is_struct(data_type):
            field_types |= {
                name: f"{list_prefix}struct",
                **_flatten_field_types(data_type, f"{name}."),
            }
        elif pa.types.is_timestamp(data_type):
            field_types[name] = list_prefix + (
                "timestamp" if data_type.tz else "timestamp_ntz"
            )
        else:
            field_types[name] = list_prefix + str(data_type).removeprefix(
                "large_"
            ).removesuffix("_view")
    return field_types
