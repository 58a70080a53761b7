"""Helpers for building small extracts and comparing results."""

from __future__ import annotations

import csv
import io
import math
import os
import uuid
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroute.session import build_session
from stockroute.sources.erp import DECLARED_SCHEMAS
from stockroute.sources.schemas import TABLES


def create_local_session() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which finish faster without the JVM's optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_extract_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _coerce_value(value, data_type: pa.DataType):
    """Coerce a value to match its Arrow type, so tests can use ISO strings for dates and times and numbers for decimals."""
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        assert value.keys() <= {
            field.name for field in data_type
        }, f"Unknown column in {value}"
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(arrow_schema)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file. Omitted columns are null, except ``id``, which defaults to the 1-based row number."""
    if "id" in DECLARED_SCHEMAS[table].names:
        rows = [
            {"id": row_number, **row} for row_number, row in enumerate(rows, start=1)
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(DECLARED_SCHEMAS[table], rows), path)


def write_extract(extract_dir: Path, **tables: list[dict]) -> str:
    """Write a complete extract. Required tables that are not provided are written empty."""
    assert tables.keys() <= DECLARED_SCHEMAS.keys()
    for table in TABLES | tables:
        write_table(extract_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(extract_dir)


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in DECLARED_SCHEMAS:
        if (path := Path(extract_dir) / f"{table}.parquet").exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def _sort_key(row: tuple) -> list:
    return [
        (
            value is None,
            repr(round(value, 6) + 0.0) if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"Found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _normalise_cell(cell):
    return (
        str(cell)
        if isinstance(cell, date)
        else float(cell) if isinstance(cell, Decimal) else cell
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if one column is given, with dates and timestamps as strings."""
    rows = [
        tuple(map(_normalise_cell, row)) for row in df.select(*columns or "*").collect()
    ]
    rows.sort(key=lambda row: [(cell is None, cell) for cell in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Return a metric, such as ``numFiles``, for each file scan in the plan. ``df`` must already have been collected."""

    def collect_metrics(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return [node.metrics().apply(metric).value()]
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return collect_metrics(
                node.plan()
                if node_type.endswith("QueryStageExec")
                else node.executedPlan()
            )
        children = node.children()
        return [
            value
            for i in range(children.size())
            for value in collect_metrics(children.apply(i))
        ]

    return collect_metrics(df._jdf.queryExecution().executedPlan())


def read_csv_files(report_dir: Path, section: str = "*") -> list[list[list[str]]]:
    """Return the records of each file in a report's latest version, parsed with a CSV reader independent of Spark."""
    files = []
    for path in sorted(max(report_dir.glob("v*")).glob(f"{section}/part-*.csv")):
        with path.open(encoding="utf-8", newline="") as stream:
            files.append(list(csv.reader(stream, strict=True)))
    return files


def read_csv_column(report_dir: Path, column: str, section: str = "*") -> list[str]:
    """Return the values of one report column in the order they were written."""
    return [
        record[header.index(column)]
        for header, *records in read_csv_files(report_dir, section)
        for record in records
    ]


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle bytes written by its stages."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def measure_rows_written(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of rows its stages wrote to files."""
    return sum(stage.outputRecords() for stage in _run_and_get_stages(spark, job))


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of rows its stages read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    # Spark evicts skipped stages from the status store early. They wrote nothing, so they are safe to ignore.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
