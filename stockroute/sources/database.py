"""JDBC access to relational databases, with evenly partitioned reads and idempotent appends."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockroute.operators.frames import conform_to_schema, empty
from stockroute.operators.groups import join_aggregates
from stockroute.sources.digests import build_row_digest_sql
from stockroute.sources.schemas import ID, SchemaError
from stockroute.storage import materialize, scratch

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.stockroute.database"
ROWS_PER_TASK = 2_000_000
HISTOGRAM_BINS = 256
STAGING_ATTEMPTS = 3
ALL_ROWS = "1 = 1"
DIGEST_COLUMN = "row_digest"

# Read timestamps without a time zone, and stream rows in batches instead of fetching them all at once.
DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}


class Database:
    """A JDBC database client. ``options`` are Spark's JDBC options, such as ``url``, ``user`` and ``password``.

    Two extra options are supported: ``rowsPerTask`` and ``hashFunction`` (see ``build_row_digest_sql``).
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        rows_per_task: int = ROWS_PER_TASK,
    ):
        self.spark = spark
        self.options = {**DEFAULT_OPTIONS, **options}
        self.url = self.options.pop("url")
        self.rows_per_task = int(self.options.pop("rowsPerTask", rows_per_task))
        self.hash_function = (
            _validate_identifier(name)
            if (name := self.options.pop("hashFunction", None))
            else None
        )

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> Database:
        """The database whose options are the session's ``spark.stockroute.database.<name>.*`` settings."""
        prefix = f"{SETTINGS_PREFIX}.{name}."
        settings = spark.conf.getAll
        options = {
            key.removeprefix(prefix): value
            for key, value in settings.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise ValueError(f"Set {prefix}url to reach the database {name!r}")
        return cls(spark, options)

    def columns(self, table: str) -> list[str]:
        return [
            name.lower() for name in self._relation(_validate_identifier(table)).columns
        ]

    def count(self, table: str, where: str = ALL_ROWS) -> int:
        return self._query(
            f"SELECT COUNT(*) AS n FROM {_validate_identifier(table)} WHERE {where}"
        )[0][0]

    def ceiling(self, table: str) -> int | None:
        """Return the table's maximum id."""
        return self._query(
            f'SELECT MAX("id") AS top_id FROM {_validate_identifier(table)}'
        )[0][0]

    def present_rows(self, table: str, schema: StructType) -> str:
        """Return a predicate that matches the table's current rows but not those inserted later with higher ids."""
        return (
            ids_up_to_predicate(self.ceiling(table))
            if "id" in schema.names
            else ALL_ROWS
        )

    def checksum(
        self, table: str, schema: StructType, where: str
    ) -> tuple[int, str | None]:
        """Return the count and digest sum of the rows matching ``where``, without fetching them.

        The sum is None if no rows match or any of them has a null digest.
        """
        [(row_count, digest_count, checksum)] = self._query(
            f'SELECT COUNT(*) AS n, COUNT("{DIGEST_COLUMN}") AS m, '
            f'CAST(SUM(CAST("{DIGEST_COLUMN}" AS DECIMAL(31, 0))) AS DECIMAL(31, 0)) AS total '
            f"FROM (SELECT {self._digest(schema)} FROM {_validate_identifier(table)} WHERE {where}) digested"
        )
        return row_count, str(int(checksum)) if row_count == digest_count > 0 else None

    def read(
        self,
        table: str,
        schema: StructType,
        optional_columns: Sequence[str] = (),
        where: str = ALL_ROWS,
        predicates: Sequence[str] | None = None,
        include_digest: bool = False,
    ) -> DataFrame:
        """Read the declared columns of the rows matching ``where``, plus ``row_digest`` if ``include_digest`` is set.

        Each of ``predicates`` defines one partition. By default the table is range-partitioned on its first integer
        column. Any ``optional_columns`` missing from the table are filled with nulls. Tasks do not share a transaction,
        so each row reflects the time at which its task read it.
        """
        existing_columns = self.columns(table)
        missing_columns = [
            name for name in schema.names if name not in existing_columns
        ]
        if missing_required := [
            name for name in missing_columns if name not in optional_columns
        ]:
            raise SchemaError(f"{table} lacks {', '.join(missing_required)}")
        partition_column = next(
            (field.name for field in schema if field.dataType == ID), None
        )
        predicates = predicates or (
            self.ranges(table, partition_column) if partition_column else [ALL_ROWS]
        )
        relation = (
            f"(SELECT whole.*, {self._digest(schema)} FROM {table} whole) digested"
            if include_digest
            else table
        )
        df = self._relation(
            relation, [f"{predicate} AND {where}" for predicate in predicates]
        )
        return conform_to_schema(
            df.withColumns(dict.fromkeys(missing_columns, lit(None))),
            schema,
            *[DIGEST_COLUMN] * include_digest,
        )

    def ranges(self, table: str, column: str, where: str = ALL_ROWS) -> list[str]:
        """Return partition predicates that cover every row exactly once.

        Each partition holds at most roughly ``rows_per_task`` rows matching ``where``. Spark's built-in equal strides
        are prone to skew: a single outlier id would put nearly all rows in one partition.
        """
        quoted_column = f'"{_validate_identifier(column)}"'
        boundaries, partition_size = [], 0
        for low, row_count in self._bins(
            _validate_identifier(table),
            quoted_column,
            f"{quoted_column} IS NOT NULL AND {where}",
            bin_of="0",
        ):
            if partition_size and partition_size + row_count > self.rows_per_task:
                boundaries.append(low)
                partition_size = 0
            partition_size += row_count
        return build_range_predicates(column, boundaries)

    def _digest(self, schema: StructType) -> str:
        return f'{build_row_digest_sql(self.url, self.hash_function, schema) or "CAST(NULL AS BIGINT)"} AS "{DIGEST_COLUMN}"'

    def _bins(
        self, table: str, column: str, where: str, bin_of: str
    ) -> Iterator[tuple[int, int]]:
        """Yield (minimum value, row count) per histogram bin, ascending, splitting oversized bins in the database."""
        for low, high, row_count in self._query(
            "SELECT MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n "
            f"FROM (SELECT {column} AS v, {bin_of} AS b FROM {table} WHERE {where}) binned GROUP BY b"
        ):
            if row_count <= self.rows_per_task or low == high:
                yield low, row_count
            else:
                width = (high - low) // HISTOGRAM_BINS + 1
                yield from self._bins(
                    table,
                    column,
                    f"{column} BETWEEN {low} AND {high}",
                    f"{column} / {width}",
                )

    def write(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        df.write.jdbc(self.url, _validate_identifier(table), "append", self.options)

    def append_new(
        self,
        df: DataFrame,
        table: str,
        key_columns: Sequence[str],
        target_filter: Column | None = None,
    ) -> int:
        """Insert the rows of ``df`` whose key is not yet in the table, in one transaction, and return their count.

        ``df`` must be unique on ``key_columns``. ``target_filter`` limits which existing rows are compared, for example
        to the same dates. Concurrent loads are safe as long as nothing deletes from the table meanwhile: if the table
        has grown since a load compared the keys, that load inserts nothing and retries.
        """
        self.write(empty(self.spark, df.schema), table)
        while True:
            count_unchanged = f"(SELECT COUNT(*) FROM {table}) = {self.count(table)}"
            existing_df = self.read(table, df.schema).where(
                lit(True) if target_filter is None else target_filter
            )
            with scratch():
                new_df = materialize(
                    join_aggregates(
                        df, existing_df.select(*key_columns), key_columns, "left_anti"
                    )
                )
                if (
                    inserted_count := self._insert_once(
                        new_df, table, only_if=count_unchanged
                    )
                ) == new_df.count():
                    log.info("%s: %d rows inserted", table, inserted_count)
                    return inserted_count

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite a result table with ``df`` in one transaction, creating the table if it does not exist."""
        self.write(empty(self.spark, df.schema), table)
        with scratch():
            self._insert_once(materialize(df), table, f"DELETE FROM {table}")

    def execute(self, *statements: str) -> list[int]:
        """Run SQL statements in one transaction and return the number of rows affected by each."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            counts = [
                connection.createStatement().executeLargeUpdate(statement)
                for statement in statements
            ]
            connection.commit()
            return counts
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _insert_once(
        self, df: DataFrame, table: str, *pre_statements: str, only_if: str = ALL_ROWS
    ) -> int:
        """Insert via a staging table, because a task that fails just after committing writes duplicates on retry.

        The target table is locked only for the final step, which runs entirely inside the database.
        """
        expected_count = df.count()
        columns = ", ".join(f'"{_validate_identifier(name)}"' for name in df.columns)
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"stockroute_{uuid.uuid4().hex}"
            self.write(empty(self.spark, df.schema), staging_table)
            try:
                self.write(df, staging_table)
                if self.count(staging_table) == expected_count:
                    insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} WHERE {only_if}"
                    return self.execute(
                        f"LOCK TABLE {table} IN EXCLUSIVE MODE",
                        *pre_statements,
                        insert_sql,
                    )[-1]
            finally:
                self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows for {table}; nothing was inserted"
        )

    def _relation(
        self, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self.options
        )

    def _query(self, sql: str) -> list[tuple]:
        """Run a query in the database and collect its sorted rows. Intended for a few hundred rows at most."""
        return sorted(map(tuple, self._relation(f"({sql}) answer").collect()))


def build_range_predicates(column: str, boundaries: Sequence[int]) -> list[str]:
    """Return predicates that cover every row exactly once, with a range starting at each of the sorted ``boundaries``."""
    if not boundaries:
        return [ALL_ROWS]
    quoted_column = f'"{_validate_identifier(column)}"'
    inner_ranges = [
        f"({quoted_column} >= {low} AND {quoted_column} < {high})"
        for low, high in pairwise(boundaries)
    ]
    return [
        f"({quoted_column} < {boundaries[0]} OR {quoted_column} IS NULL)",
        *inner_ranges,
        f"({quoted_column} >= {boundaries[-1]})",
    ]


def ids_up_to_predicate(max_id: int | None) -> str:
    return '"id" IS NULL' if max_id is None else f'("id" <= {max_id} OR "id" IS NULL)'


def ids_above_predicate(max_id: int | None) -> str:
    return '"id" IS NOT NULL' if max_id is None else f'"id" > {max_id}'


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table or column name")
    return name
