"""Publish related tables, whose files land at different times, as a single copy with referential integrity.

Each run processes only new files and pending rows. A row whose parent has not been published is held as pending, along
with its unresolved foreign key, and a later run publishes it once the parent arrives.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit
from pyspark.sql.types import StructType

from stockroute.concurrency import run_concurrently, map_concurrently
from stockroute.functions.amounts import total
from stockroute.operators.details import IdFilter, prefilter_details
from stockroute.operators.frames import empty, union_by_name
from stockroute.sinks.commits import ConcurrentWriteError
from stockroute.sinks.table_sets import TableSpec, TableSet
from stockroute.sources.erp import Erp, table_path
from stockroute.sources.footers import raise_on_mismatches, find_schema_mismatches
from stockroute.sources.schemas import COUNT, ID, TABLES, TEXT, record
from stockroute.storage import (
    Location,
    literal_path,
    resolve_output_root,
    materialize,
    scratch,
)

log = logging.getLogger(__name__)

# Each table's foreign key columns, mapped to the parent tables they reference.
FOREIGN_KEYS = {
    "sale_order": {},
    "purchase_order_line": {},
    "sale_order_line": {"order_id": "sale_order"},
    "stock_move": {"sale_id": "sale_order", "purchase_line_id": "purchase_order_line"},
    "account_invoice_line": {
        "sale_line_id": "sale_order_line",
        "purchase_line_id": "purchase_order_line",
    },
    "ofs_delivery": {"line_id": "sale_order_line"},
}

# The measure column whose total is used as each table's checksum.
MEASURE_COLS = {
    "sale_order": "amount_total",
    "purchase_order_line": "product_qty",
    "sale_order_line": "product_uom_qty",
    "stock_move": "product_qty",
    "account_invoice_line": "quantity",
    "ofs_delivery": "qty",
}

LANDED_FILE_COL = "landed_file"
LANDED_FILE_SCHEMA = record(
    table_name=TEXT, landed_file=TEXT, size=COUNT, modified=COUNT
)
MISSING_PARENT_SCHEMA = record(waits_for=TEXT, missing_id=ID)


def _build_table_specs() -> dict[str, TableSpec]:
    specs = {"files": TableSpec(LANDED_FILE_SCHEMA)}
    for name in FOREIGN_KEYS:
        schema = StructType([*TABLES[name], LANDED_FILE_SCHEMA[LANDED_FILE_COL]])
        specs[name] = TableSpec(schema)
        specs[f"waiting/{name}"] = TableSpec(
            StructType([*schema, *MISSING_PARENT_SCHEMA])
        )
    return specs


class PublishedTables:
    """A consistent view of all six tables as of one commit, isolated from later runs."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._tables = TableSet(spark, f"{output}/published_copy", _build_table_specs())

    def table(self, name: str) -> DataFrame:
        return self._tables.read(name).drop(LANDED_FILE_COL)

    def waiting(self, name: str) -> DataFrame:
        """Return pending rows with their source file, first unresolved foreign key (``waits_for``) and missing id."""
        return self._tables.read(f"waiting/{name}")

    def as_source(self, others: Erp) -> Erp:
        """Return a job source that reads the published tables and falls back to ``others`` for the rest."""
        return others.replacing(**{name: self.table(name) for name in FOREIGN_KEYS})

    def summary(self) -> DataFrame:
        """Return each table's published and pending row counts, and the measure total of its published rows."""
        dfs = [
            self.spark.range(1).select(
                explode(lit(list(FOREIGN_KEYS))).alias("table_name")
            )
        ]
        for name, measure_col in MEASURE_COLS.items():
            dfs.append(
                self.table(name).selectExpr(
                    f"'{name}' AS table_name",
                    "true AS out",
                    f"{measure_col} AS measure",
                )
            )
            dfs.append(
                self.waiting(name).selectExpr(f"'{name}' AS table_name", "false AS out")
            )
        return (
            union_by_name(dfs)
            .groupBy("table_name")
            .agg(
                count_if("out").alias("published_rows"),
                count_if(~col("out")).alias("waiting_rows"),
                total("measure").cast("double").alias("measure_total"),
            )
        )

    def take_in(self, landing: str) -> int:
        """Ingest the new files under ``landing``, publish the rows whose parents exist, and return the file count.

        This instance must not be reused afterwards. If a file does not match its table's schema, ``SchemaError`` names
        it and nothing is published. Files that land during the run are left for the next one. Deleting a file leaves
        its rows published. Overwriting a file retracts its old rows and revalidates the foreign keys of every row.
        """
        tables = self._tables
        processed_files = self._tables.read("files")
        with scratch():
            known_files = processed_files.select(
                LANDED_FILE_COL, lit(True).alias("overwritten")
            )
            new_files = _list_landed_files(self.spark, landing).join(
                processed_files, LANDED_FILE_SCHEMA.names, "left_anti"
            )
            new_files = materialize(
                new_files.join(known_files, LANDED_FILE_COL, "left")
            )
            files_by_table, has_overwrites = defaultdict(list), False
            for file in new_files.collect():
                files_by_table[file.table_name].append(file.landed_file)
                has_overwrites |= bool(file.overwritten)
            if not files_by_table:
                return 0
            for name, uris in files_by_table.items():
                raise_on_mismatches(
                    name, find_schema_mismatches(self.spark, uris, TABLES[name])
                )

            def publish_table(name: str) -> None:
                existing_df = self.waiting(name).drop(*MISSING_PARENT_SCHEMA.names)
                if has_overwrites:
                    existing_df = union_by_name([existing_df, tables.read(name)]).join(
                        new_files, LANDED_FILE_COL, "left_anti"
                    )
                    tables.clear(name)
                self._sort_out(
                    name,
                    union_by_name(
                        [
                            _read_landed_files(
                                self.spark, name, files_by_table.get(name)
                            ),
                            existing_df,
                        ]
                    ),
                )

            sorter = TopologicalSorter(
                {
                    name: foreign_keys.values()
                    for name, foreign_keys in FOREIGN_KEYS.items()
                }
            )
            sorter.prepare()
            while ready_tables := sorter.get_ready():
                map_concurrently(self.spark, publish_table, ready_tables)
                sorter.done(*ready_tables)

            if not new_files.join(
                _list_landed_files(self.spark, landing),
                LANDED_FILE_SCHEMA.names,
                "left_anti",
            ).isEmpty():
                raise ConcurrentWriteError(
                    f"A file under {landing} was changed while it was being read; run this again"
                )
            tables.clear("files")
            tables.append(
                "files",
                union_by_name(
                    [
                        processed_files.join(new_files, LANDED_FILE_COL, "left_anti"),
                        new_files,
                    ]
                ),
            )
        tables.commit()
        file_count = sum(map(len, files_by_table.values()))
        log.info("%d files from %s published to %s", file_count, landing, tables.path)
        return file_count

    def _sort_out(self, name: str, df: DataFrame) -> None:
        """Publish the rows whose foreign keys all resolve, and replace the table's pending rows with the rest.

        Only the distinct foreign key values are joined to the parent's ids. The full rows are then split on the missing
        ids without a shuffle, even if a late parent file leaves millions of rows pending.
        """

        def find_missing_ids(foreign_key: str) -> IdFilter:
            referenced_ids = df.select(col(foreign_key).alias("id")).dropna()
            parent_ids = prefilter_details(
                self._tables.read(FOREIGN_KEYS[name][foreign_key]).select("id"),
                referenced_ids,
                "id",
            )
            return IdFilter.pinned(
                referenced_ids.distinct().join(parent_ids, "id", "left_anti")
            )

        foreign_keys = list(FOREIGN_KEYS[name])
        tables = self._tables
        if not foreign_keys:
            tables.append(name, df)
            return
        valid_df, pending_dfs = df, []
        for foreign_key, missing_ids in zip(
            foreign_keys, map_concurrently(self.spark, find_missing_ids, foreign_keys)
        ):
            orphaned_df, valid_df = missing_ids.split(valid_df, foreign_key)
            pending_dfs.append(
                orphaned_df.withColumns(
                    {"waits_for": lit(foreign_key), "missing_id": col(foreign_key)}
                )
            )
        tables.clear(f"waiting/{name}")
        run_concurrently(
            self.spark,
            lambda: tables.append(name, valid_df),
            lambda: tables.append(f"waiting/{name}", union_by_name(pending_dfs)),
        )


def _list_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """List the files currently under ``landing``, excluding hidden files such as in-progress uploads."""
    listings = [empty(spark, LANDED_FILE_SCHEMA)]
    for name in FOREIGN_KEYS:
        if Location(spark, table_path(landing, name)).exists():
            files = spark.read.load(
                table_path(landing, name), "binaryFile", recursiveFileLookup=True
            )
            file_metadata = files.selectExpr(
                f"'{name}'",
                "_metadata.file_path",
                "length",
                "unix_micros(modificationTime)",
            )
            listings.append(file_metadata.toDF(*LANDED_FILE_SCHEMA.names))
    return union_by_name(listings)


def _read_landed_files(
    spark: SparkSession, name: str, files: list[str] | None
) -> DataFrame:
    if not files:
        return empty(spark, TABLES[name])
    df = spark.read.schema(TABLES[name]).parquet(*map(literal_path, files))
    return df.withColumn(LANDED_FILE_COL, col("_metadata.file_path"))


def publish_landed_tables(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Publish the landed orders, lines, purchases, moves, invoice lines and deliveries whose parent rows all exist.

    ``landing`` contains a file or directory named ``<table>.parquet`` for each table that has received data.
    """
    output_root = resolve_output_root(spark, output)
    PublishedTables(spark, output_root).take_in(str(landing))
    return PublishedTables(spark, output_root).summary()
