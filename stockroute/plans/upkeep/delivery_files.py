"""Ingest the delivery report CSV files uploaded by field devices."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    to_csv,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from stockroute.concurrency import map_concurrently
from stockroute.functions.amounts import coalesce_zero, cast_decimals_to_double
from stockroute.operators.details import prefilter_details
from stockroute.operators.frames import replicate_rows, row_hash, union_by_name
from stockroute.sinks.csv_reports import CSV_OPTIONS, create_csv_text_reader
from stockroute.sinks.table_sets import TableSpec, TableSet
from stockroute.sinks.versions import Versions
from stockroute.sources.erp import Erp, Source
from stockroute.sources.schemas import (
    COUNT,
    DATE,
    FLAG,
    ID,
    QUANTITY,
    TABLES,
    TEXT,
    TIME,
    SchemaError,
    record,
)
from stockroute.storage import (
    Location,
    literal_path,
    resolve_output_root,
    materialize,
    scratch,
)

log = logging.getLogger(__name__)

ACCEPTED_SCHEMA = TABLES["ofs_delivery"]
QUARANTINE_SCHEMA = StructType(
    [*ACCEPTED_SCHEMA, *record(status=TEXT, raw_text=TEXT, source_file=TEXT)]
)

# Spark fills this column with the raw record when it has the wrong number of fields.
CORRUPT_RECORD_COL = "broken_record"

UPLOAD_SCHEMA = record(file=TEXT, size=COUNT, modified=COUNT)

# Stored with every row and used for deduplication when a file is uploaded again.
PROVENANCE_SCHEMA = record(source_file=TEXT, text_hash=ID)

INGESTION_TABLES = {
    "accepted": TableSpec(StructType([*ACCEPTED_SCHEMA, *PROVENANCE_SCHEMA])),
    "quarantined": TableSpec(
        StructType([*QUARANTINE_SCHEMA, PROVENANCE_SCHEMA["text_hash"]])
    ),
    "uploads": TableSpec(UPLOAD_SCHEMA),
}

# Valid format for each type. A cast alone would round numbers, complete partial dates, or ignore text after a date.
TYPE_PATTERNS = {
    ID: r"[+-]?\d+",
    QUANTITY: r"[+-]?\d+(\.\d{1,3}0*)?",
    TIME: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?",
    DATE: r"\d{4}-\d\d-\d\d",
    FLAG: "(?i)true|false|[tf01]",
}


def read_delivery_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read every field as a string, so that one malformed value does not discard the rest of its row."""
    reader = create_csv_text_reader(spark, [*ACCEPTED_SCHEMA.names, CORRUPT_RECORD_COL])
    raw_df = reader.csv(
        paths, columnNameOfCorruptRecord=CORRUPT_RECORD_COL, recursiveFileLookup=True
    )
    return raw_df.withColumns(
        {
            "source_file": col("_metadata.file_path"),
            "text_hash": row_hash(raw_df.columns),
        }
    )


def _parse_field(field: StructField) -> Column:
    raw_col = col(field.name)
    if field.dataType not in TYPE_PATTERNS:
        return raw_col
    return when(
        raw_col.rlike(rf"\A *(?:{TYPE_PATTERNS[field.dataType]}) *\z"),
        raw_col.try_cast(field.dataType),
    )


def screen_deliveries(text: DataFrame, erp: Erp) -> DataFrame:
    """Parse and validate rows, setting ``status`` to ``unreadable``, ``no_line``, ``unknown_line`` or ``accepted``."""
    parsed_cols = {field.name: _parse_field(field) for field in ACCEPTED_SCHEMA}
    is_malformed = col(CORRUPT_RECORD_COL).isNotNull()
    for name, parsed_col in parsed_cols.items():
        is_malformed |= col(name).isNotNull() & parsed_col.isNull()
    status = (
        when(is_malformed, "unreadable")
        .when(col("line_id").isNull(), "no_line")
        .when(col("known_line").isNull(), "unknown_line")
        .otherwise("accepted")
    )
    raw_csv = to_csv(
        struct(*ACCEPTED_SCHEMA.names),
        {name: CSV_OPTIONS[name] for name in CSV_OPTIONS if name != "header"},
    )
    return (
        text.join(
            erp.lines.selectExpr("line_id AS known_line"),
            parsed_cols["line_id"] == col("known_line"),
            "left",
        )
        .withColumn("status", status)
        .withColumn(
            "raw_text",
            when(col("status") != "accepted", coalesce(CORRUPT_RECORD_COL, raw_csv)),
        )
        .withColumns(parsed_cols)
        .select(*QUARANTINE_SCHEMA.names, "text_hash")
    )


class DeliveryIngestor:
    """Incrementally ingests delivery files into tables of accepted and quarantined rows.

    A run commits both kinds of rows and their file names atomically, so no file is ingested twice. If two runs
    overlap, the later one commits nothing and raises ``ConcurrentWriteError``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def ingest(self, inbox: str, erp: Erp) -> int:
        """Ingest new data under ``inbox`` and return the number of files that were new or had new rows.

        For an appended or re-uploaded file, only occurrences of a row beyond those already stored for it are ingested.
        """
        tables = self._stored()
        processed_uploads = tables.read("uploads")
        listing = self.spark.read.load(inbox, "binaryFile", recursiveFileLookup=True)
        uploads = listing.select(
            "_metadata.file_path", "length", unix_micros("modificationTime")
        ).toDF(*UPLOAD_SCHEMA.names)
        pending_uploads = uploads.join(
            processed_uploads, UPLOAD_SCHEMA.names, "left_anti"
        )
        known_files = processed_uploads.select(
            "file", lit(True).alias("known")
        ).distinct()
        known_by_path = {
            literal_path(row.file): row.known
            for row in pending_uploads.join(known_files, "file", "left").collect()
        }
        if not known_by_path:
            return 0
        new_paths, modified_paths = (
            [
                path
                for path in sorted(known_by_path)
                if bool(known_by_path[path]) is is_known
            ]
            for is_known in (False, True)
        )
        with scratch():
            raw_dfs, file_count = (
                [read_delivery_files(self.spark, new_paths)] if new_paths else []
            ), len(new_paths)
            with _translate_header_errors():
                if modified_paths:
                    raw_dfs.append(
                        materialize(
                            _find_new_rows(
                                read_delivery_files(self.spark, modified_paths), tables
                            )
                        )
                    )
                    file_count += raw_dfs[-1].select("source_file").distinct().count()
                validated_df = materialize(
                    screen_deliveries(union_by_name(raw_dfs), erp)
                )
            is_accepted = col("status") == "accepted"
            new_rows = {
                "accepted": validated_df.where(is_accepted),
                "quarantined": validated_df.where(~is_accepted),
                "uploads": pending_uploads,
            }
            map_concurrently(
                self.spark, lambda name: tables.append(name, new_rows[name]), new_rows
            )
        tables.commit(runs=tables.notes.get("runs", 0) + 1)
        log.info("New rows of %d delivery files taken in from %s", file_count, inbox)
        return file_count

    def accepted(self) -> DataFrame:
        return self._stored().read("accepted").select(*ACCEPTED_SCHEMA.names)

    def quarantined(self) -> DataFrame:
        return self._stored().read("quarantined").select(*QUARANTINE_SCHEMA.names)

    def _stored(self) -> TableSet:
        """Open the ingestion tables, migrating the legacy layout (one numbered version per run) on first access."""
        tables = TableSet(self.spark, self.path, INGESTION_TABLES)
        if tables.notes or not (
            legacy_runs := list(Versions(self.spark, self.path).finished())
        ):
            return tables
        for name, subdir in zip(
            INGESTION_TABLES, ("outcome=accepted", "outcome=quarantined", "uploads")
        ):
            locations = [
                Location(self.spark, f"{run.path}/{subdir}") for run in legacy_runs
            ]
            if paths := [location.path for location in locations if location.exists()]:
                tables.append(
                    name,
                    self.spark.read.schema(INGESTION_TABLES[name].schema).parquet(
                        *paths
                    ),
                )
        tables.commit(runs=len(legacy_runs))
        return TableSet(self.spark, self.path, INGESTION_TABLES)


def _find_new_rows(text: DataFrame, tables: TableSet) -> DataFrame:
    stored_keys = union_by_name(
        tables.read(name).select(*PROVENANCE_SCHEMA.names)
        for name in ("accepted", "quarantined")
    )
    incoming_counts = materialize(
        text.groupBy(*text.columns).agg(count("*").alias("sent"))
    )
    stored_counts = (
        prefilter_details(stored_keys, incoming_counts, "text_hash")
        .groupBy(*PROVENANCE_SCHEMA.names)
        .count()
    )
    new_counts = incoming_counts.join(
        stored_counts, PROVENANCE_SCHEMA.names, "left"
    ).withColumn("sent", col("sent") - coalesce_zero("count"))
    return replicate_rows(new_counts.drop("count"), "sent")


@contextmanager
def _translate_header_errors() -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        header_match = re.search(
            r"(Number of column in )?CSV header .*?CSV file: \S+", str(error), re.DOTALL
        )
        if header_match is None:
            raise
        raise SchemaError(
            f"Delivery files need the columns {', '.join(ACCEPTED_SCHEMA.names)}. {header_match[0]}"
        ) from None


def ingest_delivery_files(
    spark: SparkSession, source: Source, inbox: str, output: str | None = None
) -> DataFrame:
    """Store the valid rows of new delivery files, quarantine the rest, and return all ingested rows with their status."""
    ingestor = DeliveryIngestor(
        spark, f"{resolve_output_root(spark, output)}/delivery_intake"
    )
    ingestor.ingest(inbox, Erp.open(spark, source))
    ingested_df = union_by_name(
        [
            ingestor.accepted().withColumn("status", lit("accepted")),
            ingestor.quarantined(),
        ]
    )
    return cast_decimals_to_double(ingested_df.select(*ACCEPTED_SCHEMA.names, "status"))
