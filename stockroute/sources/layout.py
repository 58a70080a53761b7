"""Storage layout of a prepared extract, designed to avoid unnecessary file scans and shuffles.

- Each event table is **partitioned by day**. A filter on the partition column prunes partitions at planning time.
- A **partition index** maps the table's other date and key columns to the partitions containing their values. Joining it
  prunes partitions at runtime, so "orders due on Friday" scans only the days on which those orders were placed.
- Orders and order lines also have a copy **bucketed** by order, so they can be joined without a shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    transform,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from stockroute.functions.workdays import day_index_column
from stockroute.operators.details import NULL_DATE_SENTINEL, ORDER_DAY_COL
from stockroute.operators.groups import find_oversized_groups
from stockroute.session import get_fixed_partition_count
from stockroute.sources.schemas import DATE, ID, INTEGER, TABLES, TEXT, record
from stockroute.storage import Location, materialize, scratch

# The date column that each event table is partitioned by.
PARTITION_DAY_EXPRS = {
    "sale_order": "date_order",
    "sale_order_line": ORDER_DAY_COL,
    "purchase_requisition_line": day_index_column("requisition_date"),
    "purchase_order_line": day_index_column("create_date"),
    "stock_move": day_index_column("write_date"),
    "account_invoice_line": "date_invoice",
    "product_return_line": day_index_column("return_date"),
    "ofs_delivery": "date_delivery",
    "auditlog_log": day_index_column("write_date"),
}

# Non-partition date and key columns that daily jobs filter on.
PARTITION_INDEX_COLUMNS = {
    "sale_order": (
        "date_confirm",
        "confirmation_date",
        "date_delivery",
        "redelivery_dates",
        "id",
    ),
    "purchase_requisition_line": ("create_date",),
    "purchase_order_line": ("date_order", "date_planned"),
    "stock_move": ("scheduled_date", "picking_id", "purchase_id", "purchase_line_id"),
    "account_invoice_line": ("id", "invoice_id", "sale_line_id"),
}

# An index cell is either a day or a bin of consecutive IDs. Bin numbers wrap around modulo NUM_ID_BINS.
PARTITION_INDEX_SCHEMA = record(column=TEXT, cell=ID, folder_day=DATE)
NUM_ID_BINS = 2**16

# To avoid bucket skew, an order with more than LINES_PER_SLICE lines is salted across several slices, with the order
# row replicated to each slice.
BUCKET_KEYS = {"sale_order": "id", "sale_order_line": "order_id"}
SLICE_COLUMN = "order_slice"
LINES_PER_SLICE = 100_000
LINES_PER_BUCKET = 4_000_000
MAX_BUCKETS = 100_000

LAYOUT_METADATA_FILE = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """Layout metadata of an extract. Empty if the extract has not been prepared.

    ``table_bytes`` holds each table's size at write time, used to detect later changes to its files.
    ``ids_per_cell`` holds the ID bin widths of each table that has a partition index.
    """

    folder: str | None = None
    table_bytes: dict[str, int] = field(default_factory=dict)
    ids_per_cell: dict[str, dict[str, int]] = field(default_factory=dict)
    buckets: int = 0

    @classmethod
    def read(cls, spark: SparkSession, extract_dir: str) -> Layout:
        metadata_file = Location(spark, f"{extract_dir}/{LAYOUT_METADATA_FILE}")
        return (
            cls(extract_dir, **json.loads(metadata_file.read()))
            if metadata_file.exists()
            else cls()
        )

    def save(self, spark: SparkSession) -> None:
        metadata = asdict(self)
        Location(spark, f"{metadata.pop('folder')}/{LAYOUT_METADATA_FILE}").create(
            json.dumps(metadata)
        )

    def on_days(
        self,
        df: DataFrame,
        table: str,
        columns: list[str],
        start_date: Column,
        end_date: Column,
    ) -> DataFrame:
        """Prune ``df`` to partitions where any of ``columns`` has a date from ``start_date`` to ``end_date`` inclusive."""
        in_period = col("cell").between(unix_date(start_date), unix_date(end_date))
        return _prune_partitions(
            df, table, self._guide(df.sparkSession, table, columns).where(in_period)
        )

    def with_ids(
        self, df: DataFrame, table: str, column: str, ids_df: DataFrame
    ) -> DataFrame:
        """Prune ``df`` to partitions where ``column`` has a value in the same bin as any ID in ``ids_df``."""
        # Spark duplicates the pruning side's plan inside the scan, so materialize IDs that come from pruned scans first.
        bins_df = materialize(
            ids_df.toDF("id")
            .select(_id_bin("id", self.ids_per_cell[table][column]).alias("cell"))
            .distinct()
        )
        index_df = self._guide(df.sparkSession, table, [column])
        return _prune_partitions(
            df, table, index_df.join(broadcast(bins_df), "cell", "left_semi")
        )

    def bucketed(self, spark: SparkSession, table: str) -> DataFrame:
        """Read orders or order lines, including ``order_slice``, as a table bucketed by order and slice."""
        schema = StructType([*TABLES[table], *record(**{SLICE_COLUMN: INTEGER})])
        bucket_cols = f"{BUCKET_KEYS[table]}, {SLICE_COLUMN}"
        path = f"{self.folder}/by_order/{table}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temp_catalog_table(spark) as temp_table:
            spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
            return spark.table(temp_table)

    def _guide(self, spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
        if unindexed_cols := set(columns).difference(PARTITION_INDEX_COLUMNS[table]):
            raise ValueError(
                f"The guide of {table} does not cover {', '.join(unindexed_cols)}"
            )
        return (
            spark.read.schema(PARTITION_INDEX_SCHEMA)
            .parquet(f"{self.folder}/guides/{table}")
            .where(col("column").isin(columns))
        )


def write_partition_index(
    df: DataFrame, table: str, extract_dir: str
) -> dict[str, int]:
    """Write a table's partition index and return the bin width of each indexed ID column."""
    id_cols = [
        name
        for name in PARTITION_INDEX_COLUMNS[table]
        if df.schema[name].dataType == ID
    ]
    # Derive the bin width from the interquartile range so that outlier IDs do not inflate it.
    quartiles = (
        df.agg(
            *[percentile_approx(name, [0.25, 0.75], 100) for name in id_cols]
        ).first()
        if id_cols
        else ()
    )
    bin_widths = {
        name: 4 * (bounds[1] - bounds[0]) // NUM_ID_BINS + 1 if bounds else 1
        for name, bounds in zip(id_cols, quartiles)
    }

    def build_index_entries(name: str) -> Column:
        if name in bin_widths:
            cells = array(_id_bin(name, bin_widths[name]))
        else:
            days = (
                coalesce(name, array())
                if isinstance(df.schema[name].dataType, ArrayType)
                else array(name)
            )
            cells = transform(days, lambda day: unix_date(day.cast(DATE)).cast(ID))
        return transform(
            cells, lambda cell: struct(lit(name).alias("column"), cell.alias("cell"))
        )

    index_df = df.select(
        inline(concat(*map(build_index_entries, PARTITION_INDEX_COLUMNS[table]))),
        _partition_day(table).alias("folder_day"),
    )
    index_df.dropna().distinct().write.parquet(f"{extract_dir}/guides/{table}")
    return bin_widths


def write_bucketed_tables(
    orders_df: DataFrame, lines_df: DataFrame, line_count: int, extract_dir: str
) -> int:
    """Write orders and lines with a non-null ``order_id`` to sorted buckets, one file each, and return the bucket count."""
    spark = orders_df.sparkSession
    lines_df = lines_df.dropna(subset="order_id")
    num_buckets = min(
        max(line_count // LINES_PER_BUCKET, get_fixed_partition_count(spark)),
        MAX_BUCKETS,
    )
    num_slices = ceil(coalesce("group_size", lit(1)) / LINES_PER_SLICE).cast(INTEGER)
    with scratch():
        skewed_orders_df = materialize(
            find_oversized_groups(lines_df, ["order_id"], LINES_PER_SLICE)
        )
        salt_specs = {
            "sale_order": (orders_df, explode(sequence(lit(0), num_slices - 1))),
            "sale_order_line": (
                lines_df,
                pmod(xxhash64("id"), num_slices).cast(INTEGER),
            ),
        }
        for table, (df, salt) in salt_specs.items():
            bucket_cols = [BUCKET_KEYS[table], SLICE_COLUMN]
            salted_df = df.join(
                skewed_orders_df.toDF(bucket_cols[0], "group_size"),
                bucket_cols[0],
                "left",
            ).withColumn(SLICE_COLUMN, salt)
            writer = (
                salted_df.select(*df.columns, SLICE_COLUMN)
                .repartition(num_buckets, *bucket_cols)
                .write.bucketBy(num_buckets, bucket_cols)
                .sortBy(bucket_cols)
            )
            with _temp_catalog_table(spark) as temp_table:
                writer.saveAsTable(
                    temp_table, "parquet", path=f"{extract_dir}/by_order/{table}"
                )
    return num_buckets


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. The table is external, so dropping it keeps the data files.
    """
    name = f"stockroute_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _id_bin(column: str, bin_width: int) -> Column:
    return expr(f"pmod({column} div {bin_width}, {NUM_ID_BINS})")


def _partition_day(table: str) -> Column:
    return coalesce(PARTITION_DAY_EXPRS[table], lit(NULL_DATE_SENTINEL))


def _prune_partitions(df: DataFrame, table: str, index_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the partitions listed in ``index_df``. The broadcast has at most one row per calendar day."""
    partition_days_df = broadcast(index_df.select("folder_day").distinct())
    return df.join(
        partition_days_df, _partition_day(table) == col("folder_day"), "left_semi"
    )
