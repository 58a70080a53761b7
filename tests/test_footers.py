"""Tests for Parquet footer validation: a column missing from any file is never silently read as null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockroute import Erp
from stockroute.plans.logistics.backlog import backlog_alert
from stockroute.sources import footers
from stockroute.sources.footers import find_schema_mismatches
from stockroute.sources.schemas import TABLES, SchemaError
from tests.rows import line, order
from tests.support import to_arrow_table, values, write_table

DELIVERIES = to_arrow_table(
    TABLES["ofs_delivery"], [{"line_id": 1, "processed": False}]
)


def write_files(directory, *tables: pa.Table) -> list[str]:
    directory.mkdir(parents=True, exist_ok=True)
    for index, table in enumerate(tables):
        pq.write_table(table, directory / f"part {index:03d}.parquet")
    return sorted(path.as_uri() for path in directory.iterdir())


@pytest.mark.parametrize("files", [3, 600])
def test_missing_required_column_fails_job_and_reports_file(spark, tmp_path, files):
    write_table(tmp_path / "sale_order.parquet", "sale_order", [order()])
    write_table(tmp_path / "sale_order_line.parquet", "sale_order_line", [line()])
    write_files(tmp_path / "ofs_delivery.parquet", *[DELIVERIES] * files)
    assert values(backlog_alert(spark, tmp_path), "backlog") == [files]
    write_files(
        tmp_path / "ofs_delivery.parquet",
        DELIVERIES,
        DELIVERIES.drop_columns("processed"),
    )
    with pytest.raises(
        SchemaError, match="ofs_delivery lacks processed in .*part 001.parquet$"
    ):
        backlog_alert(spark, tmp_path)


@pytest.mark.parametrize("files_per_task", [2, 100])
@pytest.mark.parametrize("scheme", ["file://", "viewfs://footers"])
def test_schema_mismatches_are_consistent_across_filesystems_and_task_sizes(
    spark, tmp_path, monkeypatch, files_per_task, scheme
):
    monkeypatch.setattr(footers, "FILES_PER_TASK", files_per_task)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.footers.linkFallback", "file:///"
    )
    compatible = DELIVERIES.set_column(
        3, "RECEIPT_REF", pa.array(["R"]).dictionary_encode()
    )
    wrong_type = DELIVERIES.set_column(1, "qty", pa.array([1.0]))
    missing_column = DELIVERIES.drop_columns("balance")
    write_files(
        tmp_path,
        DELIVERIES,
        compatible.append_column("extra", pa.array([1])),
        wrong_type,
        missing_column[:0],
        missing_column,
    )
    # These two files are deliberately corrupt. Spark skips zero-byte files.
    (tmp_path / "part 005.parquet").write_bytes(
        b"PAR1 cut off in the middle of an upload"
    )
    (tmp_path / "part 006.parquet").write_bytes(b"")
    files = [uri.replace("file://", scheme) for uri in write_files(tmp_path)]
    assert find_schema_mismatches(spark, files, TABLES["ofs_delivery"]) == [
        ("", "unreadable", files[5], 1),
        ("balance", "missing", files[3], 2),
        ("qty", "double", files[2], 1),
    ]


def test_detects_missing_nested_field_in_array(spark, tmp_path):
    orders = to_arrow_table(TABLES["sale_order"], [{"id": 1}]).drop_columns("payments")
    payments_without_date = pa.array(
        [[]], pa.list_(pa.struct({"amount": pa.decimal128(16, 2)}))
    )
    write_files(
        tmp_path / "sale_order.parquet",
        orders.append_column("payments", payments_without_date),
    )
    erp = Erp.open(spark, tmp_path)
    assert values(erp.table("sale_order", "id"), "id") == [1]
    with pytest.raises(SchemaError, match="lacks payments.payment_date"):
        erp.table("sale_order", "payments")


def test_partition_columns_are_discovered_only_below_table_root(spark, tmp_path):
    partition_dir = "date_delivery=2024-01-19"
    deliveries_without_date = DELIVERIES.drop_columns("date_delivery")
    write_files(
        tmp_path / partition_dir / "ofs_delivery.parquet", deliveries_without_date
    )
    with pytest.raises(SchemaError, match="lacks date_delivery"):
        Erp.open(spark, tmp_path / partition_dir).table("ofs_delivery")
    write_files(
        tmp_path / "ofs_delivery.parquet" / partition_dir, deliveries_without_date
    )
    deliveries_df = Erp.open(spark, tmp_path).deliveries
    assert deliveries_df.columns == DELIVERIES.column_names and values(
        deliveries_df, "date_delivery"
    ) == ["2024-01-19"]
