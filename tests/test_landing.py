"""Tests that landed files are published as a single snapshot with referential integrity."""

import pyarrow.parquet as pq
import pytest

from stockroute import Erp
from stockroute.plans.logistics.backlog import backlog_alert
from stockroute.plans.upkeep.landing import (
    FOREIGN_KEYS,
    PublishedTables,
    publish_landed_tables,
)
from stockroute.sinks.commits import ConcurrentWriteError
from stockroute.sources.schemas import TABLES, SchemaError
from tests.support import values, write_table


@pytest.fixture
def land(tmp_path):
    def write(name: str, **tables: list[dict]) -> None:
        for table, rows in tables.items():
            write_table(
                tmp_path / "landing" / f"{table}.parquet" / f"{name} [1].parquet",
                table,
                rows,
            )

    return write


@pytest.fixture
def publish(spark, tmp_path):
    """Provide a function that runs the job once and returns (published, pending) row counts per non-empty table."""

    def run() -> dict:
        summary = values(publish_landed_tables(spark, tmp_path / "landing", tmp_path))
        return {
            table: (published, pending)
            for table, published, pending, _ in summary
            if published or pending
        }

    return run


def inject_before_table(monkeypatch, table: str, callback) -> None:
    """Invoke ``callback`` once, just before ``table`` is split into published and pending rows."""
    original_sort_out = PublishedTables._sort_out
    pending_callbacks = [callback]

    def sort_out_with_callback(self, name, df):
        if name == table and pending_callbacks:
            pending_callbacks.pop()()
        original_sort_out(self, name, df)

    monkeypatch.setattr(PublishedTables, "_sort_out", sort_out_with_callback)


def test_orphan_rows_stay_pending_until_all_ancestors_arrive(
    spark, tmp_path, nothing, land, publish
):
    assert publish() == {}
    deliveries = [{"line_id": 5, "processed": False}] * 2 + [{"line_id": None}]
    moves = [{"sale_id": 7, "purchase_line_id": 8}]
    land(
        "first",
        sale_order_line=[{"id": 5, "order_id": 7}],
        ofs_delivery=deliveries,
        stock_move=moves,
    )
    assert publish() == {
        "sale_order_line": (0, 1),
        "ofs_delivery": (1, 2),
        "stock_move": (0, 1),
    }
    previous = PublishedTables(spark, tmp_path)

    land("second", sale_order=[{"id": 7}])
    assert publish() == {
        "sale_order": (1, 0),
        "sale_order_line": (1, 0),
        "ofs_delivery": (3, 0),
        "stock_move": (0, 1),
    }
    current = PublishedTables(spark, tmp_path)
    assert values(previous.waiting("stock_move"), "waits_for", "missing_id") == [
        ("sale_id", 7)
    ]
    assert values(current.waiting("stock_move"), "waits_for", "missing_id") == [
        ("purchase_line_id", 8)
    ]
    assert previous.table("sale_order").isEmpty() and all(
        current.table(name).schema == TABLES[name] for name in FOREIGN_KEYS
    )
    assert values(
        backlog_alert(spark, current.as_source(Erp.open(spark, nothing))), "backlog"
    ) == [2]

    paths_before = set(tmp_path.glob("published_copy/**/*"))
    assert (
        current.take_in(f"{tmp_path}/landing") == 0
        and set(tmp_path.glob("published_copy/**/*")) == paths_before
    )


def test_missing_column_aborts_run_even_if_file_is_empty(
    spark, tmp_path, land, publish
):
    land("good", sale_order=[{"id": 1}], purchase_order_line=[{"id": 1}])
    land("faulty", sale_order=[])
    (path,) = tmp_path.rglob("faulty*")
    pq.write_table(pq.read_table(path).drop_columns("state"), path)
    with pytest.raises(
        SchemaError, match=r"sale_order lacks state in .*faulty \[1\].parquet"
    ):
        publish()
    assert not (tmp_path / "published_copy").exists()
    land("faulty", sale_order=[{"id": 2}])
    assert publish() == {"sale_order": (2, 0), "purchase_order_line": (1, 0)}


def test_files_landed_mid_run_are_deferred_to_next_run(land, publish, monkeypatch):
    land("first", sale_order=[{"id": 1}])
    late_tables = {"sale_order": [{"id": 2}], "sale_order_line": [{"order_id": 2}]}
    inject_before_table(
        monkeypatch, "sale_order_line", lambda: land("second", **late_tables)
    )
    assert publish() == {"sale_order": (1, 0)}
    assert publish() == {"sale_order": (2, 0), "sale_order_line": (1, 0)}


def test_publishes_nothing_if_file_is_modified_mid_run(
    spark, tmp_path, land, publish, monkeypatch
):
    land("first", sale_order=[{"id": 1}], sale_order_line=[{"order_id": 1}])
    inject_before_table(
        monkeypatch,
        "ofs_delivery",
        lambda: land("first", sale_order=[{"id": 1}, {"id": 2}]),
    )
    with pytest.raises(ConcurrentWriteError):
        publish()
    assert (
        values(PublishedTables(spark, tmp_path).summary(), "published_rows") == [0] * 6
    )
    assert publish() == {"sale_order": (2, 0), "sale_order_line": (1, 0)}


def test_overwriting_file_retracts_its_rows_but_deleting_does_not(
    tmp_path, land, publish
):
    land("orders", sale_order=[{"id": 1}, {"id": 2}])
    land("lines", sale_order_line=[{"order_id": 1}, {"order_id": 2}])
    assert publish() == {"sale_order": (2, 0), "sale_order_line": (2, 0)}
    next(tmp_path.glob("landing/*/lines*")).unlink()
    land("orders", sale_order=[{"id": 1}])
    assert publish() == {"sale_order": (1, 0), "sale_order_line": (1, 1)}
