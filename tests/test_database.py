"""Tests for JDBC reads and writes, using the in-memory Derby bundled with Spark. No port is opened."""

import os
import uuid
from itertools import count as counting
from types import SimpleNamespace

import pytest
from stockroute.concurrency import map_concurrently
from stockroute.plans.inventory.stock_history import STOCK_HISTORY, load_stock_history
from stockroute.plans.upkeep.backfill import copy_snapshots_to_database
from stockroute.sources.cut import SourceSnapshot
from stockroute.sources.database import Database
from stockroute.sources.normalised import ERP_TABLES, FOREIGN_KEYS
from stockroute.sources.schemas import ID, TEXT, SchemaError, record
from tests.support import make_df, to_arrow_table, values

NOTES_SCHEMA = record(id=ID, note=TEXT)


@pytest.fixture
def database(spark, with_settings):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    with with_settings(
        {f"spark.stockroute.database.{name}.url": url for name in ("erp", "reporting")}
    ):
        yield Database.from_settings(spark, "erp")


def test_requires_connection_settings_in_session_config(spark):
    with pytest.raises(ValueError, match="spark.stockroute.database.elsewhere.url"):
        Database.from_settings(spark, "elsewhere")


def test_sparse_and_extreme_ids_are_partitioned_evenly_and_read_once(spark, database):
    ids = [-(2**63), *range(-20, 60), 10**6, 10**12, 2**63 - 1]
    database.write(
        make_df(spark, NOTES_SCHEMA, [(row_id, "") for row_id in [*ids, None]]), "notes"
    )
    database.rows_per_task = 20
    df = database.read("notes", NOTES_SCHEMA)
    assert values(df, "id") == [*ids, None]
    assert (
        max(
            values(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
        )
        <= 21
    )


def test_rejects_missing_columns_and_invalid_identifiers(spark, database):
    database.write(spark.range(1), "notes")
    with pytest.raises(SchemaError, match="notes lacks note"):
        database.read("notes", NOTES_SCHEMA)
    with pytest.raises(ValueError, match="not a plain"):
        database.count("notes; --")


def test_append_deduplicates_rows_from_retried_tasks(spark, database, monkeypatch):
    original_write = database.write
    write_counts = iter([2, 1])

    def write_with_duplicates(df, table):
        for _ in range(1 if df.isEmpty() else next(write_counts)):
            original_write(df, table)

    monkeypatch.setattr(database, "write", write_with_duplicates)
    assert (
        database.append_new(
            make_df(spark, NOTES_SCHEMA, [(1, "a"), (None, "b")]), "notes", ["id"]
        )
        == 2
    )
    assert values(database.read("notes", NOTES_SCHEMA)) == [(1, "a"), (None, "b")]


def test_append_skips_only_keys_inserted_by_concurrent_writer(
    spark, database, monkeypatch
):
    def execute_after_concurrent_append(*statements):
        monkeypatch.undo()
        assert (
            database.append_new(
                make_df(spark, NOTES_SCHEMA, [(key, "rival") for key in (2, 3, None)]),
                "notes",
                ["id"],
            )
            == 3
        )
        return database.execute(*statements)

    monkeypatch.setattr(database, "execute", execute_after_concurrent_append)
    assert (
        database.append_new(
            make_df(spark, NOTES_SCHEMA, [(key, "slow") for key in (1, 2, None)]),
            "notes",
            ["id"],
        )
        == 1
    )
    assert values(database.read("notes", NOTES_SCHEMA)) == [
        (1, "slow"),
        (2, "rival"),
        (3, "rival"),
        (None, "rival"),
    ]


def test_concurrent_appends_insert_each_key_once(spark, database):
    def append_batch(start_id: int) -> int:
        return database.append_new(
            make_df(
                spark,
                NOTES_SCHEMA,
                [(key, "") for key in range(start_id, start_id + 6)],
            ),
            "notes",
            ["id"],
        )

    assert append_batch(0) + sum(map_concurrently(spark, append_batch, (3, 5, 7))) == 13
    assert values(database.read("notes", NOTES_SCHEMA), "id") == list(range(13))


def insert(database, table, schema, *rows):
    database.write(
        database.spark.createDataFrame(
            to_arrow_table(schema, list(rows)), schema
        ).coalesce(1),
        table,
    )


def test_snapshot_captures_child_high_water_marks_before_parents():
    clock = counting()
    snapshot = SourceSnapshot.take(
        SimpleNamespace(ceiling=lambda table: next(clock)), ERP_TABLES, FOREIGN_KEYS
    )
    assert len(snapshot.tables) == 39
    for child, foreign_keys in FOREIGN_KEYS.items():
        assert set(foreign_keys) <= set(ERP_TABLES[child].names)
        assert all(
            snapshot.ceilings.get(child, -1) <= snapshot.ceilings[parent]
            for parent in foreign_keys.values()
        )


def test_copying_snapshots_to_reporting_database_is_idempotent(
    spark, database, messy, tmp_path
):
    stored_rows = values(
        load_stock_history(spark, messy, output=tmp_path, recheck=False)
    )
    for expected_inserts in (len(stored_rows), 0):
        counts_df = copy_snapshots_to_database(
            spark, "2024-01-19", "2024-01-20", tmp_path, "load_stock_history"
        )
        assert values(counts_df, "inserted") == [expected_inserts]
    assert values(database.read("stock_history", STOCK_HISTORY.schema)) == stored_rows


# Minimal synthetic data for each entity, including a few rows with dangling foreign keys.
NORMALISED_TABLES = {
    "sale_order": [
        dict(id=1, user_id=2, confirmation_date="2024-01-19 09:00"),
        dict(id=2, user_id=99),
    ],
    "sale_order_line": [dict(id=3, order_id=1)],
    "sale_order_line_invoice_rel": [
        dict(order_line_id=line_id, invoice_line_id=4) for line_id in (9, 3)
    ],
    "res_partner": [dict(id=5, name="Agent")],
    "res_users": [dict(id=2, partner_id=5)],
    "res_partner_data": [
        dict(id=2, partner_id=5, route_id=99),
        dict(id=1, partner_id=5, route_id=6, location_id=7),
    ],
    "res_partner_location": [dict(id=7, name="Village")],
    "res_partner_category": [dict(id=8, name="Vendor")],
    "res_partner_res_partner_category_rel": [dict(partner_id=5, category_id=8)],
    "delivery_route": [dict(id=6, name="North", region_id=9)],
    "delivery_region": [dict(id=9, name="Hill")],
    "product_product": [dict(id=10, product_tmpl_id=11, default_code="P", name="Blue")],
    "product_template": [dict(id=11, name="Soap", default_code="T", list_price=2.5)],
    "product_uom": [dict(id=12, name="Pair", factor=0.5)],
    "product_pricelist": [dict(id=13, name="Harvest")],
    "product_pricelist_item": [dict(id=11, pricelist_id=13)],
    "purchase_requisition": [dict(id=14, create_date="2024-01-18")],
    "purchase_requisition_line": [
        dict(requisition_id=14, product_uom_id=12, create_date="2024-01-19")
    ],
    "purchase_order": [dict(id=15, name="PO", state="approved", picking_type_id=16)],
    "purchase_order_line": [dict(id=17, order_id=15, product_uom=12)],
    "purchase_order_stock_picking_rel": [
        dict(purchase_order_id=15, stock_picking_id=18)
    ],
    "stock_move": [dict(id=19, picking_id=18, product_uom=12), dict(id=20)],
    "stock_picking": [dict(id=18, sale_id=1, scheduled_date="2024-01-20")],
    "stock_picking_type": [dict(id=16, warehouse_id=21)],
    "stock_warehouse": [dict(id=21, name="Main")],
    "stock_warehouse_orderpoint": [dict(id=1, product_id=10, product_min_qty=4)],
    "account_invoice": [dict(id=22, number="SAJ/1", type="out_invoice", state="open")],
    "account_invoice_line": [dict(id=4, invoice_id=22, uos_id=12)],
    "account_payment": [
        dict(id=2, order_id=1, amount=1),
        dict(id=1, order_id=1, amount=7),
    ],
    "product_return": [dict(id=23, code="RT", ref="sale.order,1", date="2024-01-21")],
    "product_return_line": [dict(product_return_id=23, return_reason_id=24)],
    "return_reason": [dict(id=24, reason_code="DAMAGED")],
    "redelivery_log": [dict(id=1, picking_id=18, new_date="2024-01-22")],
    "auditlog_log": [
        dict(id=25, model_id=26, res_id=11, user_id=2),
        dict(id=28, model_id=29, res_id=11),
    ],
    "auditlog_log_line": [
        dict(id=1, log_id=25, field_id=27, old_value="1", new_value="2")
    ],
    "ir_model": [
        dict(id=26, name="Pricelist item"),
        dict(id=29, name="Product Template"),
    ],
    "ir_model_fields": [dict(id=27, name="fixed_price")],
}
PAIR_UOM = dict(uom_name="Pair", uom_factor=0.5)
EXPECTED_PROFILE = dict(
    route_id=6,
    route_name="North",
    region_name="Hill",
    location_id=7,
    location_name="Village",
)
EXPECTED_EXTRACT = {
    "sale_order": [
        dict(
            id=1,
            user_partner_id=5,
            confirmation_date="2024-01-19 09:00",
            date_confirm="2024-01-19",
        )
        | dict(
            payments=[dict(amount=7), dict(amount=1)], redelivery_dates=["2024-01-22"]
        ),
        dict(id=2),
    ],
    "sale_order_line": [dict(id=3, order_id=1)],
    "res_partner": [
        dict(id=5, name="Agent", tags=["Vendor"], profiles=[EXPECTED_PROFILE, {}])
    ],
    "product_product": [
        dict(
            id=10,
            product_tmpl_id=11,
            default_code="P",
            name="Blue",
            tmpl_name="Soap",
            tmpl_code="T",
            list_price=2.5,
        )
        | dict(orderpoints=[dict(product_min_qty=4)])
    ],
    "purchase_requisition_line": [
        PAIR_UOM
        | dict(
            requisition_id=14, requisition_date="2024-01-18", create_date="2024-01-19"
        )
    ],
    "purchase_order_line": [
        PAIR_UOM
        | dict(
            id=17,
            order_id=15,
            order_name="PO",
            order_state="approved",
            warehouse_name="Main",
        )
    ],
    "stock_move": [
        PAIR_UOM
        | dict(
            id=19, picking_id=18, sale_id=1, purchase_id=15, scheduled_date="2024-01-20"
        ),
        dict(id=20),
    ],
    "account_invoice_line": [
        PAIR_UOM
        | dict(
            id=4,
            invoice_id=22,
            invoice_number="SAJ/1",
            invoice_type="out_invoice",
            invoice_state="open",
        )
        | dict(sale_line_id=3)
    ],
    "product_return_line": [
        dict(
            product_return_id=23,
            return_code="RT",
            order_ref="sale.order,1",
            return_date="2024-01-21",
        )
        | dict(reason_code="DAMAGED")
    ],
    "auditlog_log": [
        dict(
            id=25,
            model_name="Pricelist item",
            res_id=11,
            pricelist_name="Harvest",
            user_partner_id=5,
        )
        | dict(changes=[dict(field_name="fixed_price", old_value="1", new_value="2")]),
        dict(id=28, model_name="Product Template", res_id=11),
    ],
}
