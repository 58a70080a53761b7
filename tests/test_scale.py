"""Test that plans scale to large, skewed data by pruning scans, splitting hot keys and avoiding single-task stages."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from stockroute import Erp
from stockroute.operators import bloom
from stockroute.operators.bloom import BloomFilter
from stockroute.operators.details import prefilter_and_join_details, prefilter_details
from stockroute.operators.groups import join_aggregates
from stockroute.plans.inventory import demand, ledger, replenishment
from stockroute.plans.logistics import backlog, load_sheets, manifest, upcoming
from stockroute.plans.pricing import margins
from stockroute.plans.purchasing import purchase_orders, requisitions
from stockroute.plans.sales import (
    assortment,
    layaway,
    order_lines,
    screening,
    summaries,
)
from stockroute.plans.upkeep.backfill import SNAPSHOTS
from tests.rows import FRIDAY, FRIDAY_PERIOD, line, order, partner, product
from tests.support import get_query_plan, values, write_extract

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

DAILY_REPORTS = [
    requisitions.new_requisition_lines,
    purchase_orders.purchases_placed,
    purchase_orders.purchases_received,
    demand.pending_by_template,
    replenishment.stock_cover,
    order_lines.lines_to_pick,
    layaway.confirmed_layaways,
    screening.large_order_lines,
    screening.expensive_product_lines,
    screening.repeat_customer_lines,
    manifest.dispatch_lines,
    load_sheets.loads_due,
    upcoming.routing_lines,
    upcoming.new_agent_lines,
    upcoming.institution_order_counts,
    margins.latest_prices,
]
DAILY_PLANS = [(plan, FRIDAY) for plan in DAILY_REPORTS] + [
    (snapshot.candidates, FRIDAY_PERIOD) for snapshot, _ in SNAPSHOTS.values()
]


@pytest.fixture
def whole_plans(monkeypatch):
    """Disable materialisation of intermediate results so query plans show full lineage back to the source tables."""
    monkeypatch.setattr("stockroute.storage.store", lambda df, path: df)


@pytest.mark.parametrize("describe, when", DAILY_PLANS)
def test_daily_plans_push_down_date_filters_and_avoid_unscalable_operators(
    spark, messy, with_settings, whole_plans, monkeypatch, describe, when
):
    monkeypatch.setattr("stockroute.operators.details.MAX_BROADCAST_IDS", -1)
    monkeypatch.setattr("stockroute.operators.details.MAX_USEFUL_KEYS", -1)
    with with_settings(NO_BROADCAST_CONF):
        plan = get_query_plan(describe(Erp.open(spark, messy), when))
    assert re.search(r"PushedFilters: .*20\d\d-\d\d-\d\d[\])]", plan)
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        ledger.stock_ageing,
        demand.pending_order_allocation,
        margins.realised_margin,
        assortment.product_abc_classes,
    ],
)
def test_running_total_windows_are_partitioned_by_slice(spark, messy, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe\(RowFrame.*?\), (\w+)",
        get_query_plan(job(spark, messy)),
    )
    cumulative_specs = [
        spec for spec, frame_end in windows if frame_end == "currentrow"
    ]
    assert cumulative_specs and all("slice_no" in spec for spec in cumulative_specs)


def test_scan_prunes_unused_columns(spark, messy):
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(summaries.approx_order_value_quantiles(spark, messy)),
    )
    assert read_schemas == [
        "struct<state:string,date_order:date,amount_total:decimal(16,2)>"
    ]


@pytest.mark.parametrize(
    "join",
    [
        lambda df: join_aggregates(df, df.groupBy("key").count(), ["key"]),
        lambda df: prefilter_and_join_details(
            df.select(F.abs("id").alias("key")), df, "key", keep_empty=True
        ),
    ],
)
def test_skewed_join_key_is_split_across_tasks(spark, with_settings, join):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 1, id) AS key", "xxhash64(id) AS load"
    )
    with with_settings(LOW_SKEW_THRESHOLD_CONF):
        result_df = join(skewed_df).agg(count_if(col("load") != 0))
        assert result_df.collect()[0][0] == 90_000
    assert "skew=true" in get_query_plan(result_df)


def test_bloom_prefilter_on_ten_million_ids_keeps_all_matches_with_few_false_positives(
    spark, with_settings
):
    def make_hashed_keys(start: int, end: int):
        return spark.range(start, end, 1, 8).select("id", xxhash64("id").alias("key"))

    headers_df = make_hashed_keys(0, 10_000_000).drop("id")
    details_df = make_hashed_keys(9_950_000, 12_000_000)
    with with_settings(NO_BROADCAST_CONF):
        filtered_df = prefilter_details(details_df, headers_df, "key")
        assert "hashpartitioning" not in get_query_plan(
            filtered_df
        ) and "bloom_block" in get_query_plan(filtered_df)
        matches, false_positives = filtered_df.agg(
            count_if(col("id") < 10**7), count_if(col("id") >= 10**7)
        ).first()
        assert matches == 50_000 and false_positives < 0.01 * 2_000_000
        assert values(
            headers_df.join(filtered_df, "key").agg(count("*"), F.max("id"))
        ) == [(50_000, 10**7 - 1)]


def test_overfull_bloom_filter_respects_size_cap_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 16)
    bloom_filter = BloomFilter.of(spark.range(2000), "id", expected=2000)
    probe_df = spark.range(-1, 4000).selectExpr("int(nullif(id, -1)) AS key")
    positives, negatives = (
        values(apply_filter(probe_df, "key"), "key")
        for apply_filter in (bloom_filter.possible, bloom_filter.ruled_out)
    )
    assert bloom_filter.blocks.count() == 16 and positives[:2000] == list(range(2000))
    assert (
        len(positives) + len(negatives) == 4001
        and len(negatives) > 1000
        and negatives[-1] is None
    )


def described_batch(erp):
    return order_lines.confirmed_order_lines(erp.around_lines())


@pytest.mark.parametrize(
    "look_up",
    [
        lambda erp: backlog.match_delivery_batch_to_orders(erp, erp.deliveries),
        described_batch,
    ],
)
def test_rows_scanned_per_micro_batch_do_not_grow_with_history(
    spark, with_settings, tmp_path, whole_plans, look_up
):
    def count_scanned_rows(history_size: int) -> int:
        ids = range(1, history_size + 1)
        extract_dir = tmp_path / str(history_size)
        lines = [line(id=i, order_id=i, product_id=i) for i in ids]
        write_extract(
            extract_dir,
            sale_order=[
                order(partner_id=i, user_partner_id=i, customer_id=i) for i in ids
            ],
            sale_order_line=lines[-5:] if look_up is described_batch else lines,
            ofs_delivery=[{"line_id": i} for i in ids[-5:]],
            res_partner=[partner() for _ in ids],
            product_product=[product() for _ in ids],
        )
        for path in extract_dir.glob("*.parquet"):
            pq.write_table(pq.read_table(path), path, row_group_size=50)
        with with_settings(
            {"spark.sql.adaptive.enabled": "false", "spark.sql.exchange.reuse": "false"}
        ):
            result_df = look_up(Erp.open(spark, extract_dir))
            assert len(result_df.collect()) == 5
        scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )

    assert 0 < count_scanned_rows(2000) <= 1.1 * count_scanned_rows(200)
