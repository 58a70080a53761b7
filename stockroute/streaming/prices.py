"""Streaming job that maintains list prices from the audit log."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, lit, sort_array, struct
from pyspark.sql.types import ArrayType

from stockroute.functions.amounts import cast_decimals_to_double
from stockroute.operators.frames import union_by_name
from stockroute.plans.pricing.price_history import (
    EDIT_SORT_COLS,
    get_list_price_changes,
    filter_valid_prices,
    filter_invalid_prices,
)
from stockroute.sinks.batch_tables import TOMBSTONE_COL
from stockroute.sources.erp import Erp
from stockroute.sources.schemas import COUNT, ID, INTEGER, MONEY, TIME, record
from stockroute.storage import cached
from stockroute.streaming.runner import StreamJob, follows_edits
from stockroute.streaming.state import aggregate_state_by_key

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEMPLATE_ID_COLUMN = "product_tmpl_id"
PRICE_EDIT_SCHEMA = record(
    changed_at=TIME, log_id=ID, position=INTEGER, list_price=MONEY
)
PRICE_HISTORY_SCHEMA = record(
    product_tmpl_id=ID, last_edits=ArrayType(PRICE_EDIT_SCHEMA), edit_count=COUNT
)


def last_two_edits(edits: pd.DataFrame) -> pd.DataFrame:
    """Return the latest two edits per product template, with the template's total ``edit_count`` on the latest one."""
    edits = edits.sort_values([TEMPLATE_ID_COLUMN, *EDIT_SORT_COLS], ignore_index=True)
    by_template = edits.groupby(TEMPLATE_ID_COLUMN)
    recency_rank = by_template.cumcount(ascending=False)
    return edits.assign(
        edit_count=by_template["edit_count"]
        .transform("sum")
        .where(recency_rank == 0, 0)
    )[recency_rank < 2]


@follows_edits
def stream_current_prices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current and previous list price per product template, and quarantine unparseable edits."""
    job = StreamJob(spark, source, "stream_current_prices", output, every)
    price_changes = get_list_price_changes(
        Erp.open(spark, source).replacing(auditlog_log=job.feed("auditlog_log"))
    )
    prices_table = job.keyed_table("prices", PRICE_HISTORY_SCHEMA, [TEMPLATE_ID_COLUMN])
    quarantine_table = job.batch_log(
        "unreadable", filter_invalid_prices(price_changes).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sorted_edits = sort_array(
            collect_list(struct(*PRICE_EDIT_SCHEMA.names)), asc=False
        ).alias("last_edits")
        with cached(batch_df) as cached_df:
            by_template = cached_df.where(~col(TOMBSTONE_COL)).groupBy(
                TEMPLATE_ID_COLUMN
            )
            prices_table.upsert(
                by_template.agg(sorted_edits, F.sum("edit_count").alias("edit_count")),
                batch_id,
            )
            quarantine_table.append(filter_invalid_prices(cached_df), batch_id)

    valid_edits = filter_valid_prices(price_changes).withColumn(
        "edit_count", lit(1).cast(COUNT)
    )
    job.run(
        union_by_name(
            [
                aggregate_state_by_key(
                    valid_edits, [TEMPLATE_ID_COLUMN, *EDIT_SORT_COLS], last_two_edits
                ),
                filter_invalid_prices(price_changes),
            ]
        ),
        process_batch,
    )
    latest_edit = get("last_edits", 0)
    previous_edit = get("last_edits", 1)
    return cast_decimals_to_double(
        prices_table.read().select(
            TEMPLATE_ID_COLUMN,
            latest_edit["list_price"].alias("list_price"),
            previous_edit["list_price"].alias("previous_price"),
            latest_edit["changed_at"].alias("changed_at"),
            "edit_count",
        )
    )
