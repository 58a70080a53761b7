"""Risk models for order cancellations and product returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, lit, log1p

from stockroute.codes import CONFIRMED_STATES, LOST_STATES
from stockroute.defaults import LAST_FORTNIGHT_START, LAST_FOUR_WEEKS_START
from stockroute.functions.workdays import DateLike, parse_date
from stockroute.models.logistic import RiskLearner
from stockroute.models.store import ModelStore
from stockroute.plans.sales.screening import HIGH_ORDER_TOTAL_THRESHOLD
from stockroute.sources.erp import Erp, Source

CANCELLATION_LEARNER = RiskLearner(
    outcome="lost",
    numbers=(
        "islayaway",
        "no_customer",
        "high_value",
        "log_total",
        "log_lines",
        "log_lead_days",
    ),
    entities=("agent_id", "route_id"),
    fold_by="order_id",
)

RETURN_LEARNER = RiskLearner(
    outcome="returned",
    numbers=("log_price", "log_weight", "log_qty", "nothing_to_deliver"),
    entities=("product_id", "category_id", "agent_id"),
    fold_by="order_id",
)


def _log1p_non_negative(amount: Column | str) -> Column:
    return log1p(greatest(amount, lit(0)))


def build_cancellation_examples(erp: Erp) -> DataFrame:
    """Build one example per confirmed or lost order, with the ``lost`` label and only features known at order entry."""
    line_counts = erp.lines.groupBy("order_id").agg(count("*").alias("lines"))
    return (
        erp.orders.where(col("state").isin(*CONFIRMED_STATES, *LOST_STATES))
        .join(line_counts, "order_id", "left")
        .join(erp.agent_routes, "agent_id", "left")
        .withColumns(
            {
                "lost": col("state").isin(*LOST_STATES),
                "no_customer": col("customer_id").isNull(),
                "high_value": col("amount_total") > HIGH_ORDER_TOTAL_THRESHOLD,
                "log_total": _log1p_non_negative("amount_total"),
                "log_lines": _log1p_non_negative("lines"),
                "log_lead_days": _log1p_non_negative(
                    datediff("date_delivery", "date_order")
                ),
            }
        )
    )


def build_return_examples(erp: Erp) -> DataFrame:
    """Build one example per confirmed order and known product, labelled ``returned`` if it has any return line."""
    returns = erp.return_lines.groupBy("order_id", "product_id").agg(
        count("*").alias("return_lines")
    )
    return (
        erp.lines.groupBy("order_id", "product_id")
        .agg(F.sum("qty").alias("qty"), F.max("price_unit").alias("price_unit"))
        .join(returns, ["order_id", "product_id"], "left")
        .join(erp.confirmed_orders, "order_id")
        .join(erp.products, "product_id")
        .withColumns(
            {
                "returned": col("return_lines").isNotNull(),
                "log_price": _log1p_non_negative(greatest("list_price", "price_unit")),
                "log_weight": _log1p_non_negative("weight"),
                "log_qty": _log1p_non_negative("qty"),
                "nothing_to_deliver": col("qty") <= 0,
            }
        )
    )


def _train_and_score(
    learner: RiskLearner,
    examples: DataFrame,
    cutoff: date,
    key_cols: Sequence[str],
    model_store: ModelStore,
) -> DataFrame:
    model_store.save(learner.fit(examples.where(col("date_order") < cutoff)))
    scores = learner.score(
        model_store.load(), examples.where(col("date_order") >= cutoff)
    )
    return model_store.record(
        scores.select(*key_cols, "risk", learner.outcome), learner.quality
    )


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = LAST_FORTNIGHT_START,
    output: str | None = None,
) -> DataFrame:
    """Train on orders before ``as_of`` and predict the probability of cancellation or rejection for the rest.

    The scores let staff prioritise follow-up calls for the riskiest orders.
    """
    cutoff = parse_date(as_of)
    model_store = ModelStore(spark, output, "cancellation_risk")
    return _train_and_score(
        CANCELLATION_LEARNER,
        build_cancellation_examples(Erp.open(spark, source)),
        cutoff,
        ["order_id"],
        model_store,
    )


def return_risk(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = LAST_FOUR_WEEKS_START,
    output: str | None = None,
) -> DataFrame:
    """Train on orders before ``as_of`` and predict the return probability of each product in the remaining orders."""
    cutoff = parse_date(as_of)
    model_store = ModelStore(spark, output, "return_risk")
    return _train_and_score(
        RETURN_LEARNER,
        build_return_examples(Erp.open(spark, source)),
        cutoff,
        ["order_id", "product_id"],
        model_store,
    )
