"""Forecast next week's demand per product.

Sales of most products are too sparse to fit a per-product trend, so the forecast is top-down: the expected total number
of order lines, times the product's share of lines, times its average quantity per line.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, datediff, lit, try_divide, when

from stockroute.defaults import LAST_MONDAY
from stockroute.functions.amounts import coalesce_zero, total
from stockroute.functions.workdays import DateLike, Period, parse_date
from stockroute.models.store import Model, ModelStore
from stockroute.operators.groups import join_aggregates
from stockroute.plans.inventory.stock_history import LOOKBACK_DAYS, SELLING_DAYS
from stockroute.sources.erp import Erp, Source
from stockroute.storage import materialize

SELLING_DAYS_PER_WEEK = 6
TREND_WEEKS = 12
HALF_LIFE_DAYS = 90

# Prior weight, in order lines, for smoothing a product's quantity per line toward its category average.
PRIOR_LINES = 5


def daily_demand(erp: Erp) -> DataFrame:
    """Aggregate confirmed demand into ``lines`` and ``units`` per product and order date."""
    return (
        erp.sold_lines.where(col("product_id").isNotNull() & (col("qty") > 0))
        .groupBy("product_id", "date_order")
        .agg(count("*").alias("lines"), F.sum("qty").alias("units"))
    )


def extrapolate_trend(weekly_totals: dict[int, int]) -> float:
    """Extrapolate totals, keyed by lag in weeks, to the current week using the Theil-Sen estimator.

    The estimator uses the median slope, so it is robust to outliers such as a promotion week.
    """
    points = [
        (lag, weekly_totals.get(lag, 0))
        for lag in range(1, max(weekly_totals, default=1) + 1)
    ]
    slopes = [
        (y1 - y2) / (lag2 - lag1) for (lag1, y1), (lag2, y2) in combinations(points, 2)
    ]
    median_slope = median(slopes) if len(points) > 3 else 0.0
    return max(0.0, median(lines + median_slope * lag for lag, lines in points))


def fit_forecast(demand: DataFrame, products: DataFrame, cutoff: date) -> Model:
    """Fit the forecast model on demand before ``cutoff``."""
    history = demand.where(col("date_order") < cutoff).withColumn(
        "age", datediff(lit(cutoff), "date_order")
    )
    weekly = (
        history.where(col("age") <= 7 * TREND_WEEKS)
        .groupBy(ceil(col("age") / 7))
        .agg(F.sum("lines"))
    )
    # Decimal sums are order-independent, which keeps the forecast deterministic across runs.
    weight = F.sum(
        col("lines") * F.pow(0.5, col("age") / HALF_LIFE_DAYS).cast("decimal(7,6)")
    )
    sales = (
        history.groupBy("product_id")
        .agg(
            weight.alias("weight"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
        )
        .join(products.select("product_id", "category_id"), "product_id", "left")
    )
    category_avg = sales.groupBy("category_id").agg(
        (F.sum("units") / F.sum("lines")).cast("double").alias("usual_units")
    )
    shares = join_aggregates(sales, category_avg, ["category_id"]).select(
        "product_id",
        coalesce_zero(
            try_divide(col("weight").cast("double"), history.agg(weight).scalar())
        ).alias("share"),
        (
            (col("units") + PRIOR_LINES * col("usual_units"))
            / (col("lines") + PRIOR_LINES)
        ).alias("line_units"),
    )
    return Model(
        {"expected_lines": extrapolate_trend(dict(weekly.take(TREND_WEEKS)))},
        {"products": shares},
    )


def predict_demand(model: Model) -> DataFrame:
    expected_units = (
        col("share") * model.parameters["expected_lines"] * col("line_units")
    )
    return model.tables["products"].select(
        "product_id", expected_units.alias("forecast")
    )


def _compute_error_metrics(scores: DataFrame) -> dict:
    errors = [
        total(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return scores.agg(count("*").alias("rows"), *errors).first().asDict()


def demand_forecast(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = LAST_MONDAY,
    output: str | None = None,
) -> DataFrame:
    """Forecast each product's demand for the seven days starting at ``as_of``.

    ``baseline`` is the simple 30-day average used by replenishment, and ``actual`` is the quantity ordered so far.
    """
    erp = Erp.open(spark, source)
    cutoff = parse_date(as_of)
    model_store = ModelStore(spark, output, "demand_forecast")
    demand = materialize(daily_demand(erp))
    model_store.save(fit_forecast(demand, erp.products, cutoff))

    is_past = col("date_order") < cutoff
    eval_period = Period(
        cutoff - timedelta(days=LOOKBACK_DAYS), cutoff + timedelta(days=7)
    )
    observed = (
        demand.where(eval_period.has_date("date_order"))
        .groupBy("product_id")
        .agg(
            (
                F.sum(when(is_past, col("units"))).cast("double")
                * SELLING_DAYS_PER_WEEK
                / SELLING_DAYS
            ).alias("baseline"),
            F.sum(when(~is_past, col("units"))).cast("double").alias("actual"),
        )
    )
    scores = (
        predict_demand(model_store.load())
        .join(observed, "product_id", "left")
        .fillna(0.0, ["baseline", "actual"])
    )
    return model_store.record(scores, _compute_error_metrics)
