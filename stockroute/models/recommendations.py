"""Recommend products that an agent has not ordered yet, based on popularity among agents served by the same depot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from stockroute.defaults import LAST_FORTNIGHT_START
from stockroute.functions.amounts import coalesce_zero
from stockroute.functions.workdays import DateLike, parse_date
from stockroute.models.store import Model, ModelStore
from stockroute.operators.frames import spread, union_by_name
from stockroute.operators.groups import join_aggregates
from stockroute.operators.sequences import add_row_number
from stockroute.sources.erp import Erp, Source
from stockroute.storage import materialize

# Prior weight, in agents, for smoothing a depot's purchase rates toward the national rates.
PRIOR_AGENTS = 100

# An agent who buys nearly everything needs nearly the full ranking, so ranks are distributed in blocks to limit skew.
RANKS_PER_BLOCK = 256


def get_first_purchases(erp: Erp) -> DataFrame:
    """Return the first purchase date per agent and product, with the agent's depot."""
    return (
        erp.sold_lines.dropna(subset=["agent_id", "product_id", "date_order"])
        .groupBy("agent_id", "product_id")
        .agg(F.min("date_order").alias("first_bought"))
        .join(erp.agent_routes.drop("route_id"), "agent_id", "left")
    )


def fit_popularity_rankings(purchases: DataFrame) -> Model:
    """Rank each depot's products by ``appeal``: the depot's buyer count plus a prior from the national purchase rate.

    The national ranking has a null ``region_name`` and contains every product, scored by the prior alone.
    """
    agent_counts = purchases.groupBy("region_name").agg(
        count_distinct("agent_id").alias("agents")
    )
    national = (
        purchases.groupBy("product_id")
        .count()
        .select(
            "product_id",
            (
                col("count") * PRIOR_AGENTS / agent_counts.agg(F.sum("agents")).scalar()
            ).alias("appeal"),
        )
    )
    regional = (
        purchases.where(col("region_name").isNotNull())
        .groupBy("region_name", "product_id")
        .count()
        .join(national, "product_id")
        .select(
            "region_name", "product_id", (col("count") + col("appeal")).alias("appeal")
        )
    )
    popularity = union_by_name([regional, national]).withColumn(
        "descending", -col("appeal")
    )
    rankings = add_row_number(
        popularity, ["region_name"], ["descending", "product_id"], "place"
    ).drop("descending")
    return Model(
        {"prior_agents": PRIOR_AGENTS},
        {"charts": rankings, "depots": agent_counts.dropna()},
    )


def recommend(model: Model, purchases: DataFrame, count: int) -> DataFrame:
    """Return each agent's top ``count`` products not in ``purchases``, with the purchase probability as ``score``.

    For an agent who has bought ``n`` products, these lie within the top ``count + n`` of the depot and national
    rankings, so the result is exact without a cross join of agents and products.
    """
    max_rank = col("bought") + count
    block_start = col("first_place")
    candidate_ranks = (
        purchases.groupBy("agent_id", "region_name")
        .agg(F.count("*").alias("bought"))
        .join(model.tables["depots"], "region_name", "left")
        .withColumn(
            "region_name", explode(array_distinct(array("region_name", lit(None))))
        )
        .withColumn(
            "first_place", explode(sequence(lit(1), max_rank, lit(RANKS_PER_BLOCK)))
        )
        .transform(spread, "agent_id", "first_place")
        .withColumn(
            "place",
            explode(
                sequence(
                    block_start, least(block_start + RANKS_PER_BLOCK - 1, max_rank)
                )
            ),
        )
    )
    score = F.max(
        col("appeal") / (coalesce_zero("agents") + model.parameters["prior_agents"])
    )
    rank_window = Window.partitionBy("agent_id").orderBy(desc("score"), "product_id")
    return (
        join_aggregates(
            candidate_ranks, model.tables["charts"], ["region_name", "place"]
        )
        .groupBy("agent_id", "product_id")
        .agg(score.alias("score"))
        .join(purchases, ["agent_id", "product_id"], "left_anti")
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= count)
        .select("agent_id", "rank_no", "product_id", "score")
    )


def agent_product_recommendations(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = LAST_FORTNIGHT_START,
    output: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` new products to each agent, using a model trained on purchases before ``as_of``.

    A recommendation counts as a hit if the agent subsequently bought the product.
    """
    is_train = col("first_bought") < parse_date(as_of)
    model_store = ModelStore(spark, output, "agent_product_recommendations")
    purchases = materialize(get_first_purchases(Erp.open(spark, source)))
    model_store.save(fit_popularity_rankings(purchases.where(is_train)))

    def count_hits(recommendations: DataFrame) -> dict:
        joined = recommendations.join(
            purchases.where(~is_train), ["agent_id", "product_id"], "left"
        )
        return (
            joined.agg(
                F.count("*").alias("rows"), F.count("first_bought").alias("hits")
            )
            .first()
            .asDict()
        )

    return model_store.record(
        recommend(model_store.load(), purchases.where(is_train), count), count_hits
    )
