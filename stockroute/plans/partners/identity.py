"""Entity resolution for partner records that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from stockroute.functions.text import name_key, phone_key
from stockroute.operators.components import connected_components, relabel
from stockroute.operators.groups import join_aggregates
from stockroute.sources.erp import Erp, Source
from stockroute.storage import materialize


def partner_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster partners transitively by shared phone or name, so that order checks can detect re-registrations.

    The cluster id is the lowest partner id in the cluster.
    """
    match_keys = (
        Erp.open(spark, source)
        .partners("partner")
        .select(
            "partner_id",
            phone_key("partner_phone").alias("phone"),
            name_key("partner_name").alias("name"),
        )
    )
    # Model each shared key as a node, identified by its lowest partner id, and each partner as an edge between its
    # two keys. This avoids generating partner pairs, even for a hot key shared by a million partners.
    partners = match_keys
    for key_col, node_col in (("phone", "a"), ("name", "b")):
        shared_keys = (
            match_keys.dropna(subset=key_col)
            .groupBy(key_col)
            .agg(F.min("partner_id").alias(node_col), count("*").alias("holders"))
            .where(col("holders") > 1)
        )
        partners = join_aggregates(
            partners, shared_keys.drop("holders"), [key_col], "left"
        )
    partners = materialize(partners.select("partner_id", "a", "b"))

    nodes = partners.select(
        "partner_id", coalesce("a", "b", "partner_id").alias("cluster")
    )
    members = materialize(relabel(nodes, "cluster", connected_components(partners)))
    clusters = members.groupBy("cluster").agg(
        F.min("partner_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_aggregates(members, clusters, ["cluster"]).drop("cluster")
