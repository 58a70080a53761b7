"""Shared joins for order line reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockroute.operators.details import join_headers_to_details
from stockroute.sources.erp import Erp
from stockroute.storage import materialize


def enrich_order_lines(
    erp: Erp,
    orders: DataFrame,
    products: DataFrame | None,
    *roles: str,
    keep_empty: bool = True,
) -> DataFrame:
    """Join ``orders`` to their lines, their agents, ``products`` and the partners in ``roles``.

    Unmatched lookups yield nulls, as do the line columns of an order without lines. ``known_product`` and
    ``known_agent`` hold the product and agent ids where a matching record exists.
    """
    orders = materialize(orders.drop("payments"))
    scoped_erp = erp.around(orders)
    lines = join_headers_to_details(orders, scoped_erp.lines, "order_id", keep_empty)
    if products is not None:
        lines = lines.join(
            products.withColumn("known_product", col("product_id")),
            "product_id",
            "left",
        )
    lines = lines.join(
        scoped_erp.agents.withColumn("known_agent", col("agent_id")), "agent_id", "left"
    )
    for role in roles:
        # The mentor id comes from the agent record rather than the order, so it needs the unscoped lookup.
        lines = lines.join(
            (erp if role == "mentor" else scoped_erp).partners(role),
            f"{role}_id",
            "left",
        )
    return lines
