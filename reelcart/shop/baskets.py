"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, countDistinct, lit

from reelcart.operators.cohorts import find_spanning_edges
from reelcart.operators.components import connected_components
from reelcart.operators.cooccurrence import frequent_pairs

# Minimum support: pairs that co-occur in fewer baskets are treated as coincidental.
MIN_BASKETS = 2


def find_copurchased_pairs(
    items: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with ``lift``."""
    baskets = items.select("order_id", "product_id").dropna()
    n_baskets = baskets.agg(countDistinct("order_id")).scalar()
    n_both = col("n_both").cast("double")
    n_a = col("n_a").cast("double")
    return (
        frequent_pairs(baskets, "order_id", "product_id", min_baskets)
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("lift", n_both * n_baskets / (n_a * col("n_b")))
    )


def find_product_families(
    items: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Group products into families: the connected components of the co-purchase graph.

    ``family_id`` is the component's lowest product id. An isolated product is its own family.
    """
    edges = find_spanning_edges(items, "order_id", "product_id", min_baskets)
    components = connected_components(edges, "item_a", "item_b")
    sold_products = items.select("product_id").dropna().distinct()
    return sold_products.join(
        components.withColumnRenamed("node", "product_id"), "product_id", "left"
    ).select(
        "product_id",
        coalesce("lowest_node", "product_id").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )
