"""Review score metrics, overall and by product or category.

Every review of an order applies to each of its items. Reviews are pre-aggregated per order before
the join with items, so item-review pairs are counted without being materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
)

from reelcart.functions.labels import level_flags
from reelcart.operators.ranking import top_k
from reelcart.operators.rows import COPY_COUNT_COLUMN
from reelcart.shop.measures import SCORE_LEVELS, Items, to_order_facts, review_score

REVIEW_TOTAL_COLUMNS = ("n_reviews", "n_scores", "score_sum")


def review_totals(reviews: DataFrame) -> DataFrame:
    """Return the review count and the count and sum of parsable scores for each order.

    Input that is already aggregated, such as totals stored by a job, is returned unchanged.
    """
    if set(REVIEW_TOTAL_COLUMNS) <= set(reviews.columns):
        return reviews
    return (
        reviews.select("order_id", review_score().alias("score"))
        .groupBy("order_id")
        .agg(
            count("*").alias("n_reviews"),
            count("score").alias("n_scores"),
            F.sum("score").alias("score_sum"),
        )
    )


def mean_score() -> Column:
    """Aggregate :func:`review_totals` rows to their mean score, or null if there are no scores."""
    return try_divide(F.sum("score_sum"), F.sum("n_scores"))


def one_hot_encode_scores(reviews: DataFrame) -> DataFrame:
    """Return each review's ``score`` with one indicator column per level from 1 to 5."""
    scores_df = reviews.select("order_id", review_score().alias("score"))
    return scores_df.withColumns(level_flags(col("score"), SCORE_LEVELS))


def review_summary(reviews: DataFrame) -> DataFrame:
    """Return the mean score and the count per level. Out-of-range scores affect only the mean."""
    flags = level_flags(col("score"), SCORE_LEVELS)
    return reviews.select(review_score().alias("score")).agg(
        avg("score").alias("avg_score"),
        *(count_if(flag).alias(name) for name, flag in flags.items()),
    )


def _aggregate_product_totals(
    items: Items, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    weighted_sums = (
        F.sum(col(name) * col(COPY_COUNT_COLUMN)).alias(name)
        for name in REVIEW_TOTAL_COLUMNS
    )
    return (
        to_order_facts(items)
        .join(review_totals(reviews), ["product_id"], "left")
        .groupBy("product_id")
        .agg(F.sum(COPY_COUNT_COLUMN).alias("n_items"), *weighted_sums)
        .join(products, "product_id")
    )


def rank_best_sellers(
    items: Items,
    reviews: DataFrame,
    products: DataFrame,
    by: str = "category",
    k: int | None = 1,
) -> DataFrame:
    """Rank categories, or products with ``by="product_id"``, by their reviewed sales.

    ``n_sold`` counts item-review pairs: an unreviewed item is excluded and one reviewed twice
    counts twice. ``k=None`` returns the full ranking.
    """
    sales_df = (
        _aggregate_product_totals(items, reviews, products)
        .filter(col("n_reviews") > 0)
        .groupBy(by)
        .agg(F.sum("n_reviews").alias("n_sold"), mean_score().alias("avg_score"))
    )
    sort_cols = [desc("n_sold"), asc_nulls_last(by)]
    return sales_df.orderBy(*sort_cols) if k is None else top_k(sales_df, sort_cols, k)


def product_sales_reviews(
    items: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Return units sold, reviewed sales, mean score and a best-seller flag per sold product."""
    units_sold_df = (
        items.groupBy("product_id").count().join(products, "product_id", "semi")
    )
    best_seller_id = (
        top_k(units_sold_df, [desc("count"), "product_id"], 1)
        .select("product_id")
        .scalar()
    )
    return _aggregate_product_totals(items, reviews, products).select(
        "product_id",
        "category",
        col("n_items").alias("n_sold"),
        coalesce("n_reviews", lit(0)).alias("n_reviewed"),
        try_divide("score_sum", "n_scores").alias("avg_score"),
        (col("product_id") == best_seller_id).alias("is_best_seller"),
    )
