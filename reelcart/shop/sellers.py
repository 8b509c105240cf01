"""Seller rankings and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, to_date, try_divide

from reelcart.operators.aggregates import sum_where
from reelcart.operators.rows import COPY_COUNT_COLUMN, get_shuffle_partitions, union_all
from reelcart.shop.measures import (
    Items,
    to_order_facts,
    weighted_revenue,
    delay_days,
    sum_money,
)
from reelcart.shop.reviews import mean_score, review_totals


def seller_ranking(items: Items) -> DataFrame:
    """Rank all sellers by revenue, then by distinct order count, both descending."""
    return (
        to_order_facts(items)
        .aggregate(F.sum(weighted_revenue()).alias("revenue"), by=["seller_id"])
        .groupBy("seller_id")
        .agg(sum_money("revenue").alias("revenue"), count("order_id").alias("n_orders"))
        .orderBy(desc("revenue"), desc("n_orders"), asc_nulls_last("seller_id"))
    )


def top_sellers(items: Items, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers in the ranking. Spark computes this without a full sort."""
    return seller_ranking(items).limit(k)


def seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each seller's revenue, order count, share of late items and mean review score.

    A review counts once per seller, regardless of how many of the order's items that seller sold.
    """
    facts = to_order_facts(
        _truncate_to_day(items.filter(col("seller_id").isNotNull()), "ship_limit_at")
    )
    carrier_dates_df = _truncate_to_day(
        orders.select("order_id", "carrier_at"), "carrier_at"
    )
    # Repartition explicitly: these rows are so narrow that AQE would coalesce too many into one task.
    repartitioned_df = carrier_dates_df.repartition(
        get_shuffle_partitions(orders.sparkSession), "order_id"
    )
    order_details_df = repartitioned_df.join(review_totals(reviews), "order_id", "full")
    seller_orders_df = union_all(
        split.join(
            order_details_df, ["seller_id", "price", "freight", "ship_limit_at"], "left"
        )
        .groupBy("seller_id", "order_id", "n_scores", "score_sum")
        .agg(
            F.sum(weighted_revenue()).alias("revenue"),
            sum_where(delay_days().isNotNull(), COPY_COUNT_COLUMN).alias("n_timed"),
            sum_where(delay_days() > 0, COPY_COUNT_COLUMN).alias("n_late"),
        )
        for split in facts.split_for(orders, reviews)
    )
    return seller_orders_df.groupBy("seller_id").agg(
        sum_money("revenue").alias("revenue"),
        count("order_id").alias("n_orders"),
        F.sum("n_timed").alias("n_timed"),
        try_divide(F.sum("n_late"), F.sum("n_timed")).alias("late_share"),
        mean_score().alias("avg_score"),
    )


def _truncate_to_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Cast a timestamp to a date to reduce shuffle size; delays only use calendar days."""
    return df.withColumn(timestamp_col, to_date(timestamp_col))
