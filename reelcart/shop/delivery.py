"""Shipping delay and backlog metrics, based on when sellers hand orders to the carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    to_date,
    when,
)

from reelcart.operators.joins import join_dimension
from reelcart.operators.ordered import running_total
from reelcart.operators.quantiles import approx_quantiles
from reelcart.operators.rows import COPY_COUNT_COLUMN, restore_duplicates
from reelcart.shop.measures import Items, to_order_facts, delay_days, performance
from reelcart.shop.reviews import mean_score, review_totals
from reelcart.shop.sales import filter_dated_orders

DELAY_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def shipping_delay(items: Items, orders: DataFrame) -> DataFrame:
    """Return each item's ``delay_days``: the days from shipping deadline to carrier handover."""
    return restore_duplicates(
        _compute_weighted_delays(items, orders, "product_id", "seller_id")
    )


def _compute_weighted_delays(
    items: Items, orders: DataFrame, *columns: str
) -> DataFrame:
    handovers = orders.select("order_id", "carrier_at")
    joined = to_order_facts(items).join(handovers, [*columns, "ship_limit_at"])
    return joined.select(
        "order_id", *columns, delay_days().alias("delay_days"), COPY_COUNT_COLUMN
    )


def delivery_performance(items: Items, orders: DataFrame) -> DataFrame:
    """Return each item's delay with its label: ``Good``, ``On time`` or ``Late``."""
    return shipping_delay(items, orders).withColumn(
        "performance", performance(col("delay_days"))
    )


def reviews_by_delivery(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare the review scores of early, on-time and late orders.

    An order's delay is its maximum item delay, i.e. that of the item with the earliest deadline.
    """
    deadlines = items.groupBy("order_id").agg(
        F.min("ship_limit_at").alias("ship_limit_at")
    )
    return (
        orders.join(deadlines, "order_id", "left")
        .join(review_totals(reviews), "order_id", "left")
        .groupBy(
            coalesce(performance(delay_days()), lit("Unknown")).alias("performance")
        )
        .agg(
            count("*").alias("n_orders"),
            coalesce(F.sum("n_scores"), lit(0)).alias("n_scores"),
            mean_score().alias("avg_score"),
        )
    )


def carrier_backlog(orders: DataFrame) -> DataFrame:
    """Return daily counts of orders placed, handed to the carrier and pending at end of day.

    A handover dated before the purchase is counted on the purchase date.
    """
    opened = to_date("purchased_at")
    closed = when(
        col("carrier_at").isNotNull(), greatest(opened, to_date("carrier_at"))
    )
    events = stack(lit(2), opened, lit(1), closed, lit(-1))
    daily_counts = (
        filter_dated_orders(orders)
        .select(events.alias("backlog_date", "change"))
        .filter(col("backlog_date").isNotNull())
        .groupBy("backlog_date")
        .agg(
            count_if(col("change") > 0).alias("n_opened"),
            count_if(col("change") < 0).alias("n_closed"),
            F.sum("change").alias("change"),
        )
    )
    return running_total(daily_counts, "change", "n_waiting", ["backlog_date"]).drop(
        "change"
    )


def delay_percentiles(
    items: Items, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the approximate p50, p90 and p99 shipping delay per category, in days."""
    delays = _compute_weighted_delays(items, orders, "product_id").filter(
        col("delay_days").isNotNull()
    )
    quantiles = approx_quantiles("delay_days", list(DELAY_PERCENTILES.values()))
    return (
        restore_duplicates(join_dimension(delays, products, "product_id"))
        .groupBy("category")
        .agg(
            count("*").alias("n_items"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_PERCENTILES)
            ),
        )
    )
