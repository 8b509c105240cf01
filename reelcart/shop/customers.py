"""Customer purchase metrics, segmentation and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    datediff,
    desc,
    inline,
    lit,
    month,
    struct,
    to_date,
    trunc,
    year,
)

from reelcart.functions.labels import tier
from reelcart.functions.numbers import rounded_ratio
from reelcart.operators.quantiles import compute_cut_points, approx_quantiles
from reelcart.operators.rows import COPY_COUNT_COLUMN
from reelcart.shop.measures import (
    MONEY_TYPE,
    Items,
    to_order_facts,
    weighted_revenue,
    sum_money,
)
from reelcart.workspace import materialize

METRICS = ("n_orders", "avg_order_value", "frequency")

# Upper bounds of the Low and Mid tiers: fixed for order counts, quantiles for value and frequency.
ORDER_COUNT_THRESHOLDS = (1, 3)
THRESHOLD_QUANTILES = (0.33, 0.66)

THRESHOLD_COLUMNS = (
    "value_cut_low",
    "value_cut_mid",
    "frequency_cut_low",
    "frequency_cut_mid",
)
_THRESHOLD_METRICS = ("avg_order_value", "frequency")


def compute_order_values(orders: DataFrame, items: Items) -> DataFrame:
    """Return the item count and total value of each order, excluding orders without items."""
    totals = to_order_facts(items).aggregate(
        F.sum(COPY_COUNT_COLUMN).alias("n_items"),
        sum_money(weighted_revenue()).alias("order_value"),
    )
    return orders.select("order_id", "customer_id", "purchased_at").join(
        totals, "order_id"
    )


def _compute_metrics_with_revenue(orders: DataFrame, items: Items) -> DataFrame:
    totals = (
        compute_order_values(orders, items)
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            count("order_value").alias("n_valued"),
            sum_money("order_value").alias("revenue"),
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
        )
    )
    active_days = datediff("last_purchase", "first_purchase") + 1
    return totals.select(
        "customer_id",
        "n_orders",
        rounded_ratio(col("revenue"), col("n_valued"), 2)
        .cast(MONEY_TYPE)
        .alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        active_days.alias("active_days"),
        rounded_ratio(col("n_orders"), active_days, 6)
        .cast("decimal(18,6)")
        .alias("frequency"),
        "revenue",
    )


def compute_customer_metrics(orders: DataFrame, items: Items) -> DataFrame:
    """Return order count, mean order value, active days and orders per active day by customer."""
    return _compute_metrics_with_revenue(orders, items).drop("revenue")


def estimate_tier_thresholds(metrics: DataFrame) -> DataFrame:
    """Estimate the order value and frequency tier thresholds in a single pass."""
    summaries = []
    for name in _THRESHOLD_METRICS:
        thresholds = approx_quantiles(name, THRESHOLD_QUANTILES).cast(
            "array<decimal(38,6)>"
        )
        summaries.append(
            struct(
                lit(name).alias("metric"),
                count(name).alias("n_values"),
                thresholds[0].alias("cut_low"),
                thresholds[1].alias("cut_mid"),
            )
        )
    return metrics.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def segment_customers(
    metrics: DataFrame,
    *,
    exact: bool = False,
    quantiles: tuple[float, float] = THRESHOLD_QUANTILES,
    order_thresholds: tuple[int, int] = ORDER_COUNT_THRESHOLDS,
) -> DataFrame:
    """Assign order count, order value and frequency tiers, and add the quantile thresholds used.

    ``customer_group`` concatenates the three tiers, as in ``Low-High-Mid``; a null metric makes
    its tier and the group null. Tiers are threshold-based, so equal values always get the same
    tier. With ``exact``, the quantiles and therefore the groups are deterministic.
    """
    materialized = materialize(
        metrics.drop("first_purchase", "last_purchase", "active_days")
    )
    thresholds = compute_cut_points(
        materialized, _THRESHOLD_METRICS, quantiles, exact=exact
    )
    value_thresholds, frequency_thresholds = (
        [
            lit(value).cast(materialized.schema[name].dataType)
            for value in thresholds[name]
        ]
        for name in _THRESHOLD_METRICS
    )
    sep = lit("-")
    return (
        materialized.withColumns(
            {
                "orders_tier": tier(col("n_orders"), *order_thresholds),
                "value_tier": tier(col("avg_order_value"), *value_thresholds),
                "frequency_tier": tier(col("frequency"), *frequency_thresholds),
            }
        )
        .withColumn(
            "customer_group",
            concat("orders_tier", sep, "value_tier", sep, "frequency_tier"),
        )
        .withColumns(
            dict(zip(THRESHOLD_COLUMNS, value_thresholds + frequency_thresholds))
        )
    )


def sort_segmented_customers(segments: DataFrame) -> DataFrame:
    """Drop the threshold columns and sort by order count, then mean order value, descending."""
    return segments.drop(*THRESHOLD_COLUMNS).orderBy(
        desc("n_orders"), desc("avg_order_value"), asc_nulls_last("customer_id")
    )


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Count the customers in each segment, largest first."""
    sizes = segments.groupBy("customer_group").agg(count("*").alias("n_customers"))
    return sizes.orderBy(desc("n_customers"), asc_nulls_last("customer_group"))


def resolve_customer_countries(customers: DataFrame) -> DataFrame:
    """Deduplicate to one country per customer, keeping the first in code point order."""
    return customers.groupBy("customer_id").agg(F.min("country").alias("country"))


def segment_revenue_by_country(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate customers, orders and revenue by country and segment, using exact quantiles."""
    return (
        segment_customers(_compute_metrics_with_revenue(orders, items), exact=True)
        .join(resolve_customer_countries(customers), "customer_id", "left")
        .groupBy("country", "customer_group")
        .agg(
            count("*").alias("n_customers"),
            F.sum("n_orders").alias("n_orders"),
            sum_money("revenue").alias("revenue"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each customer's first order.

    Each window partition has at most one row per calendar month, so customers with many orders
    do not cause skew.
    """
    active_months = (
        orders.filter(col("customer_id").isNotNull() & col("purchased_at").isNotNull())
        .groupBy("customer_id", trunc(to_date("purchased_at"), "month").alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    years_since = year("month") - year("cohort_month")
    months_since = years_since * 12 + month("month") - month("cohort_month")
    cohort_size = F.max("n_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.sum("count").alias("n_orders"), count("*").alias("n_customers"))
        .withColumn("retention", col("n_customers") / cohort_size)
    )
