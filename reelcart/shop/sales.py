"""Order volume and revenue by country, month and product category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    countDistinct,
    desc,
    trunc,
    zeroifnull,
)

from reelcart.functions.dates import in_year
from reelcart.operators.facts import UnskewedFactTable
from reelcart.operators.joins import join_dimension
from reelcart.operators.ranking import top_k_per_group
from reelcart.operators.rows import COPY_COUNT_COLUMN, restore_duplicates, union_all
from reelcart.operators.sketches import estimated_distinct
from reelcart.shop.customers import resolve_customer_countries
from reelcart.shop.measures import (
    Items,
    to_order_facts,
    weighted_revenue,
    item_revenue,
    sum_money,
    purchase_year_month,
    with_revenue,
)

AMOUNT_COLUMNS = ("price", "freight")

# Default purchase year for the revenue reports.
REVENUE_YEAR = 2024


def build_weighted_item_facts(
    items: Items, order_dim: DataFrame, products: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Inner-join items to a table keyed by order and to products, dropping unmatched items.

    Items with the same order, product and ``columns`` collapse into one row with a copy count.
    An :class:`UnskewedFactTable` is not collapsed, and is joined to orders last so that each
    order's rows stay in the same partition.
    """
    if isinstance(items, UnskewedFactTable):
        enriched_df = join_dimension(items.rows, products, "product_id")
        return replace(items, rows=enriched_df).join(
            order_dim, [*products.columns, *columns]
        )
    return join_dimension(
        to_order_facts(items).join(order_dim, ["product_id", *columns]),
        products,
        "product_id",
    )


def item_facts(items: Items, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each item with its customer, purchase time, category and revenue."""
    facts_df = with_revenue(
        build_weighted_item_facts(
            items, orders, products, ["seller_id", *AMOUNT_COLUMNS]
        )
    )
    id_cols = "order_id", "product_id", "seller_id", "customer_id"
    return restore_duplicates(
        facts_df.select(
            *id_cols, "purchased_at", "category", "revenue", COPY_COUNT_COLUMN
        )
    )


def shop_totals(customers: DataFrame, items: Items) -> DataFrame:
    """Return one row of summary counts. Distinct ID counts include null as a value."""

    def count_distinct(df: DataFrame, column: str) -> Column:
        return df.select(column).distinct().groupBy().count().scalar()

    items_df = to_order_facts(items).rows
    return items_df.agg(zeroifnull(F.sum(COPY_COUNT_COLUMN)).alias("n_items")).select(
        count_distinct(customers, "customer_id").alias("n_customers"),
        "n_items",
        count_distinct(items_df, "order_id").alias("n_orders"),
        count_distinct(items_df, "seller_id").alias("n_sellers"),
    )


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders per customer country, in descending order.

    An order counts once per matching customer row. Both sides are pre-aggregated and their counts
    multiplied, so a customer with many orders and duplicate rows causes no join explosion.
    """
    order_counts_df = orders.groupBy("customer_id").agg(count("*").alias("n_placed"))
    customer_counts_df = customers.groupBy("customer_id", "country").agg(
        count("*").alias("n_listed")
    )
    return (
        customer_counts_df.join(order_counts_df, "customer_id")
        .groupBy("country")
        .agg(F.sum(col("n_placed") * col("n_listed")).alias("n_orders"))
        .orderBy(desc("n_orders"), asc_nulls_last("country"))
    )


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Count orders per purchase month, sorted by year ascending and month descending."""
    counts_df = orders.groupBy(*purchase_year_month()).agg(count("*").alias("n_orders"))
    return counts_df.orderBy(asc_nulls_first("year"), desc("month"))


def category_revenue(
    items: Items, orders: DataFrame, products: DataFrame, year: int = REVENUE_YEAR
) -> DataFrame:
    """Sum revenue per category for one purchase year, in descending order.

    Most items from other years are filtered out in the scan, or at least before any shuffle.
    """
    year_orders_df = orders.filter(in_year(col("purchased_at"), year)).select(
        "order_id"
    )
    return (
        to_order_facts(items)
        .narrowed_to(year_orders_df)
        .join(year_orders_df, ["product_id", *AMOUNT_COLUMNS])
        .groupBy("product_id")
        .agg(F.sum(weighted_revenue()).alias("revenue"))
        .join(products, "product_id")
        .groupBy("category")
        .agg(sum_money("revenue").alias("revenue"))
        .orderBy(desc("revenue"), asc_nulls_last("category"))
    )


def category_monthly_revenue(
    items: Items, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return revenue, order count and year-to-date revenue per category and month."""
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    month_start = trunc("purchased_at", "month").alias("purchased_at")
    order_months_df = filter_dated_orders(orders).select("order_id", month_start)
    # No order spans two splits, so their distinct order counts can be summed.
    partial_totals_df = union_all(
        build_weighted_item_facts(split, order_months_df, products, AMOUNT_COLUMNS)
        .groupBy("category", *purchase_year_month())
        .agg(
            F.sum(weighted_revenue()).alias("revenue"),
            countDistinct("order_id").alias("n_orders"),
        )
        for split in to_order_facts(items).split_for(orders)
    )
    return (
        partial_totals_df.groupBy("category", "year", "month")
        .agg(sum_money("revenue").alias("revenue"), F.sum("n_orders").alias("n_orders"))
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )


def top_categories_per_country(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    year: int = REVENUE_YEAR,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` non-null categories by revenue in each country for one year."""
    year_orders_df = orders.filter(in_year(col("purchased_at"), year))
    order_countries_df = join_dimension(
        year_orders_df, resolve_customer_countries(customers), "customer_id", "left"
    )
    item_revenue_df = (
        items.filter(item_revenue().isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.sum(item_revenue()).alias("revenue"))
    )
    category_revenue_df = (
        join_dimension(item_revenue_df, order_countries_df, "order_id")
        .groupBy("country", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(products.filter(col("category").isNotNull()), "product_id")
        .groupBy("country", "category")
        .agg(sum_money("revenue").alias("revenue"))
    )
    ranked_df = top_k_per_group(
        category_revenue_df, ["country"], [desc("revenue"), "category"], k
    )
    return ranked_df.select("country", "place", "category", "revenue")


def monthly_activity(orders: DataFrame, items: Items) -> DataFrame:
    """Return monthly item counts and approximate distinct customer, seller and product counts."""
    return (
        to_order_facts(items)
        .join(filter_dated_orders(orders), ["seller_id", "product_id"])
        .groupBy(*purchase_year_month())
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias("n_items"),
            estimated_distinct("customer_id").alias("approx_customers"),
            estimated_distinct("seller_id").alias("approx_sellers"),
            estimated_distinct("product_id").alias("approx_products"),
        )
    )


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null purchase timestamp."""
    return orders.filter(col("purchased_at").isNotNull())
