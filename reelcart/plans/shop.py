"""Jobs that process the shop's five typed tables and five CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart import storage
from reelcart.shop import (
    audit,
    baskets,
    clusters,
    customers,
    delivery,
    exports,
    forecast,
    predictions,
    reviews,
    sales,
    sellers,
)
from reelcart.shop.order_updates import StoredOrders
from reelcart.shop.sales import REVENUE_YEAR
from reelcart.sinks.results import write_table
from reelcart.sources.csv import read_landing_csv
from reelcart.sources.tables import read_table, read_tables
from reelcart.workspace import resolve_output_dir

CUSTOMERS = "shop_customers"
ORDERS = "shop_orders"
ITEMS = "order_items"
PRODUCTS = "products"
REVIEWS = "order_reviews"


def shop_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    declared: bool = False,
) -> DataFrame:
    """Write the five CSV exports as tables with inferred schemas, and describe their columns.

    If ``declared`` is set, use the declared schemas of the shop tables instead.
    """
    raw_exports = read_landing_csv(spark, data_dir, list(exports.EXPORTS))
    return exports.load_tables(
        raw_exports, resolve_output_dir(spark, output_dir), declared=declared
    )


def shop_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = REVENUE_YEAR,
    text_ids: bool = False,
) -> DataFrame:
    """Load the five CSV exports and write the results of ten business analyses as tables.

    IDs are integers unless ``text_ids`` is set. Any data lost during the load is logged as a
    warning and counted in the ``shop_export_audit`` table.
    """
    raw_exports = read_landing_csv(spark, data_dir, list(exports.EXPORTS))
    output_path = resolve_output_dir(spark, output_dir)
    return exports.run_analysis(
        exports.load_shop(raw_exports, output_path, text_ids=text_ids),
        output_path,
        year,
    )


def shop_export_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_ids: bool = False,
) -> DataFrame:
    """Write counts of invalid values and dropped, replaced and loaded rows per CSV export."""
    raw_exports = read_landing_csv(spark, data_dir, list(exports.EXPORTS))
    return exports.write_audit(
        raw_exports, resolve_output_dir(spark, output_dir), text_ids=text_ids
    )


def orders_csv_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV export's new orders and late-arriving carrier dates into the stored orders."""
    export_name = "orders_csv"
    stored_orders = StoredOrders(
        spark, storage.join_path(resolve_output_dir(spark, output_dir), "stored_orders")
    )
    stored_orders.start_from(read_table(spark, data_dir, ORDERS))
    stored_orders.apply(
        exports.cast_to_declared_schema(
            export_name, read_landing_csv(spark, data_dir, [export_name])[export_name]
        )
    )
    return stored_orders.read()


def shop_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts of rows the shop analyses would silently drop, double-count or misinterpret."""
    tables = read_tables(spark, data_dir, CUSTOMERS, ORDERS, ITEMS, PRODUCTS, REVIEWS)
    audit_df = audit.run_integrity_audit(*tables)
    return write_table(
        audit_df, resolve_output_dir(spark, output_dir), "shop_integrity_audit"
    )


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 10
) -> DataFrame:
    """Return items whose price is negative or many times their product's typical price."""
    return audit.price_outliers(read_table(spark, data_dir, ITEMS), factor)


def shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shop's customers, items, orders and sellers."""
    return sales.shop_totals(*read_tables(spark, data_dir, CUSTOMERS, ITEMS))


def orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer country, sorted by count descending."""
    return sales.orders_by_country(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per purchase year and month."""
    return sales.orders_by_month(read_table(spark, data_dir, ORDERS))


def item_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order items enriched with customer, purchase time, category and revenue."""
    facts_df = sales.item_facts(*read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS))
    return write_table(facts_df, resolve_output_dir(spark, output_dir), "item_facts")


def category_revenue(
    spark: SparkSession, data_dir: str, *, year: int = REVENUE_YEAR
) -> DataFrame:
    """Sum revenue (price plus freight) per product category for the given year."""
    return sales.category_revenue(
        *read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS), year
    )


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date revenue per category."""
    return sales.category_monthly_revenue(
        *read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    )


def category_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = forecast.FORECAST_START_DATE,
    n_weeks: int = forecast.FORECAST_HORIZON_WEEKS,
) -> DataFrame:
    """Forecast weekly unit sales per category for ``n_weeks`` weeks from ``start``."""
    tables = read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    output_path = resolve_output_dir(spark, output_dir)
    return forecast.forecast_category_sales(*tables, output_path, start, n_weeks)


def top_categories_per_country(
    spark: SparkSession, data_dir: str, *, year: int = REVENUE_YEAR, k: int = 3
) -> DataFrame:
    """Return each country's top ``k`` categories by revenue for the given year."""
    tables = read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS, CUSTOMERS)
    return sales.top_categories_per_country(*tables, year, k)


def approx_monthly_shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active customers, sellers and products per month."""
    return sales.monthly_activity(*read_tables(spark, data_dir, ORDERS, ITEMS))


def review_level_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each review's score, with one flag per score from 1 to 5."""
    return reviews.one_hot_encode_scores(read_table(spark, data_dir, REVIEWS))


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score and the review count per score."""
    return reviews.review_summary(read_table(spark, data_dir, REVIEWS))


def best_selling_category(
    spark: SparkSession, data_dir: str, *, k: int = 1
) -> DataFrame:
    """Return the top ``k`` categories by reviewed sales, with their mean review scores."""
    return reviews.rank_best_sellers(
        *read_tables(spark, data_dir, ITEMS, REVIEWS, PRODUCTS), k=k
    )


def best_selling_product(
    spark: SparkSession, data_dir: str, *, k: int = 1
) -> DataFrame:
    """Return the top ``k`` products by reviewed sales, with their mean review scores."""
    tables = read_tables(spark, data_dir, ITEMS, REVIEWS, PRODUCTS)
    return reviews.rank_best_sellers(*tables, by="product_id", k=k)


def product_sales_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sold product's unit sales and mean review score, and flag the best seller."""
    return reviews.product_sales_reviews(
        *read_tables(spark, data_dir, ITEMS, REVIEWS, PRODUCTS)
    )


def shipping_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each item's shipping deadline and its carrier handover."""
    delays_df = delivery.shipping_delay(*read_tables(spark, data_dir, ITEMS, ORDERS))
    return delays_df.select("order_id", "delay_days")


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item by comparing its carrier handover with its shipping deadline."""
    return delivery.delivery_performance(*read_tables(spark, data_dir, ITEMS, ORDERS))


def reviews_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores across early, on-time and late orders."""
    return delivery.reviews_by_delivery(
        *read_tables(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    )


def carrier_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of orders awaiting carrier handover."""
    return delivery.carrier_backlog(read_table(spark, data_dir, ORDERS))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of shipping delay per product category."""
    return delivery.delay_percentiles(
        *read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    )


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total value of each order from its items."""
    return customers.compute_order_values(*read_tables(spark, data_dir, ORDERS, ITEMS))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count, mean order value and purchase frequency."""
    return customers.compute_customer_metrics(
        *read_tables(spark, data_dir, ORDERS, ITEMS)
    )


def quantile_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantile thresholds for the customer order value and frequency tiers."""
    return customers.estimate_tier_thresholds(customer_metrics(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by order count, order value and frequency, using approximate quantiles."""
    return customers.segment_customers(customer_metrics(spark, data_dir))


def customer_segments_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using exact quantiles, so the result is deterministic."""
    segments_df = customers.segment_customers(
        customer_metrics(spark, data_dir), exact=True
    )
    return customers.sort_segmented_customers(segments_df)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per exact-quantile segment, sorted by count descending."""
    segments_df = customers.segment_customers(
        customer_metrics(spark, data_dir), exact=True
    )
    return customers.segment_sizes(segments_df)


def segment_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by country and customer segment."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS)
    return customers.segment_revenue_by_country(*tables)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who order again in each subsequent month."""
    return customers.cohort_retention(read_table(spark, data_dir, ORDERS))


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_clusters: int = 5,
) -> DataFrame:
    """Cluster customers by order count, order value and frequency, and write the centroids."""
    metrics_df = customer_metrics(spark, data_dir)
    return clusters.cluster_customers(
        metrics_df, resolve_output_dir(spark, output_dir), n_clusters
    )


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, then by order count."""
    return sellers.seller_ranking(read_table(spark, data_dir, ITEMS))


def top_sellers(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by revenue."""
    return sellers.top_sellers(read_table(spark, data_dir, ITEMS), k)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's revenue, late shipments and review score."""
    return sellers.seller_scorecard(
        *read_tables(spark, data_dir, ITEMS, ORDERS, REVIEWS)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Find product pairs purchased in the same orders, and compute their lift."""
    return baskets.find_copurchased_pairs(
        read_table(spark, data_dir, ITEMS), min_baskets
    )


def product_families(
    spark: SparkSession, data_dir: str, *, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return baskets.find_product_families(
        read_table(spark, data_dir, ITEMS), min_baskets
    )


def late_shipment_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = predictions.TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict at purchase time which items will reach the carrier after their deadline."""
    tables = read_tables(spark, data_dir, ITEMS, ORDERS)
    output_path = resolve_output_dir(spark, output_dir)
    return predictions.predict_late_shipments(*tables, output_path, train_before)


def low_review_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = predictions.TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict whether an order will get a low review score from product and shipping features."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    output_path = resolve_output_dir(spark, output_dir)
    return predictions.predict_low_reviews(*tables, output_path, train_before)
