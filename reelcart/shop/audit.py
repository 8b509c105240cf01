"""Data quality checks for rows that the analyses would silently drop, double-count or misread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from reelcart.operators.checks import (
    Check,
    count_key_occurrences,
    run_checks,
    foreign_key_check,
)
from reelcart.operators.joins import join_dimension
from reelcart.operators.quantiles import exact_quantiles
from reelcart.operators.rows import merge_copies, restore_duplicates, union_all
from reelcart.shop.measures import SCORE_LEVELS, item_revenue, review_score


def run_integrity_audit(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return ``check_name``, ``n_checked`` and ``n_failed`` for ten checks of the five tables."""
    is_duplicate_id = isnotnull("id") & (col("customers") > 1)
    shipped_before_purchase = col("carrier_at") < col("purchased_at")
    is_valid_score = coalesce(review_score().isin(*SCORE_LEVELS), lit(False))
    results = [
        run_checks(
            count_key_occurrences("customer_id", customers=customers, orders=orders),
            customer_id_repeated=Check(is_duplicate_id, weight="customers"),
            order_without_customer=foreign_key_check("orders", "customers"),
        ),
        run_checks(
            count_key_occurrences(
                "order_id", orders=orders, items=items, reviews=reviews
            ),
            order_without_items=foreign_key_check("orders", "items"),
            order_without_review=foreign_key_check("orders", "reviews"),
            item_without_order=foreign_key_check("items", "orders"),
            review_without_order=foreign_key_check("reviews", "orders"),
        ),
        run_checks(
            count_key_occurrences("product_id", items=items, products=products),
            item_without_product=foreign_key_check("items", "products"),
        ),
        run_checks(orders, carrier_before_purchase=Check(shipped_before_purchase)),
        run_checks(items, item_without_amount=Check(item_revenue().isNull())),
        run_checks(reviews, review_bad_score=Check(~is_valid_score)),
    ]
    return union_all(results)


def price_outliers(items: DataFrame, factor: int = 10) -> DataFrame:
    """Return items priced below zero or above ``factor`` times their product's median price.

    ``usual_price`` is the lower median of the product's positive prices. Unlike the mean, it is
    robust to outliers such as a misplaced decimal point.
    """
    price = col("price")
    medians = exact_quantiles(items.filter(price > 0), "price", [0.5], ["product_id"])
    median_prices = medians.select(
        "product_id", col("quantiles")[0].alias("usual_price")
    )
    reason = when(price < 0, "negative").when(
        price > factor * col("usual_price"), "too_high"
    )
    weighted_items = merge_copies(
        items.select("order_id", "product_id", "seller_id", price)
    )
    flagged = join_dimension(
        weighted_items, median_prices, "product_id", "left"
    ).withColumn("reason", reason)
    return restore_duplicates(flagged.dropna(subset="reason"))
