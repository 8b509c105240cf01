from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from reelcart.plans import shop as jobs
from reelcart.plans.shop_sql import ORDERS_CSV_UPSERT
from reelcart.shop import customers, delivery, reviews, sales
from reelcart.shop.order_updates import StoredOrders
from reelcart.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, make_df, rows_of, sorted_rows, table


def make_timestamp(day, hour=12, minute=0):
    return datetime(2024, 5, day, hour, minute)


def test_null_seller_counts_as_distinct_seller(spark):
    items = table(spark, "order_items", [(1, 1, "A"), (1, 1, "A"), (1, 1, None)])
    assert rows_of(sales.shop_totals(table(spark, "shop_customers", []), items)) == [
        (0, 3, 1, 2)
    ]


def test_duplicate_customer_rows_multiply_order_counts(spark):
    orders = table(spark, "shop_orders", [(1, 1), (2, 1), (3, 2), (4, None)])
    customers_df = table(
        spark, "shop_customers", [(1, "A"), (1, "A"), (1, None), (2, "B"), (None, "C")]
    )
    assert rows_of(sales.orders_by_country(orders, customers_df)) == [
        ("A", 4),
        (None, 2),
        ("B", 1),
    ]


def test_out_of_range_score_is_included_in_mean_but_not_score_counts(spark):
    scores = table(
        spark, "order_reviews", [(1, text) for text in ["1", " 5", "9", None, "oops"]]
    )
    assert rows_of(reviews.review_summary(scores)) == [(5.0, 1, 0, 0, 0, 1)]


def test_best_sellers_count_item_review_pairs_with_string_ids(spark):
    item_rows = [("o1", "p1"), ("o1", "p1"), ("o2", "p2"), ("o3", "p3")]
    items = make_df(spark, item_rows, "order_id string, product_id string")
    scores = make_df(
        spark, [("o1", 5), ("o1", 2), ("o3", 1)], "order_id string, review_score int"
    )
    product_rows = [("p1", "toys"), ("p2", "tools"), ("p3", "toys")]
    products = make_df(spark, product_rows, "product_id string, category string")
    assert rows_of(reviews.rank_best_sellers(items, scores, products)) == [
        ("toys", 5, 3.0)
    ]
    ranking = reviews.rank_best_sellers(
        items, scores, products, by="product_id", k=None
    )
    assert rows_of(ranking) == [("p1", 4, 3.5), ("p3", 1, 1.0)]


def test_delays_are_counted_in_calendar_days(spark):
    ship_times = [make_timestamp(9), make_timestamp(10), make_timestamp(11, 0, 1), None]
    orders = table(
        spark, "shop_orders", [(n, 1, None, time) for n, time in enumerate(ship_times)]
    )
    deadline = make_timestamp(10, 23, 59)
    items = table(
        spark, "order_items", [(n, 1, "s", None, None, deadline) for n in range(5)]
    )
    result = delivery.delivery_performance(items, orders).drop(
        "product_id", "seller_id"
    )
    expected = [(0, -1, "Good"), (1, 0, "On time"), (2, 1, "Late"), (3, None, None)]
    assert sorted_rows(result) == expected


def test_carrier_backlog_is_never_negative(spark):
    times = [
        (make_timestamp(5), make_timestamp(1)),
        (make_timestamp(5), make_timestamp(7)),
        (make_timestamp(6), None),
        (None, make_timestamp(2)),
    ]
    orders = table(
        spark, "shop_orders", [(n, 1, *pair) for n, pair in enumerate(times)]
    )
    expected = [(5, 2, 1, 1), (6, 1, 0, 2), (7, 0, 1, 1)]
    backlog = sorted_rows(delivery.carrier_backlog(orders))
    assert backlog == [(date(2024, 5, day), *counts) for day, *counts in expected]


def test_customer_metrics_and_segments(spark):
    orders = [
        (1, 1, make_timestamp(1, 23)),
        (2, 1, make_timestamp(3, 1)),
        (3, 2, make_timestamp(1)),
        (4, 3, None),
        (5, 4, make_timestamp(1)),
    ]
    prices = ["0.01", "0.02", "9.00", "5.00"]
    items = [
        (n, 1, "s", Decimal(price), Decimal(0)) for n, price in enumerate(prices, 1)
    ]
    metrics = customers.compute_customer_metrics(
        table(spark, "shop_orders", orders), table(spark, "order_items", items)
    )
    expected_first = (
        1,
        2,
        Decimal("0.02"),
        make_timestamp(1, 23),
        make_timestamp(3, 1),
        3,
        Decimal("0.666667"),
    )
    assert sorted_rows(metrics)[0] == expected_first
    segments = customers.segment_customers(metrics, exact=True)
    groups = segments.select("customer_id", "customer_group")
    assert sorted_rows(groups) == [(1, "Mid-Low-Low"), (2, "Low-High-Mid"), (3, None)]


def test_order_updates_accumulate_across_batches(spark, tmp_path):
    def make_updates(*records):
        rows = [(line_id, *record) for line_id, record in enumerate(records)]
        return make_df(spark, rows, f"line_id bigint, {SCHEMAS['shop_orders']}")

    stored_orders = StoredOrders(spark, str(tmp_path))
    stored_orders.start_from(
        table(
            spark, "shop_orders", [(1, 7, make_timestamp(1)), (2, 8, make_timestamp(1))]
        )
    )
    stored_orders.apply(
        make_updates(
            (1, None, None, make_timestamp(2)),
            (1, None, None, make_timestamp(3)),
            (1,),
            (2, 8),
            (3,),
            (),
        )
    )
    stored_orders.apply(make_updates((3, 9)))
    assert sorted_rows(stored_orders.read()) == [
        (1, 7, make_timestamp(1), make_timestamp(3), "updated"),
        (2, 8, make_timestamp(1), None, "unchanged"),
        (3, 9, None, None, "inserted"),
    ]


def test_order_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    jobs.orders_csv_upsert(spark, awkward_dir, str(tmp_path))
    rerun_result = jobs.orders_csv_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_result, awkward_dir, ORDERS_CSV_UPSERT)


def test_csv_load_uses_inferred_or_declared_schema(spark, awkward_dir, tmp_path):
    def load_price_dtype(declared):
        jobs.shop_csv_load(spark, awkward_dir, str(tmp_path), declared=declared)
        return spark.read.parquet(str(tmp_path / "items_csv_typed")).dtypes[3]

    assert load_price_dtype(declared=False) == ("Price", "double")
    assert load_price_dtype(declared=True) == ("price", "decimal(18,2)")
    assert len(list(tmp_path.glob("*_typed"))) == 5
