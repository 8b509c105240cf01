"""Tests for shop order joins under skew: one item or order accounts for a third of all items."""

from __future__ import annotations

import re
from statistics import median

import pytest
from pyspark.sql.functions import input_file_name

from reelcart.operators.joins import bloom_prefilter
from reelcart.plans import shop as jobs
from reelcart.shop import audit, customers, delivery, exports, reviews, sales, sellers
from reelcart.sources.csv import RawCsv, read_landing_csv
from reelcart.workspace import materialize
from tests.support import assert_same_rows, sorted_rows
from tests.test_skew import get_join_row_counts, count_rows_per_task

N_ITEMS = 90_000
ANALYSES = {
    "delays": lambda shop: delivery.delivery_performance(shop.items, shop.orders),
    "revenue": lambda shop: sales.category_revenue(
        shop.items, shop.orders, shop.products
    ),
    "best": lambda shop: reviews.rank_best_sellers(
        shop.items, shop.review_totals, shop.products, k=9
    ),
    "customers": lambda shop: customers.compute_customer_metrics(
        shop.orders, shop.items
    ),
    "sellers": lambda shop: sellers.seller_ranking(shop.items),
    "totals": lambda shop: sales.shop_totals(shop.customers, shop.items),
}


def make_synthetic_shop(
    spark, item_expr: str, order_id_expr: str
) -> exports.ShopTables:
    """Build shop tables from SQL expressions for each item's seed value ``n`` and order ID."""
    timestamp_expr = "timestamp_ntz'2023-12-20' + make_dt_interval(int({} % 40))".format
    items_df = spark.range(N_ITEMS, numPartitions=8).selectExpr(
        "id", f"{item_expr} AS n"
    )
    items_df = items_df.selectExpr(
        f"{order_id_expr} AS order_id",
        "n % 50021 AS product_id",
        "string(n % 31) AS seller_id",
        "cast(n % 90 + 1 AS decimal(18,2)) AS price",
        "cast(1.25 AS decimal(18,2)) AS freight",
        f"{timestamp_expr('(n + 3)')} AS ship_limit_at",
    )
    ids_df = spark.range(20_011)
    time_cols = (
        f"{timestamp_expr('(id + 20)')} AS purchased_at",
        f"{timestamp_expr('id * 7')} AS carrier_at",
    )
    orders_df = ids_df.selectExpr(
        "id AS order_id", "id % 999 AS customer_id", *time_cols
    )
    products_df = spark.range(50_021).selectExpr(
        "id AS product_id", "string(id % 7) AS category"
    )
    reviews_df = ids_df.selectExpr(
        "id % 15000 AS order_id", "string(id % 5 + 1) AS review_score"
    )
    return exports.ShopTables(
        orders_df, orders_df, materialize(items_df), products_df, reviews_df, reviews_df
    )


@pytest.fixture(scope="module")
def equal_items(spark):
    return make_synthetic_shop(spark, "if(id % 3 = 0, 0, id)", "n % 20011")


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (delivery.shipping_delay, "items orders"),
        (delivery.delay_percentiles, "items orders products"),
        (sales.item_facts, "items orders products"),
        (sales.category_monthly_revenue, "items orders products"),
        (sales.monthly_activity, "orders items"),
        (reviews.product_sales_reviews, "items reviews products"),
        (sellers.seller_scorecard, "items orders reviews"),
        (audit.price_outliers, "items"),
    ],
)
def test_duplicate_items_are_collapsed_before_joins(
    like_a_cluster, equal_items, job, inputs
):
    result_df = job(*(getattr(equal_items, name) for name in inputs.split()))
    result_df.toArrow()
    assert (
        max(get_join_row_counts(result_df._jdf.queryExecution().executedPlan()))
        <= N_ITEMS * 2 / 3 + 1
    )


def test_shipping_delay_balances_duplicate_items_across_tasks(
    like_a_cluster, equal_items
):
    task_sizes = count_rows_per_task(
        delivery.shipping_delay(equal_items.items, equal_items.orders)
    )
    assert sum(task_sizes) == N_ITEMS and max(task_sizes) < 3 * median(task_sizes)


def test_bucketed_tables_join_and_aggregate_orders_without_shuffle(
    spark, like_a_cluster, capsys
):
    bucketed_shop = exports.write_bucketed_tables(
        *make_synthetic_shop(spark, "id", "n % 20011")[:5]
    )
    for analysis in ANALYSES.values():
        analysis(bucketed_shop).explain()
        plan = capsys.readouterr().out
        shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
        assert "Bucketed: true" in plan
        assert not [
            keys for keys in shuffle_keys if "order_id" in keys and "_first" not in keys
        ]
    assert spark.catalog.listTables() == []


def test_hot_order_key_does_not_skew_buckets_or_change_results(spark, like_a_cluster):
    unbucketed_shop = make_synthetic_shop(
        spark, "if(id % 6 = 0, 0, id % 80000)", "if(id % 3 = 0, 0, n % 20011)"
    )
    bucketed_shop = exports.write_bucketed_tables(*unbucketed_shop[:5])
    bucket_sizes = (
        bucketed_shop.items.bucketed.groupBy(input_file_name()).count().collect()
    )
    assert bucketed_shop.items.hot_keys == [0]
    assert max(size for _, size in bucket_sizes) < 1.5 * median(
        size for _, size in bucket_sizes
    )
    for analysis in ANALYSES.values():
        assert_same_rows(
            sorted_rows(analysis(bucketed_shop)), sorted_rows(analysis(unbucketed_shop))
        )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    fact_df = spark.range(200_000).selectExpr("id AS key")
    filtered_df = bloom_prefilter(
        fact_df, fact_df.filter("key % 10 = 0").selectExpr("int(key) AS key"), "key"
    )
    assert (
        filtered_df.filter("key % 10 = 0").count()
        == 20_000
        <= filtered_df.count()
        < 20_100
    )


def test_exports_are_parsed_once_for_tables_and_audit(spark, awkward_dir, tmp_path):
    n_parsed = spark.sparkContext.accumulator(0)

    def count_records(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    raw_csvs = {
        folder: RawCsv(
            raw_csv.header,
            raw_csv.records.mapInArrow(count_records, raw_csv.records.schema),
        )
        for folder, raw_csv in read_landing_csv(
            spark, awkward_dir, list(exports.EXPORTS)
        ).items()
    }
    exports.run_analysis(exports.load_shop(raw_csvs, str(tmp_path)), str(tmp_path))
    expected_audit = sorted_rows(jobs.shop_export_audit(spark, awkward_dir))
    assert (
        sorted_rows(spark.read.parquet(str(tmp_path / "shop_export_audit")))
        == expected_audit
    )
    assert n_parsed.value == sum(row[1] for row in expected_audit) > 0
