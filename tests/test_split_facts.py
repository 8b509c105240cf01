"""Tests for splitting order items by hot key.

Items of regular orders are shuffled once, items of hot orders are processed separately,
and the results are unchanged.
"""

from __future__ import annotations

from statistics import median

import pytest

from reelcart.operators import portions
from reelcart.plans import shop, shop_sql
from reelcart.shop.measures import to_order_facts
from reelcart.sources.tables import read_table
from tests.awkward import build_edge_case_tables
from tests.support import append_table_file, assert_matches_sql, settings
from tests.test_skew import count_rows_per_task

JOBS = ["seller_scorecard", "category_monthly_revenue"]
DIMENSIONS = ("shop_orders", "order_reviews", "products")


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 4000)


def get_shuffle_row_counts(plan, column: str) -> list[int]:
    """Return the rows written by each shuffle in an executed plan whose schema has ``column``."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan(), column)
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan(), column)
    is_matching_shuffle = plan.nodeName() == "Exchange" and column in list(
        plan.schema().fieldNames()
    )
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if is_matching_shuffle
        else []
    )
    children = map(plan.children().apply, range(plan.children().size()))
    return node_counts + [
        n for child in children for n in get_shuffle_row_counts(child, column)
    ]


def assert_job_matches_sql(spark, job: str, data_dir) -> None:
    result = getattr(shop, job)(spark, str(data_dir))
    assert_matches_sql(result, data_dir, getattr(shop_sql, job.upper()))


def test_seller_scorecard_shuffles_items_once(spark, sample_dir, like_a_cluster):
    result = shop.seller_scorecard(spark, sample_dir)
    result.collect()
    n_orders = read_table(spark, sample_dir, "shop_orders").count()
    shuffle_sizes = get_shuffle_row_counts(
        result._jdf.queryExecution().executedPlan(), "seller_id"
    )
    assert sum(size > n_orders for size in shuffle_sizes) == 1


@pytest.mark.parametrize(("broadcast_limit", "n_shuffles"), [("10m", 1), ("-1", 2)])
def test_monthly_revenue_shuffles_items_only_for_joins(
    spark, sample_dir, broadcast_limit, n_shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = shop.category_monthly_revenue(spark, sample_dir)
        result.collect()
    n_orders = read_table(spark, sample_dir, "shop_orders").count()
    shuffle_sizes = get_shuffle_row_counts(
        result._jdf.queryExecution().executedPlan(), "order_id"
    )
    assert sum(size > n_orders for size in shuffle_sizes) == n_shuffles


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("hot_order", [1, None])
def test_matches_sql_with_null_duplicate_and_hot_keys(
    spark, like_a_cluster, tmp_path, job, hot_order
):
    tables = build_edge_case_tables()
    items = tables["order_items"]
    append_table_file(
        tmp_path, "order_items", items + [(None, *item[1:]) for item in items[:20]]
    )
    append_table_file(
        tmp_path, "order_items", [(hot_order, *item[1:]) for item in items] * 15
    )
    for name in DIMENSIONS:
        rows = tables[name]
        duplicate_key_rows = [
            (row[0], *other[1:]) for row, other in zip(rows[1::3], rows)
        ]
        append_table_file(
            tmp_path,
            name,
            rows + rows[::2] + duplicate_key_rows + [(None, *rows[1][1:])],
        )
    assert_job_matches_sql(spark, job, tmp_path)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_with_many_items_and_empty_dimensions(spark, tmp_path, job):
    append_table_file(
        tmp_path, "order_items", build_edge_case_tables()["order_items"] * 15
    )
    for name in DIMENSIONS:
        append_table_file(tmp_path, name, [])
    assert_job_matches_sql(spark, job, tmp_path)


def test_hot_order_is_preaggregated_and_regular_orders_are_balanced(
    spark, like_a_cluster
):
    items = spark.range(9000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS order_id"
    )
    orders = spark.range(9000).toDF("order_id")
    regular_df, hot_df = (
        split.join(orders, []) for split in to_order_facts(items).split_for(orders)
    )
    partition_sizes = count_rows_per_task(regular_df)
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1.5 * median(
        partition_sizes
    )
    assert [tuple(row) for row in hot_df.collect()] == [(0, 3000)]


@pytest.mark.parametrize(("n_items", "n_orders"), [(400_000, 2000), (2000, 400_000)])
def test_task_count_scales_with_item_and_order_counts(spark, n_items, n_orders):
    items, orders = (spark.range(n).toDF("order_id") for n in (n_items, n_orders))
    regular_split, _ = to_order_facts(items).split_for(orders)
    assert (n_items + n_orders) / regular_split.n_tasks <= portions.ROWS_PER_TASK
