"""Tests that task count scales with input size while task size stays bounded and results match."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from reelcart.operators import portions
from reelcart.operators.cohorts import nearest_items
from reelcart.operators.cooccurrence import frequent_pairs, split_groups_by_size
from reelcart.operators.portions import SkewAwarePartitioner
from reelcart.operators.rows import transform_distinct_rows
from reelcart.ratings import audience
from reelcart.ratings.facts import unmatched_ratings
from tests.support import assert_same_rows, sorted_rows

ROWS_PER_TASK = 500


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def tables(spark):
    """Build tables where a third of ratings are identical, with null user IDs and orphan keys."""
    ratings_df = spark.range(9000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 997, 7)) AS user_id",
        "if(id % 3 = 0, 0, id % 211) AS movie_id",
        "if(id % 3 = 0, 4D, id % 5 + 1) AS rating",
        "if(id % 3 = 0, 0, id) AS rated_at",
    )
    users_df = spark.range(900).selectExpr(
        "id user_id",
        "elt(int(id % 3) + 1, '?', 'F', 'M') gender",
        "nullif(id % 70, 3) age",
    )
    movies_df = spark.range(200).selectExpr(
        "id movie_id", "elt(int(id % 3) + 1, 'Drama|War|Drama', 'Comedy', '') genres"
    )
    return ratings_df, users_df, movies_df


def count_rows_per_task(df) -> list[int]:
    task_ids_df = df.select(spark_partition_id().alias("task"))
    return [n for _, n in task_ids_df.groupBy("task").count().collect()]


def assert_same_result_with_small_tasks(monkeypatch, job):
    expected = sorted_rows(job())
    monkeypatch.setattr(portions, "ROWS_PER_TASK", ROWS_PER_TASK)
    assert expected
    assert_same_rows(sorted_rows(job()), expected)


def test_hot_key_is_aggregated_map_side(spark, small_tasks):
    df = spark.range(9000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    task_sizes = count_rows_per_task(
        SkewAwarePartitioner.of(df, ["key"]).aggregate(df, lambda part_df: part_df)
    )
    assert sum(task_sizes) == 9000 and max(task_sizes) < 2 * median(task_sizes)


def test_rating_aggregation_has_bounded_task_size(tables, small_tasks, monkeypatch):
    max_task_sizes = []

    def spy_on(func):
        def wrapper(*args):
            max_task_sizes.append(max(count_rows_per_task(func(*args))))
            return func(*args)

        return wrapper

    for name in ("sum_and_count", "merge_sums"):
        monkeypatch.setattr(audience, name, spy_on(getattr(audience, name)))
    audience.genre_by_audience(*tables)
    assert max(max_task_sizes) <= ROWS_PER_TASK


def test_genre_by_audience_is_independent_of_task_size(tables, monkeypatch):
    assert_same_result_with_small_tasks(
        monkeypatch, lambda: audience.genre_by_audience(*tables)
    )


def test_deduplication_has_bounded_task_size(tables, small_tasks):
    task_sizes = []

    def record_task_sizes(distinct_df):
        task_sizes.extend(count_rows_per_task(distinct_df))
        return distinct_df

    assert transform_distinct_rows(tables[0], record_task_sizes).count() == 9000
    assert max(task_sizes) <= ROWS_PER_TASK


def test_users_over_row_limit_are_not_broadcast_despite_small_byte_size(
    tables, small_tasks, capsys
):
    unmatched_ratings(*tables).explain()
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join [_fact_user" in line
    ]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_unmatched_ratings_are_independent_of_task_size(tables, monkeypatch):
    assert_same_result_with_small_tasks(monkeypatch, lambda: unmatched_ratings(*tables))


def test_pair_counting_has_bounded_task_size(spark, small_tasks):
    df = spark.range(3000).selectExpr("id DIV 10 AS basket", "id AS product")
    task_sizes = count_rows_per_task(
        split_groups_by_size(df, "basket", "product", 1, 256).meetings
    )
    assert sum(task_sizes) == 300 * 45 and max(task_sizes) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize(
    ("job", "limits"), [(nearest_items, (2, 3)), (frequent_pairs, (2,))]
)
def test_pairs_are_independent_of_task_size(spark, monkeypatch, job, limits):
    """Three baskets are oversized, and product 0 is a hot key present in all the others."""
    df = spark.range(2000).selectExpr(
        "if(id < 200, id % 3, id DIV 5) AS basket",
        "if(id % 5 = 0, 0, pmod(hash(id), 120)) AS product",
    )
    assert_same_result_with_small_tasks(
        monkeypatch, lambda: job(df, "basket", "product", *limits, block_size=20)
    )
