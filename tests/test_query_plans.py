"""Tests for the query plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from reelcart.frames.background import remove_backgrounds
from reelcart.operators.joins import join_dimension, filter_to_key_range
from reelcart.plans import rating_files, ratings, shop
from reelcart.ratings import audience, stats
from reelcart.sources.tables import read_table, read_tables
from tests.support import settings

LOW_SKEW_THRESHOLD_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": 64,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_skewed_facts(spark):
    key = when(col("id") < 20_000, 0).otherwise(col("id")).alias("key")
    return spark.range(60_000, numPartitions=12).select(
        key, xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, like_a_cluster, plan_of, how
):
    facts = make_skewed_facts(spark)
    dimension = facts.filter(col("key") < 50_000).groupBy("key").count()
    result = join_dimension(facts, dimension, "key", how).groupBy("key").max()
    with settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        result.collect()
    assert "skew=true" in plan_of(result)


def test_skew_join_applies_to_consecutive_joins_on_same_key(
    spark, like_a_cluster, plan_of
):
    names = spark.range(100).select(col("id").alias("key"), lit("a").alias("name"))
    result = join_dimension(
        join_dimension(make_skewed_facts(spark), names, "key", "left"),
        names,
        "key",
        "semi",
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        result.collect()
    assert len(re.findall(r"Join\(skew=true", plan_of(result, "simple"))) == 2


def test_key_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    items, orders = read_tables(spark, sample_dir, "order_items", "shop_orders")
    plan = plan_of(filter_to_key_range(orders, items, "order_id"))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_id.*LessThanOrEqual", plan
    )


def test_dimension_joins_do_not_force_broadcast(
    spark, sample_dir, like_a_cluster, plan_of
):
    for job in (ratings.occupation_favourite_genres, shop.top_categories_per_country):
        assert "Broadcast" not in plan_of(job(spark, sample_dir))


def test_ratings_are_aggregated_per_movie_before_join(
    spark, sample_dir, like_a_cluster, plan_of
):
    result = stats.genre_stats(*read_tables(spark, sample_dir, "ratings", "movies"))
    plan = plan_of(result, "simple")
    assert re.search(
        r"Join.*HashAggregate\(keys=\[movie_id.*partial_sum\(rating", plan, re.DOTALL
    )
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_review_totals_are_not_reshuffled(spark, sample_dir, like_a_cluster, plan_of):
    plan = plan_of(shop.seller_scorecard(spark, sample_dir), "simple")
    # One of the shuffles aggregates duplicate item rows.
    assert plan.count("Exchange") == 7
    assert re.search(r"Sort \[order_id.*\n.*HashAggregate.*count\(score", plan)


def test_unused_user_columns_are_pruned(spark, sample_dir, plan_of):
    result = audience.movie_by_age(
        *read_tables(spark, sample_dir, "ratings", "users", "movies")
    )
    assert "ReadSchema: struct<user_id:bigint,age:int>" in plan_of(result)


def test_year_and_folder_filters_are_pushed_down(spark, sample_dir, plan_of):
    revenue = shop.category_revenue(spark, sample_dir)
    assert "GreaterThanOrEqual(purchased_at,2024" in plan_of(revenue)
    assert "EqualTo(folder,ratings)" in plan_of(
        rating_files.ingest_ratings(spark, sample_dir)
    )


def test_items_from_other_years_are_filtered_before_first_shuffle(
    spark, sample_dir, like_a_cluster, plan_of
):
    plan = plan_of(shop.category_revenue(spark, sample_dir), "simple")
    above_scan, scan = re.split(r"FileScan parquet \[order_id#\d+L,product_id", plan)
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*_bloom", above_scan.rpartition("Exchange")[2]
    )
    assert re.search(r"DataFilters: .*order_id#\d+L >= ", scan.partition("\n")[0])


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(shop.top_sellers(spark, sample_dir))
    genre_plan = plan_of(ratings.top_movies_per_genre(spark, sample_dir), "simple")
    assert re.search(
        r"Exchange hashpartitioning\(genre.*\n.*WindowGroupLimit .*Partial", genre_plan
    )


def test_lines_are_split_once_despite_downstream_filters(spark, sample_dir, plan_of):
    valid_df = rating_files.ingest_ratings(spark, sample_dir).filter(
        "status = 'ok' AND user_id > 0"
    )
    plan = plan_of(valid_df)
    assert plan.count("split(") == 1 and "Python" not in plan


def test_frames_are_parsed_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(remove_backgrounds(read_table(spark, sample_dir, "frame_lines")))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "person_mask" not in plan
