"""Tests for skewed input: a third of the rows are identical, or many items share the same groups."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql.functions import lit, nullif, spark_partition_id

from reelcart.operators.cohorts import find_spanning_edges
from reelcart.operators.joins import join_dimension, join_dimension_salted
from reelcart.ratings import audience, facts, sketches
from reelcart.ratings.similarity import find_similar_movies
from reelcart.shop.baskets import find_product_families
from tests.support import rows_of, settings, sorted_rows

N_RATINGS = 90_000


def get_join_row_counts(plan) -> list[int]:
    """Return the output row count of each join in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_join_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_join_row_counts(plan.plan())
    node_counts = (
        [plan.metrics().apply("numOutputRows").value()]
        if "Join" in plan.nodeName()
        else []
    )
    children = plan.children()
    return node_counts + [
        n
        for i in range(children.size())
        for n in get_join_row_counts(children.apply(i))
    ]


def count_rows_per_task(df) -> list[int]:
    partition_ids = df.select(spark_partition_id().alias("task"))
    return [n for _, n in partition_ids.groupBy("task").count().collect()]


@pytest.fixture(scope="module")
def tables(spark):
    ratings = spark.range(N_RATINGS, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id % 9973) AS user_id",
        "if(id % 3 = 0, 0, id % 997) AS movie_id",
        "4D AS rating",
        "0L AS rated_at",
    )
    users = spark.range(9973).selectExpr(
        "id user_id", "'F' gender", "30 age", "1L occupation_id"
    )
    movies = spark.range(997).selectExpr(
        "id movie_id", "'Title' title", "'Drama' genres"
    )
    occupations = spark.range(1).selectExpr("1L occupation_id", "'Baker' occupation")
    return {
        "ratings": ratings,
        "users": users,
        "movies": movies,
        "occupations": occupations,
    }


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (facts.rating_facts, "ratings users movies occupations"),
        (facts.unmatched_ratings, "ratings users movies"),
        (audience.movie_by_gender, "ratings users movies"),
        (audience.movie_by_age, "ratings users movies"),
        (audience.genre_by_audience, "ratings users movies"),
        (audience.occupation_favourite_genres, "ratings users occupations movies"),
        (audience.user_rating_profiles, "ratings movies"),
        (sketches.genre_reach_sketches, "ratings movies"),
    ],
)
def test_duplicate_ratings_are_collapsed_before_joins(
    like_a_cluster, tables, job, inputs
):
    kwargs = {name: tables[name] for name in inputs.split()}
    result = job(**{**kwargs, "movies": tables["movies"].filter("movie_id != 1")})
    result.collect()
    assert (
        max(get_join_row_counts(result._jdf.queryExecution().executedPlan()))
        <= N_RATINGS * 2 / 3 + 1
    )


def test_restored_duplicates_are_balanced_across_partitions(like_a_cluster, tables):
    partition_sizes = count_rows_per_task(facts.rating_facts(**tables))
    assert sum(partition_sizes) == N_RATINGS and max(partition_sizes) < 2.5 * median(
        partition_sizes
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, like_a_cluster, tables, how
):
    ratings = tables["ratings"].withColumn("user_id", nullif("user_id", lit(7)))
    users = tables["users"].filter(f"user_id % 2 = {int(how == 'anti')}")
    salted = join_dimension_salted(ratings, users, "user_id", how)
    assert sorted_rows(salted) == sorted_rows(
        join_dimension(ratings, users, "user_id", how)
    )
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": False}):
        partition_sizes = count_rows_per_task(
            join_dimension_salted(ratings, users, "user_id", how)
        )
    assert max(partition_sizes) < 2.5 * median(partition_sizes)


def test_items_with_identical_groups_avoid_pairwise_expansion(spark):
    memberships = spark.range(6 * 20_000).selectExpr(
        "id % 6 AS user_id", "id DIV 6 AS movie_id"
    )
    edges = find_spanning_edges(memberships, "user_id", "movie_id", 5)
    assert sorted_rows(edges) == [(movie_id, 0) for movie_id in range(1, 20_000)]
    similar_movies = find_similar_movies(memberships, k=2)
    assert sorted_rows(
        similar_movies.filter("movie_id IN (1, 19999)").drop("n_common", "similarity")
    ) == [
        (1, 1, 0),
        (1, 2, 2),
        (19999, 1, 0),
        (19999, 2, 1),
    ]
    families = find_product_families(memberships.toDF("order_id", "product_id"))
    assert rows_of(families.drop("product_id").distinct()) == [(0, 20_000)]
