from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnull, lit, when

from reelcart.operators import aggregates
from reelcart.operators.classification import (
    LogisticModel,
    fit_logistic,
    forecast_quality,
    track_record,
    with_target_encoding,
)
from reelcart.operators.components import connected_components
from reelcart.operators.cooccurrence import frequent_pairs
from reelcart.operators.joins import join_dimension, find_unmatched
from reelcart.operators.ordered import with_row_number, preceding_max, running_total
from reelcart.operators.quantiles import compute_cut_points
from reelcart.operators.resources import map_with_resource
from reelcart.operators.rows import repeat_rows, transform_distinct_rows
from tests.support import make_df, rows_of, sorted_rows


def test_null_join_keys_never_match(spark):
    fact_df = make_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    dim_df = make_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert rows_of(join_dimension(fact_df, dim_df, "key")) == [("a", 1), ("a", 1)]
    assert sorted_rows(find_unmatched(fact_df, dim_df, "key")) == [(None,), ("b",)]
    expected = [(None, None), ("a", 1), ("a", 1), ("b", None)]
    assert sorted_rows(join_dimension(fact_df, dim_df, "key", "left")) == expected
    with pytest.raises(ValueError):
        join_dimension(fact_df, dim_df, "key", "full")


def test_merged_means_weight_rows_equally(spark):
    df = make_df(
        spark,
        [("A", 5.0), *[("B", 1.0)] * 3, ("B", None)],
        "film string, rating double",
    )
    partials_df = aggregates.sum_and_count(df, ["film"], "rating")
    assert rows_of(aggregates.merge_means(partials_df, [], "rating")) == [(2.0, 4)]
    columns = {"A": "a", "B": "b", "C": "c"}
    unmerged_df = df.selectExpr(
        "film", "rating rating_sum", "int(rating IS NOT NULL) n_ratings"
    )
    from_rows_df = aggregates.pivot_mean(unmerged_df, [], "film", columns, "rating")
    from_sums_df = aggregates.pivot_mean(partials_df, [], "film", columns, "rating")
    assert rows_of(from_rows_df) == rows_of(from_sums_df) == [(5.0, 1.0, None)]


@pytest.mark.parametrize("n_copies", [100_000, 100])
def test_transform_distinct_rows_deduplicates_then_restores_duplicates(spark, n_copies):
    df = spark.range(300_000).select(
        when(col("id") >= n_copies, col("id")).alias("key")
    )
    restored_df = transform_distinct_rows(
        df, lambda distinct_df: distinct_df.withColumn("n", lit(distinct_df.count()))
    )
    totals_df = restored_df.agg(count("*"), count_if(isnull("key")), F.max("n"))
    assert rows_of(totals_df) == [(300_000, n_copies, 300_001 - n_copies)]


def test_running_aggregates_span_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["cold", None]
    rows = [(rng.choice(groups), step, rng.randint(-9, 9)) for step in range(300)]
    df = make_df(spark, rng.sample(rows, len(rows)), "name string, step int, value int")

    totals_df = running_total(df, "value", "total", ["step"]).orderBy("step")
    assert [row.total for row in totals_df.collect()] == list(
        accumulate(row[2] for row in rows)
    )

    preceding = [
        [v for n, s, v in rows if n == name and s < step] for name, step, _ in rows
    ]
    numbered_df = with_row_number(df, "number", ["step"], ["name"]).orderBy("step")
    assert [row.number for row in numbered_df.collect()] == list(map(len, preceding))
    max_df = preceding_max(df, "value", "peak", ["step"], ["name"]).orderBy("step")
    assert [row.peak for row in max_df.collect()] == [
        max(values, default=None) for values in preceding
    ]


@pytest.mark.parametrize("n_values", [0, 1, 3, 100, 701])
def test_exact_quantiles_use_nearest_rank(spark, like_a_cluster, n_values):
    rng = random.Random(n_values)
    values = sorted(
        rng.choice([7, rng.randint(-500, 500), 2**62 + n]) for n in range(n_values)
    )
    df = make_df(
        spark, [(value,) for value in [None, *reversed(values)]], "value bigint"
    )
    probabilities = [0.07, 0.33, 0.66, 1.0]
    ranks = [math.ceil(Fraction(str(p)) * n_values) for p in probabilities]
    expected = [values[rank - 1] if values else None for rank in ranks]
    assert compute_cut_points(df, ["value"], probabilities, exact=True) == {
        "value": expected
    }


def test_repeat_rows_replicates_each_row_by_count(spark):
    counts = {"none": 0, "one": 1, "many": 10_000}
    df = make_df(spark, list(counts.items()), "name string, times int")
    repeated_df = repeat_rows(df, col("times"), "copy").select("name", "copy")
    assert sorted_rows(repeated_df) == sorted(
        (name, n) for name in counts for n in range(counts[name])
    )


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(1, 4), (2, 3), (3, 2), (5, 6), (2, 100)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_shared, block_size):
    rng = random.Random(min_shared)
    sizes = [30, 30, 22, *(rng.randint(1, 9) for _ in range(40))]
    groups = {group: rng.sample(range(32), size) for group, size in enumerate(sizes)}
    item_counts = Counter(item for items in groups.values() for item in items)
    pair_counts = Counter(
        pair for items in groups.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]

    rows = [(group, item) for group, items in groups.items() for item in items]
    df = make_df(
        spark, [*rows, *rows[:50], (None, 1), (1, None)], "basket int, product int"
    )
    pairs_df = frequent_pairs(df, "basket", "product", min_shared, block_size)
    assert sorted_rows(pairs_df) == sorted(expected)


def test_frequent_pairs_counts_oversized_group_without_enumerating_pairs(spark):
    n_items = 200_000
    large_basket_df = spark.range(n_items).select(lit(-1).alias("basket"), "id")
    small_baskets_df = spark.range(n_items).select(
        floor(col("id") / 2).alias("basket"), "id"
    )
    pairs_df = frequent_pairs(
        small_baskets_df.union(large_basket_df), "basket", "id", 2
    )
    assert rows_of(pairs_df.groupBy("n_both", "n_a", "n_b").count()) == [
        (2, 2, 2, n_items // 2)
    ]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_connected_components_handles_long_chains_and_hubs(
    spark, like_a_cluster, id_type
):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 2000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((-5, leaf) for leaf in range(3000, 3200)),
        (7, 7),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    edges = [(str(a), str(b)) for a, b in edges] if id_type == "string" else edges
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]

    edges_df = make_df(
        spark, [*edges, edges[0][:1]], f"a {id_type}, b {id_type}"
    ).repartition(8)
    assert sorted_rows(connected_components(edges_df, "a", "b")) == sorted(expected)


def test_map_with_resource_isolates_row_errors_and_loads_resource_once(spark):
    def invert(calls, value):
        calls.append(value)
        return {"inverse": 1 / value, "call": len(calls)}

    df = make_df(
        spark, [(1, 2), (2, 0), (3, None), (4, 4)], "id int, value int"
    ).coalesce(1)
    result_df = map_with_resource(
        df,
        list,
        invert,
        inputs=["value"],
        keep=["id"],
        outputs="inverse double, call int",
    )
    assert rows_of(result_df) == [
        (1, 0.5, 1, None),
        (2, None, None, "ZeroDivisionError: division by zero"),
        (3, None, None, None),
        (4, 0.25, 3, None),
    ]


def test_resource_load_error_fails_job(spark):
    result_df = map_with_resource(
        spark.range(1),
        lambda: 1 / 0,
        lambda *_: None,
        inputs=["id"],
        keep=[],
        outputs="x int",
    )
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        result_df.collect()


def test_logistic_model_recovers_weighted_rates_and_round_trips(spark, tmp_path):
    rows = [(0, True, 10), (0, False, 90), (1, True, 80), (1, False, 20)]
    df = make_df(spark, rows, "x int, label boolean, n int")
    model = fit_logistic(df, ["x"], "label", weight="n")
    model.save(spark, str(tmp_path / "model.json"))
    assert LogisticModel.load(spark, str(tmp_path / "model.json")) == model
    assert model.base_rate == 0.45
    rates = [row[0] for row in df.select(model.probability()).collect()]
    assert rates == pytest.approx([0.1, 0.1, 0.8, 0.8], abs=0.01)


def test_forecast_quality_skips_unlabelled_rows(spark):
    rows = [(True, 0.9), (False, 0.6), (True, 0.4), (False, 0.1), (None, 0.5)]
    metrics = forecast_quality(
        make_df(spark, rows, "hit boolean, p double"), "hit", "p", 0.5
    )
    assert metrics["area_under_roc"] == pytest.approx(0.75)
    assert metrics["mean_squared_error"] == pytest.approx(0.185)
    assert metrics["baseline_mean_squared_error"] == pytest.approx(0.25)


def test_target_encoding_is_leave_one_out_for_training_rows(spark):
    rows = [("a", 1.0), ("a", 6.0), ("b", 9.0), (None, 9.0)]
    df = make_df(spark, rows, "seller string, days double")
    features_df = with_target_encoding(
        df, track_record(df, "seller", "days"), "seller", "days"
    )
    expected = [
        (None, 9.0, 0, 0),
        ("a", 1.0, 1.2, 0.2),
        ("a", 6.0, 0.2, 0.2),
        ("b", 9.0, 0, 0),
    ]
    assert sorted_rows(features_df) == expected
