"""K-means customer clustering, as an alternative to threshold-based tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, count, lit, stddev_pop, struct

from reelcart.functions.numbers import signed_log
from reelcart.session import map_concurrently
from reelcart.shop.customers import METRICS
from reelcart.sinks.results import write_table
from reelcart.workspace import materialize


def cluster_customers(
    metrics: DataFrame, output_dir: str, n_clusters: int = 5, n_starts: int = 3
) -> DataFrame:
    """Assign a ``cluster_id`` to customers with all three metrics and write ``cluster_centres``.

    The metrics are log-transformed and standardized. K-means runs with ``n_starts`` seeds and the
    lowest-cost model is kept, since a single run can converge to a poor local optimum.
    """
    customers = materialize(metrics.select("customer_id", *METRICS).dropna())
    features = _standardize_features(customers)
    centroids = _fit_centroids(customers, features, n_clusters, n_starts)
    clustered = customers.withColumn(
        "cluster_id", _nearest_cluster_id(features, centroids)
    )
    summary = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_customers"),
        array(*map(avg, features)).alias("centre"),
        *(avg(F.col(name).cast("double")).alias(f"mean_{name}") for name in METRICS),
    )
    write_table(summary, output_dir, "cluster_centres")
    return clustered


def _standardize_features(customers: DataFrame) -> list[Column]:
    log_metrics = [signed_log(F.col(name).cast("double")) for name in METRICS]
    stats = customers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_metrics
        )
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_metrics, stats)
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], n_clusters: int, n_starts: int
) -> list[list[float]]:
    if customers.isEmpty():
        return [[0.0] * len(features)]
    vectors = customers.select(array_to_vector(array(*features)).alias("features"))
    models = map_concurrently(
        customers.sparkSession,
        lambda seed: KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.01).fit(vectors),
        range(n_starts),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_cluster_id(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = [
        struct(
            sum((x - c) * (x - c) for x, c in zip(features, centroid)).alias(
                "distance"
            ),
            lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*distances))["cluster_id"]
