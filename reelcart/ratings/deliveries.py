"""Persistent rating tables, updated incrementally per batch without rereading earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from reelcart import storage
from reelcart.operators.aggregates import sum_and_count
from reelcart.operators.joins import join_dimension
from reelcart.operators.rows import union_all
from reelcart.ratings.ingest import ingest_ratings
from reelcart.sinks.batch_table import BatchTable
from reelcart.sinks.merge_table import MergeTable
from reelcart.sources.tables import SCHEMAS
from reelcart.workspace import materialize

_FILE_KEY = ["folder", "file_name"]
_FILE_MOVIE_KEY = ["file_name", "movie_id"]


class LatestRatings:
    """Table of the latest rating per user and movie, with the number of versions received."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['ratings']}, n_versions bigint"
        self._table = MergeTable(spark, path, schema, _keep_latest)

    def upsert(self, ratings: DataFrame, batch_id: str) -> bool:
        """Upsert a batch unless its ID was already processed, and return whether it was applied.

        The row with the latest ``rated_at`` is kept regardless of arrival order. Null timestamps
        count as oldest, and ties go to the higher rating. Ratings with a null ``user_id`` are
        excluded.
        """
        user_ratings = ratings.filter(col("user_id").isNotNull())
        return self._table.merge(
            user_ratings.withColumn("n_versions", lit(1)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self._table.read()


def _keep_latest(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(
            F.max(struct("rated_at", "rating")).alias("latest"),
            F.sum("n_versions").alias("n_versions"),
        )
        .select("user_id", "movie_id", "latest.rating", "latest.rated_at", "n_versions")
    )


class MovieTotals:
    """Running rating sum and count per movie across all files merged so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "movie_id bigint, rating_sum double, n_ratings bigint, n_files bigint"
        self._totals = MergeTable(
            spark, storage.join_path(path, "totals"), schema, _merge_totals
        )
        files_path, mentions_path = (
            storage.join_path(path, name) for name in ("files", "mentions")
        )
        self._files = BatchTable(spark, files_path, "folder string, file_name string")
        self._mentions = BatchTable(
            spark, mentions_path, "file_name string, movie_id bigint"
        )

    def merge(self, lines: DataFrame) -> None:
        """Merge the raw lines of a batch of complete files, skipping paths already processed.

        Files with the same name in different folders all contribute ratings, but count only once
        towards a movie's ``n_files``.
        """
        processed_files = self.merged_files()
        ratings = ingest_ratings(lines.withColumn("file_name", struct(*_FILE_KEY)))
        file_ratings = ratings.select("file_name.*", "movie_id", "rating")
        file_sums = sum_and_count(file_ratings, [*_FILE_KEY, "movie_id"], "rating")
        new_sums = materialize(
            join_dimension(file_sums, processed_files, _FILE_KEY, "anti")
        )
        non_empty_sums = new_sums.filter(col("n_ratings") > 0)
        file_movies = non_empty_sums.select(*_FILE_MOVIE_KEY).distinct()
        if not new_sums.join(processed_files, "file_name", "semi").isEmpty():
            file_movies = file_movies.join(
                self._committed(self._mentions), _FILE_MOVIE_KEY, "anti"
            )

        # Write under the next version so these rows become visible only once the totals commit.
        next_version = self._totals.version + 1
        self._files.write(new_sums.select(*_FILE_KEY).distinct(), next_version)
        file_movies = self._mentions.write(materialize(file_movies), next_version)
        file_counts = file_movies.select("movie_id", lit(1).alias("n_files"))
        self._totals.merge(
            union_all([non_empty_sums.drop(*_FILE_KEY), file_counts]),
            f"delivery {next_version}",
        )

    def merged_files(self) -> DataFrame:
        """Return the ``folder`` and ``file_name`` of each file already merged into the totals."""
        return self._committed(self._files)

    def _committed(self, table: BatchTable) -> DataFrame:
        return (
            table.read()
            .filter(col("batch_id") <= self._totals.version)
            .drop("batch_id")
        )

    def read(self) -> DataFrame:
        """Return the current totals with the derived mean rating."""
        mean = (col("rating_sum") / col("n_ratings")).alias("avg_rating")
        return self._totals.read().select(
            "movie_id", "rating_sum", "n_ratings", mean, "n_files"
        )


def _merge_totals(rows: DataFrame) -> DataFrame:
    measure_cols = ("rating_sum", "n_ratings", "n_files")
    return rows.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
