"""Schemas and readers for the Parquet tables in a data directory.

Table ``name`` is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory.
Timestamps have no time zone and are interpreted as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart import storage

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "users": "user_id bigint, gender string, age int, occupation_id bigint, zip string",
    "occupations": "occupation_id bigint, occupation string",
    "shop_customers": "customer_id bigint, country string",
    "shop_orders": (
        "order_id bigint, customer_id bigint, purchased_at timestamp_ntz, carrier_at timestamp_ntz"
    ),
    "order_items": (
        "order_id bigint, product_id bigint, seller_id string, price decimal(18,2), "
        "freight decimal(18,2), ship_limit_at timestamp_ntz"
    ),
    "products": "product_id bigint, category string",
    "order_reviews": "order_id bigint, review_score string",
    "text_lines": "line_id bigint, folder string, file_name string, line string",
    "frame_lines": "message_id bigint, connection_id bigint, line string, person_mask binary",
    "image_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "photo_lines": "message_id bigint, connection_id bigint, line string",
    "model_files": "model_id bigint, file_name string, file_bytes binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return storage.join_path(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether table ``name`` exists in ``data_dir``."""
    return storage.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
