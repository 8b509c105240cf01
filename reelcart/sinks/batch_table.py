"""A Parquet table partitioned by batch ID, with idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcart import storage
from reelcart.operators.rows import empty_table
from reelcart.sinks.results import write_table


class BatchTable:
    """A table partitioned by ``batch_id``, whose other columns are given as DDL in ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema

    @classmethod
    def like(cls, df: DataFrame, path: str) -> BatchTable:
        """Open the table using the schema of ``df``, without evaluating ``df``."""
        return cls(df.sparkSession, path, df.schema.toNullable().toDDL())

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, overwriting any previous attempt, and return a scan of it."""
        return write_table(df, self.path, f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all batches, with their ``batch_id``."""
        schema = f"{self._schema}, batch_id bigint"
        if not storage.exists(self._spark, self.path):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self.path)
