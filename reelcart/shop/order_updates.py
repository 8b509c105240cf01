"""Incremental upserts of new orders and late-arriving dates into a stored orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from reelcart.operators.aggregates import latest_per_key
from reelcart.sinks.merge_table import MergeTable, upsert_by_key
from reelcart.sources.tables import SCHEMAS

_VALUE_COLUMNS = ("customer_id", "purchased_at", "carrier_at")


class StoredOrders:
    """A stored orders table whose ``outcome`` column tracks each order's change status."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        orders_schema = StructType.fromDDL(SCHEMAS["shop_orders"])
        # ``original`` holds the initial snapshot values and is only set once an order has changed.
        self._original = StructType([orders_schema[name] for name in _VALUE_COLUMNS])
        schema = orders_schema.add("outcome", "string").add("original", self._original)
        self._table = MergeTable(spark, path, schema, upsert_by_key("order_id"))

    def start_from(self, orders: DataFrame) -> None:
        """Load ``orders`` as the initial snapshot, all ``unchanged``, unless already loaded."""
        if self._table.version == 0:
            tracking_columns = {
                "outcome": lit("unchanged"),
                "original": lit(None).cast(self._original),
            }
            self._table.merge(orders.withColumns(tracking_columns), "initial copy")

    def apply(self, changes: DataFrame) -> None:
        """Idempotently upsert order records, ordered by their ``line_id``.

        Each column takes the order's latest non-null value, so a null never overwrites a value.
        An order from the initial snapshot is ``updated`` as long as it differs from that snapshot,
        regardless of how many changes were applied.
        """
        valid_changes = changes.filter(col("order_id").isNotNull())
        latest = latest_per_key(valid_changes, "order_id", "line_id", _VALUE_COLUMNS)
        joined = latest.alias("new").join(
            self._table.read().alias("old"), "order_id", "left"
        )
        new_values = [
            coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in _VALUE_COLUMNS
        ]
        old_values = struct(*(f"old.{name}" for name in _VALUE_COLUMNS))
        in_snapshot = col("outcome").isin("unchanged", "updated")
        original = when(in_snapshot, coalesce("original", old_values)).alias("original")
        when_reverted = when(struct(*new_values) == original, "unchanged")
        outcome = (
            when_reverted.when(in_snapshot, "updated")
            .otherwise("inserted")
            .alias("outcome")
        )
        new_or_changed = joined.filter(
            isnull("outcome") | (struct(*new_values) != old_values)
        )
        upserts = new_or_changed.select("order_id", *new_values, outcome, original)
        self._table.merge(upserts, f"changes after version {self._table.version}")

    def read(self) -> DataFrame:
        """Return the current orders."""
        return self._table.read().drop("original")
