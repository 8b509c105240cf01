"""Streaming jobs that maintain tables from the shop's orders and order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, year

from reelcart.operators.joins import join_dimension, filter_to_key_range
from reelcart.operators.rows import (
    COPY_COUNT_COLUMN,
    merge_copies,
    restore_duplicates,
    union_all,
)
from reelcart.shop.measures import weighted_revenue, delay_days, sum_money
from reelcart.shop.sales import (
    AMOUNT_COLUMNS,
    build_weighted_item_facts,
    filter_dated_orders,
)
from reelcart.sinks.batch_table import BatchTable
from reelcart.sinks.merge_table import VERSION, MergeTable, keep_all
from reelcart.streaming.runner import (
    Destination,
    StreamJob,
    merge_into_table,
    run_stream,
)
from reelcart.workspace import materialize


def category_revenue(
    items: DataFrame, orders: DataFrame, products: DataFrame, to: Destination
) -> StreamJob:
    """Maintain revenue and item count per purchase year and category from a stream of items."""

    def compute_item_revenue(batch: DataFrame) -> DataFrame:
        candidate_orders = filter_to_key_range(
            filter_dated_orders(orders), batch, "order_id"
        )
        return build_weighted_item_facts(
            batch, candidate_orders, products, AMOUNT_COLUMNS
        ).select(
            year("purchased_at").alias("year"),
            "category",
            weighted_revenue().alias("revenue"),
            col(COPY_COUNT_COLUMN).alias("n_items"),
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("year", "category").agg(
            sum_money("revenue").alias("revenue"), F.sum("n_items").alias("n_items")
        )

    item_amounts = items.select("order_id", "product_id", *AMOUNT_COLUMNS)
    return merge_into_table(
        item_amounts, to, "category_revenue", compute_item_revenue, merge_totals
    )


def late_shipments(orders: DataFrame, items: DataFrame, to: Destination) -> StreamJob:
    """Append an alert for each item shipped late, whether the item or its order arrives first.

    A stream-stream join would keep every item in state indefinitely and send all items of a hot
    order to one task. Instead, this job stores each order's carrier handover time and buffers
    only the items whose order has not arrived. Each batch adds counts for its unmatched items and
    subtracts counts for the buffered items that its orders match, so write volume is proportional
    to batch size. Each order must arrive exactly once.
    """
    handovers = orders.select("order_id", "carrier_at")
    deadlines = items.filter(col("ship_limit_at").isNotNull()).select(
        "order_id", "product_id", "seller_id", "ship_limit_at"
    )
    known_orders = MergeTable.like(handovers, to.path("known_orders"), keep_all)
    pending_items = MergeTable.like(deadlines, to.path("early_items"), still_waiting)
    alert_cols = [
        "order_id",
        "product_id",
        "seller_id",
        delay_days().alias("delay_days"),
    ]
    events = union_all([handovers, deadlines])
    alerts = BatchTable.like(events.select(*alert_cols), to.path("late_shipments"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        change_id = f"batch {batch_id}"
        # Pending items are committed last. After that, the batch's alerts cannot be recomputed.
        if pending_items.has_change(change_id):
            return
        new_events = materialize(merge_copies(batch))
        new_orders = new_events.filter(isnull("ship_limit_at")).select(
            *handovers.columns
        )
        new_items = new_events.filter(isnotnull("ship_limit_at")).drop("carrier_at")
        known_orders.merge(new_orders, change_id)
        candidate_orders = filter_to_key_range(
            known_orders.read(), new_items, "order_id"
        )
        candidate_items = filter_to_key_range(
            pending_items.read(), new_orders, "order_id"
        )
        matched_pending = join_dimension(candidate_items, new_orders, "order_id")
        matched_items = union_all(
            [join_dimension(new_items, candidate_orders, "order_id"), matched_pending]
        )
        alerts.write(
            restore_duplicates(
                matched_items.filter(delay_days() > 0).select(
                    *alert_cols, COPY_COUNT_COLUMN
                )
            ),
            batch_id,
        )
        retractions = matched_pending.drop("carrier_at").withColumn(
            COPY_COUNT_COLUMN, -col(COPY_COUNT_COLUMN)
        )
        unmatched_items = join_dimension(
            new_items, candidate_orders, "order_id", "anti"
        )
        pending_items.merge(union_all([unmatched_items, retractions]), change_id)

    query = run_stream(events, process_batch, to, "late_shipments")
    return StreamJob(query, lambda: alerts.read().drop("batch_id"))


def still_waiting(changes: DataFrame) -> DataFrame:
    """Sum the count deltas of each pending item and drop items whose net count is zero."""
    return merge_copies(changes.drop(VERSION)).filter(col(COPY_COUNT_COLUMN) != 0)
