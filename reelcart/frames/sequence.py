"""Audit each camera connection for missing, resent and out-of-order frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    when,
)

from reelcart.frames.messages import parse_frames
from reelcart.operators.ordered import preceding_max
from reelcart.workspace import materialize


def audit_frame_sequence(messages: DataFrame) -> DataFrame:
    """Count the messages and the distinct, resent, missing and out-of-order frames per connection.

    Frame IDs start at 0. A frame is out of order if one with a higher ID arrived before it.
    """
    frame_id = col("frame_id")
    frame_ids_df = materialize(
        parse_frames(messages).select(
            "connection_id",
            "message_id",
            when(frame_id >= 0, frame_id).alias("frame_id"),
        )
    )
    running_max_df = preceding_max(
        frame_ids_df, "frame_id", "highest", ["message_id"], ["connection_id"]
    )
    n_frames = countDistinct(frame_id)
    return running_max_df.groupBy("connection_id").agg(
        count("*").alias("n_messages"),
        n_frames.alias("n_frames"),
        (count(frame_id) - n_frames).alias("n_resent"),
        coalesce(F.max(frame_id) - n_frames + 1, lit(0)).alias("n_missing"),
        count_if(frame_id < col("highest")).alias("n_out_of_order"),
    )
