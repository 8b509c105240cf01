"""Format conversation turns as training examples with a loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator, Sequence
from itertools import groupby
from math import isqrt
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from reelcart.llm.batches import clean_text, configure_executors
from reelcart.llm.chat_templates import (
    Rendering,
    Span,
    Template,
    Turn,
    merge_renderings,
    parse_tagged,
    render,
    tagged,
    unescape,
)
from reelcart.operators.joins import join_dimension
from reelcart.operators.ordered import with_row_number
from reelcart.operators.resources import map_rows
from reelcart.operators.rows import get_shuffle_partitions
from reelcart.workspace import materialize

_RENDERED_SCHEMA = """share int, formatted string,
    spans array<struct<
        role: string, loss: boolean, start: int, end: int, text_start: int, text_end: int>>,
    rewritten_at int"""
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, rewrites_history boolean"""


def format_conversations(
    turns: DataFrame,
    template: Template = tagged,
    *,
    loss_roles: Collection[str] = ("assistant",),
    by: Sequence[str] = ("conv_id",),
    turns_per_task: int = 512,
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) into one example per conversation.

    Each example has the ``by`` columns, the ``formatted`` text, ``spans`` (one per turn) and
    ``rewritten_at``; see ``chat_templates``. The loss mask covers the text of spans with ``loss``.

    Rendering every prefix takes quadratic time, so conversations with more than ``turns_per_task``
    turns are sharded across tasks by turn range. This does not affect the result. Each example is
    a single row, so split conversations too large for one row with :func:`split_conversations`.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ID form a single
    conversation. Other columns are ignored.
    """
    spark = turns.sparkSession
    configure_executors(spark)
    keyed_df = turns.select(struct(*by).alias("conv"), *_turn_columns())
    schema = StructType(
        [keyed_df.schema["conv"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )

    def render_partition(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
        shards = groupby(sorted_rows, itemgetter("conv", "share", "n_shares"))
        for (conv, shard, n_shards), group in shards:
            conv_turns = [Turn(row["role"], row["text"]) for row in group]
            # Later prefixes are longer, so later shards get fewer of them to balance the load.
            bounds = (
                isqrt(len(conv_turns) ** 2 * i // n_shards) for i in (shard, shard + 1)
            )
            formatted, *metadata = render(
                template, conv_turns, loss_roles, range(*bounds)
            )
            yield conv, shard, None if shard else formatted, *metadata

    def render_shards(shards_df: DataFrame) -> DataFrame:
        partitioned_df = shards_df.repartition(
            get_shuffle_partitions(spark), "conv", "share"
        )
        sorted_df = partitioned_df.sortWithinPartitions("conv", "share", *_turn_order())
        return map_rows(sorted_df, render_partition, schema)

    n_shards = least(
        ceil(count("*") / turns_per_task), lit(get_shuffle_partitions(spark))
    )
    shard_counts = keyed_df.groupBy("conv").agg(n_shards.cast("int").alias("n_shares"))
    long_convs = materialize(shard_counts.filter("n_shares > 1"))
    short_conv_turns = join_dimension(keyed_df, long_convs, "conv", "anti")
    short_examples = render_shards(
        short_conv_turns.withColumns({"share": lit(0), "n_shares": lit(1)})
    )
    shard = explode(sequence(lit(0), col("n_shares") - 1))
    partials = render_shards(
        join_dimension(keyed_df, long_convs, "conv").withColumn("share", shard)
    ).repartition("conv")
    long_examples = map_rows(
        partials.sortWithinPartitions("conv", "share"),
        _merge_partial_renderings,
        schema,
    )
    return short_examples.union(long_examples).select("conv.*", *Rendering._fields)


def split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column that splits conversations into parts of at most ``max_turns`` turns.

    Format the result with ``by=["conv_id", "part"]``. Later parts do not include the preceding
    turns as context.
    """
    cleaned_df = turns.select("conv_id", *_turn_columns())
    numbered_df = with_row_number(cleaned_df, "part", _turn_order(), ["conv_id"])
    return numbered_df.withColumn("part", floor(col("part") / max_turns))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Parse examples rendered with the default template and checksum each without a shuffle.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns``
    turns. ``loss_sha256`` hashes the ``loss_chars`` unescaped code points under the loss mask.
    Matching digests computed from the source rows verify that formatting was lossless.
    """
    configure_executors(examples.sparkSession)
    return map_rows(examples, lambda rows: map(_digest_example, rows), _DIGEST_SCHEMA)


def _turn_columns() -> list:
    return ["turn", *(clean_text(name).alias(name) for name in ("role", "text"))]


def _turn_order() -> list:
    return [asc_nulls_last("turn"), "role", "text"]


def _merge_partial_renderings(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv, shards in groupby(rows, itemgetter("conv")):
        partials = [
            Rendering(
                row["formatted"],
                [Span(**span) for span in row["spans"]],
                row["rewritten_at"],
            )
            for row in shards
        ]
        yield conv, 0, *merge_renderings(partials)


def _digest_example(example: dict) -> tuple:
    formatted = example["formatted"]
    turns = parse_tagged(formatted)
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_spans = filter(itemgetter("loss"), example["spans"])
    loss_text = "".join(
        unescape(formatted[span["text_start"] : span["text_end"]])
        for span in loss_spans
    )
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    stats = len(turns), turns_hash, len(loss_text), loss_hash, len(formatted)
    return example["conv_id"], *stats, example["rewritten_at"] is not None
