"""Predefined jobs that run each corpus operator on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    when,
)

from reelcart import storage
from reelcart.llm import (
    chat,
    collocations,
    decontamination,
    embedding_dedup,
    hard_negatives,
    html_extraction,
    language,
    line_dedup,
    lm_scoring,
    quality,
    sharding,
    simhash,
    tokenization,
)
from reelcart.llm.html_examples import generate_example_pages
from reelcart.llm.piece_model import PieceModel
from reelcart.llm.tables import read_table

# Ordinal grades derived from the two flags in the labels table. Toxic is lowest because that
# grade's score range is unbounded below; a middle grade would cap the weights of toxic terms.
TOXIC, JUNK, CLEAN = range(3)
DEFAULT_TOKENIZER = "piece_bpe_32k.model"


def load_tokenizer(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from ``path``, or the default model from ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a model, or set TOKENIZER_DIR to where {DEFAULT_TOKENIZER} is"
            )
        path = storage.join_path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return tokenization.load_model(spark, path)


def grade_from_labels(labels_df: DataFrame) -> DataFrame:
    """Map each document's flags to a toxic, junk or clean grade, or null if inconclusive."""
    is_high_quality = col("quality") > 0
    is_toxic = col("toxic") > 0
    grade = (
        when(is_toxic, TOXIC)
        .when(~is_high_quality, JUNK)
        .when(is_high_quality & ~is_toxic, CLEAN)
    )
    return labels_df.select("doc_id", grade.alias("grade"))


def tokenize_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and verify the decoding round trip."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenization.encode(docs_df, load_tokenizer(spark, model), verify=True).drop(
        "text"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination, listing the matched items and positions."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = decontamination.mark_leaks(docs_df, benchmark_df)
    return flagged_df.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a decision tree trained on the built-in example pages."""
    tree = html_extraction.train_block_tree(generate_example_pages(spark))
    pages_df = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), tree
    )
    return pages_df.select("page_id", "url", "text", "n_chars")


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard with ``n_shards + 1``.

    ``size`` is the text's length in bytes plus one separator. ``law`` records that the shard
    assignment depends only on the key.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.choose_shard(
        "doc_id", sharding.build_uniform_layout(n_shards + 1)
    )
    sharded_df = sharding.assign_shards(
        docs_df, sharding.build_uniform_layout(n_shards)
    )
    return sharded_df.withColumn("grown_shard", shard_after_resize)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id among its near-duplicates."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines and frequent single lines, keeping first occurrences."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs_df)


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors at cosine similarity 0.98, keeping the lowest id per group."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings_df, within="label")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with its turn spans and loss mask."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and keep documents predicted to be clean."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality_model(
        docs_df, grade_from_labels(read_table(spark, data_dir, "labels"))
    )
    return quality.grade_quality(docs_df, model, CLEAN).drop("text")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One in five is held out from training for evaluation."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    model = language.train_language_model(docs_df.filter(~col("held_out")))
    return language.identify_language(
        docs_df.select("doc_id", "held_out", "text"), model
    ).drop("text")


def find_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, top: int = 2000
) -> DataFrame:
    """Rank each language's frequent phrases of two to five words by association strength."""
    docs_df = read_table(spark, data_dir, "documents")
    return collocations.mine_collocations(docs_df, min_count=min_count, top=top)


def score_documents(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with an n-gram model. One in seven is held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(7) == 2
    model = lm_scoring.train_ngram_model(docs_df.filter(~is_held_out), order=order)
    return lm_scoring.score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = 50
) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is a multiple of ``anchor_step``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings_df, col("vec_id") % anchor_step == 0
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
