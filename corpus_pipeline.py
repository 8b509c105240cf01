"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``: the output of the previous stage and the data
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output,
and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from reelcart.llm import (
    decontamination,
    jobs,
    line_dedup,
    quality,
    simhash,
    tokenization,
)
from reelcart.llm.tables import read_table
from reelcart.workspace import materialize


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are likely low-quality or toxic, and null or blank texts.

    Duplicates are kept or dropped together. If these documents have no labels to train on, only
    null and blank texts are dropped.
    """
    ratings = jobs.grade_from_labels(read_table(spark, sf_dir, "labels"))
    model = quality.train_quality_model(docs, ratings)
    scored_df = quality.grade_quality(_pack_row(docs), model, jobs.CLEAN)
    return scored_df.filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated line sequences and frequent lines, dropping documents left blank.

    ``n_chars`` is recomputed from the new text. Null and empty texts pass through, and duplicate
    rows are not removed.
    """
    cleaned_df = line_dedup.remove_repeated_lines(_pack_row(docs))
    n_chars = length("text").cast("bigint")
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    filtered_df = cleaned_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trip``. A null text has no tokens."""
    token_cols = "token_ids", "n_tokens", "round_trip"
    model = jobs.load_tokenizer(spark)
    encoded_df = tokenization.encode(
        _pack_row(docs.drop(*token_cols)), model, verify=True
    )
    return encoded_df.select("row.*", *token_cols)


STAGES = [
    ("quality classifier", keep_clean_documents),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def _pack_row(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid collisions with columns an operator adds."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
