"""Strict loading of comma-separated rating files: one malformed line rejects the whole file."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    greatest,
    isnull,
    lit,
    min_by,
    raise_error,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from reelcart import storage
from reelcart.functions.parsing import field, to_type
from reelcart.operators.joins import join_dimension
from reelcart.operators.rows import evaluate_once
from reelcart.sinks.results import write_table
from reelcart.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

_FILE_KEY = ["folder", "file_name"]
_VALUE_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


class RejectedFileError(ValueError):
    """Raised when a rating file contains a malformed line."""


class StrictLoadResult(NamedTuple):
    """The ratings from accepted files and the validation result for every file."""

    ratings: DataFrame
    verdicts: DataFrame

    def raise_if_rejected(self) -> None:
        """Raise an error naming a rejected file and its first malformed line, if there is one."""
        error = self.verdicts.agg(F.min("error")).first()[0]
        if error is not None:
            raise RejectedFileError(error)


def _parse_lines(lines: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["ratings"])
    values = {
        column.name: to_type(field(col("fields"), index), column.dataType)
        for index, column in enumerate(schema)
    }
    fields = split(replace("line", lit("\t"), lit(" ")), ",")
    parsed = evaluate_once(evaluate_once(lines, fields=fields), **values)
    return parsed.withColumn(
        "is_bad", greatest(*(isnull(name) for name in _VALUE_COLUMNS))
    )


def _rejection_message(line: Column) -> Column:
    return format_string("%s is rejected for the line '%s'", "file_name", line)


def ingest_ratings_or_fail(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating,time`` lines, failing with an error that names any other line.

    Headers and blank lines are bad lines too. The error is raised when the rows are computed.
    """
    assert_valid = when(
        col("is_bad"), raise_error(_rejection_message(col("line")))
    ).otherwise(True)
    return _parse_lines(lines).filter(assert_valid).select(*_VALUE_COLUMNS)


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one validation result per file.

    A file is ``accepted`` if every line is valid; otherwise ``error`` quotes its first malformed
    line.
    """
    bad_line_id = when(col("is_bad"), col("line_id"))
    per_file = (
        _parse_lines(lines)
        .groupBy(*_FILE_KEY)
        .agg(
            count("*").alias("n_lines"),
            F.sum("rating").alias("rating_sum"),
            F.min(bad_line_id).alias("first_bad_line_id"),
            min_by("line", bad_line_id).alias("first_bad_line"),
        )
    )
    is_accepted = col("first_bad_line_id").isNull()
    return per_file.select(
        *_FILE_KEY,
        is_accepted.alias("accepted"),
        when(is_accepted, col("n_lines")).otherwise(0).alias("n_loaded"),
        when(is_accepted, col("rating_sum")).alias("rating_sum"),
        "first_bad_line_id",
        when(~is_accepted, _rejection_message(col("first_bad_line"))).alias("error"),
    )


def load_accepted_files(lines: DataFrame, output_dir: str) -> StrictLoadResult:
    """Write validation results to ``rating_files`` and parsed rows to ``accepted_ratings``.

    A rejected file contributes no rows and does not block the other files from loading.
    """
    validation_results = write_table(validate_files(lines), output_dir, "rating_files")
    n_rejected, sample_error = validation_results.agg(
        count("error"), F.min("error")
    ).first()
    if n_rejected:
        results_path = storage.join_path(output_dir, "rating_files")
        logger.warning(
            "rejected files: %d, all named in %s. %s",
            n_rejected,
            results_path,
            sample_error,
        )
    accepted_lines = join_dimension(
        lines,
        validation_results.filter("accepted").select(*_FILE_KEY),
        _FILE_KEY,
        "semi",
    )
    ratings = write_table(
        ingest_ratings_or_fail(accepted_lines), output_dir, "accepted_ratings"
    )
    return StrictLoadResult(ratings, validation_results)
