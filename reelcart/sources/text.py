"""Read text as a DataFrame of lines: ``line_id``, ``folder``, ``file_name`` and ``line``.

``line_id`` is only a sort key for read order. In the ``text_lines`` landing table it is an
integer. For files it is a struct, because sequential line numbers would require a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
)

from reelcart import storage
from reelcart.functions.encoding import unescape_uri
from reelcart.functions.parsing import BYTE_ORDER_MARK, strip_blanks
from reelcart.sources.tables import has_table, read_table

Paths = str | Sequence[str]


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    return (
        [str(path) for path in paths]
        if isinstance(paths, (list, tuple))
        else [str(paths)]
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one or more files or directory trees as a DataFrame of lines, keeping duplicates.

    Files are ordered by path. Lines end in LF or CRLF, or at the end of the file. A
    byte-order mark at the start of a file is dropped.
    """
    raw_df = spark.read.text(to_path_list(paths), recursiveFileLookup=True)
    return assign_line_ids(with_file_metadata(raw_df))


def with_file_metadata(raw_df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each line of a batch or streaming text scan."""
    return raw_df.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").alias("line")
    )


def line_id_column(file_path_col: str, block_start_col: str) -> Column:
    """Build a ``line_id`` from the file path and block offset metadata columns of a file scan."""
    position = monotonically_increasing_id().alias("position")
    return struct(file_path_col, block_start_col, position).alias("line_id")


def assign_line_ids(df: DataFrame) -> DataFrame:
    """Convert :func:`with_file_metadata` rows to a lines table. Rows must still be in scan order."""
    decoded_path = unescape_uri(col("file_path"))
    return df.select(
        line_id_column("file_path", "file_block_start"),
        regexp_extract(decoded_path, "(.*)/", 1).alias("folder"),
        substring_index(decoded_path, "/", -1).alias("file_name"),
        "line",
    )


def read_landing_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the raw lines of one landing zone folder, or of all folders by default.

    Reads the ``text_lines`` table if it exists in ``data_dir``, otherwise the text files
    under ``<data_dir>/<folder>``.
    """
    if has_table(spark, data_dir, "text_lines"):
        lines_df = read_table(spark, data_dir, "text_lines")
        return lines_df if folder is None else lines_df.filter(col("folder") == folder)
    return read_lines(
        spark, data_dir if folder is None else storage.join_path(data_dir, folder)
    )


def profile_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines, blank lines and characters, ignoring byte-order marks."""
    cleaned_line = replace("line", lit(BYTE_ORDER_MARK), lit(""))
    return lines_df.groupBy("folder", "file_name").agg(
        count("*").alias("n_lines"),
        count_if(strip_blanks(cleaned_line) == "").alias("n_blank"),
        F.sum(length(cleaned_line)).alias("n_chars"),
        F.max(length(cleaned_line)).alias("max_chars"),
    )
