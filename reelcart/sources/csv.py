"""Read CSV input with a header as strings, then cast it to a declared or inferred schema.

Each record is one line. Fields may be double-quoted, with embedded quotes doubled. Empty and
missing fields are null, extra fields are dropped and whitespace is not trimmed.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    countDistinct,
    count_if,
    from_csv,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelcart import storage
from reelcart.functions.parsing import BYTE_ORDER_MARK, to_type
from reelcart.operators.rows import evaluate_once, union_all
from reelcart.sources.tables import has_table, read_table
from reelcart.sources.text import Paths, to_path_list, line_id_column
from reelcart.workspace import materialize

SEPARATOR = ";"

# Candidate types for schema inference, from most to least specific.
INFERRED_TYPES = {
    "integer": LongType(),
    "number": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}

PROFILE_SCHEMA = (
    "column_name string, column_no int, inferred_type string, "
    "n_rows bigint, n_null bigint, n_distinct bigint"
)


@dataclass(frozen=True)
class RawCsv:
    """The header of a CSV input, and its records as ``line_id`` and an array of ``cells``."""

    header: Sequence[str]
    records: DataFrame

    def columns(
        self, schema: StructType, positions: Sequence[int] = ()
    ) -> list[Column]:
        """Return expressions that cast record fields to ``schema``; invalid values become null.

        ``positions`` selects the source fields and defaults to the record's leading fields.
        """
        return [
            to_type(get("cells", position), field.dataType).alias(field.name)
            for position, field in zip(positions or range(len(schema)), schema)
        ]

    def table(self, schema: StructType) -> DataFrame:
        """Return the records as a DataFrame with the given ``schema``."""
        return self.records.select(*self.columns(schema))


def _csv_options(sep: str) -> dict[str, str]:
    return {"sep": sep, "quote": '"', "escape": '"'}


def _positional_column_names(count: int) -> list[str]:
    """Generate positional column names, since header names may be duplicated or contain dots."""
    return [f"c{position}" for position in range(count)]


def read_csv(
    spark: SparkSession, paths: Paths, sep: str = SEPARATOR, schema: str | None = None
) -> DataFrame:
    """Read CSV files into one DataFrame, using the DDL ``schema`` or inferring it from all rows."""
    raw_csv = parse_csv_files(spark, paths, sep)
    if schema is not None:
        return raw_csv.table(StructType.fromDDL(schema))
    return raw_csv.table(infer_schemas({"input": raw_csv})["input"])


def parse_csv_files(spark: SparkSession, paths: Paths, sep: str = SEPARATOR) -> RawCsv:
    """Read CSV files that share the same header."""
    raw_df = spark.read.options(header=True, **_csv_options(sep)).csv(
        to_path_list(paths)
    )
    line_id = line_id_column("_metadata.file_path", "_metadata.file_block_start")
    cells = array(*(col(f"`{name.replace('`', '``')}`") for name in raw_df.columns))
    return RawCsv(
        raw_df.columns,
        raw_df.select(line_id, cells.cast("array<string>").alias("cells")),
    )


def parse_csv_lines(
    lines_df: DataFrame, folders: Sequence[str], sep: str = SEPARATOR
) -> dict[str, RawCsv]:
    """Parse each of ``folders`` in a landing table as CSV. Each file's first line is its header."""
    file_header_ids_df = materialize(
        lines_df.filter(col("folder").isin(*folders))
        .groupBy("folder", "file_name")
        .agg(F.min("line_id").alias("line_id"))
    )
    folder_header_ids = [
        row[1]
        for row in file_header_ids_df.groupBy("folder").agg(F.min("line_id")).collect()
    ]
    headers_df = lines_df.filter(col("line_id").isin(folder_header_ids)).select(
        "folder", "line"
    )
    header_by_folder = dict(headers_df.collect())
    records_df = lines_df.filter(col("line") != "").join(
        file_header_ids_df, "line_id", "anti"
    )

    def parse_folder(folder: str) -> RawCsv:
        header_line = header_by_folder.get(folder, "").removeprefix(BYTE_ORDER_MARK)
        header = next(csv.reader([header_line], delimiter=sep))
        column_names = _positional_column_names(max(len(header), 1))
        schema_ddl = ", ".join(f"{name} string" for name in column_names)
        parsed_df = evaluate_once(
            records_df.filter(col("folder") == folder),
            record=from_csv("line", schema_ddl, _csv_options(sep)),
        )
        cells = array(*(f"record.{name}" for name in column_names))
        return RawCsv(header, parsed_df.select("line_id", cells.alias("cells")))

    return {folder: parse_folder(folder) for folder in folders}


def read_landing_csv(
    spark: SparkSession, data_dir: str, folders: Sequence[str]
) -> dict[str, RawCsv]:
    """Read CSV folders from the ``text_lines`` table if it exists, otherwise from their files."""
    if has_table(spark, data_dir, "text_lines"):
        return parse_csv_lines(read_table(spark, data_dir, "text_lines"), folders)
    return {
        folder: parse_csv_files(spark, storage.join_path(data_dir, folder))
        for folder in folders
    }


def infer_schemas(inputs: Mapping[str, RawCsv]) -> dict[str, StructType]:
    """Infer the most specific type that fits all values of each column, in a single pass."""
    cells_df = union_all(
        raw_csv.records.select(
            lit(name).alias("input"), posexplode("cells").alias("pos", "cell")
        )
        for name, raw_csv in inputs.items()
    )
    cell_type = coalesce(
        *(
            when(to_type(col("cell"), data_type).isNotNull(), name)
            for name, data_type in INFERRED_TYPES.items()
        )
    )
    # Safe to collect: at most one row per column and type.
    observed_types = (
        cells_df.filter(col("cell").isNotNull())
        .select("input", "pos", cell_type)
        .distinct()
        .collect()
    )

    def resolve_type(name: str, position: int) -> DataType:
        type_names = {row[2] for row in observed_types if row[:2] == (name, position)}
        if type_names == {"integer", "number"}:
            return INFERRED_TYPES["number"]
        return INFERRED_TYPES[type_names.pop() if len(type_names) == 1 else "string"]

    return {
        name: StructType(
            [
                StructField(column, resolve_type(name, pos))
                for pos, column in enumerate(raw_csv.header)
            ]
        )
        for name, raw_csv in inputs.items()
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the inferred type and the row, null and distinct counts for each column."""
    type_names = {type(data_type): name for name, data_type in INFERRED_TYPES.items()}
    type_names[DecimalType] = type_names[DoubleType]
    column_names = _positional_column_names(len(df.columns))

    def build_profile(position: int, field: StructField) -> Column:
        column = col(column_names[position])
        metadata = map(
            lit, (field.name, position + 1, type_names[type(field.dataType)])
        )
        counts = F.count("*"), count_if(column.isNull()), countDistinct(column)
        return struct(*metadata, *counts).cast(f"struct<{PROFILE_SCHEMA}>")

    profiles = array(
        *(build_profile(position, field) for position, field in enumerate(df.schema))
    )
    return (
        df.toDF(*column_names)
        .agg(profiles.alias("profiles"))
        .select(inline("profiles"))
    )
