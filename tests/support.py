"""Shared test helpers for building small tables, querying DuckDB and comparing results."""

from __future__ import annotations

import base64
import json
import math
import struct
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reelcart.sources.tables import SCHEMAS

# Mimic large-scale query plans (shuffle joins, many partitions) in a time zone far from UTC.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def make_arrow_table(rows: Sequence[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame from tuples, filling missing trailing values with null."""
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, SCHEMAS[name])


def text_lines(
    spark: SparkSession, files: Mapping[str, list[str]] | list[str]
) -> DataFrame:
    """Build a ``text_lines`` table, numbered from 1, from one file's lines or lines by file name."""
    lines_by_file = files if isinstance(files, Mapping) else {"a.txt": files}
    lines = [
        (name, line) for name, content in lines_by_file.items() for line in content
    ]
    return table(
        spark, "text_lines", [(n, "in", *line) for n, line in enumerate(lines, 1)]
    )


def append_table_file(
    data_dir: Path, name: str, rows: Sequence[tuple] | pa.Table
) -> None:
    """Append a Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, SCHEMAS[name])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sorted_rows(result: DataFrame | Sequence[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(
        rows_of(result) if isinstance(result, DataFrame) else result, key=sort_key
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, tolerating floating-point error from summation order."""
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else a == b
            )
            assert is_equal, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str | Path, sql: str, *, ordered: bool = False
) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    column_info = connection.execute("DESCRIBE expected").fetchall()
    dtypes = [(name, dtype.lower()) for name, dtype, *_ in column_info]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes
    ]
    actual, expected = rows_of(df), connection.execute("FROM expected").fetchall()
    if not ordered:
        actual = sorted_rows(actual)
        expected = sorted_rows(expected)
    assert_same_rows(actual, expected)


def read_report_lines(report_dir: Path) -> list[str]:
    """Read a report's lines as a user would, concatenating its part files in name order."""
    parts = sorted(report_dir.glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).split("\n")[:-1]


def figures(output_dir: Path, name: str) -> dict:
    return json.loads((output_dir / f"{name}.json").read_text())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ppm(pixels: Sequence | np.ndarray) -> bytes:
    array = np.asarray(pixels, np.uint8)
    return f"P6\n{array.shape[1]} {array.shape[0]}\n255\n".encode() + array.tobytes()


def png(pixels: Sequence | np.ndarray, bits: int = 8) -> bytes:
    """Encode pixels as a PNG: grayscale for a grid of scalars, RGB for a grid of triples."""
    array = np.asarray(pixels, f">u{bits // 8}")
    height, width, *channels = array.shape
    chunks = [
        b"IHDR"
        + struct.pack(">2I5B", width, height, bits, 2 if channels else 0, 0, 0, 0),
        b"IDAT" + zlib.compress(b"".join(b"\0" + row.tobytes() for row in array)),
        b"IEND",
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def make_camera_message(
    payload: bytes, frame_id: int = 0, filename: str = "a.ppm", **fields: object
) -> str:
    """Build a JSON camera message for ``payload``. ``fields`` extend or override the defaults."""
    data = base64.b64encode(payload).decode()
    defaults = {
        "timestamp": 100.5,
        "frame_id": frame_id,
        "filename": filename,
        "data": data,
    }
    return json.dumps({**defaults, **fields})
