"""Decode and encode JPEG and PNG as rows of pixel strips, within the task that scans each image.

Spark exposes the JVM's codecs only as a file source for whole images. ``PictureStrips.java`` wraps
them in two lazy ``mapPartitions`` functions. It is compiled once per application with Spark's
bundled Janino compiler, so no JDK is required.

An image is a sequence of consecutive rows in one task, with the final row flagged ``last``. Each
row has the full image's ``width`` and ``height`` and a ``strip`` of scanlines as RGB bytes. A failed
image ends with a row that has no strip and gives the reason in ``error``. ``rest`` holds the
caller's passthrough columns.
"""

from __future__ import annotations

import threading
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, when
from pyspark.sql.types import StructType

from reelcart.workspace import write_archive

# Maximum pixels per strip, unless a single scanline exceeds it.
STRIP_PIXELS = 1 << 20
STRIP_FIELDS = "width int, height int, strip binary, last boolean, error string"

_CLASS = "PictureStrips"
# JPEG and PNG magic numbers (first three bytes), in hex.
_SIGNATURES = ("FFD8FF", "89504E")

_lock = threading.Lock()
_converters: dict[str, Any] = {}


def jpeg_or_png_or_null(content: Column) -> Column:
    """Return ``content`` if it starts with a JPEG or PNG signature, otherwise null."""
    return when(F.hex(substring(content, 1, 3)).isin(*_SIGNATURES), content)


def decode_strips(
    rows: DataFrame, content: Column, rest: Column, *, upright: bool
) -> DataFrame:
    """Decode JPEG or PNG ``content`` into strips. The first and last strips carry ``rest``.

    Greyscale is expanded to three channels, alpha is dropped and other bit depths are rescaled.
    With ``upright``, JPEGs are rotated and flipped according to their EXIF orientation. Any other
    content is passed through unchanged as the ``strip`` of a single row with null dimensions.
    """
    decoder = _get_converter(rows.sparkSession).decoder(upright, STRIP_PIXELS)
    return _jvm_map_partitions(
        rows.select(rest.alias("rest"), content.alias("content")), decoder, STRIP_FIELDS
    )


def encode_strips(strips: DataFrame) -> DataFrame:
    """Encode each image's strips in its ``format``; return ``rest``, ``content`` and ``error``.

    ``rest`` is taken from the last strip. A row without a format passes its strip through as
    content. If encoding fails, the image gets an error and null content; others are unaffected.
    """
    return _jvm_map_partitions(
        strips,
        _get_converter(strips.sparkSession).encoder(),
        "content binary, error string",
    )


def format_from_extension(file_name: Column) -> Column:
    """Return ``jpeg`` or ``png`` based on the file extension, or null for any other extension."""
    jpeg = when(file_name.rlike(r"(?i)\.jpe?g\z"), "jpeg")
    return jpeg.when(file_name.rlike(r"(?i)\.png\z"), "png")


def _jvm_map_partitions(
    rows: DataFrame, partition_func: Any, output_ddl: str
) -> DataFrame:
    spark = rows.sparkSession
    schema = StructType(
        [rows.schema["rest"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    jvm_sql = spark._jvm.org.apache.spark.sql
    encoder = jvm_sql.Encoders.row(jvm_sql.types.DataType.fromJson(schema.json()))
    return DataFrame(rows._jdf.mapPartitions(partition_func, encoder), spark)


def _get_converter(spark: SparkSession) -> Any:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _converters:
            _converters[app_id] = _build_converter(spark)
        return _converters[app_id]


def _build_converter(spark: SparkSession) -> Any:
    """Compile the Java classes, ship them to the executors and instantiate the outer class."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath(f"{_CLASS}.java").read_text())
    bytecodes = compiler.getBytecodes()
    jar_entries = (
        (f"{name.replace('.', '/')}.class", bytes(bytecodes[name]))
        for name in bytecodes
    )
    spark._jsc.addJar(write_archive(spark, jar_entries, ".jar"))
    return compiler.getClassLoader().loadClass(f"{__package__}.{_CLASS}").newInstance()
