"""Process images in horizontal strips, so that task memory does not grow with image size.

Small images that fit in a single strip are batched instead: images of the same size go through the
segmentation model together.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from reelcart.frames import formats
from reelcart.frames.codecs import BuiltinCodec, Codec, CodecFactory, ppm_header
from reelcart.frames.models import MAX_BATCH_PIXELS, ModelFactory, Segmenter
from reelcart.operators.resources import map_with_resource

# Per-row overhead, in pixels, counted towards the batch size. It also limits the rows per batch.
_ROW_PIXELS = 256


class Strip(NamedTuple):
    """Consecutive pixel rows of an image, with their mask scores if a model is configured."""

    pixels: np.ndarray
    mask: np.ndarray | None = None


class StripImage(NamedTuple):
    """An image whose ``strips`` can be iterated once. ``converted`` marks a decoded JPEG or PNG."""

    width: int
    height: int
    converted: bool
    strips: Iterator[Strip]
    codec: Codec

    @property
    def size(self) -> dict[str, int]:
        """The ``width`` and ``height`` column values."""
        return {"width": self.width, "height": self.height}


class _CorruptImageError(Exception):
    """Raised when a file fails to decode after its first strips have been read."""


def map_images(
    frames: DataFrame,
    func: Callable[..., Iterator[dict[str, Any]]],
    *,
    keep: Sequence[str],
    outputs: str,
    inputs: Sequence[str] = (),
    codec: CodecFactory = BuiltinCodec,
    model: ModelFactory | None = None,
    upright: bool = True,
) -> DataFrame:
    """Return the ``keep`` columns, the ``outputs`` of ``func(image, *inputs)``, and ``error``.

    Images are read from ``payload``. A row with no image or a null input gets null outputs. If the
    codec, the model or ``func`` fails on an image, that image yields a row with ``error`` set and
    the others are unaffected.
    """
    strip_pixels = formats.STRIP_PIXELS

    def load_images(
        resources: tuple[Codec, Segmenter | None], rows: Iterator[dict]
    ) -> Iterator[dict]:
        decoder, segmenter = resources
        image_rows = (
            first_row["rest"]
            | {"picture": _open(first_row, strips, decoder, strip_pixels)}
            for first_row, strips in _files(rows)
        )
        return (
            _add_masks(segmenter, image_rows, strip_pixels) if segmenter else image_rows
        )

    def process_image(
        _: object, image: StripImage, *values: Any
    ) -> Iterator[dict[str, Any]]:
        try:
            yield from func(image, *values)
        except _CorruptImageError:
            yield {}

    return map_with_resource(
        split_into_strips(frames, codec, [*keep, *inputs], upright=upright),
        lambda: (codec(), model and Segmenter.of(model())),
        process_image,
        gather=load_images,
        inputs=["picture", *inputs],
        keep=frames.select(*keep).schema,
        outputs=outputs,
    )


def split_into_strips(
    frames: DataFrame, codec: CodecFactory, keep: Sequence[str], *, upright: bool = True
) -> DataFrame:
    """Split ``payload`` into one row per strip. Only the built-in codec decodes in the JVM."""
    passthrough = struct(*dict.fromkeys(keep))
    payload = col("payload")
    if codec is BuiltinCodec:
        return formats.decode_strips(frames, payload, passthrough, upright=upright)
    undecoded_df = frames.select(passthrough, lit(None).cast("int"), payload, lit(True))
    return undecoded_df.toDF("rest", "width", "strip", "last")


def reassemble_payloads(
    rows: Iterator[dict], held_pixels: float = math.inf
) -> Iterator[dict]:
    """Merge :func:`split_into_strips` rows into one ``payload`` per file, for full-image jobs.

    A file that decodes to more than ``held_pixels`` pixels is validated but not buffered. Its
    payload is null and ``unheld_size`` holds its height and width.
    """
    for first_row, strips in _files(rows):
        payload = oversized_shape = None
        with suppress(_CorruptImageError):
            if not first_row["width"]:
                payload = first_row["strip"]
            elif first_row["width"] * first_row["height"] <= held_pixels:
                payload = b"".join(
                    [ppm_header(first_row["width"], first_row["height"]), *strips]
                )
            else:
                deque(strips, maxlen=0)
                oversized_shape = [first_row["height"], first_row["width"]]
        yield first_row["rest"] | {"payload": payload, "unheld_size": oversized_shape}


def iter_pixel_chunks(image: StripImage, n_pixels: int) -> Iterator[bytes]:
    """Yield RGB bytes in chunks of ``n_pixels``, regardless of the decoder's strip boundaries."""
    buffer, chunk_size = bytearray(), 3 * n_pixels
    for strip in image.strips:
        buffer += strip.pixels.tobytes()
        while len(buffer) >= chunk_size:
            yield bytes(buffer[:chunk_size])
            del buffer[:chunk_size]
    if buffer:
        yield bytes(buffer)


def drain_strips(image: StripImage) -> None:
    """Consume and discard all strips to surface any deferred errors."""
    deque(image.strips, maxlen=0)


def _files(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each file's first row and an iterator over its strips.

    Only single-strip files remain readable after advancing to the next file.
    """

    def iter_strips(row: dict) -> Iterator[bytes]:
        while row["strip"] is not None:
            yield row["strip"]
            if row["last"]:
                return
            row = next(rows)
        raise _CorruptImageError

    for first_row in rows:
        yield first_row, (strips := iter_strips(first_row))
        if not first_row["last"]:
            with suppress(_CorruptImageError):
                deque(strips, maxlen=0)


def _open(
    first_row: dict, strips: Iterator[bytes], codec: Codec, strip_pixels: int
) -> StripImage | None:
    if width := first_row["width"]:
        arrays = (
            np.frombuffer(strip, np.uint8).reshape(-1, width, 3) for strip in strips
        )
        return StripImage(width, first_row["height"], True, map(Strip, arrays), codec)
    try:
        pixels = (
            None if first_row["strip"] is None else codec.decode(first_row["strip"])
        )
    except Exception as error:
        return StripImage(0, 0, False, _defer_error(error), codec)
    if pixels is None or not pixels.size:
        return None
    height, width = pixels.shape[:2]
    strip_height = max(strip_pixels // width, 1)
    decoded_strips = (
        Strip(pixels[top : top + strip_height])
        for top in range(0, height, strip_height)
    )
    return StripImage(width, height, False, decoded_strips, codec)


def _defer_error(error: Exception) -> Iterator[Strip]:
    """Raise ``error`` only when the strips are read, so that it is recorded as that row's error."""
    yield from ()
    raise error


def _add_masks(
    model: Segmenter, rows: Iterator[dict], strip_pixels: int
) -> Iterator[dict]:
    """Attach a segmentation mask to each strip, preserving row order."""
    batch, batch_pixels = [], 0
    for row in rows:
        image = row["picture"]
        n_pixels = image.width * image.height if image else 0
        if n_pixels > strip_pixels or batch_pixels + n_pixels > MAX_BATCH_PIXELS:
            yield from _segment_batched(model, batch)
            batch, batch_pixels = [], 0
        if n_pixels > strip_pixels:
            yield row | {
                "picture": image._replace(strips=_segment_strips(model, image.strips))
            }
        else:
            batch.append(row)
            batch_pixels += n_pixels + _ROW_PIXELS
    yield from _segment_batched(model, batch)


def _segment_batched(model: Segmenter, rows: list[dict]) -> list[dict]:
    """Segment same-sized images in one call, falling back to one call per image on failure."""
    rows_by_shape = defaultdict(list)
    for row in rows:
        if row["picture"] and row["picture"].width:
            (strip,) = row["picture"].strips
            rows_by_shape[strip.pixels.shape].append((row, strip))
    for group in rows_by_shape.values():
        masks = None
        if model.takes_stacks:
            with suppress(Exception):
                masks = model.masks(np.stack([strip.pixels for _, strip in group]))
        for index, (row, strip) in enumerate(group):
            fallback_strips = _segment_strips(model, iter([strip]))
            strips = (
                fallback_strips
                if masks is None
                else iter([strip._replace(mask=masks[index])])
            )
            row["picture"] = row["picture"]._replace(strips=strips)
    return rows


def _segment_strips(model: Segmenter, strips: Iterator[Strip]) -> Iterator[Strip]:
    """Segment each strip with ``model.reach`` rows of context above and below it."""
    if model.reach is None:
        full_image = np.concatenate([strip.pixels for strip in strips])
        yield Strip(full_image, model(full_image))
        return
    buffer, start = next(strips).pixels, 0
    for next_strip in strips:
        if (end := len(buffer) - model.reach) > start:
            yield Strip(buffer[start:end], model(buffer)[start:end])
            start = min(end, model.reach)
            buffer = buffer[end - start :]
        buffer = np.concatenate([buffer, next_strip.pixels])
    yield Strip(buffer[start:], model(buffer)[start:])
