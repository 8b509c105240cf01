"""Segmentation models: functions that map RGB pixels to a ``height x width`` mask of scores.

Jobs take a zero-argument factory and call it once per task. The model itself is therefore never
pickled, and a model that fails to load fails the job instead of marking every frame as invalid.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reelcart import storage

Model = Callable[[np.ndarray], np.ndarray]
ModelFactory = Callable[[], Model]

# A pixel is foreground if its mask score exceeds this threshold.
FOREGROUND_THRESHOLD = 0.1

# Maximum total number of pixels in one inference batch.
MAX_BATCH_PIXELS = 1 << 20

# Per-pixel features of the trained model, each quantized to FEATURE_LEVELS levels.
PIXEL_FEATURES = ("red", "green", "blue", "support")
FEATURE_LEVELS = 16
# Feature extraction needs 20x the memory of its input, so it runs on strips of this many pixels.
_FEATURE_STRIP_PIXELS = 1 << 16


@dataclass(frozen=True)
class Segmenter:
    """A segmentation model and its batching and strip-processing capabilities.

    If ``takes_stacks`` is true, the model takes a batch of ``n`` same-sized images and returns
    ``n`` masks. ``reach`` is the vertical radius of its receptive field: if a pixel's score depends
    only on rows within that distance, large images are segmented in strips. If ``reach`` is None,
    the model always receives the full image.
    """

    function: Model
    takes_stacks: bool = False
    reach: int | None = None

    @classmethod
    def of(cls, model: Model) -> Segmenter:
        """Wrap a model if needed. A plain function is assumed to support no batches or strips."""
        return model if isinstance(model, cls) else cls(model)

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        return (
            self.masks(pixels[np.newaxis])[0]
            if self.takes_stacks
            else self.masks(pixels)
        )

    def masks(self, pixels: np.ndarray) -> np.ndarray:
        """Run the model and validate that it returns one score per pixel."""
        masks = np.asarray(self.function(pixels))
        size = pixels.shape[:-1]
        if masks.shape not in (size, (*size, 1)):
            raise ValueError(
                f"the model gave a mask of {masks.shape} for pixels of {size}"
            )
        return masks.reshape(size)


def brightness_model() -> Model:
    """Return the placeholder model, which classifies bright pixels as foreground."""

    def segment(batch: np.ndarray) -> np.ndarray:
        red, green, blue = np.moveaxis(batch, -1, 0)
        return (red.astype(np.uint16) + green + blue) / 768 - 0.5

    return Segmenter(segment, takes_stacks=True, reach=0)


def iter_feature_strips(
    pixels: np.ndarray, strip_pixels: int = _FEATURE_STRIP_PIXELS
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices and their ``4 x rows x width`` :data:`PIXEL_FEATURES`, bottom to top.

    Colours are normalized by the image's maximum value to compensate for dim lighting.
    ``support`` is the minimum warmth (red minus blue, rescaled) between a pixel and the bottom
    edge. It separates a person, whose warm colours extend to that edge, from a poster on the wall.
    """
    height, width, _ = pixels.shape
    max_value = np.float32(max(pixels.max(), 1))
    support_below = np.float32(1)
    strip_height = max(strip_pixels // width, 1)
    for top in reversed(range(0, height, strip_height)):
        rows = slice(top, top + strip_height)
        red, green, blue = np.moveaxis(pixels[rows], 2, 0) / max_value
        warmth = np.minimum((red - blue + 1) / 2, support_below)
        support = np.minimum.accumulate(warmth[::-1], axis=0)[::-1]
        features = np.stack([red, green, blue, support]) * FEATURE_LEVELS
        support_below = support[0]
        yield rows, np.minimum(features, FEATURE_LEVELS - 1).astype(np.uint8)


def model_factory_from_path(
    spark: SparkSession, path: str, reach: int | None = None
) -> ModelFactory:
    """Return a factory for a model file on shared storage, selecting the loader by extension.

    ``.json`` is a model trained by this library, ``.onnx`` requires ONNX Runtime on the executors
    and ``.tflite`` requires MediaPipe. For ``reach``, see :class:`Segmenter`.
    """
    extension = posixpath.splitext(path)[1]
    if extension not in _LOADERS:
        raise ValueError(f"a model file ends in one of {', '.join(_LOADERS)}: {path}")
    if not storage.is_file(spark, path):
        raise FileNotFoundError(f"there is no model file at {path}")
    directory, file_name = posixpath.split(storage.qualify_path(spark, path))
    return lambda: _load_model(
        file_name, storage.TaskFolder(directory).read(file_name), reach
    )


def model_factory_from_table(
    model_files: DataFrame, file_name: str, reach: int | None = None
) -> ModelFactory | None:
    """Return a factory for the latest model named ``file_name``, or None if the table has none."""
    matching_df = model_files.filter(model_files.file_name == file_name)
    latest_row = matching_df.orderBy(matching_df.model_id.desc()).first()
    return latest_row and partial(
        _load_model, file_name, bytes(latest_row.file_bytes), reach
    )


def choose_model(
    spark: SparkSession, path: str | None, reach: int | None = None
) -> ModelFactory:
    """Return a factory for the model at ``path``, or for the placeholder if ``path`` is None."""
    return (
        brightness_model
        if path is None
        else model_factory_from_path(spark, path, reach)
    )


def _load_model(file_name: str, content: bytes, reach: int | None) -> Model:
    return replace(
        Segmenter.of(_LOADERS[posixpath.splitext(file_name)[1]](content)), reach=reach
    )


def _load_json_model(content: bytes) -> Model:
    """Load a linear classifier whose mask is 1 where P(person) exceeds 0.5, otherwise 0."""
    params = json.loads(content)
    weights = np.array([params["weights"].get(name, 0.0) for name in PIXEL_FEATURES])

    def segment(pixels: np.ndarray) -> np.ndarray:
        mask = np.empty(pixels.shape[:2], np.uint8)
        for rows, features in iter_feature_strips(pixels):
            mask[rows] = (
                np.einsum("f,fhw->hw", weights, features) + params["intercept"] > 0
            )
        return mask

    return segment


def _load_onnx_model(content: bytes) -> Model:
    """Load an ONNX model that takes uint8 or [0, 1] float images, channels first or last."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    input_spec = session.get_inputs()[0]
    channels_first = input_spec.shape[1] == 3
    input_size = input_spec.shape[2:] if channels_first else input_spec.shape[1:3]
    has_fixed_size = all(isinstance(dim, int) for dim in input_size)

    def predict(batch: np.ndarray, size: tuple[int, int]) -> np.ndarray:
        images = _resize(batch, size)
        if input_spec.type != "tensor(uint8)":
            images = images.astype(np.float32) / 255
        tensor = images.transpose(0, 3, 1, 2) if channels_first else images
        scores = session.run(None, {input_spec.name: tensor})[0]
        return _resize(scores.reshape(len(batch), *size), batch.shape[1:3])

    def segment(batch: np.ndarray) -> np.ndarray:
        size = tuple(input_size) if has_fixed_size else batch.shape[1:3]
        step = (
            1
            if input_spec.shape[0] == 1
            else max(MAX_BATCH_PIXELS // math.prod(size), 1)
        )
        return np.concatenate(
            [predict(batch[i : i + step], size) for i in range(0, len(batch), step)]
        )

    return Segmenter(segment, takes_stacks=True)


def _load_mediapipe_model(content: bytes) -> Model:
    """Load a MediaPipe segmenter whose mask holds the class ID of each pixel."""
    import mediapipe

    vision = mediapipe.tasks.vision
    base_options = mediapipe.tasks.BaseOptions(model_asset_buffer=content)
    segmenter = vision.ImageSegmenter.create_from_options(
        vision.ImageSegmenterOptions(base_options, output_category_mask=True)
    )

    def segment(pixels: np.ndarray) -> np.ndarray:
        image = mediapipe.Image(
            mediapipe.ImageFormat.SRGB, np.ascontiguousarray(pixels)
        )
        return np.array(segmenter.segment(image).category_mask.numpy_view())

    return segment


def _resize(batch: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    if batch.shape[1:3] == size:
        return batch
    rows, columns = (
        np.arange(new) * old // new for old, new in zip(batch.shape[1:], size)
    )
    return batch[:, rows][:, :, columns]


_LOADERS = {
    ".json": _load_json_model,
    ".onnx": _load_onnx_model,
    ".tflite": _load_mediapipe_model,
}
