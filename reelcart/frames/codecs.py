"""Image codecs. Pixels are ``height x width x 3`` uint8 arrays in RGB order."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Protocol

import numpy as np


class Codec(Protocol):
    """Interface for decoding frame payloads to pixels and encoding pixels as image files."""

    def decode(self, payload: bytes) -> np.ndarray | None:
        """Return the decoded pixels, or ``None`` if the payload is not a complete image."""

    def encode(self, pixels: np.ndarray, file_name: str) -> bytes:
        """Encode ``pixels`` as the contents of a file named ``file_name``."""


# Jobs take a factory, such as a codec class, and call it once per task.
CodecFactory = Callable[[], Codec]


def ppm_header(width: int, height: int) -> bytes:
    """Return the binary PPM (P6) header for the given dimensions."""
    return b"P6\n%d %d\n255\n" % (width, height)


class PpmCodec:
    """Codec for uncompressed binary PPM. Requires no imaging library."""

    _HEADER = re.compile(rb"P6\n([0-9]{1,10}) ([0-9]{1,10})\n255\n")

    def decode(self, payload: bytes) -> np.ndarray | None:
        header = self._HEADER.match(payload)
        if header is None:
            return None
        width, height = int(header[1]), int(header[2])
        if not 0 < width * height * 3 == len(payload) - header.end():
            return None
        return np.frombuffer(payload, np.uint8, offset=header.end()).reshape(
            height, width, 3
        )

    def encode(self, pixels: np.ndarray, file_name: str) -> bytes:
        height, width, _ = pixels.shape
        return ppm_header(width, height) + pixels.tobytes()


class BuiltinCodec(PpmCodec):
    """Codec for JPEG, PNG and PPM, detected by content. JPEG and PNG are handled in the JVM."""


class OpenCvCodec:
    """Codec for JPEG and PNG using OpenCV, which must be installed on the executors."""

    def __init__(self) -> None:
        import cv2

        self._cv2 = cv2

    def decode(self, payload: bytes) -> np.ndarray | None:
        if not payload:
            return None
        bgr = self._cv2.imdecode(
            np.frombuffer(payload, np.uint8), self._cv2.IMREAD_COLOR
        )
        return None if bgr is None else bgr[..., ::-1]

    def encode(self, pixels: np.ndarray, file_name: str) -> bytes:
        extension = ".png" if file_name.lower().endswith(".png") else ".jpg"
        success, content = self._cv2.imencode(
            extension, np.ascontiguousarray(pixels[..., ::-1])
        )
        if not success:
            raise ValueError(f"the picture cannot be encoded as {extension}")
        return content.tobytes()


CODECS: dict[str, CodecFactory] = {
    "builtin": BuiltinCodec,
    "ppm": PpmCodec,
    "opencv": OpenCvCodec,
}
