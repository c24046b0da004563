"""Detector interface, a brightness-based detector, and bounding box colour extraction."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Box(NamedTuple):
    """A bounding box (left, top, right, bottom in pixels) with its class and confidence."""

    x1: float
    y1: float
    x2: float
    y2: float
    class_id: int
    confidence: float


Detector = Callable[[np.ndarray], Iterable[Box]]
# Jobs take a factory and call it once per task, so weights load on the executors.
DetectorFactory = Callable[[], Detector]


class BrightRegionDetector:
    """Detects bright regions on a dark background, with at most one box per vertical strip.

    Confidence is the fraction of bright pixels in the box. The aspect ratio determines the class.
    """

    # Class IDs keyed by sign(width - height): tall, square and wide boxes.
    CLASS_BY_WIDENESS = {-1: 0, 0: 99, 1: 2}

    def __init__(self, strips: int = 3, lit_from: int = 32):
        self.strips = strips
        self.lit_from = lit_from

    def __call__(self, pixels: np.ndarray) -> Iterable[Box]:
        bright = pixels >= self.lit_from
        mask = bright[:, :, 0] | bright[:, :, 1] | bright[:, :, 2]
        edges = [
            -(-strip * mask.shape[1] // self.strips) for strip in range(self.strips + 1)
        ]
        for start, stop in pairwise(edges):
            strip = mask[:, start:stop]
            columns = np.flatnonzero(strip.any(axis=0))
            rows = np.flatnonzero(strip.any(axis=1))
            if columns.size:
                left, top = start + columns[0], rows[0]
                width = columns[-1] - columns[0] + 1
                height = rows[-1] - top + 1
                class_id = self.CLASS_BY_WIDENESS[np.sign(width - height)]
                confidence = np.count_nonzero(strip) / (width * height)
                yield Box(left, top, left + width, top + height, class_id, confidence)


def compute_mean_color(
    pixels: np.ndarray, corners: Sequence[float | None]
) -> dict[str, float]:
    """Return a box's ``mean_b``, ``mean_g`` and ``mean_r``, or ``{}`` if it is empty or invalid."""
    if any(corner is None or not np.isfinite(corner) for corner in corners):
        return {}
    left, top, right, bottom = (max(int(corner), 0) for corner in corners)
    crop = pixels[top:bottom, left:right]
    if not crop.size:
        return {}
    sums = crop.sum(axis=0, dtype=np.int64).sum(axis=0)
    return dict(zip(("mean_b", "mean_g", "mean_r"), (sums / (crop.size // 3)).tolist()))


def detect_boxes_with_color(detector: Detector, pixels: np.ndarray) -> list[dict]:
    """Run the detector on a frame and add the mean colour to each box, preserving order."""
    boxes = (
        Box(*map(float, box[:4]), int(box[4]), float(box[5]))
        for box in detector(pixels)
    )
    return [{**box._asdict(), **compute_mean_color(pixels, box[:4])} for box in boxes]
