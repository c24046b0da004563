"""Object detection and colour extraction on decoded frames stored with their ``pixels``.

Pixels are processed in the scan stage. Frames are deduplicated afterwards, on the much smaller
results, because deduplicating first would shuffle the pixel data.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode, size

from framelake.functions.color import dominant_color
from framelake.functions.predicates import has_frame_size
from framelake.schema import FRAME_KEY, RAW_CORNERS
from framelake.tasks import flat_map_rows
from framelake.vision.detectors import (
    DetectorFactory,
    detect_boxes_with_color,
    compute_mean_color,
)

_FRAME_COLUMNS = (*FRAME_KEY, "frame_width", "frame_height", "pixels")
_MEAN_COLOR_FIELDS = "mean_b: double, mean_g: double, mean_r: double"
_BOX_FIELDS = "x1: double, y1: double, x2: double, y2: double, class_id: bigint, confidence: double"
DETECTED_BOXES_TYPE = f"array<struct<{_BOX_FIELDS}, {_MEAN_COLOR_FIELDS}>>"


def explode_boxes(frames: DataFrame) -> DataFrame:
    """Explode ``boxes`` into one row per box, with its fields and ``box_index`` in the frame."""
    other_cols = [name for name in frames.columns if name != "boxes"]
    boxes = frames.select(*other_cols, posexplode("boxes").alias("box_index", "box"))
    return boxes.select(*other_cols, "box_index", "box.*")


def _to_pixel_array(frame: dict) -> np.ndarray:
    shape = (max(frame["frame_height"], 0), max(frame["frame_width"], 0), 3)
    return np.ndarray(shape, np.uint8, frame["pixels"])


def _extract_boxes_from_complete_frames(
    frames: DataFrame,
    add_boxes: Callable[[Iterator[dict]], Iterator[dict]],
    boxes_type: str,
) -> DataFrame:
    complete = frames.filter("length(pixels) = 3L * frame_width * frame_height")
    schema = f"source_id string, frame_number int, boxes {boxes_type}"
    return explode_boxes(
        flat_map_rows(complete, add_boxes, schema).dropDuplicates(FRAME_KEY)
    )


def detect_boxes(frames: DataFrame, detector_factory: DetectorFactory) -> DataFrame:
    """Run a detector on each complete frame and return one row per box, with its mean colour."""

    def add_boxes(rows: Iterator[dict]) -> Iterator[dict]:
        detector = detector_factory()
        for frame in rows:
            yield {
                **frame,
                "boxes": detect_boxes_with_color(detector, _to_pixel_array(frame)),
            }

    input_frames = frames.filter(has_frame_size()).select(*_FRAME_COLUMNS)
    return _extract_boxes_from_complete_frames(
        input_frames, add_boxes, DETECTED_BOXES_TYPE
    )


def _compute_crop_means(frames: Iterator[dict]) -> Iterator[dict]:
    for frame in frames:
        pixels = _to_pixel_array(frame)
        corners = (
            [(box or {}).get(name) for name in RAW_CORNERS] for box in frame["boxes"]
        )
        yield {**frame, "boxes": [compute_mean_color(pixels, box) for box in corners]}


def box_colors(frames: DataFrame) -> DataFrame:
    """Compute the mean colour and colour name of each box stored with a complete frame."""
    input_frames = frames.filter(size("boxes") > 0).select(*_FRAME_COLUMNS, "boxes")
    means = _extract_boxes_from_complete_frames(
        input_frames, _compute_crop_means, f"array<struct<{_MEAN_COLOR_FIELDS}>>"
    )
    color_cols = dominant_color(lit(True))
    return means.withColumns(color_cols).select(*FRAME_KEY, "box_index", *color_cols)
