"""An object detector backed by a pretrained ONNX model. Requires ONNX Runtime.

Supports the common export format for single-stage detectors. The input is one RGB image of shape
1 x 3 x height x width with values from 0 to 1. The output has shape 1 x (4 + classes) x candidates:
centre x, centre y, width and height in input pixels, then one score per class.
"""

import ast
from typing import Any

import numpy as np

from framelake.sources.folders import open_file
from framelake.vision.detectors import Box

# Input size for models with dynamic dimensions, and the grey value used for letterbox padding.
DEFAULT_INPUT_SIZE = 640
PADDING_VALUE = 114


def _resize_axis(pixels: np.ndarray, size: int, axis: int) -> np.ndarray:
    """Resize an image along one axis using linear interpolation."""
    old_size = pixels.shape[axis]
    positions = np.clip(
        (np.arange(size) + 0.5) * old_size / size - 0.5, 0, old_size - 1
    )
    lower = positions.astype(int)
    weights = (positions - lower).astype(np.float32).reshape([-1] + [1] * (2 - axis))
    upper = np.minimum(lower + 1, old_size - 1)
    return pixels.take(lower, axis) * (1 - weights) + pixels.take(upper, axis) * weights


def _non_max_suppression(
    corners: np.ndarray, classes: np.ndarray, max_iou: float
) -> list[int]:
    """Return the indices kept by per-class NMS. Candidates must be sorted by descending score."""
    areas = (corners[:, 2:] - corners[:, :2]).prod(axis=1)
    keep_indices = []
    remaining = np.arange(len(corners))
    while remaining.size:
        best, remaining = remaining[0], remaining[1:]
        keep_indices.append(best)
        top_left = np.maximum(corners[best, :2], corners[remaining, :2])
        bottom_right = np.minimum(corners[best, 2:], corners[remaining, 2:])
        intersection = (bottom_right - top_left).clip(0).prod(axis=1)
        overlaps = intersection > max_iou * (
            areas[best] + areas[remaining] - intersection
        )
        remaining = remaining[~overlaps | (classes[remaining] != classes[best])]
    return keep_indices


class OnnxDetector:
    """Runs ONNX Runtime inference on frames and returns boxes sorted by descending confidence."""

    def __init__(
        self, session: Any, min_confidence: float = 0.25, max_iou: float = 0.7
    ):
        self.session = session
        self.min_confidence = min_confidence
        self.max_iou = max_iou
        model_input = session.get_inputs()[0]
        self._input_name = model_input.name
        dims = model_input.shape[2:]
        self._input_size = np.array(
            [n if isinstance(n, int) else DEFAULT_INPUT_SIZE for n in dims]
        )

    @classmethod
    def load(cls, weights_uri: str, **thresholds: float) -> "OnnxDetector":
        """Load weights from shared storage, using a GPU if available or one CPU core otherwise."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        available = onnxruntime.get_available_providers()
        preferred = ("CUDAExecutionProvider", "CPUExecutionProvider")
        providers = [name for name in preferred if name in available]
        with open_file(weights_uri) as weights:
            session = onnxruntime.InferenceSession(weights.read(), options, providers)
        return cls(session, **thresholds)

    def class_names(self) -> dict[int, str]:
        """Return the class labels from the model's ``names`` metadata entry, if present."""
        return ast.literal_eval(
            self.session.get_modelmeta().custom_metadata_map.get("names", "{}")
        )

    def __call__(self, pixels: np.ndarray) -> list[Box]:
        frame_size = np.array(pixels.shape[:2])
        scale = (self._input_size / frame_size).min()
        height, width = np.floor(frame_size * scale + 0.5).astype(int).clip(1)
        top, left = (self._input_size - (height, width)) // 2
        canvas = np.full((*self._input_size, 3), PADDING_VALUE, np.float32)
        resized = _resize_axis(_resize_axis(pixels, height, 0), width, 1)
        canvas[top : top + height, left : left + width] = resized
        tensor = np.ascontiguousarray(
            canvas[None, :, :, ::-1].transpose(0, 3, 1, 2) / 255
        )

        candidates = self.session.run(None, {self._input_name: tensor})[0][0].T
        scores = candidates[:, 4:].max(axis=1)
        order = np.argsort(-scores, kind="stable")[
            : np.count_nonzero(scores > self.min_confidence)
        ]
        candidates, scores = candidates[order].astype(float), scores[order]
        classes = candidates[:, 4:].argmax(axis=1)
        centers = candidates[:, :2] - (left, top)
        half_sizes = candidates[:, 2:4] / 2
        corners = np.hstack([centers - half_sizes, centers + half_sizes]) / scale
        clipped_corners = corners.clip(0, np.tile(frame_size[::-1], 2))
        keep_indices = _non_max_suppression(corners, classes, self.max_iou)
        return [Box(*clipped_corners[i], classes[i], scores[i]) for i in keep_indices]
