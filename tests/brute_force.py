"""Brute-force Python reference implementations of operators that can't be expressed in SQL."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

import numpy as np

from framelake.schema import CORNERS, RAW_BOX_KEY, RAW_CORNERS


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def iou(a: Sequence[int], b: Sequence[int]) -> Fraction:
    inter_w, inter_h = (
        min(a[axis + 2], b[axis + 2]) - max(a[axis], b[axis]) for axis in (0, 1)
    )
    if inter_w <= 0 or inter_h <= 0:
        return Fraction(0)
    area_sum = sum((box[2] - box[0]) * (box[3] - box[1]) for box in (a, b))
    return Fraction(inter_w * inter_h, area_sum - inter_w * inter_h)


def detect_bright_boxes(pixels: np.ndarray) -> list[tuple]:
    rows = pixels.tolist()
    bright = [
        (x, y)
        for y, row in enumerate(rows)
        for x, bgr in enumerate(row)
        if max(bgr) >= 32
    ]
    boxes = []
    for _, points in sorted(
        group_by(bright, lambda point: 3 * point[0] // len(rows[0])).items()
    ):
        xs, ys = zip(*points)
        width = max(xs) + 1 - min(xs)
        height = max(ys) + 1 - min(ys)
        class_id = 99 if width == height else 0 if height > width else 2
        confidence = len(points) / (width * height)
        boxes.append((min(xs), min(ys), max(xs) + 1, max(ys) + 1, class_id, confidence))
    return boxes


def mean_rgb(
    pixels: np.ndarray, corners: Sequence[float | None]
) -> tuple[int, int, int] | None:
    if None in corners:
        return None
    left, top, right, bottom = map(math.trunc, corners)
    rows = (row for y, row in enumerate(pixels.tolist()) if top <= y < bottom)
    crop = [pixel for row in rows for x, pixel in enumerate(row) if left <= x < right]
    return tuple(sum(channel) // len(crop) for channel in zip(*crop))[::-1] or None


def non_max_suppression(boxes: Iterable[Mapping]) -> list[tuple]:
    distinct = {
        tuple(box[name] for name in (*RAW_BOX_KEY, "class_id")): box for box in boxes
    }
    results = []
    for keys in group_by(distinct, lambda key: (*key[:3], key[4])).values():
        selected = {}
        for key in sorted(keys, key=lambda key: (-distinct[key]["confidence"], key[3])):
            corners = [math.trunc(distinct[key][name]) for name in RAW_CORNERS]
            suppressed_by = next(
                (i for i, box in selected.items() if iou(box, corners) > 0.5), None
            )
            if suppressed_by is None:
                selected[key[3]] = corners
            results.append((*key, suppressed_by is None, suppressed_by))
    return results


def build_tracks(records: Iterable[Mapping]) -> dict[tuple, list[list[tuple]]]:
    """Return ordered tracks per video and class, each a sorted list of (frame, *corners) tuples."""
    names = ("source_id", "class_name", "frame_number", *CORNERS)
    rows = {
        tuple(row[name] for name in names)
        for row in records
        if row["source_type"] == "video"
    }
    valid_rows = (
        row for row in rows if None not in row and row[5] > row[3] and row[6] > row[4]
    )
    tracks = defaultdict(list)
    for group_key, group_rows in group_by(
        sorted(valid_rows), lambda row: row[:2]
    ).items():
        boxes = [row[2:] for row in group_rows]
        by_frame, seen = group_by(boxes, lambda box: box[0]), set()
        for start in (box for box in boxes if box not in seen):
            track = [start]
            seen.add(start)
            for frame, *corners in track:
                candidates = (
                    box for gap in (-2, -1, 1, 2) for box in by_frame[frame + gap]
                )
                linked = {
                    box
                    for box in candidates
                    if iou(corners, box[1:]) >= Fraction(3, 10)
                }
                track.extend(linked - seen)
                seen.update(linked)
            tracks[group_key].append(sorted(track))
    return tracks
