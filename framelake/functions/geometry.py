"""Bounding box size and position, derived from corner coordinates and frame dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from framelake.functions.predicates import not_null
from framelake.schema import CORNERS, RAW_CORNERS

# Labels for the 3x3 frame grid, ordered top to bottom and left to right.
GRID_ROW_NAMES = ("top", "middle", "bottom")
GRID_COLUMN_NAMES = ("left", "center", "right")


def integer_corners() -> dict[str, Column]:
    """Cast raw detector corners to integer pixels, truncating toward zero without clipping."""
    return {
        corner: col(raw).try_cast("int") for corner, raw in zip(CORNERS, RAW_CORNERS)
    }


def extent(axis: str) -> Column:
    """Return the box length along ``axis`` ("x" or "y"), as a bigint so products don't overflow."""
    return expr(f"bigint({axis}_max) - {axis}_min")


def midpoint(axis: str) -> Column:
    return expr(f"(bigint({axis}_min) + {axis}_max) / 2")


def _grid_axis_label(fraction: Column, labels: Sequence[str]) -> Column:
    return (
        when(fraction >= 2 / 3, labels[2])
        .when(fraction >= 1 / 3, labels[1])
        .when(fraction.isNotNull(), labels[0])
    )


def position_region(x_norm: Column, y_norm: Column) -> Column:
    """Return the 3x3 grid cell label, such as ``top-left``. Lower bounds are inclusive."""
    return concat(
        _grid_axis_label(y_norm, GRID_ROW_NAMES),
        lit("-"),
        _grid_axis_label(x_norm, GRID_COLUMN_NAMES),
    )


def _clamp_min_one(size: Column) -> Column:
    """Clamp ``size`` to a minimum of 1. Unlike ``greatest``, this preserves nulls."""
    return when(size < 1, 1).otherwise(size)


def derived_geometry() -> dict[str, Column]:
    """Derive the record's nine geometry columns from the corners and the frame size.

    Width and height are at least one pixel. Normalized values aren't clamped, so out-of-frame
    boxes remain identifiable; they are null when the frame size is missing.
    """
    width = _clamp_min_one(extent("x"))
    height = _clamp_min_one(extent("y"))
    area = width * height
    center_x = col("x_min") + width / 2
    center_y = col("y_min") + height / 2
    x_norm = try_divide(center_x, "frame_width")
    y_norm = try_divide(center_y, "frame_height")
    return {
        "width": width.try_cast("int"),
        "height": height.try_cast("int"),
        "area_pixels": area.try_cast("int"),
        "bbox_area_ratio": area
        / _clamp_min_one(expr("bigint(frame_width) * frame_height")),
        "center_x": center_x,
        "center_y": center_y,
        "center_x_norm": x_norm,
        "center_y_norm": y_norm,
        "position_region": position_region(x_norm, y_norm),
    }


def clipped_corners() -> dict[str, Column]:
    """Clip the box corners to the frame. They are inverted if the box lies entirely outside it."""
    return {
        "x_min": greatest("x_min", lit(0)),
        "y_min": greatest("y_min", lit(0)),
        "x_max": least("x_max", "frame_width"),
        "y_max": least("y_max", "frame_height"),
    }


def overlaps_frame() -> Column:
    """Check that the box overlaps the frame by at least one pixel."""
    crop = clipped_corners()
    return (
        not_null(*CORNERS)
        & (crop["x_max"] > crop["x_min"])
        & (crop["y_max"] > crop["y_min"])
    )
