"""Frame coverage: the area of the union of each frame's bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from framelake.functions.geometry import clipped_corners
from framelake.functions.predicates import has_area, has_frame_size, not_null
from framelake.operators.spans import merge_spans
from framelake.schema import CORNERS, FRAME_KEY
from framelake.scratch import materialize

# Maximum number of boxes collected into a single row.
MAX_SWEEP_BOXES = 512

_FRAME_COLUMNS = [*FRAME_KEY, "frame_width", "frame_height"]


def _covered_height(boxes: Column, x: Column) -> Column:
    """Count the covered pixels in pixel column ``x``. ``boxes`` must be sorted by ``y_min``."""

    def make_state(height: Column, max_y: Column) -> Column:
        return struct(height.alias("height"), max_y.alias("reach"))

    def merge_box(acc: Column, box: Column) -> Column:
        added_height = box.y_max - greatest(box.y_min, acc.reach)
        adds_coverage = (box.x_min <= x) & (x < box.x_max) & (added_height > 0)
        return when(
            adds_coverage, make_state(acc.height + added_height, box.y_max)
        ).otherwise(acc)

    return aggregate(boxes, make_state(lit(0), lit(0)), merge_box).height


def _sweep_line_area(boxes: DataFrame) -> DataFrame:
    """Collect each frame's boxes and sum the covered area between consecutive vertical edges."""
    bbox = when(has_area(), struct("y_min", "y_max", "x_min", "x_max"))
    frames = boxes.groupBy(*_FRAME_COLUMNS).agg(
        sort_array(collect_list(bbox)).alias("boxes")
    )
    x_edges = sort_array(array_union("boxes.x_min", "boxes.x_max"))
    slab_areas = zip_with(
        "edges",
        F.slice("edges", 2, size("edges")),
        lambda left, right: (right - left).cast("long")
        * _covered_height(col("boxes"), left),
    )
    area = aggregate(slab_areas, expr("0L"), lambda acc, x: acc + zeroifnull(x))
    return frames.withColumn("edges", x_edges).select(
        *_FRAME_COLUMNS, area.alias("covered_pixels")
    )


def _scanline_area(boxes: DataFrame) -> DataFrame:
    """Compute covered area by merging spans per scanline, distributing each frame across tasks."""
    # Repartition first: Spark can't anticipate the explode's fan-out when it sizes partitions.
    repartitioned = boxes.filter(has_area()).repartition(
        boxes.sparkSession.sparkContext.defaultParallelism
    )
    scanlines = repartitioned.withColumn(
        "y", expr("explode(sequence(y_min, y_max - 1))")
    )
    by_start = scanlines.groupBy(*_FRAME_COLUMNS, "y", expr("x_min AS first"))
    spans = merge_spans(
        by_start.agg(expr("max(x_max) - 1 AS last")), [*_FRAME_COLUMNS, "y"], 1, {}
    )
    span_lengths = spans.selectExpr(*_FRAME_COLUMNS, "last - first + 1 AS pixels")
    all_frames = span_lengths.union(boxes.selectExpr(*_FRAME_COLUMNS, "0 AS pixels"))
    return all_frames.groupBy(*_FRAME_COLUMNS).agg(
        F.sum("pixels").alias("covered_pixels")
    )


def covered_area(
    detections: DataFrame, max_sweep_boxes: int = MAX_SWEEP_BOXES
) -> DataFrame:
    """Return the number and fraction of each frame's pixels covered by at least one box."""
    valid_rows = detections.filter(not_null(*FRAME_KEY) & has_frame_size() & has_area())
    boxes = valid_rows.withColumns(clipped_corners()).select(*_FRAME_COLUMNS, *CORNERS)
    dense_frames = materialize(
        boxes.groupBy(*_FRAME_COLUMNS).count().filter(col("count") > max_sweep_boxes)
    )
    if dense_frames.isEmpty():
        areas = _sweep_line_area(boxes)
    else:
        areas = _sweep_line_area(boxes.join(dense_frames, _FRAME_COLUMNS, "left_anti"))
        areas = areas.union(
            _scanline_area(
                boxes.join(dense_frames, _FRAME_COLUMNS, "left_semi").distinct()
            )
        )
    coverage_ratio = expr("covered_pixels / (bigint(frame_width) * frame_height)")
    return areas.withColumn("covered_share", coverage_ratio)
