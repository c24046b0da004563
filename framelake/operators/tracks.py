"""IoU-based object tracking: link same-class boxes that overlap across frames into tracks."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    hypot,
    max_by,
    min_by,
    when,
)

from framelake.functions.geometry import midpoint
from framelake.functions.predicates import has_area, is_video, not_null
from framelake.operators.components import compute_spanning_edges, with_component
from framelake.operators.ranking import with_ordered_id, with_rank_in_group
from framelake.operators.spatial_join import iou_margin, overlapping_pairs
from framelake.schema import CORNERS
from framelake.scratch import materialize

# Tracks with fewer frames than this are treated as detector flicker rather than objects.
MIN_OBJECT_FRAMES = 3
STATIONARY_THRESHOLD_PIXELS = 10

TIMELINE_KEY = ["source_id", "class_name"]
BOX_ORDER = [*TIMELINE_KEY, "frame_number", *CORNERS]


def pairs_in_nearby_frames(boxes: DataFrame, max_frame_gap: int) -> DataFrame:
    """Pair overlapping boxes per video and class, where ``b`` is ``a.frame_gap`` frames later."""
    with_gaps = boxes.withColumn(
        "frame_gap", expr(f"explode(sequence(1L, {max_frame_gap}L))")
    )
    shifted = with_gaps.withColumn("frame_number", expr("frame_number + frame_gap"))
    return overlapping_pairs(shifted, boxes, [*TIMELINE_KEY, "frame_number"])


def link_tracks(
    detections: DataFrame, max_frame_gap: int = 2, min_iou: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Assign a ``box_id`` and a ``track_id`` to each distinct video box.

    Boxes are linked if they are at most ``max_frame_gap`` frames apart and their IoU is at least
    ``min_iou``; a track is a connected component of these links. IDs increase in ``BOX_ORDER``,
    and a track takes the ID of its first box.
    """
    valid_rows = detections.filter(is_video() & not_null(*BOX_ORDER) & has_area())
    boxes = with_ordered_id(
        valid_rows.select(*BOX_ORDER).distinct(), BOX_ORDER, "box_id"
    )
    pairs = pairs_in_nearby_frames(boxes, max_frame_gap)
    edges = pairs.filter(iou_margin(min_iou) >= 0).selectExpr(
        "a.box_id AS low", "b.box_id AS high"
    )
    return with_component(
        boxes, "box_id", materialize(compute_spanning_edges(edges)), "track_id"
    )


def with_track_numbers(tracked_boxes: DataFrame) -> DataFrame:
    """Add each box's track size and 1-based track number within its video and class."""
    boxes = materialize(tracked_boxes)
    tracks = boxes.groupBy(*TIMELINE_KEY, "track_id").agg(
        count("*").alias("track_boxes")
    )
    numbered = with_rank_in_group(
        tracks, TIMELINE_KEY, "track_id", "track_number"
    ).drop(*TIMELINE_KEY)
    labeled_boxes = boxes.join(materialize(numbered), "track_id")
    return labeled_boxes.select(*BOX_ORDER, "track_number", "track_boxes")


def _aggregate_per_track(tracked_boxes: DataFrame, *aggs: Column) -> DataFrame:
    is_object = count_distinct("frame_number") >= MIN_OBJECT_FRAMES
    return tracked_boxes.groupBy(*TIMELINE_KEY, "track_id").agg(
        is_object.alias("is_object"), *aggs
    )


def distinct_objects(tracked_boxes: DataFrame) -> DataFrame:
    """Count objects and flicker tracks per video and class, with object dwell times in frames."""
    tracks = _aggregate_per_track(
        tracked_boxes,
        count("*").alias("boxes"),
        expr("max(frame_number) + 1L - min(frame_number) AS dwell"),
    )
    object_dwell = when(col("is_object"), col("dwell"))
    return tracks.groupBy(*TIMELINE_KEY).agg(
        F.sum("boxes").alias("box_count"),
        count_if("is_object").alias("object_count"),
        count_if(~col("is_object")).alias("flicker_count"),
        avg(object_dwell).alias("avg_dwell_frames"),
        F.max(object_dwell).alias("max_dwell_frames"),
    )


def flow_directions(tracked_boxes: DataFrame) -> DataFrame:
    """Count objects per video, class and direction (left, right, up, down or still)."""

    def displacement(axis: str) -> Column:
        return (
            max_by(midpoint(axis), "box_id") - min_by(midpoint(axis), "box_id")
        ).alias(axis)

    dx, dy = col("x"), col("y")
    direction = (
        when(greatest(F.abs(dx), F.abs(dy)) < STATIONARY_THRESHOLD_PIXELS, "still")
        .when(F.abs(dx) >= F.abs(dy), when(dx > 0, "right").otherwise("left"))
        .otherwise(when(dy > 0, "down").otherwise("up"))
    )
    objects = _aggregate_per_track(
        tracked_boxes, displacement("x"), displacement("y")
    ).filter("is_object")
    return objects.groupBy(*TIMELINE_KEY, direction.alias("direction")).agg(
        count("*").alias("object_count"),
        avg(hypot(dx, dy)).alias("avg_distance_pixels"),
    )
