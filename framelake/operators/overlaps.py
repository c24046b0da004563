"""Box overlap statistics within a frame, between classes and between detection runs."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, struct

from framelake.functions.geometry import integer_corners
from framelake.functions.predicates import has_area, not_null
from framelake.operators.spatial_join import (
    overlap_semi_join,
    iou,
    iou_margin,
    overlapping_pairs,
)
from framelake.schema import CORNERS, FRAME_KEY
from framelake.scratch import materialize

_COMPARISON = ("old_run", "new_run", "class_id")


def overlaps_by_class_pair(detections: DataFrame) -> DataFrame:
    """Aggregate overlap counts, frame counts and IoU per source and class pair."""
    valid = detections.filter(not_null(*FRAME_KEY, "class_name") & has_area())
    box_cols = ("class_name", *CORNERS)
    boxes = valid.select(*FRAME_KEY, *box_cols).distinct()
    # The structs compare by class name first, so this also puts each pair's classes in order.
    a, b = (struct(*(f"{side}.{name}" for name in box_cols)) for side in "ab")
    pairs = overlapping_pairs(boxes, boxes, FRAME_KEY).filter(a < b)
    class_cols = (
        col("a.class_name").alias("class_a"),
        col("b.class_name").alias("class_b"),
    )
    return pairs.groupBy("source_id", *class_cols).agg(
        count("*").alias("pair_count"),
        count_distinct("frame_number").alias("frame_count"),
        avg(iou()).alias("avg_iou"),
        F.max(iou()).alias("max_iou"),
    )


def _rescored_boxes(boxes: DataFrame) -> DataFrame:
    """Return the boxes from the first and last run of each frame scored by multiple runs.

    Boxes with identical corners are aggregated into one row, with their count in ``boxes``.
    """
    runs = boxes.groupBy(*FRAME_KEY).agg(
        F.min("run_id").alias("old_run"), F.max("run_id").alias("new_run")
    )
    rescored = boxes.join(
        materialize(runs.filter("old_run < new_run")), list(FRAME_KEY)
    )
    run_boxes = rescored.filter("run_id IN (old_run, new_run)").withColumns(
        integer_corners()
    )
    grouped = run_boxes.groupBy(
        *FRAME_KEY, *_COMPARISON, expr("run_id = new_run AS is_new"), *CORNERS
    )
    return grouped.agg(count_distinct("box_index").alias("boxes"))


def compare_runs(
    boxes: DataFrame, runs: DataFrame, min_iou: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Count each run's boxes and how many the other run matched, per model pair and class."""
    run_boxes = materialize(_rescored_boxes(boxes))
    other_run_boxes = run_boxes.withColumn("is_new", ~col("is_new"))
    join_keys = [*FRAME_KEY, *_COMPARISON, "is_new"]
    matched = overlap_semi_join(
        run_boxes, other_run_boxes, join_keys, iou_margin(min_iou) >= 0
    )
    combined = run_boxes.withColumn("is_match", lit(False)).union(
        matched.select("*", lit(True))
    )
    models = runs.select("run_id", "model_name")
    metrics = {
        "old_boxes": "NOT is_new AND NOT is_match",
        "new_boxes": "is_new AND NOT is_match",
        "old_matched": "NOT is_new AND is_match",
        "new_matched": "is_new AND is_match",
    }
    return (
        combined.groupBy(*_COMPARISON)
        .agg(
            *(
                expr(f"sum(IF({cond}, boxes, 0)) AS {name}")
                for name, cond in metrics.items()
            )
        )
        .join(models.toDF("old_run", "old_model"), "old_run", "left")
        .join(models.toDF("new_run", "new_model"), "new_run", "left")
        .groupBy("old_model", "new_model", "class_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
