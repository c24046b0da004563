"""The six standard warehouse reports.

Rows are counted as stored, without deduplication. Ties are ordered by the group keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from framelake.functions.predicates import has_class, is_class, is_video
from framelake.functions.timing import WINDOW_SECONDS, window_start
from framelake.schema import FRAME_KEY, PERSON


def objects_per_class(detections: DataFrame) -> DataFrame:
    """Count detected objects per class, in descending order of count."""
    by_class = detections.filter(has_class()).groupBy("class_name")
    counts = by_class.agg(count("*").alias("object_count"))
    return counts.orderBy(desc("object_count"), "class_name")


def detections_per_source(detections: DataFrame, class_name: str = PERSON) -> DataFrame:
    """Count detections of a class per video or image, in descending order of count."""
    by_source = detections.filter(is_class(class_name)).groupBy("source_id")
    counts = by_source.agg(count("*").alias("detection_count"))
    return counts.orderBy(desc("detection_count"), "source_id")


def peak_per_source(detections: DataFrame, class_name: str = PERSON) -> DataFrame:
    """Return each source's maximum per-frame detection count for a class, highest first."""
    frame_counts = detections.filter(is_class(class_name)).groupBy(*FRAME_KEY).count()
    peaks = frame_counts.groupBy("source_id").agg(F.max("count").alias("peak_count"))
    return peaks.orderBy(desc("peak_count"), "source_id")


def mean_box_area_by_class(detections: DataFrame) -> DataFrame:
    """Return mean box area per class, in pixels and as a fraction of the frame, largest first."""
    by_class = detections.filter(has_class()).groupBy("class_name")
    means = by_class.agg(
        avg("area_pixels").alias("avg_area_pixels"),
        avg("bbox_area_ratio").alias("avg_area_ratio"),
    )
    return means.orderBy(desc("avg_area_pixels"), "class_name")


def color_distribution_by_class(detections: DataFrame) -> DataFrame:
    """Count objects per class and dominant colour, by descending count across all classes."""
    keys = ("class_name", "dominant_color_name")
    counts = (
        detections.filter(has_class())
        .groupBy(*keys)
        .agg(count("*").alias("object_count"))
    )
    return counts.orderBy(desc("object_count"), *keys)


def objects_per_video_window(
    detections: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count objects in each non-empty time window of each video, in chronological order."""
    by_window = detections.filter(is_video()).groupBy(
        "source_id", window_start(seconds)
    )
    counts = by_window.agg(count("*").alias("object_count"))
    return counts.orderBy("source_id", "window_start_sec")
