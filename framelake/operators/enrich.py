"""Enrich raw detector boxes into full detection records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from framelake.functions.color import dominant_color
from framelake.functions.geometry import (
    derived_geometry,
    overlaps_frame,
    integer_corners,
)
from framelake.functions.predicates import is_image
from framelake.functions.timing import frame_time, format_timestamp
from framelake.schema import RAW_BOX_KEY, RAW_CORNERS, RECORD_COLUMNS


def detection_id() -> Column:
    """Build an ID from the source, frame and box index. Runs over the same frame share IDs."""
    return expr("concat(source_id, '_', string(frame_number), '_', string(box_index))")


def label_or_fallback(label_col: str) -> Column:
    """Return the label, falling back to ``class_<id>`` for IDs missing from the lookup table."""
    return coalesce(label_col, expr("concat('class_', string(class_id))"))


def with_class_name(boxes: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up ``class_name``. Spark broadcasts the labels if they are under its size threshold."""
    joined = boxes.join(labels.select("class_id", "class_name"), "class_id", "left")
    return joined.withColumn("class_name", label_or_fallback("class_name"))


def with_geometry(boxes: DataFrame) -> DataFrame:
    """Add integer corners, size, centre, area ratio and grid region."""
    return boxes.withColumns(integer_corners()).withColumns(derived_geometry())


def box_geometry(boxes: DataFrame) -> DataFrame:
    """Deduplicate raw boxes and compute their geometry."""
    input_cols = (*RAW_CORNERS, "frame_width", "frame_height")
    return with_geometry(boxes.select(*RAW_BOX_KEY, *input_cols).distinct()).drop(
        *input_cols
    )


def with_frame_time(frames: DataFrame) -> DataFrame:
    """Add ``timestamp_sec``, which is 0 for images."""
    video_time = frame_time(col("frame_number"), col("fps"))
    return frames.withColumn(
        "timestamp_sec", when(is_image(), 0.0).otherwise(video_time)
    )


def to_records(boxes: DataFrame, labels: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert raw boxes to records, keeping ``extra_cols``. Requires ``ingestion_date``."""
    enriched = with_frame_time(with_geometry(with_class_name(boxes, labels)))
    colored = enriched.withColumns(dominant_color(overlaps_frame()))
    return colored.withColumn("detection_id", detection_id()).select(
        *extra_cols, *RECORD_COLUMNS
    )


def run_records(boxes: DataFrame, runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build records with ``run_id``, using each run's start time as the ``ingestion_date``."""
    run_dates = runs.select(
        "run_id", format_timestamp(col("started_at")).alias("ingestion_date")
    )
    return to_records(boxes.join(run_dates, "run_id", "left"), labels, "run_id")
