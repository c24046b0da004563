"""Load batches: per staging file, one for all images and one for each 10-second video window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from framelake.functions.predicates import is_video
from framelake.functions.timing import WINDOW_SECONDS, window_index


def with_window(records: DataFrame) -> DataFrame:
    """Add ``window_10s``, which is null for non-video rows."""
    return records.withColumn("window_10s", when(is_video(), window_index()))


def batch_key() -> list[str | Column]:
    """Return the batch grouping key. It uses the full ``source_id``, so a.mp4 and a.avi differ."""
    video_source_id = when(is_video(), col("source_id")).alias("source_id")
    return ["file_path", "source_type", video_source_id, "window_10s"]


def batch_manifest(records: DataFrame) -> DataFrame:
    """Return one row per batch of windowed records, with its time range and row count."""
    start_sec = col("window_10s") * WINDOW_SECONDS
    batch_counts = records.groupBy(*batch_key()).count()
    return batch_counts.select(
        "file_path",
        "source_type",
        "source_id",
        "window_10s",
        start_sec.alias("window_start_sec"),
        (start_sec + WINDOW_SECONDS).alias("window_end_sec"),
        col("count").alias("row_count"),
    )
