"""Queries that turn frames and raw detector boxes into detection records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from framelake.functions.predicates import is_image, is_video
from framelake.operators import enrich, frames
from framelake.operators.overlaps import compare_runs
from framelake.operators.suppression import suppress_overlaps
from framelake.scratch import scratch_folder
from framelake.sources.staging import read_written_runs, write_staging
from framelake.sources.tables import read_table
from framelake.vision.detectors import BrightRegionDetector


def detect_frame_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bright-region detector on every decoded frame and return its boxes."""
    boxes = frames.detect_boxes(
        read_table(spark, data_dir, "decoded_frames"), BrightRegionDetector
    )
    return boxes.drop("mean_b", "mean_g", "mean_r")


def box_mean_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean colour and colour name of every box in the decoded frames."""
    return frames.box_colors(read_table(spark, data_dir, "decoded_frames"))


def box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, centre, frame area ratio and grid region of every raw box."""
    return enrich.box_geometry(read_table(spark, data_dir, "detector_boxes"))


def enrich_detector_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every distinct raw box into a full detection record."""
    return enrich.run_records(
        read_table(spark, data_dir, "detector_boxes").distinct(),
        read_table(spark, data_dir, "detector_runs"),
        read_table(spark, data_dir, "class_labels"),
    )


def write_staging_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's records as CSV, and return per-run totals from the written files."""
    staging_dir = scratch_folder(spark, "staging")
    # Rebalance by run first, so that each task doesn't write a small file for every run.
    write_staging(
        enrich_detector_boxes(spark, data_dir).hint("rebalance", "run_id"), staging_dir
    )
    by_run = read_written_runs(spark, staging_dir).groupBy(
        col("run_id").cast("bigint").alias("run_id")
    )
    return by_run.agg(
        count("*").alias("total_rows"),
        count_if(is_image()).alias("image_rows"),
        count_if(is_video()).alias("video_rows"),
        count_distinct("source_id").alias("source_count"),
        F.sum("area_pixels").alias("area_sum"),
    )


def suppress_overlapping_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply non-maximum suppression, reporting if each box is kept or which box suppressed it."""
    return suppress_overlaps(read_table(spark, data_dir, "detector_boxes"))


def compare_detector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between runs over the same frames, per model pair and class."""
    boxes = read_table(spark, data_dir, "detector_boxes")
    return compare_runs(boxes, read_table(spark, data_dir, "detector_runs"))
