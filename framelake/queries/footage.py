"""Queries on footage content: summaries, searches, and per-frame object analysis."""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators import cooccurrence, search, summaries
from framelake.operators.coverage import covered_area
from framelake.operators.overlaps import overlaps_by_class_pair
from framelake.sources.tables import read_detections


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per image or video."""
    return summaries.source_summary(read_detections(spark, data_dir))


def class_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by source type, class and frame region, with all subtotals."""
    return summaries.class_region_totals(read_detections(spark, data_dir))


def weekly_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly trend in each class's detection count and share."""
    return summaries.weekly_class_trend(read_detections(spark, data_dir))


def box_coverage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 16 by 16 heatmap of where each class appears in the frame."""
    return summaries.box_coverage_heatmap(read_detections(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the detections retained per class at each confidence threshold."""
    return summaries.confidence_threshold_sweep(read_detections(spark, data_dir))


def best_shots_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's ten highest-confidence detections, at most one per source."""
    return search.best_shots_per_class(read_detections(spark, data_dir))


def sample_detections_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample, stratified by class and confidence band, for spot checks."""
    return search.sample_for_review(read_detections(spark, data_dir))


def search_frames_by_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frames that contain a person and a car but no van."""
    detections = read_detections(spark, data_dir)
    return search.search_frames(
        detections, required=["person", "car"], excluded=["van"]
    )


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the classes that co-occur in frames, with their lift over chance."""
    return cooccurrence.class_cooccurrence(read_detections(spark, data_dir))


def frequent_class_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of classes that appear in the same frame."""
    return cooccurrence.frequent_class_sets(read_detections(spark, data_dir))


def box_overlaps_by_class_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise box overlaps within frames, per source and class pair."""
    return overlaps_by_class_pair(read_detections(spark, data_dir))


def frame_covered_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each frame covered by detected objects."""
    return covered_area(read_detections(spark, data_dir))
