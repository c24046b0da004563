"""Approximate queries and models trained on the detections."""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators import plausibility, sketches
from framelake.operators.forecast import forecast_activity
from framelake.operators.palette import learn_palette
from framelake.operators.scenes import cluster_videos
from framelake.operators.similarity import similar_videos
from framelake.scratch import materialize
from framelake.sources.tables import read_detections


def approx_reach_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources, frames and ids per class."""
    return sketches.cardinalities_per_class(read_detections(spark, data_dir))


def approx_box_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of confidence and box size per class."""
    return sketches.box_quantiles_by_class(read_detections(spark, data_dir))


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: sources that account for at least 0.2% of warehouse rows."""
    return sketches.heavy_hitter_sources(read_detections(spark, data_dir))


def approx_weekly_sources_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sources per class and trailing week from materialized daily sketches."""
    daily_sketches = materialize(
        sketches.daily_source_sketches(read_detections(spark, data_dir))
    )
    return sketches.weekly_sources(daily_sketches)


def approx_similar_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's five approximate nearest neighbours by class distribution."""
    return similar_videos(read_detections(spark, data_dir))


def learn_color_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a palette of twelve representative object colours."""
    return learn_palette(read_detections(spark, data_dir))


def cluster_videos_by_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos into six scene types by class distribution."""
    return cluster_videos(read_detections(spark, data_dir))


def predict_class_from_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each detection's class from its shape, position and colour."""
    return plausibility.predict_class(read_detections(spark, data_dir))


def flag_implausible_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detections whose size and shape are outliers for their class."""
    return plausibility.find_outlier_boxes(read_detections(spark, data_dir))


def forecast_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast activity in each video's next 10-second window."""
    return forecast_activity(read_detections(spark, data_dir))
