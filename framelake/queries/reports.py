"""The standard warehouse reports."""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators import reports
from framelake.operators.cleaning import loadable_rows
from framelake.operators.suite import report_suite
from framelake.plans.stored_reports import StoredReports
from framelake.scratch import materialize, scratch_folder
from framelake.sources.tables import read_detections, read_table


def objects_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected objects per class."""
    return reports.objects_per_class(read_detections(spark, data_dir))


def person_detections_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person detections in each video or image."""
    return reports.detections_per_source(read_detections(spark, data_dir))


def peak_persons_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of persons in a single frame of each source."""
    return reports.peak_per_source(read_detections(spark, data_dir))


def mean_box_area_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean box area per class, in pixels and as a fraction of the frame."""
    return reports.mean_box_area_by_class(read_detections(spark, data_dir))


def color_distribution_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of dominant colours per class."""
    return reports.color_distribution_by_class(read_detections(spark, data_dir))


def objects_per_video_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects in each 10-second window of each video."""
    return reports.objects_per_video_window(read_detections(spark, data_dir))


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six standard reports as a single DataFrame."""
    return report_suite(read_detections(spark, data_dir))


def refresh_reports_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the six warehouse reports, then refresh them incrementally from the staged rows."""
    stored_reports = StoredReports(spark, scratch_folder(spark, "reports"))
    stored_reports.add_load("warehouse", read_detections(spark, data_dir))
    backlog = materialize(loadable_rows(read_table(spark, data_dir, "staged_rows")))
    stored_reports.add_load("backlog", backlog)
    return stored_reports.read()
