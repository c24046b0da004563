"""Compute all six standard reports from additive counts and sums.

Three aggregates cover all six reports. Computing them scans the warehouse three times instead of
six, and persisting them lets a load update the reports incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    stack,
    try_divide,
    when,
)

from framelake.functions.predicates import has_class, is_class, is_video
from framelake.functions.timing import window_start
from framelake.schema import FRAME_KEY, PERSON

OBJECTS_REPORT = "objects_per_class"
PERSONS_REPORT = "person_detections_per_source"
PEAKS_REPORT = "peak_persons_per_source"
AREAS_REPORT = "mean_box_area_by_class"
COLORS_REPORT = "color_distribution_by_class"
WINDOWS_REPORT = "objects_per_video_window"
REPORT_COLUMNS = {
    OBJECTS_REPORT: ("class_name", "total AS object_count"),
    PERSONS_REPORT: ("source_id", "total AS detection_count"),
    PEAKS_REPORT: ("source_id", "total AS peak_count"),
    AREAS_REPORT: ("class_name", "avg_area_pixels", "avg_area_ratio"),
    COLORS_REPORT: ("class_name", "dominant_color_name", "total AS object_count"),
    WINDOWS_REPORT: ("source_id", "window_start_sec", "total AS object_count"),
}

_REPORT_ROW_KEYS = (
    "class_name",
    "source_id",
    "dominant_color_name",
    "window_start_sec",
)


def aggregate_by_color(detections: DataFrame) -> DataFrame:
    """Compute row counts, plus the sums and counts for mean areas, per class and color."""
    grouped = detections.filter(has_class()).groupBy(
        "class_name", "dominant_color_name"
    )
    return grouped.agg(
        count("*").alias("total"),
        F.sum(col("area_pixels").cast("double")).alias("area_sum"),
        count("area_pixels").alias("area_count"),
        F.sum("bbox_area_ratio").alias("ratio_sum"),
        count("bbox_area_ratio").alias("ratio_count"),
    )


def aggregate_by_frame(detections: DataFrame) -> DataFrame:
    """Count person detections per frame."""
    return (
        detections.filter(is_class(PERSON))
        .groupBy(*FRAME_KEY)
        .agg(count("*").alias("total"))
    )


def aggregate_by_source(frame_counts: DataFrame) -> DataFrame:
    """Roll up per-frame person counts into a total and a peak for each source."""
    by_source = frame_counts.groupBy("source_id")
    return by_source.agg(F.sum("total").alias("total"), F.max("total").alias("peak"))


def aggregate_by_window(detections: DataFrame) -> DataFrame:
    """Count detections per video and time window."""
    by_window = detections.filter(is_video()).groupBy("source_id", window_start())
    return by_window.agg(count("*").alias("total"))


def _class_report_rows(colors: DataFrame) -> DataFrame:
    keys = ["class_name", "dominant_color_name"]
    totals = colors.groupingSets([keys, keys[:1]], *keys).agg(
        grouping("dominant_color_name").alias("whole_class"),
        F.sum("total").alias("total"),
        try_divide(F.sum("area_sum"), F.sum("area_count")).alias("area"),
        try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias("ratio"),
    )
    reports = when(
        col("whole_class") == 1, lit([OBJECTS_REPORT, AREAS_REPORT])
    ).otherwise(lit([COLORS_REPORT]))
    is_area_report = col("report") == AREAS_REPORT
    return totals.withColumn("report", explode(reports)).select(
        "report",
        *keys,
        when(~is_area_report, col("total")).alias("total"),
        when(is_area_report, col("area")).alias("avg_area_pixels"),
        when(is_area_report, col("ratio")).alias("avg_area_ratio"),
    )


def _sort_report_rows(report_rows: DataFrame) -> DataFrame:
    sort_metric = when(
        col("report") != WINDOWS_REPORT, coalesce("avg_area_pixels", "total")
    )
    report_order = array_position(lit(list(REPORT_COLUMNS)), col("report"))
    return report_rows.orderBy(report_order, sort_metric.desc(), *_REPORT_ROW_KEYS)


def suite_from_aggregates(
    colors: DataFrame, sources: DataFrame, windows: DataFrame
) -> DataFrame:
    """Build the rows of all six reports, sorted by report and then by its own sort order."""
    unpivoted = stack(lit(2), lit(PERSONS_REPORT), "total", lit(PEAKS_REPORT), "peak")
    source_rows = sources.select("source_id", unpivoted.alias("report", "total"))
    window_rows = windows.select(
        lit(WINDOWS_REPORT).alias("report"), "source_id", "window_start_sec", "total"
    )
    report_rows = (
        _class_report_rows(colors)
        .unionByName(source_rows, allowMissingColumns=True)
        .unionByName(window_rows, allowMissingColumns=True)
        .select(
            "report", *_REPORT_ROW_KEYS, "total", "avg_area_pixels", "avg_area_ratio"
        )
    )
    return _sort_report_rows(report_rows)


def report_suite(detections: DataFrame) -> DataFrame:
    """Compute all six reports from one table snapshot, labeled by the ``report`` column."""
    sources = aggregate_by_source(aggregate_by_frame(detections))
    return suite_from_aggregates(
        aggregate_by_color(detections), sources, aggregate_by_window(detections)
    )


def separate_reports(suite: DataFrame) -> dict[str, DataFrame]:
    """Split a suite into DataFrames keyed by report name, each with its own columns and order."""
    return {
        name: _sort_report_rows(suite.filter(col("report") == name)).selectExpr(
            *columns
        )
        for name, columns in REPORT_COLUMNS.items()
    }
