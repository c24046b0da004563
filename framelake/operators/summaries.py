"""Warehouse summaries by source, class, region, week and confidence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    lit,
    min_by,
    rint,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from framelake.functions.geometry import clipped_corners
from framelake.functions.predicates import (
    has_area,
    has_class,
    has_frame_size,
    has_valid_confidence,
    not_null,
)
from framelake.functions.timing import ingestion_day


def source_summary(detections: DataFrame) -> DataFrame:
    """Summarize each image or video: counts, time range, mean confidence and most common class."""
    valid_rows = detections.filter(has_class() & not_null("source_id"))
    class_stats = valid_rows.groupBy("source_id", "class_name").agg(
        count("*").alias("objects"),
        F.min("timestamp_sec").alias("first_sec"),
        F.max("timestamp_sec").alias("last_sec"),
        F.sum("confidence").alias("score_sum"),
        count("confidence").alias("scores"),
    )
    source_stats = class_stats.groupBy("source_id").agg(
        F.sum("objects").alias("object_count"),
        count("*").alias("class_count"),
        F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
        try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_confidence"),
        min_by("class_name", struct(-col("objects"), "class_name")).alias("top_class"),
    )
    frame_counts = valid_rows.groupBy("source_id").agg(
        count_distinct("frame_number").alias("frame_count")
    )
    leading_cols = ["source_id", "object_count", "frame_count"]
    return source_stats.join(frame_counts, "source_id").select(
        *leading_cols, *source_stats.columns[2:]
    )


def class_region_totals(detections: DataFrame) -> DataFrame:
    """Count detections by source type, class and region, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask: 4 for source type, 2 for class and 1 for region. The
    cube runs on pre-aggregated groups to avoid expanding every detection into eight rows.
    """
    keys = ("source_type", "class_name", "position_region")
    grouped = detections.filter(has_class()).groupBy(*keys)
    pre_aggregated = grouped.agg(
        count("*").alias("objects"),
        F.sum("confidence").alias("score_sum"),
        count("confidence").alias("scores"),
    )
    return pre_aggregated.cube(*keys).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("objects").alias("object_count"),
        try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_confidence"),
    )


def weekly_class_trend(detections: DataFrame) -> DataFrame:
    """Return each class's count and share per ingestion week, plus its previous week's share.

    ``previous_share`` is 0 if that week had only other classes, and null if it had no rows.
    """
    run_counts = (
        detections.filter(has_class()).groupBy("ingestion_date", "class_name").count()
    )
    with_week = run_counts.withColumn("week", trunc(ingestion_day(), "week")).filter(
        not_null("week")
    )
    # Emit each count twice: for its own week, and as the baseline for the following week.
    stacked = expr(
        "stack(2, week, count, 0L, week + 7, 0L, count) AS (week_start, now, before)"
    )
    grouped = with_week.select("class_name", stacked).groupBy(
        "week_start", "class_name"
    )
    class_counts = grouped.agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    weekly_totals = class_counts.groupBy("week_start").agg(
        F.sum("now").alias("all_now"), F.sum("before").alias("all_before")
    )
    return (
        class_counts.filter("now > 0")
        .join(weekly_totals, "week_start")
        .select(
            "week_start",
            "class_name",
            col("now").alias("object_count"),
            try_divide("now", "all_now").alias("class_share"),
            try_divide("before", "all_before").alias("previous_share"),
        )
    )


def _covered_cells(axis: str, frame_size_col: str, grid_size: int) -> list[Column]:
    """Return the first and last cell a clipped box covers on one axis, using exact integer math."""
    return [
        expr(f"int({grid_size}L * {axis}_min DIV {frame_size_col}) AS first_{axis}"),
        expr(
            f"int(({grid_size}L * {axis}_max - 1) DIV {frame_size_col}) AS last_{axis}"
        ),
    ]


def box_coverage_heatmap(detections: DataFrame, grid_size: int = 16) -> DataFrame:
    """Divide the frame into a grid and count the boxes covering each cell, per class."""
    boxes = detections.filter(has_class() & has_frame_size() & has_area())
    clipped_boxes = boxes.withColumns(clipped_corners()).filter(has_area())
    # Pre-aggregate by cell range so that only the few distinct ranges are exploded.
    x_bounds = _covered_cells("x", "frame_width", grid_size)
    y_bounds = _covered_cells("y", "frame_height", grid_size)
    range_counts = clipped_boxes.groupBy("class_name", *x_bounds, *y_bounds).count()
    return (
        range_counts.withColumn("grid_x", explode(sequence("first_x", "last_x")))
        .withColumn("grid_y", explode(sequence("first_y", "last_y")))
        .groupBy("class_name", "grid_x", "grid_y")
        .agg(F.sum("count").alias("box_count"))
    )


def confidence_threshold_sweep(detections: DataFrame, step_pct: int = 5) -> DataFrame:
    """Count the detections and sources retained at each confidence threshold, per class."""
    # Find the highest integer percentage each score meets. floor(100 * 0.29) would give 28.
    rounded_pct = rint(col("confidence") * 100).cast("int")
    floor_pct = when(col("confidence") >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    valid_rows = detections.filter(has_class() & has_valid_confidence()).withColumn(
        "passed", floor_pct
    )
    by_source = valid_rows.filter(not_null("source_id")).groupBy(
        "class_name", "source_id"
    )
    max_per_source = by_source.agg(F.max("passed").alias("passed"))
    histogram = (
        valid_rows.selectExpr("class_name", "passed", "1 row", "0 source")
        .union(max_per_source.selectExpr("class_name", "passed", "0 row", "1 source"))
        .groupBy("class_name", "passed")
        .agg(F.sum("row").alias("rows"), F.sum("source").alias("sources"))
    )

    def sum_retained(col_name: str) -> Column:
        return expr(f"sum(IF(passed >= threshold_pct, {col_name}, 0))")

    thresholds = explode(sequence(lit(0), lit(100), lit(step_pct)))
    by_threshold = histogram.withColumn("threshold_pct", thresholds).groupBy(
        "class_name", "threshold_pct"
    )
    return by_threshold.agg(
        sum_retained("rows").alias("kept_count"),
        (sum_retained("rows") / F.sum("rows")).alias("kept_share"),
        sum_retained("sources").alias("source_count"),
    )
