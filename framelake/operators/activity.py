"""Per-video activity metrics over 10-second tumbling windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    percentile,
    sequence,
    when,
)

from framelake.functions.predicates import is_class, is_video_with_timestamp, not_null
from framelake.functions.timing import WINDOW_SECONDS, window_index, window_start
from framelake.operators.ranking import top_per_group
from framelake.schema import PERSON
from framelake.scratch import materialize

BLOCK_WINDOWS = 1024
WINDOWS_PER_MINUTE = 60 // WINDOW_SECONDS


def window_counts(detections: DataFrame) -> DataFrame:
    """Return the ``object_count`` of each video's non-empty windows, indexed by ``window``."""
    video_rows = detections.filter(is_video_with_timestamp())
    by_window = video_rows.groupBy("source_id", window_index().alias("window"))
    return by_window.agg(count("*").alias("object_count"))


def _build_timeline_blocks(counts: DataFrame, windows_per_block: int) -> DataFrame:
    """Return each video's timeline blocks, including empty ones.

    ``before`` holds the cumulative object count of the preceding blocks.
    """
    block_index = floor(col("window") / windows_per_block).alias("home")
    non_empty_blocks = counts.groupBy("source_id", block_index).agg(
        F.sum("object_count").alias("objects"),
        F.min("window").alias("first"),
        F.max("window").alias("last"),
    )
    ordered_spec = Window.partitionBy("source_id").orderBy("home")
    unbounded_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats = non_empty_blocks.withColumns(
        {
            "first": F.min("first").over(unbounded_spec),
            "last": F.max("last").over(unbounded_spec),
            "through": F.sum("objects").over(ordered_spec),
            "gap_end": coalesce(lead("home").over(ordered_spec) - 1, "home"),
        }
    )
    blocks = block_stats.withColumn("block", explode(sequence("home", "gap_end")))
    prior_total_expr = "through - IF(block = home, objects, 0) AS before"
    return blocks.selectExpr("source_id", "block", "first", "last", prior_total_expr)


def activity_timeline(
    detections: DataFrame, windows_per_block: int = BLOCK_WINDOWS
) -> DataFrame:
    """Build each video's gap-filled timeline with a one-minute moving average and a running total.

    The timeline is generated in blocks, so neither a long video nor a long gap ends up in a single
    task. Each block includes a one-minute lookback to initialize its moving average.
    """
    counts = window_counts(detections)
    lookback = WINDOWS_PER_MINUTE - 1
    block_start = col("block") * windows_per_block
    window_indices = sequence(
        greatest("first", block_start - lookback),
        least("last", block_start + windows_per_block - 1),
    )
    num_partitions = detections.sparkSession.sparkContext.defaultParallelism
    blocks = _build_timeline_blocks(counts, windows_per_block).repartition(
        num_partitions, "source_id", "block"
    )
    time_spine = blocks.withColumn("window", explode(window_indices))
    gap_filled = time_spine.join(counts, ["source_id", "window"], "left").fillna(
        0, "object_count"
    )

    block_spec = Window.partitionBy("source_id", "block").orderBy("window")
    is_in_block = col("window") >= block_start
    block_total = F.sum(when(is_in_block, col("object_count")))
    metrics = {
        "window_start_sec": col("window") * WINDOW_SECONDS,
        "object_count": col("object_count"),
        "minute_avg": avg("object_count").over(block_spec.rowsBetween(-lookback, 0)),
        "running_total": col("before") + block_total.over(block_spec),
    }
    return (
        gap_filled.withColumns(metrics)
        .filter(is_in_block)
        .select("source_id", *metrics)
    )


def _distinct_window_counts(detections: DataFrame) -> DataFrame:
    """Count distinct detections and person detections in each video's non-empty windows."""
    video_rows = detections.filter(is_video_with_timestamp() & not_null("detection_id"))
    by_id = video_rows.groupBy("source_id", window_start(), "detection_id")
    return (
        by_id.agg(bool_or(is_class(PERSON)).alias("is_person"))
        .groupBy("source_id", "window_start_sec")
        .agg(
            count("*").alias("object_count"),
            count_if("is_person").alias("person_count"),
        )
    )


def busiest_windows(detections: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each video's top windows by distinct detection count; ties go to the earlier one."""
    order_by = [desc("object_count"), "window_start_sec"]
    counts = _distinct_window_counts(detections)
    ranked = top_per_group(counts, ["source_id"], order_by, top_n, "window_rank")
    return ranked.select("source_id", "window_rank", *counts.columns[1:])


def find_outlier_windows(
    detections: DataFrame, mad_threshold: float = 3, min_windows: int = 5
) -> DataFrame:
    """Find windows over ``mad_threshold`` median absolute deviations above their video's median.

    Medians are exact and computed from a histogram of each video's counts: a video with n rows
    has at most about sqrt(2n) distinct counts.
    """
    counts = materialize(_distinct_window_counts(detections).drop("person_count"))
    histogram = counts.groupBy("source_id", "object_count").count()
    frequency = col("count")
    deviation = col("object_count") - col("median_count")
    medians = histogram.groupBy("source_id").agg(
        percentile("object_count", 0.5, frequency).alias("median_count"),
        F.sum(frequency).alias("windows"),
    )
    baselines = (
        histogram.join(medians.filter(col("windows") >= min_windows), "source_id")
        .groupBy("source_id", "median_count")
        .agg(percentile(F.abs(deviation), 0.5, frequency).alias("median_deviation"))
        .filter("median_deviation > 0")
    )
    with_baselines = counts.join(materialize(baselines), "source_id")
    return with_baselines.filter(deviation > mad_threshold * col("median_deviation"))
