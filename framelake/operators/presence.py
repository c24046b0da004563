"""Presence intervals and temporal joins over video detections.

A single continuous recording may account for much of the warehouse, so all operations partition
by time as well as by video to avoid skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    floor,
    sequence,
    when,
)

from framelake.functions.predicates import (
    is_class,
    is_video_with_timestamp,
    is_video,
    not_null,
)
from framelake.operators.spans import merge_points, merge_spans
from framelake.schema import FRAME_KEY, PERSON
from framelake.scratch import materialize

MAX_GAP_SECONDS = 3
BLOCK_SECONDS = 64

_TIMELINE_KEY = ["source_id", "class_name"]
_INTERVAL_AGGREGATIONS = {
    "start_sec": F.min,
    "end_sec": F.max,
    "detection_count": F.sum,
}


def presence_per_second(detections: DataFrame) -> DataFrame:
    """Aggregate detections into one interval per video, class and whole second."""
    valid = detections.filter(is_video_with_timestamp() & not_null("class_name"))
    per_second = valid.groupBy(
        *_TIMELINE_KEY, floor("timestamp_sec").alias("second")
    ).agg(
        F.min("timestamp_sec").alias("start_sec"),
        F.max("timestamp_sec").alias("end_sec"),
        count("*").alias("detection_count"),
    )
    return per_second.drop("second")


def merge_intervals(intervals: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Merge intervals of a video and class that are at most ``max_gap`` whole seconds apart."""
    spans = intervals.withColumns(
        {"first": floor("start_sec"), "last": floor("end_sec")}
    )
    return merge_spans(spans, _TIMELINE_KEY, max_gap, _INTERVAL_AGGREGATIONS).drop(
        "first", "last"
    )


def presence_intervals(
    detections: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the presence intervals for each video and class, merging across short gaps."""
    return merge_intervals(presence_per_second(detections), max_gap).selectExpr(
        *_TIMELINE_KEY,
        "start_sec",
        "end_sec",
        "end_sec - start_sec AS duration_sec",
        "detection_count",
    )


def crowding_episodes(detections: DataFrame, min_persons: int = 3) -> DataFrame:
    """Find ranges of consecutive video frames that each have at least ``min_persons`` persons."""
    persons = detections.filter(
        is_video() & is_class(PERSON) & not_null(*FRAME_KEY, "detection_id")
    )
    occupancy = count_distinct("detection_id")
    frames = persons.groupBy(*FRAME_KEY).agg(
        occupancy.alias("peak"), occupancy.alias("persons")
    )
    crowded = frames.filter(col("persons") >= min_persons)
    aggregations = {"peak": F.max, "persons": F.sum}
    return merge_points(
        crowded, ["source_id"], "frame_number", 1, aggregations
    ).selectExpr(
        "source_id",
        "int(first) AS first_frame",
        "int(last) AS last_frame",
        "last - first + 1 AS frame_count",
        "peak AS peak_persons",
        "persons / (last - first + 1) AS avg_persons",
    )


def _time_block(seconds: Column) -> Column:
    return floor(seconds / BLOCK_SECONDS)


def _preceding_rows_window(keys: list[str], *order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def time_since_last_person(detections: DataFrame) -> DataFrame:
    """Find the previous and next person timestamps in the video for each non-person event.

    This is an as-of join in both directions. It is resolved within a time block where possible,
    falling back to one summary row per block.
    """
    valid = detections.filter(is_video_with_timestamp() & not_null("class_name"))
    timestamp = col("timestamp_sec")
    events = valid.select(*_TIMELINE_KEY, timestamp).distinct()
    bucketed = events.withColumns(
        {
            "block": _time_block(timestamp),
            "person_sec": when(is_class(PERSON), timestamp),
        }
    )
    block_key = ["source_id", "block"]
    block_bounds = bucketed.groupBy(*block_key).agg(
        F.min("person_sec").alias("earliest"), F.max("person_sec").alias("latest")
    )
    cross_block_times = block_bounds.select(
        *block_key,
        F.max("latest")
        .over(_preceding_rows_window(["source_id"], asc("block")))
        .alias("far_before"),
        F.min("earliest")
        .over(_preceding_rows_window(["source_id"], desc("block")))
        .alias("far_after"),
    )
    # On timestamp ties the person sorts first, so it counts as the previous rather than the next.
    earlier = _preceding_rows_window(
        block_key, timestamp.asc(), asc_nulls_last("person_sec")
    )
    later = _preceding_rows_window(
        block_key, timestamp.desc(), desc_nulls_first("person_sec")
    )
    last_person = coalesce(F.max("person_sec").over(earlier), "far_before")
    next_person = coalesce(F.min("person_sec").over(later), "far_after")
    return (
        bucketed.join(cross_block_times, block_key)
        .select(
            *_TIMELINE_KEY,
            timestamp,
            last_person.alias("last_person_sec"),
            next_person.alias("next_person_sec"),
        )
        .filter(~is_class(PERSON))
        .withColumn("seconds_alone", timestamp - col("last_person_sec"))
    )


def persons_around_visits(
    detections: DataFrame, class_name: str = "car", margin_seconds: int = 5
) -> DataFrame:
    """Count person detections before, during and after each presence interval of a class.

    This is a range join rewritten as an equi-join on time blocks. Intervals don't overlap, so each
    block contains only a few of them.
    """
    start = floor("start_sec")
    end = floor("end_sec")
    blocks = sequence(
        _time_block(start - margin_seconds), _time_block(end + margin_seconds)
    )
    interval_key = ["source_id", "start_sec", "end_sec"]
    intervals = materialize(
        presence_intervals(detections.filter(is_class(class_name))).select(
            *interval_key
        )
    )
    interval_blocks = intervals.withColumn("block", explode(blocks))

    second = col("second")
    person_rows = detections.filter(
        is_video_with_timestamp() & is_class(PERSON) & not_null("detection_id")
    )
    persons = person_rows.select(
        col("source_id").alias("video"),
        floor("timestamp_sec").alias("second"),
        "detection_id",
    )
    join_condition = (
        (col("video") == col("source_id"))
        & (_time_block(second) == col("block"))
        & second.between(start - margin_seconds, end + margin_seconds)
    )
    phases = {
        "persons_before": second < start,
        "persons_during": second.between(start, end),
        "persons_after": second > end,
    }
    # An inner join, unlike an outer join, lets Spark split a block skewed by many person rows.
    matched = interval_blocks.join(persons.distinct(), join_condition).select(
        *interval_key, "detection_id", "second"
    )
    return (
        matched.unionByName(intervals, allowMissingColumns=True)
        .groupBy(*interval_key, "detection_id")
        .agg(*(bool_or(in_phase).alias(name) for name, in_phase in phases.items()))
        .groupBy(*interval_key)
        .agg(*(count_if(name).alias(name) for name in phases))
    )
