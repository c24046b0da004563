"""Reports that are updated incrementally as detections arrive.

There is no watermark: every video's timestamps start at zero, so no row is ever too late. State
therefore grows with the footage, which is why sessions use the RocksDB state store. Each
micro-batch appends only the changed rows to its table, and looks up only the keys it contains.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from framelake.functions.predicates import (
    has_class,
    is_class,
    is_video_with_timestamp,
    not_null,
)
from framelake.functions.timing import WINDOW_SECONDS, window_start
from framelake.operators.keys import KeySet
from framelake.operators.presence import (
    MAX_GAP_SECONDS,
    merge_intervals,
    presence_per_second,
)
from framelake.operators.ranking import first_per_group
from framelake.schema import FRAME_KEY, PERSON
from framelake.scratch import materialize
from framelake.sources.change_log import ChangeLog
from framelake.sources.versioned import VersionedTable
from framelake.streaming.job import MicroBatch, StreamJob

_WINDOW_KEY = ["source_id", "window_start_sec"]


def _open_change_log(df: DataFrame, location: str, key_columns: list[str]) -> ChangeLog:
    return ChangeLog(df.sparkSession, location, dict(df.dtypes), key_columns)


def _create_upsert_job(
    aggregates: DataFrame, key_columns: list[str], location: str, checkpoint: str
) -> StreamJob:
    """Create a job that syncs a table with a streaming aggregate by upserting changed groups."""
    table = _open_change_log(aggregates, location, key_columns)

    def write_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, batch.progress)

    return StreamJob(aggregates, checkpoint, table, write_batch, "update")


def class_report(detections: DataFrame, location: str, checkpoint: str) -> StreamJob:
    """Track the object count, mean box size and latest load time of each class."""
    by_class = detections.filter(has_class()).groupBy("class_name")
    aggregates = by_class.agg(
        count("*").alias("object_count"),
        avg("area_pixels").alias("avg_area_pixels"),
        avg("bbox_area_ratio").alias("avg_area_ratio"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return _create_upsert_job(aggregates, ["class_name"], location, checkpoint)


def video_window_counts(
    detections: DataFrame, location: str, checkpoint: str
) -> StreamJob:
    """Count objects and persons per video and 10-second window, including late-arriving rows."""
    by_window = detections.filter(is_video_with_timestamp()).groupBy(
        "source_id", window_start()
    )
    aggregates = by_window.agg(
        count("*").alias("object_count"),
        count_if(is_class(PERSON)).alias("person_count"),
    )
    return _create_upsert_job(aggregates, _WINDOW_KEY, location, checkpoint)


def peak_persons(detections: DataFrame, location: str, checkpoint: str) -> StreamJob:
    """Track each source's peak person count per frame, and the first frame that reaches it.

    The stream counts persons per frame. Counts only increase, so the new peak is either the stored
    peak or one of the frames updated in this batch.
    """
    persons = detections.filter(is_class(PERSON) & not_null(*FRAME_KEY))
    counts = persons.groupBy(*FRAME_KEY).count()
    frame_counts = counts.selectExpr(
        "source_id", "count AS peak_count", "frame_number AS peak_frame"
    )
    table = _open_change_log(frame_counts, location, ["source_id"])

    def write_batch(batch: MicroBatch) -> None:
        candidates = table.read(KeySet(batch.rows, ["source_id"])).union(batch.rows)
        peaks = first_per_group(
            candidates, ["source_id"], [desc("peak_count"), "peak_frame"]
        )
        table.upsert(peaks, batch.progress)

    return StreamJob(frame_counts, checkpoint, table, write_batch, "update")


def crowd_alerts(
    detections: DataFrame, location: str, checkpoint: str, min_persons: int = 3
) -> StreamJob:
    """Append one alert per video window once any of its frames has at least ``min_persons``.

    Each frame's detection IDs are tracked in a theta sketch. The sketch is exact up to its
    capacity, which exceeds the threshold, and never grows beyond that capacity.
    """
    persons = detections.filter(
        is_video_with_timestamp()
        & is_class(PERSON)
        & not_null("frame_number", "detection_id")
    )
    log2_capacity = max(math.ceil(math.log2(min_persons)) + 1, 4)
    id_sketch = theta_sketch_agg(xxhash64("detection_id"), log2_capacity)
    by_frame = persons.groupBy("source_id", window_start(), "frame_number")
    frame_counts = by_frame.agg(theta_sketch_estimate(id_sketch).alias("persons"))
    crowded_frames = frame_counts.filter(col("persons") >= min_persons)
    alerts = crowded_frames.selectExpr(
        *_WINDOW_KEY, f"window_start_sec + {WINDOW_SECONDS} AS window_end_sec"
    )
    table = VersionedTable(
        detections.sparkSession, location, dict(alerts.dtypes), _WINDOW_KEY
    )

    def write_batch(batch: MicroBatch) -> None:
        existing_alerts = KeySet(batch.rows, _WINDOW_KEY).matching(table.read())
        new_alerts = batch.rows.distinct().join(
            existing_alerts, _WINDOW_KEY, "left_anti"
        )
        table.copy_in(new_alerts, batch.progress)

    return StreamJob(alerts, checkpoint, table, write_batch, "update")


def presence_intervals(
    detections: DataFrame, location: str, checkpoint: str, class_name: str = PERSON
) -> StreamJob:
    """Track the intervals in which a class is present in each video.

    The table is the only state. Each micro-batch is merged with the stored intervals near it in
    time, and the result replaces them, so a late row can extend an interval or merge two.
    """
    filtered = detections.filter(is_video_with_timestamp() & is_class(class_name))
    class_detections = filtered.select(
        "source_type", "source_id", "class_name", "timestamp_sec"
    )
    table = _open_change_log(
        presence_per_second(class_detections), location, ["source_id", "start_sec"]
    )

    def write_batch(batch: MicroBatch) -> None:
        second = floor("timestamp_sec")
        time_bounds = batch.rows.groupBy("source_id").agg(
            (F.min(second) - MAX_GAP_SECONDS).alias("earliest"),
            (F.max(second) + MAX_GAP_SECONDS).alias("latest"),
        )
        overlaps_bounds = "floor(end_sec) >= earliest AND floor(start_sec) <= latest"
        existing = table.read(KeySet(time_bounds, ["source_id"])).join(
            materialize(time_bounds), "source_id"
        )
        overlapping = materialize(
            existing.filter(overlaps_bounds).drop("earliest", "latest")
        )
        merged = merge_intervals(
            overlapping.unionByName(presence_per_second(batch.rows))
        )
        table.upsert(merged, batch.progress, replaced=overlapping)

    return StreamJob(class_detections, checkpoint, table, write_batch)
