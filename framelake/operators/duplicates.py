"""Warehouse duplicates caused by repeated detection runs and replayed or late-arriving loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
)

from framelake.functions.predicates import has_class, is_video_with_timestamp, not_null
from framelake.functions.timing import window_index
from framelake.operators.ranking import first_per_group
from framelake.schema import CORNERS, RECORD_COLUMNS


def get_earliest_records(detections: DataFrame) -> DataFrame:
    """Return the earliest-loaded row per ``detection_id``, with the id's row count in ``copies``.

    Ties are broken by the remaining columns, ascending with nulls last. Even a heavily duplicated
    id shuffles only one row per map task. Spark prunes the count if ``copies`` isn't used.
    """
    value_cols = [name for name in RECORD_COLUMNS if name != "detection_id"]
    records = detections.select(*RECORD_COLUMNS, "loaded_at")
    valid_rows = records.filter(has_class() & not_null("detection_id"))
    earliest = first_per_group(
        valid_rows, ["detection_id"], ["loaded_at", *map(asc_nulls_last, value_cols)]
    )
    counts = valid_rows.groupBy("detection_id").agg(count("*").alias("copies"))
    with_counts = earliest.join(counts, "detection_id", "left")
    return with_counts.select(*value_cols, "detection_id", "loaded_at", "copies")


def repeated_loads_by_source(detections: DataFrame) -> DataFrame:
    """Count duplicate rows and ids with conflicting values for each source that has duplicates."""
    valid_rows = detections.filter(has_class() & not_null("source_id", "detection_id"))
    value_cols = ("class_name", "confidence", *CORNERS)
    variants = valid_rows.groupBy("source_id", "detection_id", *value_cols).count()
    per_id = variants.groupBy("source_id", "detection_id").agg(
        F.sum("count").alias("copies"), count("*").alias("variants")
    )
    per_source = per_id.groupBy("source_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_ids"),
        count_if(col("variants") > 1).alias("conflicting_ids"),
    )
    load_times = valid_rows.select(
        "source_id", "ingestion_date", "loaded_at"
    ).distinct()
    load_stats = load_times.groupBy("source_id").agg(
        count_distinct("ingestion_date").alias("run_count"),
        count_distinct("loaded_at").alias("load_count"),
    )
    affected_sources = per_source.filter("row_count > distinct_ids").join(
        load_stats, "source_id"
    )
    return affected_sources.select(
        "source_id",
        "row_count",
        "distinct_ids",
        expr("row_count - distinct_ids").alias("surplus_rows"),
        "run_count",
        "load_count",
        "conflicting_ids",
    )


def late_window_batches(detections: DataFrame) -> DataFrame:
    """Find video windows with multiple loads, distinguishing late-arriving ids from duplicates."""
    window_key = ["source_id", "window_10s"]
    video_rows = detections.filter(is_video_with_timestamp()).withColumn(
        "window_10s", window_index()
    )
    by_id = video_rows.filter(not_null("detection_id")).groupBy(
        *window_key, "detection_id"
    )
    first_seen = by_id.agg(F.min("loaded_at").alias("loaded_at"))
    events = video_rows.selectExpr(*window_key, "loaded_at", "1 row", "0 debut").union(
        first_seen.selectExpr(*window_key, "loaded_at", "0 row", "1 debut")
    )
    per_load = events.groupBy(*window_key, "loaded_at").agg(
        F.sum("row").alias("rows"), F.sum("debut").alias("new_ids")
    )
    per_window = per_load.groupBy(*window_key).agg(
        count("*").alias("load_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.sum("rows") - min_by("rows", "loaded_at")).alias("late_rows"),
        (F.sum("new_ids") - min_by("new_ids", "loaded_at")).alias("late_new_ids"),
    )
    return per_window.filter("load_count > 1")
