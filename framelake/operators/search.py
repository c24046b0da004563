"""Search and sample detections and frames for manual review."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    sha2,
    struct,
    when,
)

from framelake.functions.predicates import (
    has_class,
    has_valid_confidence,
    is_class,
    not_null,
)
from framelake.operators.ranking import top_per_group
from framelake.schema import FRAME_KEY

# Inclusive lower bounds of the mid and high confidence bands.
MID_CONFIDENCE_THRESHOLD = 0.5
HIGH_CONFIDENCE_THRESHOLD = 0.75


def best_shots_per_class(detections: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-confidence detections of each class, at most one per source."""
    valid_detections = detections.filter(
        has_class() & has_valid_confidence() & not_null(*FRAME_KEY)
    )
    best = F.max(
        struct("confidence", (-col("frame_number").cast("long")).alias("earliness"))
    )
    per_source = valid_detections.groupBy("class_name", "source_id").agg(
        (-best["earliness"]).cast("int").alias("frame_number"),
        best["confidence"].alias("confidence"),
    )
    order_by = [desc("confidence"), "source_id"]
    ranked = top_per_group(per_source, ["class_name"], order_by, limit, "shot_rank")
    return ranked.select("class_name", "shot_rank", *FRAME_KEY, "confidence")


def sample_for_review(detections: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a sample of detections for spot checks, stratified by class and confidence band.

    Ids are selected in the order of their SHA-256 digests, so the sample is deterministic and stays
    mostly stable as the warehouse grows.
    """
    valid_detections = detections.filter(
        has_class() & has_valid_confidence() & not_null("detection_id")
    )
    score = F.max("confidence")
    band = (
        when(score >= HIGH_CONFIDENCE_THRESHOLD, "high")
        .when(score >= MID_CONFIDENCE_THRESHOLD, "mid")
        .otherwise("low")
    )
    candidates = valid_detections.groupBy("class_name", "detection_id").agg(
        score.alias("confidence"), band.alias("band")
    )
    stratum_keys = ["class_name", "band"]
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sampled = top_per_group(
        candidates, stratum_keys, [sha2("detection_id", 256)], per_stratum
    )
    return sampled.drop("rank").join(stratum_sizes, stratum_keys)


def search_frames(
    detections: DataFrame,
    required: Collection[str],
    excluded: Collection[str] = (),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Find frames with every ``required`` class and no ``excluded`` class.

    Detections below ``min_confidence`` are ignored. ``score`` is the lowest of the required
    classes' maximum confidences in the frame.
    """
    if not required:
        raise ValueError("name at least one required class")
    class_name = col("class_name")
    candidates = detections.filter(
        class_name.isin(*required, *excluded)
        & (col("confidence") >= min_confidence)
        & not_null(*FRAME_KEY, "detection_id")
    )
    score_cols = {f"score_{index}": name for index, name in enumerate(required)}
    frames = candidates.groupBy(*FRAME_KEY).agg(
        F.min("timestamp_sec").alias("timestamp_sec"),
        count_distinct("detection_id").alias("match_count"),
        bool_or(class_name.isin(list(excluded))).alias("spoilt"),
        *(
            F.max(when(is_class(name), col("confidence"))).alias(score_col)
            for score_col, name in score_cols.items()
        ),
    )
    matches = frames.filter(not_null(*score_cols) & ~col("spoilt"))
    min_score = array_min(array(*score_cols)).alias("score")
    return matches.select(*FRAME_KEY, "timestamp_sec", "match_count", min_score)
