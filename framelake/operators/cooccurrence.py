"""Class co-occurrence within frames."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
)

from framelake.functions.predicates import has_class, not_null
from framelake.schema import FRAME_KEY
from framelake.scratch import materialize


def _frame_classes(detections: DataFrame) -> DataFrame:
    """Return each frame's sorted, distinct ``classes``. Array size is bounded by the label set."""
    frames = detections.filter(has_class() & not_null(*FRAME_KEY)).groupBy(*FRAME_KEY)
    return frames.agg(sort_array(collect_set("class_name")).alias("classes")).select(
        "classes"
    )


def class_cooccurrence(detections: DataFrame) -> DataFrame:
    """Return the pairs of classes that co-occur in a frame, with their frame counts and ``lift``.

    Frames are pre-aggregated by class set, so pairs are generated once per distinct set.
    """
    class_sets = materialize(_frame_classes(detections).groupBy("classes").count())
    total_frames = class_sets.agg(F.sum("count").cast("double")).scalar()
    exploded = class_sets.select("*", posexplode("classes").alias("place", "class_a"))
    class_counts = exploded.groupBy("class_a").agg(F.sum("count").alias("frames_a"))
    later_classes = F.slice("classes", col("place") + 2, size("classes"))
    pairs = exploded.withColumn("class_b", explode(later_classes)).groupBy(
        "class_a", "class_b"
    )
    return (
        pairs.agg(F.sum("count").alias("frames_both"))
        .join(class_counts, "class_a")
        .join(class_counts.toDF("class_b", "frames_b"), "class_b")
        .select("class_a", "class_b", "frames_a", "frames_b", "frames_both")
        .withColumn("lift", total_frames * expr("frames_both / frames_a / frames_b"))
    )


def frequent_class_sets(
    detections: DataFrame, min_support: Fraction = Fraction(1, 500), min_frames: int = 5
) -> DataFrame:
    """Use FP-growth to find class sets of any size that meet ``min_support`` and ``min_frames``."""
    frames = materialize(_frame_classes(detections))
    total_frames = max(frames.count(), 1)
    min_count = max(math.ceil(min_support * total_frames), min_frames)
    # FP-growth rounds fractional support up to a count; subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="classes", minSupport=min((min_count - 0.5) / total_frames, 1.0)
    )
    itemsets = fp_growth.fit(frames).freqItemsets.filter(col("freq") >= min_count)
    return itemsets.select(
        sort_array("items").alias("classes"),
        size("items").alias("set_size"),
        col("freq").alias("frame_count"),
        (col("freq") / total_frames).alias("support"),
    )
