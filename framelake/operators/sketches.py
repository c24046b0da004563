"""Approximate aggregations that use small mergeable sketches to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from framelake.functions.predicates import has_class, not_null
from framelake.schema import FRAME_KEY

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_BITS = 14
# Quantiles have a relative rank error of at most 0.1%.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
BOX_METRICS = ("confidence", "area_pixels", "bbox_area_ratio")


def _distinct_sketch(*cols: str) -> Column:
    """Build a HyperLogLog sketch of the distinct non-null combinations of ``cols``."""
    return hll_sketch_agg(when(not_null(*cols), xxhash64(*cols)), HLL_BITS)


def cardinalities_per_class(detections: DataFrame) -> DataFrame:
    """Return each class's exact row count and approximate distinct source, frame and id counts."""
    by_class = detections.filter(has_class()).groupBy("class_name")
    return by_class.agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(_distinct_sketch("source_id")).alias("approx_sources"),
        hll_sketch_estimate(_distinct_sketch(*FRAME_KEY)).alias("approx_frames"),
        hll_sketch_estimate(_distinct_sketch("detection_id")).alias("approx_ids"),
    )


def box_quantiles_by_class(detections: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of confidence and box size for each class."""

    def summarize_metric(metric: str) -> Column:
        values = col(metric).cast("double")
        quantiles = percentile_approx(
            values, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )

    by_class = detections.filter(has_class()).groupBy("class_name")
    summaries = by_class.agg(
        array(*map(summarize_metric, BOX_METRICS)).alias("metrics")
    )
    return summaries.select("class_name", inline("metrics")).filter("value_count > 0")


def heavy_hitter_sources(detections: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the sources that account for at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, including every heavy
    hitter. A second scan counts only those, so no stage shuffles a row per source.
    """
    valid_detections = detections.filter(has_class() & not_null("source_id"))
    sketch = valid_detections.freqItems(["source_id"], min_share / 2)
    candidates = broadcast(
        sketch.select(explode("source_id_freqItems").alias("candidate"))
    )
    source = col("source_id")
    candidate = col("candidate")
    joined = valid_detections.join(candidates, source == candidate, "left")
    counts = joined.groupBy(candidate.alias("source_id")).count()
    summary = counts.agg(
        collect_list(struct(source, col("count").alias("approx_rows"))).alias(
            "candidates"
        ),
        F.sum("count").alias("total_rows"),
    )
    is_heavy_hitter = source.isNotNull() & (
        expr("approx_rows / total_rows") >= min_share
    )
    return summary.select(inline("candidates"), "total_rows").filter(is_heavy_hitter)


def daily_source_sketches(detections: DataFrame) -> DataFrame:
    """Return a row count and a bounded-size sketch of distinct sources per class and load date."""
    valid_detections = detections.filter(has_class() & not_null("source_id"))
    return valid_detections.groupBy(
        "class_name", col("loaded_at").cast("date").alias("load_day")
    ).agg(count("*").alias("day_rows"), _distinct_sketch("source_id").alias("sources"))


def weekly_sources(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct sources per class, using only daily sketches."""
    age = explode(sequence(lit(0), lit(6)))
    exploded = daily_sketches.withColumn("age", age).withColumn(
        "load_day", date_add("load_day", "age")
    )

    def get_current_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    estimates = exploded.groupBy("class_name", "load_day").agg(
        get_current_day_value(col("day_rows")).alias("day_rows"),
        get_current_day_value(hll_sketch_estimate("sources")).alias(
            "approx_day_sources"
        ),
        hll_sketch_estimate(hll_union_agg("sources")).alias("approx_week_sources"),
    )
    return estimates.filter(not_null("day_rows"))
