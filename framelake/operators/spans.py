"""Merge nearby spans ("gaps and islands") without sorting a whole timeline in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    sequence,
    when,
)

BLOCK_LENGTH = 1024

# Maps each measure column to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
Aggregations = Mapping[str, Callable[[str], Column]]


def _merge_spans_within_groups(
    spans: DataFrame, keys: list[str], max_gap: int, measures: Aggregations
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("_breaks", col("first") - prev_max_end > max_gap)
    numbered = flagged.withColumn("_island", count_if("_breaks").over(window))
    aggregations = {"first": F.min, "last": F.max, **measures}
    by_island = numbered.groupBy(*keys, "_island")
    return by_island.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    ).drop("_island")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Aggregations,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Merge the spans of each key that overlap or are at most ``max_gap`` apart.

    A span is the inclusive integer range from ``first`` to ``last``. Spans are merged within
    fixed-size blocks; then boundary spans, at most two per block, are merged across blocks.
    """
    first = col("first").cast("long")
    last = col("last").cast("long")
    block = col("_block")
    first_block = floor(first / block_length)
    block_start = block * block_length
    block_end = block_start + (block_length - 1)
    blocks = explode(sequence(first_block, floor(last / block_length)))
    clipped_spans = spans.withColumn("_block", blocks).withColumns(
        {
            "first": greatest(first, block_start),
            "last": least(last, block_end),
            **{name: when(block == first_block, col(name)) for name in measures},
        }
    )
    block_keys = [*keys, "_block"]
    merged_per_block = _merge_spans_within_groups(
        clipped_spans, block_keys, max_gap, measures
    )
    is_interior = (first - block_start >= max_gap) & (block_end - last >= max_gap)
    regrouped = merged_per_block.withColumn("_block", when(is_interior, block))
    return _merge_spans_within_groups(regrouped, block_keys, max_gap, measures).drop(
        "_block"
    )


def merge_points(
    points: DataFrame,
    keys: Sequence[str],
    position_col: str,
    max_gap: int,
    measures: Aggregations,
) -> DataFrame:
    """Apply ``merge_spans``, treating each row as a single-point span at ``position_col``."""
    spans = points.withColumns({"first": col(position_col), "last": col(position_col)})
    return merge_spans(spans, keys, max_gap, measures)
