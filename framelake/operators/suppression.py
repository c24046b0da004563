"""Greedy non-maximum suppression (NMS) of duplicate detections.

An overlap join finds the boxes with a higher-ranked overlapping neighbor (the ``rival`` column),
and only those are resolved sequentially. Two optimizations keep very large frames tractable
without changing the result. First, boxes are processed in *tiers* of increasing size, highest
confidence first. Each tier's kept boxes suppress lower-ranked boxes before those are compared with
each other, as do the local maxima within a tier. This avoids generating every pair in a cluster of
near-duplicates. Second, boxes are resolved in *blocks* distributed across tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    greatest,
    lit,
    log,
    struct,
    to_json,
)

from framelake.functions.geometry import integer_corners
from framelake.operators.ranking import (
    first_per_group,
    with_ordered_id,
    with_rank_in_group,
)
from framelake.operators.spatial_join import (
    overlap_semi_join,
    iou_margin,
    overlapping_pairs,
)
from framelake.schema import CORNERS, FRAME_KEY, RAW_BOX_KEY
from framelake.scratch import materialize

FIRST_TIER_BOXES = 512
TIER_GROWTH = 8
BLOCK_BOXES = 4096

_GROUP_KEY = ["run_id", *FRAME_KEY, "class_id"]
_BOX_KEY = [*_GROUP_KEY, "box_index"]
_LOST, _UNKNOWN, _KEPT = range(3)


def _suppresses(suppressor: str, target: str, max_iou: Fraction) -> Column:
    """Test whether join alias ``suppressor`` outranks ``target`` with IoU above ``max_iou``."""
    tiebreaker = f"{suppressor}.box_index < {target}.box_index"
    higher, equal = (f"{suppressor}.confidence {op} {target}.confidence" for op in ">=")
    return expr(f"{higher} OR ({equal} AND {tiebreaker})") & (iou_margin(max_iou) > 0)


def _find_conflicts(
    neighbors: DataFrame, boxes: DataFrame, max_iou: Fraction
) -> DataFrame:
    """Pair each ``box`` with every higher-ranked ``rival`` where IoU exceeds ``max_iou``."""
    pairs = overlapping_pairs(neighbors, boxes, _GROUP_KEY).filter(
        _suppresses("a", "b", max_iou)
    )
    return pairs.select(
        struct(*_GROUP_KEY).alias("frame"),
        col("b.box_index").alias("box"),
        col("b.confidence").alias("score"),
        col("b.block").alias("block"),
        col("a.box_index").alias("rival"),
        col("a.confidence").alias("rival_score"),
        col("a.block").alias("rival_block"),
    )


def _resolve_box_states(
    box_idx: np.ndarray, neighbor_idx: np.ndarray, boxes: int
) -> np.ndarray:
    """Compute the box state array from conflicts given as (box, neighbor) indices into it.

    The ``boxes`` box slots are followed by three sentinel slots, one per state, for neighbors
    resolved elsewhere. A box is suppressed once any neighbor is kept and is kept once all are
    suppressed, so its state is the inverse of their maximum state.
    """
    states = np.r_[np.full(boxes, _UNKNOWN), _LOST, _UNKNOWN, _KEPT]
    while box_idx.size:
        starts = np.flatnonzero(np.diff(box_idx, prepend=-1))
        states[box_idx[starts]] = _KEPT - np.maximum.reduceat(
            states[neighbor_idx], starts
        )
        is_unresolved = states[box_idx] == _UNKNOWN
        if is_unresolved.all():
            break
        box_idx = box_idx[is_unresolved]
        neighbor_idx = neighbor_idx[is_unresolved]
    return states


def _resolve_batch(conflicts: pa.Table) -> pa.RecordBatch:
    """Return one result per box. Expects complete blocks, with highest-ranked neighbors first."""
    block_ids = (
        conflicts["block_name"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    box_keys, neighbor_keys = (
        (block_ids.astype(int) << 32) + conflicts[c].to_numpy()
        for c in ("box", "rival")
    )
    is_box_start = np.r_[True, box_keys[1:] != box_keys[:-1]]
    starts = np.flatnonzero(is_box_start)
    box_idx = np.cumsum(is_box_start) - 1

    # A neighbor in the same block that has no conflict of its own is kept.
    local_idx = (
        pc.index_in(neighbor_keys, pa.array(box_keys[starts]))
        .fill_null(len(starts) + _KEPT)
        .to_numpy()
    )
    is_local = pc.equal(conflicts["rival_block"], conflicts["block"]).to_numpy()
    prior_states = (
        pc.if_else(conflicts["rival_kept"], _KEPT, _LOST).fill_null(_UNKNOWN).to_numpy()
    )
    neighbor_idx = np.where(
        is_local & (prior_states == _UNKNOWN), local_idx, len(starts) + prior_states
    )
    states = _resolve_box_states(box_idx, neighbor_idx, len(starts))

    candidate_rows = np.where(
        states[neighbor_idx] == _LOST, len(box_keys) - 1, np.arange(len(box_keys))
    )
    top_rows = np.minimum.reduceat(candidate_rows, starts)
    box_states = states[: len(starts)]
    results = {
        "frame": conflicts["frame"].take(starts).combine_chunks(),
        "box": conflicts["box"].take(starts).combine_chunks(),
        "kept": pa.array(box_states == _KEPT, mask=box_states == _UNKNOWN),
        "suppressed_by": conflicts["rival"].take(top_rows).combine_chunks(),
        "final": (box_states == _KEPT) | (states[neighbor_idx[top_rows]] == _KEPT),
    }
    return pa.record_batch(results)


def _resolve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve blocks in bulk, buffering the last one since it may continue in the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        block_names = batch["block_name"]
        if last_block_start := pc.index(block_names, block_names[-1]).as_py():
            yield _resolve_batch(
                pa.Table.from_batches([*buffered, batch[:last_block_start]])
            )
            buffered = []
        buffered.append(batch[last_block_start:])
    if buffered:
        yield _resolve_batch(pa.Table.from_batches(buffered))


def _resolve_until_converged(conflicts: DataFrame) -> Iterator[DataFrame]:
    """Resolve each block, propagating results between a frame's blocks until all are final.

    A typical frame fits in one block and converges in one pass.
    """
    frame_type = conflicts.schema["frame"].dataType.simpleString()
    schema = (
        f"frame {frame_type}, box int, kept boolean, suppressed_by int, final boolean"
    )
    sort_keys = ["frame", "block", desc("score"), "box", desc("rival_score"), "rival"]
    pending = conflicts.withColumn("rival_kept", lit(None).cast("boolean"))
    while True:
        sorted_conflicts = pending.repartition("frame", "block").sortWithinPartitions(
            *sort_keys
        )
        keyed = sorted_conflicts.withColumn(
            "block_name", to_json(struct("frame", "block"))
        )
        results = materialize(keyed.mapInArrow(_resolve_blocks, schema))
        yield results.filter("final")
        unresolved_boxes = results.filter("NOT final")
        if unresolved_boxes.isEmpty():
            return
        neighbor_states = results.selectExpr(
            "frame", "box AS rival", "kept", "true AS contested"
        )
        unresolved_conflicts = pending.join(
            unresolved_boxes, ["frame", "box"], "left_semi"
        )
        joined = unresolved_conflicts.join(neighbor_states, ["frame", "rival"], "left")
        neighbor_kept = expr("coalesce(rival_kept, IF(contested, kept, true))")
        pending = materialize(
            joined.withColumn("rival_kept", neighbor_kept).drop("kept", "contested")
        )


def _suppressed_within(boxes: DataFrame, max_iou: Fraction) -> DataFrame:
    """Run NMS within ``boxes`` and return the suppressed boxes with ``suppressed_by``."""
    pass_results = _resolve_until_converged(_find_conflicts(boxes, boxes, max_iou))
    results = reduce(DataFrame.union, pass_results)
    return results.filter("NOT kept").selectExpr(
        "frame.*", "box AS box_index", "suppressed_by"
    )


def _suppressed_by_kept_boxes(
    kept_boxes: DataFrame, boxes: DataFrame, max_iou: Fraction
) -> DataFrame:
    """Return the boxes suppressed by any of ``kept_boxes``, with ``suppressed_by``."""
    conflicts = _find_conflicts(kept_boxes, boxes, max_iou)
    top_conflicts = first_per_group(
        conflicts, ["frame", "box"], [desc("rival_score"), "rival"]
    )
    return materialize(
        top_conflicts.selectExpr(
            "frame.*", "box AS box_index", "rival AS suppressed_by"
        )
    )


def _suppressed_by_local_maxima(boxes: DataFrame, max_iou: Fraction) -> DataFrame:
    """Return boxes suppressed by a box with no higher-ranked neighbor, e.g. its near-duplicates."""
    non_maxima = overlap_semi_join(
        boxes, boxes, _GROUP_KEY, _suppresses("b", "a", max_iou)
    )
    return _suppressed_by_kept_boxes(
        materialize(boxes.join(non_maxima, _BOX_KEY, "left_anti")), boxes, max_iou
    )


def _with_tier_and_block(
    boxes: DataFrame, first_tier_boxes: int, block_boxes: int
) -> DataFrame:
    """Assign ``tier`` and ``block`` by rank. Small groups get one of each and skip the sort."""
    large_groups = materialize(
        boxes.groupBy(*_GROUP_KEY).count().filter(col("count") > first_tier_boxes)
    )
    with_defaults = boxes.selectExpr("*", "0 AS tier", "0 AS block")
    if large_groups.isEmpty():
        return with_defaults
    sort_keys = [*_GROUP_KEY, desc("confidence"), "box_index"]
    ordered = with_ordered_id(
        boxes.join(large_groups, _GROUP_KEY, "left_semi"), sort_keys, "place"
    )
    rank = col("rank")
    tier = greatest(ceil(log(float(TIER_GROWTH), rank / first_tier_boxes)), lit(0))
    ranked = with_rank_in_group(ordered, _GROUP_KEY, "place", "rank")
    tiered = ranked.select(*boxes.columns, tier, ceil(rank / block_boxes))
    return materialize(
        with_defaults.join(large_groups, _GROUP_KEY, "left_anti").union(tiered)
    )


def _suppress_by_tier(pending: DataFrame, max_iou: Fraction) -> Iterator[DataFrame]:
    for tier in count():
        current = pending.filter(col("tier") == tier)
        remaining = pending.filter(col("tier") > tier)
        if tier:
            # Defer pruned boxes to the cross-tier step, which finds their top-ranked kept neighbor.
            pruned = _suppressed_by_local_maxima(current, max_iou)
            remaining = remaining.unionByName(
                current.join(pruned, _BOX_KEY, "left_semi")
            )
            current = current.join(pruned, _BOX_KEY, "left_anti")
        suppressed_in_tier = _suppressed_within(current, max_iou)
        yield suppressed_in_tier
        if remaining.isEmpty():
            return
        suppressed_remaining = _suppressed_by_kept_boxes(
            current.join(suppressed_in_tier, _BOX_KEY, "left_anti"), remaining, max_iou
        )
        yield suppressed_remaining
        pending = materialize(
            remaining.join(suppressed_remaining, _BOX_KEY, "left_anti")
        )


def suppress_overlaps(
    boxes: DataFrame,
    max_iou: Fraction = Fraction(1, 2),
    first_tier_boxes: int = FIRST_TIER_BOXES,
    block_boxes: int = BLOCK_BOXES,
) -> DataFrame:
    """Apply greedy NMS and return ``kept`` and ``suppressed_by`` for every raw box.

    Within a run, frame and class, a box is suppressed by the highest-ranked kept box whose IoU with
    it exceeds ``max_iou``. The tier and block sizes only affect performance, never the result.
    """
    required_cols = (*_BOX_KEY, "confidence", *CORNERS)
    distinct_boxes = materialize(
        boxes.withColumns(integer_corners()).select(*required_cols).distinct()
    )
    tiered = _with_tier_and_block(distinct_boxes, first_tier_boxes, block_boxes)
    suppressed = reduce(DataFrame.union, _suppress_by_tier(tiered, max_iou))
    return distinct_boxes.join(suppressed, _BOX_KEY, "left").selectExpr(
        *RAW_BOX_KEY, "class_id", "suppressed_by IS NULL AS kept", "suppressed_by"
    )
