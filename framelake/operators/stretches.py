"""Link bounding boxes across frames with a single shuffle.

Whether two boxes are linked depends only on a few nearby frames. Each video and class is therefore
partitioned into short frame blocks (the ``stretch`` column), padded with frames from adjacent
blocks. A task links many blocks at once with vectorized operations. Box pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from framelake.operators.components import union_find
from framelake.operators.tracks import TIMELINE_KEY
from framelake.schema import CHANNELS, CORNERS, ddl

if TYPE_CHECKING:
    from framelake.operators.identities import TrackingRules

STRETCH_FRAMES = 128
# A frame block with more boxes than this may have too many pairs for one task.
MAX_STRETCH_BOXES = 16_384
MAX_PAIRS_PER_BATCH = 1 << 18
_LINK_SCHEMA = "original bigint, is_doubtful boolean, piece bigint, next_piece bigint"


def _frame_block_index(frame_offset: int = 0) -> Column:
    return floor((col("frame_number").cast("bigint") + frame_offset) / STRETCH_FRAMES)


def find_skewed_timelines(boxes: DataFrame) -> DataFrame:
    """Return each video and class with a frame block too large for ``link_in_frame_blocks``."""
    block_counts = boxes.groupBy(*TIMELINE_KEY, _frame_block_index()).count()
    return (
        block_counts.filter(col("count") > MAX_STRETCH_BOXES)
        .select(*TIMELINE_KEY)
        .distinct()
    )


def _block_start_mask(boxes: pa.Table) -> np.ndarray:
    changes = (
        pc.not_equal(boxes[key][1:], boxes[key][:-1])
        for key in (*TIMELINE_KEY, "stretch")
    )
    return np.append(True, np.any([change.to_numpy() for change in changes], axis=0))


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no frame block is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        boxes = pa.Table.from_batches([*buffered, batch])
        if last_block_start := np.flatnonzero(_block_start_mask(boxes))[-1]:
            yield boxes.slice(0, last_block_start)
        buffered = boxes.slice(last_block_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


class _FrameBlocks:
    """Boxes from complete frame blocks, indexed by row position and sorted by id within a block."""

    def __init__(self, boxes: pa.Table, rules: TrackingRules):
        self.boxes = boxes
        self.rules = rules
        self.size = len(boxes)
        self.corners = [boxes[name].to_numpy().astype(np.int64) for name in CORNERS]
        self.colors = [boxes[name].to_numpy().astype(float) for name in CHANNELS]
        # The frame counter jumps by more than max_step_frames between blocks to keep them separate.
        frame_deltas = np.diff(
            boxes["frame_number"].to_numpy().astype(np.int64), prepend=0
        )
        self.clock = np.where(
            _block_start_mask(boxes), rules.max_step_frames + 1, frame_deltas
        ).cumsum()

    def look_alikes(
        self, min_offset: int, max_offset: int, min_iou: float
    ) -> Iterator[tuple]:
        """Yield candidate matches as arrays of box indices ``a`` and ``b`` and their costs.

        ``b`` is ``min_offset`` to ``max_offset`` frames after ``a``. Pairs are yielded in order and
        in bounded batches, with all pairs for a given ``a`` in the same batch.
        """
        left, top, right, bottom = self.corners
        areas = (right - left) * (bottom - top)
        starts = np.searchsorted(self.clock, self.clock + min_offset)
        counts = np.searchsorted(self.clock, self.clock + max_offset, "right") - starts
        split_points = (
            np.flatnonzero(np.diff(counts.cumsum() // MAX_PAIRS_PER_BATCH)) + 1
        )
        for batch_indices in np.split(np.arange(self.size), split_points):
            pair_counts = counts[batch_indices]
            a = batch_indices.repeat(pair_counts)
            b = np.arange(a.size) + (
                starts[batch_indices] + pair_counts - pair_counts.cumsum()
            ).repeat(pair_counts)
            width = np.minimum(right[a], right[b]) - np.maximum(left[a], left[b])
            height = np.minimum(bottom[a], bottom[b]) - np.maximum(top[a], top[b])
            overlaps = (width > 0) & (height > 0) & (a != b)
            a, b, intersection = (
                a[overlaps],
                b[overlaps],
                width[overlaps] * height[overlaps],
            )
            iou = intersection / (areas[a] + areas[b] - intersection)
            distance = np.sqrt(sum((color[a] - color[b]) ** 2 for color in self.colors))
            color_cost = np.where(
                np.isnan(distance), 0.5, distance / self.rules.max_color_change
            )
            is_candidate = (iou >= min_iou) & (color_cost <= 1)
            yield a[is_candidate], b[is_candidate], (1 - iou + color_cost)[is_candidate]

    def twins(self) -> tuple[np.ndarray, np.ndarray]:
        """Find duplicate detections within each frame.

        Return whether each box has a duplicate, and the index of its first higher-ranked duplicate
        or -1. Higher confidence ranks first, with ties going to the lower index.
        """
        confidence = self.boxes["confidence"]
        conf_rank = np.unique(confidence.to_numpy(), return_inverse=True)[1]
        conf_rank[confidence.is_null().to_numpy()] = -1
        has_duplicate = np.zeros(self.size, bool)
        original = np.full(self.size, -1)
        for a, b, _ in self.look_alikes(0, 0, self.rules.min_double_iou):
            has_duplicate[a] = True
            outranked = (conf_rank[b] > conf_rank[a]) | (
                (conf_rank[b] == conf_rank[a]) & (b < a)
            )
            suppressed, first_indices = np.unique(a[outranked], return_index=True)
            original[suppressed] = b[outranked][first_indices]
        return has_duplicate, original

    def best_steps(
        self,
        min_offset: int,
        max_offset: int,
        is_suppressed: np.ndarray,
        frame_cost: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each box's lowest-cost match within the given frame offsets.

        Return the match's index or -1, and whether it is unambiguous: either the only candidate or
        cheaper than the second best by at least ``rules.min_lead``.
        """
        best_match = np.full(self.size, -1)
        is_unambiguous = np.zeros(self.size, bool)
        for a, b, cost in self.look_alikes(min_offset, max_offset, self.rules.min_iou):
            cost = cost + frame_cost * np.abs(self.clock[b] - self.clock[a])
            order = np.lexsort((cost, a))
            order = order[~(is_suppressed[a] | is_suppressed[b])[order]]
            box_indices, first_indices, match_counts = np.unique(
                a[order], return_index=True, return_counts=True
            )
            margin = np.diff(cost[order], append=0)[first_indices]
            best_match[box_indices] = b[order][first_indices]
            is_unambiguous[box_indices] = (match_counts == 1) | (
                margin >= self.rules.min_lead
            )
        return best_match, is_unambiguous

    def linked(self, frame_cost: int) -> pa.Table:
        """Return the boxes with their link columns, excluding padding rows."""
        max_step = self.rules.max_step_frames
        indices = np.arange(self.size)
        has_duplicate, original = self.twins()
        next_box, next_unambiguous = self.best_steps(
            1, max_step, original >= 0, frame_cost
        )
        prev_box, prev_unambiguous = self.best_steps(
            -max_step, -1, original >= 0, frame_cost
        )
        is_mutual = (next_box >= 0) & (prev_box[next_box] == indices)
        is_confident = (
            is_mutual
            & next_unambiguous
            & prev_unambiguous[next_box]
            & ~has_duplicate
            & ~has_duplicate[next_box]
        )
        is_ambiguous = ((next_box >= 0) | (prev_box >= 0)) & ~is_confident
        is_ambiguous[next_box[is_confident]] = False

        box_ids = self.boxes["box_id"].to_numpy()
        in_block = self.boxes["is_own"].to_numpy()
        has_next = in_block & (
            is_confident | (is_mutual & is_ambiguous & is_ambiguous[next_box])
        )
        has_next_in_block = has_next & in_block[next_box]
        links = {
            "original": pa.array(box_ids[original], mask=original < 0),
            "is_doubtful": is_ambiguous,
            "piece": box_ids[
                union_find(
                    indices[has_next_in_block], next_box[has_next_in_block], self.size
                )
            ],
            "next_piece": pa.array(
                box_ids[next_box], mask=has_next_in_block | ~has_next
            ),
        }
        columns = dict(zip(self.boxes.column_names, self.boxes.columns))
        return pa.table(columns | links).filter(in_block)


def link_in_frame_blocks(
    boxes: DataFrame, rules: TrackingRules, frame_cost: int
) -> DataFrame:
    """Link boxes one to one, marking ambiguous (``is_doubtful``) and duplicate (``original``) ones.

    ``piece`` identifies a tracklet, a chain of linked boxes within a frame block, by its first box
    id. If the track continues in another block, its last box points to the ``next_piece``. Each
    frame between two boxes adds ``frame_cost`` to their match cost.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _rebatch_by_block(batches):
            linked = _FrameBlocks(blocks, rules).linked(frame_cost)
            yield from linked.drop_columns(
                ["stretch", "is_own"]
            ).combine_chunks().to_batches()

    # Pad each block, because a link depends on both the preceding and the following match.
    max_step = rules.max_step_frames
    target_blocks = explode(
        sequence(_frame_block_index(-2 * max_step), _frame_block_index(max_step))
    )
    partitioned = boxes.withColumn("stretch", target_blocks).repartition(
        *TIMELINE_KEY, "stretch"
    )
    sorted_boxes = partitioned.sortWithinPartitions("stretch", "box_id")
    flagged = sorted_boxes.withColumn("is_own", col("stretch") == _frame_block_index())
    return flagged.mapInArrow(
        link_partition, f"{ddl(dict(boxes.dtypes))}, {_LINK_SCHEMA}"
    ).drop("confidence")
