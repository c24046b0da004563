"""Pack document pieces into training sequences using best-two-fit bin packing."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from framelake.llm.columns import unique_column_name
from framelake.scratch import materialize

PIECES_PER_POOL = 16_384
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class _UnpackedItems:
    """Items that have not been packed yet, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._lengths: list[int] = []
        self._items: dict[int, list[int]] = {}
        for item in reversed(range(len(lengths))):
            self.put(lengths[item], item)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def put(self, length: int, item: int) -> None:
        if length not in self._items:
            insort(self._lengths, length)
        self._items.setdefault(length, []).append(item)

    def take(self, length: int) -> int:
        item = self._items[length].pop()
        if not self._items[length]:
            del self._items[length], self._lengths[bisect_left(self._lengths, length)]
        return item

    def longest_within(self, capacity: int) -> int | None:
        n_fitting = bisect_right(self._lengths, capacity)
        return self._lengths[n_fitting - 1] if n_fitting else None

    def tightest_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill ``capacity``; empty if no pair fits."""
        lengths, best = self._lengths, ()
        low, high = 0, bisect_right(lengths, capacity) - 1
        while low <= high and sum(best) < capacity:
            if lengths[low] + lengths[high] > capacity:
                high = bisect_right(lengths, capacity - lengths[low]) - 1
                continue
            has_two_items = low < high or len(self._items[lengths[low]]) > 1
            if has_two_items and lengths[low] + lengths[high] > sum(best):
                best = (lengths[high], lengths[low])
            low += 1
        return best


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of item indices (Friesen and Langston, 1991). Ties go to the earlier item.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    by the best-fitting pair of unpacked items, if that leaves less unused capacity.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens doesn't fit a sequence of {capacity}"
        )
    unpacked = _UnpackedItems(lengths)
    while unpacked:
        items, remaining = [], capacity
        while (length := unpacked.longest_within(remaining)) is not None:
            items.append(unpacked.take(length))
            remaining -= length
        # Skip single-item bins: an item that fits with no other needs its own bin anyway.
        if remaining and len(items) > 1:
            shortest = lengths[items[-1]]
            pair = unpacked.tightest_pair(remaining + shortest)
            if sum(pair) > shortest:
                replacements = [unpacked.take(length) for length in pair]
                unpacked.put(shortest, items.pop())
                items += replacements
        yield items


def pack_pieces(
    pieces: DataFrame, max_tokens: int, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, based on its ``length``.

    Pieces are hash-partitioned into pools of about ``pieces_per_pool``, so each pool matches the
    corpus length distribution, fits in one task, and leaves about one sequence partially filled.
    The partition key is a materialized row id, so no id, source or length can cause skew, and a
    retried task produces the same sequences.

    Other columns are shuffled with each piece, so drop ``ids`` first if only the layout is needed.
    Duplicate rows are packed individually, a null length counts as zero, and empty input produces
    no sequences.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    pieces = pieces.drop(*placement_schema.names)
    row_id_col = unique_column_name(pieces, "_row")
    pool_col = unique_column_name(pieces, "_pool")
    indexed = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    n_pools = max(math.ceil(indexed.count() / pieces_per_pool), 1)

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(row_id_col).drop_columns([row_id_col, pool_col])
        lengths = table["length"].fill_null(0).to_pylist()
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_index, items in enumerate(best_two_fit(lengths, max_tokens)):
            sequence_id = bin_index * n_pools + key[0].as_py()
            offset = 0
            for item in items:
                sequence_ids[item], offsets[item] = sequence_id, offset
                offset += lengths[item]
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    pooled = indexed.withColumn(pool_col, pmod(xxhash64(row_id_col), lit(n_pools)))
    return pooled.groupBy(pool_col).applyInArrow(
        pack_pool, StructType([*indexed.drop(row_id_col).schema, *placement_schema])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, ``n_tokens`` and ``boundaries`` (piece start offsets)."""
    members = sort_array(collect_list(struct("offset", "ids"))).alias("members")
    sequences = packed.groupBy("sequence_id").agg(
        members, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("members.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    boundaries = col("members.offset").alias("boundaries")
    return sequences.select("sequence_id", ids.alias("ids"), "n_tokens", boundaries)
