"""A hierarchical index of 64-bit fingerprints in Gray code order (Tang et al., EDBT 2015).

Fingerprints adjacent in Gray code order share many bits. The tree is built bottom-up by factoring
the common bits of each group of adjacent nodes into a parent. A search accumulates Hamming distance
as it descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


@dataclass
class _Level:
    """The nodes at one tree level. ``mask`` marks bits fixed by a node but not by its ancestors."""

    pattern: np.ndarray
    mask: np.ndarray
    first_leaf: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None

    def factor_out(self, starts: np.ndarray) -> "_Level":
        """Move each node group's common bits into a new parent. Groups begin at ``starts``."""
        sizes = np.diff(starts, append=len(self.mask))
        ones = np.bitwise_and.reduceat(self.pattern & self.mask, starts)
        zeros = np.bitwise_and.reduceat(~self.pattern & self.mask, starts)
        self.mask = self.mask & ~np.repeat(ones | zeros, sizes)
        return _Level(ones, ones | zeros, self.first_leaf[starts], starts, sizes)


class GrayIndex:
    """A fingerprint index with one tree per bucket. ``codes`` holds fingerprints in leaf order."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        self.codes = codes[np.lexsort((gray_rank(codes), buckets))]
        sizes = np.unique(buckets, return_counts=True)[1]
        self._root_of = np.repeat(np.arange(len(sizes)), sizes)
        self._levels = [
            _Level(self.codes, ~np.zeros_like(codes), np.arange(len(codes)))
        ]
        while sizes.max(initial=1) > 1:
            offsets_in_bucket = _concat_ranges(np.zeros_like(sizes), sizes)
            starts = np.flatnonzero(offsets_in_bucket % FAN_OUT == 0)
            self._levels.append(self._levels[-1].factor_out(starts))
            sizes = -(-sizes // FAN_OUT)

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of leaf index pairs within Hamming distance ``max_distance``.

        Each pair consists of a leaf and an earlier leaf in the same bucket.
        """
        leaves = np.arange(len(self.codes))
        stack = [
            (
                len(self._levels) - 1,
                leaves,
                self._root_of,
                np.zeros(len(leaves), np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            level = self._levels[height]
            diff_bits = (self.codes[queries] ^ level.pattern[nodes]) & level.mask[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            is_candidate = (distances <= max_distance) & (
                level.first_leaf[nodes] < queries
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield queries, nodes
                continue
            for start in range(0, len(nodes), _VISIT_BATCH_SIZE):
                batch = slice(start, start + _VISIT_BATCH_SIZE)
                sizes = level.n_children[nodes[batch]]
                children = _concat_ranges(level.first_child[nodes[batch]], sizes)
                child_queries = np.repeat(queries[batch], sizes)
                partial_distances = np.repeat(distances[batch], sizes)
                stack.append((height - 1, child_queries, children, partial_distances))
