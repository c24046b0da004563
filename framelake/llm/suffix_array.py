"""Find the maximal repeats of a sequence with a suffix array, using linear memory."""

from typing import NamedTuple

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 18


class Repeats(NamedTuple):
    """Start offsets and lengths of occurrences of maximal repeated substrings."""

    starts: np.ndarray
    lengths: np.ndarray

    def covered(self, size: int, min_length: int) -> np.ndarray:
        """Return a mask of length ``size`` marking positions in any span of at least ``min_length``."""
        long_enough = self.lengths >= min_length
        starts = self.starts[long_enough]
        start_counts = np.bincount(starts, minlength=size)
        end_counts = np.bincount(starts + self.lengths[long_enough], minlength=size)
        return np.cumsum(start_counts - end_counts) > 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. The last symbol must be unique.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, comparing twice as
    many symbols as the previous pass. Typical prose has almost no ties left after three passes.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    slots = np.arange(size)
    keys = symbols
    prefix_length = 1
    while slots.size:
        sort_indices = np.argsort(keys)
        suffixes = order[slots][sort_indices]
        keys = keys[sort_indices]
        order[slots] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _compute_lcp_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's longest common prefix (LCP) length, comparing in increasing strides."""
    lengths = np.zeros(len(left), np.int64)
    pending, stride = np.arange(len(left)), 1
    while pending.size:
        offsets = lengths[pending, None] + np.arange(stride)
        left_symbols = symbols.take(left[pending, None] + offsets, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[pending, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        pending = pending[~has_mismatch]
        stride = min(2 * stride, _COMPARISON_BATCH_SIZE // (pending.size + 1) + 1)
    return lengths


def maximal_repeats(symbols: np.ndarray) -> Repeats:
    """Return spans of maximal repeats that together cover every repeated substring.

    Suffixes that start with the same repeat form an LCP interval of the suffix array, whose depth
    is the LCP length of some adjacent pair in it. If that pair has different preceding symbols,
    the repeat cannot be extended left or right. Otherwise, a deeper interval starting one position
    earlier covers both spans, so their LCP is never computed.
    The last symbol must be unique.
    """
    order = suffix_array(symbols)
    first = symbols[order]
    preceding = symbols[order - 1]
    is_maximal = (first[:-1] == first[1:]) & (preceding[:-1] != preceding[1:])
    left = order[:-1][is_maximal]
    right = order[1:][is_maximal]
    lcp_lengths = 1 + _compute_lcp_lengths(symbols, left + 1, right + 1)
    return Repeats(np.r_[left, right], np.r_[lcp_lengths, lcp_lengths])
