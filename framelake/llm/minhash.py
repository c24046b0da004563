"""Compact document fingerprints using one-permutation MinHash in native Spark expressions.

Based on Li, Owen and Zhang (2012), with the optimal densification of Shrivastava (2017) and the
b-bit estimator of Li and König (2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from framelake.llm.columns import WORD, let, text_or_empty, with_struct_fields

# Sort keys store the bin index above this many hash bits. Hashes are odd and bin markers are even.
_HASH_BITS = 48
_QUICK_PROBES = 8


def _index_range(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _is_marker(key: Column) -> Column:
    return key.bitwiseAND(1) == 0


@dataclass(frozen=True)
class MinHash:
    """Builds ``bins * bits``-bit fingerprints to estimate Jaccard similarity of word shingles."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bins not in [2**power for power in range(6, 15)]:
            raise ValueError("bins must be a power of two from 64 to 16384")
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two up to 32")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of a text as an array of 64-bit words.

        Case and whitespace are normalized. A text shorter than a shingle counts as a single
        shingle, so all null and blank texts get the same fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
        steps = (
            self._sorted_keys,
            self._bin_minima,
            self._densified_bits,
            self._packed,
        )
        return reduce(let, steps, words)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null.

        The estimate corrects for chance collisions caused by storing only a few bits per bin.
        """
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def add_mismatched_bins(acc: Column, xor_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(xor_word, shift) for shift in range(self.bits)
            )
            any_bit_set = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return acc + bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        xor_words = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        n_mismatches = aggregate(xor_words, lit(0), add_mismatched_bins)
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _sorted_keys(self, words: Column) -> Column:
        """Hash each shingle once and sort the hashes together with the bin start markers."""

        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(words, start + offset) for offset in range(self.shingle_words)
            )
            return (
                xxhash64(*shingle)
                .bitwiseAND((self.bins << _HASH_BITS) - 1)
                .bitwiseOR(1)
            )

        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        markers = sequence(lit(0), lit(self.bins << _HASH_BITS), lit(1 << _HASH_BITS))
        return sort_array(concat(markers, transform(starts, hash_shingle)))

    @staticmethod
    def _bin_minima(keys: Column) -> Column:
        """Return each bin's minimum hash (the key after its marker), or null for an empty bin."""
        after_marker = F.filter(keys, lambda _, i: _is_marker(get(keys, i - 1)))
        return transform(after_marker, lambda key: when(~_is_marker(key), key))

    def _densified_bits(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudo-random probe sequence."""

        def find_first_non_empty(probe_seed: Column) -> Column:
            start = probe_seed.bitwiseAND(self.bins - 1)
            stride = shiftrightunsigned(probe_seed, 32).bitwiseOR(1)

            def probe(acc: Column, attempt: Column) -> Column:
                probe_index = (start + attempt * stride).bitwiseAND(self.bins - 1)
                return coalesce(acc, get(minima, probe_index.cast("int")))

            # F.aggregate can't short-circuit, so try a short probe sequence first.
            initial = lit(None).cast("long")
            results = (
                aggregate(_index_range(n), initial, probe)
                for n in (_QUICK_PROBES, self.bins)
            )
            return coalesce(*results)

        def compute_bin_bits(minimum: Column, bin_index: Column) -> Column:
            filled = coalesce(minimum, let(xxhash64(bin_index), find_first_non_empty))
            # Salt with the bin index so that copies of the same minimum collide independently.
            return xxhash64(filled, bin_index).bitwiseAND((1 << self.bits) - 1)

        return transform(minima, compute_bin_bits)

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_word(word_index: Column) -> Column:
            return aggregate(
                F.slice(values, word_index * bins_per_word + 1, bins_per_word),
                lit(0).cast("long"),
                lambda acc, value: shiftleft(acc, self.bits).bitwiseOR(value),
            )

        return transform(_index_range(self.bins // bins_per_word), pack_word)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))


def with_fingerprint(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    text_col: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each full text as column ``name``, overwriting it if it exists.

    No shuffle is required. Identical texts get identical fingerprints, null text is treated as
    empty, and all rows and other columns are preserved.
    """
    return with_struct_fields(
        docs, struct(scheme.fingerprint(text_or_empty(text_col))), [name]
    )
