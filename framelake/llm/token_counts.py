"""Compute exact token counts without shuffling texts or pre-tokens.

A text's count is the sum of the token lengths of its pre-tokens. Lengths are looked up in a broadcast
table of frequent pre-tokens, then in the worker's cache, falling back to the tokenizer on a miss.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from framelake.llm.columns import text_or_empty
from framelake.llm.pre_tokens import get_special_tokens, split_pre_tokens
from framelake.llm.vocabulary import Encoder, GenerationalCache, read_tokenizer_json
from framelake.llm.workers import (
    as_list,
    broadcast_worker_singleton,
    sum_by_group,
    text_slices,
    with_text_results,
)

TABLE_ENTRIES = 1 << 17
_MAX_ENTRY_BYTES = 64
_ONE_PRE_TOKEN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SUMMARIES_PER_MERGE = 16
_SUMMARY_SCHEMA = "tallies array<struct<pre_token: string, count: long>>"


class TokenLengthTable:
    """An open-addressing hash table that maps a pre-token's 64-bit hash to its token count.

    Each slot takes nine bytes, and the load factor is at most 0.5.
    """

    def __init__(self, pre_tokens: Sequence[str] = (), lengths: Sequence[int] = ()):
        size = 1 << (2 * len(pre_tokens) - 1).bit_length()
        self._keys = np.zeros(size, np.uint64)
        self._lengths = np.zeros(size, np.uint8)
        for key, length in zip(self._hashes(pre_tokens).tolist(), lengths):
            slot = key % size
            while self._lengths[slot]:
                slot = (slot + 1) % size
            self._keys[slot], self._lengths[slot] = key, length

    def lookup(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = self._hashes(pre_tokens)
        size = len(self._keys)
        lengths = np.zeros(len(keys), np.int64)
        pending, slots = np.arange(len(keys)), keys % size
        while pending.size:
            is_hit = self._keys[slots] == keys[pending]
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            is_collision = ~is_hit & (self._lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % size
        return lengths

    @staticmethod
    def _hashes(pre_tokens: Sequence[str]) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, pre_tokens)), np.uint64
        )


def _summarize(
    partial_counts: Iterable[pa.Table], entries: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the approximate top ``entries`` pre-tokens, buffering a few times that many."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        by_pre_token = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
        totals = by_pre_token.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.take(pc.top_k_unstable(totals["count"], entries)).combine_chunks()

    buffer: list[pa.Table] = []
    for counts in partial_counts:
        buffer += [counts] if counts.num_rows else []
        if sum(table.num_rows for table in buffer) > 4 * entries:
            buffer = [merge_top_k(buffer)]
    if buffer:
        top_k = merge_top_k(buffer).to_struct_array().combine_chunks()
        yield pa.record_batch(
            {"tallies": pa.ListArray.from_arrays([0, len(top_k)], top_k)}
        )


def build_token_length_table(
    docs: DataFrame,
    tokenizer_file: str,
    entries: int = TABLE_ENTRIES,
    text_col: str = "text",
) -> TokenLengthTable:
    """Build a token length table for approximately the ``entries`` most frequent pre-tokens in ``docs``.

    Each task reduces its texts to one bounded summary row, and a tree aggregation merges the rows.
    The table only speeds up counting, so one built from another corpus gives the same counts.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    special_tokens = get_special_tokens(tokenizer_json)

    def count_pre_tokens(texts: pa.StringArray) -> pa.Table:
        pre_tokens = split_pre_tokens(texts, special_tokens).values
        counts = np.bincount(
            pre_tokens.indices.to_numpy(), minlength=len(pre_tokens.dictionary)
        )
        is_short = pc.less_equal(
            pc.binary_length(pre_tokens.dictionary), _MAX_ENTRY_BYTES
        )
        return pa.table({"pre_token": pre_tokens.dictionary, "count": counts}).filter(
            is_short
        )

    def summarize_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (texts for batch in batches for texts in text_slices(batch.column(0)))
        return _summarize(map(count_pre_tokens, slices), entries)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.values for batch in batches for row in batch["tallies"])
        return _summarize(map(pa.Table.from_struct_array, rows), entries)

    summaries_df = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        summarize_texts, _SUMMARY_SCHEMA
    )
    n_partitions = summaries_df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _SUMMARIES_PER_MERGE)
        summaries_df = summaries_df.repartition(n_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    merged_rows = summaries_df.select("tallies.pre_token").collect()
    top_k = [pre_token for (pre_tokens,) in merged_rows for pre_token in pre_tokens]
    return TokenLengthTable(
        top_k, _TwoTierCounter(tokenizer_json, TokenLengthTable()).lengths(top_k)
    )


class _TwoTierCounter:
    """A per-worker token counter that reuses its lookup table and cache across tasks."""

    def __init__(self, tokenizer_json: str, table: TokenLengthTable):
        self._specials = get_special_tokens(tokenizer_json)
        self._table = table
        self._encoder = Encoder(tokenizer_json)
        self._cache = GenerationalCache(self._encoded_length)

    def _encoded_length(self, pre_token: str) -> int:
        if _ONE_PRE_TOKEN.fullmatch(pre_token):
            return len(self._encoder.pre_token_ids(pre_token))
        return len(self._encoder.text_ids(pre_token))

    def lengths(self, pre_tokens: list[str]) -> np.ndarray:
        lengths = self._table.lookup(pre_tokens)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = [
            self._cache[pre_tokens[index]] for index in miss_indices.tolist()
        ]
        return lengths

    def count(self, texts: pa.StringArray) -> np.ndarray:
        pre_tokens, text_indices, n_specials = split_pre_tokens(texts, self._specials)
        lengths = self.lengths(as_list(pre_tokens.dictionary))[
            pre_tokens.indices.to_numpy()
        ]
        return sum_by_group(text_indices, lengths, len(texts)) + n_specials


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    table: TokenLengthTable | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (byte-level BPE token count).

    No special tokens are added, those already in a text count as one token each, and nothing is
    truncated. If ``table`` is omitted, ``build_token_length_table`` builds one in an extra pass
    over ``docs``.

    Null and empty texts have zero counts. All rows and other columns are preserved, and the two
    result columns overwrite inputs of the same name.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    table = table or build_token_length_table(docs, tokenizer_file, text_col=text_col)
    get_counter = broadcast_worker_singleton(
        docs.sparkSession, lambda: _TwoTierCounter(tokenizer_json, table)
    )

    def compute_counts(texts: pa.StringArray) -> pa.StructArray:
        columns = {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": get_counter().count(texts),
        }
        return pa.record_batch(columns).to_struct_array()

    return with_text_results(
        docs, text_col, compute_counts, "n_bytes long, n_tokens long"
    )
