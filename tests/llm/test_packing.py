import math
import random
import struct
import zlib
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from framelake.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from framelake.llm.pieces import token_pieces
from framelake.llm.queries import packed_sequences
from framelake.llm.recipe import COUNTING_TOKENIZER, PACKING_TOKENIZER
from framelake.llm.vocabulary import GenerationalCache, tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents_df,
    generate_text,
    make_documents_df_with_ids,
)


def expected_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def collect_and_validate_sequences(packed_rows, max_tokens):
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        key: list(rows)
        for key, rows in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    for rows in sequences.values():
        ends = [row.offset + row.length for row in rows]
        assert [row.offset for row in rows] == [0, *ends[:-1]] and ends[
            -1
        ] <= max_tokens
    return sequences


def test_best_two_fit_swaps_smallest_item_for_pair_to_save_a_bin():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [
        [lengths[index] for index in indices] for indices in best_two_fit(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 3, 3]]
    with pytest.raises(ValueError, match="doesn't fit"):
        list(best_two_fit([11], 10))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 30), max_size=25))
def test_bin_fill_matches_brute_force_pair_search(lengths):
    remaining = sorted(lengths, reverse=True)
    for indices in best_two_fit(lengths, 30):
        greedy, skipped = [], []
        for length in remaining:
            (greedy if sum(greedy) + length <= 30 else skipped).append(length)
        swap_fills = [
            sum(greedy[:-1]) + sum(pair)
            for pair in combinations(skipped, 2)
            if greedy[1:]
        ]
        best_fill = max(fill for fill in [sum(greedy), *swap_fills] if fill <= 30)
        assert sum(lengths[index] for index in indices) == best_fill
        for index in indices:
            remaining.remove(lengths[index])
    assert not remaining


def test_corpus_packing_is_lossless_and_near_optimal(spark, data_dir):
    packed_rows = packed_sequences(spark, data_dir).collect()
    pieces = expected_pieces(
        read_column_by_key(data_dir, "documents", "doc_id", "text").items(), 4096
    )
    assert_rows_equal(
        (row[:5] for row in packed_rows),
        ((*row[:4], zlib.crc32(row[4])) for row in pieces),
    )
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 4096)
    assert len(collect_and_validate_sequences(packed_rows, 4096)) <= min_sequences + 1


def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark):
    boundary_texts = [
        "a " * 63,
        "a " * 64,
        "x<|endoftext|>Y <|startoftext|>",
        generate_text(20_000),
    ]
    latin = " ".join(
        f"{char} a{char} {char}b {char}{char}." for char in map(chr, range(0x250))
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, latin]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces = token_pieces(
        make_documents_df_with_ids(spark, rows),
        tokenizer_path(PACKING_TOKENIZER),
        64,
        1,
    )
    with_conflicts = pieces.withColumns(
        {"_row": lit("mine"), "_pool": lit(7), "offset": lit("")}
    )
    packed = pack_pieces(with_conflicts, 64, pieces_per_pool=200)
    packed_rows = packed.collect()
    expected = ((*row, "mine", 7) for row in expected_pieces(rows, 64))
    assert_rows_equal((row[:7] for row in packed_rows), expected)
    sequences = collect_and_validate_sequences(packed_rows, 64)
    for sequence_id, ids, n_tokens, boundaries in assemble_sequences(packed).collect():
        sequence_pieces = sequences.pop(sequence_id)
        assert (
            ids == b"".join(row.ids for row in sequence_pieces)
            and len(ids) == 4 * n_tokens
        )
        assert boundaries == [row.offset for row in sequence_pieces]
    assert not sequences


def test_skewed_doc_id_is_spread_across_pools_with_low_packing_overhead(spark):
    rng = random.Random(1)
    rows = [(0, min(int(rng.lognormvariate(6, 1)) + 1, 4096)) for _ in range(20_000)]
    packed = pack_pieces(
        spark.createDataFrame(rows, "doc_id long, length long"), 4096, 2000
    )
    sequences = collect_and_validate_sequences(packed.collect(), 4096)
    assert len({sequence_id % 10 for sequence_id in sequences}) == 10
    assert len(sequences) <= 1.005 * sum(length for _, length in rows) / 4096


def test_handles_empty_input_and_treats_null_length_as_zero(spark):
    pieces = token_pieces(
        make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER), 64, 1
    )
    assert assemble_sequences(pack_pieces(pieces, 64)).collect() == []
    packed = pack_pieces(spark.createDataFrame([(None,), (8,)], "length long"), 8)
    assert_rows_equal(packed, [(8, 0, 0), (None, 0, 8)])


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="marks word ends"):
        token_pieces(
            make_documents_df(spark, []), tokenizer_path(COUNTING_TOKENIZER), 64, 1
        )


def test_cache_evicts_rare_keys_and_retains_frequent_keys():
    misses = []
    cache = GenerationalCache(
        lambda word: misses.append(word) or word.upper(), capacity=2
    )
    words = "often once often b often c often d often once".split()
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert (misses.count("often"), misses.count("once")) == (1, 2)
