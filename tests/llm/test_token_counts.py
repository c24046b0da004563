import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from framelake.llm.pre_tokens import split_pre_tokens
from framelake.llm.queries import token_counts
from framelake.llm.recipe import COUNTING_TOKENIZER, PACKING_TOKENIZER
from framelake.llm.token_counts import (
    TokenLengthTable,
    build_token_length_table,
    with_token_counts,
)
from framelake.llm.vocabulary import tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents_df,
    generate_text,
)

EDGE_CASE_CHARACTERS = "   \n\t\0\x1c\x85\xa0\u1680\u2003\u3000''slz1!_é×²倉😀"


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    for doc_id, text in rows:
        text = text or ""
        yield doc_id, len(text.encode()), len(
            tokenizer.encode(text, add_special_tokens=False)
        )


def test_corpus_token_counts_match_reference_tokenizer(spark, data_dir):
    counts = reference_token_counts(
        read_column_by_key(data_dir, "documents", "doc_id", "text").items()
    )
    assert_rows_equal(
        token_counts(spark, data_dir), ((*row, row[2] > 1024) for row in counts)
    )


@pytest.mark.parametrize(
    "table", [None, TokenLengthTable()], ids=["learnt table", "empty table"]
)
def test_edge_case_counts_match_reference_with_learned_or_empty_lookup_table(
    spark, table
):
    rng = random.Random(2)
    fragments = [
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "a",
        "Z9",
        "!",
        "é",
        "\u00a0",
        "<|endoftext|>",
        "<|",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    code_points = [*range(0xA1, 0xD800, 331), *range(0xE000, 0x34000, 331)]
    unicode_texts = [
        f"the{chr(code)}'s 1{chr(code)}2 !{chr(code)}'ll" for code in code_points
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *unicode_texts,
        f"{generate_text(5000)}  \n" * 60,
        "x" * 50_000,
    ]
    result = with_token_counts(
        make_documents_df(spark, texts), tokenizer_path(COUNTING_TOKENIZER), table
    )
    assert_rows_equal(result.drop("text"), reference_token_counts(enumerate(texts)))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text(st.sampled_from(EDGE_CASE_CHARACTERS), max_size=12), min_size=1)
)
def test_texts_are_split_only_at_reference_pre_token_boundaries(texts):
    def pre_tokenize(text):
        return [
            piece
            for piece, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        ]

    segments, text_indices, _ = split_pre_tokens(pa.array(texts), [])
    actual = [
        (i, piece)
        for i, segment in zip(text_indices, segments.to_pylist())
        for piece in pre_tokenize(segment)
    ]
    assert actual == [
        (i, piece) for i, text in enumerate(texts) for piece in pre_tokenize(text)
    ]


def test_lookup_table_contains_most_frequent_pre_tokens_across_partitions(spark):
    texts = [
        f"{generate_text(20, seed)} recurrentword recurrentword the the"
        for seed in range(140)
    ]
    docs = make_documents_df(spark, texts).repartition(70)
    table = build_token_length_table(
        docs, tokenizer_path(COUNTING_TOKENIZER), entries=2
    )
    assert table.lookup([" recurrentword", " the", generate_text(1)]).tolist() == [
        2,
        1,
        0,
    ]


def test_lookup_handles_hash_collisions():
    words = generate_text(4000).split()
    lengths = [1 + i % 9 for i in range(2048)]
    assert (
        TokenLengthTable(words[:2048], lengths).lookup(words).tolist()
        == lengths + [0] * 1952
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(
            make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
        )
