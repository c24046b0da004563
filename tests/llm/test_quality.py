from importlib.resources import files

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from framelake.llm.quality import QualityRules, with_quality
from framelake.llm.queries import repetition_quality
from framelake.llm.suffix_array import maximal_repeats, suffix_array
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

BASE_SQL = (files("framelake.llm") / "sql/word_repetition.sql").read_text()


def find_repeated_ngram_positions(symbols, n):
    ngrams = [tuple(symbols[i : i + n]) for i in range(len(symbols) - n + 1)]
    starts = (i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1)
    return {i + offset for i in starts for offset in range(n)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_and_repeats_match_brute_force(values):
    symbols = [*values, 0]
    expected_order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols)).tolist() == expected_order
    repeats = maximal_repeats(np.array(symbols))
    for n in (1, 2, 5, 9):
        covered = np.flatnonzero(repeats.covered(len(symbols), n))
        assert set(covered) == find_repeated_ngram_positions(symbols, n)
    repeat_lengths = [
        n for n in range(1, len(symbols)) if find_repeated_ngram_positions(symbols, n)
    ]
    assert repeats.lengths.max(initial=0) == max(repeat_lengths, default=0)


def test_base_metrics_match_sql(spark, data_dir, tmp_path):
    repetitive_texts = [
        "a\n \na\na \n \n#*$%&|<>\na",
        "x " * 6,
        "a b c d e a b c d e",
        "a b c d e",
    ] * 2
    make_documents_df(spark, EDGE_CASE_TEXTS + repetitive_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        base_metrics = repetition_quality(spark, input_dir).drop(
            "kept", "n_passage_words", "longest_repeat"
        )
        assert_matches_sql(base_metrics, BASE_SQL, input_dir)


def test_quality_thresholds_are_inclusive(spark):
    def make_text_with_repeat(passage_words, total_words):
        passage = generate_text(passage_words, seed=1)
        return f"{passage} {generate_text(total_words - 2 * passage_words)} {passage}"

    expected_by_text = {
        generate_text(9): (True, False),
        generate_text(10): (False, True),
        make_text_with_repeat(5, 50): (False, True),
        make_text_with_repeat(5, 49): (True, False),
        make_text_with_repeat(15, 300): (False, True),
        make_text_with_repeat(15, 299): (False, False),
        make_text_with_repeat(100, 5000): (False, True),
        make_text_with_repeat(101, 5000): (False, False),
    }
    result = (
        with_quality(make_documents_df(spark, expected_by_text))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in result] == list(
        expected_by_text.values()
    )
    assert result[4].passages == [(0, 15), (285, 300)]
    assert result[2].passages == []


def test_very_long_texts_are_measured_without_truncation(spark):
    texts = ["a b c " * 200_000, f"{generate_text(400_000)} {generate_text(30)}"]
    result = with_quality(
        make_documents_df(spark, texts), QualityRules(max_longest_repeat=29)
    )
    metrics = result.select("n_words", "n_repeat_words", "longest_repeat", "kept")
    assert_rows_equal(
        metrics, [(600_000, 600_000, 599_997, False), (400_030, 60, 30, False)]
    )
