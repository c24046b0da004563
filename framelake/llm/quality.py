"""Quality rules for rejecting short or repetitive documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from framelake.llm.suffix_array import maximal_repeats
from framelake.llm.workers import split_words, sum_by_group, with_text_results

_SYMBOLS = r"[#*$%&|<>]"
_WHITE_SPACE = " \t\n\v\f\r"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_passage_words long, longest_repeat long, passages array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Word-based document quality thresholds. Every occurrence of a repeat is counted."""

    min_words: int = 10
    phrase_words: int = 5
    max_phrase_percent: int = 20
    passage_words: int = 15
    max_passage_percent: int = 10
    max_longest_repeat: int = 100


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _spans_by_text(
    covered: np.ndarray, position_to_text: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Return each text's contiguous spans of covered positions, relative to its first word."""
    starts, ends = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    base_offsets = text_offsets[position_to_text[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.r_[np.searchsorted(starts, text_offsets), len(starts)], spans
    )


def _compute_metrics(texts: pa.StringArray, rules: QualityRules) -> pa.StructArray:
    """Compute metrics for a batch with one suffix array, giving each text a disjoint symbol range."""
    words, text_indices = split_words(texts)
    word_ids = words.indices.to_numpy()
    n_texts = len(texts)
    n_words = np.bincount(text_indices, minlength=n_texts)
    position_to_text = np.repeat(np.arange(n_texts), n_words + 1)
    text_offsets = np.cumsum(n_words + 1) - (n_words + 1)
    # The first symbol in each range is the end-of-text sentinel.
    symbols = position_to_text * (len(words.dictionary) + 1)
    symbols[np.arange(len(text_indices)) + text_indices] += word_ids + 1

    repeats = maximal_repeats(symbols)
    in_phrase = repeats.covered(len(symbols), rules.phrase_words)
    in_passage = repeats.covered(len(symbols), rules.passage_words)
    longest_repeat = np.zeros(n_texts, np.int64)
    np.maximum.at(longest_repeat, position_to_text[repeats.starts], repeats.lengths)
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    metrics = {
        "n_words": n_words,
        "word_chars": sum_by_group(text_indices, word_lengths, n_texts),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOLS),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": np.bincount(position_to_text[in_phrase], minlength=n_texts),
        "n_passage_words": np.bincount(position_to_text[in_passage], minlength=n_texts),
        "longest_repeat": longest_repeat,
        "passages": _spans_by_text(in_passage, position_to_text, text_offsets),
    }
    return pa.record_batch(metrics).to_struct_array()


def with_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and quality flags to each document without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Added columns:

    - ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (non-blank lines that duplicate
      an earlier line);
    - ``n_repeat_words`` and ``n_passage_words``: words covered by maximal repeats of at least
      ``phrase_words`` and ``passage_words``; ``passages`` has the latter as half-open word spans;
    - ``longest_repeat``: length of the longest repeat, whose occurrences may overlap;
    - ``base_failed``: too few words, or too many in repeated phrases;
    - ``kept``: passes the base checks and the passage and longest-repeat thresholds.

    Values equal to a threshold pass. Null and empty texts have all-zero metrics and fail. Rows are
    evaluated independently without truncation, and result columns overwrite inputs of the same name.
    """
    metrics_df = with_text_results(
        docs, text_col, lambda texts: _compute_metrics(texts, rules), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    within_limits = (
        100 * col("n_passage_words") <= rules.max_passage_percent * n_words
    ) & (col("longest_repeat") <= rules.max_longest_repeat)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )
