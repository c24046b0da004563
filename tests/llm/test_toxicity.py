"""Toxicity scoring tests. All insults and labels defined here are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from framelake.llm.folding import extract_normalized_words
from framelake.llm.lexicon_learning import learn_lexicon
from framelake.llm.queries import toxicity_scores
from framelake.llm.recipe import is_held_out, score_toxicity
from framelake.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    with_toxicity,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents_df,
    generate_text,
)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T", "idiot"),
        ("іdіоt", "idiot"),
        ("ＩＤＩＯＴ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot"),
        ("id\u200bi\u00adot", "idiot"),
        ("1o$er, $tup!d p@thetic worthle$$!", "loser stupid pathetic worthless"),
        ("@moron!! scum$$$ _trash_", "moron scum trash"),
        ("call 455 7175", "call"),
    ],
)
def test_obfuscated_words_normalize_to_plain_spelling(disguised, plain):
    assert extract_normalized_words(disguised) == extract_normalized_words(plain)


def test_lexicon_matching_agrees_with_brute_force():
    weights = {"a": 1.0, "a b": 2.0, "b c d": 3.0, "d*": 0.5, "dd": 0.7}
    exceptions = ["c a b", "b a", "a dd c"]
    matcher = LexiconMatcher(Lexicon(weights, exceptions))
    rng = random.Random(6)

    def find_spans(words, phrase):
        n_words = len(phrase.split())
        for i in range(len(words)):
            ngram = " ".join(words[i : i + n_words])
            if (
                ngram.startswith(phrase[:-1])
                if phrase.endswith("*")
                else ngram == phrase
            ):
                yield i, i + n_words

    for _ in range(500):
        words = rng.choices(["a", "b", "c", "d", "dd", "ad"], k=25)
        exception_spans = [
            span for phrase in exceptions for span in find_spans(words, phrase)
        ]
        max_weights = {}
        for term, weight in weights.items():
            for start, end in find_spans(words, term):
                if not any(
                    low <= start and end <= high for low, high in exception_spans
                ):
                    max_weights[start] = max(max_weights.get(start, 0), weight)
        assert sorted(weight for _, weight in matcher.matches(words)) == sorted(
            max_weights.values()
        )


def test_scores_are_length_normalized_and_ignore_exception_phrases(spark):
    toxic_text = "You 1d10t, you m0r0n."
    texts = [
        toxic_text,
        f"{generate_text(300)} {toxic_text}",
        f"{generate_text(300_000)} {toxic_text}",
    ]
    texts += ["An idiot-proof trash can, oxymoronic.", *EDGE_CASE_TEXTS]
    short, medium, long, *clean = (
        with_toxicity(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert 1 > short.score > medium.score > 0.7 > long.score > 0
    assert (long.n_matches, long.matched_terms) == (2, ["idiot", "moron"])
    assert {row.score for row in clean} == {0}
    assert LexiconMatcher(Lexicon({})).matches(["idiot"]) == []


def test_learns_words_and_stems_without_overfitting_to_duplicates(spark):
    def make_text(seed, word):
        return (
            f"the {generate_text(15, seed)} {word} {generate_text(15, seed + 5000)} the"
        )

    toxic = [make_text(n, "zwork") for n in range(20)] + [make_text(0, "zwork")] * 100
    toxic += [
        make_text(n + 20, f"quib{suffix}")
        for n, suffix in enumerate("abcdefghkmnoprstu")
    ]
    clean = [make_text(n, "fine") for n in range(100, 500)]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    label_rows += [(0, 1), (1, 0), (2, None), (None, 1), (10**6, 1)]
    docs = make_documents_df(spark, toxic + clean)
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert set(learn_lexicon(docs, labels, Lexicon({})).weights) == {"zwork", "quib*"}
    for degenerate_labels in (labels.limit(0), labels.filter("toxic = 1")):
        assert learn_lexicon(docs, degenerate_labels) == ENGLISH_INSULTS


def test_predicts_held_out_labels_without_leakage(spark, data_dir):
    scores = toxicity_scores(spark, data_dir).collect()
    true_labels = read_column_by_key(data_dir, "labels", "doc_id", "toxic")
    held_out = [
        (true_labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in true_labels
    ]
    true_pos, false_neg, false_pos = (
        held_out.count(case) for case in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )

    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.abs(is_held_out().cast("int") - col("toxic"))
    )
    rescored = score_toxicity(docs, flipped_labels).select("doc_id", "score")
    assert_rows_equal(rescored, [(row.doc_id, row.score) for row in scores])
