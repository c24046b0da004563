import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from framelake.llm.mixing import (
    Marginal,
    RakingConfig,
    is_sampled,
    with_sampling_probability,
)
from framelake.llm.queries import raked_mixture
from tests.comparing import assert_rows_equal

FEATURES_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = [
    Marginal("source", {"web": 0.4, "books": 0.35, None: 0.25}),
    Marginal("lang", {"en": 0.5}, exponent=0),
    Marginal("topic", exponent=0),
]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed towards one source, whose documents are mostly in one language."""
    rng = random.Random(4)
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de", "fr"], [8 if source == "web" else 2, 1, 1])[0]
        rows.append((doc_id, source, lang, rng.choice("aab"), rng.randrange(1, 200)))
    return spark.createDataFrame(rows, FEATURES_SCHEMA)


def sum_tokens_by(docs, column, weight="probability"):
    return dict(docs.groupBy(column).agg(expr(f"sum(n_tokens * {weight})")).collect())


def test_expected_and_sampled_token_counts_match_all_marginals(corpus):
    token_budget = 0.5 * corpus.agg(F.sum("n_tokens")).first()[0]
    calibrated = with_sampling_probability(corpus, TARGETS, 0.5)
    assert calibrated.agg(F.max("probability")).first()[0] == 1
    target_shares = {
        "source": TARGETS[0].shares,
        "lang": {"en": 0.5, "de": 0.25, "fr": 0.25},
        "topic": {"a": 0.5, "b": 0.5},
    }
    for column, shares in target_shares.items():
        target_tokens = {value: share * token_budget for value, share in shares.items()}
        assert sum_tokens_by(calibrated, column) == pytest.approx(
            target_tokens, rel=1e-4
        )
        sampled_tokens = sum_tokens_by(calibrated.filter(is_sampled()), column, 1)
        assert sampled_tokens == pytest.approx(target_tokens, rel=0.04)
    assert_rows_equal(
        calibrated.repartition(5).filter(is_sampled()), calibrated.filter(is_sampled())
    )


def test_distributed_raking_matches_local_raking(corpus):
    local, distributed = (
        with_sampling_probability(
            corpus, TARGETS, 0.5, raking=RakingConfig(1e-6, 2, local_cells=cells)
        )
        for cells in (100, 10)
    )
    assert_rows_equal(distributed, local)


def test_rare_value_is_fully_sampled_and_remaining_budget_is_redistributed(spark):
    rows = [(0, "rare", "", "", 10), (1, "a", "", "", 990), (2, "b", "", "", 1000)]
    rows.append((3, "unwanted", "", "", 1000))
    shares = {"rare": 0.4, "a": 0.1, "b": 0.3, "unwanted": 0, "absent": 0.2}
    docs = spark.createDataFrame(rows, FEATURES_SCHEMA)
    calibrated = with_sampling_probability(docs, [Marginal("source", shares)], 0.27)
    expected = {"rare": 10, "a": 200, "b": 600, "unwanted": 0}
    assert sum_tokens_by(calibrated, "source") == pytest.approx(expected)


def test_first_marginal_takes_precedence_on_conflict(spark, caplog):
    docs = spark.createDataFrame(
        [(0, "a", "en", "", 100), (1, "b", "de", "", 100)], FEATURES_SCHEMA
    )
    marginals = [Marginal("source", {"a": 0.8}), Marginal("lang", {"en": 0.2})]
    calibrated = with_sampling_probability(docs, marginals, 0.5)
    assert sum_tokens_by(calibrated, "source") == pytest.approx({"a": 80, "b": 20})
    assert "can't all be met" in caplog.text


def test_handles_nulls_duplicates_and_conflicting_column_names(spark):
    rows = [(None, None, None, None, 5)] * 2 + [
        (1, "a", "en", "x", None),
        (2, "a", "en", "x", -3),
    ]
    extra_cols = ["cell", "_cell", "_weight", "tokens", "value"]
    docs = spark.createDataFrame(rows, FEATURES_SCHEMA).withColumns(
        dict.fromkeys([*extra_cols, "probability"], lit("mine"))
    )
    calibrated = with_sampling_probability(docs, TARGETS, 0.5).select(
        "probability", *extra_cols
    )
    assert_rows_equal(
        calibrated, [(prob, *["mine"] * 5) for prob in (0.5, 0.5, 0.0, 0.0)]
    )
    assert with_sampling_probability(docs.limit(0), TARGETS, 0.5).collect() == []


def test_production_mixture_is_half_english(spark, data_dir):
    by_lang = sum_tokens_by(mixture := raked_mixture(spark, data_dir), "lang")
    assert by_lang["en"] == pytest.approx(0.5 * sum(by_lang.values()), rel=1e-4)
    assert sum(by_lang.values()) == pytest.approx(
        0.6 * mixture.agg(F.sum("n_tokens")).first()[0]
    )
    assert (
        mixture.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    )
