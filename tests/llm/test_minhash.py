import statistics

import pytest
from pyspark.sql.functions import col, lit

from framelake.llm.minhash import MinHash, as_hex, with_fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
)


def jaccard(a, b):
    shingles_a, shingles_b = (
        set(zip(*(text.split()[n:] for n in range(5)))) for text in (a, b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimate_similarities(spark, minhash, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    hashed_df = with_fingerprint(
        with_fingerprint(pairs_df, minhash, "a", "a"), minhash, "b", "b"
    )
    return [
        row[0]
        for row in hashed_df.select(minhash.likeness(col("a"), col("b"))).collect()
    ]


@pytest.mark.parametrize(("words", "bits"), [(12, 4), (60, 1), (60, 32), (2000, 4)])
def test_similarity_is_unbiased_jaccard_estimate(spark, words, bits):
    """Short texts leave most bins empty, exercising densification; one bit tests bias correction."""
    pairs = [
        tuple(
            f"{generate_text(words, n)} {generate_text(words // 4, n + offset)}"
            for offset in (1000, 2000)
        )
        for n in range(100)
    ]
    estimates = estimate_similarities(spark, MinHash(bits=bits), pairs)
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(estimates, pairs)]
    assert abs(statistics.mean(errors)) < 0.015 and statistics.pstdev(errors) < 0.07


def test_unrelated_texts_have_low_similarity_even_with_one_shingle(spark):
    pairs = [
        (generate_text(size, n), generate_text(size, n + 500))
        for size in (1, 4, 300)
        for n in range(50)
    ]
    assert all(
        0 <= estimate < 0.08
        for estimate in estimate_similarities(spark, MinHash(), pairs)
    )


def test_similarity_ignores_case_and_whitespace(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("A b\nC d  e f", " a b c d e F "),
    ]
    assert estimate_similarities(spark, MinHash(), pairs) == [1.0] * len(pairs)


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text(100_000)
    (estimate,) = estimate_similarities(
        spark, MinHash(), [(prefix, f"{prefix} {generate_text(100_000, 1)}")]
    )
    assert estimate == pytest.approx(0.5, abs=0.1)


def test_fingerprint_is_bit_packed_and_uses_no_python_udfs(spark):
    hashed_df = with_fingerprint(
        make_documents_df(spark, EDGE_CASE_TEXTS), MinHash(bins=128, bits=2)
    )
    assert "Python" not in get_physical_plan(hashed_df)
    assert {
        len(row[0]) for row in hashed_df.select(as_hex(col("fingerprint"))).collect()
    } == {64}
    null_similarity = MinHash().likeness(
        col("fingerprint"), lit(None).cast("array<long>")
    )
    assert hashed_df.select(null_similarity).first()[0] is None
    with pytest.raises(ValueError, match="power of two"):
        MinHash(bins=100)
