"""Corpus pipeline tests. The injected insults and spam are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit
from tokenizers import Tokenizer

import corpus_pipeline
from framelake.llm import recipe
from framelake.llm.vocabulary import tokenizer_path
from framelake.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "kept",
    "topic",
    "n_tokens",
    "probability",
    "sampled",
    "length",
    "a.b",
]


def iter_stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        yield docs


@pytest.fixture
def unlabelled(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_rows(spark, unlabelled):
    clean = [
        (n, generate_text(40, n), "en", "hot" if n % 4 else None, None)
        for n in range(100, 300)
    ]
    clean += [
        (1, generate_text(3000), None, "books", 0),
        (None, generate_text(40, 1), "de", "books", 0),
    ]
    toxic = [(2, f"{generate_text(30, 2)} you 1d10t, you moron", "en", "hot", 0)]
    low_quality = [
        (3, "buy now " * 50, "en", "hot", 0),
        (4, None, None, None, None),
        (5, "", "", "", 0),
    ]
    duplicates = [(6, f"{generate_text(3000)} again", "en", "hot", 0), clean[0]]
    docs = spark.createDataFrame(
        clean + toxic + low_quality + duplicates, DOCUMENTS_SCHEMA
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    *filtered, mixed, packed = iter_stage_results(spark, docs, unlabelled)

    for result, rows in zip(
        filtered,
        [clean + low_quality + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        assert result.columns == docs.columns
        assert_rows_equal(
            result, [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows]
        )
    assert mixed.columns == docs.columns and mixed.exceptAll(filtered[-1]).isEmpty()
    assert 60 < mixed.count() < 180
    assert_rows_equal(
        packed.filter("piece = 0").select("doc_id"), mixed.select("doc_id")
    )


def test_all_stages_handle_empty_input(spark, unlabelled):
    results = iter_stage_results(
        spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), unlabelled
    )
    assert [result.count() for result in results] == [0] * 5


def test_run_packs_deduplicated_sample_with_low_toxicity_rate(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir).select("doc_id").distinct()
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    assert 0.35 * docs.count() < packed.count() < 0.6 * docs.count()
    assert (
        packed.join(docs, "doc_id").select("text").distinct().count() == packed.count()
    )
    assert packed.join(labels, "doc_id").agg(avg("toxic")).first()[0] < 0.02


def test_training_set_contains_token_ids_of_each_sampled_document_once(
    spark, unlabelled, tmp_path
):
    rows = [(n, generate_text(40, n), "en", "web", 0) for n in range(100)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{unlabelled}/documents.parquet"
    )
    sequences = corpus_pipeline.build_training_set(
        spark, unlabelled, f"{tmp_path}/out"
    ).collect()
    stored_ids = [
        piece.tolist()
        for sequence in sequences
        for piece in np.split(
            np.frombuffer(sequence.ids, "<u4"), sequence.boundaries[1:]
        )
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.PACKING_TOKENIZER))
    sampled = spark.read.parquet(f"{tmp_path}/out/mixing/attempt-1").collect()
    encodings = tokenizer.encode_batch(
        [row.text for row in sampled], add_special_tokens=False
    )
    assert len(sequences) > 1
    assert sorted(stored_ids) == sorted(
        [*encoding.ids, recipe.END_OF_DOCUMENT] for encoding in encodings
    )
