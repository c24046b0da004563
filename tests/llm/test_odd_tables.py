"""Contract tests shared by all operators that add columns to a documents DataFrame."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, make_valid_utf8

from framelake.llm.licenses import with_licenses
from framelake.llm.main_text import with_main_text
from framelake.llm.minhash import with_fingerprint
from framelake.llm.quality import with_quality
from framelake.llm.recipe import COUNTING_TOKENIZER
from framelake.llm.token_counts import with_token_counts
from framelake.llm.toxicity import with_toxicity
from framelake.llm.vocabulary import tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_documents_df_with_ids,
)

OPERATORS = {
    "quality": with_quality,
    "toxicity": with_toxicity,
    "licenses": with_licenses,
    "fingerprint": with_fingerprint,
    "main text": lambda docs: with_main_text(docs, html_col="text"),
    "token counts": lambda docs: with_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    ),
}


@pytest.fixture(params=OPERATORS)
def operator(request):
    return OPERATORS[request.param]


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_treats_null_text_as_empty_and_preserves_duplicate_rows(spark, operator):
    result = (
        operator(make_documents_df_with_ids(spark, [(1, None), (1, None), (None, "")]))
        .drop("text")
        .collect()
    )
    assert_rows_equal(result, [(doc_id, *result[0][1:]) for doc_id in (1, 1, None)])


def test_invalid_utf8_is_decoded_with_replacement_characters(spark, operator):
    # The first text is deliberately invalid UTF-8.
    docs = spark.sql("VALUES (string(x'61ff62')), ('a\ufffdb') AS docs(text)")
    invalid_row, valid_row = (
        operator(docs).withColumn("text", make_valid_utf8("text")).collect()
    )
    assert invalid_row == valid_row


def test_overwrites_existing_output_columns_and_preserves_others(spark, operator):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    baseline = operator(docs)
    added_cols = [name for name in baseline.columns if name not in docs.columns]
    extra_cols = {"odd.`name`": lit("mine"), "col": create_map(lit(1), lit(2))}
    conflicting_cols = {name.upper(): lit("old") for name in added_cols}
    result = operator(docs.withColumns(conflicting_cols | extra_cols))
    assert len(result.columns) == len(baseline.columns) + len(extra_cols)
    assert_rows_equal(result.select(baseline.columns), baseline)
    assert [result.first()[name] for name in extra_cols] == ["mine", {1: 2}]


def test_plan_has_no_shuffle_or_repeated_udf_evaluation(spark, data_dir, operator):
    result = operator(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = get_physical_plan(result.filter(F.hash(result.columns[-1]) > 0))
    assert "Exchange" not in plan and plan.count("EvalPython") <= 1
