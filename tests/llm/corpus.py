"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "non\u00a0breaking\u2003spaces\x1c and \x85 others",
    "nul \0 bytes \0\0 inside",
    "😀 emoji 倉庫 ß İ Σίσυφος e\u0301 \u0301x",
    "it's we'll they'RE 'd ''s 12345 3.14",
]


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghkmnoprstu", k=7)) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    return make_dataframe(spark, records, {"doc_id": "bigint", "text": "string"})


def read_column_by_key(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
