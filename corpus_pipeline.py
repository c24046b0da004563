"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last only filters rows and preserves the input schema, regardless of column
names. Empty input produces empty output.

``spark-submit corpus_pipeline.py DATA OUT`` builds a training set under OUT.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from framelake.llm import recipe
from framelake.llm.quality import with_quality
from framelake.llm.simhash import drop_near_duplicates
from framelake.llm.stages import run_stages
from framelake.llm.toxicity import TOXICITY_THRESHOLD
from framelake.scratch import scratch_folder
from framelake.session import build_session
from framelake.sources.tables import read_table


def _select_inputs_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the inputs plus a ``row`` struct, so result columns can't overwrite the originals."""
    return docs.select(*input_cols, struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null or empty texts and duplicate rows are kept."""
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = recipe.score_toxicity(
        _select_inputs_with_row_struct(docs, "doc_id", "text"), labels_df
    )
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with repetitive, very short or null text. Duplicate rows are kept."""
    return (
        with_quality(_select_inputs_with_row_struct(docs, "text"))
        .filter("kept")
        .select("row.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate near-duplicate and blank texts, keeping one row (the lowest ID) per group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample to the target mixture. A null source or language is treated as a distinct value."""
    inputs_df = _select_inputs_with_row_struct(docs, "doc_id", "text", "source", "lang")
    features_df = recipe.with_mixing_features(inputs_df)
    return recipe.sample_mixture(features_df).filter("sampled").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Compute the sequence packing layout for all rows. Null text is one end-of-document token."""
    return recipe.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to shared storage for the next."""
    docs = read_table(spark, data_dir, "documents")
    return run_stages(docs, STAGES, data_dir, scratch_folder(spark, "corpus"))


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but output token ID sequences and save every stage under ``output_dir``.

    Rerunning after an interruption resumes from the first incomplete stage.
    """
    sequences_stage = (
        "sequences",
        lambda spark, docs, data_dir: recipe.training_sequences(docs),
    )
    docs = read_table(spark, data_dir, "documents")
    return run_stages(docs, [*STAGES[:-1], sequences_stage], data_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="the folder for the results; give it again to resume a run"
    )
    args = parser.parse_args()
    sequences_df = build_training_set(build_session(), args.data, args.out)
    sequences_df.agg(
        count("*").alias("sequences"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
