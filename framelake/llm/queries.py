"""Named queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, format_string, lower, lpad, transform

from framelake.llm import recipe
from framelake.llm.licenses import with_licenses
from framelake.llm.main_text import with_main_text
from framelake.llm.quality import with_quality
from framelake.llm.simhash import near_duplicate_groups
from framelake.llm.token_counts import with_token_counts
from framelake.llm.toxicity import TOXICITY_THRESHOLD
from framelake.llm.vocabulary import tokenizer_path
from framelake.scratch import materialize
from framelake.sources.tables import read_table


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics_df = with_quality(_read_texts(spark, data_dir))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return metrics_df.select(
        "doc_id", *base_cols, "kept", "n_passage_words", "longest_repeat"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.packing_layout(_read_texts(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``limit`` tokens."""
    counts_df = with_token_counts(
        _read_texts(spark, data_dir), tokenizer_path(recipe.COUNTING_TOKENIZER)
    )
    return counts_df.drop("text").withColumn("over_limit", F.col("n_tokens") > limit)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    return with_main_text(pages_df).select("page_id", "url", "text", "n_chars")


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability for the target mixture and whether it is sampled."""
    features_df = recipe.with_mixing_features(read_table(spark, data_dir, "documents"))
    projected_df = features_df.select("doc_id", "source", "lang", "topic", "n_tokens")
    return recipe.sample_mixture(materialize(projected_df))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = recipe.score_toxicity(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    held_out = recipe.is_held_out().alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted, "n_matches")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. ``spans`` lists ``label:start-end`` for each notice."""
    licenses_df = with_licenses(_read_texts(spark, data_dir)).drop("text")
    spans = transform(
        "spans", lambda s: format_string("%s:%d-%d", s.label, s.start, s.end)
    )
    array_cols = {
        "base_labels": F.col("base_labels"),
        "labels": F.col("labels"),
        "spans": spans,
    }
    return licenses_df.withColumns(
        {name: array_join(col, ",") for name, col in array_cols.items()}
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
