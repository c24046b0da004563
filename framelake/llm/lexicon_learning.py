"""Learn toxicity lexicon terms and weights from labelled documents in any language."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    expr,
    inline,
    left,
    lit,
    log,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from framelake.llm.columns import quoted_col, text_or_empty
from framelake.llm.folding import extract_normalized_words
from framelake.llm.toxicity import STEM_WILDCARD, ENGLISH_INSULTS, Lexicon
from framelake.llm.workers import map_texts, text_slices
from framelake.scratch import materialize

MAX_TOXIC_EXAMPLES = 3_000
MAX_CLEAN_EXAMPLES = 30_000
MAX_TERMS = 10_000
_MIN_WEIGHT = 0.7
_MAX_TERM_LENGTH = 64
_STEM_LENGTHS = range(3, 9)
_CONTEXTS_TYPE = "array<struct<before: string, term: string, after: string>>"


def _sample_examples(
    labels: DataFrame, id_col: str, max_toxic: int, max_clean: int
) -> DataFrame:
    """Deterministically sample a capped number of ids per class, excluding conflicting labels."""
    label = col("toxic").cast("int")
    by_id = labels.groupBy(quoted_col(id_col).alias("id"))
    resolved_labels = by_id.agg(
        when(F.min(label) == F.max(label), F.min(label)).alias("toxic")
    )
    toxic, clean = (
        resolved_labels.filter(col("toxic") == value)
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
        for value, limit in ((1, max_toxic), (0, max_clean))
    )
    return toxic.union(clean)


def _extract_contexts(texts: pa.StringArray) -> list[list[tuple[str, str, str]]]:
    padded = (["", *extract_normalized_words(text), ""] for text in texts.to_pylist())
    return [list(zip(words, words[1:], words[2:])) for words in padded]


def _count_independent_occurrences(toxic_texts: DataFrame) -> DataFrame:
    """Count each word's occurrences that share neither neighbour, so duplicate texts count once."""
    contexts = toxic_texts.select(
        inline(map_texts("text", _extract_contexts, DataType.fromDDL(_CONTEXTS_TYPE)))
    )
    by_left_context = contexts.groupBy("term", "before").agg(
        F.min(xxhash64("after")).alias("after")
    )
    return by_left_context.groupBy("term").agg(count_distinct("after").alias("toxic"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each slice of texts."""
    for texts in (texts for batch in batches for texts in text_slices(batch["text"])):
        counts: Counter[str] = Counter()
        for text in texts.to_pylist():
            counts.update(extract_normalized_words(text))
        if counts:
            yield pa.record_batch(
                {"term": list(counts), "clean": list(counts.values())}
            )


def _aggregate_stem_counts(word_counts: DataFrame) -> DataFrame:
    """Sum word counts by prefix, excluding each prefix's most toxic next-character branch.

    A stem therefore needs support from other words: "worthless" alone is no evidence for "wor*".
    """
    lengths = F.filter(
        lit(list(_STEM_LENGTHS)), lambda length: length <= F.length("term")
    )
    exploded = word_counts.withColumn("length", explode(lengths))
    stem = concat(left("term", "length"), lit(STEM_WILDCARD)).alias("term")
    count_cols = ("toxic", "clean")
    by_branch = exploded.groupBy(stem, expr("substr(term, length + 1, 1)"))
    branches = by_branch.agg(*(F.sum(name).alias(name) for name in count_cols))
    top_branch = F.max(struct(*count_cols))
    stem_counts = branches.groupBy("term").agg(
        *((F.sum(c) - top_branch[c]).alias(c) for c in count_cols)
    )
    return stem_counts.filter("toxic + clean > 0")


def _compute_term_weights(term_counts: DataFrame, base_rate: float) -> DataFrame:
    """Weight each term by its toxic share, discounted by an estimated false discovery rate.

    The estimate compares the number of terms with identical counts to the Chernoff bound on the
    number expected if each occurrence were toxic with probability ``base_rate``. It adapts to the
    sample size: three toxic occurrences are significant in 100 texts, but not in 100,000.
    """
    toxic, clean = col("toxic"), col("clean")
    term_counts = term_counts.withColumns(
        {"uses": toxic + clean, "share": toxic / (toxic + clean)}
    )
    share = col("share")
    frequency_histogram = term_counts.groupBy("uses").agg(
        count("*").alias("as_frequent")
    )
    candidates = term_counts.filter(
        (toxic > 1) & (share > base_rate) & (share >= _MIN_WEIGHT)
    )
    joint_histogram = candidates.groupBy("toxic", "clean").agg(
        count("*").alias("alike")
    )
    divergence = toxic * log(share / base_rate)
    divergence += when(clean > 0, clean * log((1 - share) / (1 - base_rate))).otherwise(
        0.0
    )
    false_discovery_rate = col("as_frequent") * exp(-divergence) / col("alike")
    joined = candidates.join(frequency_histogram, "uses").join(
        joint_histogram, ["toxic", "clean"]
    )
    return joined.select(
        "term", "toxic", (share * (1 - false_discovery_rate)).alias("weight")
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_INSULTS,
    max_toxic: int = MAX_TOXIC_EXAMPLES,
    max_clean: int = MAX_CLEAN_EXAMPLES,
    max_terms: int = MAX_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Extend ``seed`` with up to ``max_terms`` words and stems that predict the ``toxic`` label.

    Training uses at most ``max_toxic`` toxic and ``max_clean`` clean examples. This bounds the
    broadcast list of ids, so the corpus is scanned once and never shuffled. Null labels,
    conflicting labels and labels with no matching document are ignored. Returns ``seed`` unchanged
    if either class has no examples.
    """
    texts = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    labelled = texts.join(
        broadcast(_sample_examples(labels, id_col, max_toxic, max_clean)), "id"
    )
    sample = materialize(labelled.select("toxic", text_or_empty("text").alias("text")))
    toxic_counts = _count_independent_occurrences(sample.filter("toxic = 1"))
    clean_counts = sample.filter("toxic = 0").mapInArrow(
        _count_words, "term string, clean long"
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("toxic", "clean")]
    combined = toxic_counts.unionByName(clean_counts, allowMissingColumns=True)
    word_counts = materialize(
        combined.filter(F.length("term") <= _MAX_TERM_LENGTH).groupBy("term").agg(*sums)
    )

    base_rate = word_counts.agg(avg(expr("toxic / (toxic + clean)"))).first()[0]
    if base_rate in (None, 0, 1):
        return seed
    weighted = _compute_term_weights(
        word_counts.union(materialize(_aggregate_stem_counts(word_counts))), base_rate
    )
    ranked_terms = weighted.filter(col("weight") >= _MIN_WEIGHT).orderBy(
        desc("toxic"), "term"
    )
    seed_spellings = {
        " ".join(extract_normalized_words(term)): term for term in seed.weights
    }
    weights = dict(seed.weights)
    for normalized_term, _, weight in ranked_terms.limit(max_terms).collect():
        term = seed_spellings.get(normalized_term, normalized_term)
        weights[term] = max(weight, weights.get(term, 0.0))
    return Lexicon(weights, seed.exceptions)
