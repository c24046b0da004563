"""Production settings for the training corpus, shared by the named queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, regexp_count, when

from framelake.llm.columns import WORD, let, text_or_empty
from framelake.llm.lexicon_learning import learn_lexicon
from framelake.llm.mixing import Marginal, is_sampled, with_sampling_probability
from framelake.llm.packing import assemble_sequences, pack_pieces
from framelake.llm.pieces import token_pieces
from framelake.llm.toxicity import with_toxicity
from framelake.llm.vocabulary import tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Strongly smooth the source distribution, target 50% English tokens and slightly upweight rare topics.
MIXTURE = (
    Marginal("source", exponent=0.5),
    Marginal("lang", {"en": 0.5}, exponent=0.7),
    Marginal("topic", exponent=0.95),
)
MIXTURE_FRACTION = 0.6

# Documents have no topic label, so use the first topic with a matching keyword as a proxy.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("://", "api_key", "password", "private key"),
    "contact": ("@", "phone"),
}


def is_held_out() -> Column:
    """Flag the third of documents whose labels are reserved for evaluation and never trained on."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with the built-in lexicon plus terms learned from the training labels."""
    return with_toxicity(docs, learn_lexicon(docs, labels.filter(~is_held_out())))


def _classify_topic(lowercase_text: Column) -> Column:
    keyword_topics = (
        (keyword, topic)
        for topic, keywords in TOPIC_KEYWORDS.items()
        for keyword in keywords
    )
    matches = (
        when(lowercase_text.contains(keyword), topic)
        for keyword, topic in keyword_topics
    )
    return coalesce(*matches, lit("general"))


def with_mixing_features(docs: DataFrame) -> DataFrame:
    """Add ``topic`` and ``n_tokens``, the number of whitespace-delimited tokens."""
    text = text_or_empty("text")
    n_tokens = regexp_count(text, lit(WORD)).cast("long")
    return docs.withColumns(
        {"topic": let(lower(text), _classify_topic), "n_tokens": n_tokens}
    )


def sample_mixture(features_df: DataFrame) -> DataFrame:
    """Add each document's calibrated ``probability`` and whether it is ``sampled``."""
    calibrated_df = with_sampling_probability(features_df, MIXTURE, MIXTURE_FRACTION)
    return calibrated_df.withColumn("sampled", is_sampled())


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return token_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the packed sequences, replacing its token ids with a checksum."""
    pieces_df = _tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed sequences with their token ids, ready for training."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )
