"""Helpers for applying Python functions to a text column with bounded memory."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from framelake.llm.columns import text_or_empty, with_struct_fields

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")
TextFunction = Callable[[pa.StringArray], pa.Array | Sequence]


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that tasks call to obtain its result.

    Each Python worker creates one instance and reuses it across tasks, so caches stay warm.
    Anything ``factory`` captures is broadcast with it and must be of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_instance() -> T:
        state = broadcast_state.value
        if "result" not in state:
            state["result"] = pickle.loads(state["recipe"])()
        return state["result"]

    return get_instance


def text_slices(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """Split a batch at row boundaries into slices of about ``SLICE_BYTES``, plus at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def map_texts(text_col: str, func: TextFunction, result_type: DataType) -> Column:
    """Apply ``func`` to slices of a text column. ``func`` must return one value per text."""
    arrow_type = to_arrow_type(result_type)

    def to_arrow_array(values: pa.Array | Sequence) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(arrow_type) if is_arrow else pa.array(values, arrow_type)

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield to_arrow_array(func(texts))
            pa.default_memory_pool().release_unused()

    return apply_to_slices(text_or_empty(text_col))


def with_text_results(
    df: DataFrame, text_col: str, func: TextFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func``. Only the text is sent to Python.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless already configured: the JVM and
    the worker each buffer several batches at once, which adds up at Spark's default of 64 MB.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    return with_struct_fields(
        df, map_texts(text_col, func, result_type), result_type.names
    )


def split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words of ``texts`` in order, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return words.filter(is_word).dictionary_encode(), text_indices.to_numpy()


def as_list(strings: pa.StringArray) -> list[str]:
    """Convert to a list via NumPy, ten times faster than ``to_pylist`` for many short strings."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the integer ``values`` for each of ``num_groups`` groups."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)
