"""Run Python generators inside Spark tasks, for logic that column expressions can't express."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_ROWS = 4096
MAX_BATCH_BYTES = 16 << 20


def flat_map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the rows it yields.

    Output batches are bounded in rows and bytes, however much the input expands. Yielded keys
    that aren't in ``schema`` are ignored, and missing keys become null.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(batches):
            row = {name: result.get(name) for name in spark_schema.names}
            buffer.append(row)
            buffer_bytes += sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if len(buffer) >= MAX_BATCH_ROWS or buffer_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def flat_map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``flat_map_batches`` with a dict per row, for expensive rows such as files or frames."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        return func(row for batch in batches for row in batch.to_pylist())

    return flat_map_batches(df, map_rows, schema)
