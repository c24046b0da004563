"""Streaming ingestion into tables, dropping duplicates no matter how late they arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from framelake.functions.predicates import (
    has_class,
    has_valid_box,
    has_valid_confidence,
    is_loadable,
    not_null,
)
from framelake.operators.batches import with_window
from framelake.operators.enrich import run_records
from framelake.schema import RAW_BOX_KEY, RECORD_TYPES
from framelake.sources.versioned import VersionedTable
from framelake.sources.warehouse import WAREHOUSE_SORT_COLUMNS
from framelake.streaming.job import MicroBatch, StreamJob


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one complete row per key over the lifetime of the stream.

    Streaming ``dropDuplicates`` has no map-side aggregation, so it would send every duplicate of a
    hot key to one task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )


def distinct_detections(
    detections: DataFrame, location: str, checkpoint: str
) -> StreamJob:
    """Append detections deduplicated by ``detection_id``, with all columns of the retained row."""
    valid_detections = detections.filter(has_class() & not_null("detection_id"))
    deduplicated = deduplicate_stream(valid_detections, ["detection_id"])
    table = VersionedTable(
        detections.sparkSession, location, dict(deduplicated.dtypes), ["detection_id"]
    )

    def write_batch(batch: MicroBatch) -> None:
        table.copy_in(batch.rows, batch.progress)

    return StreamJob(deduplicated, checkpoint, table, write_batch)


def boxes_to_warehouse(
    boxes: DataFrame, location: str, checkpoint: str, runs: DataFrame, labels: DataFrame
) -> StreamJob:
    """Deduplicate, enrich and validate raw boxes from live detectors and append them to a table."""
    column_types = {"run_id": "bigint", **RECORD_TYPES, "window_10s": "bigint"}
    table = VersionedTable(
        boxes.sparkSession, location, column_types, WAREHOUSE_SORT_COLUMNS
    )
    candidates = deduplicate_stream(
        boxes.filter(is_loadable() & has_valid_confidence()), RAW_BOX_KEY
    )

    def write_batch(batch: MicroBatch) -> None:
        records = run_records(batch.rows, runs, labels).filter(has_valid_box())
        table.append(with_window(records), batch.progress)

    return StreamJob(candidates, checkpoint, table, write_batch)
