"""Export load batches as CSV for downstream systems that consume detections batch by batch.

Each batch is written to ``image/<batch>-<n>.csv`` or ``video/<batch>-<n>.csv``. Its name is a hash,
since source names can be too long or unsafe for a path. The ``index`` table maps each hash to its
batch key; it is written last, so it also serves as the completion marker.

Batches are small and numerous, so tasks write them directly. A partitioned write would create,
commit and later list a directory per batch, which takes several times longer than the rest of the
export.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    sha2,
    struct,
    substring_index,
    to_csv,
    to_json,
)

from framelake.functions.cells import CSV_OPTIONS, CSV_WRITE_OPTIONS
from framelake.operators.batches import batch_key, with_window
from framelake.operators.cleaning import loadable_rows
from framelake.schema import IMAGE, RECORD_COLUMNS, RECORD_TYPES, VIDEO, ddl
from framelake.sources.folders import create_file
from framelake.sources.storage import StoragePath
from framelake.tasks import flat_map_batches

_TYPES_BY_SOURCE_TYPE = {
    IMAGE: RECORD_TYPES,
    VIDEO: {**RECORD_TYPES, "window_10s": "bigint"},
}


def _iter_batch_chunks(
    tables: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, int, pa.Buffer]]:
    """Yield (key, row count, CSV bytes) for each run of sorted lines from the same load batch."""
    for table in tables:
        ends = pc.run_end_encode(table["batch"]).run_ends.to_pylist()
        starts = [0, *ends[:-1]]
        payloads = pc.binary_join(
            pa.ListArray.from_arrays([0, *ends], table["line"]), b""
        )
        keys = table.drop_columns("line").take(starts).to_pylist()
        for key, start, end, payload in zip(keys, starts, ends, payloads):
            yield key, end - start, payload.as_buffer()


def _write_batches(tables: Iterator[pa.RecordBatch], folder: str) -> Iterator[dict]:
    """Write each batch's chunks to one file. A retried task rewrites the same files."""
    partition_id = TaskContext.get().partitionId()
    for key, chunks in groupby(_iter_batch_chunks(tables), itemgetter(0)):
        source_type, row_count = key["source_type"], 0
        with create_file(
            f"{folder}/{source_type}/{key['batch']}-{partition_id}.csv"
        ) as file:
            file.write(f"{','.join(_TYPES_BY_SOURCE_TYPE[source_type])}\n".encode())
            for _, chunk_row_count, payload in chunks:
                file.write(payload)
                row_count += chunk_row_count
        yield {**key, "rows": row_count}


def export_batches(staged_rows: DataFrame, folder: str) -> None:
    """Clean staged rows and write each batch as CSV with a header. ``folder`` must be empty.

    Each batch produces one file, unless it is large enough for Spark to split it across tasks.
    """
    output_dir = StoragePath(staged_rows.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{output_dir} is not empty")
    for source_type in _TYPES_BY_SOURCE_TYPE:
        (output_dir / source_type).make_folder()

    key = struct(*batch_key())
    csv_line = concat_ws(
        ",", to_csv(struct(*RECORD_COLUMNS), CSV_OPTIONS), "window_10s"
    )
    csv_lines = with_window(loadable_rows(staged_rows)).select(
        sha2(to_json(key), 256).alias("batch"),
        *batch_key(),
        concat(csv_line, lit("\n")).cast("binary").alias("line"),
    )
    written_files = flat_map_batches(
        csv_lines.hint("rebalance", "batch").sortWithinPartitions("batch"),
        partial(_write_batches, folder=str(output_dir)),
        "batch string, file_path string, source_type string, source_id string, "
        "window_10s bigint, rows bigint",
    )
    index = written_files.groupBy(*written_files.columns[:-1]).agg(
        F.sum("rows").alias("batch_rows")
    )
    index.write.parquet(f"{output_dir}/index")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported records with their ``batch``, ``batch_rows`` and ``file_path``."""
    batch_hash = substring_index("_metadata.file_name", "-", 1)
    images, videos = (
        spark.read.csv(
            f"{folder}/{source_type}", ddl(column_types), **CSV_WRITE_OPTIONS
        ).select("*", batch_hash.alias("batch"))
        for source_type, column_types in _TYPES_BY_SOURCE_TYPE.items()
    )
    index = spark.read.parquet(f"{folder}/index").select(
        "batch", "file_path", "batch_rows"
    )
    return images.unionByName(videos, allowMissingColumns=True).join(index, "batch")
