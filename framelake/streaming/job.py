"""Shared streaming infrastructure: the Parquet source, query execution and exactly-once output."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from framelake.schema import ddl
from framelake.scratch import materialize, scratch_scope
from framelake.sources.change_log import ChangeLog
from framelake.sources.storage import StoragePath
from framelake.sources.versioned import VersionedTable

MAX_MICRO_BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession, folder: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, regardless of modification time.

    A backlog is processed in micro-batches of bounded size.
    """
    StoragePath(spark, folder).make_folder()
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=MAX_MICRO_BATCH_BYTES
    )
    return reader.schema(ddl(column_types)).parquet(folder)


class MicroBatch(NamedTuple):
    """A micro-batch. Its stream ID and batch number are stable across replays."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """The progress marker to commit with the table write, so that replays are detected."""
        return {self.stream_id: self.number}


@dataclass(frozen=True)
class StreamJob:
    """Writes a stream to ``table``, one micro-batch at a time.

    ``apply`` must end with a table commit that includes the batch's ``progress``.
    ``discover``, if given, is called to populate the stream's source before it is read.
    """

    stream: DataFrame
    checkpoint: str
    table: VersionedTable | ChangeLog
    apply: Callable[[MicroBatch], object]
    output_mode: str = "append"
    discover: Callable[[], None] = lambda: None

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the table's contents."""
        self.discover()
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.table.read()

    def watch(self, every_seconds: int) -> None:
        """Process new data at a fixed interval until the query is stopped or fails."""
        query = (
            self._writer().trigger(processingTime=f"{every_seconds} seconds").start()
        )
        try:
            self.discover()
            while not query.awaitTermination(every_seconds):
                self.discover()
        finally:
            query.stop()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.output_mode)
        return writer.option("checkpointLocation", self.checkpoint).foreachBatch(
            self._deliver
        )

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.table.spark
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            # Stateful operators must run exactly once per batch, even if the batch is then skipped.
            rows = materialize(batch_df, reader=spark)
            if self.table.version().progress.get(stream_id, -1) < batch_id:
                self.apply(MicroBatch(rows, stream_id, batch_id))
                self.table.compact_when_due()
