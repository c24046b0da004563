"""Watch the media and staging folders and process each new file once.

New files are recorded in a Parquet log, which serves as the stream's source. Streaming the folders
directly would skip files whose names start with an underscore, and would keep every path ever
seen in the memory of one JVM.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from framelake.plans.detect import Model, score_media
from framelake.plans.load import Loader
from framelake.scratch import materialize, scratch_scope
from framelake.sources.media import scan_media
from framelake.sources.staging import StagingDelivery, inspect_headers, list_staging
from framelake.sources.storage import StoragePath
from framelake.sources.versioned import VersionedTable
from framelake.streaming.job import MicroBatch, StreamJob, read_parquet_stream


def _log_new_files(
    listing: DataFrame, log_dir: StoragePath, seen_files: VersionedTable
) -> None:
    """Append listed files that aren't in ``seen_files`` to the log, then mark them as seen.

    Lookups use only the compacted ``seen_files`` table, never the log. Each poll's folder is added
    to the log atomically; if a poll is interrupted after that, the next poll completes it.
    """
    spark = listing.sparkSession
    poll_number = seen_files.version().progress.get("polls", 0) + 1
    poll_dir = log_dir / f"poll={poll_number}"
    was_interrupted = poll_dir.exists()
    if not was_interrupted:
        with scratch_scope():
            new_files = materialize(listing.join(seen_files.read(), "uri", "left_anti"))
            if new_files.isEmpty():
                return
            temp_dir = log_dir / f"_{uuid.uuid4().hex}"
            new_files.write.parquet(str(temp_dir))
            temp_dir.move_to(poll_dir)
    seen_files.copy_in(
        spark.read.schema(listing.schema).parquet(str(poll_dir)), {"polls": poll_number}
    )
    seen_files.compact_when_due()
    if was_interrupted:
        _log_new_files(listing, log_dir, seen_files)


def _create_file_watch_job(
    listing: DataFrame,
    checkpoint: str,
    report_types: dict[str, str],
    process_batch: Callable[[MicroBatch], DataFrame],
) -> StreamJob:
    """Run ``process_batch`` on new rows of a lazy ``listing`` in a job that stores its report."""
    spark = listing.sparkSession
    log_dir = f"{checkpoint}/arrivals"
    new_files = read_parquet_stream(
        spark, log_dir, {**dict(listing.dtypes), "poll": "int"}
    )
    report = VersionedTable(
        spark, f"{checkpoint}/report", report_types, list(report_types)[:1]
    )
    seen_files = VersionedTable(
        spark, f"{checkpoint}/known", {"uri": "string"}, ["uri"]
    )
    discover = partial(_log_new_files, listing, StoragePath(spark, log_dir), seen_files)

    def write_batch(batch: MicroBatch) -> None:
        report.append(process_batch(batch), batch.progress)

    return StreamJob(
        new_files, f"{checkpoint}/stream", report, write_batch, discover=discover
    )


def detect_new_media(
    spark: SparkSession,
    images_dir: str,
    videos_dir: str,
    staging_dir: str,
    checkpoint: str,
    model: Model,
) -> StreamJob:
    """Score media as it lands and stage the records. The job's table lists unreadable files."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        records, unreadable = score_media(batch.rows, model)
        delivery = StagingDelivery(
            spark, staging_dir, f"{batch.stream_id}-{batch.number}"
        )
        if not delivery.is_drafted():
            delivery.draft(records)
        delivery.release()
        return unreadable

    report_types = {"source_id": "string", "problem": "string", "frames_read": "int"}
    return _create_file_watch_job(
        scan_media(spark, images_dir, videos_dir),
        checkpoint,
        report_types,
        process_batch,
    )


def load_arriving_files(
    spark: SparkSession, staging_dir: str, checkpoint: str, loader: Loader
) -> StreamJob:
    """Load staging files as they land. The job's table lists the rejected files.

    Rejected files are not retried; once fixed, a batch load with the same checkpoint loads them.
    """

    def process_batch(batch: MicroBatch) -> DataFrame:
        inspected = inspect_headers(loader.pending(batch.rows))
        loader.load(inspected)
        return inspected.filter("NOT accepted")

    report_types = {"file_path": "string", "missing_columns": "string"}
    return _create_file_watch_job(
        list_staging(spark, staging_dir), checkpoint, report_types, process_batch
    )
