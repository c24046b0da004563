"""Jobs that load staging files into the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, when

from framelake.notices import log_row_warnings
from framelake.operators.batches import batch_key, batch_manifest
from framelake.operators.cleaning import UNREADABLE, loadable_rows, with_defect
from framelake.operators.staging_files import listed_paths, pending_files
from framelake.plans.maintain import deduplicate_new_records
from framelake.scratch import materialize
from framelake.sources.staging import inspect_headers, list_staging, read_records
from framelake.sources.versioned import VersionedTable
from framelake.sources.warehouse import (
    open_file_path_table,
    open_warehouse,
    to_warehouse_rows,
)

LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"
FAILED = "failed"
BLOCKED = "blocked"

_HISTORY_TYPES = {
    "file_path": "string",
    "source_type": "string",
    "source_id": "string",
    "window_10s": "bigint",
    "window_start_sec": "bigint",
    "window_end_sec": "bigint",
    "row_count": "bigint",
    "load_number": "bigint",
}

log = logging.getLogger(__name__)


def publish_batches(staged_rows: DataFrame, warehouse: VersionedTable) -> DataFrame:
    """Clean staged rows and publish their batches; return the manifest of what was written.

    Previously published batches are replaced. All batches are committed atomically.
    """
    return batch_manifest(
        warehouse.replace(to_warehouse_rows(loadable_rows(staged_rows)), batch_key())
    )


def _refused_files(inspected_files: DataFrame) -> DataFrame:
    cause = concat(lit("missing columns: "), "missing_columns").alias("cause")
    return inspected_files.filter(~col("accepted")).select("file_path", cause)


def _file_status_rows(files: DataFrame, status: str) -> DataFrame:
    """Build a status row per file, defaulting ``rows_loaded`` to 0 and ``cause`` to null."""
    rows_loaded = col("rows_loaded") if "rows_loaded" in files.columns else lit(0)
    cause = col("cause") if "cause" in files.columns else lit(None)
    return files.select(
        "file_path",
        lit(status).alias("status"),
        rows_loaded.alias("rows_loaded"),
        cause.alias("cause"),
    )


class Loader:
    """Loads each staging file into a warehouse exactly once.

    The checkpoint directory holds two tables of file paths: ``begun``, written before rows are
    published, and ``loaded``, written after. A file already in ``begun`` may have rows in the
    warehouse, which are then replaced; all other loads are append-only, so their cost is
    independent of warehouse size. ``history`` logs every published batch with its row count and
    load number.

    By default there is no deduplication across files, so an ID staged in two files is loaded twice.
    With ``new_ids_only``, IDs already in the warehouse are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        checkpoint: str,
        new_ids_only: bool = False,
    ):
        self.warehouse = open_warehouse(spark, warehouse)
        self.loaded = open_file_path_table(spark, f"{checkpoint}/loaded")
        self.history = VersionedTable(
            spark, f"{checkpoint}/history", _HISTORY_TYPES, ["file_path"]
        )
        self._begun = open_file_path_table(spark, f"{checkpoint}/begun")
        self._new_ids_only = new_ids_only

    def adopt(self, legacy_entries: DataFrame) -> None:
        """Import a legacy system's ``loaded_path`` entries into the checkpoint."""
        self.loaded.append(self.pending(listed_paths(legacy_entries)))

    def pending(self, files: DataFrame) -> DataFrame:
        return pending_files(files, self.loaded.read())

    def publish(self, inspected_files: DataFrame) -> DataFrame:
        """Write the accepted files' clean rows to the warehouse; log and return their batches."""
        files = inspected_files.filter("accepted").select("file_path")
        is_resumed = (
            not self._begun.read().join(files, "file_path", "left_semi").isEmpty()
        )
        self._begun.copy_in(files.hint("rebalance"))
        self._begun.compact_when_due()
        rows = loadable_rows(read_records(inspected_files))
        if self._new_ids_only:
            rows = deduplicate_new_records(
                rows, self.warehouse.read().join(files, "file_path", "left_anti")
            )
        if is_resumed:
            written_rows = self.warehouse.replace(
                to_warehouse_rows(rows), ["file_path"], outdated=files
            )
            return self._log(written_rows, outdated=files)
        return self._log(self.warehouse.append(to_warehouse_rows(rows)))

    def _log(
        self, written_rows: DataFrame, outdated: DataFrame | None = None
    ) -> DataFrame:
        """Add a load's batches to the history, replacing any entries for ``outdated`` files."""
        progress = {"loads": self.history.version().progress.get("loads", 0) + 1}
        batches = batch_manifest(written_rows).withColumn(
            "load_number", lit(progress["loads"])
        )
        if outdated is None:
            logged_batches = self.history.copy_in(batches, progress)
        else:
            logged_batches = self.history.replace(
                batches, ["file_path"], outdated, progress
            )
        self.history.compact_when_due()
        return logged_batches

    def record(self, inspected_files: DataFrame) -> None:
        """Mark accepted files as loaded, including those with no rows left after cleaning."""
        self.loaded.copy_in(
            inspected_files.filter("accepted").select("file_path").hint("rebalance")
        )
        self.loaded.compact_when_due()

    def load(self, inspected_files: DataFrame) -> DataFrame:
        """Publish and checkpoint files; return their ``status``, ``rows_loaded`` and ``cause``."""
        refused = _refused_files(inspected_files)
        log_row_warnings(refused, "refused staging file")
        # Seed each file with a zero count so that files without rows still appear in the result.
        row_counts = inspected_files.filter("accepted").select(
            "file_path", lit(0).alias("rows")
        )
        if not row_counts.isEmpty():
            row_counts = row_counts.union(
                self.publish(inspected_files).select("file_path", "row_count")
            )
            self.record(inspected_files)
        loaded = row_counts.groupBy("file_path").agg(F.sum("rows").alias("rows_loaded"))
        return _file_status_rows(loaded, LOADED).union(
            _file_status_rows(refused, REFUSED)
        )

    def recorded_files(self) -> DataFrame:
        """Return each loaded file's warehouse row and distinct ID counts, which should match."""
        by_file = self.warehouse.read().groupBy("file_path")
        file_counts = by_file.agg(
            count("*").alias("table_rows"),
            count_distinct("detection_id").alias("distinct_ids"),
        )
        return self.loaded.read().join(file_counts, "file_path", "left").fillna(0)


def load_new_files(
    spark: SparkSession,
    staging: str,
    warehouse: str,
    checkpoint: str,
    new_ids_only: bool = False,
) -> DataFrame:
    """Load staging files not yet checkpointed as loaded, and return each file's status.

    A file missing a required column is refused and stays pending; the other files still load.
    """
    loader = Loader(spark, warehouse, checkpoint, new_ids_only)
    return loader.load(inspect_headers(loader.pending(list_staging(spark, staging))))


def _find_invalid_files(inspected_files: DataFrame) -> DataFrame:
    """Return files with a missing column or an unreadable record, along with the ``cause``."""
    # Aggregate instead of filtering so that Spark doesn't duplicate numeric parsing in a filter.
    first_unreadable = F.min(when(col("defect") == UNREADABLE, col("record_number")))
    cause = concat(lit("unreadable record "), first_unreadable.cast("string")).alias(
        "cause"
    )
    causes = with_defect(read_records(inspected_files)).groupBy("file_path").agg(cause)
    return causes.filter(col("cause").isNotNull()).unionByName(
        _refused_files(inspected_files)
    )


def load_until_first_bad_file(
    spark: SparkSession,
    staging: str,
    warehouse: str,
    checkpoint: str,
    new_ids_only: bool = False,
) -> DataFrame:
    """Load pending files in path order up to the first invalid one; return every file's status.

    All pending files are validated in parallel before anything is published. The first invalid file
    is marked ``failed`` with a ``cause``, and the pending files after it are marked ``blocked``.
    """
    loader = Loader(spark, warehouse, checkpoint, new_ids_only)
    files = materialize(list_staging(spark, staging))
    pending = inspect_headers(loader.pending(files))
    skipped = _file_status_rows(files.join(pending, "file_path", "left_anti"), SKIPPED)
    failure = _find_invalid_files(pending).orderBy("file_path").first()
    if failure is None:
        return loader.load(pending).union(skipped)

    log.error("the load stops at %s: %s", failure.file_path, failure.cause)
    path = col("file_path")
    failed = pending.filter(path == failure.file_path).withColumn(
        "cause", lit(failure.cause)
    )
    blocked = pending.filter(path > failure.file_path)
    loaded = loader.load(pending.filter(path < failure.file_path))
    return (
        loaded.union(skipped)
        .union(_file_status_rows(failed, FAILED))
        .union(_file_status_rows(blocked, BLOCKED))
    )
