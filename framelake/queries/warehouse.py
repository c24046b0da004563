"""Queries that load, correct and audit the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, to_date, zeroifnull

from framelake.operators import audits, duplicates
from framelake.plans import maintain
from framelake.plans.export import export_batches, read_export
from framelake.plans.load import publish_batches
from framelake.schema import RECORD_COLUMNS
from framelake.scratch import scratch_folder
from framelake.sources.tables import read_detections, read_table
from framelake.sources.versioned import VersionedTable
from framelake.sources.warehouse import open_warehouse, to_warehouse_rows


def _read_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_rows")


def _working_copy(detections: DataFrame) -> VersionedTable:
    """Create a writable warehouse seeded with ``detections``, as the data folder is read-only."""
    spark = detections.sparkSession
    warehouse = open_warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.copy_in(to_warehouse_rows(detections))
    return warehouse


def load_staging_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged rows as image and video batches, and return the load manifest."""
    warehouse = open_warehouse(spark, scratch_folder(spark, "warehouse"))
    return publish_batches(_read_staged_rows(spark, data_dir), warehouse)


def export_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch as a separate CSV, and return the exported records."""
    export_dir = scratch_folder(spark, "export")
    export_batches(_read_staged_rows(spark, data_dir), export_dir)
    columns = ("detection_id", "source_type", "source_id", "class_name", "confidence")
    return read_export(spark, export_dir).select(
        "file_path", *columns, "window_10s", "batch_rows"
    )


def merge_new_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged rows into the warehouse by id, and return the inserted records."""
    warehouse = _working_copy(read_detections(spark, data_dir))
    inserted = maintain.merge_new(_read_staged_rows(spark, data_dir), warehouse)
    return inserted.select("file_path", *RECORD_COLUMNS)


def upsert_rescored_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the deduplicated warehouse; return every record with its outcome."""
    warehouse = _working_copy(
        duplicates.get_earliest_records(read_detections(spark, data_dir))
    )
    outcomes = maintain.upsert_rescored(_read_staged_rows(spark, data_dir), warehouse)
    # Only rows that came from a staging file have an outcome to look up.
    records = warehouse.read()
    changed = records.filter("file_path IS NOT NULL").join(outcomes, "detection_id")
    unchanged = records.filter("file_path IS NULL").withColumn("outcome", lit("kept"))
    return unchanged.unionByName(changed).select(*RECORD_COLUMNS, "outcome")


def republish_video_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite restaged video windows, and return every window's row counts before and after."""
    warehouse = _working_copy(read_detections(spark, data_dir))
    return maintain.republish_windows(_read_staged_rows(spark, data_dir), warehouse)


def dedupe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the warehouse deduplicated by detection id."""
    location = scratch_folder(spark, "deduplicated")
    return maintain.write_deduplicated(read_detections(spark, data_dir), location)


def archive_old_detections(
    spark: SparkSession, data_dir: str, retention_days: int = 28
) -> DataFrame:
    """Archive rows past the retention period; return both tables' control totals by load day."""
    warehouse = _working_copy(read_detections(spark, data_dir))
    archive = open_warehouse(spark, scratch_folder(spark, "archive"))
    maintain.archive_old_rows(warehouse, archive, retention_days)
    retained = warehouse.read().withColumn("stored_in", lit("warehouse"))
    combined = retained.union(archive.read().withColumn("stored_in", lit("archive")))
    return combined.groupBy("stored_in", to_date("loaded_at").alias("load_day")).agg(
        count("*").alias("row_count"),
        count_distinct("source_id").alias("source_count"),
        zeroifnull(F.sum("area_pixels")).alias("area_sum"),
    )


def reconcile_staging_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staging-only ids, warehouse-only ids and ids with mismatched values, per source."""
    return audits.reconcile(
        _read_staged_rows(spark, data_dir), read_detections(spark, data_dir)
    )


def audit_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored sizes, centres, ratios and regions that are inconsistent with box corners."""
    return audits.audit_derived_columns(read_detections(spark, data_dir))


def audit_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored class names against the detector's label lookup table."""
    labels = read_table(spark, data_dir, "class_labels")
    return audits.audit_class_labels(read_detections(spark, data_dir), labels)


def repair_stale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected copies of rows failing the derived-column or label audit, for restaging."""
    labels = read_table(spark, data_dir, "class_labels")
    return audits.compute_repairs(read_detections(spark, data_dir), labels)


def repeated_loads_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the duplication caused by repeated runs and replayed loads, per source."""
    return duplicates.repeated_loads_by_source(read_detections(spark, data_dir))


def late_window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video windows written by more than one load."""
    return duplicates.late_window_batches(read_detections(spark, data_dir))
