"""Queries that inspect staging files and clean their rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from framelake.operators import cleaning, staging_files
from framelake.plans.maintain import write_quarantine
from framelake.scratch import scratch_folder
from framelake.sources.tables import read_table


def _read_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "staging_files")
    return files.filter(staging_files.is_staging_file("staging"))


def _read_loaded_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_files.listed_paths(read_table(spark, data_dir, "load_checkpoint"))


def check_staging_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staging file's header and report any missing required columns."""
    return staging_files.check_headers(_read_staging_files(spark, data_dir))


def pending_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging files not yet recorded in the checkpoint, with their load order."""
    size_bytes = octet_length("file_text").cast("bigint").alias("size_bytes")
    files = _read_staging_files(spark, data_dir).select("file_path", size_bytes)
    pending = staging_files.pending_files(files, _read_loaded_paths(spark, data_dir))
    return staging_files.with_load_order(pending).select(
        "file_path", "load_order", "size_bytes"
    )


def find_renamed_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending staging files that duplicate another file's content."""
    return staging_files.find_duplicate_files(
        _read_staging_files(spark, data_dir), _read_loaded_paths(spark, data_dir)
    )


def clean_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, valid staged rows, deduplicated by id within each file."""
    return cleaning.clean_records(read_table(spark, data_dir, "staged_rows"))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected staged rows to a quarantine table, and return their rejection reasons."""
    staged = read_table(spark, data_dir, "staged_rows")
    return write_quarantine(staged, scratch_folder(spark, "quarantine")).drop("cells")


def staging_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loadable rows and rows rejected by each rule, per staging file."""
    return cleaning.quality_by_file(read_table(spark, data_dir, "staged_rows"))
