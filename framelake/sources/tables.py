"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from framelake.schema import RECORD_COLUMNS
from framelake.sources.storage import StoragePath
from framelake.sources.warehouse import open_warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored detections, with the record columns and ``loaded_at``.

    Falls back to the folder's ``warehouse`` if it has one but no detections table, as in a site's
    root folder.
    """
    folder = StoragePath(spark, data_dir)
    if (folder / "detections.parquet").exists() or not (folder / "warehouse").exists():
        return read_table(spark, data_dir, "detections")
    return (
        open_warehouse(spark, f"{folder}/warehouse")
        .read()
        .select(*RECORD_COLUMNS, "loaded_at")
    )
