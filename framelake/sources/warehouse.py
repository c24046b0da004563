"""The warehouse table and the auxiliary tables that loads use to track staging files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, localtimestamp

from framelake.operators.batches import with_window
from framelake.schema import WAREHOUSE_TYPES
from framelake.sources.catalog import CatalogTable
from framelake.sources.versioned import VersionedTable

# Clusters each video's windows together, while letting a very long recording span many parts.
WAREHOUSE_SORT_COLUMNS = ("source_type", "source_id", "window_10s")


def open_warehouse(spark: SparkSession, location: str) -> CatalogTable:
    """Open the warehouse table of detection records."""
    return CatalogTable(spark, location, WAREHOUSE_TYPES, WAREHOUSE_SORT_COLUMNS)


def open_file_path_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open a table with a single ``file_path`` column."""
    return VersionedTable(spark, location, {"file_path": "string"}, ["file_path"])


def to_warehouse_rows(records: DataFrame) -> DataFrame:
    """Add the window column and, if missing, a current ``loaded_at`` and a null ``file_path``."""
    defaults = {"file_path": lit(None).cast("string"), "loaded_at": localtimestamp()}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in records.columns
    }
    return with_window(records).withColumns(missing_columns)
