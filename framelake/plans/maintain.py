"""Idempotent maintenance jobs that correct or reorganise warehouse data.

Parsing staged rows accounts for much of a job's cost. To run several jobs on the same rows,
materialize their ``loadable_rows`` once and pass the result with ``is_clean=True``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    to_date,
    zeroifnull,
)

from framelake.functions.predicates import is_video_with_timestamp
from framelake.functions.timing import ingestion_day
from framelake.operators.batches import with_window
from framelake.operators.cleaning import (
    clean_records,
    deduplicate_loadable_rows,
    rejected_rows,
)
from framelake.operators.duplicates import get_earliest_records
from framelake.operators.ranking import first_per_group
from framelake.sources.catalog import CatalogTable
from framelake.sources.csv_warehouse import read_csv_table, register_csv_table
from framelake.sources.versioned import VersionedTable
from framelake.sources.warehouse import to_warehouse_rows

INSERTED = "inserted"
UPDATED = "updated"


def _exclude_stored_ids(records: DataFrame, stored: DataFrame) -> DataFrame:
    # Spark can't split a skewed key on the right side of an anti join, so deduplicate it first.
    return records.join(
        stored.select("detection_id").distinct(), "detection_id", "left_anti"
    )


def deduplicate_new_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate by detection id, keeping the first file's record, and drop ids in ``stored``."""
    return _exclude_stored_ids(
        first_per_group(records, ["detection_id"], ["file_path"]), stored
    )


def merge_new(
    staged: DataFrame, warehouse: VersionedTable, is_clean: bool = False
) -> DataFrame:
    """Insert staged detections whose id is not in the warehouse, and return the inserted rows."""
    deduplicated = deduplicate_loadable_rows(staged, asc("file_path"), is_clean)
    return warehouse.append(
        to_warehouse_rows(_exclude_stored_ids(deduplicated, warehouse.read()))
    )


def upsert_rescored(
    staged: DataFrame, warehouse: VersionedTable, is_clean: bool = False
) -> DataFrame:
    """Upsert rescored detections by id, using the record from the last file that contains each.

    Returns the ``outcome`` of each staged ``detection_id``: inserted or updated.
    """
    existing_ids = (
        warehouse.read()
        .select("detection_id", lit(UPDATED).alias("outcome"))
        .distinct()
    )
    changes = deduplicate_loadable_rows(staged, desc("file_path"), is_clean)
    written = warehouse.replace(to_warehouse_rows(changes), ["detection_id"])
    outcomes = written.select("detection_id").join(existing_ids, "detection_id", "left")
    return outcomes.fillna({"outcome": INSERTED})


def republish_windows(
    staged: DataFrame, warehouse: VersionedTable, is_clean: bool = False
) -> DataFrame:
    """Overwrite each restaged 10-second video window in full, leaving other windows unchanged.

    Returns each window of the table with ``rows_before``, ``rows_after`` and ``replaced``.
    """
    window_key = ["source_id", "window_10s"]
    before = warehouse.read()
    cleaned = staged if is_clean else clean_records(staged)
    restaged = with_window(cleaned.filter(is_video_with_timestamp()))
    latest = first_per_group(
        restaged, [*window_key, "detection_id"], [desc("file_path")]
    )
    written = warehouse.replace(to_warehouse_rows(latest), window_key)

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(*window_key, lit(side).alias("side")).dropna()

    tagged = tag_side(before, "before").union(tag_side(warehouse.read(), "after"))
    side = col("side")
    return (
        tagged.union(tag_side(written, "new"))
        .groupBy(*window_key)
        .agg(
            count_if(side == "before").alias("rows_before"),
            count_if(side == "after").alias("rows_after"),
            bool_or(side == "new").alias("replaced"),
        )
    )


def _loaded_before(day_ordinal: int) -> Column:
    """Match rows loaded before the given day. The predicate can be pushed down to Parquet."""
    return expr(f"loaded_at < TIMESTAMP_NTZ '{date.fromordinal(day_ordinal)}'")


def archive_old_rows(
    warehouse: VersionedTable, archive: VersionedTable, retention_days: int
) -> None:
    """Move the rows loaded more than ``retention_days`` before the latest load day to ``archive``.

    Rows are deleted from the warehouse only after they are committed to the archive. Both tables
    track a move counter, so a run interrupted between the two steps is completed by the next one.
    """

    def complete_pending_move() -> None:
        progress = archive.version().progress
        if progress.get("moves", 0) > warehouse.version().progress.get(
            str(archive.location), 0
        ):
            warehouse.remove(
                _loaded_before(progress["day"]),
                {str(archive.location): progress["moves"]},
            )

    complete_pending_move()
    stored = warehouse.read()
    load_day = to_date("loaded_at")
    earliest_day, latest_day = stored.agg(F.min(load_day), F.max(load_day)).first()
    if earliest_day and (latest_day - earliest_day).days > retention_days:
        cutoff = latest_day.toordinal() - retention_days
        move_progress = {
            "moves": archive.version().progress.get("moves", 0) + 1,
            "day": cutoff,
        }
        archive.copy_in(stored.filter(_loaded_before(cutoff)), move_progress)
        complete_pending_move()


def _write_new_table(df: DataFrame, location: str) -> DataFrame:
    """Write plain Parquet to a location that must not exist yet, and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_deduplicated(detections: DataFrame, location: str) -> DataFrame:
    """Write a new table deduplicated by detection id. The input is not modified."""
    return _write_new_table(get_earliest_records(detections), location)


def write_quarantine(staged: DataFrame, location: str) -> DataFrame:
    """Write rejected rows and their raw values to a new quarantine table for repair."""
    return _write_new_table(rejected_rows(staged), location)


def _control_totals(df: DataFrame) -> DataFrame:
    partial_totals = df.groupBy(
        "source_type", "ingestion_date", "file_path", "source_id"
    ).agg(count("*").alias("rows"), F.sum("area_pixels").alias("area"))
    return partial_totals.groupBy(
        "source_type", ingestion_day().alias("ingestion_day")
    ).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("file_path").alias("input_files"),
        count_distinct("source_id").alias("source_count"),
        zeroifnull(F.sum("area")).alias("area_sum"),
    )


def convert_csv_warehouse(
    spark: SparkSession,
    csv_folder: str,
    warehouse: CatalogTable,
    database: str,
    name: str,
) -> DataFrame:
    """Copy a folder of small CSV batches into the warehouse and register it as ``name``.

    The folder itself is registered as ``<name>_csv``. Converting a file again replaces its rows.
    Returns control totals per source type and day, computed from the registered table.
    """
    records = read_csv_table(
        spark, register_csv_table(spark, csv_folder, database, f"{name}_csv")
    )
    warehouse.replace(to_warehouse_rows(records), ["file_path"])
    return _control_totals(spark.table(warehouse.register(database, name)))
