"""Validation and deduplication of staged detections.

Input rows have ``file_path``, ``record_number`` and the record columns, as text or already typed.
Other columns pass through. Each staging file is cleaned independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from framelake.functions.cells import cell_text, cast_numeric_columns
from framelake.functions.predicates import (
    has_valid_box,
    has_valid_confidence,
    is_image,
    is_loadable,
    is_video,
    not_null,
)
from framelake.operators.ranking import first_per_group
from framelake.schema import RECORD_COLUMNS, RECORD_TYPES, require_record_columns
from framelake.scratch import materialize

# Columns required to identify a detection.
KEY_COLUMNS = (
    "source_type",
    "source_id",
    "class_id",
    "class_name",
    "confidence",
    "detection_id",
)

MISSING_KEY = "missing_key"
UNREADABLE = "unreadable"
CONFIDENCE_RANGE = "confidence_range"
INVALID_BOX = "invalid_box"
DUPLICATE = "duplicate"
DEFECTS = (MISSING_KEY, UNREADABLE, CONFIDENCE_RANGE, INVALID_BOX)

_ID_IN_FILE = ["file_path", "detection_id"]


def _fails(rule: Column) -> Column:
    """Return true where ``rule`` evaluates to false or null."""
    return ~rule.eqNullSafe(True)


def with_defect(staged: DataFrame) -> DataFrame:
    """Cast the record columns and add ``defect``: the first failed validation rule, or null."""
    require_record_columns(staged.columns)
    string_cols = [name for name, dtype in RECORD_TYPES.items() if dtype == "string"]
    # In the other numeric columns, missing and malformed values both become null anyway.
    cols_to_normalize = (*string_cols, "class_id", "confidence", "timestamp_sec")
    flags = {
        "_has_keys": not_null(*KEY_COLUMNS),
        "_needs_time": not_null("timestamp_sec") | is_video(),
    }
    normalized = staged.withColumns(
        {name: cell_text(name) for name in cols_to_normalize}
    ).withColumns(flags)
    is_timestamp_valid = not_null("timestamp_sec") | ~col("_needs_time")
    is_parseable = (
        not_null("class_id", "confidence", "frame_number") & is_timestamp_valid
    )
    defect = (
        when(~col("_has_keys"), MISSING_KEY)
        .when(_fails(is_parseable), UNREADABLE)
        .when(_fails(has_valid_confidence()), CONFIDENCE_RANGE)
        .when(_fails(has_valid_box()), INVALID_BOX)
    )
    return cast_numeric_columns(normalized).withColumn("defect", defect).drop(*flags)


def clean_records(staged: DataFrame) -> DataFrame:
    """Return typed, valid rows, keeping the first per ``detection_id`` in each file.

    A valid row is kept even if an invalid duplicate precedes it. Derived columns are not recomputed.
    """
    # Filtering first would make Catalyst inline the numeric parsing in the filter and run it twice.
    order_by = [col("defect").isNotNull(), "record_number"]
    deduplicated = first_per_group(with_defect(staged), _ID_IN_FILE, order_by)
    return deduplicated.filter(col("defect").isNull()).drop("defect")


def loadable_rows(staged: DataFrame) -> DataFrame:
    """Return cleaned image and video rows. Other source types pass cleaning but are never loaded."""
    return clean_records(staged).filter(is_loadable())


def deduplicate_loadable_rows(
    staged: DataFrame, file_order: Column, is_clean: bool = False
) -> DataFrame:
    """Deduplicate ``loadable_rows`` by id, keeping the row from the first file in ``file_order``.

    Full rows are shuffled once instead of by file and then by id. To allow this, rows that cleaning
    would drop as duplicates of a non-loadable row are identified first. Set ``is_clean`` if the
    input has already been through ``clean_records`` and only needs deduplication across files.
    """
    if is_clean:
        return first_per_group(
            staged.filter(is_loadable()), ["detection_id"], [file_order]
        )
    position = struct("record_number")
    non_loadable = with_defect(staged).filter(~is_loadable())
    valid_position = when(col("defect").isNull(), position)
    first_non_loadable = non_loadable.groupBy(struct(*_ID_IN_FILE).alias("_id")).agg(
        F.min(valid_position).alias("_from")
    )
    loadable = with_defect(staged).filter(is_loadable())
    joined = loadable.join(
        materialize(first_non_loadable), struct(*_ID_IN_FILE) == col("_id"), "left"
    )
    is_dropped = col("defect").isNotNull() | (position > col("_from")).eqNullSafe(True)
    flagged = joined.withColumn("_is_dropped", is_dropped).drop(
        "defect", "_id", "_from"
    )
    deduplicated = first_per_group(
        flagged, ["detection_id"], ["_is_dropped", file_order, "record_number"]
    )
    return deduplicated.filter("NOT _is_dropped").drop("_is_dropped")


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Return every row that ``clean_records`` drops, with its ``reason`` and raw ``cells``.

    Duplicates also include the record number of the retained row.
    """
    validated = with_defect(staged.withColumn("cells", struct(*RECORD_COLUMNS)))
    valid_record_number = when(col("defect").isNull(), col("record_number"))
    duplicate_ids = (
        validated.groupBy(*_ID_IN_FILE)
        .agg(
            F.min(valid_record_number).alias("first_valid"),
            count(valid_record_number).alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    is_duplicate = valid_record_number > col("first_valid")
    with_reasons = validated.join(
        materialize(duplicate_ids), _ID_IN_FILE, "left"
    ).select(
        "file_path",
        "record_number",
        "detection_id",
        when(is_duplicate, DUPLICATE).otherwise(col("defect")).alias("reason"),
        when(is_duplicate, col("first_valid")).alias("kept_record_number"),
        "cells",
    )
    return with_reasons.filter(not_null("reason"))


def quality_by_file(staged: DataFrame) -> DataFrame:
    """Count each file's rows by outcome: rejected (per rule), unrouted or loadable."""
    is_valid = col("defect").isNull()
    record_number = col("record_number")
    per_id = (
        with_defect(staged)
        .groupBy(*_ID_IN_FILE)
        .agg(
            count("*").alias("rows_read"),
            *(count_if(col("defect") == defect).alias(defect) for defect in DEFECTS),
            greatest(count_if(is_valid) - 1, lit(0)).alias(DUPLICATE),
            F.min(when(is_valid, record_number)).alias("kept"),
            F.min(when(is_valid & ~is_loadable(), record_number)).alias("unrouted"),
            F.min(when(is_valid & is_image(), record_number)).alias("image_rows"),
            F.min(when(is_valid & is_video(), record_number)).alias("video_rows"),
        )
    )
    routes = ("unrouted", "image_rows", "video_rows")
    per_file = per_id.groupBy("file_path").agg(
        *(F.sum(name).alias(name) for name in ("rows_read", *DEFECTS, DUPLICATE)),
        *(count_if(col(route) == col("kept")).alias(route) for route in routes),
    )
    return per_file.withColumn(
        "loadable_share", expr("(image_rows + video_rows) / rows_read")
    )
