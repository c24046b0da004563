"""Filter predicates shared across jobs. String comparisons are always exact matches."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from framelake.schema import IMAGE, VIDEO


def not_null(*col_names: str) -> Column:
    """Check that the columns are all non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def has_class() -> Column:
    """Check that the row has a class name and isn't a CSV header loaded as data."""
    return col("class_name") != "class_name"


def is_class(class_name: str) -> Column:
    return col("class_name") == class_name


def is_image() -> Column:
    return col("source_type") == IMAGE


def is_video() -> Column:
    return col("source_type") == VIDEO


def has_valid_timestamp() -> Column:
    """Check that ``timestamp_sec`` is non-null and safe for bigint arithmetic on whole seconds."""
    return expr("timestamp_sec BETWEEN -4e18 AND 4e18")


def is_video_with_timestamp() -> Column:
    """Check that the row comes from a video and has a source ID and a valid timestamp."""
    return is_video() & not_null("source_id") & has_valid_timestamp()


def is_loadable() -> Column:
    """Check that the warehouse supports the row's source type."""
    return col("source_type").isin(IMAGE, VIDEO)


def has_valid_confidence() -> Column:
    return col("confidence").between(0.0, 1.0)


def has_area() -> Column:
    """Check that the box has positive width and height."""
    return expr("x_max > x_min AND y_max > y_min")


def has_valid_box() -> Column:
    """Check for positive area and non-negative coordinates. The box may extend past the frame."""
    return expr("x_min >= 0 AND y_min >= 0") & has_area()


def has_frame_size() -> Column:
    return expr("frame_width > 0 AND frame_height > 0")
