"""Column expressions for video timestamps and detection run dates.

Video timestamps are offsets in seconds from the start of the video, so windows are computed with
arithmetic on doubles rather than Spark's timestamp windows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, isnan, substring, when

from framelake.functions.predicates import has_valid_timestamp

WINDOW_SECONDS = 10
FALLBACK_FPS = 25.0
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def frame_time(frame_number: Column, fps: Column) -> Column:
    """Convert a frame number to seconds. A null, NaN or non-positive ``fps`` falls back to 25."""
    return frame_number / when((fps > 0) & ~isnan(fps), fps).otherwise(FALLBACK_FPS)


def window_index(window_seconds: int = WINDOW_SECONDS) -> Column:
    """Return the index of the half-open tumbling window that contains ``timestamp_sec``.

    Negative timestamps give negative indices. The result is null if the timestamp is null or so
    large that the window bounds would overflow a bigint.
    """
    return when(has_valid_timestamp(), floor(col("timestamp_sec") / window_seconds))


def window_start(window_seconds: int = WINDOW_SECONDS) -> Column:
    return (window_index(window_seconds) * window_seconds).alias("window_start_sec")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``. Timezone-naive values are never shifted."""
    return substring(timestamp.cast("string"), 1, 19)


def ingestion_day() -> Column:
    """Parse the yyyy-MM-dd prefix of ``ingestion_date``, returning null if it isn't a valid date."""
    date_prefix = substring("ingestion_date", 1, 10)
    return when(date_prefix.rlike(r"^\d{4}-\d\d-\d\d$"), date_prefix.try_cast("date"))
