"""Warnings about input that a job skipped."""

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_ROWS = 10

log = logging.getLogger("framelake")


def log_row_warnings(df: DataFrame, message: str) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows. Jobs also return the full set as a DataFrame."""
    sample_rows = df.take(MAX_LOGGED_ROWS + 1)
    for row in sample_rows[:MAX_LOGGED_ROWS]:
        log.warning("%s: %s", message, row.asDict())
    if len(sample_rows) > MAX_LOGGED_ROWS:
        log.warning("%s: there are more; the job's result lists them all", message)
