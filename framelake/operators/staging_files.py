"""File-level staging checks: validate files, find pending ones and detect duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    btrim,
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substr,
    when,
)

from framelake.functions.cells import csv_fields
from framelake.operators.ranking import with_position
from framelake.schema import RECORD_COLUMNS
from framelake.scratch import materialize

_CSV_NAME_PATTERN = r"\A[^./][^/]*\.csv\z"
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def is_staging_file(folder_name: str) -> Column:
    """Check whether ``file_path`` is a non-hidden ``*.csv`` file directly in the folder."""
    prefix = f"{folder_name}/"
    file_name = substr("file_path", lit(len(prefix) + 1))
    return col("file_path").startswith(prefix) & file_name.rlike(_CSV_NAME_PATTERN)


def header_fields(text: Column) -> Column:
    """Parse a file's first non-empty line into CSV fields, skipping any byte order mark."""
    line = regexp_extract(text, _FIRST_LINE_PATTERN, 1)
    return when(line == "", array().cast("array<string>")).otherwise(csv_fields(line))


def required_column_names() -> Column:
    """Return the required header column names as an array, in record schema order."""
    return split(lit(",".join(RECORD_COLUMNS)), ",")


def with_header_validation(files: DataFrame) -> DataFrame:
    """Validate each ``header``, adding ``accepted``, ``missing_columns`` and ``extra_count``."""
    required = required_column_names()
    missing = array_except(required, "header")
    extras = F.filter("header", lambda name: ~array_contains(required, name))
    return files.withColumns(
        {
            "accepted": size(missing) == 0,
            "missing_columns": array_join(missing, ","),
            "extra_count": size(extras),
        }
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Parse and validate the headers of files given as ``file_path`` and ``file_text``."""
    headers = files.select("file_path", header_fields(col("file_text")).alias("header"))
    return with_header_validation(headers).drop("header")


def listed_paths(entries: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-blank ``loaded_path`` values as ``file_path``."""
    paths = entries.select(btrim("loaded_path", lit(" \t\r\n")).alias("file_path"))
    return paths.filter(col("file_path") != "").distinct()


def pending_files(files: DataFrame, loaded_paths: DataFrame) -> DataFrame:
    """Return files whose path has not been loaded. Content and modification time are ignored."""
    return files.join(loaded_paths, "file_path", "left_anti")


def with_load_order(files: DataFrame) -> DataFrame:
    """Add a 1-based ``load_order`` by file path, the order in which a strict load reads files."""
    return with_position(files, ["file_path"], "load_order")


def find_duplicate_files(files: DataFrame, loaded_paths: DataFrame) -> DataFrame:
    """Return pending files whose ``file_text`` duplicates another file's, each with its original.

    The original is the first loaded file with that content or, failing that, the first pending one.
    Only digests are shuffled, never file contents.
    """
    digests = files.filter(col("file_text") != "").select(
        "file_path", sha2("file_text", 256).alias("digest")
    )
    flagged = digests.join(
        loaded_paths.withColumn("listed", lit(True)), "file_path", "left"
    )
    statuses = materialize(
        flagged.select("digest", isnull("listed").alias("pending"), "file_path")
    )
    digest_groups = statuses.groupBy("digest").agg(
        F.min(struct("pending", "file_path")).alias("first"), count("*").alias("files")
    )
    originals = materialize(digest_groups.filter("files > 1"))
    duplicates = (
        statuses.filter("pending")
        .join(originals, "digest")
        .filter("file_path != first.file_path")
    )
    return duplicates.select(
        "file_path",
        col("first.file_path").alias("original_path"),
        (~col("first.pending")).alias("original_loaded"),
    )
