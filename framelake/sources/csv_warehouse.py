"""Query a directory of published CSV batches in place as an external table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, ltrim, substr, transform

from framelake.functions.cells import (
    CSV_OPTIONS,
    csv_fields,
    split_csv_records,
    cast_numeric_columns,
)
from framelake.functions.predicates import has_class
from framelake.schema import RECORD_COLUMNS, ddl
from framelake.sources.catalog import quote_literal, recreate_external
from framelake.sources.folders import list_files, open_file
from framelake.sources.storage import StoragePath
from framelake.tasks import flat_map_rows

_FOLDER_PROPERTY = "framelake.folder"
# Spark skips paths with a component starting with "_" or ".". Match those CSV files, except for
# Spark's own uncommitted output under _temporary.
_HIDDEN_BATCH_PATTERN = r"(?is)\A(?!.*/_temporary/).*/[_.].*\.csv\z"


def register_csv_table(
    spark: SparkSession, folder: str, database: str, table_name: str, **options: str
) -> str:
    """Recreate an external table over a directory of CSV batches and return its qualified name.

    Fields map to the 28 record columns by position. They are declared as strings because Spark's
    CSV reader rejects ``3.0`` as an integer; ``read_csv_table`` casts them. The line separator is
    fixed to LF, since per-file auto-detection merges records in files with mixed line endings.

    ``options`` override the reader defaults: ``multiLine="false"`` lets Spark split large files
    that have no line breaks inside fields, and ``escape`` sets the quote escape character.
    """
    layout_options = {
        "multiLine": "true",
        "lineSep": "\n",
        "recursiveFileLookup": "true",
    }
    reader_options = {**CSV_OPTIONS, **layout_options, **options}
    options_sql = ", ".join(
        f"{quote_literal(key)} {quote_literal(value)}"
        for key, value in reader_options.items()
    )
    location = quote_literal(str(StoragePath(spark, folder)))
    definition = (
        f"({ddl(dict.fromkeys(RECORD_COLUMNS, 'string'))}) USING csv OPTIONS ({options_sql}) "
        f"LOCATION {location} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {location})"
    )
    return recreate_external(spark, database, table_name, definition)


def _strip_carriage_return(df: DataFrame) -> DataFrame:
    """Strip the CR left by a CRLF from each record's last non-null field, even in short records."""
    index_exprs = (
        f"IF({name} IS NULL, NULL, {i})" for i, name in enumerate(RECORD_COLUMNS)
    )
    column_exprs = (
        rf"IF(last = {i} AND endswith({name}, '\r'), "
        f"nullif(left({name}, length({name}) - 1), ''), {name}) AS {name}"
        for i, name in enumerate(RECORD_COLUMNS)
    )
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path", f"greatest({','.join(index_exprs)}) AS last"
    )
    return indexed_df.selectExpr("file_path", *column_exprs)


def _read_file_contents(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        with open_file(file["uri"]) as stream:
            yield {"file_path": file["uri"], "content": stream.read()}


def _read_hidden_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List batch files that Spark's file sources treat as hidden, such as ``_DSC0042_w0.csv``."""
    relative_path = substr("uri", lit(len(folder) + 1))
    return list_files(spark, folder, recursive=True).filter(
        relative_path.rlike(_HIDDEN_BATCH_PATTERN)
    )


def _parse_hidden_batches(hidden_files_df: DataFrame) -> DataFrame:
    contents_df = flat_map_rows(
        hidden_files_df, _read_file_contents, "file_path string, content binary"
    )
    text = ltrim(col("content").cast("string"), lit("\ufeff"))
    fields = explode(transform(split_csv_records(text), csv_fields)).alias("fields")
    column_exprs = (
        f"nullif(get(fields, {i}), '') AS {name}"
        for i, name in enumerate(RECORD_COLUMNS)
    )
    return contents_df.select("file_path", fields).selectExpr(
        "file_path", *column_exprs
    )


def read_csv_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a registered CSV table as typed records with their ``file_path``, dropping header rows.

    Includes batch files that Spark treats as hidden because of their names.
    """
    folder = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())[
        _FOLDER_PROPERTY
    ]
    records_df = _strip_carriage_return(spark.table(table_name))
    if not (hidden_files_df := _read_hidden_batches(spark, folder)).isEmpty():
        records_df = records_df.union(_parse_hidden_batches(hidden_files_df))
    return cast_numeric_columns(records_df.filter(has_class()))
