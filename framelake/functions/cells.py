"""Parse CSV text into typed values.

CSV dialect: comma-delimited fields, optional double quoting with embedded quotes escaped by
doubling, no backslash escapes, and LF or CRLF record separators.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from framelake.schema import RECORD_TYPES

# Strings treated as null in staging files, matching the default NA values in pandas.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's reader and writer options for the dialect. By default the writer would trim values.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Options for CSV files that this library writes and reads back.
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
}

# A plain cast would also accept "Infinity", "1d" and "0x1p3".
NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# An opening quote only counts at the start of a field. A truncated file may lack the closing quote.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?+'
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"
_QUOTED_CONTENT_PATTERN = r'\A"((?:[^"]++|"")*+)"?+'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines. A quoted field may span lines."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_replace(field, _QUOTED_CONTENT_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), content).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a record into an array of fields. Unlike ``from_csv``, this needs no fixed schema."""
    fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        plain_fields
    )


def _null_if_missing_sql(cell_sql: str) -> str:
    na_literals = ", ".join(f"'{value}'" for value in NA_VALUES)
    return f"CASE WHEN {cell_sql} NOT IN ({na_literals}) THEN {cell_sql} END"


def cell_text(col_name: str) -> Column:
    """Return a staging column's raw text, with NA values converted to null."""
    return expr(_null_if_missing_sql(f"string({col_name})"))


def cell_texts(col_name: str) -> Column:
    """Like ``cell_text``, but applied to each element of an array column."""
    return expr(f"transform({col_name}, cell -> {_null_if_missing_sql('cell')})")


def _cast_numeric_sql(cell_sql: str, double_sql: str, dtype: str) -> str:
    """Build SQL that casts a cell to ``dtype``. ``double_sql`` is the cell parsed as a double."""
    if dtype == "double":
        return f"CASE WHEN abs({double_sql}) < double('inf') THEN {double_sql} END"
    if dtype == "int":
        return f"try_cast({double_sql} AS int)"
    # Cast via decimal, since above about 1e15 a double loses precision that a bigint retains.
    exact_sql = f"try_cast(try_cast({cell_sql} AS decimal(38, 18)) AS bigint)"
    abs_sql = f"abs({double_sql})"
    return f"CASE WHEN {abs_sql} < 1e15 THEN bigint({double_sql}) WHEN {abs_sql} < 1e19 THEN {exact_sql} END"


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast numeric record columns to their schema types. Invalid or overflowing values become null.

    Integers are truncated toward zero, since producers often write 3 as ``3.0``.
    """
    numeric_types = {
        name: dtype for name, dtype in RECORD_TYPES.items() if dtype != "string"
    }
    strings_sql = ", ".join(f"string({name})" for name in numeric_types)
    # One lambda for all cells: 21 inlined parsers make a generated method too large for the JIT.
    parse_sql = (
        f"cell -> CASE WHEN cell RLIKE r'{NUMBER_PATTERN}' THEN double(cell) END"
    )
    parsed_df = df.withColumn(
        "_numbers", expr(f"transform(array({strings_sql}), {parse_sql})")
    )
    typed_cols = {
        name: expr(_cast_numeric_sql(name, f"get(_numbers, {index})", dtype))
        for index, (name, dtype) in enumerate(numeric_types.items())
    }
    return parsed_df.withColumns(typed_cols).drop("_numbers")
