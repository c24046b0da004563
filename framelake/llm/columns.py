"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def quoted_col(col_name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + col_name.replace("`", "``") + "`")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(col_name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct: Column, col_names: Sequence[str]
) -> DataFrame:
    """Expand ``struct`` into the columns ``col_names``, replacing any columns with those names.

    The ``inline`` generator makes Spark evaluate the struct once per row, regardless of how many
    downstream filters and projections reference its fields.
    """
    replaced_names = {name.lower() for name in col_names}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_cols, inline(array(struct)).alias(*col_names))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of for each element that uses it."""
    return transform(array(value), lambda bound: body(bound))[0]
