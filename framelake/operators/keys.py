"""Look up a set of keys in a large, sorted table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from framelake.scratch import materialize

Key = Sequence[str | Column]


class KeySet:
    """The distinct values of ``key`` in a DataFrame, matched with null-safe equality."""

    def __init__(self, rows: DataFrame, key: Key):
        self._key = struct(*key)
        self._names = [name for name in key if isinstance(name, str)]
        self._values = materialize(rows.select(self._key.alias("_key")).distinct())

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the keys, with min/max filters for Parquet predicate pushdown."""
        bounds = (f"struct(min(_key.{name}), max(_key.{name}))" for name in self._names)
        for name, (low, high) in zip(
            self._names, self._values.selectExpr(*bounds).first() or ()
        ):
            df = df.filter(col(name).between(low, high) | col(name).isNull())
        return df.join(self._values, self._key == col("_key"), "left_semi")
