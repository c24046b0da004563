"""Run a user-supplied SQL script against the warehouse."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from framelake.scratch import materialize
from framelake.sources.catalog import quote_identifier

_COMMENT = r"--[^\n]*+|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*+`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])++", re.DOTALL)
_ONLY_COMMENTS = re.compile(rf"(?:{_COMMENT}|\s)*+", re.DOTALL)


class ScriptError(RuntimeError):
    """Raised when a script statement fails. Earlier statements are not rolled back."""


def split_statements(script: str) -> list[str]:
    """Split on semicolons outside quotes and comments. The final semicolon is optional."""
    segments = _STATEMENT.findall(script)
    return [
        segment.strip() for segment in segments if not _ONLY_COMMENTS.fullmatch(segment)
    ]


def _snapshot(result: DataFrame) -> DataFrame:
    """Eagerly materialize a query result on shared storage, preserving row order."""
    positional_df = result.toDF(*(f"c{index}" for index in range(len(result.columns))))
    materialized = materialize(
        positional_df.withColumn("place", monotonically_increasing_id())
    )
    return materialized.orderBy("place").drop("place").toDF(*result.columns)


def _run_statement(spark: SparkSession, number: int, statement: str) -> list[DataFrame]:
    try:
        result = spark.sql(statement)
        return [_snapshot(result)] if result.columns else []
    except (PySparkException, Py4JJavaError) as error:
        raise ScriptError(f"statement {number} failed: {statement}\n{error}") from error


def run_script(
    spark: SparkSession, script: str, database: str = "default"
) -> Iterator[DataFrame]:
    """Run the statements in order, and yield the full result of each one that returns columns.

    The script starts in ``database``; the session's original database is restored afterwards.
    Later statements don't affect earlier results. The first failure raises ``ScriptError``.
    """
    original_database = spark.catalog.currentDatabase()
    spark.sql(f"USE {quote_identifier(database)}")
    try:
        for number, statement in enumerate(split_statements(script), 1):
            yield from _run_statement(spark, number, statement)
    finally:
        spark.catalog.setCurrentDatabase(original_database)
