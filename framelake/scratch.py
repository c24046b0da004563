"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from framelake.sources.storage import StoragePath


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="framelake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused folder path on shared storage."""
    return str(
        StoragePath(spark, _shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )


class _ScratchTable(StoragePath):
    """A scratch folder that generates its own unique path, so it is safe to delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, scratch_folder(spark, "step"))

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(), True)


_scoped_tables: ContextVar[list[_ScratchTable] | None] = ContextVar(
    "made_in_scope", default=None
)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, using the ``reader`` session if given.

    This truncates the lineage and tolerates executor loss. It also gives the planner accurate
    size statistics: in a join, Spark broadcasts the data only if it is under the threshold, and
    otherwise shuffles and splits skewed keys, which it can't do directly above an aggregate.
    """
    spark = reader or df.sparkSession
    table = _ScratchTable(spark)
    tracked_tables = _scoped_tables.get()
    if tracked_tables is not None:
        tracked_tables.append(table)
    df.write.parquet(str(table))
    return spark.read.schema(df.schema).parquet(str(table))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside the block."""
    tracked_tables: list[_ScratchTable] = []
    token = _scoped_tables.set(tracked_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tracked_tables:
            table.remove()
