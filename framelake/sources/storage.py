"""Lightweight file operations on any file system Spark is configured for."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop file system, for marker files, renames and other metadata operations."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        """Return the absolute path with its scheme, not URL-encoded."""
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return self._extended(f"/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid Py4J round trips for every entry.
        statuses = self._fs.listStatus(self._hadoop_path())
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._fs.getContentSummary(self._hadoop_path()).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path())

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file containing ``text``. It must not already exist."""
        temp_path = self._extended(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not move {self} to {target}")

    def _extended(self, suffix: str) -> StoragePath:
        new_path = copy.copy(self)
        new_path._text += suffix
        return new_path

    def _hadoop_path(self):
        return self._path_class(self._text)
