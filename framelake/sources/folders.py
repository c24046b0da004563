"""Directory listings as DataFrames, and file I/O from within Spark tasks.

Spark's built-in file sources skip empty files and names that start with an underscore, such as a
camera's ``_DSC0042.JPG``, and can't split a video across tasks. Jobs therefore list directories
into a DataFrame, filter and join it as usual, shuffle only the paths, and let each task read
the bytes it needs through PyArrow.
"""

import io
import math
import os
import posixpath
import threading
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from framelake.sources.storage import StoragePath
from framelake.tasks import flat_map_rows

FILE_SCHEMA = "uri string, file_path string, size_bytes bigint"
BYTES_PER_TASK = 128 << 20
# Cap on tasks per stage; beyond it, each task processes more data.
MAX_TASKS = 100_000
# Each listing task iterates over every file name, so run only one per few cores, up to a limit.
CORES_PER_LISTING_TASK = 4
MAX_LISTING_TASKS = 64
FILES_SIZED_PER_TASK = 64

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_scan_planning_lock = threading.Lock()
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute, unencoded Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    root_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, root = _filesystem_cache[root_uri]
    return filesystem, posixpath.join(root, path)


def open_file(uri: str) -> BinaryIO:
    """Open a listed file for buffered, seekable reading."""
    filesystem, path = resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path))


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``uri`` on success. The directory must exist.

    If an earlier task attempt already committed the file, the existing file is kept.
    """
    filesystem, path = resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        yield stream
    if filesystem.get_file_info(path).is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, path)


def move_file(source_uri: str, target_uri: str) -> None:
    """Rename a file unless the target already exists, so task retries are idempotent."""
    filesystem, source_path = resolve_uri(source_uri)
    target_path = resolve_uri(target_uri)[1]
    if not filesystem.get_file_info(target_path).is_file:
        filesystem.move(source_path, target_path)


def is_plain_uri() -> Column:
    """Check that Spark's file sources can read ``uri`` as is: not hidden, a glob or URL-encoded."""
    return col("uri").rlike(r"\A[\w:/.=@-]+/[A-Za-z0-9][\w.=@-]*\z")


def scan_files(
    spark: SparkSession, source: str, uris: list[str], **options: str
) -> DataFrame:
    """Read ``uris``, which must satisfy ``is_plain_uri``, with one of Spark's file sources.

    By default, Spark would launch one task per file just to get its size, and PySpark would make
    one JVM call per path. Plain URIs contain no spaces, so they are sent as one delimited string.
    """
    sc = spark.sparkContext
    reader = spark.read.format(source).options(**options)
    java_paths = sc._jvm.org.apache.commons.lang3.StringUtils.split(" ".join(uris))
    num_tasks = min(len(uris) // FILES_SIZED_PER_TASK + 1, sc.defaultParallelism)
    with _scan_planning_lock:
        original_parallelism = spark.conf.get(_DISCOVERY_PARALLELISM_KEY)
        spark.conf.set(
            _DISCOVERY_PARALLELISM_KEY, min(num_tasks, int(original_parallelism))
        )
        try:
            return DataFrame(reader._jreader.load(java_paths), spark)
        finally:
            spark.conf.set(_DISCOVERY_PARALLELISM_KEY, original_parallelism)


def _scan_shard(
    path: str, shard_id: int, num_shards: int, recursive: bool
) -> Iterator[tuple[str, int]]:
    """Stream a mounted directory, yielding file paths and sizes for entries in this hash shard."""
    with suppress(FileNotFoundError), os.scandir(path) as entries:
        for entry in entries:
            if zlib.crc32(os.fsencode(entry.name)) % num_shards != shard_id:
                continue
            if entry.is_file():
                with suppress(FileNotFoundError):
                    yield entry.path, entry.stat().st_size
            elif recursive and entry.is_dir():
                yield from _scan_shard(entry.path, 0, 1, recursive)


def _list_entries(
    uri: str, shard_id: int, num_shards: int, recursive: bool
) -> Iterator[dict]:
    filesystem, path = resolve_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        files = _scan_shard(path, shard_id, num_shards, recursive)
    else:
        entries = filesystem.get_file_info(fs.FileSelector(path, True, recursive))
        files = ((entry.path, entry.size) for entry in entries if entry.is_file)
    for full_path, size in files:
        relative_path = full_path.removeprefix(path)
        file_path = posixpath.basename(path) + relative_path
        yield {"uri": uri + relative_path, "file_path": file_path, "size_bytes": size}


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the files in ``folder``, returning an empty DataFrame if it doesn't exist.

    ``file_path`` is the directory's base name plus the file name, such as ``staging/a.csv``. It
    identifies the file in checkpoints and is stable across mount points.
    The listing is lazy: materialize it, or a derived DataFrame, to get a fixed set of files.

    Mounted directories are streamed by several tasks, none of which holds the listing in memory.
    For other stores PyArrow supports neither pagination nor prefix filters, so one task is used.
    """
    uri = str(StoragePath(spark, folder))
    target_shards = math.ceil(
        spark.sparkContext.defaultParallelism / CORES_PER_LISTING_TASK
    )
    num_shards = min(target_shards, MAX_LISTING_TASKS) if uri.startswith("file:") else 1

    def list_shard_files(shards: Iterator[dict]) -> Iterator[dict]:
        for shard in shards:
            yield from _list_entries(uri, shard["id"], num_shards, recursive)

    return flat_map_rows(
        spark.range(num_shards, numPartitions=num_shards), list_shard_files, FILE_SCHEMA
    )


def repartition_by_bytes(df: DataFrame, total_bytes: int = 0) -> DataFrame:
    """Repartition rows based on the ``total_bytes`` of file content they reference.

    Spark would size partitions by the rows themselves, which hold only paths and offsets.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitions_by_size = min(math.ceil(total_bytes / BYTES_PER_TASK), MAX_TASKS)
    return df.repartition(max(default_parallelism, partitions_by_size))
