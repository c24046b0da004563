"""Copy-on-write Parquet tables that support appends and upserts without deleting files.

Overwriting Parquet in place loses data if the job fails midway, and breaks concurrent readers.
Instead, every change writes new folders ("parts") and then a small JSON manifest that lists the
parts of the new version. Nothing is committed until the manifest exists, so a failed job is safe
to retry. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, substring_index

from framelake.operators.keys import Key, KeySet
from framelake.schema import ddl
from framelake.sources.row_marks import (
    build_deletion_vectors,
    batch_deletion_vectors,
    apply_deletion_vectors,
    with_row_location,
)
from framelake.sources.storage import StoragePath

SMALL_PART_BYTES = 8 << 20
VERSIONS_PER_COMPACTION = 32


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    ``progress`` holds an optional sequence number for each writer. It is committed atomically
    with the data, so a restarted writer can tell what it has already committed.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)


def _collect_distinct_parts(df: DataFrame) -> list[str]:
    return sorted(part for (part,) in df.select("_part").distinct().collect())


class VersionedTable:
    """A table at ``location`` with the schema ``column_types``; empty until first written.

    Each write is range-partitioned and sorted by the SQL expressions ``order_by``. This clusters
    related rows in a part, lets Parquet statistics prune the other parts, and limits rewrites to
    the affected range.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        column_types: Mapping[str, str],
        order_by: Sequence[str],
    ):
        self.spark = spark
        self.location = StoragePath(spark, location)
        self.types = dict(column_types)
        self._order_by = [expr(expression) for expression in order_by]
        self._last_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Return version ``number``, or the latest (by exponential search, to avoid a listing)."""
        step = 1
        while number is None and step:
            exists = self._version_file(self._last_seen + step).exists()
            self._last_seen += step * exists
            step = step * 2 if exists else step // 2
        number = self._last_seen if number is None else number
        if not number:
            return Version()
        return Version(**json.loads(self._version_file(number).read_text()))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits never affect the returned DataFrame."""
        return self._read(self.version().parts)

    def append(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self.copy_in(self._in_ranges(rows), progress)

    def copy_in(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Like ``append``, but skip the shuffle for rows that are already well partitioned."""
        base = self.version()
        added_parts = self._write(rows)
        self._commit(base, added_parts, [], progress)
        return self._read(added_parts)

    def replace(
        self,
        rows: DataFrame,
        key: Key,
        outdated: DataFrame | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same ``key``; return them as stored.

        If ``outdated`` is given, rows matching its keys are deleted instead. Key matching is
        null-safe.
        """
        base, affected_parts = self.version(), []
        added_parts = self._write(self._in_ranges(rows))
        written = self._read(added_parts)
        if base.parts:
            keys = KeySet(written if outdated is None else outdated, key)
            matched = keys.matching(with_row_location(self._located(base.parts)))
            for parts, deletion_vectors in batch_deletion_vectors(
                build_deletion_vectors(matched)
            ):
                added_parts = added_parts + self._write(
                    apply_deletion_vectors(
                        with_row_location(self._located(parts)), deletion_vectors
                    )
                )
                affected_parts += parts
        self._commit(base, added_parts, affected_parts, progress)
        return written

    def remove(
        self, condition: Column, progress: Mapping[str, int] | None = None
    ) -> None:
        """Delete the rows that match ``condition``."""
        base = self.version()
        is_match = condition.eqNullSafe(True)
        affected_parts = base.parts and _collect_distinct_parts(
            self._located(base.parts).filter(condition)
        )
        self._commit(
            base,
            self._write(self._read(affected_parts).filter(~is_match)),
            affected_parts,
            progress,
        )

    def compact(
        self,
        small_bytes: float = SMALL_PART_BYTES,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact the small parts produced by frequent loads. Large parts are not rewritten."""
        base = self.version()
        small_parts = base.parts and _collect_distinct_parts(
            self._located(base.parts, small_bytes)
        )
        if len(small_parts) > 1:
            self._commit(
                base,
                self._write(self._in_ranges(transform(self._read(small_parts)))),
                small_parts,
                None,
            )

    def compact_when_due(self) -> None:
        """Compact periodically. Writers that commit often should call this after each commit."""
        if self.version().number % VERSIONS_PER_COMPACTION == 0:
            self.compact()

    def unused_parts(self) -> list[str]:
        """List part folders the current version doesn't reference, for an external retention job.

        Call only while no writer is active: parts that are not yet committed also appear unused.
        """
        live_parts = set(self.version().parts)
        write_ids = (name for name in self.location.names() if not name.startswith("_"))
        parts = (part for write_id in write_ids for part in self._parts_of(write_id))
        return [f"{self.location}/{part}" for part in parts if part not in live_parts]

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        # The hash is the last range key, so it only splits skewed keys that would overfill a range.
        return rows.select(*self.types).repartitionByRange(
            *self._order_by, F.hash(*self.types)
        )

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        paths = (f"{self.location}/{part}" for part in parts)
        return self.spark.read.schema(ddl(self.types)).parquet(*paths)

    def _located(
        self, parts: Sequence[str], file_size_limit: float = float("inf")
    ) -> DataFrame:
        rows = self._read(parts).filter(col("_metadata.file_size") < file_size_limit)
        part = substring_index(substring_index("_metadata.file_path", "/", -3), "/", 2)
        return rows.select("*", part.alias("_part"))

    def _write(self, rows: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        (
            rows.selectExpr(
                *(f"CAST({name} AS {dtype})" for name, dtype in self.types.items())
            )
            .withColumn("part", spark_partition_id())
            .sortWithinPartitions("part", *self._order_by)
            .write.partitionBy("part")
            .parquet(f"{self.location}/{write_id}")
        )
        return self._parts_of(write_id)

    def _parts_of(self, write_id: str) -> list[str]:
        names = (self.location / write_id).names()
        return [f"{write_id}/{name}" for name in names if name.startswith("part=")]

    def _version_file(self, number: int) -> StoragePath:
        return self.location / "_versions" / f"{number:012d}.json"

    def _commit(
        self,
        base: Version,
        added_parts: list[str],
        removed_parts: list[str],
        progress: Mapping[str, int] | None,
    ) -> None:
        """Commit the version after ``base``; fails if another writer has already committed it."""
        parts = sorted(set(base.parts) - set(removed_parts)) + added_parts
        version = Version(base.number + 1, parts, {**base.progress, **(progress or {})})
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
