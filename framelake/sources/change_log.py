"""Merge-on-read tables for frequently updated rows, stored as one Parquet directory per batch.

A batch is committed once its marker file exists, so failed jobs are safe to retry. Each marker
references only its own directory and the earliest batch readers need. Assumes a single writer.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from framelake.operators.keys import KeySet
from framelake.operators.ranking import first_per_group
from framelake.schema import ddl
from framelake.sources.storage import StoragePath
from framelake.sources.versioned import VERSIONS_PER_COMPACTION, Version

_METADATA_TYPES = {"_change": "bigint", "_is_removal": "boolean"}


class ChangeLog:
    """An append-only table that is deduplicated on read to the latest record per ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        column_types: Mapping[str, str],
        key: Sequence[str],
    ):
        self.spark = spark
        self.location = StoragePath(spark, location)
        self._types = {**column_types, **_METADATA_TYPES}
        self._key = list(key)
        self._last_seen = 0
        self._marker = lru_cache(2 * VERSIONS_PER_COMPACTION)(self._read_marker)

    def version(self) -> Version:
        """Return the latest batch's ID and progress, and the table's active data directories."""
        latest_batch_id = self._newest()
        batch_ids = range(self._marker(latest_batch_id)["first"], latest_batch_id + 1)
        parts = [
            part for batch_id in batch_ids for part in self._marker(batch_id)["parts"]
        ]
        return Version(
            latest_batch_id, parts, dict(self._marker(latest_batch_id)["progress"])
        )

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered on a subset of the key columns."""
        paths = (f"{self.location}/{part}" for part in self.version().parts)
        changes_df = self.spark.read.schema(ddl(self._types)).parquet(*paths)
        filtered_df = key_filter.matching(changes_df) if key_filter else changes_df
        latest_df = first_per_group(
            filtered_df, self._key, [desc("_change"), "_is_removal"]
        )
        return latest_df.filter("_is_removal IS NOT TRUE").drop(*_METADATA_TYPES)

    def upsert(
        self,
        updates_df: DataFrame,
        progress: Mapping[str, int],
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert ``updates_df`` and delete any ``replaced`` rows whose key is not in it."""
        changes_df = updates_df.withColumn("_is_removal", lit(False))
        if replaced is not None:
            changes_df = changes_df.unionByName(
                replaced.withColumn("_is_removal", lit(True))
            )
        self._add_batch(changes_df.hint("rebalance"), progress)

    def compact_when_due(self) -> None:
        """Periodically rewrite the current snapshot as one batch to limit read amplification."""
        if self._newest() % VERSIONS_PER_COMPACTION == 0:
            snapshot_df = self.read().repartitionByRange(*self._key)
            self._add_batch(
                snapshot_df.withColumn("_is_removal", lit(False)), {}, is_whole=True
            )

    def unused_parts(self) -> list[str]:
        """List unreferenced directories for a retention job. Call only when no writer is active."""
        active_parts = set(self.version().parts)
        batch_dirs = (
            name for name in self.location.names() if not name.startswith("_")
        )
        parts = (
            f"{batch_dir}/{name}"
            for batch_dir in batch_dirs
            for name in (self.location / batch_dir).names()
        )
        return [
            f"{self.location}/{part}"
            for part in parts
            if "=" in part and part not in active_parts
        ]

    def _add_batch(
        self, changes_df: DataFrame, progress: Mapping[str, int], is_whole: bool = False
    ) -> None:
        batch_id = self._newest() + 1
        previous_marker = self._marker(batch_id - 1)
        attempt_dir = f"batch={batch_id}/attempt={uuid.uuid4().hex}"
        typed_df = changes_df.withColumn("_change", lit(batch_id)).selectExpr(
            *(f"CAST({name} AS {data_type})" for name, data_type in self._types.items())
        )
        typed_df.sortWithinPartitions(*self._key).write.parquet(
            f"{self.location}/{attempt_dir}"
        )
        marker = {
            "first": batch_id if is_whole else previous_marker["first"],
            "parts": [attempt_dir],
            "progress": {**previous_marker["progress"], **progress},
        }
        self._marker_file(batch_id).create_text(json.dumps(marker))

    def _newest(self) -> int:
        """Find the latest committed batch ID by exponential search, avoiding a directory listing."""
        step = 1
        while step:
            marker_exists = self._marker_file(self._last_seen + step).exists()
            self._last_seen += step * marker_exists
            step = step * 2 if marker_exists else step // 2
        return self._last_seen

    def _read_marker(self, batch_id: int) -> dict:
        """Read a marker. One without ``first`` (``VersionedTable`` format) is a full snapshot."""
        marker = json.loads(self._marker_file(batch_id).read_text()) if batch_id else {}
        return {"first": batch_id, "parts": [], "progress": {}, **marker}

    def _marker_file(self, batch_id: int) -> StoragePath:
        return self.location / "_versions" / f"{batch_id:012d}.json"
