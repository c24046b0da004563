"""The six standard reports, persisted and refreshed incrementally from each load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from framelake.operators import suite
from framelake.operators.keys import KeySet
from framelake.scratch import materialize
from framelake.sources.change_log import ChangeLog

_KEY_TYPES = {
    "tally": "string",
    "class_name": "string",
    "dominant_color_name": "string",
    "source_id": "string",
    "frame_number": "int",
    "window_start_sec": "bigint",
}
_SUM_TYPES = {
    "total": "bigint",
    "area_sum": "double",
    "area_count": "bigint",
    "ratio_sum": "double",
    "ratio_count": "bigint",
}
_TYPES = {**_KEY_TYPES, **_SUM_TYPES, "peak": "bigint"}


def _union_aggregates(**aggregates: DataFrame) -> DataFrame:
    """Align aggregates to the table schema and union them, storing each kind in ``tally``."""

    def align_schema(kind: str, df: DataFrame) -> DataFrame:
        exprs = {"tally": f"'{kind}'", **{name: name for name in df.columns}}
        return df.selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {_TYPES[name]}) {name}"
                for name in _TYPES
            )
        )

    return reduce(
        DataFrame.union, (align_schema(kind, df) for kind, df in aggregates.items())
    )


def _apply_increments(table: ChangeLog, increments: DataFrame) -> DataFrame:
    """Return the updated aggregates for only the keys in ``increments``."""
    grouped = (
        table.read(KeySet(increments, list(_KEY_TYPES)))
        .unionByName(increments)
        .groupBy(*_KEY_TYPES)
    )
    return grouped.agg(
        *(F.sum(name).alias(name) for name in _SUM_TYPES), F.max("peak").alias("peak")
    )


def _with_updated_peaks(changed: DataFrame) -> DataFrame:
    """Update source peaks, since a frame split across loads can exceed every per-load peak."""
    is_source = col("tally") == "source"
    frame_peaks = suite.aggregate_by_source(changed.filter("tally = 'frame'")).drop(
        "total"
    )
    by_source = (
        changed.filter(is_source)
        .union(_union_aggregates(source=frame_peaks))
        .groupBy("source_id")
    )
    updated_sources = by_source.agg(
        F.sum("total").alias("total"), F.max("peak").alias("peak")
    )
    return changed.filter(~is_source).union(_union_aggregates(source=updated_sources))


class StoredReports:
    """Report state persisted under ``location``.

    All aggregates share one table, so a load updates the six reports in a single commit. The
    commit also records the load's name, which makes replaying a load idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = ChangeLog(spark, location, _TYPES, list(_KEY_TYPES))

    def add_load(self, name: str, detections: DataFrame) -> None:
        """Aggregate ``detections`` into the reports, unless load ``name`` was already applied."""
        version = self._table.version()
        if name in version.progress:
            return
        frame_aggregates = suite.aggregate_by_frame(detections)
        increments = _union_aggregates(
            color=suite.aggregate_by_color(detections),
            frame=frame_aggregates,
            source=suite.aggregate_by_source(frame_aggregates),
            window=suite.aggregate_by_window(detections),
        )
        progress = {name: version.number + 1}
        if not version.parts:
            self._table.upsert(increments, progress)
            return

        changed = materialize(_apply_increments(self._table, materialize(increments)))
        self._table.upsert(_with_updated_peaks(changed), progress)
        self._table.compact_when_due()

    def read(self) -> DataFrame:
        """Return the reports in the same format as ``report_suite``."""
        stored = self._table.read()
        kinds = ("color", "source", "window")
        return suite.suite_from_aggregates(
            *(stored.filter(col("tally") == kind) for kind in kinds)
        )
