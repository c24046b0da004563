"""Run corpus pipeline stages with checkpoints so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from framelake.scratch import scratch_scope
from framelake.sources.storage import StoragePath

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

log = logging.getLogger(__name__)


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Write each stage's output as Parquet under ``output_dir/<name>`` and pass it to the next stage.

    Each attempt writes to a new subdirectory, recorded in a ``FINISHED`` marker on success. Stages
    with a marker are skipped, so reuse ``output_dir`` only with the same input and stages. Nothing
    under ``output_dir`` is deleted, but a stage's intermediate tables are cleaned up when it ends.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        stage_dir = StoragePath(spark, output_dir) / name
        marker = stage_dir / "FINISHED"
        if not marker.exists():
            attempt_dir = stage_dir / f"attempt-{len(stage_dir.names()) + 1}"
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(str(attempt_dir))
            marker.create_text(attempt_dir.name)
        result_dir = stage_dir / marker.read_text()
        log.info("the result of %s is in %s", name, result_dir)
        docs = spark.read.parquet(str(result_dir))
    return docs
