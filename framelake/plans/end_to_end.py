"""End-to-end pipeline: detect, load and report."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from framelake.operators.suite import report_suite
from framelake.plans.detect import Model, detect_to_staging
from framelake.plans.load import load_new_files
from framelake.sources.warehouse import open_warehouse


@dataclass(frozen=True)
class Site:
    """Storage paths and catalog names for one deployment."""

    images: str
    videos: str
    staging: str
    warehouse: str
    checkpoint: str
    database: str = "framelake"
    table: str = "detections"

    @classmethod
    def under(cls, root: str, **catalog_names: str) -> "Site":
        """Create a site with the standard directory layout under ``root``."""
        subdirs = ("raw/images", "raw/videos", "staging", "warehouse", "checkpoint")
        return cls(*(f"{root}/{subdir}" for subdir in subdirs), **catalog_names)


class PipelineResult(NamedTuple):
    """The six ``reports`` after a run and the load status of each staging file it processed."""

    reports: DataFrame
    files: DataFrame


def load_and_report(
    spark: SparkSession, site: Site, new_ids_only: bool = False
) -> PipelineResult:
    """Load new staging files, register the warehouse table, and run the reports against it."""
    file_statuses = load_new_files(
        spark, site.staging, site.warehouse, site.checkpoint, new_ids_only
    )
    table_name = open_warehouse(spark, site.warehouse).register(
        site.database, site.table
    )
    return PipelineResult(report_suite(spark.table(table_name)), file_statuses)


def media_to_reports(
    spark: SparkSession,
    site: Site,
    model: Model,
    run_timestamp: str | None = None,
    new_ids_only: bool = False,
) -> PipelineResult:
    """Detect objects in the site's media, load the records, and run the six reports.

    Every run rescores all media. Set ``new_ids_only`` to avoid double counting on reruns.
    """
    detect_to_staging(
        spark, site.images, site.videos, site.staging, model, run_timestamp
    )
    return load_and_report(spark, site, new_ids_only)
