import dataclasses
import os
import threading
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from framelake.plans.detect import Model
from framelake.plans.end_to_end import Site
from framelake.plans.load import Loader
from framelake.schema import RAW_BOX_TYPES, RECORD_COLUMNS
from framelake.sources.staging import read_staging
from framelake.sources.versioned import VersionedTable
from framelake.streaming import ingest, live_reports
from framelake.streaming.folders import detect_new_media, load_arriving_files
from framelake.streaming.job import read_parquet_stream
from framelake.vision.detectors import BrightRegionDetector
from framelake.vision.lossless import LosslessDecoder
from tests import builders
from tests.builders import (
    DETECTION_TYPES,
    make_dataframe,
    raw_box,
    record,
    write_csv,
    write_file,
)
from tests.comparing import assert_rows_equal


def crash(*_):
    raise RuntimeError("made-up crash")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs rows through a new job instance and returns its output table.

    With ``inject_crash``, the first attempt fails after writing to the table but before Spark
    commits the micro-batch to the checkpoint.
    """

    def run_batch(make_job, rows, column_types=DETECTION_TYPES, inject_crash=False):
        input_dir = str(tmp_path / "inbox")
        make_dataframe(spark, rows, column_types).write.mode("append").parquet(
            input_dir
        )
        job = make_job(
            read_parquet_stream(spark, input_dir, column_types),
            f"{tmp_path}/table",
            f"{tmp_path}/state",
        )
        if inject_crash:
            failing_job = dataclasses.replace(
                job, apply=lambda batch: crash(job.apply(batch))
            )
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                failing_job.drain()
        return job.drain()

    return run_batch


def test_class_report_counts_replayed_batch_once(feed):
    latest_loaded_at = datetime(2025, 3, 1)
    initial_rows = [
        record(area_pixels=10, loaded_at=latest_loaded_at),
        record(class_name="class_name"),
    ]
    feed(
        live_reports.class_report,
        [
            *initial_rows,
            record(class_name="dog", area_pixels=None, loaded_at=latest_loaded_at),
        ],
    )
    report_df = feed(
        live_reports.class_report, [record(area_pixels=40)] * 2, inject_crash=True
    )
    assert_rows_equal(
        report_df.drop("avg_area_ratio"),
        [("person", 3, 30.0, latest_loaded_at), ("dog", 1, None, latest_loaded_at)],
    )


def test_late_row_increments_window_count(feed):
    feed(
        live_reports.video_window_counts,
        [record(timestamp_sec=-1.0), record(timestamp_sec=1e6)],
    )
    windows_df = feed(
        live_reports.video_window_counts, [record(timestamp_sec=-10.0, class_name=None)]
    )
    assert_rows_equal(
        windows_df, [("gate.mp4", -10, 2, 1), ("gate.mp4", 1_000_000, 1, 1)]
    )


def test_peak_count_accumulates_across_batches(feed):
    def make_frame_records(*frame_numbers):
        return [record(frame_number=number) for number in frame_numbers]

    assert_rows_equal(
        feed(live_reports.peak_persons, make_frame_records(9, 9, 4)),
        [("gate.mp4", 2, 9)],
    )
    assert_rows_equal(
        feed(live_reports.peak_persons, make_frame_records(4), inject_crash=True),
        [("gate.mp4", 2, 4)],
    )
    assert_rows_equal(
        feed(live_reports.peak_persons, make_frame_records(1)), [("gate.mp4", 2, 4)]
    )


def test_crowd_alert_fires_once_on_third_distinct_person(feed):
    def make_persons(ids, **overrides):
        return [record(detection_id=str(id_), **overrides) for id_ in ids]

    alert = ("gate.mp4", 0, 10)
    assert_rows_equal(
        feed(
            live_reports.crowd_alerts,
            make_persons("aab") + make_persons("c", frame_number=1),
        ),
        [],
    )
    assert_rows_equal(
        feed(live_reports.crowd_alerts, make_persons([""]), inject_crash=True), [alert]
    )
    crowd_rows = make_persons("xyz", frame_number=2) + make_persons(
        range(500), timestamp_sec=10.0
    )
    assert_rows_equal(
        feed(live_reports.crowd_alerts, crowd_rows), [alert, ("gate.mp4", 10, 20)]
    )


def test_late_row_merges_two_intervals(feed):
    def run_batch(*timestamps, **kwargs):
        rows = [record(timestamp_sec=timestamp) for timestamp in timestamps]
        return feed(live_reports.presence_intervals, rows, **kwargs).drop(
            "source_id", "class_name"
        )

    assert_rows_equal(
        run_batch(0.5, 2.0, 8.9, 100.0),
        [(0.5, 2.0, 2), (8.9, 8.9, 1), (100.0, 100.0, 1)],
    )
    assert_rows_equal(
        run_batch(5.5, inject_crash=True), [(0.5, 8.9, 4), (100.0, 100.0, 1)]
    )
    assert_rows_equal(
        run_batch(-3.0, 4.0, 12.0), [(-3.0, 8.9, 6), (12.0, 12.0, 1), (100.0, 100.0, 1)]
    )


def test_deduplicates_ids_across_restarts(feed):
    def make_records(confidence, *ids):
        return [record(detection_id=id_, confidence=confidence) for id_ in ids]

    feed(
        ingest.distinct_detections,
        make_records(0.1, *"a" * 50, None),
        inject_crash=True,
    )
    result_df = feed(ingest.distinct_detections, make_records(0.2, "a", "b"))
    assert_rows_equal(
        result_df.select("detection_id", "confidence"), [("a", 0.1), ("b", 0.2)]
    )


def test_long_running_stream_compacts_its_table(feed, monkeypatch):
    monkeypatch.setattr("framelake.sources.versioned.VERSIONS_PER_COMPACTION", 2)
    feed(ingest.distinct_detections, [record(detection_id="a")])
    result_df = feed(ingest.distinct_detections, [record(detection_id="b")])
    assert (result_df.count(), len(result_df.inputFiles())) == (2, 1)


def test_streamed_boxes_are_validated_and_loaded_once_per_run(spark, feed):
    make_job = partial(
        ingest.boxes_to_warehouse,
        runs=builders.make_runs_df(spark),
        labels=builders.labels(spark),
    )
    box = raw_box(frame_number=250)
    feed(
        make_job,
        [box, box, raw_box((-1, 0, 5, 5)), raw_box(box_index=1, confidence=1.5)],
        RAW_BOX_TYPES,
    )
    result_df = feed(
        make_job, [box, {**box, "run_id": 2}], RAW_BOX_TYPES, inject_crash=True
    )
    expected = [(1, "gate.mp4_250_0", 1), (2, "gate.mp4_250_0", 1)]
    assert_rows_equal(
        result_df.select("run_id", "detection_id", "window_10s"), expected
    )


def test_new_staging_files_load_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    site = Site.under(str(tmp_path))
    loader = Loader(spark, site.warehouse, site.checkpoint)

    def drain():
        return load_arriving_files(
            spark, site.staging, f"{tmp_path}/watch", loader
        ).drain()

    assert drain().isEmpty()
    write_csv(tmp_path / "staging/a.csv", [record()])
    write_csv(tmp_path / "staging/lacking.csv", [record()], RECORD_COLUMNS[:-1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Loader, "record", crash)
        drain()
    write_csv(tmp_path / "staging/_ancient.csv", [record()])
    os.utime(tmp_path / "staging/_ancient.csv", (0, 0))

    assert_rows_equal(drain(), [("staging/lacking.csv", "detection_id")])
    files_df = loader.warehouse.read().select("file_path")
    assert_rows_equal(files_df, [("staging/a.csv",), ("staging/_ancient.csv",)])


def test_new_media_detections_are_staged_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    site = Site.under(str(tmp_path))
    model = Model(LosslessDecoder(), BrightRegionDetector, builders.labels(spark))
    frame = builders.image(builders.make_image(((1, 1, 4, 9), (250, 0, 0))))

    def drain():
        directories = site.images, site.videos, site.staging
        return detect_new_media(spark, *directories, f"{tmp_path}/watch", model).drain()

    write_file(tmp_path / "raw/images/_DSC1.JPG", frame)
    write_file(tmp_path / "raw/images/cut.png", frame[:20])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionedTable, "append", crash)
        drain()
    write_file(tmp_path / "raw/videos/v.avi", builders.encode_avi([frame, frame]))

    assert_rows_equal(drain().select("source_id"), [("cut.png",)])
    staged_df = read_staging(spark, site.staging).select("detection_id")
    assert_rows_equal(staged_df, [("_DSC1.JPG_0_0",), ("v.avi_0_0",), ("v.avi_1_0",)])


def test_interrupted_file_discovery_emits_no_duplicates(spark, tmp_path, monkeypatch):
    site = Site.under(str(tmp_path))
    loader = Loader(spark, site.warehouse, site.checkpoint)
    job = load_arriving_files(spark, site.staging, f"{tmp_path}/watch", loader)
    write_csv(tmp_path / "staging/a.csv", [record()])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(VersionedTable, "copy_in", crash)
        job.discover()
    write_csv(tmp_path / "staging/b.csv", [record()])
    job.discover()
    discovered_df = spark.read.parquet(f"{tmp_path}/watch/arrivals").select("file_path")
    assert_rows_equal(discovered_df, [("staging/a.csv",), ("staging/b.csv",)])


def test_watch_loads_files_added_while_running(spark, tmp_path):
    site = Site.under(str(tmp_path))
    loader = Loader(spark, site.warehouse, site.checkpoint)
    job = load_arriving_files(spark, site.staging, f"{tmp_path}/watch", loader)
    write_csv(tmp_path / "staging/a.tmp", [record()])
    threading.Timer(
        3, (tmp_path / "staging/a.tmp").rename, [tmp_path / "staging/a.csv"]
    ).start()
    failing_job = dataclasses.replace(job, apply=lambda batch: crash(job.apply(batch)))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.watch(every_seconds=1)
    assert loader.warehouse.read().count() == 1
