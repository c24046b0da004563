import os

import pytest

from framelake.plans.end_to_end import Site
from framelake.plans.load import (
    Loader,
    load_new_files,
    load_until_first_bad_file,
    publish_batches,
)
from framelake.schema import RECORD_COLUMNS
from framelake.sources.staging import inspect_headers, list_staging
from framelake.sources.warehouse import open_warehouse
from tests.builders import record, make_staged_df, write_csv
from tests.comparing import assert_rows_equal


class LoaderHarness:
    def __init__(self, spark, root):
        self.spark = spark
        self.folder = root / "staging"
        self.site = Site.under(str(root))

    def stage(self, file_name, *ids, columns=RECORD_COLUMNS, **overrides):
        write_csv(
            self.folder / file_name,
            [record(detection_id=id_, **overrides) for id_ in ids],
            columns,
        )

    def loader(self, **options):
        return Loader(self.spark, self.site.warehouse, self.site.checkpoint, **options)

    def load(self, job=load_new_files, **options):
        status_df = job(
            self.spark,
            self.site.staging,
            self.site.warehouse,
            self.site.checkpoint,
            **options
        )
        return {
            row.file_path.removeprefix("staging/"): tuple(row[1:])
            for row in status_df.collect()
        }

    def stop_before_recording(self, **options):
        loader = self.loader(**options)
        loader.publish(
            inspect_headers(loader.pending(list_staging(self.spark, self.site.staging)))
        )

    def stored_ids(self):
        return "".join(
            sorted(row.detection_id for row in self.loader().warehouse.read().collect())
        )


@pytest.fixture
def here(spark, tmp_path):
    return LoaderHarness(spark, tmp_path)


def test_files_are_loaded_once_by_path(here):
    assert here.load() == {}
    here.stage("a.csv", "x", "y", "y")
    here.stage("invalid.csv", "z", confidence=5)
    assert here.load() == {
        "a.csv": ("loaded", 2, None),
        "invalid.csv": ("loaded", 0, None),
    }

    version_before = here.loader().warehouse.version()
    here.stage("a.csv", "edited")
    assert here.load() == {}
    assert here.loader().warehouse.version() == version_before

    here.stage("old.csv", "x", columns=RECORD_COLUMNS[::-1])
    os.utime(here.folder / "old.csv", (0, 0))
    assert here.load() == {"old.csv": ("loaded", 1, None)}
    assert here.stored_ids() == "xxy"


def test_rejected_file_stays_pending_until_fixed(here):
    here.stage("a.csv", "x", columns=RECORD_COLUMNS[2:])
    here.stage("b.csv", "y")
    rejected_status = {
        "a.csv": ("refused", 0, "missing columns: source_type,source_id")
    }
    assert here.load() == {**rejected_status, "b.csv": ("loaded", 1, None)}
    assert here.load() == rejected_status
    here.stage("a.csv", "x")
    here.load()
    assert here.stored_ids() == "xy"


def test_skips_files_listed_in_imported_checkpoint(spark, here):
    here.stage("a.csv", "x")
    here.stage("b.csv", "y")
    entries = [(" staging/a.csv\t\r",), ("",), ("Staging/b.csv",), ("staging/a.csv",)]
    here.loader().adopt(spark.createDataFrame(entries, "loaded_path string"))
    here.load()
    expected = [
        ("staging/a.csv", 0, 0),
        ("Staging/b.csv", 0, 0),
        ("staging/b.csv", 1, 1),
    ]
    assert_rows_equal(here.loader().recorded_files(), expected)


@pytest.mark.parametrize(
    ("new_ids_only", "expected"), [(False, "xxyyz"), (True, "xyz")]
)
def test_repeated_interruptions_do_not_duplicate_or_lose_rows(
    here, new_ids_only, expected
):
    here.stage("a.csv", "x")
    here.load(new_ids_only=new_ids_only)
    here.stage("c.csv", "x", "y")
    here.stop_before_recording(new_ids_only=new_ids_only)
    here.stage("b.csv", "y", "z")
    here.stop_before_recording(new_ids_only=new_ids_only)
    here.load(new_ids_only=new_ids_only)
    assert here.stored_ids() == expected
    assert here.load(new_ids_only=new_ids_only) == {}


def test_interrupted_load_recovers_when_other_files_are_checkpointed_first(here):
    here.stage("c.csv", "z")
    here.stop_before_recording()
    here.stage("a.csv", "x")
    here.stage("b.csv", "y", frame_number="first")
    assert here.load(load_until_first_bad_file)["c.csv"] == ("blocked", 0, None)
    here.stage("b.csv", "y")
    here.load()
    assert here.stored_ids() == "xyz"


def test_strict_load_commits_files_before_first_invalid_file(here):
    here.stage("e.csv", "v")
    assert here.load(load_until_first_bad_file) == {"e.csv": ("loaded", 1, None)}
    here.stage("a.csv", "w")
    here.stage(
        "b.csv", "x", class_name="NA", frame_number="only the missing key counts"
    )
    here.stage("c.csv", "y", timestamp_sec="00:12")
    here.stage("d.csv", "z", columns=RECORD_COLUMNS[1:])
    assert here.load(load_until_first_bad_file) == {
        "a.csv": ("loaded", 1, None),
        "b.csv": ("loaded", 0, None),
        "c.csv": ("failed", 0, "unreadable record 1"),
        "d.csv": ("blocked", 0, None),
        "e.csv": ("skipped", 0, None),
    }
    here.stage("c.csv", "y")
    statuses = here.load(load_until_first_bad_file)
    assert statuses["d.csv"] == ("failed", 0, "missing columns: source_type")
    assert here.stored_ids() == "vwy"


def test_republishing_overwrites_only_matching_batches(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path))
    initial_records = [
        record(detection_id="old image", source_type="image", source_id="1.png"),
        record(detection_id="old window", source_id="a.mp4"),
        record(detection_id="next window", source_id="a.mp4", timestamp_sec=10.0),
        record(detection_id="same stem", source_id="a.avi"),
        record(detection_id="other file", source_id="a.mp4", file_path="staging/b.csv"),
        record(detection_id="unrouted", source_type="audio"),
    ]
    replacement_records = [
        record(detection_id="new image", source_type="image", source_id="2.png"),
        record(detection_id="new window", source_id="a.mp4", timestamp_sec=9.9),
    ]
    publish_batches(make_staged_df(spark, initial_records), warehouse)
    assert_rows_equal(
        publish_batches(make_staged_df(spark, replacement_records), warehouse).drop(
            "file_path"
        ),
        [("image", None, None, None, None, 1), ("video", "a.mp4", 0, 0, 10, 1)],
    )
    expected_ids = ["new image", "new window", "next window", "same stem", "other file"]
    assert_rows_equal(
        warehouse.read().select("detection_id"), [(id_,) for id_ in expected_ids]
    )
