import csv
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import raise_error

from framelake.plans import maintain
from framelake.plans.export import export_batches, read_export
from framelake.schema import RECORD_COLUMNS
from framelake.scratch import materialize, scratch_scope
from framelake.sources.catalog import CatalogTable
from framelake.sources.csv_warehouse import read_csv_table, register_csv_table
from framelake.sources.folders import create_file
from framelake.sources.storage import StoragePath
from framelake.sources.versioned import VersionedTable
from framelake.sources.warehouse import open_warehouse, to_warehouse_rows
from tests.builders import (
    SPECIAL_CHAR_NAMES,
    detections,
    record,
    make_staged_df,
    write_csv,
    write_file,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    location = tmp_path / "it's a table"
    return CatalogTable(
        spark, str(location), {"key": "string", "value": "int"}, ["key"]
    )


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def make_warehouse(spark, tmp_path, records):
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.append(to_warehouse_rows(detections(spark, records)))
    return warehouse


def test_replace_rewrites_only_affected_parts_and_preserves_snapshots(spark, table):
    assert table.read().isEmpty()
    table.append(make_key_value_df(spark, ("far", 1)))
    unaffected_parts = table.version().parts
    table.append(make_key_value_df(spark, ("a", 1), ("a", 2), (None, 3), ("b", 4)))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, ("a", 5), (None, 6), ("c", 7)), ["key"])

    assert_rows_equal(
        table.read(), [("far", 1), ("b", 4), ("a", 5), (None, 6), ("c", 7)]
    )
    assert_rows_equal(
        snapshot_df, [("far", 1), ("a", 1), ("a", 2), (None, 3), ("b", 4)]
    )
    assert set(unaffected_parts) <= set(table.version().parts)
    assert spark.read.parquet(*table.unused_parts()).count() == 4


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_key_value_df(spark, ("a", 1)), {"writer": 1})
    version_before = table.version()
    failing_df = make_key_value_df(spark, ("a", 0)).withColumn(
        "value", raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(failing_df, ["key"], progress={"writer": 2})
    assert table.version() == version_before
    assert_rows_equal(table.read(), [("a", 1)])


def test_compaction_merges_small_parts_and_preserves_rows_and_progress(spark, table):
    for value in range(3):
        table.append(make_key_value_df(spark, ("a", value)), {"writer": value})
    table.compact(small_bytes=1)
    assert len(table.version().parts) == 3
    table.compact()
    assert (len(table.version().parts), table.version().progress) == (1, {"writer": 2})
    assert_rows_equal(table.read(), [("a", 0), ("a", 1), ("a", 2)])


def test_marker_file_is_never_overwritten(spark, tmp_path):
    marker = StoragePath(spark, str(tmp_path / "marker"))
    marker.create_text("first é")
    with pytest.raises(FileExistsError):
        marker.create_text("second")
    assert marker.read_text() == "first é"


def test_create_file_is_atomic_and_does_not_overwrite_on_retry(tmp_path):
    uri = f"file:{tmp_path}/a.csv"
    for attempt, content in enumerate([b"first", b"again"]):
        with create_file(uri) as file:
            file.write(content)
            assert (tmp_path / "a.csv").exists() == bool(attempt)
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"first"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = materialize(spark.range(3)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in inner_path
    assert not StoragePath(spark, inner_path).exists()
    assert outer_df.count() == 3


def test_registered_table_reflects_commits_from_any_writer(spark, table):
    assert spark.table(table.register("shelf", "pairs")).isEmpty()
    table.append(make_key_value_df(spark, ("a", 1), ("b", 2)))
    assert spark.table("shelf.pairs").count() == 2
    reopened_table = CatalogTable(spark, str(table.location), table.types, ["key"])
    reopened_table.replace(make_key_value_df(spark, ("a", 3)), ["key"])
    assert_rows_equal(
        spark.sql("SELECT key, value FROM shelf.pairs"), [("a", 3), ("b", 2)]
    )
    assert spark.read.parquet(*table.unused_parts()).count() == 2


def test_catalog_syncs_missed_commits_on_next_write(spark, table):
    table.register("shelf", "late")
    non_catalog_table = VersionedTable(spark, str(table.location), table.types, ["key"])
    for value in range(2):
        non_catalog_table.replace(make_key_value_df(spark, ("a", value)), ["key"])
    table.append(make_key_value_df(spark, ("b", 2)))
    assert_rows_equal(
        spark.sql("SELECT key, value FROM shelf.late"), [("a", 1), ("b", 2)]
    )


def test_register_does_not_drop_managed_table(spark, table):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        table.register("default", "precious")
    assert spark.table("precious").count() == 2


def test_csv_table_maps_columns_by_position_and_keeps_data_when_recreated(
    spark, tmp_path
):
    rows = [
        record(source_id=name, class_name="NA", width="3.0", height="x")
        for name in SPECIAL_CHAR_NAMES
    ]
    write_csv(tmp_path / "images.csv", rows[:2])
    write_csv(tmp_path / "video.csv", rows[2:], [*RECORD_COLUMNS, "window_10s"])
    write_file(
        tmp_path / "cut.csv", b"video,cut off,1,0,NA,0.5,1,2,3,4,3\nvideo,no class,1"
    )
    for _ in range(2):
        name = register_csv_table(spark, str(tmp_path), "shelf", "batches")
        records_df = read_csv_table(spark, name).select(
            "source_id", "class_name", "width", "height"
        )
        assert_rows_equal(
            records_df,
            [(name, "NA", 3, None) for name in (*SPECIAL_CHAR_NAMES, "cut off")],
        )


def test_csv_read_handles_mixed_line_endings_and_hidden_files(spark, tmp_path):
    def make_csv_line(source_id, detection_id="id"):
        row = record(source_id=source_id, detection_id=detection_id)
        return ",".join(str(row[name]) for name in RECORD_COLUMNS)

    header = ",".join(RECORD_COLUMNS)
    multiline_row = make_csv_line('"c\r\nc"', '"id"')
    files = {
        "a.csv": f"{header}\r\n" + f"{make_csv_line('a')}\n" * 3,
        "b.csv": f"{header}\n{make_csv_line('b')}\r\n\r\n{make_csv_line('b')},7\r\n"
        "video,short,1,0,car\r\nvideo,x,1,0,\r\n",
        "c.csv": f"{header}\r\n{multiline_row}\r\n{make_csv_line('c', '')}\r\n",
        "_d.csv": f"{header}\r\n{multiline_row}\r\n",
        "_old/e.csv": make_csv_line("e"),
        "_temporary/f.csv": make_csv_line("unfinished"),
    }
    for name, text in files.items():
        write_file(tmp_path / "csv" / name, text.encode())
    expected = [
        (source_id, "person", "id") for source_id in [*"aaabbe", "c\r\nc", "c\r\nc"]
    ]
    expected += [("short", "car", None), ("c", "person", None)]

    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    maintain.convert_csv_warehouse(
        spark, f"{tmp_path}/csv", warehouse, "shelf", "endings"
    )
    for df in (read_csv_table(spark, "shelf.endings_csv"), warehouse.read()):
        assert_rows_equal(
            df.select("source_id", "class_name", "detection_id"), expected
        )


def test_csv_conversion_is_idempotent(spark, tmp_path):
    write_csv(
        tmp_path / "csv/a.csv",
        [record(), record(ingestion_date="2025-02-30", area_pixels="")],
    )
    write_csv(tmp_path / "csv/b.csv", [record()])
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        totals_df = maintain.convert_csv_warehouse(
            spark, f"{tmp_path}/csv", warehouse, "shelf", "new"
        )
        assert_rows_equal(
            totals_df,
            [("video", date(2025, 1, 6), 2, 2, 1, 4800), ("video", None, 1, 1, 1, 0)],
        )


def test_merge_inserts_new_ids_once_and_preserves_existing_rows(spark, tmp_path):
    existing_rows = [
        record(detection_id="old"),
        record(detection_id="old"),
        record(detection_id=None),
    ]
    warehouse = make_warehouse(spark, tmp_path, existing_rows)
    rows = [
        record(detection_id="old", confidence=0.1),
        record(detection_id="new", confidence=0.2, file_path="b"),
        record(detection_id="new", confidence=0.3, file_path="B"),
    ]
    assert maintain.merge_new(make_staged_df(spark, rows), warehouse).count() == 1
    assert maintain.merge_new(make_staged_df(spark, rows), warehouse).count() == 0
    expected = [("old", 0.9), ("old", 0.9), (None, 0.9), ("new", 0.3)]
    assert_rows_equal(warehouse.read().select("detection_id", "confidence"), expected)


def test_upsert_replaces_entire_rows_and_is_idempotent(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, [record(detection_id=detection_id) for detection_id in "ab"]
    )
    rows = [
        record(detection_id="a", dom_r=None, file_path="2"),
        record(detection_id="a", dom_r=1, file_path="1"),
        record(detection_id="c", dom_r=2),
    ]
    for expected_outcome in ("inserted", "updated"):
        outcomes_df = maintain.upsert_rescored(make_staged_df(spark, rows), warehouse)
        assert_rows_equal(outcomes_df, [("a", "updated"), ("c", expected_outcome)])
        stored_df = warehouse.read().select("detection_id", "dom_r")
        assert_rows_equal(stored_df, [("a", None), ("b", 200), ("c", 2)])


def test_republish_overwrites_entire_windows_and_is_idempotent(spark, tmp_path):
    unaffected_rows = [
        record(detection_id="later", timestamp_sec=10.0),
        record(detection_id="image", source_type="image"),
        record(detection_id="untimed", timestamp_sec=None),
    ]
    warehouse = make_warehouse(spark, tmp_path, [record(), record(), *unaffected_rows])
    for rows_before in (2, 1):
        windows_df = maintain.republish_windows(
            make_staged_df(spark, [record(detection_id="new")]), warehouse
        )
        assert_rows_equal(
            windows_df,
            [("gate.mp4", 0, rows_before, 1, True), ("gate.mp4", 1, 1, 1, False)],
        )
        ids_df = warehouse.read().select("detection_id")
        assert_rows_equal(ids_df, [("new",), ("later",), ("image",), ("untimed",)])


def test_interrupted_archiving_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    load_times = [datetime(2025, 1, 1, 23, 59)] * 2 + [
        datetime(2025, 1, 2),
        datetime(2025, 1, 9, 12),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, [record(loaded_at=ts) for ts in [*load_times, None]]
    )
    archive = open_warehouse(spark, str(tmp_path / "archive"))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "remove")
        maintain.archive_old_rows(warehouse, archive, 7)
    for _ in range(2):
        maintain.archive_old_rows(warehouse, archive, 7)
        assert_rows_equal(archive.read().select("loaded_at"), zip(load_times[:2]))
        assert_rows_equal(
            warehouse.read().select("loaded_at"), zip([*load_times[2:], None])
        )


def test_deduplication_keeps_one_intact_row_and_never_overwrites_output(
    spark, tmp_path
):
    expected_row = record(confidence=0.5, dom_b=None)
    duplicates = [
        record(confidence=None),
        expected_row,
        record(confidence=0.6, dom_b=0),
        expected_row,
    ]
    duplicates.append(record(confidence=0.1, loaded_at=datetime(2025, 2, 1)))
    deduplicated_df = maintain.write_deduplicated(
        detections(spark, duplicates), str(tmp_path / "new")
    )
    assert_rows_equal(deduplicated_df, [(*expected_row.values(), 5)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        maintain.write_deduplicated(deduplicated_df, str(tmp_path / "new"))


def test_export_writes_one_csv_per_batch(spark, tmp_path):
    names = [
        *SPECIAL_CHAR_NAMES,
        "a.mp4",
        "a.avi",
        "two\nlines",
        "two\r\nlines",
        "é" * 200,
    ]
    videos = [
        record(source_id=name, detection_id=name, timestamp_sec=-0.5) for name in names
    ]
    images = [
        record(source_type="image", source_id=name, detection_id=f"i{name}")
        for name in names
    ]
    export_batches(make_staged_df(spark, videos + images), str(tmp_path))

    layouts = []
    for path in tmp_path.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        layouts.append((header, len(records)))
    video_layout = ([*RECORD_COLUMNS, "window_10s"], 1)
    assert_rows_equal(
        layouts, [(list(RECORD_COLUMNS), len(names))] + [video_layout] * len(names)
    )
    assert_rows_equal(
        read_export(spark, str(tmp_path)).select(
            "source_id", "window_10s", "batch_rows"
        ),
        [(name, -1, 1) for name in names]
        + [(name, None, len(names)) for name in names],
    )
