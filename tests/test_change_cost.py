"""The cost of updating a large table scales with the size of the change."""

import random

import pytest
from pyspark.sql.functions import asc, desc, expr, lit

from framelake.operators.cleaning import loadable_rows, deduplicate_loadable_rows
from framelake.operators.keys import KeySet
from framelake.operators.ranking import first_per_group
from framelake.plans import maintain
from framelake.scratch import materialize
from framelake.sources.change_log import ChangeLog
from framelake.sources.storage import StoragePath
from framelake.sources.versioned import VersionedTable
from framelake.sources.warehouse import open_warehouse, to_warehouse_rows
from framelake.streaming.job import read_parquet_stream
from framelake.streaming.live_reports import video_window_counts
from tests.builders import (
    DETECTION_TYPES,
    detections,
    record,
    make_staged_df,
    write_file,
)
from tests.comparing import assert_rows_equal

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_small_upsert_and_window_republish_rewrite_few_parts(spark, tmp_path):
    column_overrides = {
        "source_type": expr("IF(id < 10000, 'image', 'video')"),
        "source_id": expr("format_string('%05d', IF(id < 10000, id, id DIV 1000))"),
        "timestamp_sec": expr("double(id % 1000)"),
        "detection_id": expr("string(id)"),
    }
    df = detections(spark, [record()]).selectExpr(
        "*", "explode(sequence(0, 19999)) AS id"
    )
    warehouse = open_warehouse(spark, str(tmp_path))
    many_partitions_session = spark.newSession()
    for name, value in MANY_PARTITIONS_CONF.items():
        many_partitions_session.conf.set(name, value)
    seed_df = many_partitions_session.createDataFrame(
        df.withColumns(column_overrides).toArrow()
    )
    open_warehouse(many_partitions_session, str(tmp_path)).append(
        to_warehouse_rows(seed_df)
    )
    assert len(warehouse.version().parts) == 64

    updates = [
        record(source_type="image", source_id=n, detection_id=n)
        for n in range(9500, 10000)
    ]
    maintain.upsert_rescored(make_staged_df(spark, updates), warehouse)
    unused_after_upsert = len(warehouse.unused_parts())
    maintain.republish_windows(
        make_staged_df(spark, [record(source_id="00015")]), warehouse
    )
    assert (
        1 <= unused_after_upsert <= 3
        and 1 <= len(warehouse.unused_parts()) - unused_after_upsert <= 2
    )
    assert warehouse.read().count() == 20_000 - 10 + 1


def test_replacing_many_keys_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 40_000)
    table = VersionedTable(
        session, str(tmp_path), {"id": "bigint", "is_new": "boolean"}, ["id"]
    )
    df = session.range(100_000, numPartitions=2).selectExpr(
        "id", "hash(id) % 3 = 0 AS is_new"
    )
    table.copy_in(df.withColumn("is_new", lit(False)))
    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda output_df: output_df.explain() or original_write(output_df),
    )
    monkeypatch.setattr("framelake.sources.row_marks.BLOCKS_PER_BROADCAST", 2)
    table.replace(df.filter("is_new"), ["id"])
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(table.read().collect()) == df.collect()


@pytest.mark.parametrize("direction", [asc, desc])
def test_cleaning_and_deduplication_use_one_shuffle(spark, capsys, direction):
    rng = random.Random(3)
    records = [
        record(
            detection_id=f"id{rng.randrange(60)}",
            source_type=rng.choice(["video", "image", "radar", None]),
            confidence=rng.choice([0.25, 0.5, 7]),
        )
        for _ in range(400)
    ]
    staged_df = make_staged_df(spark, records).withColumn(
        "file_path", expr("string(record_number % 3)")
    )
    deduplicated_df = deduplicate_loadable_rows(staged_df, direction("file_path"))
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
    expected_df = first_per_group(
        loadable_rows(staged_df), ["detection_id"], [direction("file_path")]
    )
    assert_rows_equal(deduplicated_df, expected_df)


@pytest.mark.parametrize(
    "job", [maintain.merge_new, maintain.upsert_rescored, maintain.republish_windows]
)
def test_precleaned_input_gives_same_result_without_reparsing(
    spark, tmp_path, monkeypatch, job
):
    # Synthetic data with duplicate IDs, null keys, unsupported source types and corrupt values.
    rng = random.Random(5)
    records = [
        record(
            file_path=rng.choice(["a.csv", "b.csv", "c.csv", None]),
            detection_id=rng.choice([None, "", *(f"id{n}" for n in range(30))]),
            source_type=rng.choice(["video", "video", "image", "radar", None]),
            confidence=rng.choice([0.25, 0.5, 7, "high"]),
            timestamp_sec=rng.choice([1.0, 12.0, None]),
            frame_number=frame_number,
        )
        for frame_number in range(400)
    ]
    staged_df = make_staged_df(spark, records)
    existing_df = detections(
        spark, [record(detection_id=id_) for id_ in ("id1", "id1", "old", None)]
    )
    raw_warehouse, clean_warehouse = (
        open_warehouse(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    for warehouse in (raw_warehouse, clean_warehouse):
        warehouse.copy_in(to_warehouse_rows(existing_df))
    expected_df = job(staged_df, raw_warehouse)

    cleaned_df = materialize(loadable_rows(staged_df))
    monkeypatch.delattr("framelake.operators.cleaning.with_defect")
    job(cleaned_df.limit(0), clean_warehouse, is_clean=True)
    report_df = job(cleaned_df, clean_warehouse, is_clean=True)
    assert_rows_equal(report_df.drop("loaded_at"), expected_df.drop("loaded_at"))
    assert_rows_equal(
        clean_warehouse.read().drop("loaded_at"), raw_warehouse.read().drop("loaded_at")
    )


def test_streaming_micro_batch_does_not_rewrite_parts(spark, tmp_path):
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", DETECTION_TYPES)
    job = video_window_counts(stream_df, f"{tmp_path}/table", f"{tmp_path}/state")
    for count in (1, 2):
        detections(spark, [record()]).write.mode("append").parquet(f"{tmp_path}/inbox")
        assert_rows_equal(job.drain(), [("gate.mp4", 0, count, count)])
    assert job.table.unused_parts() == []


def test_change_log_compaction_does_not_restore_deleted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("framelake.sources.change_log.VERSIONS_PER_COMPACTION", 2)
    table = ChangeLog(spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"])
    for step in range(4):
        df = spark.createDataFrame([(step, 0), (None, step)], "key int, value int")
        table.upsert(df, {"step": step}, replaced=table.read())
        table.compact_when_due()
        assert_rows_equal(table.read(), df)
    assert len(table.version().parts) == 1
    assert_rows_equal(
        table.read(KeySet(df.filter("key IS NULL"), ["key"])), [(None, 3)]
    )


def test_change_log_commits_plain_parquet_batches_with_constant_size_markers(
    spark, tmp_path, monkeypatch
):
    table = ChangeLog(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    with monkeypatch.context() as patch, pytest.raises(
        AttributeError, match="create_text"
    ):
        patch.delattr(StoragePath, "create_text")
        table.upsert(spark.range(9, 10), {"step": 9})
    for step in range(3):
        table.upsert(spark.range(step, step + 1), {"step": step})
    assert (
        len({marker.stat().st_size for marker in tmp_path.glob("_versions/*.json")})
        == 1
    )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).filter("batch = 3").select("id"), [(2,)]
    )
    assert_rows_equal(spark.read.parquet(*table.unused_parts()).select("id"), [(9,)])


def test_change_log_resumes_from_versioned_table_entries(spark, tmp_path):
    entries_df = spark.range(2).selectExpr(
        "id", "1L AS _change", "false AS _is_removal"
    )
    VersionedTable(spark, str(tmp_path), dict(entries_df.dtypes), ["id"]).append(
        entries_df, {"a": 1}
    )
    table = ChangeLog(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.upsert(spark.range(2, 3), {"b": 2}, replaced=spark.range(1))
    assert_rows_equal(table.read(), [(1,), (2,)])
    assert (table.version().progress, table.unused_parts()) == ({"a": 1, "b": 2}, [])


def test_finds_latest_version_without_directory_listing(spark, tmp_path, monkeypatch):
    for version in range(1, 1001):
        write_file(
            tmp_path / f"_versions/{version:012d}.json", b'{"number": %d}' % version
        )
    checked_paths = []
    original_exists = StoragePath.exists
    monkeypatch.delattr(StoragePath, "names")
    monkeypatch.setattr(
        StoragePath,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    assert (
        VersionedTable(spark, str(tmp_path), {"key": "int"}, ["key"]).version().number
        == 1000
    )
    assert len(checked_paths) < 40
