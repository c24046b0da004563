"""Test named queries on small inputs against hand-computed results."""

import hashlib
from datetime import date, datetime

import pytest

from framelake.cli import get_named_queries
from tests.builders import (
    detections,
    labels,
    raw_box,
    make_raw_boxes_df,
    record,
    make_runs_df,
    make_staged_df,
)
from tests.comparing import assert_rows_equal

HEADER_ROW = record(class_name="class_name", class_id=None, source_type="source_type")
MONDAY = datetime(2025, 1, 6, 9)
TUESDAY = datetime(2025, 1, 7, 9)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given detections and other tables."""

    def run_query(query_name, records=(), **tables):
        for table_name, df in {
            "detections": detections(spark, records),
            **tables,
        }.items():
            df.write.mode("ignore").parquet(f"{tmp_path}/{table_name}.parquet")
        return get_named_queries()[query_name](spark, str(tmp_path))

    return run_query


def make_records_per_window(*counts, **overrides):
    """Build `counts[i]` distinct detection records in the i-th 10-second window of a video."""
    return [
        record(timestamp_sec=10.0 * window, detection_id=f"{window}/{n}", **overrides)
        for window, count in enumerate(counts)
        for n in range(count)
    ]


def test_derived_column_audit_flags_only_the_stale_column(ask):
    rows = [
        record(width=41),
        record(width=None, center_x=30.0000005),
        record(frame_width=0),
    ]
    findings = ask("audit_derived_columns", rows).collect()
    assert {row.checked_rows for row in findings} == {2} and len(findings) == 9
    assert [row for row in findings if row.null_rows or row.wrong_rows] == [
        ("width", 2, 1, 1)
    ]


def test_label_audit_reports_ok_mismatched_and_unused_labels(spark, ask):
    rows = [record(), record(), record(class_name="Person"), HEADER_ROW]
    rows += [
        record(class_id=9, class_name="class_9"),
        record(class_id=9, class_name=None),
    ]
    expected = [
        (0, "person", "person", True, "ok", 2),
        (0, "Person", "person", True, "mismatch", 1),
        (9, "class_9", "class_9", False, "ok", 1),
        (9, None, "class_9", False, "mismatch", 1),
        (2, None, "car", True, "unused", 0),
    ]
    assert_rows_equal(
        ask("audit_class_labels", rows, class_labels=labels(spark)), expected
    )


def test_each_column_is_repaired_from_its_own_inputs(spark, ask):
    rows = [
        record((None, 20, 50, 80), class_name="old", frame_width=None, width=7),
        record(class_id=None, class_name="kept", height=1),
        record(dominant_color_name="blue"),
        record(dominant_color_name="unknown", dom_r=0, dom_g=0, dom_b=0),
    ]
    repaired_df = ask("repair_stale_records", rows, class_labels=labels(spark))
    expected = [
        ("person", 7, 60, "red", "class_name"),
        ("kept", 40, 60, "red", "height"),
        ("person", 40, 60, "red", "dominant_color_name"),
    ]
    columns = ["class_name", "width", "height", "dominant_color_name", "repaired"]
    assert_rows_equal(repaired_df.select(columns), expected)


def test_reconciliation_matches_id_if_any_staged_and_stored_rows_agree(spark, ask):
    stored_rows = [
        record(detection_id=detection_id) for detection_id in ("both", "stored")
    ]
    stored_rows.append(record(detection_id="both", class_name="car"))
    stored_rows.append(record(detection_id="odd", x_min=None))
    staged_df = make_staged_df(
        spark,
        [
            record(detection_id=detection_id)
            for detection_id in ("both", "odd", "new", "newer")
        ],
    )
    reconciled_df = ask(
        "reconcile_staging_with_warehouse", stored_rows, staged_rows=staged_df
    )
    assert_rows_equal(reconciled_df, [("gate.mp4", 2, 1, 1, 1)])


def test_best_shots_select_earliest_best_frame_from_top_ten_sources(ask):
    rows = [record(source_id=source_id, confidence=0.5) for source_id in "kjihgfedcba"]
    scores = {7: 0.8, 3: 0.8, 1: 2}
    rows += [
        record(source_id="k", frame_number=n, confidence=scores[n]) for n in scores
    ]
    tied_rows = [
        ("person", rank, source_id, 0, 0.5)
        for rank, source_id in enumerate("abcdefghi", 2)
    ]
    assert_rows_equal(
        ask("best_shots_per_class", rows), [("person", 1, "k", 3, 0.8), *tied_rows]
    )


def test_review_sample_selects_by_id_hash_within_each_confidence_band(ask):
    ids = [str(number) for number in range(25)]
    rows = [record(detection_id=detection_id, confidence=0.75) for detection_id in ids]
    rows += [
        record(detection_id="x", confidence=0.2),
        record(detection_id="x", confidence=0.5),
    ]
    sampled_ids = sorted(
        ids, key=lambda detection_id: hashlib.sha256(detection_id.encode()).digest()
    )[:20]
    expected = [
        ("person", "mid", "x", 0.5, 1),
        *(("person", "high", n, 0.75, 25) for n in sampled_ids),
    ]
    assert_rows_equal(ask("sample_detections_for_review", rows), expected)


def test_frame_search_ignores_low_confidence_detections(ask):
    frames = [
        {"person": 0.9, "car": 0.5, "van": 0.49},
        {"person": 0.9, "car": 0.49},
        {"person": 0.9, "car": 0.9, "van": 0.5},
    ]
    rows = [
        record(
            frame_number=frame_number,
            class_name=name,
            confidence=score,
            detection_id=name,
        )
        for frame_number, scores in enumerate(frames)
        for name, score in scores.items()
    ]
    assert_rows_equal(
        ask("search_frames_by_objects", rows * 2), [("gate.mp4", 0, 0.0, 2, 0.5)]
    )


def test_cooccurrence_and_itemsets_count_each_class_once_per_frame(ask):
    frames = ["aab"] * 5 + ["ac"] * 4 + ["b"]
    rows = [
        record(frame_number=n, class_name=c)
        for n, names in enumerate(frames)
        for c in names
    ]
    expected_pairs = [("a", "b", 9, 6, 5, 50 / 54), ("a", "c", 9, 4, 4, 40 / 36)]
    assert_rows_equal(ask("class_cooccurrence", [*rows, HEADER_ROW]), expected_pairs)
    expected_itemsets = [
        (["a"], 1, 9, 0.9),
        (["b"], 1, 6, 0.6),
        (["a", "b"], 2, 5, 0.5),
    ]
    assert_rows_equal(ask("frequent_class_sets"), expected_itemsets)


def test_box_overlaps_exclude_touching_boxes_and_duplicates(ask):
    rows = [record((0, 0, 10, 10))] * 2
    rows += [record((10, 0, 20, 10)), record((5, 0, 12, 10), class_name="car")]
    expected = [
        ("gate.mp4", "car", "person", 2, 1, (50 / 120 + 20 / 150) / 2, 50 / 120)
    ]
    assert_rows_equal(ask("box_overlaps_by_class_pair", rows), expected)


def test_run_comparison_matches_boxes_with_iou_of_at_least_half(spark, ask):
    boxes = [raw_box((0, 0, 10, 10))] * 2 + [raw_box((50, 0, 60, 10), box_index=1)]
    boxes += [raw_box((50, 0, 60, 10), run_id=2), raw_box((0, 0, 10.9, 5.9), run_id=3)]
    extra_boxes = [(0, 0, 9, 9), (50, 0, 60, 4)]
    boxes += [
        raw_box(box, run_id=3, box_index=n) for n, box in enumerate(extra_boxes, 1)
    ]
    tables = {
        "detector_boxes": make_raw_boxes_df(spark, boxes),
        "detector_runs": make_runs_df(spark),
    }
    assert_rows_equal(
        ask("compare_detector_runs", **tables), [("small", None, 0, 2, 3, 1, 2)]
    )


def test_summaries_ignore_nulls_and_distinguish_null_keys_from_rollups(ask):
    car_row = record(
        class_name="car", confidence=None, timestamp_sec=-2.0, frame_number=None
    )
    summary_df = ask(
        "source_summary", [record(position_region=None), car_row, HEADER_ROW]
    )
    assert_rows_equal(summary_df, [("gate.mp4", 2, 1, 2, -2.0, 0.0, 0.9, "car")])
    totals_df = ask("class_region_totals")
    region_totals = [
        (None, None, None, 6, 1, 0.9),
        (None, None, "top-left", 6, 1, None),
    ]
    assert_rows_equal(
        totals_df.filter("rolled_up >= 6"),
        [*region_totals, (None, None, None, 7, 2, 0.9)],
    )
    assert totals_df.count() == 14


def test_previous_week_share_is_zero_for_absent_class_and_null_for_empty_week(ask):
    classes_by_date = {
        "2025-01-05": "a",
        "2025-01-06 00:00:00": "aaab",
        "2025-01-20": "a",
        "2025-02-30": "a",
    }
    rows = [
        record(ingestion_date=day, class_name=c)
        for day, names in classes_by_date.items()
        for c in names
    ]
    expected = [
        (date(2024, 12, 30), "a", 1, 1.0, None),
        (date(2025, 1, 6), "a", 3, 0.75, 1.0),
        (date(2025, 1, 6), "b", 1, 0.25, 0.0),
        (date(2025, 1, 20), "a", 1, 1.0, None),
    ]
    assert_rows_equal(ask("weekly_class_trend", rows), expected)


def test_busiest_and_unusual_windows_count_distinct_ids(ask):
    rows = make_records_per_window(1, 2, 3, 3, 4, 6, 7) * 2
    rows += make_records_per_window(1, 1, 1, 1, 9, source_id="b", class_name="car")
    assert_rows_equal(
        ask("unusual_activity_windows", rows), [("gate.mp4", 60, 7, 3.0, 1.0)]
    )
    expected_busiest = [
        ("gate.mp4", 1, 60, 7, 7),
        ("gate.mp4", 2, 50, 6, 6),
        ("gate.mp4", 3, 40, 4, 4),
    ]
    expected_busiest += [("b", 1, 40, 9, 0), ("b", 2, 0, 1, 0), ("b", 3, 10, 1, 0)]
    assert_rows_equal(ask("busiest_windows_per_video"), expected_busiest)


def test_single_outlier_among_n_boxes_scores_n_minus_one(ask):
    rows = [record(detection_id=str(number)) for number in range(28)] * 2
    rows.append(record(detection_id="wide", width=400))
    rows.append(record(detection_id="big", bbox_area_ratio=0.5))
    small_sample_rows = [
        {**row, "class_name": "car"} for row in rows if row["detection_id"] != "0"
    ]
    flagged_df = ask("flag_implausible_boxes", rows + small_sample_rows).select(
        "detection_id", "score"
    )
    assert_rows_equal(flagged_df, [("wide", 29.0), ("big", 29.0)])


def test_duplicate_and_late_loads_are_distinguished_from_new_rows(ask):
    rows = [
        record(detection_id=detection_id, loaded_at=MONDAY) for detection_id in "ab"
    ]
    rows += [
        record(detection_id=detection_id, loaded_at=TUESDAY, ingestion_date=None)
        for detection_id in "acc"
    ]
    rows += [
        record(detection_id="b", loaded_at=TUESDAY, confidence=None),
        record(source_id="once"),
    ]
    assert_rows_equal(
        ask("repeated_loads_by_source", rows), [("gate.mp4", 6, 3, 3, 1, 2, 1)]
    )
    assert_rows_equal(
        ask("late_window_batches"), [("gate.mp4", 0, 2, MONDAY, TUESDAY, 4, 1)]
    )


def test_renamed_file_detection_prefers_loaded_file_as_original(spark, ask):
    contents = {
        "a": "x\n",
        "b": "x\n",
        "c": "x\r\n",
        "d": "y",
        "e": "y",
        "f": "",
        "g": "",
    }
    files = [(f"staging/{name}.csv", text) for name, text in contents.items()]
    tables = {
        "staging_files": spark.createDataFrame(
            files, "file_path string, file_text string"
        ),
        "load_checkpoint": spark.createDataFrame(
            [("staging/b.csv",)], "loaded_path string"
        ),
    }
    expected = [
        ("staging/a.csv", "staging/b.csv", True),
        ("staging/e.csv", "staging/d.csv", False),
    ]
    assert_rows_equal(ask("find_renamed_staging_files", **tables), expected)


def test_out_of_range_timestamp_gets_null_window_without_failing_reports(spark, ask):
    rows = [
        record(timestamp_sec=ts, detection_id=str(ts)) for ts in (1e30, -9.3e18, 5.0)
    ]
    manifest_df = ask(
        "load_staging_batches", rows, staged_rows=make_staged_df(spark, rows)
    )
    assert_rows_equal(
        manifest_df.select("window_end_sec", "row_count"), [(None, 2), (10, 1)]
    )
    windows_df = ask("run_report_suite").filter("report = 'objects_per_video_window'")
    assert_rows_equal(
        windows_df.select("window_start_sec", "total"), [(None, 2), (0, 1)]
    )
    timeline_queries = [
        "video_activity_timeline",
        "busiest_windows_per_video",
        "class_presence_intervals",
    ]
    for query_name in timeline_queries:
        assert len(ask(query_name).collect()) == 1
