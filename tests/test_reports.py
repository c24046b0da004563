import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from framelake.operators import reports
from framelake.operators.suite import report_suite, separate_reports
from framelake.plans.stored_reports import StoredReports
from framelake.queries import reports as named
from framelake.sources.tables import read_detections
from tests.builders import detections, record
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (named.objects_per_class, "object_count"),
        (named.person_detections_per_source, "detection_count"),
        (named.peak_persons_per_source, "peak_count"),
        (named.mean_box_area_by_class, "avg_area_pixels"),
        (named.color_distribution_by_class, "object_count"),
    ],
)
def test_reports_are_sorted_by_measure_descending(spark, data_dir, query, measure):
    values = [row[measure] for row in query(spark, data_dir).collect()]
    assert values == sorted(values, reverse=True)


def test_windows_are_half_open_and_sorted_by_time(spark):
    rows = [
        record(timestamp_sec=timestamp) for timestamp in (10.0, 9.999, -0.5, 0.0, None)
    ]
    rows.append(record(source_type="image"))
    windows = reports.objects_per_video_window(detections(spark, rows)).collect()
    assert [row[1:] for row in windows] == [(None, 1), (-10, 1), (0, 2), (10, 1)]


def test_class_and_window_duration_are_configurable(spark):
    df = detections(
        spark, [record(class_name="car", timestamp_sec=61.0)] * 2 + [record()]
    )
    assert_rows_equal(reports.peak_per_source(df, "car"), [("gate.mp4", 2)])
    assert_rows_equal(reports.detections_per_source(df, "Car"), [])
    minute_windows_df = reports.objects_per_video_window(df, seconds=60)
    assert_rows_equal(minute_windows_df, [("gate.mp4", 0, 1), ("gate.mp4", 60, 2)])


def test_suite_matches_standalone_reports_including_row_order(spark, data_dir):
    for name, report_df in separate_reports(
        named.run_report_suite(spark, data_dir)
    ).items():
        standalone_df = getattr(named, name)(spark, data_dir)
        assert report_df.dtypes == standalone_df.dtypes
        indexed_rows = (
            [(n, *row) for n, row in enumerate(df.collect())]
            for df in (report_df, standalone_df)
        )
        assert_rows_equal(*indexed_rows)


def test_incremental_reports_match_full_recompute_with_replayed_loads(
    spark, data_dir, tmp_path
):
    detections_df = read_detections(spark, data_dir)
    for load_id in (0, 1, 1, 2, 0):
        load_df = detections_df.filter(pmod(F.hash("detection_id"), lit(3)) == load_id)
        StoredReports(spark, str(tmp_path)).add_load(f"load {load_id}", load_df)
    assert_rows_equal(
        StoredReports(spark, str(tmp_path)).read(), report_suite(detections_df)
    )


def test_frame_split_across_loads_updates_peak(spark, tmp_path):
    stored_reports = StoredReports(spark, str(tmp_path))
    split_frame_rows = [record(source_id=None, frame_number=None)] * 2
    stored_reports.add_load(
        "first", detections(spark, split_frame_rows + [record(source_id=None)] * 3)
    )
    stored_reports.add_load("second", detections(spark, split_frame_rows))
    assert_rows_equal(
        separate_reports(stored_reports.read())["peak_persons_per_source"], [(None, 4)]
    )
