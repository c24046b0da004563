import math

from framelake.operators.enrich import box_geometry, run_records
from framelake.schema import CHANNELS, CORNERS, RECORD_TYPES
from tests.builders import labels, raw_box, make_raw_boxes_df, make_runs_df


def collect_enriched_rows(spark, boxes, *columns):
    indexed_boxes = [{**box, "box_index": index} for index, box in enumerate(boxes)]
    rows = run_records(
        make_raw_boxes_df(spark, indexed_boxes), make_runs_df(spark), labels(spark)
    ).collect()
    rows.sort(key=lambda row: int(row.detection_id.rpartition("_")[2]))
    return [tuple(row[name] for name in columns) for row in rows]


def test_records_match_declared_schema(spark):
    records_df = run_records(
        make_raw_boxes_df(spark, [raw_box()]), make_runs_df(spark), labels(spark)
    )
    assert records_df.dtypes == [("run_id", "bigint"), *RECORD_TYPES.items()]


def test_corners_truncate_toward_zero_and_sizes_are_at_least_one(spark):
    cases = {
        (10.9, 20.9, 50.2, 80.7): (10, 20, 50, 80, 40, 60, 30.0, 50.0, "red"),
        (-0.75, 0, 10, 10): (0, 0, 10, 10, 10, 10, 5.0, 5.0, "red"),
        (-1.5, 0, 10, 10): (-1, 0, 10, 10, 11, 10, 4.5, 5.0, "red"),
        (5.1, 5, 5.9, 9): (5, 5, 5, 9, 1, 4, 5.5, 7.0, "unknown"),
        (600, 400, 700, 500): (600, 400, 700, 500, 100, 100, 650.0, 450.0, "red"),
        (650, 10, 660, 20): (650, 10, 660, 20, 10, 10, 655.0, 15.0, "unknown"),
        (-30, 10, -5, 20): (-30, 10, -5, 20, 25, 10, -17.5, 15.0, "unknown"),
    }
    columns = (
        *CORNERS,
        "width",
        "height",
        "center_x",
        "center_y",
        "dominant_color_name",
    )
    assert collect_enriched_rows(spark, map(raw_box, cases), *columns) == list(
        cases.values()
    )


def test_centre_on_grid_boundary_is_assigned_to_next_region(spark):
    cases = {
        (99, 99, 100, 100): "top-left",
        (99, 99, 101, 101): "middle-center",
        (199, 199, 201, 201): "bottom-right",
        (199, 49, 201, 51): "top-right",
    }
    boxes = [raw_box(box, frame_width=300, frame_height=300) for box in cases]
    assert collect_enriched_rows(spark, boxes, "position_region") == [
        (region,) for region in cases.values()
    ]


def test_zero_width_frame_has_null_region(spark):
    columns = ("center_x_norm", "center_y_norm", "position_region", "bbox_area_ratio")
    assert collect_enriched_rows(spark, [raw_box(frame_width=0)], *columns) == [
        (None, 50 / 480, None, 2400.0)
    ]


def test_nan_corner_produces_null_geometry(spark):
    boxes = [raw_box((math.nan, 20, 50, 80))]
    columns = (
        "x_min",
        "width",
        "area_pixels",
        "position_region",
        "dominant_color_name",
    )
    assert collect_enriched_rows(spark, boxes, *columns) == [
        (None, None, None, None, "unknown")
    ]


def test_colour_classification_at_thresholds(spark):
    examples = {
        "black": [(0, 0, 0), (39, 39, 39), (39.9, 0, 0)],
        "white": [(216, 216, 216), (255, 216, 216)],
        "gray": [(40, 40, 40), (215, 215, 215), (124, 100, 100)],
        "red": [(40, 0, 0), (200, 99, 99), (90, 90, 0), (90, 0, 90)],
        "green": [(0, 200, 0), (0, 90, 90)],
        "blue": [(0, 0, 200)],
        "yellow": [(255, 255, 0), (100, 100, 0)],
        "other": [(125, 100, 100), (200, 100, 99), (255, 254, 0), (0, 200, 200)],
    }
    cases = [(name, rgb) for name, colors in examples.items() for rgb in colors]
    boxes = [raw_box(mean_r=r, mean_g=g, mean_b=b) for _, (r, g, b) in cases]
    expected = [(name, *map(int, rgb)) for name, rgb in cases]
    assert (
        collect_enriched_rows(spark, boxes, "dominant_color_name", *CHANNELS)
        == expected
    )


def test_null_channel_mean_produces_unknown_colour(spark):
    result = collect_enriched_rows(
        spark, [raw_box(mean_g=None)], "dominant_color_name", *CHANNELS
    )
    assert result == [("unknown", 0, 0, 0)]


def test_invalid_frame_rates_fall_back_to_25(spark):
    boxes = [
        raw_box(frame_number=250, fps=fps) for fps in (0.0, -1.0, math.nan, None, 50.0)
    ]
    boxes.append(raw_box(frame_number=250, source_type="image"))
    assert collect_enriched_rows(spark, boxes, "timestamp_sec") == [(10.0,)] * 4 + [
        (5.0,),
        (0.0,),
    ]


def test_preserves_boxes_with_unmatched_class_and_run_ids(spark):
    boxes = [raw_box(class_id=2), raw_box(class_id=77, run_id=9, frame_number=4)]
    assert collect_enriched_rows(
        spark, boxes, "class_name", "ingestion_date", "detection_id"
    ) == [
        ("car", "2025-03-09 02:30:00", "gate.mp4_0_0"),
        ("class_77", None, "gate.mp4_4_1"),
    ]


def test_run_timestamp_ignores_daylight_saving_gaps(spark):
    eastern_session = spark.newSession()
    eastern_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert collect_enriched_rows(eastern_session, [raw_box()], "ingestion_date") == [
        ("2025-03-09 02:30:00",)
    ]


def test_geometry_deduplicates_boxes_within_each_run(spark):
    assert (
        box_geometry(
            make_raw_boxes_df(spark, [raw_box(), raw_box(), raw_box(run_id=2)])
        ).count()
        == 2
    )
