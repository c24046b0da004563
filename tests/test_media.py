import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from framelake.operators.frames import box_colors, detect_boxes
from framelake.operators.suite import separate_reports
from framelake.plans.detect import Model, detect_to_staging
from framelake.plans.end_to_end import Site, load_and_report, media_to_reports
from framelake.queries.detection import box_mean_colors, detect_frame_boxes
from framelake.schema import RAW_CORNERS
from framelake.sources.media import decode_frames, map_frames, scan_media
from framelake.sources.staging import read_written_runs
from framelake.vision.detectors import Box, BrightRegionDetector
from framelake.vision.lossless import LosslessDecoder
from tests import brute_force
from tests.builders import (
    SPECIAL_CHAR_NAMES,
    encode_avi,
    image,
    labels,
    make_image,
    write_file,
)
from tests.comparing import assert_rows_equal

PERSON = ((2, 4, 6, 16), (200, 10, 10))
CAR = ((34, 26, 46, 32), (10, 10, 220))


@pytest.fixture
def site(tmp_path):
    return Site.under(str(tmp_path), database="media_tests")


@pytest.fixture
def model(spark):
    return Model(LosslessDecoder(), BrightRegionDetector, labels(spark))


def test_scan_media_filters_by_extension_per_directory(spark, tmp_path, site):
    images = [
        "a.png",
        "b.JPEG",
        "_DSC1.JPG",
        ".c.jpg",
        *(f"{name}.png" for name in SPECIAL_CHAR_NAMES),
    ]
    for name in [*images, "d.png.bak", "e.mp4", "old/f.png", "png"]:
        write_file(tmp_path / "raw/images" / name, b"123")
    for name in ("g.MkV", "h.png"):
        write_file(tmp_path / "raw/videos" / name, b"1")
    write_file(tmp_path / "raw/videos/empty.avi", b"")
    expected = [(name, "image", 3) for name in images] + [("g.MkV", "video", 1)]
    assert_rows_equal(scan_media(spark, site.images, site.videos).drop("uri"), expected)


@pytest.mark.parametrize("clip_frames", [1, 4, 100])
def test_decoding_stops_at_first_corrupt_frame(spark, tmp_path, site, clip_frames):
    pixel_arrays = [make_image(((n, 0, n + 1, 5), (255, n, 0))) for n in range(11)]
    frames = [image(pixels) for pixels in pixel_arrays]
    # The corrupt files are synthetic test data.
    files = {
        "images/good.jpg": frames[0],
        "images/cut.png": frames[0][:-1],
        "videos/whole.mp4": encode_avi(frames),
        "videos/damaged.avi": encode_avi(
            [*frames[:5], b"junk", *frames[6:9], b"junk", frames[10]]
        ),
        "videos/cut_between_frames.avi": encode_avi(frames)[
            : len(encode_avi(frames[:4]))
        ],
        "videos/no_frames.avi": encode_avi([]),
        "videos/junk.mov": b"no video",
    }
    for name, content in files.items():
        write_file(tmp_path / "raw" / name, content)

    media_df = scan_media(spark, site.images, site.videos)
    frames_df, unreadable_df = decode_frames(media_df, LosslessDecoder(), clip_frames)
    frame_counts = {
        "good.jpg": 1,
        "whole.mp4": 11,
        "damaged.avi": 5,
        "cut_between_frames.avi": 4,
    }
    assert_rows_equal(
        frames_df.select(
            "source_id", "frame_number", "frame_width", "frame_height", "pixels"
        ),
        [
            (name, n, 48, 36, pixel_arrays[n].tobytes())
            for name in frame_counts
            for n in range(frame_counts[name])
        ],
    )
    assert_rows_equal(
        unreadable_df.select("source_id", "frames_read"),
        [
            ("cut.png", 0),
            ("damaged.avi", 5),
            ("cut_between_frames.avi", 4),
            ("junk.mov", 0),
        ],
    )
    assert detect_boxes(frames_df, BrightRegionDetector).count() == sum(
        frame_counts.values()
    )


def test_detection_stages_one_full_record_per_object(spark, tmp_path, site, model):
    write_file(tmp_path / 'raw/images/ door "B", é.png', image(make_image(CAR)))
    frames = [
        make_image(),
        make_image(),
        make_image(PERSON, ((20, 15, 26, 21), (255, 255, 0))),
    ]
    write_file(tmp_path / "raw/videos/v.avi", encode_avi(map(image, frames), rate=0))
    write_file(tmp_path / "raw/videos/junk.avi", b"made-up junk")

    run = detect_to_staging(
        spark, site.images, site.videos, site.staging, model, "2025-01-01"
    )
    assert run.detections == 3
    assert_rows_equal(run.unreadable.select("source_id"), [("junk.avi",)])
    staged_df = read_written_runs(spark, site.staging)
    summary_columns = (
        "detection_id",
        "class_name",
        "position_region",
        "dominant_color_name",
    )
    assert_rows_equal(
        staged_df.select(
            *summary_columns, "area_pixels", "dom_r", "timestamp_sec", "ingestion_date"
        ),
        [
            (
                ' door "B", é.png_0_0',
                "car",
                "bottom-right",
                "blue",
                72,
                10,
                0.0,
                "2025-01-01",
            ),
            ("v.avi_2_0", "person", "top-left", "red", 48, 200, 0.08, "2025-01-01"),
            (
                "v.avi_2_1",
                "class_99",
                "middle-center",
                "yellow",
                36,
                255,
                0.08,
                "2025-01-01",
            ),
        ],
    )


def test_run_without_detections_writes_nothing(spark, tmp_path, site, model):
    write_file(tmp_path / "raw/images/dark.png", image(make_image()))
    assert (
        detect_to_staging(
            spark, site.images, site.videos, site.staging, model
        ).detections
        == 0
    )
    assert not (tmp_path / "staging").exists()
    assert read_written_runs(spark, site.staging).isEmpty()


def test_detector_error_fails_run_instead_of_skipping_files(spark, tmp_path, site):
    write_file(tmp_path / "raw/images/a.png", image(make_image(CAR)))
    model = Model(LosslessDecoder(), lambda: lambda pixels: 1 / 0, labels(spark))
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        detect_to_staging(spark, site.images, site.videos, site.staging, model)


def test_long_video_is_split_across_tasks(spark, tmp_path, site):
    write_file(
        tmp_path / "raw/videos/endless.avi", encode_avi([image(make_image())] * 200)
    )
    frames = map_frames(
        scan_media(spark, site.images, site.videos),
        LosslessDecoder(),
        lambda: lambda pixels: {"task": TaskContext.get().partitionId()},
        "task int",
        clip_frames=10,
    )
    frames_per_task = [
        row["count"] for row in frames.rows.groupBy("task").count().collect()
    ]
    assert sum(frames_per_task) == 200
    assert len(frames_per_task) == min(spark.sparkContext.defaultParallelism, 20)


def test_media_to_reports_end_to_end(spark, tmp_path, site, model):
    write_file(
        tmp_path / "raw/videos/v.avi", encode_avi([image(make_image(PERSON, CAR))] * 45)
    )
    write_file(tmp_path / "raw/images/a.png", image(make_image(PERSON)))
    first_run_rows = media_to_reports(spark, site, model).reports.collect()
    rerun_df = load_and_report(spark, site).reports
    assert_rows_equal(rerun_df, first_run_rows)
    reports = separate_reports(rerun_df)
    assert_rows_equal(reports["objects_per_class"], [("person", 46), ("car", 45)])
    expected_windows = [("v.avi", 0, 40), ("v.avi", 10, 40), ("v.avi", 20, 10)]
    assert_rows_equal(reports["objects_per_video_window"], expected_windows)


def read_full_frames(data_dir):
    frames = {}
    for row in pq.read_table(f"{data_dir}/decoded_frames.parquet").to_pylist():
        shape = (row["frame_height"], row["frame_width"], 3)
        if row["pixels"] and len(row["pixels"]) == np.prod(shape):
            pixels = np.frombuffer(row["pixels"], np.uint8).reshape(shape)
            frames[row["source_id"], row["frame_number"]] = pixels, row["boxes"] or []
    return frames


def test_detect_frame_boxes_matches_brute_force(spark, data_dir):
    expected = [
        (*frame_key, index, *map(float, box[:4]), *box[4:])
        for frame_key, (pixels, _) in read_full_frames(data_dir).items()
        for index, box in enumerate(brute_force.detect_bright_boxes(pixels))
    ]
    assert_rows_equal(detect_frame_boxes(spark, data_dir), expected)


def test_box_mean_colors_matches_brute_force(spark, data_dir):
    expected = []
    for frame_key, (pixels, boxes) in read_full_frames(data_dir).items():
        for index, box in enumerate(boxes):
            rgb = brute_force.mean_rgb(pixels, [box[name] for name in RAW_CORNERS])
            expected.append((*frame_key, index, *(rgb or (0, 0, 0)), rgb is None))
    colors = box_mean_colors(spark, data_dir).collect()
    assert_rows_equal(
        [(*row[:-1], row.dominant_color_name == "unknown") for row in colors], expected
    )


def test_handles_duplicate_and_malformed_frames(spark):
    full_box = (0.0, 0.0, 1.0, 1.0)
    null_coord_box = (0.0, None, 1.0, 1.0)
    frames_df = spark.createDataFrame(
        [
            ("twice", 0, 1, 1, b"\x00\x00\xc8", [None, full_box, null_coord_box]),
            ("twice", 0, 1, 1, b"\x00\x00\xc8", [None, full_box, null_coord_box]),
            ("short", 0, 2, 1, b"\xff\xff\xff", [full_box]),
            ("absent", 0, 1, 1, None, [full_box]),
            ("no size", 0, 0, 1, b"", [full_box]),
            ("no boxes", 0, 1, 1, b"\xff\xff\xff", None),
        ],
        "source_id string, frame_number int, frame_width int, frame_height int, pixels binary, "
        "boxes array<struct<x1: double, y1: double, x2: double, y2: double>>",
    )
    assert_rows_equal(
        box_colors(frames_df).select("source_id", "box_index", "dominant_color_name"),
        [
            ("twice", 0, "unknown"),
            ("twice", 1, "red"),
            ("twice", 2, "unknown"),
            ("no size", 0, "unknown"),
        ],
    )
    boxes_df = detect_boxes(
        frames_df, lambda: lambda pixels: [Box(0, 0, 1, 1, pixels[0, 0, 2], 0.5)]
    )
    assert_rows_equal(
        boxes_df.select("source_id", "class_id"), [("twice", 200), ("no boxes", 255)]
    )
