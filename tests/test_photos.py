"""Tests that reading many small images has low per-file overhead."""

import numpy as np

from framelake.sources import photos
from framelake.sources.media import list_media, map_photos
from tests.builders import encode_png, write_file
from tests.comparing import assert_rows_equal


def test_small_images_are_packed_into_few_partitions(spark, tmp_path):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    original_conf = session.conf.getAll
    content = encode_png(np.zeros((2, 2, 3), np.uint8))
    for index in range(20 * cores):
        write_file(tmp_path / f"images/{index}.png", content)
    _, (scan_df,) = photos.scan_photos(
        list_media(session, f"{tmp_path}/images", f"{tmp_path}/none")
    )
    assert scan_df.rdd.getNumPartitions() <= 5 * cores
    assert scan_df.filter("width = 2").count() == 20 * cores
    assert all(session.conf.get(key) == value for key, value in original_conf.items())


def test_scan_succeeds_with_application_config_in_session_conf(spark, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    write_file(tmp_path / "images/a.png", encode_png(np.zeros((2, 2, 3), np.uint8)))
    _, (scan_df,) = photos.scan_photos(
        list_media(session, f"{tmp_path}/images", f"{tmp_path}/none")
    )
    assert_rows_equal(scan_df.select("photo", "width"), [("a.png", 2)])


def test_map_photos_skips_scan_for_thumbnails_and_preserves_pixels(
    spark, tmp_path, monkeypatch
):
    rng, expected = np.random.default_rng(1), []
    for kind, width in {"small": 20, "wide": 300}.items():
        for channels, bgr_indices in {1: [0, 0, 0], 3: [2, 1, 0], 4: [2, 1, 0]}.items():
            pixels = rng.integers(0, 256, (5, width, channels), np.uint8)
            write_file(
                tmp_path / f"images/{kind}{channels}.png", encode_png(pixels, range(5))
            )
            expected.append(
                (
                    f"{kind}{channels}.png",
                    width,
                    pixels[:, :, bgr_indices].tobytes().hex(),
                )
            )
    # Synthetic corrupt files.
    corrupt_files = {
        "cut.png": encode_png(pixels[:, :9])[:30],
        "empty.png": b"",
        "junk.jpg": b"junk" * 9,
    }
    for name, content in corrupt_files.items():
        write_file(tmp_path / "images" / name, content)
    scanned_uris = []
    original_scan_files = photos.scan_files
    monkeypatch.setattr(
        photos,
        "scan_files",
        lambda *args: scanned_uris.extend(args[-1]) or original_scan_files(*args),
    )
    images = list_media(spark, f"{tmp_path}/images", f"{tmp_path}/none")
    frames = map_photos(
        images, lambda: lambda bgr: {"bgr": bgr.tobytes().hex()}, "bgr string"
    )
    assert_rows_equal(frames.rows.select("source_id", "frame_width", "bgr"), expected)
    assert_rows_equal(
        frames.unreadable.select("source_id"), [(name,) for name in corrupt_files]
    )
    scanned_names = {uri.rpartition("/")[2] for uri in scanned_uris}
    assert scanned_names == {*corrupt_files, "wide1.png", "wide3.png", "wide4.png"}
