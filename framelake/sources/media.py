"""Read directories of images and videos as DataFrames with one row per frame.

A raw 1080p frame is 6 MB, so pixels are never shuffled: they are processed in the task that
decoded them. Long videos are first split into clips so one recording can be decoded in parallel.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, substring_index

from framelake.notices import log_row_warnings
from framelake.schema import IMAGE, VIDEO
from framelake.scratch import materialize
from framelake.sources.folders import list_files, open_file, repartition_by_bytes
from framelake.sources.photos import TASKS_PER_CORE, decode_thumbnail, scan_photos
from framelake.tasks import flat_map_rows
from framelake.vision.decoding import Clip, Decoder, UnreadableMedia

# File extensions that identify media files (case-insensitive).
EXTENSIONS = {IMAGE: ("jpg", "jpeg", "png"), VIDEO: ("mp4", "avi", "mov", "mkv")}
CLIP_FRAMES = 256

_SOURCE_KEY = ["source_type", "source_id"]
_SOURCE_SCHEMA = "source_type string, source_id string, problem string"
_CLIP_SCHEMA = "uri string, first_frame int, frame_count int, offset bigint, fps double"
_FRAME_SCHEMA = "frame_number int, fps double, frame_width int, frame_height int"

# Computes output columns from the pixels of one frame.
FrameStage = Callable[[np.ndarray], dict]


class Frames(NamedTuple):
    """The result of decoding media: frame ``rows`` and ``unreadable`` files.

    ``unreadable`` has ``source_type``, ``source_id``, ``problem`` (the error message) and
    ``frames_read`` (the number of frames decoded before the error).
    """

    rows: DataFrame
    unreadable: DataFrame


def _list_media(spark: SparkSession, folder: str, source_type: str) -> DataFrame:
    has_media_extension = col("file_path").rlike(
        rf"(?i)\.({'|'.join(EXTENSIONS[source_type])})\z"
    )
    files_df = list_files(spark, folder).filter(has_media_extension)
    return files_df.select(
        substring_index("file_path", "/", -1).alias("source_id"),
        lit(source_type).alias("source_type"),
        "size_bytes",
        "uri",
    )


def list_media(spark: SparkSession, image_dir: str, video_dir: str) -> DataFrame:
    """List files with a media extension in both directories (non-recursive), including empty ones."""
    return _list_media(spark, image_dir, IMAGE).unionByName(
        _list_media(spark, video_dir, VIDEO)
    )


def scan_media(spark: SparkSession, image_dir: str, video_dir: str) -> DataFrame:
    """List non-empty media files in both directories (non-recursive) without reading them."""
    return list_media(spark, image_dir, video_dir).filter(col("size_bytes") > 0)


def _split_files(
    files: Iterator[dict], decoder: Decoder, clip_frames: int
) -> Iterator[dict]:
    for file in files:
        if file["source_type"] == IMAGE or not file["size_bytes"]:
            error_message = None if file["size_bytes"] else "empty file"
            yield {**file, "first_frame": 0, "problem": error_message}
            continue
        try:
            with open_file(file["uri"]) as stream:
                clips = decoder.split_video(stream, clip_frames)
        except UnreadableMedia as error:
            yield {**file, "first_frame": 0, "problem": str(error)}
        else:
            yield from ({**file, **clip._asdict()} for clip in clips)


def _decode(clip: dict, decoder: Decoder) -> Iterator[np.ndarray]:
    if clip["problem"] is not None:
        raise UnreadableMedia(clip["problem"])
    with open_file(clip["uri"]) as stream:
        if clip["source_type"] == IMAGE:
            yield decoder.read_image(stream)
        else:
            yield from decoder.read_clip(
                stream, Clip(*(clip[name] for name in Clip._fields))
            )


def _run_stage(
    clips: Iterator[dict], decoder: Decoder, stage: FrameStage
) -> Iterator[dict]:
    for clip in clips:
        frame_number = clip["first_frame"]
        try:
            for pixels in _decode(clip, decoder):
                height, width, _ = pixels.shape
                frame = {
                    "frame_number": frame_number,
                    "frame_width": width,
                    "frame_height": height,
                }
                yield {**clip, **frame, **stage(pixels)}
                frame_number += 1
        except UnreadableMedia as error:
            yield {**clip, "frame_number": frame_number, "problem": str(error)}


def _plan_clips(
    media_df: DataFrame, decoder: Decoder, clip_frames: int
) -> tuple[DataFrame, int]:
    """Return one row per image or video clip, and the total media size in bytes."""
    files_df = materialize(media_df)
    split_fn = partial(_split_files, decoder=decoder, clip_frames=clip_frames)
    clips_df = flat_map_rows(
        repartition_by_bytes(files_df), split_fn, f"{_SOURCE_SCHEMA}, {_CLIP_SCHEMA}"
    )
    return clips_df, files_df.agg(F.sum("size_bytes")).first()[0] or 0


def _decode_clips(
    clips_df: DataFrame,
    decoder: Decoder,
    stage_factory: Callable[[], FrameStage],
    *stage_schema: str,
) -> DataFrame:
    """Decode clips into one row per frame, plus a row with ``problem`` set for each failed clip."""
    schema = ", ".join([_SOURCE_SCHEMA, _FRAME_SCHEMA, *stage_schema])
    return flat_map_rows(
        clips_df, lambda rows: _run_stage(rows, decoder, stage_factory()), schema
    )


def _find_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    failures_by_source = decoded_df.filter(col("problem").isNotNull()).groupBy(
        *_SOURCE_KEY
    )
    first_failures_df = failures_by_source.agg(
        min_by("problem", "frame_number").alias("problem"),
        F.min("frame_number").alias("frames_read"),
    )
    unreadable_df = materialize(first_failures_df)
    log_row_warnings(unreadable_df, "unreadable media")
    return unreadable_df


def _filter_frames_before_error(
    df: DataFrame, frame_col: str, unreadable_df: DataFrame
) -> DataFrame:
    joined_df = df.join(unreadable_df.drop("problem"), _SOURCE_KEY, "left")
    return joined_df.filter(f"frames_read IS NULL OR {frame_col} < frames_read").drop(
        "frames_read"
    )


def map_frames(
    media_df: DataFrame,
    decoder: Decoder,
    stage_factory: Callable[[], FrameStage],
    stage_schema: str,
    clip_frames: int = CLIP_FRAMES,
) -> Frames:
    """Decode every frame of the files in ``media_df`` once and apply a stage to its pixels.

    ``stage_factory`` is called once per task. Each output row has the frame's source, number, rate
    and size, plus the stage's columns. A video is truncated before its first corrupt frame; since
    clips are decoded independently, rows from later clips are filtered out afterwards.
    """
    clips_df, total_bytes = _plan_clips(media_df, decoder, clip_frames)
    decoded_df = materialize(
        _decode_clips(
            repartition_by_bytes(clips_df, total_bytes),
            decoder,
            stage_factory,
            stage_schema,
        )
    )
    unreadable_df = _find_unreadable_files(decoded_df)
    return Frames(
        _filter_frames_before_error(decoded_df, "frame_number", unreadable_df).drop(
            "problem"
        ),
        unreadable_df,
    )


def _as_bgr(photo: dict) -> np.ndarray:
    pixels = np.frombuffer(photo["data"], np.uint8).reshape(
        photo["height"], photo["width"], -1
    )
    return pixels.repeat(3, axis=2) if photo["nChannels"] == 1 else pixels[:, :, :3]


def _process_single_frame(pixels: np.ndarray, stage: FrameStage) -> dict:
    height, width, _ = pixels.shape
    return {
        "frame_number": 0,
        "frame_width": width,
        "frame_height": height,
        **stage(pixels),
    }


def _map_thumbnails(
    images_df: DataFrame, stage_factory: Callable[[], FrameStage], stage_schema: str
) -> DataFrame:
    """Return every image with its ``uri``, populating frame and stage columns for thumbnails only."""

    def run_stage(files: Iterator[dict]) -> Iterator[dict]:
        get_stage = cache(stage_factory)
        for file in files:
            pixels = decode_thumbnail(file)
            yield (
                file
                if pixels is None
                else {**file, **_process_single_frame(pixels, get_stage())}
            )

    num_partitions = (
        TASKS_PER_CORE * images_df.sparkSession.sparkContext.defaultParallelism
    )
    schema = f"source_type string, source_id string, uri string, {_FRAME_SCHEMA}, {stage_schema}"
    return materialize(
        flat_map_rows(images_df.repartition(num_partitions, "uri"), run_stage, schema)
    )


def map_photos(
    images_df: DataFrame, stage_factory: Callable[[], FrameStage], stage_schema: str
) -> Frames:
    """Like ``map_frames``, for images. Spark decodes all JPEG and PNG files except thumbnails."""

    def run_stage(photos: Iterator[dict]) -> Iterator[dict]:
        stage = stage_factory()
        for photo in photos:
            yield {
                "photo": photo["photo"],
                **_process_single_frame(_as_bgr(photo), stage),
            }

    spark = images_df.sparkSession
    schema = f"photo string, {_FRAME_SCHEMA}, {stage_schema}"
    thumbnail_results_df = _map_thumbnails(images_df, stage_factory, stage_schema)
    files_df, scans = scan_photos(
        thumbnail_results_df.filter("frame_number IS NULL").select(*_SOURCE_KEY, "uri")
    )
    decoded_dfs = (scan_df.filter("width > 0") for scan_df in scans)
    batch_dfs = [
        materialize(flat_map_rows(photos_df, run_stage, schema), spark)
        for photos_df in decoded_dfs
    ]
    frames_df = reduce(
        DataFrame.union, batch_dfs or [spark.createDataFrame([], schema)]
    )
    scan_results_df = (
        files_df.select(*_SOURCE_KEY, "photo")
        .join(frames_df, "photo", "left")
        .drop("photo")
    )
    error_cols = {"problem": lit("image doesn't decode"), "frame_number": lit(0)}
    unreadable_df = _find_unreadable_files(
        scan_results_df.filter("frame_number IS NULL").withColumns(error_cols)
    )
    valid_df = scan_results_df.unionByName(thumbnail_results_df.drop("uri")).filter(
        "frame_number IS NOT NULL"
    )
    return Frames(valid_df, unreadable_df)


def _ignore_pixels(pixels: np.ndarray) -> dict:
    return {}


def _keep_pixels(pixels: np.ndarray) -> dict:
    return {"pixels": pixels.tobytes()}


def _digest_pixels(pixels: np.ndarray) -> dict:
    return {"pixels_sha256": hashlib.sha256(pixels.tobytes()).hexdigest()}


def unreadable_media(
    media_df: DataFrame, decoder: Decoder, clip_frames: int = CLIP_FRAMES
) -> DataFrame:
    """Return the files that can't be fully decoded, with their ``problem`` and ``frames_read``."""
    clips_df, total_bytes = _plan_clips(media_df, decoder, clip_frames)
    return _find_unreadable_files(
        _decode_clips(
            repartition_by_bytes(clips_df, total_bytes), decoder, lambda: _ignore_pixels
        )
    )


def decode_frames(
    media_df: DataFrame, decoder: Decoder, clip_frames: int = CLIP_FRAMES
) -> Frames:
    """Return frames with a raw ``pixels`` column for downstream DataFrame transformations.

    Pixels are too large to materialize, so a first pass only detects decode errors, and frames
    are decoded again lazily as they are consumed. ``map_frames`` needs just one pass.
    """
    clips_df, total_bytes = _plan_clips(media_df, decoder, clip_frames)
    unreadable_df = _find_unreadable_files(
        _decode_clips(
            repartition_by_bytes(clips_df, total_bytes), decoder, lambda: _ignore_pixels
        )
    )
    readable_clips_df = repartition_by_bytes(
        _filter_frames_before_error(clips_df, "first_frame", unreadable_df), total_bytes
    )
    frames_df = _decode_clips(
        readable_clips_df, decoder, lambda: _keep_pixels, "pixels binary"
    )
    return Frames(
        frames_df.filter(col("problem").isNull()).drop("problem"), unreadable_df
    )


def fingerprint_frames(media_df: DataFrame, decoder: Decoder) -> Frames:
    """Hash each frame's pixels with SHA-256, to validate a decoder or detect duplicate footage."""
    return map_frames(media_df, decoder, lambda: _digest_pixels, "pixels_sha256 string")
