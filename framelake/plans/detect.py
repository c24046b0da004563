"""Detection job: run inference on media folders and write the records to staging."""

import logging
import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from framelake.functions.predicates import is_image, is_video
from framelake.functions.timing import TIMESTAMP_FORMAT
from framelake.operators.enrich import to_records
from framelake.operators.frames import DETECTED_BOXES_TYPE, explode_boxes
from framelake.sources.media import (
    Frames,
    FrameStage,
    list_media,
    map_frames,
    map_photos,
)
from framelake.sources.staging import write_staging
from framelake.vision.decoding import Decoder
from framelake.vision.detectors import DetectorFactory, detect_boxes_with_color

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """Inference configuration: decoder, detector factory and ``class_id`` to ``class_name`` lookup.

    With ``spark_decodes_images``, Spark's built-in ``image`` source reads JPEG and PNG files,
    except tiny PNGs, which are decoded in the scoring task. The decoder then handles only videos.
    """

    decoder: Decoder
    make_detector: DetectorFactory
    labels: DataFrame
    spark_decodes_images: bool = False


@dataclass(frozen=True)
class DetectionRun:
    """The number of records a run staged and the files it could not fully read."""

    detections: int
    unreadable: DataFrame


def _scored_frames(media: DataFrame, model: Model) -> Frames:
    make_detector = model.make_detector
    schema = f"boxes {DETECTED_BOXES_TYPE}"

    def make_stage() -> FrameStage:
        detector = make_detector()
        return lambda pixels: {"boxes": detect_boxes_with_color(detector, pixels)}

    if not model.spark_decodes_images:
        return map_frames(media, model.decoder, make_stage, schema)
    image_frames = map_photos(media.filter(is_image()), make_stage, schema)
    video_frames = map_frames(
        media.filter(is_video()), model.decoder, make_stage, schema
    )
    return Frames(*map(DataFrame.unionByName, image_frames, video_frames))


def score_media(
    media: DataFrame, model: Model, run_timestamp: str | None = None
) -> Frames:
    """Return one record per object detected in ``media``, with ``run_id`` as the first column.

    Decoding, detection and cropping happen in one task; the rest of the record is computed by
    column expressions. ``run_timestamp`` sets ``ingestion_date`` and defaults to the current time.
    """
    run_timestamp = run_timestamp or datetime.now().strftime(TIMESTAMP_FORMAT)
    run_cols = {
        "ingestion_date": lit(run_timestamp),
        "run_id": lit(re.sub(r"\W", "", run_timestamp)),
    }
    frames = _scored_frames(media, model)
    boxes = explode_boxes(frames.rows).withColumns(run_cols)
    return Frames(to_records(boxes, model.labels, "run_id"), frames.unreadable)


def detect_to_staging(
    spark: SparkSession,
    image_dir: str,
    video_dir: str,
    staging_dir: str,
    model: Model,
    run_timestamp: str | None = None,
) -> DetectionRun:
    """Score every image and video frame and append the records to ``staging_dir``."""
    records, unreadable = score_media(
        list_media(spark, image_dir, video_dir), model, run_timestamp
    )
    run = DetectionRun(
        0 if records.isEmpty() else write_staging(records, staging_dir), unreadable
    )
    log.info("staged %d detections in %s", run.detections, staging_dir)
    return run
