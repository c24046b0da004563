"""Builders for synthetic test data: records, raw boxes, staging files and media."""

import csv
import io
import struct
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framelake.schema import (
    CORNERS,
    RAW_BOX_TYPES,
    RAW_CORNERS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    ddl,
)

DETECTION_TYPES = {**RECORD_TYPES, "loaded_at": "timestamp_ntz"}
STAGED_TYPES = {
    "file_path": "string",
    "record_number": "bigint",
    **dict.fromkeys(RECORD_COLUMNS, "string"),
}
SPECIAL_CHAR_NAMES = (
    'door "B", left',
    "back\\slash",
    " padded ",
    "añejo +1 50%",
    "倉庫",
    "#1 [a]{b}*",
)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], types: Mapping[str, str]
) -> DataFrame:
    schema = StructType.fromDDL(ddl(types))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def record(box: Sequence[int | None] = (10, 20, 50, 80), **overrides) -> dict:
    """Build a valid detection record for a person in a video, with optional column overrides."""
    return {
        "source_type": "video",
        "source_id": "gate.mp4",
        "frame_number": 0,
        "class_id": 0,
        "class_name": "person",
        "confidence": 0.9,
        **dict(zip(CORNERS, box)),
        "width": 40,
        "height": 60,
        "area_pixels": 2400,
        "frame_width": 640,
        "frame_height": 480,
        "bbox_area_ratio": 0.0078125,
        "center_x": 30.0,
        "center_y": 50.0,
        "center_x_norm": 30 / 640,
        "center_y_norm": 50 / 480,
        "position_region": "top-left",
        "dominant_color_name": "red",
        "dom_r": 200,
        "dom_g": 10,
        "dom_b": 10,
        "timestamp_sec": 0.0,
        "ingestion_date": "2025-01-06 08:00:00",
        "detection_id": "gate.mp4_0_0",
        "loaded_at": datetime(2025, 1, 6, 9),
        **overrides,
    }


def detections(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_dataframe(spark, records, DETECTION_TYPES)


def make_staged_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a staging DataFrame with record values cast to strings.

    Records are numbered in input order and share one file path by default.
    """
    rows = (
        {
            "file_path": row.get("file_path", "staging/a.csv"),
            "record_number": record_number,
            **{
                name: None if row[name] is None else str(row[name])
                for name in RECORD_COLUMNS
            },
        }
        for record_number, row in enumerate(records, 1)
    )
    return make_dataframe(spark, rows, STAGED_TYPES)


def raw_box(box: Sequence[float] = (10, 20, 50, 80), **overrides) -> dict:
    return {
        "run_id": 1,
        "source_id": "gate.mp4",
        "frame_number": 0,
        "box_index": 0,
        "source_type": "video",
        "fps": 25.0,
        "frame_width": 640,
        "frame_height": 480,
        "class_id": 0,
        "confidence": 0.9,
        **dict(zip(RAW_CORNERS, box)),
        "mean_b": 10.0,
        "mean_g": 10.0,
        "mean_r": 200.0,
        **overrides,
    }


def make_raw_boxes_df(spark: SparkSession, boxes: Iterable[Mapping]) -> DataFrame:
    return make_dataframe(spark, boxes, RAW_BOX_TYPES)


def labels(spark: SparkSession) -> DataFrame:
    return spark.sql(
        "VALUES (0L, 'person'), (2L, 'car') AS labels(class_id, class_name)"
    )


def make_runs_df(spark: SparkSession) -> DataFrame:
    return spark.sql(
        "VALUES (1L, 'small', TIMESTAMP_NTZ '2025-03-09 02:30:00.7') "
        "AS runs(run_id, model_name, started_at)"
    )


def write_csv(
    path: Path, records: Iterable[Mapping], columns: Sequence[str] = RECORD_COLUMNS
):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    write_file(path, buffer.getvalue().encode())


def write_file(path: Path, content: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def make_image(*rectangles: tuple[Sequence[int], Sequence[int]]) -> np.ndarray:
    """Draw rectangles, given as (corners, RGB colour) pairs, on a black 48 x 36 BGR frame."""
    pixels = np.zeros((36, 48, 3), np.uint8)
    for (left, top, right, bottom), rgb in rectangles:
        pixels[top:bottom, left:right] = rgb[::-1]
    return pixels


def _filter_scanline(
    filter_type: int, line: list[int], prev_line: list[int], bpp: int
) -> bytes:
    encoded = [filter_type]
    for value, left, up, upper_left in zip(
        line, [0] * bpp + line, prev_line, [0] * bpp + prev_line
    ):
        paeth = min(
            (left, up, upper_left), key=lambda x: abs(left + up - upper_left - x)
        )
        encoded.append(
            (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
        )
    return bytes(encoded)


def encode_png(samples: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    """Encode greyscale, RGB or RGBA samples as PNG, cycling through the given scanline filters."""
    height, width, channels = samples.shape
    scanlines = [[0] * width * channels, *samples.reshape(height, -1).tolist()]
    data = b"".join(
        _filter_scanline(
            filters[row % len(filters)], scanlines[row + 1], scanlines[row], channels
        )
        for row in range(height)
    )
    header = struct.pack(">IIBB3x", width, height, 8, {1: 0, 3: 2, 4: 6}[channels])
    compressed = zlib.compress(data)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + compressed[:9],
        b"IDAT" + compressed[9:],
        b"IEND",
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def image(bgr: np.ndarray) -> bytes:
    return encode_png(bgr[:, :, ::-1])


def encode_avi(frames: Iterable[bytes], rate: int = 2, scale: int = 1) -> bytes:
    def chunk(tag: bytes, body: bytes) -> bytes:
        return tag + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)

    stream = chunk(
        b"strh", b"vidsMPNG" + bytes(12) + struct.pack("<II", scale, rate) + bytes(28)
    )
    header = chunk(
        b"LIST", b"hdrl" + chunk(b"avih", bytes(56)) + chunk(b"LIST", b"strl" + stream)
    )
    movie = chunk(
        b"LIST", b"movi" + b"".join(chunk(b"00dc", frame) for frame in frames)
    )
    return chunk(b"RIFF", b"AVI " + header + movie)
