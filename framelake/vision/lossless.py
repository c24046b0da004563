"""A NumPy-only decoder for 8-bit PNG images and AVI videos with PNG-encoded frames."""

import io
import struct
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import numpy as np

from framelake.vision.decoding import Clip, UnreadableMedia

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bytes per pixel for each supported PNG colour type: greyscale, RGB and RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 6: 4}
# PNG scanline filter types.
NONE, SUB, UP, AVERAGE, PAETH = range(5)


def _iter_png_chunks(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    offset, chunk_type = len(PNG_SIGNATURE), b""
    while chunk_type != b"IEND":
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        body, checksum = struct.unpack_from(f">{size}sI", data, offset + 8)
        if zlib.crc32(body, zlib.crc32(chunk_type)) != checksum:
            raise UnreadableMedia("PNG checksum mismatch")
        yield chunk_type, body
        offset += size + 12


def _unfilter_by_rows(filters: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    pixels = pixels.copy()
    pixels[filters == SUB] = pixels[filters == SUB].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(filters[1:] == UP) + 1:
        pixels[row] += pixels[row - 1]
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Reverse the PNG filters one anti-diagonal at a time.

    A pixel depends only on neighbours to its left and above, so each diagonal can be vectorized.
    """
    height, width, channels = pixels.shape
    rows, columns = np.indices((height, width), sparse=True)
    sheared = np.zeros((height + width + 1, height + 1, channels), np.int16)
    sheared[rows + columns + 2, rows + 1] = pixels
    for diagonal in range(height + width - 1):
        top = max(diagonal - width + 1, 0)
        bottom = min(diagonal + 1, height)
        left = sheared[diagonal + 1, top + 1 : bottom + 1]
        up = sheared[diagonal + 1, top:bottom]
        upper_left = sheared[diagonal, top:bottom]
        neighbours = np.stack([left, up, upper_left])
        paeth = (
            np.abs(left + up - upper_left - neighbours)
            .argmin(axis=0)
            .choose(neighbours)
        )
        prediction = filters[top:bottom, None].choose(
            [0, left, up, (left + up) // 2, paeth]
        )
        current = sheared[diagonal + 2, top + 1 : bottom + 1]
        current[:] = (current + prediction) & 0xFF
    return sheared[rows + columns + 2, rows + 1].astype(np.uint8)


def decode_png(data: bytes) -> np.ndarray:
    """Decode a complete PNG to BGR, expanding greyscale to three channels and dropping alpha."""
    if not data.startswith(PNG_SIGNATURE):
        raise UnreadableMedia("not a PNG")
    try:
        chunks = list(_iter_png_chunks(data))
        width, height, bit_depth, color_type, interlaced = struct.unpack(
            ">IIBB2xB", chunks[0][1]
        )
        raw = zlib.decompress(
            b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
        )
    except (struct.error, zlib.error) as error:
        raise UnreadableMedia("cut-off or damaged PNG") from error
    channels = PNG_CHANNELS.get(color_type)
    if bit_depth != 8 or interlaced or not channels:
        raise UnreadableMedia("unsupported kind of PNG")
    if not width * height or len(raw) != height * (width * channels + 1):
        raise UnreadableMedia("PNG data doesn't match its size")

    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    filters = scanlines[:, 0]
    pixels = scanlines[:, 1:].reshape(height, width, channels)
    max_filter_type = filters.max()
    if max_filter_type > PAETH:
        raise UnreadableMedia("unknown PNG filter")
    if max_filter_type > UP:
        pixels = _unfilter_by_diagonals(filters, pixels)
    elif max_filter_type > NONE:
        pixels = _unfilter_by_rows(filters, pixels)
    return pixels[:, :, [0, 0, 0] if channels == 1 else [2, 1, 0]]


def _iter_riff_chunks(file: BinaryIO, offset: int) -> Iterator[tuple[bytes, int, int]]:
    """Yield each chunk's tag, offset and size, starting at ``offset`` and descending into lists."""
    while True:
        file.seek(offset)
        header = file.read(8)
        if len(header) < 8:
            return
        tag, size = struct.unpack("<4sI", header)
        if tag in (b"RIFF", b"LIST"):
            offset += 12
        else:
            yield tag, offset, size
            offset += 8 + size + size % 2


def _iter_frame_chunks(file: BinaryIO, offset: int) -> Iterator[tuple[int, int]]:
    return (
        (start, size)
        for tag, start, size in _iter_riff_chunks(file, offset)
        if tag == b"00dc"
    )


class LosslessDecoder:
    """Decodes PNG and PNG-in-AVI, regardless of file extension."""

    def read_image(self, file: BinaryIO) -> np.ndarray:
        return decode_png(file.read())

    def split_video(self, file: BinaryIO, clip_frames: int) -> list[Clip]:
        header = file.read(12)
        if (header[:4], header[8:]) != (b"RIFF", b"AVI "):
            raise UnreadableMedia("not an AVI video")
        stream_headers = (
            file.read(28) for tag, _, _ in _iter_riff_chunks(file, 0) if tag == b"strh"
        )
        stream_header = next(stream_headers, b"")
        if len(stream_header) < 28:
            raise UnreadableMedia("AVI video without a stream header")
        scale, rate = struct.unpack_from("<II", stream_header, 20)
        fps = rate / scale if scale else None
        starts = islice(enumerate(_iter_frame_chunks(file, 0)), 0, None, clip_frames)
        clips = [
            Clip(first_frame, clip_frames, offset, fps)
            for first_frame, (offset, _) in starts
        ]
        *bounded_clips, last_clip = clips or [Clip(0, None, 0, fps)]
        return [*bounded_clips, last_clip._replace(frame_count=None)]

    def read_clip(self, file: BinaryIO, clip: Clip) -> Iterator[np.ndarray]:
        declared_size = 8 + int.from_bytes(file.read(8)[4:], "little")
        file_size = file.seek(0, io.SEEK_END)
        for start, size in islice(
            _iter_frame_chunks(file, clip.offset), clip.frame_count
        ):
            if start + 8 + size > file_size:
                raise UnreadableMedia("cut-off frame")
            yield decode_png(file.read(size))
        if clip.frame_count is None and file_size < declared_size:
            raise UnreadableMedia("cut-off video")
