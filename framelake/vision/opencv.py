"""A decoder for JPEG, H.264 and other OpenCV-supported formats. Requires OpenCV 4.11 or later."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO

import numpy as np

from framelake.vision.decoding import Clip, UnreadableMedia


@contextmanager
def _open_video_capture(file: BinaryIO) -> Iterator[Any]:
    import cv2

    video = cv2.VideoCapture(file, cv2.CAP_FFMPEG, [])
    try:
        if not video.isOpened():
            raise UnreadableMedia("video doesn't open")
        yield video
    finally:
        video.release()


class OpenCvDecoder:
    """Decodes with OpenCV, which must be installed on the executors.

    Long videos are split by seeking to frame numbers. Seeking is only accurate at a constant frame
    rate; for variable frame rates, pass ``seekable=False`` to read each video sequentially.
    """

    def __init__(self, seekable: bool = True):
        self.seekable = seekable

    def read_image(self, file: BinaryIO) -> np.ndarray:
        import cv2

        pixels = cv2.imdecode(np.frombuffer(file.read(), np.uint8), cv2.IMREAD_COLOR)
        if pixels is None:
            raise UnreadableMedia("image doesn't decode")
        return pixels

    def split_video(self, file: BinaryIO, clip_frames: int) -> list[Clip]:
        import cv2

        with _open_video_capture(file) as video:
            fps = video.get(cv2.CAP_PROP_FPS)
            estimated_frames = (
                int(video.get(cv2.CAP_PROP_FRAME_COUNT)) if self.seekable else 0
            )
        # A container's frame count is only an estimate, so the last clip is open-ended.
        *starts, last = range(0, max(estimated_frames, 1), clip_frames)
        return [
            *(Clip(start, clip_frames, 0, fps) for start in starts),
            Clip(last, None, 0, fps),
        ]

    def read_clip(self, file: BinaryIO, clip: Clip) -> Iterator[np.ndarray]:
        import cv2

        with _open_video_capture(file) as video:
            if clip.first_frame:
                video.set(cv2.CAP_PROP_POS_FRAMES, clip.first_frame)
            frames_read = 0
            while (
                frames_read != clip.frame_count
                and (pixels := video.read()[1]) is not None
            ):
                yield pixels
                frames_read += 1
        if clip.frame_count not in (None, frames_read):
            raise UnreadableMedia("frame doesn't decode")
