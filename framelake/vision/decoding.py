"""The decoder interface. Frames are height x width x 3 byte arrays in BGR order."""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple, Protocol

import numpy as np


class UnreadableMedia(ValueError):
    """Raised when media is corrupt or in an unknown format.

    Jobs skip and report such files. Any other error, such as a storage failure, fails the task so
    that Spark retries it.
    """


class Clip(NamedTuple):
    """A video segment that can be decoded independently.

    A ``frame_count`` of None means read to the end. ``offset`` is a decoder-specific seek position.
    """

    first_frame: int
    frame_count: int | None
    offset: int
    fps: float | None


class Decoder(Protocol):
    def read_image(self, file: BinaryIO) -> np.ndarray:
        """Decode an image into a single frame."""

    def split_video(self, file: BinaryIO, clip_frames: int) -> list[Clip]:
        """Split a video into clips of about ``clip_frames`` frames, without decoding it."""

    def read_clip(self, file: BinaryIO, clip: Clip) -> Iterator[np.ndarray]:
        """Yield the clip's frames in order, raising ``UnreadableMedia`` on a corrupt frame."""
