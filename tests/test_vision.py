import io
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from framelake.vision.decoding import UnreadableMedia
from framelake.vision.detectors import BrightRegionDetector, compute_mean_color
from framelake.vision.lossless import LosslessDecoder, decode_png
from framelake.vision.onnx_detector import PADDING_VALUE, OnnxDetector
from framelake.vision.opencv import OpenCvDecoder
from tests.brute_force import detect_bright_boxes
from tests.builders import encode_avi, image, make_image, encode_png

IMAGE_DIMENSIONS = st.integers(1, 9)


@settings(deadline=None, database=None)
@given(
    arrays(
        np.uint8,
        st.tuples(IMAGE_DIMENSIONS, IMAGE_DIMENSIONS, st.sampled_from([1, 3, 4])),
    ),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_png_decodes_losslessly_with_any_filter_combination(samples, filters):
    rgb = samples.repeat(3, axis=2) if samples.shape[2] == 1 else samples[:, :, :3]
    assert np.array_equal(decode_png(encode_png(samples, filters)), rgb[:, :, ::-1])


def test_truncated_or_corrupt_png_raises_unreadable_media():
    valid_png = image(make_image(((1, 1, 5, 5), (255, 0, 0))))
    for offset in range(len(valid_png)):
        corrupt_png = (
            valid_png[:offset]
            + bytes([valid_png[offset] ^ 0x40])
            + valid_png[offset + 1 :]
        )
        for invalid_png in (valid_png[:offset], corrupt_png):
            with pytest.raises(UnreadableMedia):
                decode_png(invalid_png)


def read_frames_until_error(decoder, video: bytes, clip_frames: int) -> list:
    frames = []
    try:
        for clip in decoder.split_video(io.BytesIO(video), clip_frames):
            frames.extend(decoder.read_clip(io.BytesIO(video), clip))
    except UnreadableMedia:
        pass
    return frames


def test_truncated_video_yields_exactly_its_complete_frames():
    frames = [
        encode_png(np.full((2, index + 1, 3), index, np.uint8)) for index in range(5)
    ]
    video = encode_avi(frames)
    for size in range(len(video) + 1):
        complete_indices = [
            index for index, frame in enumerate(frames) if frame in video[:size]
        ]
        decoded = read_frames_until_error(
            LosslessDecoder(), video[:size], clip_frames=2
        )
        assert [pixels[0, 0, 0] for pixels in decoded] == complete_indices


@settings(deadline=None, database=None)
@given(
    arrays(
        np.uint8,
        st.tuples(IMAGE_DIMENSIONS, IMAGE_DIMENSIONS, st.just(3)),
        elements=st.sampled_from([0, 31, 32]),
    )
)
def test_bright_region_detector_matches_brute_force(pixels):
    assert list(BrightRegionDetector()(pixels)) == detect_bright_boxes(pixels)


def test_mean_color_uses_clipped_half_open_crop():
    pixels = make_image(((0, 0, 1, 2), (200, 10, 1)), ((1, 0, 2, 2), (201, 20, 2)))
    assert compute_mean_color(pixels, (-9, -0.5, 2.9, 2)) == {
        "mean_b": 1.5,
        "mean_g": 15,
        "mean_r": 200.5,
    }
    for empty_box in [
        (1, 0, 1.9, 2),
        (5, 5, 2, 2),
        (0, 0, -1, 2),
        (48, 0, 1e18, 2),
        (0, None, 2, 2),
    ]:
        assert compute_mean_color(pixels, empty_box) == {}


class FakeOnnxSession:
    """Fake ONNX Runtime session that records its input and returns fixed candidates."""

    def __init__(self, candidates):
        self.output = np.array(candidates, np.float32).T[None]

    def get_inputs(self):
        return [SimpleNamespace(name="images", shape=[1, 3, 96, 96])]

    def run(self, _, feeds):
        self.seen = feeds["images"]
        return [self.output]


def test_onnx_input_is_scaled_padded_rgb():
    session = FakeOnnxSession([(0, 0, 1, 1, 0.1)])
    assert OnnxDetector(session)(make_image(((0, 0, 48, 36), (255, 51, 0)))) == []
    assert session.seen.shape == (1, 3, 96, 96) and session.seen.dtype == np.float32
    assert np.allclose(session.seen[0, :, 12:84].T, [1, 0.2, 0])
    assert np.allclose(session.seen[0, :, [11, 84]], PADDING_VALUE / 255)


def test_onnx_detector_rescales_boxes_and_applies_non_max_suppression():
    session = FakeOnnxSession(
        [
            (20, 32, 20, 20, 0.5, 0.0),
            (20, 33, 20, 20, 0.75, 0.1),
            (20, 32, 20, 20, 0.1, 0.625),
            (90, 80, 20, 20, 0.375, 0.0),
            (50, 50, 20, 20, 0.25, 0.0),
        ]
    )
    assert OnnxDetector(session)(make_image()) == [
        (5, 5.5, 15, 15.5, 0, 0.75),
        (5, 5, 15, 15, 1, 0.625),
        (40, 29, 48, 36, 0, 0.375),
    ]


class FakeVideoCapture:
    """Fake cv2.VideoCapture that reads each byte as a frame. A zero byte is a corrupt frame."""

    def __init__(self, file, *_):
        self.frames, self.position = file.read(), 0
        self.isOpened = lambda: bool(self.frames)
        self.release = lambda: None
        self.get = {"fps": 30.0, "count": len(self.frames) - 2}.get

    def set(self, _, position):
        self.position = position

    def read(self):
        frame = self.frames[self.position : self.position + 1].strip(b"\0")
        self.position += 1
        return bool(frame), frame or None


@pytest.mark.parametrize("seekable", [True, False])
def test_opencv_clips_cover_video_with_inaccurate_frame_count(monkeypatch, seekable):
    properties = {
        "CAP_PROP_FPS": "fps",
        "CAP_PROP_FRAME_COUNT": "count",
        "CAP_PROP_POS_FRAMES": 1,
    }
    fake_cv2 = SimpleNamespace(
        VideoCapture=FakeVideoCapture, CAP_FFMPEG=0, **properties
    )
    monkeypatch.setitem(sys.modules, "cv2", fake_cv2)
    for video, expected in {
        b"abcdefghij": b"abcdefghij",
        b"abcd\0fghij": b"abcd",
        b"": b"",
    }.items():
        assert (
            b"".join(read_frames_until_error(OpenCvDecoder(seekable), video, 3))
            == expected
        )
