import math
import random
from collections import Counter
from operator import itemgetter
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from framelake.operators.components import connected_components, compute_spanning_edges
from framelake.operators.identities import track_identities
from framelake.operators.tracks import link_tracks, with_track_numbers
from framelake.queries import timelines
from tests import brute_force
from tests.brute_force import group_by
from tests.builders import detections, record
from tests.comparing import assert_rows_equal

RED, BLUE = (200, 20, 20), (20, 20, 200)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_on_shuffled_and_ordered_chains(spark, edges_per_task):
    shuffled = random.Random(4).sample(range(600), 600)
    chains = [shuffled[:2], shuffled[2:250], shuffled[250:], list(range(1000, 3000))]
    edges = [sorted(pair) for chain in chains for pair in zip(chain, chain[1:])]
    components_df = connected_components(
        spark.createDataFrame(edges, "low long, high long"), edges_per_task
    )
    assert_rows_equal(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


def to_numbered_track_rows(tracks_by_timeline):
    return [
        (*timeline, *box, track_number, len(track))
        for timeline, tracks in tracks_by_timeline.items()
        for track_number, track in enumerate(tracks, 1)
        for box in track
    ]


def test_tracks_allow_branches_and_one_frame_gaps_and_require_min_overlap(spark):
    boxes = {
        0: [(0, 0, 10, 10), (0, 0, 10, 10), (100, 0, 110, 10)],
        2: [(0, 0, 10, 3), (0, 7, 10, 10), (100, 0, 110, 2)],
        5: [(0, 0, 10, 3), (5, 5, 5, 9), (None, 0, 1, 1)],
        2**31 - 1: [(0, 0, 10, 3)],
    }
    rows = [record(box, frame_number=frame) for frame in boxes for box in boxes[frame]]
    expected = brute_force.build_tracks(rows)
    assert [len(track) for track in expected["gate.mp4", "person"]] == [3, 1, 1, 1, 1]
    assert_rows_equal(
        with_track_numbers(link_tracks(detections(spark, rows))),
        to_numbered_track_rows(expected),
    )


@pytest.fixture(scope="module")
def stored_tracks(data_dir):
    return brute_force.build_tracks(
        pq.read_table(f"{data_dir}/detections.parquet").to_pylist()
    )


def filter_confirmed_tracks(tracks):
    return [track for track in tracks if len({box[0] for box in track}) >= 3]


def test_object_tracks_match_brute_force(spark, data_dir, stored_tracks):
    assert_rows_equal(
        timelines.link_object_tracks(spark, data_dir),
        to_numbered_track_rows(stored_tracks),
    )


def test_distinct_objects_per_video_match_brute_force(spark, data_dir, stored_tracks):
    expected = []
    for timeline, tracks in stored_tracks.items():
        dwell_frames = [
            track[-1][0] - track[0][0] + 1 for track in filter_confirmed_tracks(tracks)
        ]
        counts = (
            sum(map(len, tracks)),
            len(dwell_frames),
            len(tracks) - len(dwell_frames),
        )
        expected.append(
            (
                *timeline,
                *counts,
                fmean(dwell_frames) if dwell_frames else None,
                max(dwell_frames, default=None),
            )
        )
    assert_rows_equal(timelines.distinct_objects_per_video(spark, data_dir), expected)


def test_flow_directions_match_brute_force(spark, data_dir, stored_tracks):
    def compute_displacement(track):
        deltas = [last - first for first, last in zip(track[0], track[-1])]
        return (deltas[1] + deltas[3]) / 2, (deltas[2] + deltas[4]) / 2

    def classify_direction(vector):
        distances = {
            "right": vector[0],
            "left": -vector[0],
            "down": vector[1],
            "up": -vector[1],
        }
        return (
            max(distances, key=distances.get)
            if max(distances.values()) >= 10
            else "still"
        )

    expected = [
        (
            *timeline,
            direction,
            len(vectors),
            fmean(math.hypot(*vector) for vector in vectors),
        )
        for timeline, tracks in stored_tracks.items()
        for direction, vectors in group_by(
            map(compute_displacement, filter_confirmed_tracks(tracks)),
            classify_direction,
        ).items()
    ]
    assert_rows_equal(timelines.object_flow_directions(spark, data_dir), expected)


def path(name, frames, position_fn, color=RED, **overrides):
    """Build detection records for one synthetic object, with IDs prefixed by `name`."""
    rows = []
    for frame in frames:
        x, y = map(int, position_fn(frame))
        rgb = dict(zip(("dom_r", "dom_g", "dom_b"), color))
        box = (x, y, x + 40, y + 60)
        rows.append(
            record(
                box,
                frame_number=frame,
                detection_id=f"{name}/{frame}",
                **rgb,
                **overrides,
            )
        )
    return rows


def identities(spark, rows):
    """Count detections per (ground-truth object, predicted identity) pair."""
    tracked_rows = track_identities(detections(spark, rows)).collect()
    return Counter(
        (row.detection_id.split("/")[0], (row.source_id, row.object_number))
        for row in tracked_rows
    )


def test_identities_persist_through_crossing_occlusion_and_reentry(spark):
    frames_with_gap = [*range(15), *range(45, 60)]
    scenes = {
        "alike and crossing": [
            (range(60), lambda t: (5 * t, 100)),
            (range(60), lambda t: (295 - 5 * t, 100)),
        ],
        "crossing while hidden": [
            (frames_with_gap, lambda t: (5 * t, 100)),
            (frames_with_gap, lambda t: (295 - 5 * t, 100), BLUE),
        ],
        "leaving and returning": [
            (frames_with_gap, lambda t: (700 - 6 * abs(t - 29.5), 100))
        ],
        "taking the other's place": [
            (range(20), lambda t: (50, 50)),
            (range(20, 40), lambda t: (50, 50), BLUE),
        ],
        "gone for too long": [
            (range(20), lambda t: (50, 50)),
            (range(90, 99), lambda t: (50, 50)),
        ],
        "without colour": [
            (frames_with_gap, lambda t: (3 * t, 2 * t), (None, None, None))
        ],
    }
    rows = [
        row
        for scene, objects in scenes.items()
        for index, object_spec in enumerate(objects)
        for row in path(f"{scene} {index}", *object_spec, source_id=scene)
    ]
    true_ids, predicted_ids = zip(*identities(spark, rows + rows[:50]))
    assert sorted(true_ids) == sorted(set(true_ids))
    assert len(set(predicted_ids)) == sum(map(len, scenes.values()))


def test_identities_meet_accuracy_threshold_in_crowded_noisy_scene(spark):
    rng, rows = random.Random(6), []
    for index in range(60):
        start, x, y = rng.randint(0, 400), rng.uniform(0, 600), rng.uniform(0, 400)
        speed_x, speed_y, gap_start = (
            rng.uniform(-5, 5),
            rng.uniform(-3, 3),
            rng.randint(15, 45),
        )
        frames = [
            start + t
            for t in range(80)
            if not gap_start <= t < gap_start + 20 and rng.random() > 0.05
        ]
        positions = {
            t: (
                rng.gauss(x + speed_x * (t - start), 1),
                rng.gauss(y + speed_y * (t - start), 1),
            )
            for t in frames
        }
        rows += path(
            str(index),
            frames,
            positions.get,
            rng.choice([RED, BLUE, (20, 200, 20), (99, 99, 99)]),
        )
    pair_counts = identities(spark, rows)
    assert pair_counts.total() == len(rows)
    for key_index in (0, 1):
        groups = group_by(pair_counts, lambda pair: pair[key_index]).values()
        assert sum(max(map(pair_counts.get, pairs)) for pairs in groups) >= 0.97 * len(
            rows
        )


def test_duplicate_detection_shares_identity_with_original(spark):
    rows = path("real", range(30), lambda t: (4 * t, 50))
    rows += path("echo", [7, 20], lambda t: (4 * t + 6, 52))
    tracked_df = track_identities(detections(spark, rows))
    assert_rows_equal(tracked_df.select("object_number").distinct(), [(1,)])
    assert_rows_equal(
        tracked_df.filter("is_double").select("detection_id"),
        [("echo/7",), ("echo/20",)],
    )


def test_similar_adjacent_objects_keep_separate_identities(spark):
    scenes = {
        "walking": (range(30), 4),
        "hidden for a while": ([*range(30), *range(50, 80)], 3),
    }
    rows = [
        row
        for scene, (frames, speed) in scenes.items()
        for offset in (0, 15)
        for row in path(
            f"{scene}{offset}",
            frames,
            lambda t: (speed * t + offset, 50),
            source_id=scene,
        )
    ]
    pair_counts = identities(spark, rows)
    assert (
        len(pair_counts) == len({predicted_id for _, predicted_id in pair_counts}) == 4
    )


@pytest.mark.parametrize("frames", [range(5), range(30)])
def test_object_duplicated_in_every_frame_gets_one_identity(spark, frames):
    rng = random.Random(2)
    rows = path("real", frames, lambda t: (4 * t + rng.randrange(3), 50))
    rows += path(
        "echo", frames, lambda t: (4 * t + rng.randrange(4), 52), confidence=0.5
    )
    tracked_df = track_identities(detections(spark, rows))
    expected = [(row["detection_id"], 1, row["confidence"] == 0.5) for row in rows]
    assert_rows_equal(
        tracked_df.select("detection_id", "object_number", "is_double"), expected
    )


@pytest.mark.parametrize("edges_per_task", [500, 50_000])
def test_spanning_edges_of_dense_graph_scale_linearly_with_nodes(spark, edges_per_task):
    ids_df = spark.range(200 * 200, numPartitions=2)
    edges_df = ids_df.selectExpr("id % 200 AS low", "200 + id DIV 200 AS high")
    spanning_df = compute_spanning_edges(edges_df, edges_per_task)
    assert spanning_df.count() < 4 * 400
    assert_rows_equal(
        connected_components(spanning_df), [(node, 0) for node in range(400)]
    )


def test_each_tracked_object_has_one_primary_box_per_frame(spark, data_dir):
    rows = timelines.track_objects_through_occlusion(spark, data_dir).collect()
    assert len({row.detection_id for row in rows}) == len(rows) > 0
    groups = group_by(
        rows, itemgetter("source_id", "class_name", "object_number", "frame_number")
    )
    assert all(
        sum(not box.is_double for box in boxes) == 1 for boxes in groups.values()
    )


def test_chunked_tracking_matches_join_based_tracking_without_frame_join(
    spark, monkeypatch
):
    rng = random.Random(9)
    rows = path("lone", [0, 200], lambda t: (5, 5), source_id="quiet.mp4")
    for index in range(90):
        start, x, y = rng.randint(-30, 150), rng.randint(0, 160), rng.randint(0, 60)
        speed = rng.randint(-4, 4)
        frames = [start + t for t in range(rng.randint(1, 50)) if rng.random() > 0.2]
        positions = {t: (x + speed * (t - start) + rng.randrange(3), y) for t in frames}
        color = rng.choice([RED, (190, 35, 20), BLUE, (None, 20, 20)])
        overrides = {
            "confidence": rng.choice([0.5, 0.9, None, math.nan]),
            "class_name": rng.choice(["person", "car"]),
        }
        rows += path(str(index), frames, positions.get, color, **overrides)
    with monkeypatch.context() as patch:
        patch.setattr("framelake.operators.stretches.MAX_STRETCH_BOXES", 1)
        join_based_rows = track_identities(detections(spark, rows)).collect()
    assert len(join_based_rows) == len(rows) and any(
        row.is_double for row in join_based_rows
    )
    monkeypatch.delattr("framelake.operators.identities.pairs_in_nearby_frames")
    monkeypatch.setattr("framelake.operators.stretches.STRETCH_FRAMES", 1)
    assert_rows_equal(track_identities(detections(spark, rows)), join_based_rows)
