import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from framelake.operators import activity, presence
from framelake.operators.forecast import forecast_activity
from framelake.operators.ranking import with_position, with_rank_in_group
from framelake.operators.spans import merge_spans
from framelake.queries.definitions import render_query_sql
from framelake.sources.tables import read_detections
from tests.builders import detections, record
from tests.comparing import assert_matches_sql, assert_rows_equal


def make_records_at_times(class_name, *timestamps, **overrides):
    return [
        record(
            class_name=class_name,
            timestamp_sec=float(timestamp),
            detection_id=str(timestamp),
            **overrides,
        )
        for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("max_gap", "block_length"), [(1, 1), (1, 7), (3, 2), (3, 16), (3, 1024)]
)
def test_merge_spans_is_independent_of_block_size(spark, max_gap, block_length):
    rng = random.Random(block_length)
    starts = [(rng.choice("ab"), rng.randint(-400, 400)) for _ in range(200)]
    spans = [
        (key, start, start + rng.choice([0, 0, 0, 2, 25]), 1) for key, start in starts
    ]
    expected = []
    for key, start, end, _ in sorted(spans):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    spans_df = spark.createDataFrame(
        spans, "key string, first long, last long, spans long"
    )
    assert_rows_equal(
        merge_spans(spans_df, ["key"], max_gap, {"spans": F.sum}, block_length),
        expected,
    )


def test_positions_and_ranks_are_consecutive_across_partitions_and_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 900, 3).withColumn("odd", col("id") % 2)
    positions_df = with_position(df, [desc("id")], "position").select("id", "position")
    assert_rows_equal(positions_df, [(n, 300 - n // 3) for n in range(0, 900, 3)])
    ranks_df = with_rank_in_group(df, ["odd"], "id", "rank", block_size=20).select(
        "id", "rank"
    )
    assert_rows_equal(ranks_df, [(n, n // 6 + 1) for n in range(0, 900, 3)])


def test_presence_gaps_are_measured_in_whole_seconds(spark):
    rows = make_records_at_times("dog", 1.0, 4.9, 4.9) + make_records_at_times(
        "hen", -0.5, 1.9, 5.0
    )
    intervals_df = presence.presence_intervals(detections(spark, rows))
    assert_rows_equal(
        intervals_df.select("class_name", "start_sec", "end_sec", "detection_count"),
        [("dog", 1.0, 4.9, 3), ("hen", -0.5, 1.9, 2), ("hen", 5.0, 5.0, 1)],
    )


def test_crowding_episode_can_span_multiple_blocks(spark):
    def make_frame_records(frame_number, ids):
        return [record(frame_number=frame_number, detection_id=id_) for id_ in ids]

    rows = [
        row
        for frame_number in range(1000, 3100)
        for row in make_frame_records(frame_number, "abc")
    ]
    rows += make_frame_records(3100, "aab") + make_frame_records(3101, "abcd")
    episodes_df = presence.crowding_episodes(detections(spark, rows)).drop("source_id")
    assert_rows_equal(
        episodes_df, [(1000, 3099, 2100, 3, 3.0), (3101, 3101, 1, 4, 4.0)]
    )


def test_finds_previous_and_next_person_across_any_time_gap(spark):
    rows = make_records_at_times("person", 10, 10, 1e6) + make_records_at_times(
        "bag", -5000, 10, 5e5, 2e6
    )
    rows += make_records_at_times("bag", 10, source_id="deserted.mp4")
    assert_rows_equal(
        presence.time_since_last_person(detections(spark, rows)).drop(
            "source_id", "class_name"
        ),
        [
            (-5000.0, None, 10.0, None),
            (10.0, 10.0, 1e6, 0.0),
            (5e5, 10.0, 1e6, 499990.0),
            (2e6, 1e6, None, 1e6),
            (10.0, None, None, None),
        ],
    )


def test_person_can_count_toward_two_visits(spark):
    rows = make_records_at_times("car", 60.9, 62.1, 70.0, 500) + make_records_at_times(
        "person", 54.9, 55, 62.9, 66, 66, 75.9, 76
    )
    visits_df = presence.persons_around_visits(detections(spark, rows)).drop(
        "source_id", "end_sec"
    )
    assert_rows_equal(visits_df, [(60.9, 1, 1, 1), (70.0, 1, 0, 1), (500.0, 0, 0, 0)])


@pytest.mark.parametrize("block_windows", [1, 4])
def test_activity_timeline_is_independent_of_block_size(spark, data_dir, block_windows):
    timeline_df = activity.activity_timeline(
        read_detections(spark, data_dir), block_windows
    )
    assert_matches_sql(
        timeline_df, render_query_sql("video_activity_timeline"), data_dir
    )


def test_long_gap_is_filled_with_empty_windows(spark):
    timeline_df = activity.activity_timeline(
        detections(spark, make_records_at_times("dog", -1, 0, 1e6))
    )
    totals_df = timeline_df.agg(
        F.count("*"), F.sum("object_count"), F.sum("running_total")
    )
    assert_rows_equal(totals_df, [(100_002, 3, 1 + 2 * 100_000 + 3)])


def make_detections_from_counts(spark, counts_by_video):
    rows = [
        record(source_id=video, timestamp_sec=10.0 * window)
        for video, counts in counts_by_video.items()
        for window, count in enumerate(counts)
        for _ in range(count)
    ]
    return detections(spark, rows)


def test_forecast_matches_least_squares_fit(spark):
    counts_by_video = {
        "a": [3, 0, 0, 0, 0, 5, 2, 7],
        "b": [1, 4, 0, 6],
        "pair": [2, 9],
        "single": [8],
    }
    training_data = np.array(
        [
            (1, c[i - 1], c[i - 2], c[i])
            for c in counts_by_video.values()
            for i in range(2, len(c))
        ]
    )
    weights = np.linalg.lstsq(training_data[:, :3], training_data[:, 3])[0]
    expected = [
        (video, 10 * len(counts), weights @ (1, counts[-1], counts[-2]), *weights)
        for video, counts in counts_by_video.items()
        if len(counts) > 1
    ]
    assert_rows_equal(
        forecast_activity(make_detections_from_counts(spark, counts_by_video)), expected
    )


def test_rank_deficient_fit_returns_null_forecast(spark):
    forecast_df = forecast_activity(
        make_detections_from_counts(spark, {"a": [1, 2, 3, 4, 5, 6]})
    )
    assert_rows_equal(forecast_df, [("a", 60, None, None, None, None)])
