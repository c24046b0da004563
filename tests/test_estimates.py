import zlib
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from framelake.operators.kmeans import fit_centres
from framelake.operators.palette import learn_palette
from framelake.operators.plausibility import predict_class
from framelake.operators.scenes import cluster_videos
from framelake.operators.similarity import similar_videos
from framelake.operators.sketches import heavy_hitter_sources
from framelake.queries import estimates
from framelake.schema import CHANNELS
from framelake.sources.tables import read_detections
from tests.builders import detections, record
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def stored(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/detections.parquet")


@pytest.fixture(scope="module")
def by_class(stored) -> dict[str, pd.DataFrame]:
    return {
        name: class_pdf
        for name, class_pdf in stored.groupby("class_name")
        if name != "class_name"
    }


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, by_class):
    counts_by_class = {
        row[0]: row[1:]
        for row in estimates.approx_reach_per_class(spark, data_dir).collect()
    }
    distinct_keys = (["source_id"], ["source_id", "frame_number"], ["detection_id"])
    assert counts_by_class == {
        name: (
            len(class_pdf),
            *(
                approx_count(len(class_pdf[key].dropna().drop_duplicates()))
                for key in distinct_keys
            ),
        )
        for name, class_pdf in by_class.items()
    }


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir, by_class):
    rows = estimates.approx_box_quantiles_by_class(spark, data_dir).collect()
    assert len(rows) == 3 * len(by_class)
    for row in rows:
        values = np.sort(by_class[row.class_name][row.metric].dropna())
        assert row.value_count == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


def test_weekly_source_counts_are_distinct_counts(spark, data_dir, by_class):
    expected = {}
    for name, class_pdf in by_class.items():
        sources = class_pdf.source_id.dropna()
        load_dates = class_pdf.loaded_at.dt.date[sources.index]
        for day, daily_ids in sources.groupby(load_dates):
            weekly_ids = sources[load_dates.between(day - timedelta(6), day)]
            expected[name, day] = (
                len(daily_ids),
                approx_count(daily_ids.nunique()),
                approx_count(weekly_ids.nunique()),
            )
    rows = estimates.approx_weekly_sources_per_class(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


@pytest.mark.parametrize("is_heavy", ["id < 200", "id >= 99800", "id % 500 = 0"])
def test_finds_borderline_heavy_hitter_regardless_of_row_distribution(spark, is_heavy):
    df = spark.range(100_000).selectExpr(
        f"IF({is_heavy}, 'heavy', string(id)) source_id", "'car' class_name"
    )
    assert_rows_equal(heavy_hitter_sources(df), [("heavy", 200, 100_000)])


def count_classes_per_video(detections_pdf: pd.DataFrame) -> pd.DataFrame:
    videos_pdf = detections_pdf[detections_pdf.source_type == "video"]
    return videos_pdf.groupby(["source_id", "class_name"]).size().unstack(fill_value=0)


def compute_neighbour_recall(neighbours_df, counts: pd.DataFrame) -> float:
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    cosine_similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosine_similarities, 0)
    exact_top_k = np.sort(cosine_similarities, axis=1)[:, -5:]
    result = neighbours_df.toPandas().sort_values(["source_id", "neighbor_rank"])
    source_idx, neighbour_idx = (
        counts.index.get_indexer(result[name]) for name in ("source_id", "neighbor_id")
    )
    assert (
        np.allclose(result.similarity, cosine_similarities[source_idx, neighbour_idx])
        and (result.similarity > 0).all()
    )
    assert (result.neighbor_rank == result.groupby("source_id").cumcount() + 1).all()
    assert (
        result.neighbor_rank.max() <= 5
        and not result.duplicated(["source_id", "neighbor_id"]).any()
    )
    assert not (result.groupby("source_id").similarity.diff() > 0).any()
    return (result.similarity >= exact_top_k[source_idx, 0] - 0.01).sum() / (
        exact_top_k > 0
    ).sum()


def test_similarity_search_has_full_recall_on_stored_detections(
    spark, data_dir, stored
):
    neighbours_df = estimates.approx_similar_videos(spark, data_dir)
    assert compute_neighbour_recall(neighbours_df, count_classes_per_video(stored)) == 1


def make_synthetic_videos(num_videos: int, classes: int = 30) -> pd.DataFrame:
    """Generate detections for videos of six scene types; a third have identical class counts."""
    rng = np.random.default_rng(7)
    scene_priors = rng.dirichlet(np.full(classes, 0.15), 6) + 1e-4
    class_counts = [
        rng.multinomial(40, rng.dirichlet(20 * scene_priors[n % 6]))
        for n in range(num_videos)
    ]
    class_counts[: num_videos // 3] = [class_counts[0]] * (num_videos // 3)
    rows = [
        (f"v{n}", f"c{c}")
        for n, counts in enumerate(class_counts)
        for c in np.repeat(range(classes), counts)
    ]
    return pd.DataFrame(rows, columns=["source_id", "class_name"]).assign(
        source_type="video"
    )


def test_similarity_search_has_high_recall_with_few_candidates(spark):
    videos_pdf = make_synthetic_videos(4000)
    neighbours_df = similar_videos(spark.createDataFrame(videos_pdf), stretch_videos=64)
    assert (
        compute_neighbour_recall(neighbours_df, count_classes_per_video(videos_pdf))
        >= 0.9
    )


def test_shared_neighbour_refinement_improves_recall(spark):
    videos_pdf = make_synthetic_videos(1500)

    def measure_recall(**options):
        videos_df = spark.createDataFrame(videos_pdf)
        neighbours_df = similar_videos(
            videos_df, orderings=2, stretch_videos=12, **options
        )
        return compute_neighbour_recall(
            neighbours_df, count_classes_per_video(videos_pdf)
        )

    assert measure_recall(refinements=0) < 0.9 <= measure_recall()


def test_videos_without_shared_classes_are_not_neighbours(spark):
    rows = [
        record(source_id=video, class_name=name) for video, name in ("ax", "bx", "cy")
    ]
    assert_rows_equal(
        similar_videos(detections(spark, rows)),
        [("a", "b", 1, 1.0), ("b", "a", 1, 1.0)],
    )


def compute_best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest sum of squared errors across multiple full k-means++ runs."""
    rng, best_cost = np.random.default_rng(8), np.inf
    for _ in range(15):
        centres = [rng.choice(points)]
        while len(centres) < k:
            sq_distances = np.square(points[:, None] - centres).sum(axis=2).min(axis=1)
            centres.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        for _ in range(20):
            sq_distances = np.square(points[:, None] - centres).sum(axis=2)
            centres = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        best_cost = min(best_cost, sq_distances.min(axis=1).sum())
    return best_cost


def test_palette_is_consistent_and_close_to_best_kmeans_cost(spark, data_dir, stored):
    colors = (
        stored.loc[stored.dominant_color_name != "unknown", list(CHANNELS)]
        .dropna()
        .to_numpy()
    )
    palette = (
        estimates.learn_color_palette(spark, data_dir).orderBy("color_id").toPandas()
    )
    sq_distances = np.square(
        colors[:, None] - palette.filter(like="center").to_numpy()
    ).sum(axis=2)
    assert list(palette.color_id) == list(range(12))
    assert list(palette.object_count) == list(np.bincount(sq_distances.argmin(axis=1)))
    assert np.allclose(
        palette.squared_error,
        np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1)),
    )
    assert palette.squared_error.sum() <= 1.15 * compute_best_kmeans_cost(colors, 12)


def test_palette_has_one_centre_per_colour_when_fewer_than_k(spark):
    rows = [
        record(),
        record(dominant_color_name=None),
        record(dom_r=0),
        record(dom_r=256),
    ]
    rows.append(record(dom_r=5, dominant_color_name="unknown"))
    expected = [(0, 0.0, 10.0, 10.0, 1, 0.0), (1, 200.0, 10.0, 10.0, 2, 0.0)]
    assert_rows_equal(learn_palette(detections(spark, rows)), expected)


def test_kmeans_separates_nearby_high_weight_points_among_low_weight_noise(spark):
    high_weight_points = [[100.0 + 2 * step, 100.0, 100.0] for step in range(6)]
    low_weight_points = np.random.default_rng(9).uniform(0, 255, (2000, 3)).tolist()
    rows = [(point, 10**12) for point in high_weight_points] + [
        (point, 1) for point in low_weight_points
    ]
    points_df = spark.createDataFrame(rows, "features array<double>, weight long")
    assert np.allclose(fit_centres(points_df, 6), high_weight_points)


def assert_cluster_quality(clusters_df, counts: pd.DataFrame):
    result = (
        clusters_df.toPandas()
        .set_index("source_id", verify_integrity=True)
        .sort_index()
    )
    proportions = counts.div(counts.sum(axis=1), axis=0)
    centres = proportions.groupby(result.cluster_id).transform("mean")
    assert result.object_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.cluster_id.between(0, 5).all()
    assert np.allclose(result.distance, np.linalg.norm(proportions - centres, axis=1))
    assert np.square(result.distance).sum() <= 1.15 * compute_best_kmeans_cost(
        proportions.to_numpy(), 6
    )


def test_scene_clustering_on_stored_detections(spark, data_dir, stored):
    assert_cluster_quality(
        estimates.cluster_videos_by_class_mix(spark, data_dir),
        count_classes_per_video(stored),
    )


def test_six_distributions_over_thousands_of_classes_form_six_clusters(spark):
    rows = [("wide", f"c{n}") for n in range(2000)] * 3
    rows += [(f"video {n} of {name}", name) for name in "abcde" for n in range(2)]
    videos_df = spark.createDataFrame(rows, "source_id string, class_name string")
    assignments = cluster_videos(
        videos_df.withColumn("source_type", lit("video"))
    ).collect()
    assert len({row.cluster_id for row in assignments}) == 6
    assert [row.distance for row in assignments] == pytest.approx([0] * 11)


def test_scene_clustering_with_many_classes(spark):
    videos_pdf = make_synthetic_videos(300, classes=1500)
    assert videos_pdf.class_name.nunique() > 512
    assert_cluster_quality(
        cluster_videos(spark.createDataFrame(videos_pdf)),
        count_classes_per_video(videos_pdf),
    )


def test_predictions_beat_majority_baseline_without_label_leakage(spark, data_dir):
    rows = estimates.predict_class_from_box(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(row.source_id.encode()) % 5 == 0) for row in rows
    )
    train_counts = Counter(row.class_name for row in rows if not row.held_out)
    assert {row.predicted_class for row in rows} <= set(train_counts)
    test_rows = [row for row in rows if row.held_out]
    baseline_accuracy = np.mean(
        [row.class_name == max(train_counts, key=train_counts.get) for row in test_rows]
    )
    assert (
        np.mean([row.class_name == row.predicted_class for row in test_rows])
        > baseline_accuracy + 0.15
    )

    is_held_out = "crc32(source_id) % 5 = 0 AND class_name != 'class_name'"
    altered_label = expr(f"IF({is_held_out}, 'not ' || class_name, class_name)")
    predictions_df = predict_class(
        read_detections(spark, data_dir).withColumn("class_name", altered_label)
    )
    expected = [(row.detection_id, row.predicted_class) for row in rows]
    assert_rows_equal(
        predictions_df.select("detection_id", "predicted_class"), expected
    )


def test_predictions_with_zero_or_one_training_row(spark):
    source_by_split = {
        zlib.crc32(name.encode()) % 5 == 0: name for name in "abcdefghijklmnop"
    }
    test_row = record(source_id=source_by_split[True])
    train_row = record(source_id=source_by_split[False], detection_id="x")
    for rows, expected_class in (([test_row], None), ([test_row, train_row], "person")):
        predictions_df = predict_class(detections(spark, rows)).select(
            "predicted_class"
        )
        assert_rows_equal(predictions_df, [(expected_class,)] * len(rows))
