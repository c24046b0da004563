import random
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from framelake.operators.coverage import covered_area
from framelake.operators.spatial_join import (
    overlap_semi_join,
    iou,
    iou_margin,
    overlapping_pairs,
)
from framelake.operators.summaries import (
    box_coverage_heatmap,
    confidence_threshold_sweep,
)
from framelake.operators.suppression import suppress_overlaps
from framelake.queries.detection import suppress_overlapping_boxes
from tests import brute_force
from tests.builders import detections, raw_box, make_raw_boxes_df, record
from tests.comparing import assert_rows_equal


def random_box(rng, reach=100, sizes=(-3, 0, 1, 8, 20, 150)):
    left = rng.randint(-20, reach)
    top = rng.randint(-20, reach)
    return left, top, left + rng.choice(sizes), top + rng.choice(sizes)


@pytest.mark.parametrize("crowd_size", [0, 64, 10_000])
def test_every_overlapping_pair_is_found_exactly_once(spark, crowd_size, monkeypatch):
    if not crowd_size:
        monkeypatch.setattr("framelake.operators.spatial_join.CELL_BOXES", 5)
    rng = random.Random(1)
    sides = [[(n, n % 9 == 0, *random_box(rng)) for n in range(150)] for _ in range(2)]
    sides[0].append((-1, False, -20_000, -20_000, 20_000, 20_000))
    expected = [
        (a[0], b[0], float(overlap))
        for a, b in product(*sides)
        if a[1] == b[1] and (overlap := brute_force.iou(a[2:], b[2:]))
    ]
    schema = "id int, frame boolean, x_min int, y_min int, x_max int, y_max int"
    left, right = (spark.createDataFrame(side, schema) for side in sides)
    pairs = overlapping_pairs(left, right, ["frame"], crowd_size)
    assert_rows_equal(pairs.select("a.id", "b.id", iou()), expected)
    matched = overlap_semi_join(
        left, right, ["frame"], iou_margin(Fraction(1, 4)) >= 0, crowd_size
    )
    assert_rows_equal(
        matched.select("id"), {(a,) for a, _, overlap in expected if overlap >= 0.25}
    )


def test_dense_frame_avoids_all_pairs_comparison(spark):
    grid = spark.range(250_000).selectExpr(
        "id % 500 * 10 x_min", "id DIV 500 * 10 y_min"
    )
    boxes = grid.selectExpr("*", "x_min + 11 x_max", "y_min + 9 y_max", "0 frame")
    assert overlapping_pairs(boxes, boxes, ["frame"]).count() == 250_000 + 2 * 499 * 500


def test_long_thin_boxes_do_not_coarsen_grid_in_dense_frame(spark):
    grid = spark.range(160_000).selectExpr(
        "id % 400 * 10 x_min", "id DIV 400 * 10 y_min"
    )
    thin_boxes = spark.sql("VALUES (-2e9, 0, 2e9, 1, 0), (0, -2e9, 1, 2e9, 0)")
    boxes = grid.selectExpr("*", "x_min + 8 x_max", "y_min + 8 y_max", "0 frame")
    boxes = boxes.union(
        thin_boxes.selectExpr(*(f"int({name})" for name in thin_boxes.columns))
    )
    assert overlapping_pairs(boxes, boxes, ["frame"]).count() == 160_000 + 4 * 400 + 4


@pytest.mark.parametrize(
    "sizes",
    [{}, {"first_tier_boxes": 3}, {"first_tier_boxes": 1, "block_boxes": 7}],
    ids=str,
)
def test_nms_matches_sequential_greedy_reference(spark, sizes):
    rng = random.Random(2)
    boxes = [
        raw_box(
            random_box(rng, reach=0, sizes=(0, 18.5, 20, 24)),
            box_index=index,
            run_id=run_id,
            class_id=rng.randint(0, 1),
            confidence=rng.randint(1, 9) / 10,
        )
        for run_id, index in product((1, 2), range(110))
    ]
    result = suppress_overlaps(make_raw_boxes_df(spark, boxes + boxes[:30]), **sizes)
    assert_rows_equal(result, brute_force.non_max_suppression(boxes))


def test_nms_is_not_transitive_and_iou_threshold_is_exclusive(spark):
    coords = [(0, 0, 10, 10), (3, 0, 13, 10), (6, 0, 16, 10), (0, 0, 10, 20)]
    boxes = [raw_box(box, box_index=index) for index, box in enumerate(coords)]
    result = suppress_overlaps(make_raw_boxes_df(spark, boxes)).select(
        "box_index", "suppressed_by"
    )
    assert_rows_equal(result, [(0, None), (1, 0), (2, None), (3, None)])


def test_nms_avoids_all_pairs_comparison_of_near_duplicates(spark):
    duplicates = make_raw_boxes_df(spark, [raw_box((0, 0, 400, 400))]).withColumn(
        "box_index", explode(sequence(lit(0), lit(199_999)))
    )
    jittered = duplicates.withColumns(
        {"x1": expr("box_index % 47"), "y1": expr("box_index % 53")}
    )
    suppression_counts = suppress_overlaps(jittered).groupBy("suppressed_by").count()
    assert_rows_equal(suppression_counts, [(None, 1), (0, 199_999)])


def test_nms_avoids_all_pairs_comparison_of_low_ranked_near_duplicates(spark):
    indexed_boxes = make_raw_boxes_df(spark, [raw_box()]).withColumn(
        "box_index", explode(sequence(lit(0), lit(29_999)))
    )
    left = expr("IF(box_index < 5000, 1000 * (box_index + 1), box_index % 47)")
    boxes = indexed_boxes.withColumns({"x1": left, "x2": left + 400})
    suppression_counts = suppress_overlaps(boxes).groupBy("suppressed_by").count()
    assert_rows_equal(suppression_counts, [(None, 5001), (5000, 24_999)])


def test_nms_on_stored_boxes_matches_brute_force(spark, data_dir):
    boxes = pq.read_table(f"{data_dir}/detector_boxes.parquet").to_pylist()
    assert_rows_equal(
        suppress_overlapping_boxes(spark, data_dir),
        brute_force.non_max_suppression(boxes),
    )


@pytest.mark.parametrize("sweep_boxes", [0, 10, 512])
def test_covered_area_matches_rasterized_mask(spark, sweep_boxes):
    rng = random.Random(3)
    frames = [
        [random_box(rng, sizes=(1, 8, 30)) for _ in range(n_boxes)]
        for n_boxes in (1, 2, 9, 11, 80)
    ]
    frames.append([(200, 0, 210, 10)] * 12)
    rows, expected = [], []
    for frame_number, boxes in enumerate(frames):
        mask = np.zeros((70, 90), bool)
        for box in boxes:
            left, top, right, bottom = np.clip(box, 0, None)
            mask[top:bottom, left:right] = True
            rows.append(
                record(box, frame_number=frame_number, frame_width=90, frame_height=70)
            )
        expected.append(
            ("gate.mp4", frame_number, 90, 70, int(mask.sum()), mask.mean())
        )
    assert_rows_equal(covered_area(detections(spark, rows), sweep_boxes), expected)


def test_heatmap_excludes_cells_that_only_touch_box_edges(spark):
    rows = [record((40, -5, 81, 30)), record((640, 0, 700, 30))]
    cells = box_coverage_heatmap(detections(spark, rows))
    assert_rows_equal(cells, [("person", 1, 0, 1), ("person", 2, 0, 1)])


def test_confidence_thresholds_are_inclusive_and_exact(spark):
    scores = [pct / 100 for pct in range(101)]
    rows = [
        record(confidence=score) for score in scores + list(np.nextafter(scores[1:], 0))
    ]
    sweep = confidence_threshold_sweep(detections(spark, rows), step_pct=1)
    assert_rows_equal(
        sweep.select("threshold_pct", "kept_count"),
        [(p, 201 - 2 * p) for p in range(101)],
    )
