"""Tests for reconciling staging with the warehouse with any number of duplicates per ID."""

import random

import pytest

from framelake.operators.audits import MANY_COPIES, reconcile
from framelake.queries.definitions import render_query_sql
from framelake.scratch import materialize
from tests.builders import detections, record, make_staged_df
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("many_copies", [1, 4, MANY_COPIES])
def test_matches_reference_sql_with_duplicate_ids_and_malformed_rows(
    spark, tmp_path, monkeypatch, many_copies
):
    monkeypatch.setattr("framelake.operators.audits.MANY_COPIES", many_copies)
    rng = random.Random(4)

    # Synthetic data with duplicate IDs, null and empty keys, header rows and corrupt values.
    def generate_dirty_records():
        return [
            record(
                file_path=rng.choice(["a.csv", "b.csv", "c.csv"]),
                source_type=rng.choice(["video", "video", "image", "radar"]),
                source_id=rng.choice(["gate.mp4", "gate.mp4", "yard.mp4", "", None]),
                detection_id=rng.choice(
                    [None, "", "NA", *(f"id{n}" for n in range(60))]
                ),
                class_name=rng.choice(["person", "person", "car", "class_name", None]),
                x_min=rng.choice([10, 10, 11, None]),
            )
            for _ in range(600)
        ]

    staged_df = make_staged_df(spark, generate_dirty_records())
    warehouse_df = detections(spark, generate_dirty_records())
    staged_df.write.parquet(f"{tmp_path}/staged_rows.parquet")
    warehouse_df.write.parquet(f"{tmp_path}/detections.parquet")
    sql = render_query_sql("reconcile_staging_with_warehouse")
    assert_matches_sql(reconcile(staged_df, warehouse_df), sql, tmp_path)


def test_skewed_id_matches_on_its_last_duplicate(spark):
    row_counts = {
        "under": MANY_COPIES - 2,
        "at": MANY_COPIES - 1,
        "over": 3 * MANY_COPIES,
    }
    warehouse_rows = [
        record(detection_id=id_, x_max=999 - n)
        for id_ in row_counts
        for n in range(row_counts[id_])
    ]
    warehouse_rows += (
        [record(detection_id=id_) for id_ in ("unstaged", "moved")] * 2 * MANY_COPIES
    )
    staged_rows = [record(detection_id=id_, x_max=999) for id_ in row_counts]
    staged_rows += [record(detection_id="moved", x_max=99), record(detection_id="new")]
    counts_df = reconcile(
        make_staged_df(spark, staged_rows),
        detections(spark, warehouse_rows).repartition(3),
    )
    assert_rows_equal(counts_df, [("gate.mp4", 1, 1, 3, 1)])


def test_duplicates_are_limited_map_side_and_compared_in_one_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        "framelake.operators.audits.materialize",
        lambda df: df.explain() or materialize(df),
    )
    rows = [record(detection_id=f"id{n // 2}") for n in range(2 * MANY_COPIES)]
    counts_df = reconcile(
        make_staged_df(spark, rows), detections(spark, rows).repartition(2)
    )
    plans = capsys.readouterr().out
    # One shuffle each to clean the staged rows, compare rows by ID and aggregate by source.
    assert plans.count("hashpartitioning") == 3
    assert f"row_number(), {MANY_COPIES}, Partial" in plans
    assert_rows_equal(counts_df, [("gate.mp4", 0, 0, MANY_COPIES, 0)])
