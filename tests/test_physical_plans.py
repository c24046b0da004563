"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from framelake.cli import get_named_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        get_named_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reports_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("peak_persons_per_source")
    assert "EqualTo(class_name,person)" in plan
    assert (
        "ReadSchema: struct<source_id:string,frame_number:int,class_name:string>"
        in plan
    )


def test_report_suite_uses_three_scans_for_six_reports(plan_of):
    assert plan_of("run_report_suite").count("ReadSchema") == 3


def test_cleaning_deduplicates_map_side_before_single_shuffle(plan_of):
    plan = plan_of("clean_staged_rows")
    assert plan.count("hashpartitioning") == 1
    assert "row_number(), 1, Partial" in plan
    assert not re.search(r"Condition : .*RLIKE", plan)


@pytest.mark.parametrize(
    "name",
    [
        "best_shots_per_class",
        "busiest_windows_per_video",
        "sample_detections_for_review",
    ],
)
def test_top_k_limit_is_applied_map_side(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "enrich_detector_boxes",
        "clean_staged_rows",
        "run_report_suite",
        "class_cooccurrence",
        "box_overlaps_by_class_pair",
        "frame_covered_area",
        "persons_around_car_visits",
        "time_since_last_person",
        "video_activity_timeline",
    ],
)
def test_relational_queries_avoid_python_udfs_and_cross_joins(plan_of, name):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", ["detect_frame_boxes", "box_mean_colors"])
def test_pixels_are_never_shuffled(plan_of, name):
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(name))
    assert exchange_inputs and not any(
        "pixels" in columns for columns in exchange_inputs
    )
