import pytest
from pyspark.sql.functions import lit

from framelake.operators.cleaning import (
    KEY_COLUMNS,
    clean_records,
    quality_by_file,
    rejected_rows,
)
from framelake.sources.tables import read_table
from tests.builders import record, make_staged_df
from tests.comparing import assert_rows_equal


def make_records_with_unique_ids(overrides):
    return [
        record(**{"detection_id": f"id{index}", **fields})
        for index, fields in enumerate(overrides)
    ]


def test_duplicate_with_multiple_violations_does_not_affect_valid_row(spark):
    valid = record(detection_id="A", position_region="stale")
    invalid = record(detection_id="A", source_type=None, confidence=1.1)
    cleaned_df = clean_records(make_staged_df(spark, [valid, invalid])).select(
        "detection_id", "confidence", "position_region"
    )
    assert_rows_equal(cleaned_df, [("A", 0.9, "stale")])


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="class_name, dom_g"):
        clean_records(make_staged_df(spark, [record()]).drop("dom_g", "class_name"))


def test_extra_columns_pass_through(spark):
    staged_df = make_staged_df(spark, [record()]).withColumn("note", lit("NA"))
    assert clean_records(staged_df).first().note == "NA"


def test_each_row_is_accepted_or_rejected_by_first_failed_rule(spark):
    cases = [
        *(({name: "N/A"}, "missing_key") for name in KEY_COLUMNS),
        ({"class_name": "", "confidence": "7"}, "missing_key"),
        ({"confidence": "high"}, "unreadable"),
        ({"class_id": "1e30"}, "unreadable"),
        ({"frame_number": None, "x_min": -1}, "unreadable"),
        ({"timestamp_sec": "nan"}, "unreadable"),
        ({"timestamp_sec": "3 s", "source_type": "image"}, "unreadable"),
        ({"confidence": -0.01}, "confidence_range"),
        ({"confidence": 1.01, "x_min": -1}, "confidence_range"),
        ({"y_min": -1}, "invalid_box"),
        ({"x_max": "10.9"}, "invalid_box"),
        ({"y_max": "12px"}, "invalid_box"),
        ({"confidence": 0}, None),
        ({"confidence": 1}, None),
        ({"x_min": "-0.9", "x_max": 9999}, None),
        ({"timestamp_sec": None, "source_type": "image"}, None),
        ({"timestamp_sec": None, "source_type": "Video"}, None),
        ({"class_name": " NA", "width": "wide", "dominant_color_name": None}, None),
    ]
    staged_df = make_staged_df(
        spark, make_records_with_unique_ids(fields for fields, _ in cases)
    )
    outcomes_df = rejected_rows(staged_df).select("record_number", "reason")
    outcomes_df = outcomes_df.union(
        clean_records(staged_df).select("record_number", lit(None))
    )
    assert_rows_equal(
        outcomes_df, [(number, reason) for number, (_, reason) in enumerate(cases, 1)]
    )


def test_numeric_parsing_accepts_only_finite_decimal_notation(spark):
    cases = {
        "3.0": (3, 3.0),
        " -3.9 ": (-3, -3.9),
        "+.75": (0, 0.75),
        "5.": (5, 5.0),
        "9.1E+01": (91, 91.0),
        "2147483647.9": (2147483647, 2147483647.9),
        "2147483648": (None, 2147483648.0),
        **dict.fromkeys(
            [
                "1e999",
                "inf",
                "-Infinity",
                "1d",
                "2f",
                "0x1p3",
                "1,5",
                "\t1",
                "1\n",
                "٣",
                ".",
                "e1",
            ],
            (None, None),
        ),
        **dict.fromkeys(
            ["1 2", "1e", "--1", "1.2.3", " ", "+", "1_0", "NAN"], (None, None)
        ),
    }
    records = make_records_with_unique_ids(
        {"width": text, "center_x": text} for text in cases
    )
    parsed_df = (
        clean_records(make_staged_df(spark, records))
        .orderBy("record_number")
        .select("width", "center_x")
    )
    assert dict(zip(cases, map(tuple, parsed_df.collect()))) == cases


def test_large_class_ids_preserve_precision(spark):
    raw_ids = ["9007199254740993", " 9223372036854775807.0", "-9007199254740993.9"]
    staged_df = make_staged_df(
        spark, make_records_with_unique_ids({"class_id": raw_id} for raw_id in raw_ids)
    )
    assert_rows_equal(
        clean_records(staged_df).select("class_id"),
        [(2**53 + 1,), (2**63 - 1,), (-(2**53) - 1,)],
    )


def test_deduplication_keeps_first_valid_row_per_file(spark):
    staged_df = make_staged_df(
        spark, [record(confidence=2), record(), record(), record(file_path="other")]
    )
    assert_rows_equal(
        clean_records(staged_df.repartition(3)).select("record_number"), [(2,), (4,)]
    )
    rejected_df = rejected_rows(staged_df).select(
        "reason", "kept_record_number", "cells.confidence"
    )
    assert_rows_equal(
        rejected_df, [("confidence_range", None, "2"), ("duplicate", 2, "0.9")]
    )


def test_row_with_unknown_source_type_shadows_loadable_duplicate(spark):
    quality = quality_by_file(
        make_staged_df(spark, [record(source_type="audio"), record()])
    ).first()
    assert (quality.unrouted, quality.duplicate, quality.video_rows) == (1, 1, 0)


def test_cleaning_is_idempotent(spark, data_dir):
    cleaned_df = clean_records(read_table(spark, data_dir, "staged_rows"))
    assert_rows_equal(clean_records(cleaned_df), cleaned_df)
