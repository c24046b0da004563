import csv
import io
import random

import pytest
from pyspark.sql.functions import col, lit

from framelake.functions.cells import NA_VALUES
from framelake.operators.cleaning import clean_records
from framelake.schema import RECORD_COLUMNS
from framelake.sources.staging import (
    StagingDelivery,
    inspect_headers,
    list_staging,
    read_records,
    read_staging,
    read_written_runs,
    write_staging,
)
from tests.builders import SPECIAL_CHAR_NAMES, detections, record, write_csv, write_file
from tests.comparing import assert_rows_equal

HEADER = ",".join(RECORD_COLUMNS)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "staging"


def read_with_python(file_path: str, text: str) -> list[tuple]:
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    rows = []
    for record_number, fields in enumerate(records, 1):
        padded = fields + [""] * len(header)
        values = (padded[header.index(name)] for name in RECORD_COLUMNS)
        rows.append(
            (file_path, record_number, *(None if v in NA_VALUES else v for v in values))
        )
    return rows


def generate_malformed_csv(rng: random.Random) -> str:
    """Generate CSV text with quoted newlines, stray quotes, and short or truncated records."""
    header = [*RECORD_COLUMNS, "note", "class_name"]
    rng.shuffle(header)
    fields = [
        "7",
        "",
        "NA",
        '"NA"',
        " a ",
        "é倉",
        'screen 24"',
        "a\\",
        '"a,b"',
        '""',
        '""""',
    ]
    fields += [
        '"x\ny"',
        '"\r\n\n,"',
        '"a""\n""b"',
        '"\n"',
        '"\nplain,line\n"',
        '"ab"cd',
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([0, 1, 5, 30, 33])))
        for _ in range(40)
    ]
    trailing_record = rng.choice(["", "1,2", '1,"cut\noff'])
    return (
        "".join(
            line + rng.choice(["\n", "\r\n"]) for line in [",".join(header), *lines]
        )
        + trailing_record
    )


@pytest.mark.parametrize("block_bytes", [7, 100, 1500, 1 << 20])
def test_records_match_sequential_reader_for_any_block_size(spark, folder, block_bytes):
    rng, expected = random.Random(block_bytes), []
    for index in range(6):
        text = generate_malformed_csv(rng)
        write_file(folder / f"{index}.csv", text.encode())
        expected += read_with_python(f"staging/{index}.csv", text)
    headers_df = inspect_headers(list_staging(spark, str(folder)))
    assert_rows_equal(read_records(headers_df, block_bytes), expected)


def test_small_files_are_read_in_jvm_without_shuffle(spark, folder):
    write_csv(folder / "a.csv", [record(class_name="two\nlines")])
    plan = (
        read_staging(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "binaryFile" in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )


def test_reads_all_files_when_count_exceeds_scan_limit(spark, folder, monkeypatch):
    monkeypatch.setattr("framelake.sources.staging.MAX_SCANNED_FILES", 2)
    for name in "abcd":
        write_csv(folder / f"{name}.csv", [record(source_id=name)])
    assert_rows_equal(read_staging(spark, str(folder)).select("source_id"), zip("abcd"))


def test_small_files_are_read_in_jvm_when_count_exceeds_scan_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("framelake.sources.staging.MAX_SCANNED_FILES", 2)
    for name in "abcde":
        write_csv(folder / f"{name}.csv", [record(source_id=name)])
    records_df = read_staging(spark, str(folder))
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "binaryFile" in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )
    assert_rows_equal(records_df.select("source_id"), zip("abcde"))


def test_large_files_with_single_line_records_are_read_in_jvm(spark, folder):
    # Synthetic records with deliberately irregular formatting.
    body = "".join(f'{n},"a,""b""",24",é\r\n\n{n}\n\r\n' for n in range(40))
    line_delimited_files = {
        "ended": f"{HEADER}\n{body}",
        "marked": f"\N{BYTE ORDER MARK}\r\n\n{HEADER}\r\n{body}a\rb\r\r\n",
        "unended": f"{HEADER}\r\n{body}1,2",
    }
    fallback_files = {
        "quoted": f'{HEADER}\n{body}"x\ny"\n',
        "return": f"{HEADER}\n{body}1,2\r",
    }
    for name, text in {**line_delimited_files, **fallback_files}.items():
        write_file(folder / f"{name}.csv", text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    headers_df = inspect_headers(list_staging(session, str(folder)))
    assert_rows_equal(read_records(headers_df, 100), read_staging(spark, str(folder)))
    line_delimited_df = read_records(
        headers_df.filter(~col("file_path").rlike("|".join(fallback_files))), 100
    )
    assert (
        "Arrow" not in line_delimited_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reads_only_non_hidden_top_level_csv_files(spark, folder):
    expected_names = [
        "a.csv",
        "_b.csv",
        "12:30 [x].csv",
        *(f"{name}.csv" for name in SPECIAL_CHAR_NAMES),
    ]
    for name in [
        *expected_names,
        ".c.csv",
        "d.CSV",
        "e.csv.tmp",
        "old/f.csv",
        "g.csv/h.txt",
    ]:
        write_csv(folder / name, [record()])
    files_df = read_staging(spark, f"{folder}/").select("file_path")
    assert_rows_equal(files_df, [(f"staging/{name}",) for name in expected_names])


def test_missing_directory_returns_no_records(spark, folder):
    assert read_staging(spark, str(folder)).isEmpty()


def test_header_validation_reports_missing_and_extra_columns(spark, folder):
    quoted_header = ",".join(f'"{name}"' for name in RECORD_COLUMNS)
    cases = {
        "empty": ("", False, HEADER, 0),
        "blank": ("\n\r\n", False, HEADER, 0),
        "marked": (f"\N{BYTE ORDER MARK}\r\n\n{HEADER}\r\n", True, "", 0),
        "quoted": (f'{quoted_header},"a,b",,dom_r', True, "", 2),
        "misspelt": (
            HEADER.replace("x_min", " x_min").replace("dom_r", "Dom_R"),
            False,
            "x_min,dom_r",
            2,
        ),
    }
    for name, (text, *_) in cases.items():
        write_file(folder / f"{name}.csv", text.encode())
    headers_df = inspect_headers(list_staging(spark, str(folder)))
    assert_rows_equal(
        headers_df.select("file_path", "accepted", "missing_columns", "extra_count"),
        [(f"staging/{name}.csv", *expected) for name, (_, *expected) in cases.items()],
    )
    assert read_records(headers_df).isEmpty()


def test_long_fields_are_not_truncated(spark, folder):
    long_name = 'long, "quoted"\n' * 50_000
    write_csv(folder / "a.csv", [record(class_name=long_name), record()])
    rows = (
        read_staging(spark, str(folder))
        .orderBy("record_number")
        .select("class_name")
        .collect()
    )
    assert [len(row.class_name) for row in rows] == [len(long_name), len("person")]


def test_staging_round_trip_preserves_records(spark, folder):
    names = [*SPECIAL_CHAR_NAMES, "two\nlines", "two\r\nlines", "return\r"]
    rows = [
        record(source_id=name, detection_id=name, center_x=1e-7, dom_r=None)
        for name in names
    ]
    records_df = detections(spark, rows).drop("loaded_at")
    write_staging(records_df.withColumn("run_id", lit(7)), str(folder))
    assert_rows_equal(
        read_written_runs(spark, str(folder)), records_df.withColumn("run_id", lit("7"))
    )
    assert_rows_equal(
        clean_records(read_staging(spark, str(folder))).select(*RECORD_COLUMNS),
        records_df,
    )
    first_lines = {
        file.read_bytes().partition(b"\n")[0] for file in folder.glob("*.csv")
    }
    assert first_lines == {HEADER.encode()}


def test_write_staging_skips_empty_runs_and_never_overwrites(spark, folder):
    records_df = detections(spark, [record()]).withColumn("run_id", lit(7))
    write_staging(records_df.limit(0), str(folder))
    assert list(folder.rglob("*.csv")) == []
    write_staging(records_df, str(folder))
    write_staging(records_df, str(folder))
    assert read_staging(spark, str(folder)).count() == 2


def test_delivery_is_hidden_until_released_and_release_is_idempotent(spark, folder):
    records_df = detections(spark, [record()]).withColumn("run_id", lit(7))
    StagingDelivery(spark, str(folder), "monday").draft(records_df)
    assert read_staging(spark, str(folder)).isEmpty()
    for _ in range(2):
        resumed_delivery = StagingDelivery(spark, str(folder), "monday")
        assert resumed_delivery.is_drafted()
        resumed_delivery.release()
    assert read_staging(spark, str(folder)).count() == 1
