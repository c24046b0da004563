import re

import pytest

from framelake.cli import main
from framelake.schema import CORNERS, RECORD_COLUMNS
from framelake.sources.staging import read_written_runs
from tests.builders import image, make_image, record, write_csv, write_file
from tests.comparing import assert_rows_equal


@pytest.fixture
def model_options(spark, tmp_path):
    write_file(
        tmp_path / "raw/images/a.png", image(make_image(((1, 1, 4, 9), (250, 0, 0))))
    )
    write_file(tmp_path / "labels.csv", b'class_id,class_name\n0,"post, tall"\n')
    detector_option = "--detector=framelake.vision.detectors:BrightRegionDetector"
    return [detector_option, f"--labels={tmp_path}/labels.csv", "--decoder=lossless"]


def read_class_counts(spark, root):
    assert main(["report", str(root), f"--out={root}/reports"]) == 0
    return spark.read.parquet(f"{root}/reports/objects_per_class")


def test_stages_run_individually(spark, tmp_path, model_options, capsys):
    for _ in range(2):
        assert main(["detect", str(tmp_path), *model_options]) == 0
    assert "staged 1 detections" in capsys.readouterr().out
    assert main(["register", str(tmp_path), "--database=stages"]) == 0
    assert spark.table("stages.detections").isEmpty()
    assert main(["load", str(tmp_path), "--new-ids-only", "--database=stages"]) == 0
    assert spark.table("stages.detections").count() == 1
    assert_rows_equal(read_class_counts(spark, tmp_path), [("post, tall", 1)])


def test_run_command_executes_all_stages(tmp_path, model_options, capsys):
    assert main(["run", str(tmp_path), "--database=all_stages", *model_options]) == 0
    assert "|post, tall|red" in capsys.readouterr().out


def test_new_ids_only_rerun_leaves_reports_unchanged_and_fails_on_rejected_file(
    spark, tmp_path, model_options, capsys
):
    args = ["run", str(tmp_path), "--new-ids-only", "--database=reruns", *model_options]
    assert main(args) == 0
    first_output = capsys.readouterr().out
    write_csv(tmp_path / "staging/bad.csv", [record()], RECORD_COLUMNS[1:])
    assert main(args) == 1
    assert capsys.readouterr().out == first_output


def test_jpegs_are_scored_without_opencv(spark, tmp_path, model_options):
    write_file(tmp_path / "a.png", image(make_image(((16, 0, 32, 32), (250, 20, 20)))))
    jvm = spark.sparkContext._jvm
    image_dir = tmp_path / "raw/images"
    image_io = jvm.javax.imageio.ImageIO
    java_file = jvm.java.io.File
    image_io.write(
        image_io.read(java_file(f"{tmp_path}/a.png")),
        "jpg",
        java_file(f"{image_dir}/b.jpg"),
    )
    jpeg = (image_dir / "b.jpg").read_bytes()
    names = ["b.jpg", "_DSC1.JPG", "12:30 [é].jpeg"]
    corrupt_files = {"cut.jpg": jpeg[:40], "empty.jpg": b""}
    for name, content in (dict.fromkeys(names, jpeg) | corrupt_files).items():
        write_file(image_dir / name, content)

    options = [*model_options, "--decoder=spark", f"--out={tmp_path}/out"]
    assert main(["detect", str(tmp_path), *options]) == 0
    # JPEG compression bleeds colour one pixel past a sharp edge, widening a box or adding a thin one.
    staged_df = read_written_runs(spark, f"{tmp_path}/staging").filter(
        "least(width, height) > 1"
    )
    approx_corners = [pytest.approx(corner, abs=1) for corner in (16, 0, 32, 32)]
    expected = [
        ("a.png", "red", 1, 1, 4, 9),
        *((name, "red", *approx_corners) for name in names),
    ]
    assert_rows_equal(
        staged_df.select("source_id", "dominant_color_name", *CORNERS), expected
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/unreadable_files")
    assert_rows_equal(
        unreadable_df.select("source_id", "frames_read"),
        [("cut.jpg", 0), ("empty.jpg", 0)],
    )


def test_loaded_warehouse_supports_history_queries_and_sql_scripts(
    spark, tmp_path, capsys
):
    root = str(tmp_path)
    for number, class_name in enumerate(["a;b", "car"], 1):
        write_csv(
            tmp_path / f"staging/{number}.csv",
            [record(class_name=class_name, timestamp_sec=25)],
        )
        assert main(["load", root, f"--out={root}/load{number}"]) == 0
        expected_batch = (
            f"staging/{number}.csv",
            "video",
            "gate.mp4",
            2,
            20,
            30,
            1,
            number,
        )
        assert_rows_equal(
            spark.read.parquet(f"{root}/load{number}/batches"), [expected_batch]
        )
    assert main(["history", root]) == main(["archive", root, "--keep-days=1"]) == 0
    assert main(["query", "objects_per_class", root]) == 0
    output_tokens = set(re.split("[| ]", capsys.readouterr().out))
    assert {"staging/1.csv", "staging/2.csv", "a;b"} <= output_tokens

    script = """
        CREATE TEMP VIEW odd AS SELECT * FROM detections WHERE class_name = 'a;b'; -- it's; here
        SELECT class_name, ';' AS `a;` FROM odd /* ; */;;
        SELECT nothing FROM odd; SELECT 1
    """
    write_file(tmp_path / "script.sql", script.encode())
    with pytest.raises(SystemExit, match="statement 3 failed: SELECT nothing"):
        main(
            [
                "sql",
                root,
                f"{root}/script.sql",
                "--database=scripts",
                f"--out={root}/results",
            ]
        )
    assert_rows_equal(spark.read.parquet(f"{root}/results/*"), [("a;b", ";")])
    assert spark.catalog.currentDatabase() == "default"


def test_watch_staging_loads_watch_media_output(spark, tmp_path, model_options):
    assert main(["watch-media", str(tmp_path), *model_options]) == 0
    assert main(["register", str(tmp_path), "--database=watched"]) == 0
    assert main(["watch-staging", str(tmp_path), "--database=watched"]) == 0
    assert spark.table("watched.detections").count() == 1
    assert_rows_equal(read_class_counts(spark, tmp_path), [("post, tall", 1)])


def test_strict_load_reports_invalid_file_and_exits_nonzero(spark, tmp_path, capsys):
    write_csv(tmp_path / "staging/bad.csv", [record()], RECORD_COLUMNS[1:])
    assert main(["load", str(tmp_path), "--strict"]) == 1
    assert "missing columns: source_type" in capsys.readouterr().out


def test_csv_installation_can_be_migrated_and_cleaned_up(spark, tmp_path, capsys):
    write_csv(tmp_path / "inbox/old.csv", [record()])
    write_csv(tmp_path / "inbox/new.csv", [record(class_name="car")])
    write_csv(tmp_path / "published/batch.csv", [record()])
    write_file(tmp_path / "loaded.txt", b"/some/other/mount/inbox/old.csv\n")
    root = str(tmp_path)
    assert main(["adopt-csv", root, f"{root}/published", "--database=adopted"]) == 0
    assert main(["adopt-checkpoint", root, f"{root}/loaded.txt"]) == 0
    assert main(["load", root, f"--staging={root}/inbox"]) == 0
    capsys.readouterr()
    assert main(["tidy", root, "--database=adopted"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert_rows_equal(
        spark.table("adopted.detections").select("class_name"), [("person",), ("car",)]
    )


def test_named_queries_run_on_data_directory(spark, data_dir, capsys):
    assert main(["query", "objects_per_class", data_dir, "--rows=1"]) == 0
    assert "|person" in capsys.readouterr().out
