import pytest
from pyspark.errors import PySparkException

from framelake.llm.stages import run_stages
from framelake.scratch import materialize
from framelake.sources.storage import StoragePath
from tests.comparing import assert_rows_equal


def test_resume_reruns_only_the_failed_stage(spark, tmp_path):
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, data_dir):
            calls.append(condition)
            return docs.filter(condition)

        return stage

    even_stage = ("even", make_filter_stage("id % 2 = 0"))
    failing_expr = "assert_true(id < 8) IS NULL"
    with pytest.raises(PySparkException):
        run_stages(
            spark.range(10),
            [even_stage, ("large", make_filter_stage(failing_expr))],
            "",
            str(tmp_path),
        )
    resumed = run_stages(
        spark.range(10),
        [even_stage, ("large", make_filter_stage("id > 4"))],
        "",
        str(tmp_path),
    )

    assert_rows_equal(resumed, [(6,), (8,)])
    assert calls == ["id % 2 = 0", failing_expr, "id > 4"]
    assert (tmp_path / "large" / "FINISHED").read_text() == "attempt-2"


def test_stage_leaves_no_intermediate_tables(spark, tmp_path):
    checkpoint_dir = StoragePath(spark, spark.conf.get("spark.checkpoint.dir"))
    entries_before = checkpoint_dir.names()
    stages = [("copy", lambda spark, docs, data_dir: materialize(docs))]
    assert run_stages(spark.range(3), stages, "", str(tmp_path)).count() == 3
    assert checkpoint_dir.names() == entries_before
