"""Check each query that has a SQL definition against DuckDB's result for that SQL."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from framelake.cli import get_named_queries
from framelake.queries.definitions import list_defined_queries, render_query_sql
from framelake.schema import RECORD_COLUMNS
from tests.comparing import assert_matches_sql

TABLES = (
    "class_labels",
    "decoded_frames",
    "detections",
    "detector_boxes",
    "detector_runs",
    "load_checkpoint",
    "staged_rows",
    "staging_files",
)


def _copy_tables(data_dir: str, folder: Path, transform) -> str:
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(transform(name, table), folder / f"{name}.parquet")
    return str(folder)


def _corrupt_table(name: str, table: pa.Table) -> pa.Table:
    """Inject nulls, values from other rows, negated numbers and duplicates into test records."""
    if name not in ("detections", "staged_rows"):
        return table
    rng = random.Random(5)
    original_rows = table.to_pylist()
    rows = table.to_pylist()
    for row in rows:
        for column in RECORD_COLUMNS:
            random_value = rng.random()
            if random_value < 0.01:
                row[column] = None
            elif random_value < 0.03:
                row[column] = rng.choice(original_rows)[column]
            elif random_value < 0.04 and isinstance(row[column], int | float):
                row[column] = 0 - row[column]
    if name == "detections":
        rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture(scope="module", params=["as given", "scrambled", "empty"])
def tables(request, data_dir, tmp_path_factory) -> str:
    if request.param == "as given":
        return data_dir
    transform = (
        _corrupt_table
        if request.param == "scrambled"
        else lambda _, table: table.slice(0, 0)
    )
    return _copy_tables(data_dir, tmp_path_factory.mktemp("tables"), transform)


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected queries concurrently, since a small query leaves most cores idle."""

    def check_query(name: str):
        assert_matches_sql(
            get_named_queries()[name](spark, tables), render_query_sql(name), tables
        )

    selected_tests = " ".join(item.name for item in request.session.items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check_query, name)
            for name in list_defined_queries()
            if name in selected_tests
        }


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", sorted(set(get_named_queries()) - set(list_defined_queries()))
)
def test_query_without_sql_definition_returns_no_rows_for_empty_input(
    spark, data_dir, tmp_path, name
):
    empty_data_dir = _copy_tables(
        data_dir, tmp_path, lambda _, table: table.slice(0, 0)
    )
    assert get_named_queries()[name](spark, empty_data_dir).collect() == []
