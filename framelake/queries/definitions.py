"""Reference implementations in DuckDB SQL, used by the tests to verify each query's result."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_defined_queries(folder: Path = SQL_FOLDER) -> list[str]:
    """List the queries that have a SQL definition, skipping shared fragments (``_`` prefix)."""
    return sorted(path.stem for path in folder.glob("[!_]*.sql"))


def render_query_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Return a query's SQL, with each ``{{other}}`` expanded to that definition as a subquery."""
    path = folder / f"{name}.sql"
    template = (path if path.exists() else SQL_FOLDER / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_query_sql(match[1], folder)})",
        template,
    )
