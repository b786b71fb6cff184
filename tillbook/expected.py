"""Reference SQL for cross-checking query results against DuckDB."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def with_shared_ctes(statement: str) -> str:
    """Prepend the common table expressions in ``shared.sql`` to a statement."""
    shared_ctes = (files("tillbook") / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def expected_sql(query: Callable) -> str | None:
    """Return the reference SQL from ``sql/<query name>.sql`` next to the query's module, if any.

    The SQL references the raw tables by name.
    """
    return _read_query_sql(query, query.__name__)


def expected_facts_sql(query: Callable) -> str | None:
    """Return the reference SQL for a model query, excluding model-generated columns."""
    return _read_query_sql(query, f"{query.__name__}_facts")


def _read_query_sql(query: Callable, name: str) -> str | None:
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql"
    if not sql_path.is_file():
        return None
    return with_shared_ctes(sql_path.read_text(encoding="utf-8"))
