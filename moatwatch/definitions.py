"""Reference SQL definitions for the exact queries.

Definitions are written for DuckDB over the raw tables and are not tuned for scale. They live in the
``sql`` folder next to each query, and serve as both documentation and test oracles.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql_definition(query: Callable) -> bool:
    """Return whether the query has a SQL definition. Estimates and models have none."""
    return "." in query.__module__ and _get_definition_path(query).is_file()


def load_sql_definition(query: Callable) -> str:
    """Load the query's SQL as a complete statement that runs against the raw tables.

    A statement that uses ``delivered_files`` gets its raw tables from the delivered CSV files.
    """
    statement = _get_definition_path(query).read_text("utf-8")
    full_sql = prepend_typed_views(statement)
    return (
        _prepend_views("delivered_records", full_sql)
        if "delivered_files" in statement
        else full_sql
    )


def prepend_typed_views(statement: str) -> str:
    """Prepend the typed views over the raw tables, which all definitions share."""
    return _prepend_views("typed_records", statement)


def _prepend_views(views_name: str, statement: str) -> str:
    views_path = files("moatwatch.sources") / "sql" / f"{views_name}.sql"
    return f"{views_path.read_text('utf-8')}SELECT * FROM (\n{statement})"


def _get_definition_path(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{query.__name__}.sql"
