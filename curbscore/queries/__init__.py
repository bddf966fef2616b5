"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

A query that wraps a job runs it in a scratch directory and returns its output. Where a result can
be expressed in plain SQL, tests compare it with the DuckDB reference query in ``sql/<query>.sql``.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from curbscore.queries import demand, loads, safety, siting, streams

Query = Callable[[SparkSession, str], DataFrame]

_SQL = files(__name__).joinpath("sql")
_SHARED_CTES_FILE = "shared_terms.sql"


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (loads, demand, safety, siting, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load self-contained DuckDB statements, keyed by query name.

    The statements read from views named after the input tables.
    """
    return {
        file.name.removesuffix(".sql"): prepend_shared_ctes(file.read_text("utf-8"))
        for file in sorted(_SQL.iterdir(), key=lambda file: file.name)
        if file.name != _SHARED_CTES_FILE
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared common table expressions (CTEs) to a SQL statement."""
    return f"{_SQL.joinpath(_SHARED_CTES_FILE).read_text('utf-8')}SELECT * FROM (\n{statement})"
