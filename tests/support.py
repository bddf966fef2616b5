"""Helpers for comparing results and loading a data directory into DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from curbscore.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING

# Force the join strategies used for large inputs: disable broadcasts and salt skewed keys.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    ROWS_PER_TASK_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

INPUT_TABLES = (
    "taxi_trips",
    "trip_lines",
    "arrests",
    "arrest_updates",
    "arrest_lines",
    "accidents",
    "taxi_zones",
    "crime_points",
    "locations",
)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with every input table loaded under its own name."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {table} AS FROM read_parquet('{files}')")
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert multiset equality, with a 1e-9 float tolerance and NaN equal to NaN."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = connection.sql(sql)
    assert df.dtypes == list(
        zip(expected.columns, map(_to_spark_type, map(str, expected.types)))
    )
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _to_spark_type(name: str) -> str:
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name.lower())


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0, 0) if v is None or isinstance(v, float) else (1, _to_sortable(v))
        for v in row
    ]
    return non_float_key, [f"{v + 0.0:.6g}" for v in row if isinstance(v, float)]


def _to_sortable(value):
    return repr(value) if isinstance(value, dict) else value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
