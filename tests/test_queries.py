"""Compare each SQL-expressible query with its reference SQL, run by DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbscore.queries import catalog, load_sql_statements
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    connect_duckdb,
    settings,
)

QUERIES = catalog()
STATEMENTS = load_sql_statements()


def assert_matches_statement(spark, folder, name):
    assert_matches_sql(
        QUERIES[name](spark, folder), connect_duckdb(folder), STATEMENTS[name]
    )


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Run the class's ``check`` on its selected queries concurrently, as each uses little CPU."""
    names = [
        i.callspec.params["name"] for i in request.session.items if i.cls is request.cls
    ]
    folder = request.getfixturevalue(request.cls.data)
    with settings(spark, getattr(request.cls, "settings", {})), ThreadPoolExecutor(
        5
    ) as pool:
        yield {
            name: pool.submit(request.cls.check, spark, folder, name) for name in names
        }
        pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)


class TestOnAwkwardTables:
    data, check = "awkward_dir", assert_matches_statement

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestOnGeneratedTables(TestOnAwkwardTables):
    data = "tiny_dir"


class TestWithoutBroadcasts(TestOnAwkwardTables):
    settings = NO_BROADCAST_CONF
