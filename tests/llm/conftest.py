import pyarrow.parquet as pq
import pytest

from curbscore.operators.joins import Lookup
from tests.llm.corpora import make_arrow_table
from tests.support import NO_BROADCAST_CONF, settings


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory):
    """Provide a function that writes each table as three Parquet files and returns the base path."""

    def write_tables(**tables: list[tuple]) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, rows in tables.items():
            (table_dir := data_dir / f"{name}.parquet").mkdir()
            for part in range(3):
                pq.write_table(
                    make_arrow_table(name, rows[part::3]), table_dir / f"{part}.parquet"
                )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="session")
def table(spark, data_folder):
    def make_df(rows: list[tuple], name: str = "documents"):
        return spark.read.parquet(f"{data_folder(**{name: rows})}/{name}.parquet")

    return make_df


@pytest.fixture
def lookup_sizes(monkeypatch):
    """Record the output row count of each lookup join."""
    row_counts, original_attach = [], Lookup.attach

    def attach_and_count(*args):
        joined_df = original_attach(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(Lookup, "attach", attach_and_count)
    return row_counts


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test with both join strategies: broadcast (small tables) and salted (large tables)."""
    with settings(spark, NO_BROADCAST_CONF if request.param == "salted" else {}):
        yield
