import os
from contextlib import contextmanager
from itertools import count

import pytest

from curbscore.config import Config
from curbscore.sources.filesystem import FileSystem
from tests import awkward_city
from tests.support import NO_BROADCAST_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A fractional UTC offset plus DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = Config(spark=spark_conf).session("tests")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_city.write(
        tmp_path_factory.mktemp("awkward"), awkward_city.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward_city.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_is_small(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def stopping_at_commit(monkeypatch):
    """Return a context manager that injects and expects a failure before commit n (1-based)."""

    @contextmanager
    def fail_before_commit(commit_number: int):
        create_text = FileSystem.create_text
        commit_counter = count(1)

        def create_text_or_fail(self, path, text):
            if next(commit_counter) == commit_number:
                raise InterruptedError("stopped by the test")
            create_text(self, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
