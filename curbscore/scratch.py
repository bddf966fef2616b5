"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curbscore.sources.filesystem import TemporaryFolder
from curbscore.sources.partitioned import create_concurrent_writer

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory.

    If neither is set, local sessions use the system temp directory and other sessions raise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch directories created within this context.

    DataFrames backed by those directories must not be used after the context exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage and return its path.

    It lasts until the current ``scope`` exits or, outside a scope, until the application ends.
    """
    temp_dir = TemporaryFolder(spark, shared_folder(spark), "curbscore")
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(temp_dir.remove)
    return temp_dir.path


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage by writing it to shared storage.

    Parquet is preferred to ``DataFrame.checkpoint`` because later reads get column and partition
    pruning, and the optimizer sees the actual size rather than an estimate that grows with every
    join in an iterative job.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    create_concurrent_writer(df, *partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
