"""Partitioned writes that use concurrent output writers to avoid a per-task sort."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Keep this low because each open Parquet file buffers a row group.
_MAX_OPEN_FILES = 16


def create_concurrent_write_session(
    spark: SparkSession, open_files: int = _MAX_OPEN_FILES
) -> SparkSession:
    """Clone the session and enable concurrent writers, which keep one file open per partition.

    A task falls back to sorting its remaining rows once it reaches ``open_files``, or the session's
    own limit if set. Changing this on ``spark`` would break writes already planned by other threads.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        _MAX_OPEN_FILES_SETTING,
        spark.conf.get(_MAX_OPEN_FILES_SETTING, str(open_files)),
    )
    return session


def create_concurrent_writer(
    df: DataFrame, *partition_cols: str, open_files: int = _MAX_OPEN_FILES
) -> DataFrameWriter:
    """Return a partitioned writer for ``df``, using ``create_concurrent_write_session``."""
    if not partition_cols:
        return df.write
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return (
            create_concurrent_write_session(df.sparkSession, open_files)
            .table(view_name)
            .write.partitionBy(*partition_cols)
        )
    finally:
        df.sparkSession.catalog.dropTempView(view_name)
