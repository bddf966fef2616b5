"""Read file streams and apply each micro-batch to tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from curbscore import scratch
from curbscore.jobs.accounting import Report
from curbscore.sources.filesystem import FileSystem
from curbscore.sources.table import CommitMarkers, Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without ``every_seconds``, the query processes available data and stops."""

    files_per_batch: int | None = None
    every_seconds: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. On restart, Spark replays an interrupted batch with the same ID and rows."""

    rows: DataFrame
    number: int

    @property
    def mark(self) -> CommitMarkers:
        """The commit marker to write along with this batch's changes to a table."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.marks.get("batch", -1)
        if self.number not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{table.path} is at batch {last_batch_id} but its stream is at batch {self.number}; "
                "the table and the stream's checkpoint do not belong together"
            )
        return self.number > last_batch_id


def read_stream(
    spark: SparkSession, path: str, schema: str, trigger: Pace
) -> DataFrame:
    """Read a Parquet file, directory or glob pattern as a stream."""
    if FileSystem(spark, path).is_file(path):
        # The file source rejects a single file path, so use a glob that matches only that file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    options = (
        {"maxFilesPerTrigger": trigger.files_per_batch}
        if trigger.files_per_batch
        else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def run_stream(
    writer: DataStreamWriter, output: str, name: str, trigger: Pace
) -> Report:
    """Run a streaming query until it terminates, storing its checkpoint under ``output``."""
    if trigger.every_seconds:
        writer = writer.trigger(processingTime=f"{trigger.every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", f"{output}/_checkpoints/{name}").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return {
        "recent_batches": sum(
            progress.numInputRows > 0 for progress in query.recentProgress
        )
    }


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    output: str,
    name: str,
    trigger: Pace,
) -> Report:
    """Run ``process_batch`` on each micro-batch of a stream.

    Select the required columns first; projections inside a batch are not pushed down to the scan.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            process_batch(MicroBatch(batch_df, batch_id))

    return run_stream(
        stream.writeStream.foreachBatch(process_with_cleanup), output, name, trigger
    )
