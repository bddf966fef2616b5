"""How jobs account for their input: reports of counts, and quarantine tables of refused rows."""

import functools
import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore import scratch
from curbscore.jobs.tables import PARTITION_BY_FILE
from curbscore.operators.joins import null_safe_anti_join
from curbscore.sources.csv_files import QuarantineHandler
from curbscore.sources.table import Table, TableSpec
from curbscore.sources.text_files import TextFiles

Report = dict[str, int | str]

logger = logging.getLogger("curbscore")


def job(function: Callable[..., Report]) -> Callable[..., Report]:
    """Make a function a job: its report is logged and its intermediate results are cleared."""

    @functools.wraps(function)
    def run(*args, **kwargs) -> Report:
        with scratch.scope():
            report = function(*args, **kwargs)
        logger.info("%s: %s", function.__name__, report)
        return report

    return run


def total(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def count_by(rows: DataFrame, column: str, *expected: str) -> Report:
    """The number of rows with each value of a column that has only the ``expected`` few."""
    return dict.fromkeys(expected, 0) | dict(rows.groupBy(column).count().collect())


def quarantine(rows: DataFrame, output: str, name: str, source: str) -> int:
    """Set aside rows that have a ``reason``, in place of earlier ones from the same ``source``."""
    rows = rows.withColumn("source", F.lit(source))
    load = hashlib.md5(source.encode(), usedforsecurity=False).hexdigest()
    table = _open_quarantine_table(rows, output, name, {"load": "md5(source)"})
    return table.replace(rows, lambda partition: partition["load"] == load).count()


def quarantine_lines(
    refused: DataFrame, output: str, name: str, files: TextFiles
) -> int:
    """Set aside refused lines, in place of earlier ones from any of the ``files``."""
    table = _open_quarantine_table(refused, output, name, PARTITION_BY_FILE)
    return table.replace(refused, table.touched_by(files.sizes)).count()


def make_malformed_record_handler(
    report: Report, output: str, kind: str, source: str
) -> QuarantineHandler:
    """For a reader: quarantine the CSV records that do not fit, and count them in ``report``."""

    def set_aside(records: DataFrame) -> None:
        name = f"{kind}_records"
        report[f"{name}_misshapen"] = quarantine(records, output, name, source)

    return set_aside


def append_or_quarantine(
    table: Table, rows: DataFrame, output: str, source: str, weight: str
) -> tuple[int, int, int]:
    """Append the rows with new keys, and quarantine those whose key is stored with other values.

    Returns how many rows were added and refused, and the refused rows' total of ``weight``.
    """
    if not table.exists:
        return table.append(rows).count(), 0, 0
    offered = scratch.materialize(rows.select(table.read().columns))
    added = table.append_new(offered).count()
    stored = table.read(table.touched_by(offered))
    refused = scratch.materialize(null_safe_anti_join(offered, stored, offered.columns))
    reasoned = refused.withColumn("reason", F.lit("key_stored_with_other_values"))
    return (
        added,
        quarantine(reasoned, output, table.spec.name, source),
        total(refused, weight),
    )


def read_quarantine(spark: SparkSession, output: str, name: str) -> DataFrame:
    return Table(spark, f"{output}/quarantine/{name}").read()


def _open_quarantine_table(
    rows: DataFrame, output: str, name: str, by: Mapping[str, str]
) -> Table:
    schema = ", ".join(f"{column} {sql_type}" for column, sql_type in rows.dtypes)
    spec = TableSpec(f"quarantine/{name}", schema, partitioning=by, arrive_grouped=True)
    return spec.open(rows.sparkSession, output)
