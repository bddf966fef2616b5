"""Batch readers for the input datasets, each with an explicit schema.

A path can be a file, directory or glob pattern. It is read as CSV if it or its files end in
``.csv``, optionally compressed; otherwise as Parquet or as a table published by another job. A CSV
record whose field count does not match the header fails the read, unless the caller provides a
``quarantine`` handler.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from curbscore.operators.ordering import add_row_numbers
from curbscore.scratch import materialize
from curbscore.sources import schemas
from curbscore.sources.csv_files import CsvFiles, QuarantineHandler, list_files
from curbscore.sources.filesystem import FileSystem
from curbscore.sources.table import Table
from curbscore.sources.text_files import TextFiles, read_text_files

_CSV_NAME_PATTERN = re.compile(r"\.csv(\.(gz|bz2|zst))?/?$", re.IGNORECASE)

# Fallback SQL expressions for columns that may be missing from a source CSV file.
_CSV_FALLBACK_EXPRS = {
    "congestion_surcharge": "NULL",
    "file_month": "regexp_substr(_metadata.file_name, '[0-9]{4}-[0-9]{2}')",
}
_ROW_POSITION_TYPE = "struct<file: string, block: bigint, serial: bigint>"
_ROW_POSITION_EXPR = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"


def read_trips(
    spark: SparkSession, path: str, quarantine: QuarantineHandler | None = None
) -> DataFrame:
    return _read(spark, path, schemas.TRIPS, quarantine)


def read_arrests(
    spark: SparkSession, path: str, quarantine: QuarantineHandler | None = None
) -> DataFrame:
    return _read(spark, path, schemas.ARRESTS, quarantine)


def read_arrest_updates(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.ARREST_UPDATES)


def read_accidents(
    spark: SparkSession, path: str, quarantine: QuarantineHandler | None = None
) -> DataFrame:
    return _read(spark, path, schemas.ACCIDENTS, quarantine)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.LOCATIONS)


def read_points(
    spark: SparkSession, path: str, quarantine: QuarantineHandler | None = None
) -> DataFrame:
    """Read zone or arrest points. For CSV without ``row_id``, generate it in file order."""
    if not _is_csv(spark, path):
        return _read(spark, path, schemas.POINTS)
    files = CsvFiles(spark, path)
    if files.all_have("row_id"):
        return files.read(schemas.POINTS, {}, quarantine)
    schema = f"{schemas.POINT_FIELDS}, _place {_ROW_POSITION_TYPE}"
    points = materialize(files.read(schema, {"_place": _ROW_POSITION_EXPR}, quarantine))
    return add_row_numbers(points, ["_place"], "row_id").drop("_place")


def read_raw_files(spark: SparkSession, path: str) -> TextFiles:
    """Read numbered raw lines from a ``.parquet`` archive, or a directory or glob of text files."""
    if _is_parquet(path):
        return TextFiles.of(_read(spark, path, schemas.LINES))
    if FileSystem(spark, path).last_match(path) is None:
        raise FileNotFoundError(f"no file matches {path}")
    return read_text_files(spark, path)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _is_csv(spark: SparkSession, path: str) -> bool:
    if _CSV_NAME_PATTERN.search(path):
        return True
    if _is_parquet(path) or Table(spark, path).exists:
        return False
    return any(map(_CSV_NAME_PATTERN.search, list_files(spark, path)))


def _read(
    spark: SparkSession,
    path: str,
    schema: str,
    quarantine: QuarantineHandler | None = None,
) -> DataFrame:
    if _is_csv(spark, path):
        return CsvFiles(spark, path).read(schema, _CSV_FALLBACK_EXPRS, quarantine)
    table = Table(spark, path)
    return table.read() if table.exists else spark.read.schema(schema).parquet(path)
