"""Read and write CSV files with standard double quoting, parsing each file by its own header."""

import csv
import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curbscore.sources.filesystem import FileSystem, literal_pattern
from curbscore.sources.partitioned import create_concurrent_writer
from curbscore.sources.table import create_empty_df

# Callback that receives malformed records, whose field count does not match their header.
QuarantineHandler = Callable[[DataFrame], None]

_CORRUPT_RECORD_COLUMN = "_misshapen_record"
# A multiline CSV file is read by a single task, so limit the size of output files.
_RECORDS_PER_FILE = 250_000
# Text writers use small buffers, so a task can keep twenty years of monthly partitions open.
_MAX_OPEN_FILES = 256


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden files for a file path, directory or glob pattern."""
    return sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )


class CsvFiles:
    """The CSV files at a path, grouped by header and by whether they need multiline parsing.

    A file with a line break inside quotes is not splittable. All files are first scanned for lines
    with unbalanced quotes, and only files that contain one are read in multiline mode.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        lines = spark.read.text(path, recursiveFileLookup=True)
        quote_count = F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit('"'))
        )
        multiline_df = (
            lines.filter(quote_count % 2 == 1).select("_metadata.file_name").distinct()
        )
        multiline_files = {unquote(name) for (name,) in multiline_df.collect()}
        fs = FileSystem(spark, path)
        self._layouts: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
        for file in sorted(map(unquote, lines.inputFiles())):
            if (header := fs.first_line(file)) is not None:
                self._layouts[
                    _normalize_header(header),
                    posixpath.basename(file) in multiline_files,
                ].append(file)

    def all_have(self, column: str) -> bool:
        return all(column in names for names, _ in self._layouts)

    def read(
        self,
        schema: str,
        fallback_exprs: Mapping[str, str],
        quarantine: QuarantineHandler | None = None,
    ) -> DataFrame:
        """Read the schema's columns by name. Empty values and failed casts become null.

        ``fallback_exprs`` provides SQL expressions for columns that a file may lack. Records whose
        field count does not match the header go to ``quarantine``, or fail the read if it is unset.
        """
        target_schema = StructType.fromDDL(schema)
        dfs = []
        for raw_df in self._scans("DROPMALFORMED" if quarantine else "FAILFAST"):
            column_exprs = {**fallback_exprs, **{name: name for name in raw_df.columns}}
            if missing := set(target_schema.names) - set(column_exprs):
                raise ValueError(
                    f"a file at {self._path} lacks the columns {sorted(missing)}"
                )
            typed_columns = [
                F.expr(column_exprs[c.name]).try_cast(c.dataType).alias(c.name)
                for c in target_schema
            ]
            dfs.append(raw_df.select(*typed_columns))
        if quarantine:
            quarantine(self._misshapen())
        return reduce(DataFrame.union, dfs, create_empty_df(self._spark, schema))

    def _misshapen(self) -> DataFrame:
        dfs = [
            raw_df.filter(F.col(_CORRUPT_RECORD_COLUMN).isNotNull()).select(
                "_metadata.file_name",
                raw_df[0],
                _CORRUPT_RECORD_COLUMN,
                F.lit("field_count"),
            )
            for raw_df in self._scans("PERMISSIVE", _CORRUPT_RECORD_COLUMN)
        ]
        schema = "file_name string, first_field string, record string, reason string"
        return reduce(DataFrame.union, dfs, create_empty_df(self._spark, schema))

    def _scans(self, mode: str, *extra_columns: str) -> Iterator[DataFrame]:
        for (names, multiline), files in self._layouts.items():
            # Disable column pruning so that the parser detects field count mismatches.
            yield self._spark.read.option("columnPruning", False).csv(
                [literal_pattern(file) for file in files],
                StructType(
                    [
                        StructField(name, StringType())
                        for name in (*names, *extra_columns)
                    ]
                ),
                header=True,
                escape='"',
                multiLine=multiline,
                mode=mode,
                columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            )


def write_csv_files(df: DataFrame, output_dir: str, by: str | None = None) -> None:
    """Write CSV to a new directory. Values round-trip, except that empty strings become null.

    If ``by`` is set, the output is partitioned by that column.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    writer = string_df.write
    if by:
        writer = create_concurrent_writer(
            string_df.withColumn("part", F.col(by)), "part", open_files=_MAX_OPEN_FILES
        )
    spark = df.sparkSession
    records_per_file = (
        int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) or _RECORDS_PER_FILE
    )
    writer.option("maxRecordsPerFile", records_per_file).csv(
        output_dir,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _normalize_header(header: str) -> tuple[str, ...]:
    """Return lowercase column names, replacing invalid or repeated ones with ``_field_<index>``."""
    names = next(csv.reader([header.removeprefix("\ufeff").lower()])) or [""]
    return tuple(
        name if name.isidentifier() and name not in names[:index] else f"_field_{index}"
        for index, name in enumerate(names)
    )
