"""Read and write raw text files as rows of (file_name, line_no, line).

Files are read in blocks and line numbers are assigned afterwards, so no task needs a whole file.
A file can also be written in parallel, as a directory of ordered chunks that reads back as one file.
"""

import posixpath
import sys
from collections import defaultdict
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize
from curbscore.sources.filesystem import FileSystem, TemporaryFolder, literal_pattern
from curbscore.sources.table import create_empty_df

_BLOCK_LINES_SCHEMA = "path string, block bigint, serial bigint, line string"


@dataclass(frozen=True)
class TextFiles:
    """The numbered ``lines`` of a set of files, with per-file metadata to avoid rescanning them.

    ``headers`` contains each file's first ``line``, and ``sizes`` its line count (``lines``).
    """

    lines: DataFrame
    headers: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "TextFiles":
        """Create an instance from archived lines that already have line numbers."""
        headers = lines.filter("line_no = 1").select("file_name", "line")
        return cls(
            lines, headers, lines.groupBy("file_name").agg(F.count("*").alias("lines"))
        )


def scan_text(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read lines from the files or directories matching any pattern, without opening others.

    Within one scan, sorting by ``path``, ``block`` and ``serial`` restores each file's line order.
    """
    paths = sorted({path for p in patterns for path in FileSystem(spark, p).glob(p)})
    if not paths:
        return create_empty_df(spark, _BLOCK_LINES_SCHEMA)
    return spark.read.text(
        list(map(literal_pattern, paths)), recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def file_name() -> Column:
    """Return an expression for the source file name of a ``scan_text`` row."""
    basename = F.substring_index(_logical_file_path(), "/", -1)
    # Escape plus signs, which url_decode would convert to spaces.
    return F.url_decode(F.replace(basename, F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, *patterns: str) -> TextFiles:
    """Run ``scan_text`` and add line numbers, using one counting pass without copying the data."""
    scan = _pin_input_splits(scan_text(spark, *patterns))
    blocks = materialize(_compute_block_offsets(scan))
    offsets = blocks.select("path", "block", "file_name", "offset")
    lines_with_offsets = lookup_join(scan, offsets, ["path", "block"])
    return TextFiles(
        lines_with_offsets.selectExpr(
            "file_name", "serial + offset AS line_no", "line"
        ),
        blocks.filter("first + offset = 1").selectExpr(
            "file_name", "first_line AS line"
        ),
        blocks.groupBy("file_name").agg(F.sum("lines").alias("lines")),
    )


def _pin_input_splits(scan: DataFrame) -> DataFrame:
    """Pin the scan's current plan so that later actions and retries use the same input splits.

    Spark would otherwise recompute the splits for each action, based on the current executor count.
    Rows stay in the JVM, and lines are passed as binary because they may not be valid UTF-8.
    """
    spark = scan.sparkSession
    binary_jdf = scan.withColumn("line", F.col("line").cast("binary"))._jdf
    pinned_jdf = spark._jsparkSession.createDataFrame(
        binary_jdf.rdd(), binary_jdf.schema()
    )
    return DataFrame(pinned_jdf, spark).withColumn("line", F.col("line").cast("string"))


def _compute_block_offsets(scan: DataFrame) -> DataFrame:
    """Return one row per block, with the ``offset`` that converts ``serial`` to a line number."""
    logical_path = _logical_file_path()
    blocks = (
        scan.groupBy("path", "block")
        .agg(
            F.min("serial").alias("first"),
            F.min_by("line", "serial").alias("first_line"),
            F.count("*").alias("lines"),
        )
        .withColumn("file_name", file_name())
    )
    file_window = Window.partitionBy("file_name").orderBy("path", "block")
    offset = F.sum("lines").over(file_window) - F.col("lines") - F.col("first") + 1
    duplicate_name_error = F.raise_error(
        F.concat(F.lit("two input files are named "), "file_name")
    )
    checked_offset = F.when(
        logical_path == F.first(logical_path).over(file_window), offset
    ).otherwise(duplicate_name_error)
    return blocks.withColumn("offset", checked_offset)


def _logical_file_path() -> Column:
    return F.regexp_replace("path", r"/piece-[0-9]+\z", "")


def write_text_files(
    lines: DataFrame, output_dir: str, lines_per_chunk: int | None = None
) -> int:
    """Write ``lines`` as text files in a new ``output_dir`` and return the number of files.

    If ``lines_per_chunk`` is set, every file is written as a directory of chunks, regardless of size.
    """
    staging = TemporaryFolder(lines.sparkSession, output_dir, "_staging")
    (
        lines.withColumn(
            "piece", F.expr(f"(line_no - 1) DIV {lines_per_chunk or sys.maxsize}")
        )
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "piece")
        .text(f"{staging.path}/rows")
    )
    chunks_by_file = defaultdict(dict)
    for path in staging.glob(f"{staging.path}/rows/file_name=*/piece=*/part-*"):
        name, chunk_id = (
            unquote(segment.split("=", 1)[1]) for segment in path.split("/")[-3:-1]
        )
        if "/" in name or name in (".", ".."):
            raise ValueError(f"{name!r} is not the name of a file")
        chunks_by_file[name][int(chunk_id)] = path
    for name, chunks in chunks_by_file.items():
        for chunk_id, path in chunks.items():
            suffix = f"/piece-{chunk_id:019d}" if lines_per_chunk else ""
            staging.move(path, f"{output_dir}/{name}{suffix}")
    staging.remove()
    return len(chunks_by_file)


def write_csv(
    df: DataFrame,
    columns: list[str | Column],
    path: str,
    order_by: list[str],
    num_files: int = 1,
) -> None:
    """Write sorted CSV with a header to a new ``path``, as a single file or a directory of files."""
    staging = TemporaryFolder(df.sparkSession, posixpath.dirname(path), "_staging")
    staging_path = f"{staging.path}/rows"
    sorted_df = df.repartitionByRange(num_files, *order_by).sortWithinPartitions(
        *order_by
    )
    writer = sorted_df.select(*columns).write.option("maxRecordsPerFile", 0)
    writer.csv(staging_path, header=True, escape='"')
    staging.move(
        (
            staging.last_match(f"{staging_path}/part-*")
            if num_files == 1
            else staging_path
        ),
        path,
    )
    staging.remove()
