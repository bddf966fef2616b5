"""Parsers for raw trip and arrest CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.functions import parsing
from curbscore.sources import schemas
from curbscore.sources.csv_lines import is_header, parse_lines
from curbscore.sources.text_files import TextFiles

# Zero-based positions of six fields, stable across all trip file schemas so far.
_FIELD_POSITIONS = {
    "vendorid": 0,
    "passenger_count": 3,
    "trip_distance": 4,
    "pulocationid": 7,
    "dolocationid": 8,
    "total_amount": 16,
}
_DECIMAL_FIELDS = {"trip_distance", "total_amount"}


def parse_trips(files: TextFiles) -> DataFrame:
    """Parse all trip schema columns, rejecting lines where a non-empty field fails to parse."""
    return parse_lines(files, parsing.get_column_parsers(schemas.TRIP_FIELDS))


def parse_scorable_trips(files: TextFiles) -> DataFrame:
    """Parse and require the six fields used for scoring; other fields are not validated."""
    parsers = {
        "vendorid": parsing.parse_integer,
        "tpep_pickup_datetime": parsing.parse_timestamp,
        "passenger_count": parsing.parse_integer,
        "trip_distance": _parse_quantity,
        "pulocationid": parsing.parse_integer,
        "total_amount": _parse_quantity,
    }
    return parse_lines(files, parsers, required=True)


def parse_arrests(
    files: TextFiles, extra_rejection_rule: Column | None = None
) -> DataFrame:
    """Parse all arrest schema columns from CSV lines with standard double quoting."""
    parsers = parsing.get_column_parsers(schemas.ARRESTS)
    return parse_lines(files, parsers, quoted=True, also_refuse=extra_rejection_rule)


def parse_trips_by_position(files: TextFiles) -> DataFrame:
    """Parse six columns as integers by position, for files with unreliable headers.

    Skips the header. As in the other parsers, only rejected lines have ``reason`` and ``line`` set.
    """
    columns, field_errors = {}, []
    for name, position in _FIELD_POSITIONS.items():
        parse = (
            parsing.parse_whole_part
            if name in _DECIMAL_FIELDS
            else parsing.parse_integer
        )
        columns[name] = parse(F.get("fields", position), "int")
        field_errors.append(F.when(F.col(name).isNull(), f"bad_{name}"))
    return (
        files.lines.filter(~is_header())
        .withColumn("fields", parsing.split_plain(F.col("line")))
        .withColumns(columns)
        .withColumn("reason", F.coalesce(*field_errors))
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .select("file_name", "line_no", *columns, "line", "reason")
    )


def _parse_quantity(text: Column) -> Column:
    """Parse a decimal string as a double; null unless its integer part fits in 64 bits."""
    return F.when(parsing.parse_whole_part(text).isNotNull(), text.try_cast("double"))
