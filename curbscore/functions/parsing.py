"""Strict string parsers. Each returns null unless the entire string matches the expected format.

A plain cast would trim spaces and accept values such as ``+1``, ``1e3`` or ``NaN``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbscore.functions.numbers import is_finite

Parser = Callable[[Column], Column]

# Accepted formats for numbers, timestamps, arrest dates and CSV fields. Year 0000 is invalid.
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as an integer within the range of ``sql_type``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_whole_part(text: Column, sql_type: str = "bigint") -> Column:
    """Parse a decimal string, truncating toward zero without converting to floating point."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast(sql_type)
    )


def parse_double(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_month_day_year(text: Column) -> Column:
    """Parse a valid date in ``MM/dd/yyyy`` format."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def parse_text(text: Column) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return F.when(text != "", text)


def get_column_parsers(schema: str) -> dict[str, Parser]:
    """Return the strict parser for each column of a DDL schema."""
    parsers_by_type = {
        "int": partial(parse_integer, sql_type="int"),
        "bigint": parse_integer,
        "double": parse_double,
        "timestamp_ntz": parse_timestamp,
        "string": parse_text,
    }
    return {
        c.name: parsers_by_type[c.dataType.simpleString()]
        for c in StructType.fromDDL(schema)
    }


def split_plain(line: Column) -> Column:
    """Split an unquoted CSV line on commas, preserving empty fields."""
    return F.split(line, ",", -1)


def split_quoted(line: Column) -> Column:
    """Split a CSV line with standard double quoting into raw fields; null if quoting is invalid."""
    terminated = F.concat(line, F.lit(","))
    is_well_formed = ~line.contains('"') | terminated.rlike(
        rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_quoted`` field and unescape doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
