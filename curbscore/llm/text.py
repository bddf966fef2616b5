"""Column expressions for text processing. Each runs in time linear in the text length."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop.

    A named column does not guarantee this: the optimizer may inline its expression into the loop.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text; 64 bits would collide at a few billion texts."""
    return F.unhex(F.md5(text))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array for a null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds; a null or empty text yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the zero-based ``positions``; a no-op if ``positions`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        let(split_lines(text), join_remaining)
    )


def sliding_reduce(
    values: Column, length: int, merge: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``length`` values by merging its halves, which may overlap."""
    if length == 1:
        return values
    offset = length // 2

    def merge_halves(halves: Column) -> Column:
        n_windows = F.greatest(F.size(halves) - offset, F.lit(0))
        first = F.slice(halves, 1, n_windows)
        second = F.slice(halves, offset + 1, n_windows)
        return F.zip_with(first, second, lambda left, right: merge(left, right))

    return let(sliding_reduce(values, length - offset, merge), merge_halves)


def window_hashes(words: Column, length: int) -> Column:
    """Return a 64-bit hash for each sliding window of ``length`` words, in order."""
    return sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), length, F.xxhash64
    )


def array_length(values: Column) -> Column:
    """Return the array's length as a long, or 0 for null."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("long")
