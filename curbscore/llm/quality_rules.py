"""Rule-based quality: measures of each text, and removal of the lines its host repeats.

It is all built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.llm.annotations import join_annotations, document_key, expand_struct
from curbscore.llm.text import (
    array_length,
    digest,
    let,
    split_lines,
    strip,
    window_hashes,
    remove_lines,
    split_words,
)
from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """When a text fails by itself, when a line is boilerplate, and when too little is left.

    A text fails with under ``min_words`` words, or with over ``max_repeat_percent`` of them inside
    windows of ``repeat_window`` words that it has twice. A line is boilerplate when it is in more
    than ``max_line_documents`` documents of a host, however many documents that host has.
    A document is depleted if under ``min_words`` or ``min_left_percent`` of its words remain.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    min_left_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: str, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Strip each host's boilerplate from its documents, and say which are worth keeping.

    Lines are compared within the column ``host``, ignoring case, spacing and the value of numbers.
    Every row comes back with the stripped ``text`` and with

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the
      text as it came, and ``base_failed`` if these break the limits;
    - ``n_boilerplate_lines`` and ``n_words_left``;
    - ``kept``: neither failed nor depleted.

    Columns of those names are replaced and others pass through. A null or empty text has no words
    and fails, and texts of any length are read whole. A row with a null host loses no lines. Rows
    that share a ``doc_id`` count as one document, and a row without one is judged but not counted.
    A value exactly on a limit passes. No rows in, none out.
    """
    n_words = F.col("n_words")
    left = F.col("n_words_left")
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    depleted = (left < limits.min_words) | (
        100 * left < limits.min_left_percent * n_words
    )
    measured = expand_struct(
        docs, _compute_text_metrics(F.col("text"), limits.repeat_window)
    )
    return join_annotations(
        measured.withColumn("base_failed", (n_words < limits.min_words) | repetitive),
        F.struct(document_key().alias("document"), F.col(host).alias("host")),
        _find_boilerplate(
            docs.select("doc_id", "text", F.col(host).alias("host")), limits
        ),
        lambda found: {
            "text": remove_lines(F.col("text"), found["positions"]),
            "n_boilerplate_lines": array_length(found["positions"]),
            "n_words_left": n_words - F.zeroifnull(found["n_words"]),
        },
    ).withColumn("kept", ~F.col("base_failed") & ~depleted)


def _compute_text_metrics(text: Column, repeat_window: int) -> Column:
    worded_lines = F.filter(split_lines(text), lambda line: strip(line) != "")
    n_dup_lines = let(
        worded_lines,
        lambda lines: F.size(lines) - array_length(F.array_distinct(lines)),
    )
    return let(
        split_words(text),
        lambda words: F.struct(
            array_length(words).alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            array_length(split_words(text, _SYMBOL_PATTERN)).alias("n_symbols"),
            n_dup_lines.alias("n_dup_lines"),
            _count_repeated_words(words, repeat_window).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    """How many words lie in a window that the text has more than once."""
    zero = F.lit(0).cast("long")

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, i: F.least(F.get(starts, i + 1) - at, F.lit(window))
        )
        return F.aggregate(steps, zero, lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("start"))
        )
        by_sorting = let(let(F.sort_array(entries), repeated_starts), covered)
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, zero).otherwise(by_sorting)

    return let(window_hashes(words, window), count)


def _find_boilerplate(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Per document and host, the ``positions`` of boilerplate lines and their ``n_words``."""
    docs = docs.filter(F.col("host").isNotNull())
    lines = materialize(_hash_lines(docs))
    over_limit = (
        lines.groupBy("host", "line_hash")
        .agg(F.count_distinct("document.doc_id").alias("documents"))
        .filter(F.col("documents") > limits.max_line_documents)
        .select("host", "line_hash")
    )
    found = F.col("found")
    return (
        lookup_join(lines, over_limit, ["host", "line_hash"])
        .groupBy(F.struct("document", "host").alias("key"))
        .agg(F.collect_set(F.struct("position", "n_words")).alias("found"))
        .select(
            "key",
            found["position"].alias("positions"),
            F.aggregate(found["n_words"], F.lit(0), lambda total, n: total + n).alias(
                "n_words"
            ),
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    def summary(words: Column) -> Column:
        normal = F.regexp_replace(F.lower(F.concat_ws(" ", words)), "[0-9]+", "0")
        return F.struct(
            digest(normal).alias("line_hash"), F.size(words).alias("n_words")
        )

    lines = F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    worded = (
        docs.select(document_key().alias("document"), "host", "text")
        .select("document", "host", lines)
        .filter(strip(F.col("line")) != "")
    )
    return expand_struct(worded, let(split_words(F.col("line")), summary)).drop("line")
