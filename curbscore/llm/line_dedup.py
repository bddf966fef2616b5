"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.llm.annotations import join_annotations, document_key
from curbscore.llm.text import (
    ascii_lower,
    array_length,
    digest,
    split_lines,
    strip,
    remove_lines,
)
from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize


def remove_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Drop each common line from all documents except the one with the largest ``doc_id``.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line is
    common if it has at least ``min_length`` code points and occurs under at least ``min_documents``
    distinct ids. Only line hashes and positions are shuffled; each text is edited once, at the end.

    Returns every row with its updated ``text``, ``n_lines`` (before removal) and ``n_dropped``.
    Existing columns with those names are replaced and others pass through. A null or empty text
    counts as one empty line and is left unchanged, and long texts are not truncated. Rows that
    share a ``doc_id`` count as one document. A row with a null ``doc_id`` is not counted, but its
    common lines are still removed. Empty input returns no rows.
    """
    line = strip(F.col("line"))
    lines = materialize(
        docs.select(document_key().alias("key"), "text")
        .select(
            "key", F.posexplode(split_lines(F.col("text"))).alias("position", "line")
        )
        .filter(F.length(line) >= min_length)
        .select("key", "position", digest(ascii_lower(line)).alias("line_hash"))
    )
    common_lines = (
        lines.select("line_hash", "key.doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    positions_to_drop = (
        lookup_join(lines, common_lines, ["line_hash"])
        .filter(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )
    return join_annotations(
        docs,
        document_key(),
        positions_to_drop,
        lambda annotation: {
            "text": remove_lines(F.col("text"), annotation["positions"]),
            "n_lines": array_length(split_lines(F.col("text"))),
            "n_dropped": array_length(annotation["positions"]),
        },
    )
