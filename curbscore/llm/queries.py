"""Queries that run each corpus operator with production settings on the tables in a data folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``NAME.parquet``. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
Where a query can be expressed in plain SQL, ``sql/<query>.sql`` provides the DuckDB equivalent.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscore.llm.decontamination import find_contamination
from curbscore.llm.line_dedup import remove_common_lines
from curbscore.llm.mixing import OTHER_BRANCH, MixtureLevel, sample_mixture
from curbscore.llm.near_dedup import SimilarityConfig, find_near_duplicates
from curbscore.llm.personal_data import ENTITY_KINDS, TERM_KIND, redact_pii
from curbscore.llm.quality_classifier import score_quality, train_quality_model
from curbscore.llm.quality_rules import apply_quality_rules
from curbscore.llm.substring_dedup import remove_repeated_passages
from curbscore.llm.text import array_length, null_to_empty, split_words
from curbscore.llm.toxicity import train_toxicity_model
from curbscore.llm.training import is_held_out, get_training_examples
from curbscore.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    count_words,
    classify_urls,
    strip_html,
)

DOMAIN_SOURCES = {
    "web": [f"src{i}" for i in range(0, 10)],
    "news": [f"src{i}" for i in range(10, 16)],
    "books": [f"src{i}" for i in range(16, 20)],
}
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 45, "news": 25, "books": 25, OTHER_BRANCH: 5}),
    MixtureLevel("lang", {"en": 50, "de": 15, "es": 15, "fr": 15, OTHER_BRANCH: 5}),
    MixtureLevel(
        "source",
        {
            name: 1
            for names in (*DOMAIN_SOURCES.values(), [OTHER_BRANCH])
            for name in names
        },
    ),
)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_duckdb_sql(query: str) -> str:
    """Return the DuckDB SQL for a query in this module. It expects views named after the tables."""
    return files(__package__).joinpath("sql", f"{query}.sql").read_text("utf-8")


def source_to_domain() -> Column:
    """Map a row's ``source`` to its mixture domain, or null for an unknown source."""
    source = F.col("source")
    return F.coalesce(
        *[F.when(source.isin(names), d) for d, names in DOMAIN_SOURCES.items()]
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a weighted mixture with the corpus's word count, one row per document and epoch."""
    docs = read_table(spark, folder, "documents")
    return sample_mixture(docs.withColumn("domain", source_to_domain()), MIXTURE_LEVELS)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of removed common lines and a hash of the remaining text."""
    cleaned = remove_common_lines(read_table(spark, folder, "documents"))
    text_hash = F.sha2(null_to_empty(F.col("text")), 256)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", text_hash.alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item IDs."""
    annotated = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_length(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from its text, its source and its language in that source."""
    docs = read_table(spark, folder, "documents")
    examples = get_training_examples(
        docs, read_table(spark, folder, "labels"), "quality"
    )
    scores = score_quality(
        docs, train_quality_model(examples), host="source", path="lang"
    )
    return scores.withColumn("held_out", is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    examples = get_training_examples(docs, read_table(spark, folder, "labels"), "toxic")
    scored = train_toxicity_model(examples).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% similarity of five-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(percent=85)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII and quasi-identifier spans, formatted as ``kind:start:end``."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    return redact_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[array_length(filter_spans(kind)).alias(f"n_{kind}") for kind in ENTITY_KINDS],
        F.sha2(format_spans(*ENTITY_KINDS), 256).alias("base_sha256"),
        format_spans(*ENTITY_KINDS, TERM_KIND).alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a hash of the rest."""
    docs = read_table(spark, folder, "documents")
    cleaned = remove_repeated_passages(docs.select("doc_id", "text"))
    text_hash = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, per-source boilerplate counts and filter result."""
    evaluated = apply_quality_rules(
        read_table(spark, folder, "documents"), host="source"
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = ["base_failed", "kept", "n_boilerplate_lines", "n_words_left"]
    return evaluated.select("doc_id", *metric_columns, *result_columns)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL, segmenting hostnames with a vocabulary from the pages' text."""
    pages = read_table(spark, folder, "pages")
    word_counts = count_words(pages.select(strip_html(F.col("html")).alias("text")))
    classified = classify_urls(pages, URL_RULES, word_counts)
    host_words = F.concat_ws(" ", "host_words").alias("host_words")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", host_words, "block_score"
    )
