"""Tests for the named corpus queries on generated and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pytest

from curbscore.llm import queries
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

WITH_SQL = [
    queries.line_dedup,
    queries.benchmark_contamination,
    queries.substring_dedup,
]
WITHOUT_SQL = [
    queries.source_mix,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_copies,
    queries.personal_data_spans,
    queries.quality_rules,
    queries.url_verdicts,
]


def read_document_texts(spark, data_dir) -> list[tuple]:
    return collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_duckdb_sql(spark, small_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE TABLE {name} AS FROM '{small_dir}/{name}.parquet'")
    assert_matches_sql(
        query(spark, small_dir), connection, queries.get_duckdb_sql(query.__name__)
    )


def test_near_duplicates_match_brute_force(spark, tiny_dir):
    expected = brute_force.near_copies(read_document_texts(spark, tiny_dir), 85)
    assert_same_rows(
        collect_sorted_rows(queries.near_copies(spark, tiny_dir)), expected
    )


def test_quality_rules_match_brute_force(spark, small_dir):
    actual = collect_sorted_rows(queries.quality_rules(spark, small_dir))
    expected = [
        (i, *brute_force.compute_text_metrics(text))
        for i, text in read_document_texts(spark, small_dir)
    ]
    assert [row[:7] for row in actual] == expected
    assert not any(row[6] and row[7] for row in actual)


def test_pii_spans_match_brute_force(spark, small_dir):
    actual = collect_sorted_rows(queries.personal_data_spans(spark, small_dir))
    for row, (doc_id, text) in zip(
        actual, read_document_texts(spark, small_dir), strict=True
    ):
        spans = brute_force.find_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        ]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(serialised_spans.encode()).hexdigest(),
        )
        assert row[6].partition(",term:")[0] == serialised_spans


@pytest.mark.parametrize(
    "query, is_right",
    [
        (queries.toxicity_scores, "predicted = toxic"),
        (queries.quality_scores, "int(kept) = quality"),
    ],
)
def test_classifier_accuracy_on_held_out_labels(spark, small_dir, query, is_right):
    labels_df = queries.read_table(spark, small_dir, "labels")
    held_out_df = query(spark, small_dir).filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.93


def test_empty_tables_return_no_rows(spark, data_folder):
    data_dir = data_folder(documents=[], labels=[], benchmark=[], pages=[])
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda query: query(spark, data_dir).collect(), WITH_SQL + WITHOUT_SQL
        )
        assert list(results) == [[]] * 10
