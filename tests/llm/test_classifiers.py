"""Tests for the toxicity and quality classifiers. The insults are invented words."""

import math
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbscore.llm import toxicity
from curbscore.llm.quality_classifier import score_quality, train_quality_model
from curbscore.llm.toxicity import train_toxicity_model
from curbscore.llm.training import sample_examples, fit_logistic, get_training_examples
from tests.llm.corpora import (
    assert_passed_through,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["grubwick", "zhaffug", "Pükbog", "vuxwhack"]


def generate_comment(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randrange(10, 300)).split()
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def generate_page(seed: int, is_high_quality: bool) -> str:
    words = generate_text(seed, random.Random(seed).randrange(30, 300)).split()
    low_quality_texts = [
        " ".join(words[:5] * 30),
        "### ".join(words),
        "!! ".join(words).upper(),
    ]
    return (
        f"{' '.join(words).capitalize()}."
        if is_high_quality
        else low_quality_texts[seed % 3]
    )


class StubLogOddsClassifier:
    """Stub classifier that parses the text as its log-odds value."""

    base_log_odds = 0.0

    def log_odds(self, text):
        return text.cast("double")


@pytest.fixture(scope="module")
def toxicity_model(table):
    examples = [(generate_comment(i, i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    examples += [(None, 1), ("", 0), ("unlabelled", None), ("mislabelled", 7)]
    return train_toxicity_model(table(examples + [examples[0]] * 300, "examples"))


def test_detects_toxicity_in_unseen_texts(table, toxicity_model):
    rows = [(i, generate_comment(i, i % 2 == 0)) for i in range(1000, 1200)]
    predicted = collect_sorted_rows(
        toxicity_model.score(table(rows)).select("doc_id", "predicted")
    )
    assert predicted == [(i, int(i % 2 == 0)) for i, _ in rows]


def test_scores_edge_case_rows_on_full_text(table, toxicity_model):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 50_000)}\nGRUBWICKS and PÜKBOGS"),
    ]
    scored_df = toxicity_model.score(with_clashing_columns(table(rows)))
    actual = collect_sorted_rows(scored_df.select("doc_id", "score", "predicted"))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    assert [doc_id for doc_id, _, predicted in actual if predicted] == [1]
    empty_text_scores = [score for doc_id, score, _ in actual if doc_id in (9001, 9002)]
    assert empty_text_scores == pytest.approx(
        [1 / (1 + math.exp(-toxicity_model.intercept))] * 2
    )
    assert_passed_through(scored_df, "score", "predicted")


@pytest.mark.parametrize("stretch", [1, 7, 50])
def test_chunking_does_not_drop_or_duplicate_ngrams(monkeypatch, stretch):
    texts = [f"{generate_text(1, 30)} Pükbog😀\n" * 2, "abc", "", None]
    batch = pa.record_batch({"text": texts, "label": [1, 0, 0, 0]})

    def compute_ngrams_and_slot_counts():
        ngram_hashes = toxicity._extract_ngrams_in_slots(
            batch["text"], np.arange(2**toxicity._SLOT_BITS)
        )
        return [hashes.tolist() for hashes in ngram_hashes], list(
            toxicity._count_slots([batch])
        )

    unchunked = compute_ngrams_and_slot_counts()
    padded = f" {texts[0].lower()} ".replace("\n", " ")
    expected_ngrams = {
        padded[i : i + n] for n in range(4, 9) for i in range(len(padded) - n + 1)
    }
    assert [len(hashes) for hashes in unchunked[0]] == [len(expected_ngrams), 3, 0, 0]
    monkeypatch.setattr(toxicity, "_STRETCH", stretch)
    assert compute_ngrams_and_slot_counts() == unchunked


def test_feature_extraction_memory_is_bounded_for_long_text():
    texts = pa.array([generate_text(1, 1000) * 1000])
    tracemalloc.start()
    list(toxicity._extract_feature_indices(texts, np.arange(10)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * texts.nbytes


@pytest.mark.parametrize(
    "labels, least, most", [([], 0.5, 0.5), ([0, 0], 0, 0.1), ([1], 0.9, 1)]
)
def test_models_return_constant_score_when_a_class_is_missing(
    table, labels, least, most
):
    examples_df = table(
        [(generate_text(i, 9), label) for i, label in enumerate(labels)], "examples"
    )
    docs_df = table([(1, "anything")])
    toxicity_row = (
        train_toxicity_model(examples_df).score(docs_df, threshold=0.5).first()
    )
    assert least <= toxicity_row.score <= most and toxicity_row.predicted == (
        least >= 0.5
    )
    log_odds = docs_df.select(
        train_quality_model(examples_df).log_odds(F.col("text"))
    ).first()[0]
    assert least <= 1 / (1 + math.exp(-log_odds)) <= most


def test_training_examples_exclude_holdout_labels(table):
    docs_df = table([(i, str(i)) for i in range(60)] + [(None, "no id")])
    labels_df = table(
        [(i, 1, i % 2) for i in [*range(50), 0]] + [(None, 1, 1)], "labels"
    )
    expected = [
        (str(i), i % 2) for i in range(50) if zlib.crc32(str(i).encode()) % 3 != 1
    ]
    assert collect_sorted_rows(
        get_training_examples(docs_df, labels_df, "toxic")
    ) == sorted(expected)


def test_sample_is_bounded_and_independent_of_partitioning(table):
    examples_df = table([(str(i), i % 2) for i in range(1000)], "examples")
    sample = collect_sorted_rows(sample_examples(examples_df, F.col("text"), 100))
    assert 70 < len(sample) <= 100
    assert (
        collect_sorted_rows(
            sample_examples(examples_df.repartition(7), F.col("text"), 100)
        )
        == sample
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1, 0] + 0.5)))
    weights, intercept = fit_logistic(
        features.dot, features.T.dot, labels.astype(int), 0.1
    )
    assert [*weights, intercept] == pytest.approx([2, -1, 0, 0.5], abs=0.08)


def test_detects_unseen_low_quality_texts_among_edge_case_rows(table):
    examples = [(generate_page(i, i % 4 > 0), int(i % 4 > 0)) for i in range(300)]
    rows = [
        (i, generate_page(i, i % 4 > 0), "en", f"site{i % 7}")
        for i in range(1000, 1200)
    ]
    docs_df = with_clashing_columns(table(rows + make_edge_case_rows()))
    scored_df = score_quality(
        docs_df, train_quality_model(table(examples, "examples")), "source", "lang"
    )
    actual = collect_sorted_rows(scored_df.select("doc_id", "host", "score", "kept"))
    assert [(i, kept) for i, host, _, kept in actual if host] == [
        (r[0], r[0] % 4 > 0) for r in rows
    ]
    assert len(actual) == len(rows + make_edge_case_rows()) and all(
        0 <= row[2] <= 1 for row in actual
    )


def test_ambiguous_documents_use_site_priors_with_shrinkage_for_sparse_sites(
    table, either_join
):
    def make_rows(host: str, path: str, num_good: int, num_bad: int) -> list[tuple]:
        return [
            (None, text, path, host)
            for text in ["9"] * num_good + ["-9"] * num_bad + ["0"]
        ]

    rows = (
        make_rows("good", "a", 90, 10)
        + make_rows("good", "b", 85, 15)
        + make_rows("good", "c", 5, 45)
    )
    rows += (
        make_rows("bad", "a", 10, 90)
        + make_rows("bad", "b", 25, 55)
        + make_rows("bad", "new", 0, 0)
    )
    rows += make_rows("sparse", "a", 0, 1) + make_rows("unknown", "a", 0, 0)
    ambiguous_df = score_quality(
        table(rows), StubLogOddsClassifier(), "source", "lang"
    ).filter("text_score = 0.5")
    scores = {(row.host, row.path): row.score for row in ambiguous_df.collect()}
    assert scores["good", "a"] == pytest.approx(0.9, abs=0.02)
    assert scores["bad", "a"] == pytest.approx(0.1, abs=0.02)
    assert scores["good", "c"] < 0.2
    assert scores["bad", "new"] == pytest.approx(35 / 180, abs=0.02)
    assert scores["unknown", "a"] == pytest.approx(0.5, abs=0.01)
    assert 0.25 < scores["sparse", "a"] < scores["unknown", "a"]


def test_pools_sites_that_differ_only_by_sampling_noise(table):
    texts = [
        (host, "9" if i < 7 + host % 3 else "-9")
        for host in range(9)
        for i in range(10)
    ]
    rows = [(None, text, "en", str(host)) for host, text in texts]
    priors_df = score_quality(
        table(rows), StubLogOddsClassifier(), "source", "lang"
    ).select("path_prior")
    assert [prior for (prior,) in collect_sorted_rows(priors_df)] == pytest.approx(
        [73 / 92] * 90, abs=1e-3
    )
