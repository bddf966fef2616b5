"""Score document quality from text features and site-level priors, using empirical Bayes.

A classifier maps text features to a log-likelihood ratio of good versus bad documents. That ratio
updates a prior estimated from other documents on the same site. Each host's proportion of good
documents is shrunk toward the corpus mean, and each path's toward its host's. Shrinkage is stronger
for groups with fewer documents and when the observed variance between sites is low.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.llm.text import (
    let,
    split_lines,
    null_to_empty,
    window_hashes,
    split_words,
)
from curbscore.llm.training import (
    sample_examples,
    deduplicate_examples,
    fit_logistic,
    sigmoid,
)
from curbscore.operators.joins import Lookup
from curbscore.scratch import materialize

# Uppercase letters, digits, sentence punctuation, exclamation marks, and markup or other symbols.
_CHAR_CLASSES = (r"\p{Lu}", r"\p{N}", r".,;:?", r"!", r"\p{S}#*%&@/\\_\[\]{}")
_NUM_FEATURES = len(_CHAR_CLASSES) + 5
# Pseudo-count in documents: the parent prior gets at least this weight, however much sites differ.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1e12


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over text features, with the training set's base rate as log-odds."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    def log_odds(self, text: Column) -> Column:
        terms = F.zip_with(
            _extract_text_features(text),
            F.lit(list(self.weights)),
            lambda x, weight: x * weight,
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


def train_quality_model(
    examples: DataFrame, sample_size: int = 30_000, penalty: float = 1.0
) -> QualityModel:
    """Train on at most ``sample_size`` rows of ``text`` and ``label`` (1 for good, 0 for bad).

    Rows with a null text or any other label are ignored, and duplicate rows count once. With no
    examples every text scores 0.5; with a single class, every text is assigned that class.
    """
    sample = sample_examples(
        deduplicate_examples(examples),
        _extract_text_features(F.col("text")),
        sample_size,
    )
    table = sample.toArrow()
    if not len(table):
        return QualityModel((0.0,) * _NUM_FEATURES, 0.0, 0.0)
    labels = table["label"].to_numpy()
    features = np.array(table["features"].to_pylist())
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    scaled = (features - mean) / std
    weights, intercept = fit_logistic(scaled.dot, scaled.T.dot, labels, penalty)
    return QualityModel(
        tuple((weights / std).tolist()),
        float(intercept - weights @ (mean / std)),
        math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, host: str, path: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each row's posterior probability of being good, given its text and its site.

    ``host`` and ``path`` name the columns that hold the site and the section within it. Returns
    ``doc_id``, ``host``, ``path``, ``text_score`` (classifier only), ``host_prior`` (from the
    host's other paths), ``path_prior`` (from the host prior and the path's other documents),
    ``score`` and ``kept`` (``score >= threshold``). Host and path priors are leave-one-out, so a
    document's own evidence is not double-counted.

    Null texts are scored as empty, and long texts are never truncated. A null host or path is
    treated as an empty string. IDs do not affect scores, and duplicate rows each count.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    scored = materialize(
        docs.select(
            "doc_id",
            null_to_empty(F.col(host).cast("string")).alias("host"),
            null_to_empty(F.col(path).cast("string")).alias("path"),
            model.log_odds(F.col("text")).alias("log_odds"),
        )
    ).withColumn("text_score", sigmoid(F.col("log_odds")))
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("size"), F.sum("text_score").alias("good")
        )
    )
    host_lookup = Lookup.of(
        path_stats.groupBy("host").agg(
            F.sum("size").alias("host_size"), F.sum("good").alias("host_good")
        )
    )
    path_size, path_good, host_size, host_good = map(
        F.col, ("size", "good", "host_size", "host_good")
    )
    total_good, total_size = host_lookup.table.agg(
        F.sum(host_good), F.sum(host_size)
    ).first()
    global_prior = F.lit(((total_good or 0) + 1) / ((total_size or 0) + 2))

    host_strength = _estimate_prior_strength(
        host_lookup.table, host_good, host_size, global_prior
    )
    host_prior = _posterior_mean(
        host_good - path_good, host_size - path_size, global_prior, host_strength
    )
    path_lookup = Lookup.of(
        host_lookup.attach(path_stats, ["host"]).withColumn("host_prior", host_prior)
    )
    path_strength = _estimate_prior_strength(
        path_lookup.table, path_good, path_size, F.col("host_prior")
    )
    path_prior = _posterior_mean(
        path_good - F.col("text_score"),
        path_size - 1,
        F.col("host_prior"),
        path_strength,
    )

    likelihood = sigmoid(F.col("log_odds") - model.base_log_odds)
    joint_good = path_prior * likelihood
    joint_bad = (1 - path_prior) * (1 - likelihood)
    score = F.coalesce(F.try_divide(joint_good, joint_good + joint_bad), likelihood)
    return path_lookup.attach(scored, ["host", "path"]).select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_prior",
        path_prior.alias("path_prior"),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def _posterior_mean(
    n_good: Column, n_docs: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean of a proportion under a beta prior centred on ``prior_mean``."""
    posterior = (n_good + strength * prior_mean) / (n_docs + strength)
    return F.least(F.greatest(posterior, F.lit(0.0)), F.lit(1.0))


def _estimate_prior_strength(
    groups: DataFrame, n_good: Column, n_docs: Column, prior_mean: Column
) -> float:
    """Estimate the prior's pseudo-count in documents by the beta-binomial method of moments.

    A group's count has variance ``n_docs * v * (1 + (n_docs - 1) / (strength + 1))``, where ``v``
    is the per-document variance. Groups are fully pooled if there is no overdispersion.
    """
    variance = prior_mean * (1 - prior_mean)
    excess_variance, scale = groups.agg(
        F.sum((n_good - n_docs * prior_mean) ** 2 / n_docs - variance),
        F.sum((n_docs - 1) * variance),
    ).first()
    if not scale or excess_variance <= 0:
        return _MAX_PRIOR_STRENGTH
    return min(
        max(scale / excess_variance - 1, _MIN_PRIOR_STRENGTH), _MAX_PRIOR_STRENGTH
    )


def _extract_text_features(text: Column) -> Column:
    """Return an array of language-agnostic text features."""
    text = null_to_empty(text)

    def duplicate_ratio(values: Column) -> Column:
        return (F.size(values) - F.size(F.array_distinct(values))) / (
            F.size(values) + 1
        )

    def extract_word_features(words: Column) -> Column:
        return F.array(
            F.log1p(F.size(words)),
            F.log((F.length(text) + 1) / (F.size(words) + 1)),
            duplicate_ratio(words),
            let(window_hashes(words, 2), duplicate_ratio),
            let(F.array_remove(split_lines(text), ""), duplicate_ratio),
        )

    def extract_char_features(chars: Column) -> Column:
        counts = [
            F.length(F.regexp_replace(chars, f"[^{char_class}]+", ""))
            for char_class in _CHAR_CLASSES
        ]
        return let(
            F.length(text) + 1,
            lambda size: F.array(*[F.sqrt(n / size) for n in counts]),
        )

    special_chars = F.regexp_replace(text, "[a-z ]+", "")
    return F.concat(
        let(split_words(text), extract_word_features),
        let(special_chars, extract_char_features),
    )
