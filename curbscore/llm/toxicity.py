"""Score toxicity with a linear classifier over naive Bayes-weighted character n-grams.

Each feature is a binary indicator for an n-gram of 4 to 8 characters, scaled by its log-count ratio
between toxic and clean texts (Wang and Manning, 2012). The scaling lets a regularised logistic
regression learn a discriminative n-gram from a few examples and ignore the rest.

There are too many n-grams to count individually, so they are first counted in a fixed number of
hash buckets (*slots*). Only n-grams in discriminative slots are then counted by their full 64-bit
hash. Features also use full hashes, as long texts would otherwise collide with toxic n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.llm.training import (
    sample_examples,
    deduplicate_examples,
    fit_logistic,
    sigmoid,
)
from curbscore.llm.word_arrays import GOLDEN_RATIO, as_bytes, sorted_set

_SHORTEST, _LONGEST = 4, 8
# Chunk size in characters. Bounds memory use, as hashing takes about 100 bytes per character.
_STRETCH = 2**17
_SLOT_BITS = 22
_SLOTS_PER_BLOCK = 2**16
_SLOTS_PER_FEATURE = 2
# A log-count ratio must be this many standard errors from zero to be significant.
_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes (``ngrams``) and their weights, pre-scaled by the log-count ratios."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        The score depends only on ``text``, which is never truncated, so null and duplicate ids are
        safe. Null and empty texts have no n-grams and are scored from the intercept alone. Existing
        output columns are overwritten and others pass through. Empty input gives empty output.
        """

        @F.arrow_udf("double")
        def compute_margin(texts: pa.Array) -> pa.Array:
            margins = [
                self.weights[indices].sum()
                for indices in _extract_feature_indices(texts, self.ngrams)
            ]
            return pa.array(margins, pa.float64())

        scored = docs.withColumn(
            "score", sigmoid(compute_margin("text") + self.intercept)
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_toxicity_model(
    examples: DataFrame,
    sample_size: int = 30_000,
    max_features: int = 4096,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on rows of ``text`` and ``label`` (1 for toxic, 0 for clean).

    Log-count ratios are computed over all examples, and the ``max_features`` most significant
    n-grams become features. The regression is fitted on at most ``sample_size`` examples. Rows with
    a null text or an invalid label are dropped, as are duplicates. With no examples every text
    scores 0.5; with only one class, that class is always predicted.
    """
    examples = deduplicate_examples(examples)
    ngrams, ratios = _select_top_ngrams(examples, max_features)

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(_extract_feature_indices(texts, ngrams), pa.list_(pa.int32()))

    sample = sample_examples(examples, extract_features("text"), sample_size).toArrow()
    row_indices = pc.list_parent_indices(sample["features"]).to_numpy()
    col_indices = pc.list_flatten(sample["features"]).to_numpy()
    weights, intercept = fit_logistic(
        lambda weights: np.bincount(
            row_indices, (weights * ratios)[col_indices], len(sample)
        ),
        lambda residuals: np.bincount(col_indices, residuals[row_indices], len(ngrams))
        * ratios,
        sample["label"].to_numpy(),
        penalty,
    )
    return ToxicityModel(ngrams, weights * ratios, intercept)


def _select_top_ngrams(
    examples: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of the most significant n-grams."""
    prior = examples.selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)").first()[0]

    def select_most_significant(
        counts: DataFrame, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Smoothing in proportion to the class priors gives an unseen n-gram a log ratio of zero.
        toxic = F.col("toxic") + 2 * prior
        clean = F.col("clean") + 2 * (1 - prior)
        ratio = F.log(toxic / prior) - F.log(clean / (1 - prior))
        lower_bound = F.abs(ratio) - _STANDARD_ERRORS * F.sqrt(1 / toxic + 1 / clean)
        top_keys = (
            counts.filter(lower_bound > 0)
            .orderBy(lower_bound.desc(), "key")
            .limit(limit)
        )
        table = top_keys.select("key", ratio.alias("ratio")).toArrow().sort_by("key")
        return table["key"].to_numpy(), table["ratio"].to_numpy()

    slot_counts = (
        examples.mapInArrow(_count_slots, "first_slot long, counts binary")
        .groupBy("first_slot")
        .applyInArrow(_sum_block_counts, "key long, clean long, toxic long")
    )
    slots, _ = select_most_significant(slot_counts, _SLOTS_PER_FEATURE * count)
    ngram_counts = (
        examples.mapInArrow(
            partial(_extract_ngram_batches, slots), "label int, ngrams array<long>"
        )
        .select("label", F.explode("ngrams").alias("key"))
        .groupBy("key")
        .agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
    )
    return select_most_significant(ngram_counts, count)


def _ngram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in the lower-cased, space-padded text.

    Yields one array per chunk. Chunks overlap so that no n-gram is lost at a chunk boundary.
    """
    padded = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    for start in range(0, len(padded), _STRETCH):
        chunk = padded[start : start + _STRETCH + _LONGEST - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        by_length = [code_points * GOLDEN_RATIO]
        for offset in range(1, _LONGEST):
            by_length.append((by_length[-1][:-1] ^ code_points[offset:]) * GOLDEN_RATIO)
        yield np.concatenate(by_length[_SHORTEST - 1 :]).view(np.int64)


def _union(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return sorted_set(np.concatenate([first, second]))


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - _SLOT_BITS)).view(np.int64)


def _extract_ngrams_in_slots(
    texts: pa.Array, slots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-gram hashes that map to one of ``slots``."""
    slot_mask = np.zeros(2**_SLOT_BITS, bool)
    slot_mask[slots] = True
    for text in as_bytes(texts):
        matches = (
            hashes[slot_mask.take(_hashes_to_slots(hashes))]
            for hashes in _ngram_hashes(text)
        )
        yield reduce(_union, map(sorted_set, matches))


def _extract_feature_indices(
    texts: pa.Array, ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of the ``ngrams`` present in each text."""
    for candidates in _extract_ngrams_in_slots(texts, _hashes_to_slots(ngrams)):
        indices = ngrams.searchsorted(candidates)
        yield indices[ngrams.take(indices, mode="clip") == candidates]


def _extract_ngram_batches(
    slots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams = pa.array(
            _extract_ngrams_in_slots(batch["text"], slots), pa.list_(pa.int64())
        )
        yield pa.record_batch({"label": batch["label"], "ngrams": ngrams})


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's clean and toxic texts per slot, and yield compressed blocks of counts."""
    counts = np.zeros((2, 2**_SLOT_BITS), np.int32)
    for batch in batches:
        for text, label in zip(as_bytes(batch["text"]), batch["label"].to_pylist()):
            # Fancy-indexed += increments a slot once per text, even if its index is repeated.
            counts[label][
                reduce(_union, map(_hashes_to_slots, _ngram_hashes(text)))
            ] += 1
    block_starts = np.arange(0, 2**_SLOT_BITS, _SLOTS_PER_BLOCK)
    blocks = np.hsplit(counts, len(block_starts))
    compressed = [
        pa.compress(block.tobytes(), "zstd", asbytes=True) for block in blocks
    ]
    yield pa.record_batch({"first_slot": block_starts, "counts": compressed})


def _sum_block_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum one block's counts across all partitions."""
    total = np.zeros((2, _SLOTS_PER_BLOCK), np.int64)
    for batch in batches:
        for compressed in batch["counts"].to_pylist():
            block = np.frombuffer(
                pa.decompress(compressed, 4 * total.size, "zstd"), np.int32
            )
            total += block.reshape(total.shape)
    nonzero = np.flatnonzero(total.any(axis=0))
    yield pa.record_batch(
        [key[0].as_py() + nonzero, *total[:, nonzero]], ["key", "clean", "toxic"]
    )
