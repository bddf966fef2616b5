"""Cluster near-duplicates with bottom-k MinHash sketches, verifying links on full shingle sets.

1. Sketch each document as the smallest values of a single hash function over its shingles.
   Documents with identical shingle sets are linked immediately and reduced to one representative.
2. Build an inverted index of sketch values. Near-duplicates share most of their sketches, so only a
   document's rarer values need indexing (prefix filtering), which keeps boilerplate out.
3. A posting list that is still long indicates many similar texts that sketches cannot distinguish.
   Reindex those documents by the rarest shingles of their full sets, which loses no links.
4. Compare each member of a posting list with the list's pivot. Only members left outside the
   pivot's component are compared with the rest, so n near-duplicates need about n comparisons.
5. Filter candidate pairs by the union-sketch estimate, then by exact Jaccard similarity.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbscore.llm.components import find_connected_components
from curbscore.llm.word_arrays import Words, iter_text_chunks, sorted_set
from curbscore.operators.joins import Lookup, lookup_join
from curbscore.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    A sketch holds ``sketch_size`` values and has a false-negative probability of at most
    ``miss_chance``. Posting lists longer than ``longest_list`` are reindexed (step 3); this limit
    affects performance, not results.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9
    longest_list: int = 32

    def least_shared(self) -> int:
        """Return a high-probability lower bound on a linked pair's overlap in a full union sketch."""
        size = self.sketch_size
        threshold = self.percent / 100
        probabilities = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        min_overlap = sum(
            cumulative <= self.miss_chance for cumulative in accumulate(probabilities)
        )
        if min_overlap == 0:
            raise ValueError(
                f"a sketch of {size} values is too small for {self.percent} percent"
            )
        return min_overlap


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a
    shingle counts as one shingle. ``component_id`` is the smallest id in the connected component,
    and the document with that id is kept.

    Null and empty texts have no shingles and are never linked, and long texts are not truncated.
    The similarity threshold is inclusive. Rows that share a ``doc_id`` are one document, linked
    through any of its texts. A row with a null ``doc_id`` is excluded from matching, has no
    component and is kept. Other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(
        texts.select("doc_id", _sketch_column(similarity).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    distinct_sketches = materialize(
        valid_sketches.groupBy("digest", "size", "values").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    representatives = distinct_sketches.filter("copies > 1").selectExpr(
        "digest", "doc_id AS target"
    )
    duplicate_links = lookup_join(
        valid_sketches.selectExpr("digest", "doc_id AS source"),
        representatives,
        ["digest"],
    )

    sketch_postings = materialize(_build_sketch_postings(distinct_sketches, similarity))
    sets = materialize(
        lookup_join(
            texts, sketch_postings.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        .distinct()
        .select("doc_id", _shingles_column(similarity).alias("shingles"))
        .withColumn("values", F.slice("shingles", 1, similarity.sketch_size))
    )
    is_long_list = F.col("holders") > similarity.longest_list
    sets_to_reindex = sets.join(
        sketch_postings.filter(is_long_list), "doc_id", "left_semi"
    )
    postings = materialize(
        sketch_postings.filter(~is_long_list).unionByName(
            _build_exact_postings(sets_to_reindex, similarity)
        )
    )
    members = _assign_pivots(postings)

    pivot_pairs = members.selectExpr("doc_id AS source", "pivot AS target")
    links = _confirmed(pivot_pairs, sets, similarity).unionByName(
        duplicate_links.drop("digest")
    )
    components = find_connected_components(materialize(links))
    links = _confirmed(_find_unresolved_pairs(members, components), sets, similarity)
    components = find_connected_components(materialize(links.union(components)))

    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_shingle_sets(texts: pa.Array, shingle_words: int):
    """Yield each text's distinct shingle hashes in ascending order."""
    for chunk in iter_text_chunks(texts):
        words = Words.of(pc.ascii_lower(chunk))
        starts = np.arange(len(words.hashes) - shingle_words + 1)
        hashes = words.window_hashes(starts, shingle_words).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_words:
                yield sorted_set(hashes[start : end - shingle_words + 1])
            else:
                yield words.window_hashes(np.arange(start, end)[:1], end - start).view(
                    np.int64
                )


def _sketch_column(similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("size long, digest binary, values array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sizes, digests, min_hashes = [], [], []
        for shingles in _compute_shingle_sets(texts, similarity.shingle_words):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            min_hashes.append(shingles[: similarity.sketch_size].copy())
        return pa.StructArray.from_arrays(
            [sizes, digests, min_hashes], ["size", "digest", "values"]
        )

    return compute_sketches("text")


def _shingles_column(similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_shingle_sets(texts, similarity.shingle_words), pa.list_(pa.int64())
        )

    return compute_shingles("text")


def _rank_postings_by_frequency(postings: DataFrame) -> DataFrame:
    """Keep postings with a document frequency (``holders``) above one and rank them per document.

    ``depth`` is the rank by descending frequency. The depth of the rarest value that two documents
    share, in either document, is therefore an upper bound on their overlap.
    """
    doc_frequencies = (
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("holders"), "value"
    )
    shared_postings = postings.join(materialize(doc_frequencies), "value")
    return shared_postings.withColumn(
        "depth", F.row_number().over(frequency_window).cast("long")
    )


def _build_sketch_postings(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index sketches so that every pair passing the similarity estimate shares a posting list.

    ``reach`` is an upper bound on the shingle count of a matching document.
    """
    sketch_length = F.least("size", F.lit(similarity.sketch_size))
    return (
        _rank_postings_by_frequency(
            sketches.select("doc_id", "size", F.explode("values").alias("value"))
        )
        .filter(
            F.col("depth") * similarity.sketch_size
            >= sketch_length * similarity.least_shared()
        )
        .withColumn("reach", F.expr(f"size * 100 DIV {similarity.percent}"))
    )


def _build_exact_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index full shingle sets so that every near-duplicate pair shares a posting list.

    In that list, each document's size is at most the other's ``reach``.
    """
    percent = similarity.percent
    sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
    return (
        _rank_postings_by_frequency(
            sets_with_size.select(
                "doc_id", "size", F.explode("shingles").alias("value")
            )
        )
        .withColumn("reach", F.expr(f"depth * {100 + percent} DIV {percent} - size"))
        .filter(100 * F.col("reach") >= percent * F.col("size"))
    )


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Pair each posting list's viable members with its most representative one, the ``pivot``."""
    pivot_order = F.struct(F.col("size") - F.col("reach"), "doc_id")
    pivots = postings.groupBy("value").agg(
        F.min_by("doc_id", pivot_order).alias("pivot"), F.min("size").alias("smallest")
    )
    return materialize(
        postings.join(materialize(pivots), "value")
        .filter("reach >= smallest AND doc_id != pivot")
        .select("value", "doc_id", "size", "reach", "pivot")
    )


def _find_unresolved_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return candidate pairs within each posting list that could still merge two components.

    At least one document in each pair is outside the pivot's component.
    """
    component_lookup = Lookup.of(components)
    labelled = component_lookup.attach(members, ["doc_id"], "left")
    labelled = component_lookup.renamed(doc_id="pivot", component_id="home").attach(
        labelled, ["pivot"], "left"
    )
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    unmatched = labelled.filter(
        F.col("component_id") != F.coalesce("home", "pivot")
    ).select(
        "value", F.struct("doc_id", "size", "reach", "component_id").alias("stray")
    )
    return (
        lookup_join(labelled, unmatched, ["value"])
        .filter(
            "component_id != stray.component_id AND size <= stray.reach AND stray.size <= reach"
        )
        .selectExpr(
            "greatest(doc_id, stray.doc_id) AS source",
            "least(doc_id, stray.doc_id) AS target",
        )
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs that pass the union-sketch estimate and the exact Jaccard check."""
    source_hashes = F.col("of_source")
    target_hashes = F.col("of_target")

    def filter_pairs(
        candidates: DataFrame, column: str, condition: Column
    ) -> DataFrame:
        # Both sides of these joins are plain shuffles, so Spark can split a skewed pivot's partition.
        for endpoint in ("source", "target"):
            endpoint_sets = sets.select(
                F.col("doc_id").alias(endpoint), F.col(column).alias(f"of_{endpoint}")
            )
            candidates = candidates.join(endpoint_sets, endpoint)
        return candidates.filter(condition).select("source", "target")

    intersection = F.array_intersect(source_hashes, target_hashes)
    union_sketch = F.slice(
        F.sort_array(F.array_union(source_hashes, target_hashes)),
        1,
        similarity.sketch_size,
    )
    jaccard_estimate = F.size(F.array_intersect(intersection, union_sketch)) / F.size(
        union_sketch
    )
    is_likely_match = (
        jaccard_estimate >= similarity.least_shared() / similarity.sketch_size
    )
    total_size = F.size(source_hashes).cast("long") + F.size(target_hashes)
    overlap = F.size(intersection).cast("long")
    is_match = (100 + similarity.percent) * overlap >= similarity.percent * total_size
    return filter_pairs(
        filter_pairs(pairs.distinct(), "values", is_likely_match), "shingles", is_match
    )
