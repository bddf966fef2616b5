"""Sample a corpus to target mixture weights by allocating a token budget over a hierarchy.

The hierarchy (for example domain, language, source) is defined by the configuration, not the data:
values that a level does not list share one branch. This keeps the number of quotas small, so they
are computed exactly on the driver, and the documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.llm.annotations import join_annotations, unique_column_name
from curbscore.llm.text import array_length, split_words
from curbscore.operators.ordering import add_running_totals
from curbscore.scratch import materialize

OTHER_BRANCH = "*"

LeafPath = tuple[str, ...]


@dataclass(frozen=True)
class MixtureLevel:
    """Relative weights of sibling branches, keyed by the value of ``column``.

    Null and unlisted values map to ``OTHER_BRANCH``, which has zero weight unless one is specified.
    """

    column: str
    weights: Mapping[str, float]

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def branch(self) -> Column:
        value = F.col(self.column).cast("string")
        return F.when(value.isin(*self.weights), value).otherwise(OTHER_BRANCH)


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the corpus total) according to the weights in ``levels``.

    ``tokens`` is the per-row token count and defaults to the word count. A leaf's documents are
    sampled up to ``max_epochs`` times. Each leaf contributes as many full epochs as fit its quota,
    then the shortest prefix of the next epoch's seeded order that fills it, so it exceeds the quota
    by less than one document.

    Returns one row per sampled document and epoch, with ``n_tokens``, ``epoch`` (zero-based) and
    ``draw``, the sort key within that epoch. Existing columns with those names are replaced and
    others pass through. Rows without tokens, such as null and empty texts, are never sampled, and
    no text is truncated. Rows with the same ``doc_id`` (including null) and text are all counted
    and sampled together. If every leaf is exhausted, the result is smaller than the budget. Empty
    input returns no rows.
    """
    tokens = (
        array_length(split_words(F.col("text")))
        if tokens is None
        else tokens.cast("long")
    )
    leaf = F.array(*[level.branch() for level in levels])
    doc_hash = F.xxhash64("doc_id", "text")
    token_counts = materialize(
        docs.select(
            leaf.alias("key"), doc_hash.alias("identity"), tokens.alias("tokens")
        )
    ).filter("tokens > 0")
    leaf_tokens = {
        tuple(key): total
        for key, total in token_counts.groupBy("key").sum("tokens").collect()
    }
    capacity = {key: total * max_epochs for key, total in leaf_tokens.items()}
    quotas = allocate_token_budget(
        sum(leaf_tokens.values()) if budget is None else budget, capacity, levels
    )

    epoch = F.col("epoch")
    sample_hash = F.col("draw")
    plan_column = unique_column_name(docs, "_plan")
    docs_with_plan = join_annotations(
        docs,
        leaf,
        _compute_sampling_cutoffs(
            token_counts,
            {key: divmod(quota, leaf_tokens[key]) for key, quota in quotas.items()},
            seed,
        ),
        lambda annotation: {plan_column: annotation, "n_tokens": tokens},
        hot_keys=True,
    )
    whole_epochs = F.when(F.col("n_tokens") > 0, F.col(plan_column)["whole_epochs"])
    return (
        docs_with_plan.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), whole_epochs))
        )
        .withColumn("draw", _sampling_hash(seed, epoch, doc_hash))
        .filter(
            (epoch < whole_epochs) | (sample_hash <= F.col(plan_column)["last_draw"])
        )
        .drop(plan_column)
    )


def allocate_token_budget(
    budget: int, capacity: Mapping[LeafPath, int], levels: Sequence[MixtureLevel]
) -> dict[LeafPath, int]:
    """Return integer token quotas keyed by leaf path, each capped at the leaf's ``capacity``.

    Each branch gets its weighted share of its parent's budget, up to its capacity. Any excess is
    redistributed to its siblings by weight, and moves up a level only when all are at capacity.
    """
    eligible_leaves = {
        leaf: max_tokens
        for leaf, max_tokens in capacity.items()
        if all(level.weights.get(name) for level, name in zip(levels, leaf))
    }
    if not levels:
        return {
            leaf: min(budget, max_tokens)
            for leaf, max_tokens in eligible_leaves.items()
        }
    branches: dict[str, dict[LeafPath, int]] = defaultdict(dict)
    for leaf, max_tokens in eligible_leaves.items():
        branches[leaf[0]][leaf[1:]] = max_tokens
    weights = {name: Fraction(str(levels[0].weights[name])) for name in branches}
    remaining_weight = sum(weights.values())
    quotas = {}
    # Allocate in order of capacity-to-weight ratio, so unused budget carries over to later branches.
    for name in sorted(
        branches, key=lambda n: (sum(branches[n].values()) / weights[n], n)
    ):
        share = math.ceil(budget * weights[name] / remaining_weight)
        branch_quotas = allocate_token_budget(share, branches[name], levels[1:])
        quotas |= {(name, *leaf): quota for leaf, quota in branch_quotas.items()}
        budget, remaining_weight = (
            budget - sum(branch_quotas.values()),
            remaining_weight - weights[name],
        )
    return quotas


def _sampling_hash(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, doc_hash)


def _compute_sampling_cutoffs(
    token_counts: DataFrame, allocations: Mapping[LeafPath, tuple[int, int]], seed: int
) -> DataFrame:
    """Return each leaf's ``whole_epochs`` and its partial epoch's hash cutoff, ``last_draw``."""
    allocation_table = pa.table(
        {
            "key": pa.array(list(allocations), pa.list_(pa.string())),
            "whole_epochs": pa.array(
                [epochs for epochs, _ in allocations.values()], pa.int32()
            ),
            "rest": pa.array(
                [remainder for _, remainder in allocations.values()], pa.int64()
            ),
        }
    )
    leaves = token_counts.sparkSession.createDataFrame(allocation_table)
    sample_hash = _sampling_hash(seed, F.col("whole_epochs"), F.col("identity"))
    tokens_by_hash = (
        token_counts.join(F.broadcast(leaves.filter("rest > 0")), "key")
        .groupBy("key", "rest", sample_hash.alias("draw"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    cutoffs = (
        add_running_totals(tokens_by_hash, {"drawn": "tokens"}, ["key"], ["draw"])
        .filter("drawn - tokens < rest AND rest <= drawn")
        .select("key", F.col("draw").alias("last_draw"))
    )
    return leaves.drop("rest").join(cutoffs, "key", "left")
