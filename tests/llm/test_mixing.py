import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbscore.llm.mixing import (
    OTHER_BRANCH,
    MixtureLevel,
    sample_mixture,
    allocate_token_budget,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

LEVELS = [
    MixtureLevel("lang", {"en": 3, "fr": 1}),
    MixtureLevel("source", {"a": 2, "b": 1, "c": 1}),
]
AMPLE_SUPPLY = {(lang, source): 10_000 for lang in ("en", "fr") for source in "abc"}


def test_weights_multiply_across_levels():
    quotas = allocate_token_budget(1600, AMPLE_SUPPLY, LEVELS)
    assert [quotas[leaf] for leaf in AMPLE_SUPPLY] == [600, 300, 300, 200, 100, 100]


def test_shortfall_is_redistributed_to_siblings_first():
    quotas = allocate_token_budget(1600, AMPLE_SUPPLY | {("en", "b"): 30}, LEVELS)
    assert [quotas[leaf] for leaf in AMPLE_SUPPLY] == [780, 30, 390, 200, 100, 100]


def test_shortfall_propagates_up_only_when_siblings_are_exhausted():
    capacity = (
        AMPLE_SUPPLY
        | {("en", source): 100 for source in "abc"}
        | {("en", OTHER_BRANCH): 10_000}
    )
    quotas = allocate_token_budget(1600, capacity, LEVELS)
    assert [quotas.get(leaf) for leaf in capacity] == [
        100,
        100,
        100,
        650,
        325,
        325,
        None,
    ]


def test_quotas_sum_to_min_of_budget_and_capacity():
    rng = random.Random(8)
    for _ in range(300):
        capacity, budget = {
            leaf: rng.randrange(50) for leaf in AMPLE_SUPPLY
        }, rng.randrange(200)
        quotas = allocate_token_budget(budget, capacity, LEVELS)
        assert sum(quotas.values()) == min(budget, sum(capacity.values()))
        assert all(0 <= quotas[leaf] <= capacity[leaf] for leaf in capacity)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})


def test_samples_shortest_prefix_of_epochs_that_meets_each_leaf_quota(
    table, either_join
):
    levels = [
        MixtureLevel(level.column, {**level.weights, OTHER_BRANCH: 1})
        for level in LEVELS
    ]
    rows = [
        (i, generate_text(i, 5 + i % 90), "en" if i % 9 else "fr", "aaaabcd"[i % 7])
        for i in range(400)
    ]
    rows += [(*row, None, None) for row in make_edge_case_rows()]
    docs = with_clashing_columns(table(rows))
    doc_hash = F.xxhash64("doc_id", "text")
    draw_columns = [F.xxhash64(F.lit(11), F.lit(epoch), doc_hash) for epoch in range(3)]
    candidates = defaultdict(lambda: defaultdict(list))
    capacity = Counter()
    for doc_id, text, lang, source, *draws in collect_sorted_rows(
        docs.select(*docs.columns[:4], *draw_columns)
    ):
        leaf = lang or OTHER_BRANCH, (
            source if source in ("a", "b", "c") else OTHER_BRANCH
        )
        for sort_key in enumerate(
            draws if (n_tokens := len(brute_force.split_words(text))) else []
        ):
            candidates[leaf][sort_key].append((doc_id, n_tokens, *sort_key))
            capacity[leaf] += n_tokens
    expected = []
    for leaf, remaining_quota in allocate_token_budget(
        30_000, capacity, levels
    ).items():
        for sort_key in sorted(candidates[leaf]):
            if remaining_quota > 0:
                expected += candidates[leaf][sort_key]
                remaining_quota -= sum(row[1] for row in candidates[leaf][sort_key])

    sampled_df = sample_mixture(docs, levels, budget=30_000, seed=11)
    assert {row[2] for row in expected} == {0, 1, 2}
    assert_same_rows(
        collect_sorted_rows(sampled_df.select("doc_id", "n_tokens", "epoch", "draw")),
        expected,
    )
    assert_passed_through(sampled_df, "n_tokens", "epoch", "draw")


def test_downsamples_dominant_source_using_custom_token_counts(table):
    rows = [(i, None, "en", "aaaaaaabcx"[i % 10], 10) for i in range(400)]
    sampled_df = sample_mixture(table(rows), LEVELS, tokens=F.col("n_chars"))
    source_stats = collect_sorted_rows(
        sampled_df.groupBy("source").agg(F.sum("n_tokens"), F.max("epoch"))
    )
    assert source_stats == [("a", 2000, 0), ("b", 1000, 2), ("c", 1000, 2)]
