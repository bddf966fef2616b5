import random

import pytest

from curbscore.llm import near_dedup
from curbscore.llm.components import find_connected_components
from curbscore.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_threshold_is_inclusive_and_clustering_is_transitive(table):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (5, " ".join(words)),
        (4, " ".join(words[:89])),
        (9, " ".join(words[:77])),
        (1, " ".join(words[16:])),
        (20, "Two  Words"),
        (21, "two\nwords"),
        (22, "two words more"),
        (23, "É"),
        (24, "é"),
        (30, ""),
        (31, ""),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(table(rows), SimilarityConfig(percent=85))
    ) == [
        (1, 84, 1, True),
        (4, 85, 4, True),
        (5, 100, 4, False),
        (9, 73, 4, False),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 23, True),
        (24, 1, 24, True),
        (30, 0, 30, True),
        (31, 0, 31, True),
    ]


@pytest.mark.parametrize(
    "either_join, similarity",
    [
        ("broadcast", SimilarityConfig(85)),
        ("salted", SimilarityConfig(80, longest_list=4)),
    ],
    indirect=["either_join"],
)
def test_clusters_chains_and_edge_case_rows_match_brute_force(
    table, either_join, similarity
):
    rng, texts = random.Random(2), []
    for cluster_id, size in enumerate([2, 3, 5, 8, 20, 40, 90]):
        members = [generate_text(cluster_id, rng.randrange(60, 200))]
        for member_id in range(size):
            parent = rng.choice(members).split(" ")[rng.randrange(4) :]
            members.append(
                replace_random_words(
                    " ".join(parent), (cluster_id, member_id), rng.randrange(5)
                )
            )
        texts += members
    chain_words = generate_text("sliding", 700).split()
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 560, 7)]
    texts += [
        f"{generate_text('shared', 70)} {generate_text(-i, i % 25)}" for i in range(60)
    ]
    rows = [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *make_edge_case_rows(),
        (None, texts[0]),
    ]
    rows += [
        (9100, generate_text("one id", 30)),
        (8000, generate_text("two texts", 36)),
    ]
    result_df = find_near_duplicates(with_clashing_columns(table(rows)), similarity)
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force.near_copies(rows, similarity.percent),
    )


def test_large_cluster_compares_about_one_pair_per_document(table, monkeypatch):
    base_text = generate_text("crowd", 200)
    pair_counts = []
    verify_pairs = near_dedup._confirmed
    rows = [(i, replace_random_words(base_text, i, i % 7)) for i in range(1500)]

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_verify_pairs)
    result_df = find_near_duplicates(table(rows), SimilarityConfig(85))
    assert result_df.filter("doc_id % 7 <= 3 AND component_id != 0").isEmpty()
    assert sum(pair_counts) < 2 * len(rows)


def test_rejects_sketch_too_small_for_threshold():
    assert 32 <= SimilarityConfig(85).least_shared() <= 36
    assert SimilarityConfig(100).least_shared() == 64
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(50, sketch_size=8).least_shared()


def test_connected_components_match_brute_force_when_edges_span_partitions(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [
        (500, rng.randrange(100, 900)) for _ in range(40)
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "source long, target long"), 30
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(
        collect_sorted_rows(components_df)
    ) == brute_force.label_connected_components(nodes, edges)
