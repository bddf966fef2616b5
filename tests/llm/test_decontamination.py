import pytest
from pyspark.sql import functions as F

from curbscore.llm.decontamination import find_contamination, winnow
from curbscore.llm.text import split_words
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def assert_matches_brute_force(result_df, rows, items, window=13):
    actual = []
    for row in result_df.select(
        "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    ).collect():
        positions = [position for span in row.hit_spans for position in range(*span)]
        assert len(positions) == row.n_hit
        actual.append((row.doc_id, row.n_words, positions, row.item_ids))
    expected = [
        (i, *brute_force.find_benchmark_hits(text, items, window)) for i, text in rows
    ]
    assert any(hits for _, _, hits, _ in expected)
    assert_same_rows(actual, expected)


def test_flags_contamination_at_five_percent_overlap(table):
    item = generate_text("item", 30).split()
    window = " ".join(item[5:18])
    rows = [
        (1, f"{generate_text(1, 247)} {window.upper().replace(' ', ', ')}!"),
        (2, f"{window} {generate_text(2, 248)}"),
        (3, " ".join(item[5:17])),
    ]
    result_df = find_contamination(
        table(rows), table([(7, " ".join(item))], "benchmark")
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_words", "hit_spans", "item_ids", "contaminated")
    ) == [
        (1, 260, [{"start": 247, "end": 260}], [7], True),
        (2, 261, [{"start": 0, "end": 13}], [7], False),
        (3, 12, [], [], False),
    ]


def test_finds_items_of_any_length_in_edge_case_rows(table, either_join):
    items = [
        (length, generate_text(f"item {length}", length, 10**6))
        for length in range(1, 30)
    ]
    items += [
        items[20],
        (30, items[20][1]),
        (31, None),
        (32, "?!"),
        (None, generate_text("no id", 25)),
    ]
    items += [
        (33, "zoë 😀"),
        (34, "école"),
        (35, "again " * 20),
        (36, generate_text("one id", 14)),
    ]
    rows = [
        (i, f"{generate_text(i, i % 4)} {text} {generate_text(-i, i % 3)}")
        for i, text in items[:29]
    ]
    rows += [(100 + i, text.partition(" ")[2]) for i, text in items[:29]]
    rows += [*make_edge_case_rows(), (200, "again " * 3000), (201, "again " * 12)]
    result_df = find_contamination(
        with_clashing_columns(table(rows)), table(items, "benchmark")
    )
    assert_matches_brute_force(result_df, rows, items)
    assert_passed_through(result_df, "n_words", "n_hit", "contaminated")


@pytest.mark.parametrize("window", [6, 13])
def test_finds_all_windows_when_hashes_tie(table, window):
    rows = [(i, generate_text(i, 200, vocabulary=2)) for i in range(40)]
    items = [(i, generate_text(-i, 9 + i, vocabulary=2)) for i in range(1, 12)]
    result_df = find_contamination(table(rows), table(items, "benchmark"), window)
    assert_matches_brute_force(result_df, rows, items, window)


def test_common_phrase_does_not_cause_join_explosion(table, lookup_sizes):
    prefix = generate_text("opening", 12)
    items = [(i, f"{prefix} item{i} {generate_text(i, 5)}") for i in range(400)]
    rows = [(i, f"{prefix} text{i}") for i in range(400)] + [(400, f"{prefix} item7")]
    hits_df = find_contamination(table(rows), table(items, "benchmark")).filter(
        "n_hit > 0"
    )
    assert collect_sorted_rows(hits_df.select("doc_id", "n_hit", "item_ids")) == [
        (400, 13, [7])
    ]
    assert max(lookup_sizes) <= len(rows)


def test_winnowing_selects_a_quarter_of_positions_with_bounded_gaps(table):
    fingerprints = winnow(split_words(F.col("text")), 13)
    positions = (
        table([(1, generate_text(1, 4000))]).select(fingerprints["position"]).first()[0]
    )
    assert 900 < len(positions) < 1100
    assert (
        max(
            current - previous for previous, current in zip([-1, *positions], positions)
        )
        <= 7
    )


def test_empty_benchmark_flags_no_documents(table):
    result_df = find_contamination(table([(1, "some words")]), table([], "benchmark"))
    assert collect_sorted_rows(
        result_df.select("n_words", "n_hit", "contaminated")
    ) == [(2, 0, False)]
