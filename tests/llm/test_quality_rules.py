from curbscore.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_for_edge_case_rows_match_brute_force(table):
    repeated_text = generate_text("twice", 15)
    rows = [(i, generate_text(i, 10 * i, vocabulary=2 + i % 3)) for i in range(30)]
    rows += [
        (40 + i, f"{repeated_text} {generate_text(i, 69 + i)} {repeated_text}")
        for i in range(2)
    ]
    rows += [
        (50, generate_text(50, 19)),
        (51, generate_text(51, 20)),
        (52, "a#\n\n \na#\n \na# \n<b>|&*$%\na#"),
    ]
    rows += make_edge_case_rows()
    result_df = apply_quality_rules(with_clashing_columns(table(rows)), host="host")
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in rows
    ]
    assert [row[-1] for row in expected[30:34]] == [True, False, True, False]
    assert_same_rows(
        collect_sorted_rows(result_df.select("doc_id", *METRIC_COLUMNS, "kept")),
        [(*r, not r[-1]) for r in expected],
    )
    assert_passed_through(result_df, "n_words", "kept")


def test_removes_host_boilerplate_and_rejects_documents_with_too_little_left(
    table, either_join
):
    menu = generate_text("menu", 24)
    rows = [
        (1, f"{menu} 1\n{generate_text(1, 25)}", "en", "a"),
        (2, f"{generate_text(2, 24)}\n {menu.upper()}  22", "en", "a"),
        (3, f"{menu} 3\n\n{generate_text(3, 60)}\n{menu} 3", "en", "a"),
        (4, f"{menu} 4", "en", "a"),
        (4, f"{menu} 4", "en", "a"),
        (5, f"{menu} 5\n{generate_text(5, 19)}", "en", "a"),
        (None, f"{menu} 6\n{generate_text(6, 40)}", "en", "a"),
    ]
    rows += [(i, f"{menu} 0", "en", "b") for i in (10, 11, 12, 13, 13, None)]
    rows += [(i, f"{menu} 0", "en", None) for i in range(20, 26)]
    result_df = apply_quality_rules(
        table(rows), "source", QualityThresholds(max_repeat_percent=50)
    )
    actual = collect_sorted_rows(
        result_df.select("source", "doc_id", "text", "n_words_left", "kept")
    )
    assert [row[1:] for row in actual if row[0] == "a"] == [
        (None, generate_text(6, 40), 40, True),
        (1, generate_text(1, 25), 25, True),
        (2, generate_text(2, 24), 24, False),
        (3, f"\n{generate_text(3, 60)}", 60, True),
        (4, "", 0, False),
        (4, "", 0, False),
        (5, generate_text(5, 19), 19, False),
    ]
    assert [row[2:] for row in actual if row[0] != "a"] == [
        (f"{menu} 0", 25, True)
    ] * 12


def test_removes_boilerplate_from_small_and_large_hosts(table):
    rows = [(i, "in five" if i < 5 else "in six", "en", "hot") for i in range(11)]
    rows += [(i, "in four" if i < 15 else None, "en", "hot") for i in range(11, 2000)]
    rows += [(i, "in five", "en", "small") for i in range(2000, 2005)]
    result_df = apply_quality_rules(table(rows), "source")
    stripped_df = result_df.filter("n_boilerplate_lines > 0").select("doc_id")
    assert collect_sorted_rows(stripped_df) == [
        (i,) for i in (*range(11), *range(2000, 2005))
    ]
