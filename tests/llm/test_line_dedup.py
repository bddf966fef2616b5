import random

from curbscore.llm.line_dedup import remove_common_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = "All rights are kept by those who wrote it"
COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def test_line_in_five_documents_is_kept_only_in_highest_doc_id(table):
    rows = [
        (1, f"first\n{FOOTER}\n"),
        (2, f"\t{FOOTER.upper()} \r\nsecond\n{FOOTER}"),
        (3, FOOTER),
        (4, f"{FOOTER}.\n{FOOTER}"),
        (10, f"{FOOTER}\nlast\n{FOOTER}"),
        (None, f"{FOOTER}\nno id"),
    ]
    assert collect_sorted_rows(remove_common_lines(table(rows)).select(COLUMNS)) == [
        (None, "no id", 2, 1),
        (1, "first\n", 3, 1),
        (2, "second", 3, 2),
        (3, "", 1, 1),
        (4, f"{FOOTER}.", 2, 1),
        (10, rows[4][1], 3, 0),
    ]


def test_keeps_short_lines_rare_lines_and_non_ascii_case_variants(table):
    short, accented = "😀" * 39, "é" * 40
    rows = [
        (i, f"{short}\n{FOOTER}\n{FOOTER}\n{accented}") for i in (1, 2, 3, 4, 4, None)
    ]
    rows.append((5, f"{short}\n{accented.upper()}"))
    assert_same_rows(
        collect_sorted_rows(remove_common_lines(table(rows)).select("doc_id", "text")),
        rows,
    )


def test_edge_case_rows_and_columns_match_brute_force(table, either_join):
    rng = random.Random(1)
    lines = [generate_text(i, 6 + i % 5) for i in range(60)]
    rows = [(i, "\n".join([*rng.choices(lines, k=3), FOOTER])) for i in range(100)]
    rows += [
        *make_edge_case_rows(),
        (-1, "\n".join([FOOTER, "stays"] * 20_000)),
        rows[0],
        (0, lines[4]),
    ]
    deduped_df = remove_common_lines(with_clashing_columns(table(rows)))
    expected = brute_force.without_common_lines(rows, 5, 40)
    assert_same_rows(collect_sorted_rows(deduped_df.select(COLUMNS)), expected)
    assert_passed_through(deduped_df, "n_lines")
