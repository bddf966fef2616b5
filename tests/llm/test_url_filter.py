"""Tests for URL filtering. All hostnames are fictitious."""

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from curbscore.llm.queries import URL_RULES
from curbscore.llm.url_filter import (
    UrlRule,
    segment_words,
    count_words,
    classify_urls,
    strip_html,
)
from tests.llm.corpora import assert_passed_through, with_clashing_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def word_counts(table):
    return count_words(
        table([(1, "Lucky casino, garden club; best garden news."), (2, None)])
    )


def test_applies_longest_matching_rule_to_edge_case_urls(table, word_counts):
    long_host = f"{'ab' * 5000}.net"
    cases = [
        (
            "https://M.Example.NET/en/1?a#b",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("x://É.org/fr/\nz#://a.net/", "É.org", "/fr/\nz", "org/fr/", "allow"),
        ("://m.example.com/de/", "m.example.com", "/de/", "example.com/de/", "block"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
        ("http://planet/", "planet", "/", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table([(i or None, case[0]) for i, case in enumerate(cases)], "pages")
    classified_df = classify_urls(with_clashing_columns(pages), URL_RULES, word_counts)
    actual = collect_sorted_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict")
    )
    assert [row[1:4] for row in actual] == [case[1:4] for case in cases]
    for row, case in zip(actual, cases):
        assert row[4] in ([case[4]] if case[4] else ["allow", "block"])
    assert_passed_through(classified_df, "host", "path", "rule", "verdict")


def test_classifies_unmatched_urls_using_tokens_from_rule_matches(
    table, word_counts, either_join
):
    urls = ["luckycasino.bad/play", "bestcasino.bad/play", "gardenclub.good/news"]
    urls += ["casino7lucky.test/play", "bestgarden.test/"]
    pages = table(
        [(i, f"http://{url}") for i, url in enumerate(urls + urls[:1] * 30)], "pages"
    )
    classified_df = classify_urls(
        pages, [UrlRule("block", "bad"), UrlRule("allow", "good")], word_counts
    )
    actual = collect_sorted_rows(
        classified_df.filter("rule IS NULL").select(
            "verdict", "host_words", "block_score"
        )
    )
    # The vocabulary size is 9; the blocked URLs have 8 tokens and the allowed URL has 4.
    casino_odds = 2 * (3 * 2 * 3) * (13 / 17) ** 3
    garden_odds = 2 * (2 / 2) * (13 / 17) ** 2
    assert actual == [
        (
            "allow",
            ["best", "garden", "test"],
            pytest.approx(garden_odds / (1 + garden_odds)),
        ),
        (
            "block",
            ["casino", "lucky", "test"],
            pytest.approx(casino_odds / (1 + casino_odds)),
        ),
    ]


def test_block_rule_wins_ties_and_single_class_training_yields_no_score(
    table, word_counts
):
    pages = table([(1, "http://casino.bad/"), (2, "http://casino.test/")], "pages")
    classified_df = classify_urls(
        pages, [UrlRule("allow", "bad"), UrlRule("block", "bad")], word_counts.limit(0)
    )
    assert collect_sorted_rows(
        classified_df.select("page_id", "verdict", "block_score")
    ) == [
        (1, "block", None),
        (2, "allow", None),
    ]


def test_word_segmentation_maximises_likelihood():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    counts = {word: rng.randint(1, 99) for word in vocabulary}
    total = sum(counts.values())

    def compute_likelihood(words: list[str]) -> float:
        return math.prod(
            counts.get(word, 0.1 ** len(word)) / (total + 2) for word in words
        )

    for name in ("".join(rng.choices("abcd", k=9)) for _ in range(50)):
        segmentations = [
            (0, *inner, 9)
            for size in range(9)
            for inner in combinations(range(1, 9), size)
        ]
        max_likelihood = max(
            compute_likelihood([name[a:b] for a, b in pairwise(offsets)])
            for offsets in segmentations
        )
        actual = segment_words(name, counts, total)
        assert "".join(actual) == name and math.isclose(
            compute_likelihood(actual), max_likelihood
        )


def test_markup_is_not_counted_as_words(table):
    html = '<style>p{}</style><script>t="</p>"</script><p class="x">Café&amp;<b>café</b><script>cut'
    texts = table([(1, None, html)], "pages").select(
        strip_html(F.col("html")).alias("text")
    )
    assert collect_sorted_rows(count_words(texts)) == [("café", 2)]
