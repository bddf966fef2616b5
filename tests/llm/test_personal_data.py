"""Tests for PII redaction. All names, addresses and numbers are fictitious."""

import random

from curbscore.llm.personal_data import TERM_KIND, redact_pii
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passed_through,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def sanitise_texts(table, texts: list[str], **options) -> list[str]:
    redacted_df = redact_pii(table(list(enumerate(texts))), **options)
    return [
        text for _, text in collect_sorted_rows(redacted_df.select("doc_id", "text"))
    ]


def test_masks_valid_entities_and_ignores_lookalikes(table):
    lookalikes = (
        "a@b 999.1.2.3.4 4111 1111 1111 1112 or +1 555 010 and 1.2.3.99999999999"
    )
    long_tokens = f"{'y' * 300_000} {'7' * 300_000}"
    non_pii_text = f"at Pay rings both kinds é {long_tokens}"
    cases = {
        non_pii_text: non_pii_text,
        "😀 ann@example.org, bob@example.org": "😀 [EMAIL], [EMAIL]",
        "at 192.0.2.255. Pay 4111-1111-1111-1111": "at [IP]. Pay [CARD]",
        "+1 (202) 555-0100 rings": "[PHONE] rings",
        "both +198.51.100.7 kinds": "both [PHONE] kinds",
        lookalikes: lookalikes,
        f"{long_tokens} c@{'d.' * 50_000}e": f"{long_tokens} [EMAIL]",
        "é z@example.org " * 20_000: "é [EMAIL] " * 20_000,
    }
    assert sanitise_texts(table, list(cases)) == list(cases.values())


def test_spans_in_edge_case_rows_match_brute_force(table):
    rng = random.Random(5)
    parts = [
        *"@@...--+ ()_é😀\n",
        "ab",
        "x.y",
        "0",
        "25",
        "256",
        "1.2",
        "+44 20",
        "4" + "1" * 15,
    ]
    rows = [(i, "".join(rng.choices(parts, k=120))) for i in range(400)]
    rows += [*make_edge_case_rows(), (None, "a@b.c_d@e.f 0001.2.3.4"), rows[0]]
    redacted_df = redact_pii(with_clashing_columns(table(rows)))
    actual = [
        (doc_id, sorted((s.kind, s.start, s.end) for s in spans if s.kind != TERM_KIND))
        for doc_id, spans in redacted_df.select("doc_id", "spans").collect()
    ]
    assert {span[0] for _, spans in actual for span in spans} == set(
        brute_force.PII_PATTERNS
    )
    assert_same_rows(
        actual, [(i, sorted(brute_force.find_pii_spans(text))) for i, text in rows]
    )
    assert_passed_through(redacted_df, "spans")


def test_terms_that_disclose_an_entity_are_generalised_or_removed(table, either_join):
    filler = generate_text("far", 12)
    background = [
        f"write to the market of {filler} at {generate_text(i, 5)}" for i in range(40)
    ]
    texts = [
        "write to Marlowe Quenby quenby@example.org",
        f"QUENBY@example.org quenby of marlowe {filler} Marlowe",
        "Zebulon at 192.0.2.1",
        "Zebulon at 192.0.2.1",
    ]
    assert sanitise_texts(table, texts + background) == [
        "write to mar* [REMOVED] [EMAIL]",
        f"[EMAIL] [REMOVED] of mar* {filler} mar*",
        "[REMOVED] at [IP]",
        "[REMOVED] at [IP]",
        *background,
    ]


def test_sanitises_name_that_occurs_in_only_one_document(table):
    texts = ["write to Quenby q@example.org", *["write to the queen"] * 9]
    assert sanitise_texts(table, texts) == ["write to que* [EMAIL]", *texts[1:]]


def test_sanitises_name_regardless_of_distance_from_entity(table):
    body = generate_text("body", 200)
    texts = [
        f"Zebulon {body} z@example.org",
        "Marlowe Quenby, 42, card 4111 1111 1111 1111",
    ]
    assert sanitise_texts(table, texts + [f"market card 42 {body}"] * 8)[:2] == [
        f"[REMOVED] {body} [EMAIL]",
        "mar* [REMOVED], 42, card [CARD]",
    ]


def test_term_spans_match_brute_force(table, either_join):
    rng = random.Random(7)
    people = [(f"name{i}", f"n{i}@example.org", f"192.0.2.{i // 2}") for i in range(40)]
    texts = []
    for i in range(150):
        sampled_people = rng.choices(
            people, [1 / rank for rank in range(1, 41)], k=i % 4
        )
        parts = [
            part for person in sampled_people for part in person if rng.random() < 0.8
        ]
        texts += [", ".join([generate_text(i, 15, 800), *parts])] * rng.choice(
            [1, 1, 3]
        )
    redacted_df = redact_pii(table(list(enumerate(texts))), max_disclosure=0.7).orderBy(
        "doc_id"
    )
    actual = [
        [(s.start, s.end, s.replacement) for s in row.spans if s.kind == TERM_KIND]
        for row in redacted_df.collect()
    ]
    assert any(actual)
    assert actual == brute_force.find_disclosing_terms(texts, 0.7)


def test_disclosure_is_mutual_information_over_information_content(table):
    # The IP address occurs in 2 of 32 texts (4 bits of information content) and in half of the
    # texts containing the name (3 bits of pointwise mutual information).
    texts = [
        "one Quenby 192.0.2.1",
        "two Quenby 192.0.2.1",
        "Quenby",
        "Quenby",
        *["quest"] * 28,
    ]
    assert sanitise_texts(table, texts, max_disclosure=0.74)[1:3] == [
        "[REMOVED] que* [IP]",
        "Quenby",
    ]
    assert sanitise_texts(table, texts, max_disclosure=0.76)[1:3] == [
        "[REMOVED] Quenby [IP]",
        "Quenby",
    ]


def test_document_with_many_entities_does_not_cause_join_explosion(table, lookup_sizes):
    contact_list = " ".join(f"Quenby n{i}@example.org" for i in range(300))
    texts = [f"one {contact_list}", f"two {contact_list}", *["one two quest"] * 30]
    assert sanitise_texts(table, texts)[0] == "one" + " que* [EMAIL]" * 300
    assert max(lookup_sizes) <= 2 * 300
