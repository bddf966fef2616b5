"""Pure-Python reference implementations of the corpus operators. Rows are (doc_id, text)."""

import re
from collections import Counter, defaultdict
from itertools import chain, combinations, product
from math import log

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def without_common_lines(
    rows: list[tuple], min_documents: int, min_length: int
) -> list[tuple]:
    """Drop each common line from all but the highest-id document that contains it.

    Returns (doc_id, text, n_lines, n_dropped) per row.
    """

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def find_benchmark_hits(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, list, list]:
    """Return the word count, the matched word positions and the matching benchmark item ids."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    item_ids_by_ngram = defaultdict(set)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if item_words := tokenize(item_text):
            for ngram in sliding_windows(item_words, min(ngram_size, len(item_words))):
                item_ids_by_ngram[ngram].add(item_id)
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for start, ngram in enumerate(sliding_windows(words, length)):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def label_connected_components(
    ids: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_copies(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    """Group near-duplicate documents by the Jaccard similarity of their shingles.

    Returns (doc_id, n_shingles, component_id, kept) per row.
    """
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            (
                doc_id,
                set(sliding_windows(words, min(5, len(words)))) if words else set(),
            )
        )
    candidates = [
        (i, shingles) for i, shingles in shingle_sets if i is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * len(left | right)
    ]
    component_ids = label_connected_components(
        {doc_id for doc_id, _ in shingle_sets}, edges
    )
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in shingle_sets
    ]


def without_repeated_passages(rows: list[tuple], ngram_size: int) -> list[tuple]:
    """Remove previously seen n-grams and return (doc_id, retained words, n_words, n_removed)."""
    seen, result = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] or 0, (row[1] or "").encode())
    ):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(
            sliding_windows(words, ngram_size) if doc_id is not None else []
        ):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append((doc_id, retained_words, len(words), len(removed_positions)))
    return result


def compute_text_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := sliding_windows(words, 8))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return PII spans as (kind, start, end), ordered by ``PII_PATTERNS`` entry, then start."""

    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
            return (
                16 <= len(digits) <= 19
                and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
            )
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def find_disclosing_terms(
    texts: list[str | None], threshold: float
) -> list[list[tuple[int, int, str]]]:
    """For each text, return (start, end, replacement) for terms that disclose its PII entities."""

    def normalize_entity(kind: str, value: str) -> tuple[str, str]:
        return kind, (
            value.lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", value)
        )

    def stem(term: str) -> str:
        return f"{term[:3]}*"

    def discloses(form: str, doc_entities: set) -> bool:
        return any(
            log(
                len(texts)
                * cooccurrences[e, form]
                / (entity_doc_freq[e] * form_doc_freq[form])
            )
            > threshold * log(len(texts) / entity_doc_freq[e])
            for e in doc_entities
        )

    pii_spans = [find_pii_spans(text) for text in texts]
    entities = [
        {normalize_entity(k, text[a:b]) for k, a, b in spans}
        for text, spans in zip(texts, pii_spans)
    ]
    terms = [
        [(m[0].lower(), *m.span()) for m in re.finditer(r"[^\W_]+", t or "")]
        for t in texts
    ]
    forms = [
        {form for term, _, _ in doc_terms for form in (term, stem(term))}
        for doc_terms in terms
    ]
    entity_doc_freq = Counter(chain(*entities))
    form_doc_freq = Counter(chain(*forms))
    cooccurrences = Counter(chain(*map(product, entities, forms)))
    return [
        [
            (
                start,
                end,
                "[REMOVED]" if discloses(stem(term), doc_entities) else stem(term),
            )
            for term, start, end in doc_terms
            if discloses(term, doc_entities)
            and not any(a <= start and end <= b for _, a, b in spans)
        ]
        for doc_terms, doc_entities, spans in zip(terms, entities, pii_spans)
    ]
